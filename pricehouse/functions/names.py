"""Helpers for quoting data-derived column names and resolving name collisions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_name_collisions(
    names: Iterable[str], reserved: Iterable[str], suffix: str
) -> dict[str, str]:
    """Map each name that collides with ``reserved`` to a unique one, ignoring case like Spark."""
    names, reserved = list(names), {name.lower() for name in reserved}
    used = reserved | {name.lower() for name in names}
    renames = {}
    for name in names:
        if name.lower() in reserved:
            candidate = name + suffix
            while candidate.lower() in used:
                candidate += suffix
            used.add(candidate.lower())
            renames[name] = candidate
    return renames


def make_unique_name(name: str, reserved: Iterable[str]) -> str:
    """Return a temporary column name, appending underscores until it is not in ``reserved``."""
    return resolve_name_collisions([name], reserved, "_").get(name, name)
