"""Text column expressions shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_SEPARATOR_PATTERN = r"[\x20\x09-\x0D]+"

# Estimated per-row overhead, so that partitions of empty documents are also bounded in size.
_ROW_BYTES = 128


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def estimate_partition_count(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate the number of partitions needed for about ``partition_bytes`` per partition."""
    total_bytes = docs.agg(
        F.sum(F.octet_length(text_or_empty()).cast("long") + _ROW_BYTES)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))
