"""SCD Type 2 merges for the product dimension, from one staged batch or a multi-day history.

Both merges aggregate their input to one row per product before joining to the dimension, so
high-volume products cannot skew the join. Both use only current versions: closed versions are
neither read nor rewritten.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.defaults import PRICE_TOLERANCE
from pricehouse.functions.arrays import filter_changes
from pricehouse.functions.dates import time_literal
from pricehouse.functions.money import exceeds_tolerance
from pricehouse.operators.joins import lookup_join
from pricehouse.schemas import SCHEMAS

# Maps each tracked staging column to its dimension column.
TRACKED_COLUMNS = {"name": "name", "category": "category", "price_usd": "base_price"}

_VERSION_FIELDS = (
    "product_key",
    *TRACKED_COLUMNS.values(),
    "valid_from",
    "valid_to",
    "created_at",
    "updated_at",
)


@dataclass(frozen=True)
class ChangeRule:
    """Change detection settings that determine when a new version is created.

    Strings are compared exactly, and a price must differ from the version's base price by more
    than ``tolerance``. A change to or from null counts only if ``null_safe`` is set.
    """

    tolerance: Decimal = PRICE_TOLERANCE
    null_safe: bool = False

    def differs(self, column: str, new: Column, stored: Column) -> Column:
        """Return whether ``new`` differs from ``stored`` for a tracked column; never null."""
        if column == "price_usd":
            is_changed = exceeds_tolerance(new, stored, self.tolerance)
        else:
            is_changed = new != stored
        null_fallback = (
            new.isNull() != stored.isNull() if self.null_safe else F.lit(False)
        )
        return F.coalesce(is_changed, null_fallback)


DEFAULT_RULE = ChangeRule()


def _any_of(conditions) -> Column:
    return reduce(operator.or_, conditions)


def filter_current_versions(dimension: DataFrame) -> DataFrame:
    """Return all versions flagged as current."""
    return dimension.filter(F.col("is_current") == 1)


def current_versions(dimension: DataFrame) -> DataFrame:
    """Return each product's ``current`` version as a struct, breaking ties by the highest key."""
    latest_version = F.max(F.struct(*_VERSION_FIELDS)).alias("current")
    return filter_current_versions(dimension).groupBy("product_id").agg(latest_version)


def profile_staged_products(staged: DataFrame) -> DataFrame:
    """Aggregate staged rows into one profile per product for change detection.

    A column's minimum, maximum and presence of nulls are enough to tell whether any row differs
    from a version. ``is_uniform`` is true if all rows have the same tracked values, in which case
    the tracked columns hold those values.
    """
    aggregates = [F.count("*").alias("staged_rows")]
    uniformity_checks = []
    for column in TRACKED_COLUMNS:
        aggregates += [
            F.expr(f"if(count({column}) = count(*), min({column}), NULL)").alias(
                column
            ),
            F.min(column).alias(f"_lowest_{column}"),
            F.max(column).alias(f"_highest_{column}"),
        ]
        uniformity_checks.append(f"{column} <=> _highest_{column}")
    profiles = staged.dropna(subset="product_id").groupBy("product_id").agg(*aggregates)
    return profiles.withColumn("is_uniform", F.expr(" AND ".join(uniformity_checks)))


def build_change_conditions(
    version: Column, rule: ChangeRule = DEFAULT_RULE
) -> dict[str, Column]:
    """Build a condition per tracked column, true if any profiled row differs from ``version``."""
    return {
        column: _any_of(
            rule.differs(column, F.col(name), version[dim_column])
            for name in (column, f"_lowest_{column}", f"_highest_{column}")
        )
        for column, dim_column in TRACKED_COLUMNS.items()
    }


def compare_batch(
    staged: DataFrame, dimension: DataFrame, rule: ChangeRule = DEFAULT_RULE
) -> DataFrame:
    """Compare a staged batch with the current versions, returning one row per product in either.

    ``<column>_changed`` is true if any staged row differs in that column, and ``is_due`` if
    the product needs a new version.
    """
    is_staged = F.isnotnull("staged_rows")
    has_current = F.isnotnull("current")
    changes = build_change_conditions(F.col("current"), rule)
    products = profile_staged_products(staged).join(
        current_versions(dimension), "product_id", "full"
    )
    return products.select(
        "product_id",
        "current",
        "staged_rows",
        "is_uniform",
        *TRACKED_COLUMNS,
        *(
            (is_staged & has_current & flag).alias(f"{c}_changed")
            for c, flag in changes.items()
        ),
        (is_staged & (~has_current | _any_of(changes.values()))).alias("is_due"),
    )


def merge_batch(
    dimension: DataFrame,
    staged: DataFrame,
    run_date: date,
    run_time: datetime,
    rule: ChangeRule = DEFAULT_RULE,
) -> DataFrame:
    """Merge one staged batch: close changed versions and open new ones effective on the run date.

    Returns all previously current versions, closed or not, plus the new versions, whose
    ``product_key`` is still null. Products with conflicting staged rows are left unchanged.
    """
    state = F.struct(F.lit(run_date).alias("price_date"), *TRACKED_COLUMNS)
    new_states = F.when(
        F.col("is_due") & F.col("is_uniform"), F.array(state)
    ).otherwise(F.array())
    version_chains = compare_batch(staged, dimension, rule).withColumn(
        "openings", new_states
    )
    return _explode_version_chains(version_chains, dimension, run_time)


def merge_daily_history(
    dimension: DataFrame,
    daily_states: DataFrame,
    run_time: datetime,
    rule: ChangeRule = DEFAULT_RULE,
) -> DataFrame:
    """Merge a daily history in a single pass, equivalent to one ``merge_batch`` per day.

    ``daily_states`` has at most one row per product and ``price_date``, so each product's array
    is bounded by the number of days, regardless of quote volume. Prices are compared with the
    open version rather than the previous day, so small changes accumulate. This requires a fold
    instead of a ``lag``.
    """
    states = F.sort_array(
        F.collect_list(F.struct("price_date", *TRACKED_COLUMNS))
    ).alias("states")
    products = daily_states.groupBy("product_id").agg(states)
    current = F.col("current")
    candidates = F.col("candidates")

    def needs_new_version(version: Column, candidate: Column) -> Column:
        # Prices change far more often than strings, so compare them first to short-circuit.
        price_first = sorted(TRACKED_COLUMNS, key=lambda column: column != "price_usd")
        return (
            _any_of(rule.differs(c, candidate[c], version[c]) for c in price_first)
            | version.isNull()
        )

    current_values = (
        current[dim_column].alias(column)
        for column, dim_column in TRACKED_COLUMNS.items()
    )
    current_state = F.when(
        current.isNotNull(),
        F.struct(current.valid_from.alias("price_date"), *current_values),
    )
    version_chains = (
        products.join(current_versions(dimension), "product_id", "full")
        .withColumn(
            "candidates",
            F.concat(F.array(current_state), F.coalesce("states", F.array())),
        )
        .withColumn("openings", filter_changes(candidates, needs_new_version))
    )
    return _explode_version_chains(version_chains, dimension, run_time)


def _build_version_struct(state: Column, run_time: datetime) -> Column:
    now = time_literal(run_time)
    return F.struct(
        F.lit(None).cast("bigint").alias("product_key"),
        *(
            state[column].alias(dim_column)
            for column, dim_column in TRACKED_COLUMNS.items()
        ),
        state["price_date"].alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )


def _explode_version_chains(
    version_chains: DataFrame, dimension: DataFrame, run_time: datetime
) -> DataFrame:
    """Explode ``current`` and ``openings`` into versions, closing each the day before the next."""
    states = F.concat(F.array(F.lit(None)), "openings").alias("state")
    next_start_dates = F.col("openings.price_date").alias("next_start")
    new_version = F.when(
        F.isnotnull("state"), _build_version_struct(F.col("state"), run_time)
    )
    exploded = (
        version_chains.select(
            "product_id", "current", F.inline(F.arrays_zip(states, next_start_dates))
        )
        .filter("state IS NOT NULL OR current IS NOT NULL")
        .withColumn("version", new_version.otherwise(F.col("current")))
        .selectExpr("product_id", "version.*", "next_start", "1S AS is_current")
    )
    versions = close_versions(exploded, F.date_sub("next_start", 1), run_time)
    return versions.select(SCHEMAS["dim_product"].names).unionByName(
        _find_superseded_current_versions(dimension)
    )


def _find_superseded_current_versions(dimension: DataFrame) -> DataFrame:
    """Find versions flagged as current alongside a newer one. A valid dimension has none."""
    current_df = filter_current_versions(dimension).select(SCHEMAS["dim_product"].names)
    duplicates = (
        current_df.groupBy("product_id")
        .agg(
            F.min("product_key").alias("_oldest"), F.max("product_key").alias("_newest")
        )
        .filter("_oldest < _newest")
    )
    is_superseded = F.col("product_key") < F.col("_newest")
    return lookup_join(
        current_df, duplicates, ["product_id"], "left_semi", is_superseded
    )


def close_versions(
    versions: DataFrame, end_date: Column, run_time: datetime
) -> DataFrame:
    """Close each version on its ``end_date``, leaving it unchanged if that is null."""
    should_close = end_date.isNotNull()
    return versions.withColumns(
        {
            "valid_to": F.coalesce(end_date, "valid_to"),
            "is_current": F.when(should_close, F.expr("0S")).otherwise(
                F.col("is_current")
            ),
            "updated_at": F.when(should_close, time_literal(run_time)).otherwise(
                F.col("updated_at")
            ),
        }
    )


def count_staged_states(staged: DataFrame) -> DataFrame:
    """Count staged rows per product and distinct combination of tracked values."""
    return staged.groupBy("product_id", *TRACKED_COLUMNS).agg(
        F.count("*").alias("staged_rows")
    )


def find_unmatched_states(
    staged: DataFrame, dimension: DataFrame, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Return the staged states that do not match any current version.

    This is stricter than ``compare_batch``: a null on either side counts as a mismatch.
    """
    current_df = filter_current_versions(dimension).select(
        "product_id", "name", "category", "base_price"
    )
    within_tolerance = ~exceeds_tolerance(
        F.col("price_usd"), F.col("base_price"), tolerance
    )
    join_keys = ["product_id", "name", "category"]
    unmatched = lookup_join(
        count_staged_states(staged),
        current_df,
        join_keys,
        "left_anti",
        within_tolerance,
    )
    current_products = (
        current_df.select("product_id")
        .distinct()
        .withColumn("has_current", F.lit(True))
    )
    return lookup_join(unmatched, current_products, ["product_id"]).fillna(False)
