"""Read and write a warehouse's star schema: the product dimension and the fact table.

Current and closed versions are stored separately. A daily load rewrites the current versions and
appends the newly closed ones, so its cost does not grow with the length of the history. Facts are
partitioned into one folder per load and month, and a repair rewrites only the affected folders.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.errors import EmptyInputError, IntegrityError
from pricehouse.functions.dates import time_literal
from pricehouse.operators.grouping import union_with_label
from pricehouse.operators.keys import with_surrogate_keys
from pricehouse.operators.rejects import REJECTION_COLUMN
from pricehouse.schemas import PRIMARY_KEYS, SCHEMAS
from pricehouse.sources import storage
from pricehouse.sources.warehouse import Batch, Snapshot, Warehouse

log = logging.getLogger(__name__)

DIMENSION_TABLE = "dim_product"
CURRENT_VERSIONS_TABLE = "dim_product_current"
CLOSED_VERSIONS_TABLE = "dim_product_closed"
FACT_TABLE = "fact_sales"
# ID prefix for batches that replaced the entire history.
REBUILD = "rebuild"

TABLE_PARTS = {
    DIMENSION_TABLE: (CURRENT_VERSIONS_TABLE, CLOSED_VERSIONS_TABLE),
    FACT_TABLE: (FACT_TABLE,),
}
_IS_CURRENT = "is_current <=> 1"
# Sorting lets date and key filters skip data using Parquet statistics.
FACT_ORDER = ("date_key", "product_key")


def open_star(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    required: Sequence[str] = (),
) -> Warehouse:
    """Open the warehouse at ``target``.

    On first use it is initialized from the dimension and facts in ``data_dir``, which may be
    another warehouse. Source files are referenced in place and never modified. A missing source
    table starts empty, or raises ``EmptyInputError`` if it is listed in ``required``.
    """
    warehouse = Warehouse(spark, target)
    if not warehouse.snapshot().has_table(FACT_TABLE):
        warehouse.apply(partial(_initialize_star, data_dir, required))
    return warehouse


def get_latest_star_snapshot(spark: SparkSession, data_dir: str) -> Snapshot | None:
    """Return the latest snapshot, or None if the star schema is absent or stored as plain files."""
    if any(
        storage.exists(spark, storage.table_path(data_dir, table))
        for table in TABLE_PARTS
    ):
        return None
    snapshot = Warehouse(spark, data_dir).snapshot()
    return snapshot if snapshot.has_table(FACT_TABLE) else None


def _initialize_star(data_dir: str, required: Sequence[str], batch: Batch) -> None:
    if source := get_latest_star_snapshot(batch.spark, data_dir):
        origin = {"root": storage.qualify_path(batch.spark, data_dir)}
        batch.commit.last_keys.update(source.commit.last_keys)
        for batch_id in source.run_times():
            batch.commit.batches[batch_id] = origin | source.commit.batches[batch_id]
        import_existing_files(batch, source.commit.folders)
        return
    folders = {}
    for table, parts in TABLE_PARTS.items():
        path = storage.table_path(data_dir, table)
        if storage.exists(batch.spark, path):
            folders |= dict.fromkeys(parts, [path])
        elif table in required:
            raise EmptyInputError(f"{table} is missing: nothing at {path}")
        else:
            log.warning("%s starts empty: nothing at %s", table, path)
    import_existing_files(batch, folders)


def import_existing_files(batch: Batch, folders: dict[str, list[str]]) -> None:
    """Register existing files as the contents of the star schema's underlying tables.

    Catalog tables expose whole folders of their own warehouse, so external files are copied in.
    """
    for table, parts in TABLE_PARTS.items():
        for part in parts:
            batch.adopt(part, SCHEMAS[table], folders.get(part, []))
    imported_paths = (
        folder
        for part in (CURRENT_VERSIONS_TABLE, CLOSED_VERSIONS_TABLE, FACT_TABLE)
        for folder in batch.commit.folders[part]
    )
    if batch.commit.catalog and not all(
        path.startswith(f"{batch.root}/data/") for path in imported_paths
    ):
        replace_dimension(batch, read_dimension(batch))
        replace_facts(batch, batch.table(FACT_TABLE))


def read_current_versions(snapshot: Snapshot) -> DataFrame:
    """Return the product versions flagged as current."""
    return snapshot.table(CURRENT_VERSIONS_TABLE).filter(_IS_CURRENT)


def read_dimension(snapshot: Snapshot) -> DataFrame:
    """Return all product versions, both current and closed."""
    return read_current_versions(snapshot).union(
        snapshot.table(CLOSED_VERSIONS_TABLE).filter(f"NOT {_IS_CURRENT}")
    )


def read_batch_versions(snapshot: Snapshot) -> DataFrame:
    """Return the versions that were current at any point during the snapshot's batch."""
    return read_current_versions(snapshot).union(
        snapshot.written(CLOSED_VERSIONS_TABLE)
    )


def last_keys(batch: Batch) -> dict[str, int]:
    """Return each table's highest used surrogate key, cached in the commit to avoid rescanning.

    Keys referenced by orphaned facts count as used, so a new version cannot match them by accident.
    """
    if not batch.commit.last_keys:
        combined_df = union_with_label(
            "table",
            {
                DIMENSION_TABLE: read_dimension(batch),
                FACT_TABLE: batch.table(FACT_TABLE),
            },
        )
        max_keys = combined_df.agg(*map(F.max, PRIMARY_KEYS.values())).fillna(0).first()
        batch.commit.last_keys.update(zip(PRIMARY_KEYS, max_keys))
    return batch.commit.last_keys


def write_versions(batch: Batch, versions: DataFrame) -> None:
    """Overwrite the current versions from ``versions`` and append any closed ones to the history.

    Versions without a surrogate key are assigned a new one.
    """
    last_key = last_keys(batch)[DIMENSION_TABLE]
    keyed_df = with_surrogate_keys(
        versions.select(SCHEMAS[DIMENSION_TABLE].names), "product_key", last_key
    )
    target_table = F.when(F.expr(_IS_CURRENT), CURRENT_VERSIONS_TABLE).otherwise(
        CLOSED_VERSIONS_TABLE
    )
    batch.clear(CURRENT_VERSIONS_TABLE)
    metrics = batch.route(
        keyed_df,
        target_table,
        TABLE_PARTS[DIMENSION_TABLE],
        order=("product_id", "valid_from"),
        highest=F.max("product_key"),
    )
    batch.commit.keys_before[DIMENSION_TABLE] = last_key
    batch.commit.last_keys[DIMENSION_TABLE] = max(
        last_key, metrics["highest"] or last_key
    )


def is_opened_in_batch(snapshot: Snapshot) -> Column:
    """Return a ``product_key`` predicate matching versions opened by the snapshot's batch."""
    return F.col("product_key") > snapshot.commit.keys_before[DIMENSION_TABLE]


def replace_dimension(batch: Batch, versions: DataFrame) -> None:
    """Replace the entire dimension, including history. Dropped keys are not reused."""
    last_keys(batch)
    batch.clear(CLOSED_VERSIONS_TABLE)
    write_versions(batch, versions)


def verify_one_current_version(batch: Batch) -> None:
    """Raise ``IntegrityError`` if the batch adds a duplicate current version for any product."""
    versions_by_state = {
        "before": read_current_versions(batch.before),
        "after": read_current_versions(batch),
    }
    has_new_duplicate = F.expr(
        "count_if(state = 'after') > greatest(count_if(state = 'before'), 1)"
    )
    products = (
        union_with_label("state", versions_by_state)
        .groupBy("product_id")
        .agg(has_new_duplicate.alias("gained"))
    )
    violation = products.filter("gained").first()
    if violation:
        raise IntegrityError(
            f"{violation.product_id} would gain a second current version"
        )


def append_facts(batch: Batch, facts: DataFrame) -> None:
    """Append facts with new surrogate keys and the batch's load time; quarantine rejected rows."""
    last_key = last_keys(batch)[FACT_TABLE]
    timestamped_df = facts.withColumns(
        {"sale_id": F.lit(None), "loaded_at": time_literal(batch.run_time)}
    )
    keyed_df = with_surrogate_keys(
        _select_fact_columns(timestamped_df), "sale_id", last_key
    )
    metrics = _write_facts(batch, keyed_df, highest=F.max("sale_id"))
    batch.commit.last_keys[FACT_TABLE] = metrics["highest"] or last_key


def replace_facts(batch: Batch, facts: DataFrame) -> None:
    """Replace the fact table with corrected facts."""
    batch.clear(FACT_TABLE)
    _write_facts(batch, facts)


def rewrite_facts(
    batch: Batch, where: Column, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite only the partitions containing a fact matching ``where``, applying ``transform``."""
    _write_facts(batch, transform(batch.take_out(FACT_TABLE, where)))


def _write_facts(batch: Batch, facts: DataFrame, **metrics: Column) -> dict:
    month = F.expr("date_key div 100")
    return batch.append(
        FACT_TABLE, _select_fact_columns(facts), FACT_ORDER, month, **metrics
    )


def _select_fact_columns(facts: DataFrame) -> DataFrame:
    rejection_columns = [REJECTION_COLUMN] if REJECTION_COLUMN in facts.columns else []
    return facts.select(*SCHEMAS[FACT_TABLE].names, *rejection_columns)
