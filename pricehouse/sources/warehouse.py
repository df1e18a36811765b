"""Atomic commits across multiple Parquet tables.

A batch writes only to new folders, then publishes one small commit file that lists the folders
of every table. Readers resolve tables through the latest commit, so they never see a partially
written batch, and a committed batch id is never applied twice::

    <root>/commits/00000002.json
    <root>/data/<table>-<unique>/table=<name>/[part=<value>/]*.parquet

Files are never overwritten or deleted. A warehouse supports one writer at a time.
"""

from __future__ import annotations

import bisect
import copy
import json
import logging
import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricehouse.errors import ConcurrentCommitError, RejectedRowsError
from pricehouse.functions.dates import utc_now
from pricehouse.operators.rejects import (
    REJECTION_COLUMN,
    REJECTION_TYPE,
    select_rejections,
)
from pricehouse.sources import catalog, storage

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"
# Batch ids with this prefix belong to a streaming checkpoint in the same warehouse.
MICRO_BATCH_PREFIX = "stream-"


@dataclass
class Commit:
    """The metadata stored in one commit file."""

    number: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_keys: dict[str, int] = field(default_factory=dict)
    # Commit number and run time of every committed batch, keyed by batch id.
    batches: dict[str, dict] = field(default_factory=dict)
    # Catalog tables backed by this warehouse. Each entry holds a schema, the source tables
    # ("parts"), and a placeholder folder ("empty") to use when those tables have no rows.
    catalog: dict[str, dict] = field(default_factory=dict)
    # Specific to this commit: folders written, row counts, prior key high-water marks and metrics.
    written: dict[str, list[str]] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    keys_before: dict[str, int] = field(default_factory=dict)
    report: dict[str, float | None] = field(default_factory=dict)

    def successor(self) -> Commit:
        """Return the next commit, initialized from this one with no writes of its own."""
        inherited = (
            self.schemas,
            self.folders,
            self.last_keys,
            self.batches,
            self.catalog,
        )
        return Commit(self.number + 1, *copy.deepcopy(inherited))


class Snapshot:
    """A view of the tables as of one commit, isolated from later commits."""

    def __init__(self, spark: SparkSession, commit: Commit):
        self.spark = spark
        self.commit = commit

    def has_table(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return name in self.commit.schemas

    def table(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        return self._read(name, self.commit.folders.get(name, []))

    def table_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it does not exist."""
        if self.has_table(name):
            return self.table(name)
        return self.spark.read.schema(schema).parquet()

    def written(self, name: str) -> DataFrame:
        """Read only the rows that this commit wrote to a table."""
        return self._read(name, self.commit.written.get(name, []))

    def run_times(self) -> dict[str, datetime]:
        """Return each committed batch's run time by batch id, excluding streaming micro-batches."""
        return {
            batch_id: datetime.fromisoformat(entry["run_time"])
            for batch_id, entry in self.commit.batches.items()
            if not batch_id.startswith(MICRO_BATCH_PREFIX)
        }

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        if name == QUARANTINE_TABLE:
            rejections = self.spark.read.schema(
                f"{REJECTION_COLUMN} {REJECTION_TYPE}"
            ).parquet(*folders)
            return rejections.select(f"{REJECTION_COLUMN}.*")
        if not self.has_table(name):
            raise KeyError(f"the warehouse has no table {name!r}")
        schema = StructType.fromJson(self.commit.schemas[name])
        return self.spark.read.schema(schema).parquet(*folders)


class Batch(Snapshot):
    """A set of writes committed atomically. A batch can read its own uncommitted writes.

    Multiple threads may write to the same batch.
    """

    def __init__(self, root: str, before: Snapshot, run_time: datetime, strict: bool):
        super().__init__(before.spark, before.commit.successor())
        self.root = root
        self.before = before
        self.run_time = run_time
        self.strict = strict
        self._lock = threading.Lock()

    def record(self, batch_id: str) -> None:
        """Mark ``batch_id`` as applied by this commit."""
        entry = {"commit": self.commit.number, "run_time": self.run_time.isoformat()}
        self.commit.batches[batch_id] = entry

    def forget(self, *batch_ids: str) -> None:
        """Remove the given ids from the record of applied batches."""
        for batch_id in batch_ids:
            self.commit.batches.pop(batch_id, None)

    def report(self, **metrics: float | None) -> None:
        """Log batch metrics and store them in the commit."""
        log.info(", ".join(f"{name}: {value}" for name, value in metrics.items()))
        self.commit.report.update(metrics)

    def adopt(self, name: str, schema: StructType, paths: Sequence[str]) -> None:
        """Register existing Parquet files as a table without copying or modifying them."""
        self.commit.schemas[name] = schema.jsonValue()
        self.commit.folders[name] = [
            storage.qualify_path(self.spark, path) for path in paths
        ]

    def clear(self, name: str) -> None:
        """Truncate a table. DataFrames previously read from it remain valid."""
        self.commit.folders[name] = []

    def drop(self, name: str) -> None:
        """Drop a table by removing its schema and folder list from the commit."""
        self.commit.schemas.pop(name, None)
        self.commit.folders.pop(name, None)

    def take_out(self, name: str, condition: Column) -> DataFrame:
        """Detach a table's folders with any row matching ``condition``; return all their rows."""
        folders = set(self.commit.folders.get(name, []))
        matched_folders = set()
        files = (
            self.table(name).filter(condition).select("_metadata.file_path").distinct()
        )
        for (file,) in files.collect():
            path = unquote(file)
            while path not in folders:
                path = path[: path.rindex("/")]
            matched_folders.add(path)
        self.commit.folders[name] = sorted(folders - matched_folders)
        return self._read(name, sorted(matched_folders))

    def replace(self, name: str, rows: DataFrame, **metrics: Column) -> dict:
        """Replace the table's contents with ``rows``. See ``append``."""
        self.clear(name)
        return self.append(name, rows, **metrics)

    def append(
        self,
        name: str,
        rows: DataFrame,
        order: Sequence[str] = (),
        part: Column | None = None,
        **metrics: Column,
    ) -> dict:
        """Append valid rows to a table and rejected rows to the quarantine table.

        Output is partitioned by ``part``, and each file is sorted by ``order``. Returns the row
        count per destination table and the given aggregate metrics, observed during the write.
        """
        return self.route(rows, F.lit(name), [name], order, part, **metrics)

    def quarantine(self, rows: DataFrame) -> int:
        """Write only the rejected rows to the quarantine table and return their count."""
        return self.route(select_rejections(rows), F.lit(QUARANTINE_TABLE), [])[
            QUARANTINE_TABLE
        ]

    def route(
        self,
        rows: DataFrame,
        destination: Column,
        names: Iterable[str],
        order: Sequence[str] = (),
        part: Column | None = None,
        **metrics: Column,
    ) -> dict:
        """Append each row to its ``destination`` table, one of ``names``, in a single pass."""
        names = list(names)
        schema = StructType(
            [column for column in rows.schema if column.name != REJECTION_COLUMN]
        )
        self.commit.schemas.update({name: schema.jsonValue() for name in names})
        if REJECTION_COLUMN in rows.columns:
            destination = F.when(F.isnull(REJECTION_COLUMN), destination).otherwise(
                QUARANTINE_TABLE
            )
            names.append(QUARANTINE_TABLE)
        metrics |= {name: F.count_if(F.col("table") == name) for name in names}

        observation = Observation()
        partition_cols = (
            {"table": destination}
            if part is None
            else {"table": destination, "part": part}
        )
        routed = rows.withColumns(partition_cols)
        routed = routed.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
        if order:
            routed = routed.sortWithinPartitions(*partition_cols, *order)
        folder = f"{self.root}/data/{storage.unique_name(names[0])}"
        routed.write.partitionBy(*partition_cols).parquet(folder)

        counts = observation.get
        for name in names:
            self._add(name, f"{folder}/table={name}", counts[name])
        if self.strict and counts.get(QUARANTINE_TABLE):
            raise RejectedRowsError(
                f"{counts[QUARANTINE_TABLE]} rows were rejected; see {folder}/table={QUARANTINE_TABLE}"
            )
        return counts

    def _add(self, name: str, folder: str, row_count: int) -> None:
        folders = _list_part_folders(self.spark, folder) if row_count else []
        with self._lock:
            self.commit.counts[name] = self.commit.counts.get(name, 0) + row_count
            self.commit.folders.setdefault(name, []).extend(folders)
            self.commit.written.setdefault(name, []).extend(folders)


def _list_part_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the partition folders under ``folder``, or ``folder`` itself if unpartitioned."""
    return [
        f"{folder}/{name}" for name in storage.list_names(spark, folder, "part=")
    ] or [folder]


class Warehouse:
    """A folder of tables that are modified only through atomic batches.

    If ``root`` is omitted, a new folder in the session's shared scratch space is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = storage.qualify_path(
            spark, root or storage.new_checkpoint_path(spark, "warehouse")
        )

    def snapshot(self, commit_number: int | None = None) -> Snapshot:
        """Return the snapshot at the given commit, defaulting to the latest."""
        if commit_number is None:
            commit_number = self._newest_number()
        if commit_number == 0:
            return Snapshot(self.spark, Commit())
        commit_json = storage.read_text(self.spark, self._commit_file(commit_number))
        return Snapshot(self.spark, Commit(**json.loads(commit_json)))

    def table(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().table(name)

    def committed(self, batch_id: str) -> Snapshot | None:
        """Return the snapshot that a batch produced, or None if it is not committed."""
        latest_commit = self.snapshot().commit
        if batch_id not in latest_commit.batches:
            return None
        log.info("batch %s is already committed", batch_id)
        # The original run may have stopped after committing but before updating the catalog.
        self._update_catalog(latest_commit)
        return self._around(latest_commit.batches[batch_id], 0)

    def preceding(self, batch_id: str) -> Snapshot:
        """Return the snapshot immediately before a committed batch."""
        return self._around(self.snapshot().commit.batches[batch_id], -1)

    def _around(self, entry: dict, offset: int) -> Snapshot:
        """Return the snapshot ``offset`` commits away from a batch's commit.

        The entry of a batch imported from another warehouse records that warehouse's root.
        """
        source_warehouse = Warehouse(self.spark, entry.get("root", self.root))
        return source_warehouse.snapshot(entry["commit"] + offset)

    def _update_catalog(self, commit: Commit) -> None:
        for name, table in commit.catalog.items():
            folders = [
                folder
                for source in table["parts"]
                for folder in commit.folders.get(source, [])
            ]
            location = (
                catalog.build_location_glob(self.root, folders)
                if folders
                else table["empty"]
            )
            schema = StructType.fromJson(table["schema"])
            catalog.create_external_table(self.spark, name, schema, self.root, location)

    def apply(
        self,
        process_batch: Callable[[Batch], object],
        batch_id: str | None = None,
        run_time: datetime | None = None,
        strict: bool = False,
    ) -> Snapshot:
        """Run ``process_batch`` on a new batch, commit it, and return the resulting snapshot.

        If ``process_batch`` fails, nothing is committed. If ``batch_id`` is already committed,
        ``process_batch`` is skipped and that commit's snapshot is returned. With ``strict``, a
        rejected row fails the batch instead of being quarantined.
        """
        before = self.snapshot()
        if batch_id in before.commit.batches:
            return self.committed(batch_id)
        batch = Batch(self.root, before, run_time or utc_now(), strict)
        process_batch(batch)
        if batch_id is not None:
            batch.record(batch_id)
        commit = batch.commit
        commit_json = json.dumps(asdict(commit), indent=1)
        if not storage.write_text_atomically(
            self.spark, self._commit_file(commit.number), commit_json
        ):
            raise ConcurrentCommitError(
                f"commit {commit.number} of {self.root} already exists"
            )
        log.info("commit %d of %s: %s", commit.number, self.root, commit.counts)
        self._update_catalog(commit)
        return Snapshot(self.spark, commit)

    def unused_folders(self) -> list[str]:
        """List the folders that belong only to older commits or failed writes.

        They are safe to delete when no job is running and those commits are no longer needed.
        """
        referenced = {
            folder
            for folders in self.snapshot().commit.folders.values()
            for folder in folders
        }

        def list_children(folder: str) -> list[str]:
            return [
                f"{folder}/{name}" for name in storage.list_names(self.spark, folder)
            ]

        table_folders = [
            folder
            for parent in list_children(f"{self.root}/data")
            for folder in list_children(parent)
        ]
        return [
            part
            for folder in table_folders
            for part in _list_part_folders(self.spark, folder)
            if part not in referenced
        ]

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.root}/commits/{commit_number:08d}.json"

    def _newest_number(self) -> int:
        """Find the latest commit number by exponential search, avoiding a full listing.

        This relies on commit numbers having no gaps.
        """

        def is_missing(commit_number: int) -> bool:
            return not storage.exists(self.spark, self._commit_file(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
