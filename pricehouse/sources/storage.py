"""Helpers for small files and scratch tables on the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def table_path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_of(uri: str) -> str:
    """Decode a URI reported by Spark and escape glob characters so it matches only that file."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so it resolves the same way from any process."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return sorted, non-hidden names starting with ``prefix``, or [] if ``folder`` is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
    names = (
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path, glob_filter)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. Raise ``FileExistsError`` if the destination exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, destination)
    if file_system.exists(hadoop_path):
        raise FileExistsError(destination)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {destination}")


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> bool:
    """Write to a hidden temporary path, then rename it. Return False if ``path`` already exists."""
    if exists(spark, path):
        return False
    temp_path = f"{path.rpartition('/')[0]}/{unique_name('_draft')}"
    write(temp_path)
    move(spark, temp_path, path)
    return True


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small UTF-8 file using ``write_atomically``."""

    def write(temp_path: str) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    return write_atomically(spark, path, write)


def unique_name(label: str) -> str:
    """Return ``label`` with a random suffix, making it unique across runs and attempts."""
    return f"{label}-{uuid.uuid4().hex[:16]}"


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that the session names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricehouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/pricehouse/{unique_name(label)}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory on shared storage that is deleted when the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, new_checkpoint_path(spark, label)
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def materialize(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Truncate lineage by writing ``rows`` to shared storage and reading them back.

    The copy survives executor loss, and Spark plans later joins with its actual size. Also
    returns the given metrics, and the row count as ``rows``, observed during the write.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = f"{create_scratch_folder(spark, label)}/rows"
    aggregates = [column.alias(name) for name, column in metrics.items()]
    rows.observe(observation, F.count("*").alias("rows"), *aggregates).write.parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path), observation.get
