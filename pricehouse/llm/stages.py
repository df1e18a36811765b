"""Checkpointed execution of corpus stages, so an interrupted run loses at most one stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.sources import storage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    target: str | None = None,
) -> dict[str, DataFrame]:
    """Run the stages in order, checkpointing each to Parquet, and return their outputs by name.

    Outputs are written atomically under ``target``, and existing outputs are reused. A target
    initialized with different stages, or different input files than ``docs`` reads, is rejected.
    Changes inside a stage are not detected, so use a new target after changing its settings.
    """
    spark = docs.sparkSession
    folder = (
        target.rstrip("/") if target else storage.create_scratch_folder(spark, "stages")
    )
    if target:
        _claim_target_folder(
            spark,
            folder,
            " ".join([_files_digest(docs), *(name for name, _ in stages)]),
        )

    def checkpoint_stage(name: str, stage: Stage, df: DataFrame) -> DataFrame:
        def write(staging_path: str) -> None:
            stage(spark, df, data_dir).write.parquet(staging_path)

        path = storage.table_path(folder, name)
        storage.write_atomically(spark, path, write)
        return spark.read.parquet(path)

    results = {}
    for name, stage in stages:
        docs = results[name] = checkpoint_stage(name, stage, docs)
    return results


def _files_digest(docs: DataFrame) -> str:
    """Hash the input files' paths, sizes and modification times without reading data columns."""
    metadata = docs.metadataColumn("_metadata")
    digest = F.xxhash64(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    )
    files_df = docs.select(digest.alias("file")).distinct()
    return str(files_df.agg(F.bit_xor("file")).first()[0] or 0)


def _claim_target_folder(spark: SparkSession, folder: str, run_signature: str) -> None:
    path = f"{folder}/run.txt"
    storage.write_text_atomically(spark, path, run_signature)
    if storage.read_text(spark, path) != run_signature:
        raise ValueError(
            f"{folder} holds a run over other documents or stages; take a new target"
        )
