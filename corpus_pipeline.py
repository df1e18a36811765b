"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, including extra ones. Empty input produces empty output. See
the operators' docstrings for how nulls, long texts, ties and duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR TARGET
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.llm.jaccard import drop_near_duplicates
from pricehouse.llm.line_dedup import drop_repeated_runs
from pricehouse.llm.mixing import assign_cyclic_weights, mix_documents
from pricehouse.llm.packing import pack_documents
from pricehouse.llm.quality import drop_low_quality
from pricehouse.llm.queries import (
    build_piece_manifest,
    read_documents,
    load_training_vocabulary,
)
from pricehouse.llm.stages import run_stages
from pricehouse.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, drop documents with no words left, and recompute ``n_chars``."""
    deduplicated = drop_repeated_runs(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights, preserving its id."""
    return mix_documents(docs, assign_cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates. Return one row per piece with its position and ids."""
    return build_piece_manifest(pack_documents(docs, load_training_vocabulary()))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, target: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each to Parquet, and return the final output.

    Outputs are written under ``target``, so a rerun resumes after the last completed stage.
    Without a target, they stay in the shared scratch directory until the application ends.
    """
    *_, pieces = run_stages(
        STAGES, read_documents(spark, sf_dir), sf_dir, target
    ).values()
    return pieces


def main() -> None:
    """Run or resume the pipeline from the command line, and print each stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="the folder that gets one table per stage")
    args = parser.parse_args()
    docs = read_documents(build_session(), args.data_dir)
    results = run_stages(STAGES, docs, args.data_dir, args.target)
    for name, df in {"documents": docs, **results}.items():
        print(f"{name}: {df.count():,} rows")


if __name__ == "__main__":
    main()
