"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.llm.jaccard import SimilarityConfig, cluster_documents
from pricehouse.llm.language import fit_dictionaries, identify_language
from pricehouse.llm.line_dedup import remove_repeated_runs
from pricehouse.llm.mixing import assign_cyclic_weights, schedule_mix
from pricehouse.llm.packing import ID_BYTES, pack_documents
from pricehouse.llm.pii import find_personal_data
from pricehouse.llm.quality import evaluate_quality
from pricehouse.llm.search import quantise, top_inner_products
from pricehouse.llm.secrets import find_secrets
from pricehouse.llm.tokens import Vocabulary
from pricehouse.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_words,
)
from pricehouse.sources.storage import table_path

# Crawl policy: allow and block rules by host and path prefix.
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and any extra columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary for sequence packing. The directory defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary.from_file(path, end_id=1, by_word=True)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP address, card and phone counts, and all detected spans."""
    detections = find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(
        detections, "personal_data", ["email", "ip", "card", "phone"]
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret assignment, access key and hex string counts, and all spans."""
    detections = find_secrets(read_documents(spark, data_dir))
    return _build_span_report(detections, "secrets", ["assign", "access", "hex"])


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of up to 2,048 tokens and return each piece's location."""
    docs = read_documents(spark, data_dir)
    return build_piece_manifest(
        pack_documents(docs, load_training_vocabulary(tokenizer_dir))
    ).drop("ids")


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``ids`` and their CRC-32."""
    byte_offset, byte_length = (
        (F.col(name) * ID_BYTES).cast("int") for name in ("offset", "length")
    )
    ids = F.substring("ids", byte_offset + 1, byte_length)
    return sequences.select("*", F.inline("pieces")).select(
        *("doc_id", "start", "length", F.crc32(ids).alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "context", "step_id", ids.alias("ids")),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, labelled_urls: str | None = None
) -> DataFrame:
    """Allow or block each page by the crawl rules, falling back to a spam model if none matches.

    The model is trained on ``labelled_urls``, the path to a Parquet table of (url, verdict). If
    omitted, it is trained on the pages that can be labelled from a spam keyword list.
    """
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    labelled = (
        spark.read.parquet(labelled_urls) if labelled_urls else label_by_words(pages)
    )
    return classify_urls(pages, URL_RULES, fit_url_model(labelled)).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, including repeats."""
    docs = read_documents(spark, data_dir)
    copies = F.size("positions")
    return schedule_mix(docs, assign_cyclic_weights(docs)).select(
        *(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * copies).alias("taken"),
        ),
        *("source", copies.alias("copies")),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    config = SimilarityConfig(width=4, threshold=Fraction(85, 100))
    return cluster_documents(read_documents(spark, data_dir), config)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, whether it is kept, and the limits it violates."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", F.array_join("outliers", ",").alias("outliers")),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 75% of the corpus and holding out the rest.

    ``lang_pred`` is the closest language and ``score`` its margin. ``lang_accepted`` is the same
    language, or ``und`` if the margin is too small to be reliable.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    dictionaries = fit_dictionaries(docs.filter(~F.col("held_out")))
    return identify_language(docs, dictionaries).selectExpr(
        *(
            "doc_id",
            "held_out",
            "language.closest AS lang_pred",
            "language.margin AS score",
        ),
        "language.label AS lang_accepted",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each text and report which lines were removed."""
    return remove_repeated_runs(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        F.concat_ws(",", F.col("removed_lines").cast("array<string>")).alias(
            "removed_lines"
        ),
    )


def _build_span_report(
    detections: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a digest of the ``base_kinds`` spans, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    counts = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, format_spans(F.col(spans_col)).alias("spans")
    )
