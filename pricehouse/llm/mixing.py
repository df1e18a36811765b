"""Mix sources to target weights with weighted fair queueing, using built-in Spark functions.

Each source is a shuffled queue of its documents, repeated for up to ``max_epochs`` epochs.
A document's virtual finish time is its source's cumulative word count divided by the source's
target. Sorting by finish time interleaves the queues, so the sources stay in proportion throughout
the mix, which is truncated at the budget. Only ids and sizes are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.functions.names import make_unique_name
from pricehouse.llm.columns import WORD_PATTERN, text_or_empty, words
from pricehouse.llm.running_totals import with_running_total
from pricehouse.operators.joins import join_null_safe
from pricehouse.sources.storage import materialize

_DOCUMENT_KEYS = ["doc_id", "source"]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: word ``budget`` (default: corpus size), maximum epochs per source and seed."""

    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_total(sources, "rank", F.lit(1), [F.asc_nulls_last("source")])
    weight = F.lit(list(cycle))[(F.col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def schedule_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each document's positions in the mix, given one (source, weight) row per source.

    Returns doc_id, source, ``size`` in words, the source's ``source_size`` and ``target``, and
    ``positions``: the word offset of each copy of the document in the mix. Documents are never
    split, and the result depends only on the input rows and the seed.

    Null or empty texts have size 0 and are not sampled, nor are sources without a positive weight.
    A null source or id is a regular key. Rows with the same id and source count as one document
    with their sizes summed. Ties in finish time are broken by the shuffled order. Empty input
    returns no rows, and other columns are ignored.
    """
    grouped = _schedule_epochs(docs, weights, config).groupBy(
        *_DOCUMENT_KEYS, "size", "source_size", "target"
    )
    return grouped.agg(F.sort_array(F.collect_list("position")).alias("positions"))


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row containing a word as often as ``schedule_mix`` samples it, with all columns.

    The mix is a prefix of every queue, so one cutoff per source determines which copies to keep.
    No text is shuffled as long as the cutoff table is small enough for Spark to broadcast.
    """
    cutoff_col, epoch_col = (
        make_unique_name(name, docs.columns) for name in ("last_turn", "epoch")
    )

    def queue_sort_key(epoch: Column) -> Column:
        return F.struct(epoch.alias("epoch"), _random_sort_key(config), "doc_id")

    sampled = _schedule_epochs(docs, weights, config).filter(F.isnotnull("position"))
    cutoffs = sampled.groupBy("source").agg(
        F.max(queue_sort_key(F.col("epoch"))).alias(cutoff_col)
    )
    cutoffs, _ = materialize(cutoffs, "cuts")
    epochs = F.filter(
        _epoch_indices(config), lambda epoch: queue_sort_key(epoch) <= F.col(cutoff_col)
    )
    joined = join_null_safe(
        docs.filter(F.col("text").rlike(WORD_PATTERN)), cutoffs, ["source"]
    )
    return joined.withColumn(epoch_col, F.explode(epochs)).drop(cutoff_col, epoch_col)


def _random_sort_key(config: MixConfig) -> Column:
    """Return a seeded hash that randomises document order within a source."""
    return F.xxhash64(F.lit(config.seed), "doc_id").alias("lot")


def _epoch_indices(config: MixConfig) -> Column:
    return F.lit(list(range(config.max_epochs)))


def _schedule_epochs(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per document and ``epoch`` with its mix ``position``, null if not sampled."""
    doc_sizes = docs.groupBy(_DOCUMENT_KEYS).agg(
        F.sum(F.size(words(text_or_empty()))).alias("size")
    )
    doc_sizes = doc_sizes.select("*", _random_sort_key(config))
    doc_sizes, corpus_stats = materialize(doc_sizes, "sizes", size=F.sum("size"))
    budget = (corpus_stats["size"] or 0) if config.budget is None else config.budget

    size = F.col("size")
    queues = with_running_total(
        doc_sizes, "sent", size, ["lot", "doc_id"], per=["source"]
    )
    cumulative_words = F.col("epoch") * F.col("source_size") + F.col("sent")
    schedule = (
        join_null_safe(
            queues,
            allocate_source_budgets(doc_sizes, weights, budget, config.max_epochs),
            ["source"],
        )
        .withColumn("epoch", F.explode(_epoch_indices(config)))
        .withColumn(
            "finish", F.when(size > 0, F.try_divide(cumulative_words, F.col("target")))
        )
    )
    finish_order = [F.asc_nulls_last("finish"), "lot", *_DOCUMENT_KEYS, "epoch"]
    schedule = with_running_total(schedule, "mixed", size, finish_order)

    position = F.when(
        F.isnotnull("finish") & (F.col("mixed") <= budget), F.col("mixed") - size
    )
    return schedule.withColumn("position", position)


def allocate_source_budgets(
    doc_sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Split the budget by weight and return (source, source_size, target).

    Each source is capped at ``max_epochs`` epochs. Any excess is redistributed among the other
    sources until no target exceeds its cap.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = join_null_safe(
        source_sizes, weights.select("source", "weight"), ["source"], "left"
    )
    sources, _ = materialize(weighted, "sources")
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    capacity = F.col("source_size") * max_epochs

    words_per_weight, next_estimate = -1.0, 0.0
    while next_estimate > words_per_weight:
        words_per_weight = next_estimate
        is_capped = capacity <= words_per_weight * weight
        remaining = budget - F.sum(F.when(is_capped, capacity).otherwise(0))
        next_estimate = (
            sources.agg(
                F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
            ).first()[0]
            or 0.0
        )
    target = F.least(capacity.cast("double"), words_per_weight * weight)
    return sources.select("source", "source_size", target.alias("target"))
