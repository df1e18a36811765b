"""Quality filters with adaptive limits per language and source, using built-in Spark functions.

A fixed limit on symbols or word length that suits English prose rejects source code or German.
Instead, each (language, source) group gets its limits from quantile sketches of its own documents.
Each task builds partial sketches and only those are merged, so a skewed source costs nothing extra.
The limits lie well outside the quartiles: they reject outliers, not a fixed share of every source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.llm.columns import WORD_PATTERN, bind, text_or_empty, words
from pricehouse.operators.joins import join_null_safe
from pricehouse.sources.storage import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 3
_SKETCH_ACCURACY = 1000
_GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, checked for high (or ``two_sided``) outliers among similar documents.

    ``least_spread`` is a floor on the interquartile range (IQR). Without it, a source in which
    most documents have no symbols would lose every document that has one.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        """Return the signal's value, or null for a text without words."""
        return F.try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.14),
)


@dataclass(frozen=True)
class QualityRules:
    """Global base rules and settings for the adaptive limits.

    Limits lie ``reach`` times the IQR beyond the quartiles. A group with fewer than
    ``min_group_size`` documents falls back to its language's limits, then to the corpus-wide ones.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_group_size: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for every document and flag whether it is kept.

    Returns doc_id, lang, source, the counts from ``compute_text_counts``, ``base_failed``,
    ``outliers`` (the signals outside their limits) and ``kept``. Limits are inclusive and are
    computed from all documents that pass the base rules.

    There is one row per input row, so duplicates are preserved and empty input returns no rows.
    Null or empty texts have no words and fail the base rules; long texts are measured in full. A
    null language or source forms its own group, null ids are preserved, and other columns are
    ignored.
    """
    return _apply_adaptive_limits(
        _compute_quality_metrics(docs, F.col("doc_id"), rules), rules
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, unchanged and with all their columns.

    Rows are materialized with their counts and joined only to the limits, so metrics are computed
    once. No text is shuffled as long as the limits table is small enough for Spark to broadcast.
    """
    metrics = _compute_quality_metrics(docs, F.struct("*").alias("document"), rules)
    return (
        _apply_adaptive_limits(metrics.filter("NOT base_failed"), rules)
        .filter("kept")
        .select("document.*")
    )


def _compute_quality_metrics(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    """Return ``passthrough``, lang, source, the text counts and ``base_failed``."""
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    counts = docs.select(
        passthrough,
        *_GROUP_KEYS,
        F.inline(F.array(compute_text_counts(text_or_empty()))),
    )
    return counts.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def _apply_adaptive_limits(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``outliers`` and ``kept``, using limits computed from the same rows."""
    metrics, _ = materialize(metrics, "quality")
    # Sketches depend on merge order, so materialize the limits to give every task the same values.
    limits, _ = materialize(compute_adaptive_limits(metrics, rules), "limits")

    def flag_outlier(signal: Signal) -> Column:
        bounds = F.col("limits")[signal.name]
        return F.when(~signal.ratio().between(bounds.low, bounds.high), signal.name)

    return (
        join_null_safe(metrics, limits, _GROUP_KEYS)
        .withColumn(
            "outliers", F.array_compact(F.array(*map(flag_outlier, rules.signals)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .drop("limits")
    )


def compute_adaptive_limits(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each signal's low and high ``limits`` per lang and source.

    Limits are null if no document passes the base rules.
    """
    base_passed = ~F.col("base_failed")

    def compute_iqr_bounds(signal: Signal) -> Column:
        quartiles = F.percentile_approx(
            F.when(base_passed, signal.ratio()), [0.25, 0.75], _SKETCH_ACCURACY
        )
        margin = rules.reach * F.greatest(
            quartiles[1] - quartiles[0], F.lit(signal.least_spread)
        )
        low = quartiles[0] - margin if signal.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high")).alias(
            signal.name
        )

    by_source, by_language, overall = 0, 1, 3
    is_eligible = (F.count_if(base_passed) >= rules.min_group_size) | (
        F.grouping_id() == overall
    )
    levels = metrics.rollup(*_GROUP_KEYS).agg(
        F.grouping_id().alias("level"),
        F.when(is_eligible, F.struct(*map(compute_iqr_bounds, rules.signals))).alias(
            "limits"
        ),
    )
    levels, _ = materialize(levels, "sketches")

    def select_level(grouping_id: int, name: str, *keys: str) -> DataFrame:
        return levels.filter(F.col("level") == grouping_id).select(
            *keys, F.col("limits").alias(name)
        )

    groups = join_null_safe(
        select_level(by_source, "own", *_GROUP_KEYS),
        select_level(by_language, "wider", "lang"),
        ["lang"],
    )
    effective_limits = F.coalesce(
        "own", "wider", select_level(overall, "widest").scalar()
    )
    return groups.select(*_GROUP_KEYS, effective_limits.alias("limits"))


def compute_text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    Fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines
    containing a word), ``n_dup_lines`` (those that duplicate an earlier line) and
    ``n_repeat_words`` (words in any trigram that occurs more than once).
    """

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(tokens),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        words(text),
        lambda tokens: bind(
            lines_with_words, lambda lines: build_counts(tokens, lines)
        ),
    )


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Each n-gram is encoded as one long (hash in the upper 32 bits, position in the lower), which
    sorts far faster than text. The few that share a hash are then compared by their words, so the
    count is exact.
    """
    last_start = F.size(tokens) - _NGRAM_SIZE

    def encode_ngram(start: Column) -> Column:
        ngram_hash = F.hash(*(tokens[start + offset] for offset in range(_NGRAM_SIZE)))
        return F.shiftleft(ngram_hash.cast("long"), 32) + start

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(0xFFFFFFFF).cast("int")
        phrase = F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(_NGRAM_SIZE))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    encoded_ngrams = F.transform(F.sequence(F.lit(0), last_start), encode_ngram)
    candidates = _find_key_collisions(
        encoded_ngrams, lambda encoded: F.shiftright(encoded, 32)
    )
    repeats = _find_key_collisions(
        F.transform(candidates, decode_ngram), lambda item: item.phrase
    )
    positions = F.transform(
        repeats.start, lambda start: F.sequence(start, start + _NGRAM_SIZE - 1)
    )
    return F.when(
        last_start > 0, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _find_key_collisions(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key. Their natural sort order must be by key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def matches_adjacent(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, matches_adjacent)

    return bind(F.sort_array(items), filter_duplicates)
