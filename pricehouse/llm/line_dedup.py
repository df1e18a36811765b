"""Deduplicate runs of consecutive lines across the corpus using winnowing.

1. Each window (the shortest run starting at a line that meets the threshold) selects its minimum
   line hash as a fingerprint. A repeated run contains a full window, so all its occurrences share
   a fingerprint.
2. Positions are joined on the fingerprint, and those with no other match are discarded.
3. Matches are extended left and right. Pairwise extension would be quadratic for a frequent line,
   so each position is extended independently and identical extensions are grouped in one
   aggregation.
4. Extensions that also occur earlier are removed. Overlapping extensions cover the full run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.functions.names import make_unique_name
from pricehouse.llm.columns import (
    WHITE_SPACE,
    WORD_PATTERN,
    WORD_SEPARATOR_PATTERN,
    bind,
    text_or_empty,
)
from pricehouse.operators.joins import join_null_safe
from pricehouse.sources.storage import materialize

_DOCUMENT_KEYS = ["doc_id", "content"]


@dataclass(frozen=True)
class RunThreshold:
    """Minimum run size for deduplication: either ``min_lines`` lines or ``min_words`` words."""

    min_lines: int = 3
    min_words: int = 50

    def holds_for(self, run: Column) -> Column:
        """Check whether an array of hashed lines meets the threshold."""
        n_words = F.aggregate(run, F.lit(0), lambda total, line: total + line.words)
        return (F.size(run) >= self.min_lines) | (n_words >= self.min_words)


def remove_repeated_runs(
    docs: DataFrame,
    threshold: RunThreshold = RunThreshold(),
    report_col: str = "removed_lines",
) -> DataFrame:
    """Remove runs of lines from ``text`` that meet the threshold and occur earlier in the corpus.

    Occurrences are ordered by doc_id (nulls first), then by position in the text, so the first
    occurrence of a line is always kept. Lines are trimmed and compared by a 64-bit hash. Blank
    lines do not break a run and are removed with it. ``report_col`` is added or replaced, and lists
    the zero-based numbers of the removed lines.

    All rows and other columns are preserved, and empty input returns no rows. Null and empty texts
    are unchanged, and long texts are not truncated. Rows with the same id and text are treated as
    one document and get the same result; different texts with the same id are ordered by hash.
    """
    hash_col = make_unique_name("content", [*docs.columns, report_col])
    # This side grows with the corpus, so never broadcast it. A shuffle hash join avoids a sort.
    repeated_lines = (
        find_repeated_lines(docs, threshold)
        .toDF("doc_id", hash_col, report_col)
        .hint("shuffle_hash")
    )
    keyed_docs = docs.drop(report_col).withColumn(hash_col, F.xxhash64("text"))

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(report_col)
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    deduplicated_text = F.when(
        F.isnotnull(report_col), bind(F.split("text", "\n"), join_remaining_lines)
    )
    updates = {
        "text": deduplicated_text.otherwise(F.col("text")),
        report_col: F.coalesce(report_col, F.array().cast("array<int>")),
    }
    return (
        join_null_safe(keyed_docs, repeated_lines, ["doc_id", hash_col], "left")
        .withColumns(updates)
        .drop(hash_col)
    )


def drop_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Apply ``remove_repeated_runs``, dropping the report column and rows that lost every word."""
    report_col = make_unique_name("removed_lines", docs.columns)
    deduplicated = remove_repeated_runs(docs, threshold, report_col)
    return deduplicated.filter(
        (F.size(report_col) == 0) | F.col("text").rlike(WORD_PATTERN)
    ).drop(report_col)


def find_repeated_lines(docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return (doc_id, content, numbers) for each document with repeated lines.

    ``content`` is the hash of the text, and ``numbers`` lists the line numbers to remove.
    """
    lines = F.col("lines")
    hashed_docs = docs.select(
        "doc_id",
        F.xxhash64("text").alias("content"),
        _hash_lines(threshold).alias("lines"),
    )
    hashed_docs, _ = materialize(hashed_docs, "lines")

    fingerprints = hashed_docs.select(
        *_DOCUMENT_KEYS, F.inline(_select_fingerprints(lines, threshold))
    )
    duplicate_hashes = (
        fingerprints.groupBy("hash").count().filter("count > 1").select("hash")
    )
    matches = join_null_safe(fingerprints, duplicate_hashes, ["hash"], "left_semi")
    matches_by_doc = matches.groupBy(_DOCUMENT_KEYS).agg(
        F.collect_set("position").alias("matches")
    )

    runs = join_null_safe(hashed_docs, matches_by_doc, _DOCUMENT_KEYS).select(
        *_DOCUMENT_KEYS, F.inline(_extend_matches(lines, F.col("matches"), threshold))
    )
    runs, _ = materialize(runs, "runs")
    location = F.struct(*_DOCUMENT_KEYS, "first")
    first_occurrences = (
        runs.groupBy("run")
        .agg(F.min(location).alias("origin"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicate_runs = join_null_safe(
        runs, first_occurrences, ["run"], where=location != F.col("origin")
    )

    line_numbers = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("first", "last")))
    )
    return duplicate_runs.groupBy(_DOCUMENT_KEYS).agg(
        F.sort_array(line_numbers).alias("numbers")
    )


def _hash_lines(threshold: RunThreshold) -> Column:
    """Return (hash, number, words) for each non-blank line, capping ``words`` at ``min_words``."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        n_words = F.size(F.split(line, WORD_SEPARATOR_PATTERN, threshold.min_words))
        fields = (
            F.xxhash64(line).alias("hash"),
            line_number.alias("number"),
            n_words.alias("words"),
        )
        return F.when(line != "", F.struct(*fields))

    lines = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    return F.array_compact(F.transform(lines, build_line_struct))


def _select_fingerprints(lines: Column, threshold: RunThreshold) -> Column:
    """Select the minimum (hash, position) in each window and deduplicate the results."""

    def find_window_min(_: Column, start: Column) -> Column:
        runs = (
            F.slice(lines, start + 1, size + 1) for size in range(threshold.min_lines)
        )
        window = F.coalesce(*(F.when(threshold.holds_for(run), run) for run in runs))

        def with_position(line: Column, offset: Column) -> Column:
            return F.struct(line.hash.alias("hash"), (start + offset).alias("position"))

        return F.array_min(F.transform(window, with_position))

    # Sort and drop adjacent duplicates, because ``array_distinct`` is quadratic on structs.
    return bind(
        F.sort_array(F.array_compact(F.transform(lines, find_window_min))),
        lambda minima: F.filter(
            minima, lambda item, i: ~item.eqNullSafe(F.get(minima, i - 1))
        ),
    )


def _extend_matches(lines: Column, matches: Column, threshold: RunThreshold) -> Column:
    """Return the hash and line range (run, first, last) of each qualifying run around a match.

    Runs need at most ``min_lines`` lines, or two to span a blank line. Any longer repeat is a union
    of such runs, each containing its own match.
    """

    def build_runs(size: int) -> Column:
        start_ranges = F.transform(
            matches, lambda match: F.sequence(match - size + 1, match)
        )
        starts = F.array_distinct(F.flatten(start_ranges))
        starts = F.filter(starts, lambda start: start.between(0, F.size(lines) - size))
        return F.transform(starts, lambda start: F.slice(lines, start + 1, size))

    def build_run_struct(run: Column) -> Column:
        return F.struct(
            F.xxhash64(run.hash).alias("run"),
            run[0].number.alias("first"),
            F.element_at(run, -1).number.alias("last"),
        )

    runs = F.concat(
        *(build_runs(size + 1) for size in range(max(threshold.min_lines, 2)))
    )
    return F.transform(
        F.filter(runs, lambda run: threshold.holds_for(run)), build_run_struct
    )
