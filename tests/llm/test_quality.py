"""Tests for quality metrics and adaptive thresholds. Symbol-heavy texts are intentionally noisy."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pricehouse.llm.quality import drop_low_quality, evaluate_quality
from pricehouse.llm.queries import quality_verdicts
from tests.llm.prose import generate_text, split_words

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    word_chars = len("".join(words))
    n_dup_lines = len(lines) - len(set(lines))
    return [
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    ]


def test_sample_counts_match_reference_and_verdicts_agree_with_labels(
    spark, sample_dir, sample_texts
):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in sample_texts.items():
        assert [
            rows_by_id[doc_id][name] for name in COUNT_COLUMNS
        ] == compute_reference_counts(text)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"]) for label in labels
    ]
    confusion_matrix = Counter(
        (row.kept, quality) for row, quality in labelled_rows if not row.base_failed
    )
    assert confusion_matrix[False, 1] <= 0.01 * confusion_matrix[True, 1]
    assert confusion_matrix[True, 0] <= 0.05 * confusion_matrix[False, 0]


def test_counts_match_reference_for_repetition_and_irregular_whitespace(corpus):
    rng = random.Random(4)
    fragments = ["a ", "b ", "a\n", "😀", "\u00a0", "\r\n", "\x0b", "#", "\n", "<"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(500)]
    for row in evaluate_quality(corpus(texts)).collect():
        assert [row[name] for name in COUNT_COLUMNS] == compute_reference_counts(
            texts[row.doc_id]
        )


def test_base_rules_at_boundary_values(corpus):
    phrase = generate_text(25, "phrase")
    texts = [
        generate_text(49, 1),
        generate_text(50, 2),
        *(f"{phrase} {generate_text(n_words, 3)} {phrase}" for n_words in (50, 49)),
    ]
    rows = sorted(
        evaluate_quality(corpus(texts)).select("doc_id", "base_failed").collect()
    )
    assert [row.base_failed for row in rows] == [True, False, False, True]


def test_thresholds_adapt_per_source_and_fall_back_for_small_groups(corpus):
    def generate_noisy_text(seed):
        return generate_text(80, seed).replace(" ", "* ", 40)

    rows = [(i, generate_text(80, i), "en", "web") for i in range(400)]
    rows += [(1000 + i, generate_noisy_text(i), "en", "code") for i in range(50)]
    rows += [
        (2000 + i, generate_noisy_text(i), "markup", f"site{i % 5}") for i in range(50)
    ]
    rows += [
        (-1, generate_noisy_text(1), "en", "web"),
        (-2, generate_noisy_text(2), "en", "small"),
    ]
    rows += [
        (-3, generate_noisy_text(3), "rare", "web"),
        (-4, generate_text(80, 4).replace(" ", "longer "), "en", "web"),
    ]
    rejected_df = (
        evaluate_quality(corpus(rows)).filter("NOT kept").select("doc_id", "outliers")
    )
    assert dict(rejected_df.collect()) == {
        -1: ["symbols"],
        -2: ["symbols"],
        -3: ["symbols"],
        -4: ["word_length"],
    }


def test_handles_edge_case_inputs(corpus):
    valid_rows = [
        (None, generate_text(60, 1), None, None),
        (2, generate_text(100_000, 2)),
        *[(3, generate_text(60, 3))] * 2,
    ]
    invalid_rows = [
        (None, None, None, None),
        (1, ""),
        (3, "same id, too short"),
        (4, "a " * 100_000),
    ]
    docs = corpus(valid_rows + invalid_rows)
    docs = docs.withColumns(
        {name: F.lit("extra") for name in ("document", "kept", "n_words")}
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        row[:2] for row in valid_rows
    )
    assert [row.kept for row in evaluate_quality(corpus([None, ""])).collect()] == [
        False,
        False,
    ]
    assert drop_low_quality(corpus([])).count() == 0
