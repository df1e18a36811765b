"""Tests for compression-based language identification."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from pricehouse.llm.language import fit_dictionaries, identify_language
from pricehouse.llm.queries import language_predictions
from tests.llm.prose import generate_text

LANGUAGE_ALPHABETS = {"front": "abcde", "back": "vwxyz"}


def generate_language_text(lang, n_words, seed):
    """Generate synthetic text from a fixed vocabulary, so words repeat as in natural language."""
    vocabulary = generate_text(200, lang, LANGUAGE_ALPHABETS[lang]).split()
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def labelled_corpus(corpus):
    return corpus(
        [
            (0, generate_language_text(lang, 300, seed), lang)
            for lang in LANGUAGE_ALPHABETS
            for seed in range(10)
        ]
    )


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    rows = [
        (i, generate_text(50, i), "leak" if zlib.crc32(b"%d" % i) % 4 == 2 else "en")
        for i in range(40)
    ]
    corpus(rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in language_predictions(spark, str(tmp_path)).collect()
    } == {"en"}


def test_rejects_low_margin_predictions_and_scores_full_text(corpus):
    front_text = generate_language_text("front", 200, "new")
    texts = [
        front_text.upper(),
        "日本語",
        f"{front_text} {generate_language_text('back', 2000, 'new')}",
    ]
    imbalanced_df = labelled_corpus(corpus).union(
        corpus([(0, generate_language_text("front", 900, "more"), "front")])
    )
    rows = identify_language(corpus(texts), fit_dictionaries(imbalanced_df)).collect()
    assert [row.language.closest for row in rows] == ["front", "front", "back"]
    assert [row.language.label for row in rows] == ["front", "und", "back"]


def test_dictionaries_are_bounded_and_ignore_duplicates(corpus):
    docs = labelled_corpus(corpus)
    dictionaries = fit_dictionaries(docs, excerpts=16)
    assert all(len(sample) <= 16 * 129 for sample in dictionaries.values())
    assert (
        fit_dictionaries(docs.union(docs).repartition(3), excerpts=16) == dictionaries
    )
    with pytest.raises(ValueError, match="languages"):
        fit_dictionaries(docs, max_languages=1)


def test_handles_edge_case_rows(corpus):
    long_text = generate_language_text("front", 300_000, "long")
    docs = corpus(
        [
            (None, None, "a", None),
            (1, "", "b"),
            (2, "12 + 3", "c"),
            *[(3, long_text, None)] * 2,
        ]
    )
    dictionaries = fit_dictionaries(docs.union(labelled_corpus(corpus)))
    assert set(dictionaries) == set(LANGUAGE_ALPHABETS)
    rows = identify_language(
        docs.withColumn("language", F.lit(1)), dictionaries
    ).collect()
    assert [row.language.closest for row in rows] == ["und"] * 3 + ["front"] * 2
    assert fit_dictionaries(corpus([])) == {}
    assert identify_language(corpus(["word"]), {}).first().language == (
        "und",
        0.0,
        "und",
    )
    assert identify_language(corpus([]), dictionaries).collect() == []
