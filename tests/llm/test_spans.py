"""Tests for masking detected spans. All addresses and secrets are synthetic test data."""

import random

from pyspark.sql import functions as F

from pricehouse.llm.pii import find_personal_data
from pricehouse.llm.secrets import find_secrets
from pricehouse.llm.spans import mask_spans

TEXT_SPANS_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)


def mask_spans_sequentially(text, spans):
    result, cursor = "", 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= cursor:
            result += f"{text[cursor:start]}[{kind}]"
        cursor = max(cursor, end)
    return result + text[cursor:]


def mask_with_spark(spark, rows):
    df = spark.createDataFrame(rows, TEXT_SPANS_SCHEMA)
    return [
        row[0] for row in df.select(mask_spans(F.col("text"), F.col("spans"))).collect()
    ]


def test_nested_adjacent_and_duplicate_spans_match_sequential_masking(spark):
    rng, rows = random.Random(1), []
    for _ in range(300):
        offsets = [sorted(rng.sample(range(21), 2)) for _ in range(rng.randint(0, 4))]
        spans = [
            (rng.choice("xyz"), start, min(end, start + 6)) for start, end in offsets
        ]
        rows.append(("".join(rng.choices("ab é😀\n", k=20)), spans))
    assert mask_with_spark(spark, rows) == [
        mask_spans_sequentially(*row) for row in rows
    ]


def test_masks_pii_and_secret_spans_together(corpus):
    docs = corpus(
        ["😀 write to ann@example.org, token=" + "ab12" * 8 + " ends it", "clean"]
    )
    scanned_df = find_secrets(find_personal_data(docs))
    rows = scanned_df.select(
        mask_spans(scanned_df.text, scanned_df.personal_data, scanned_df.secrets)
    ).collect()
    assert [row[0] for row in rows] == [
        "😀 write to [email], [assign] ends it",
        "clean",
    ]


def test_handles_edge_case_inputs(spark):
    spans = [("x", start, start + 1) for start in range(0, 500_000, 10)]
    rows = [
        (None, None),
        (None, spans[:1]),
        ("", []),
        ("kept", None),
        ("é" * 500_000, spans),
    ]
    assert mask_with_spark(spark, rows) == [
        None,
        None,
        "",
        "kept",
        ("[x]" + "é" * 9) * 50_000,
    ]
    assert mask_with_spark(spark, []) == []
