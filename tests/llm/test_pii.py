"""Tests for PII detection. All addresses and numbers are synthetic test data."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from pricehouse.llm.pii import find_personal_data
from pricehouse.llm.queries import personal_data_report


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def _passes_luhn_check(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(_extract_digits(m)) <= 19
        and _passes_luhn_check(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_pii(corpus, texts, **options):
    return [
        row.personal_data
        for row in find_personal_data(corpus(texts), **options).collect()
    ]


def test_report_matches_regex_reference(spark, sample_dir, sample_texts):
    report = personal_data_report(spark, sample_dir).collect()
    assert len(report) == len(sample_texts) and any(row.n_card for row in report)
    for row in report:
        spans = find_reference_spans(sample_texts[row.doc_id])
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]


def test_dense_and_adjacent_spans_match_regex_reference(corpus):
    fragments = [
        *"@@..--_+ ()aé😀\n",
        "b.c",
        "0",
        "25",
        "256",
        "1.2.3.4",
        "4111 1111 1111 1111",
    ]
    fragments += ["x@y.z", "+1 555 0100", "version", "000255"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)]
    for text, spans in zip(texts, detect_pii(corpus, texts)):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_DETECTORS
        ] == find_reference_spans(text), text


def test_cards_and_ibans_require_valid_checksums(corpus):
    texts = [
        "4111-1111-1111-1111",
        "4111-1111-1111-1112",
        "GB82 WEST 1234 5698 7654 32",
    ]
    texts += ["GB83 WEST 1234 5698 7654 32", "NO9386011117947"]
    kinds = [{span.kind for span in spans} for spans in detect_pii(corpus, texts)]
    assert kinds == [{"card"}, set(), {"iban"}, set(), {"iban"}]


def test_context_keywords_adjust_confidence_score(corpus):
    texts = [
        "10.0.0.1",
        "Server 10.0.0.1",
        "version 10.0.0.1",
        "server" + " " * 60 + "10.0.0.1",
    ]
    texts += [
        "123-45-6789",
        "SSN: 123-45-6789",
        "SSN: 666-45-6789",
        "(202) 555-0143 is my phone",
    ]
    scores = [[span.score for span in spans] for spans in detect_pii(corpus, texts)]
    assert scores == [[0.7], [1.0], [0.5], [0.7], [], [0.65], [], [0.65]]
    assert detect_pii(corpus, ["version 10.0.0.1"], min_score=0.6) == [[]]


def test_long_repetitive_texts_are_fully_scanned(corpus):
    prefixes = [
        "a" * 400_000,
        "7" * 400_000,
        "1 " * 200_000,
        "q@" + "r." * 200_000 + "s",
        "a@b.c " * 20_000,
    ]
    spans_per_doc = detect_pii(corpus, [prefix + " ; x@y.org" for prefix in prefixes])
    assert [len(spans) for spans in spans_per_doc] == [1, 1, 1, 2, 20_001]
    assert [spans[-1].start for spans in spans_per_doc] == [
        len(prefix) + 3 for prefix in prefixes
    ]


def test_handles_edge_case_inputs(corpus):
    docs = corpus([(None, None, None, None), (1, ""), (2, "a@b.c"), (2, "a@b.c")])
    docs = docs.withColumns(
        {"personal_data": F.lit(1), "kind": F.lit("kept"), "score": F.lit(0)}
    )
    actual = [
        (len(row.personal_data), row.kind) for row in find_personal_data(docs).collect()
    ]
    assert actual == [(0, "kept")] * 2 + [(1, "kept")] * 2
    assert find_personal_data(corpus([])).count() == 0
