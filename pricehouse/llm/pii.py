"""Detect personal data (PII) using built-in Spark functions, in one scan and without a shuffle.

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms
them, and context words raise or lower their score.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.functions.arrays import scan
from pricehouse.llm.columns import bind, text_or_empty

CONTEXT_CHARS = 48
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "dummy",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "sku",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` finds leftmost, non-overlapping matches, and ``confirm`` drops false positives
    without rescanning them. ``score`` is the base score before context adjustment; ``support``
    lists the words that raise it. Only texts that match the cheap prefilter ``hint`` are searched.
    """

    kind: str
    pattern: str
    score: float
    support: tuple[str, ...]
    confirm: Callable[[Column], Column] = lambda match: F.lit(True)
    hint: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    digits = _extract_digits(match)
    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    checksum_valid = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(F.length(digits).between(13, 19), checksum_valid).otherwise(False)


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return F.length(_extract_digits(match)).between(9, 15)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters and passes the ISO 13616 mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    checksum_valid = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    return F.length(compact).between(15, 34) & checksum_valid


def is_social_security_number(match: Column) -> Column:
    """Check that the area, group and serial numbers are in valid US SSN ranges."""
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear
# in the length of a run and stop Java's regex engine from recursing once per repetition.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "e-mail", "email", "mail", "write"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("address", "client", "host", "ip", "server"),
        is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
        is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
        is_phone_number,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.9,
        ("account", "bank", "iban", "transfer"),
        is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.3,
        ("social security", "ssn", "taxpayer"),
        is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``personal_data``: the spans (kind, start, end, score) that score at least ``min_score``.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are ordered by recognizer,
    then by start; spans of different kinds may overlap. With the defaults, validated emails, IP
    addresses, cards, international phone numbers and IBANs are reported regardless of context,
    while social security and local phone numbers need a supporting context word.

    Every row is kept and processed independently, so duplicates are preserved and empty input
    returns no rows. Null or empty texts have no spans, and long texts are scanned in full, in
    linear time. Other columns pass through, nulls included; an existing ``personal_data`` column
    is replaced.
    """
    text = text_or_empty()
    hints = sorted({recognizer.hint for recognizer in recognizers})

    def run_recognizers(hint_matches: Column) -> Column:
        spans_by_kind = (
            F.when(hint_matches[hints.index(r.hint)], _find_spans(text, r))
            for r in recognizers
        )
        return F.flatten(F.array_compact(F.array(*spans_by_kind)))

    spans = bind(F.array(*(text.rlike(hint) for hint in hints)), run_recognizers)
    return docs.withColumn(
        "personal_data", F.filter(spans, lambda span: span.score >= min_score)
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's validated spans, or null if there are none.

    Spark does not return match offsets, so they are computed as a running total of the lengths of
    the matches and the gaps between them.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                _score_context(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(matches[index]), span)

        strides = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        end_offsets = bind(
            strides, lambda lengths: scan(lengths, F.lit(0), operator.add)
        )
        return F.array_compact(F.transform(end_offsets, build_span))

    def locate_if_any_valid(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.exists(matches, recognizer.confirm), spans)

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_if_any_valid
    )


def _score_context(recognizer: Recognizer, before: Column, after: Column) -> Column:
    """Return the context-adjusted score. Context stops at adjacent matches of the same kind."""
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(before, context_chars), F.left(after, context_chars)
    )

    def contains_any(terms: Sequence[str]) -> Column:
        pattern = rf"(?iu)\b(?:{'|'.join(map(re.escape, terms))})\b"
        return context.rlike(pattern).cast("int") if terms else F.lit(0)

    adjustment = POSITIVE_CONTEXT_BONUS * contains_any(
        recognizer.support
    ) - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)
