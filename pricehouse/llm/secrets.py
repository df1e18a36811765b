"""Credential detection with one combined automaton, in a single scan and without a shuffle.

All rules are compiled into a single transition table, so the cost per byte is independent of the
number of rules. The automaton scans the text once, backwards, and marks where matches start. Only
the matches themselves are read again, to find their ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehouse.llm.automaton import SEPARATOR, compile_matcher, compile_start_finder
from pricehouse.llm.buffers import slice_by_bytes
from pricehouse.llm.columns import text_or_empty

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class SecretRule:
    """A rule matching the prefix ``lead`` followed by a ``value`` of at least ``min_value_bytes``.

    A match with a shorter value is discarded, and the rule's search resumes after it.
    """

    kind: str
    lead: str
    value: str
    min_value_bytes: int = 0


_PRIVATE_KEY_LABEL_PATTERN = "([A-Z]+ )?PRIVATE KEY( BLOCK)?-----"

# Assignments, long hexadecimal strings, and the published formats of common tokens and keys.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]+",
        6,
    ),
    SecretRule("access", "AKIA", "[A-Z0-9]+", 16),
    SecretRule("hex", "", "[0-9a-f]{24,}"),
    SecretRule("github", "gh[oprsu]_", "[A-Za-z0-9]+", 36),
    SecretRule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    SecretRule("stripe", "[rs]k_live_", "[A-Za-z0-9]+", 24),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]+", 16),
    SecretRule(
        "private_key",
        "-----BEGIN ",
        f"{_PRIVATE_KEY_LABEL_PATTERN}((-?[^-])*-----END {_PRIVATE_KEY_LABEL_PATTERN})?",
    ),
)


class SecretScanner:
    """Scans texts for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        patterns = [f"{rule.lead}(?:{rule.value})" for rule in rules]
        self.rules = rules
        self.start_finder = compile_start_finder(patterns)
        self.matchers = [compile_matcher(pattern) for pattern in patterns]
        self.leads = [compile_matcher(rule.lead) for rule in rules]
        if self.start_finder.accepts[self.start_finder.start]:
            raise ValueError("a rule matches the empty text")

    def scan(self, texts: Sequence[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return (kind, start, end) for the secrets in each UTF-8 text, as code point offsets."""
        data = bytes([SEPARATOR]).join(texts)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
        spans = [[] for _ in texts]
        for start, rule_idx, end in sorted(self._matches(data)):
            row = text_offsets.searchsorted(start, "right") - 1
            offsets = np.array([text_offsets[row], start, end])
            base, char_start, char_end = (
                offsets - continuations.searchsorted(offsets)
            ).tolist()
            spans[row].append(
                (self.rules[rule_idx].kind, char_start - base, char_end - base)
            )
        return spans

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield each rule's non-overlapping leftmost-longest matches: (start, rule index, end)."""
        rule_masks = self.start_finder.accepts_after(data[::-1])[::-1]
        starts = np.flatnonzero(rule_masks != 0)
        for rule_idx, rule in enumerate(self.rules):
            end = 0
            for start in starts[rule_masks[starts] >> rule_idx & 1 == 1].tolist():
                if start >= end:
                    end = self.matchers[rule_idx].longest_match(data, start)
                    if (
                        end - self.leads[rule_idx].longest_match(data, start)
                        >= rule.min_value_bytes
                    ):
                        yield start, rule_idx, end


_get_cached_scanner = lru_cache(maxsize=4)(SecretScanner)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column of matched (kind, start, end) spans, including rule prefixes.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by start, then by
    rule order; spans of different kinds may overlap.

    Every row is kept and scanned independently, so duplicates are preserved and empty input gives
    empty output. Null or empty text has no spans, and long text is not truncated. Other columns
    pass through, nulls included; an existing ``secrets`` column is replaced.
    """
    scanner = _get_cached_scanner(tuple(rules))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan_for_secrets(texts: pa.Array) -> pa.Array:
        batches = (
            scanner.scan(texts[row_slice].to_pylist())
            for row_slice in slice_by_bytes(texts)
        )
        return pa.array([spans for batch in batches for spans in batch], _SPANS_TYPE)

    return docs.withColumn("secrets", scan_for_secrets(text_or_empty().cast("binary")))
