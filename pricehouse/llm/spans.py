"""Masking of the spans found by the PII and secret scans, using built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricehouse.functions.arrays import scan
from pricehouse.llm.columns import bind


def mask_spans(text: Column, *spans: Column) -> Column:
    """Replace each span of the text with ``[kind]``, given arrays of (kind, start, end).

    Overlapping spans are merged and take the kind of the first, ordered by start, descending length
    and kind. Null text stays null, and null or empty arrays have no effect. The text is split into
    characters once to avoid rescanning a long text for every span.
    """

    def to_sort_key(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(start, (-span.end).alias("longest_first"), kind, end)

    def build_masked_text(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            mask = F.format_string("[%s]", span.kind)
            return F.when(
                span.start >= prev_end, F.concat(slice_text(prev_end, span.start), mask)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat_ws("", F.transform(sorted_spans, build_segment), suffix)

    def mask_if_any(sorted_spans: Column) -> Column:
        max_ends = bind(
            sorted_spans.end,
            lambda ends: scan(ends, F.lit(0), lambda acc, x: F.greatest(acc, x)),
        )
        inputs = F.struct(
            F.split(text, "").alias("characters"), max_ends.alias("covered")
        )
        masked_text = bind(
            inputs, lambda x: build_masked_text(x.characters, sorted_spans, x.covered)
        )
        return F.when(
            text.isNotNull() & (F.size(sorted_spans) > 0), masked_text
        ).otherwise(text)

    all_spans = F.flatten(
        F.array_compact(F.array(*(F.transform(col, to_sort_key) for col in spans)))
    )
    return bind(F.sort_array(all_spans), mask_if_any)
