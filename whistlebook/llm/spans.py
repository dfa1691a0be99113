"""Spark SQL helpers for text spans: structs of `kind`, `start` and exclusive `end`, as 0-based code point offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from whistlebook.functions.nested import struct_of, bind_once

# Indexing by code point scans from the start of the string, so long texts are split into pages for repeated lookups.
_PAGE_CHARS = 4096


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, computed in O(log n) passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, add_shifted)

    return bind_once(numbers.cast("array<int>"), scan)


def regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of `start`, `end` and `value`.

    The pattern must never produce an empty match.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        spans = F.zip_with(
            ends,
            values,
            lambda end, value: struct_of(
                start=end - F.length(value), end=end, value=value
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in brackets. Overlapping spans are merged and take the first span's kind."""

    def mask(merged_spans: Column) -> Column:
        def build_masked_text(pages: Column) -> Column:
            def render_segment(span: Column, i: Column) -> Column:
                prefix = _paged_substring(
                    pages,
                    F.coalesce(F.get(merged_spans, i - 1).end, F.lit(0)),
                    span.start,
                )
                return F.concat(prefix, F.lit("["), F.upper(span.kind), F.lit("]"))

            suffix = F.substr(text, F.element_at(merged_spans, -1).end + 1)
            return F.concat(
                F.array_join(F.transform(merged_spans, render_segment), ""), suffix
            )

        return bind_once(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0),
            build_masked_text,
        )

    return bind_once(
        spans,
        lambda arr: F.when(
            F.size(arr) > 0, bind_once(_merge_overlapping_spans(arr), mask)
        ).otherwise(text),
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping spans into disjoint ones. With starts and ends sorted independently, the n-th end closes a
    merged span if and only if it is at or before the next start."""

    def merge(bounds: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return F.coalesce(
                F.get(bounds.ends, i) <= F.get(bounds.starts, i + 1).start, F.lit(True)
            )

        first_spans = F.filter(bounds.starts, lambda _, i: has_gap_after(i - 1))
        ends = F.filter(bounds.ends, lambda _, i: has_gap_after(i))
        return F.zip_with(
            first_spans,
            ends,
            lambda first, end: struct_of(kind=first.kind, start=first.start, end=end),
        )

    starts = F.sort_array(
        F.transform(spans, lambda span: struct_of(start=span.start, kind=span.kind))
    )
    return bind_once(struct_of(starts=starts, ends=F.sort_array(spans.end)), merge)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    first, last = (F.floor(offset / _PAGE_CHARS).cast("int") for offset in (start, end))
    return F.substr(
        F.array_join(F.slice(pages, first + 1, last - first + 1), ""),
        start % _PAGE_CHARS + 1,
        end - start,
    )
