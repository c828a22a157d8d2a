"""Find and replace text spans in near-linear time using built-in array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    nullifzero,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per element inside an array function."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers in O(log n) passes."""

    def scan_step(totals: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - offset), lit(0))),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return bind(numbers, scan)


def build_hash_table(values: Column) -> Column:
    """Hash n values into about sqrt(n) buckets for :func:`hash_table_contains`.

    Spark's own array and map lookups are linear scans.
    """
    num_buckets = sqrt(size(values)).cast("int") + 1
    return transform(
        sequence(lit(0), num_buckets - 1),
        lambda bucket: F.filter(
            values, lambda value: pmod(F.hash(value), num_buckets) == bucket
        ),
    )


def hash_table_contains(table: Column, value: Column) -> Column:
    """Check whether a table from :func:`build_hash_table` contains ``value``."""
    return array_contains(table[pmod(F.hash(value), size(table))], value)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``start``, ``end`` and ``value``."""

    def build_spans(gaps: Column, matches: Column) -> Column:
        ends = prefix_scan(
            transform(matches, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
            ),
        )

    gaps_and_matches = F.array(
        split(text, pattern), regexp_extract_all(text, lit(pattern), 0)
    )
    return bind(gaps_and_matches, lambda pair: build_spans(pair[0], pair[1]))


def outermost_spans(spans: Column) -> Column:
    """Return the spans (``start``, ``end``, ...) not contained in another, sorted by start.

    If several spans cover the same range, the first is kept.
    """

    def drop_nested(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(array_prepend(sorted_spans.end, 0), greatest)
        return bind(
            running_max_ends,
            lambda ends: F.filter(sorted_spans, lambda span, i: span.end > ends[i]),
        )

    return bind(
        array_sort(
            spans, lambda a, b: coalesce(nullifzero(a.start - b.start), b.end - a.end)
        ),
        drop_nested,
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the :func:`outermost_spans` in ``text`` with its ``replacement``."""

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        # UTF-32 gives constant-time access to code points. Prepend a BOM so decoding preserves a leading U+FEFF.
        slice_bytes = substring(utf32, 4 * start + 1, 4 * greatest(end - start, lit(0)))
        return decode(concat(lit(b"\x00\x00\xfe\xff"), slice_bytes), "UTF-32")

    def rewrite(utf32: Column, sorted_spans: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            return concat(
                slice_text(utf32, zeroifnull(get(sorted_spans, i - 1).end), span.start),
                span.replacement,
            )

        suffix = slice_text(utf32, element_at(sorted_spans, -1).end, length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    replaced = bind(
        encode(text, "UTF-32"),
        lambda utf32: bind(outermost_spans(spans), lambda outer: rewrite(utf32, outer)),
    )
    return when(size(spans) == 0, text).otherwise(replaced)
