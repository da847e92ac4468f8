"""Spark expressions for arrays and spans that scale near-linearly with text length.

A span is a struct with `start` and `end`: zero-based code point offsets, with `end` exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    substring,
    transform,
    when,
    zip_with,
)

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def add_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row. A plain projection would be inlined into each filter on its fields.
    """
    field_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    other_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*other_cols, inline(array(struct)))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark has no subexpression elimination inside array functions."""
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute cumulative sums of an array of non-negative numbers, or cumulative maxima with `F.greatest`.

    Each pass doubles the stride. Appending to an array in `aggregate` would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    strides = expr(f"array({', '.join(str(2**power) for power in range(31))})")
    return let(
        values,
        lambda arr: aggregate(
            F.filter(strides, lambda stride: stride < size(arr)), arr, scan_step
        ),
    )


def span(start: Column, end: Column) -> Column:
    """Build a span struct from start and end offsets."""
    return F.struct(start.alias("start"), end.alias("end"))


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract each span's text from a fixed-width UTF-32 copy, since `substring` on a string rescans from the start."""

    def extract_span(utf32: Column, bounds: Column) -> Column:
        span_bytes = substring(
            utf32, bounds.start * 4 + 1, (bounds.end - bounds.start) * 4
        )
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda bounds: extract_span(utf32, bounds)),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge overlapping or adjacent spans and replace each with `replacement`. Text without spans is unchanged."""

    def find_gaps(sorted_spans: Column) -> Column:
        gap_starts = array_prepend(prefix_scan(sorted_spans.end, greatest), 0)
        gaps = zip_with(
            gap_starts, array_append(sorted_spans.start, length(text)), span
        )
        return F.filter(
            gaps,
            lambda gap, i: (i == 0) | (i == size(sorted_spans)) | (gap.start < gap.end),
        )

    replaced = array_join(
        extract_substrings(text, let(sort_array(spans), find_gaps)), replacement
    )
    return when(size(spans) > 0, replaced).otherwise(text)
