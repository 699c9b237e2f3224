"""Array expressions with near-linear cost, to avoid quadratic runtime on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with an associative function, doubling the stride on each pass."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    return let(
        values, lambda bound: aggregate(_doubling_strides(bound), bound, apply_stride)
    )


def search_sorted_floor(sorted_array: Column, value: Column) -> Column:
    """Return the 0-based index of the last element <= `value` in an ascending array, or 0 if there is none."""
    return aggregate(
        reverse(_doubling_strides(sorted_array)),
        lit(0),
        lambda i, stride: when(
            get(sorted_array, i + stride) <= value, i + stride
        ).otherwise(i),
    )


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether an ascending array contains `value` using binary search. Return false if either is null."""
    return coalesce(
        get(sorted_array, search_sorted_floor(sorted_array, value)) == value, lit(False)
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as (start, end, value) structs.

    Offsets are in code points and `end` is exclusive. The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        return zip_with(
            matches,
            when(size(matches) > 0, ends).otherwise(array()),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def _doubling_strides(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the array's length."""
    n_bits = length(F.bin(greatest(size(values), lit(1))))
    return transform(
        sequence(lit(0), n_bits - 1),
        lambda bit: call_function("shiftleft", lit(1), bit),
    )
