"""Exact bucketing of keys into ranges and timestamps into periods, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to floating point."""
    truncated = F.call_function("div", dividend, F.lit(divisor))
    return truncated - (dividend % divisor < 0).cast("long")


def period_index(timestamp: Column, seconds: int) -> Column:
    """Return the number of full periods of length ``seconds`` between the epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def period_start(timestamp: Column, seconds: int) -> Column:
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def to_utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array, sent to the JVM as a single string literal regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def range_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Return the zero-based index of the range containing ``key``. Each ascending boundary starts a new range."""
    return composite_range_index([key], [[boundary] for boundary in boundaries])


def composite_range_index(
    key_cols: Sequence[Column], boundaries: Sequence[Sequence[int]]
) -> Column:
    """Return the :func:`range_index` of a composite integer key, compared lexicographically.

    Uses binary search, so thousands of ranges cost about a dozen comparisons per row.
    """
    if not boundaries:
        return F.lit(0)
    bound_arrays = [long_array_literal(values) for values in zip(*boundaries)]

    def is_at_or_above_boundary(index: Column) -> Column:
        *prefix, (value, bound) = [
            (value, F.try_element_at(arr, index))
            for value, arr in zip(key_cols, bound_arrays)
        ]
        condition = value >= bound
        for value, bound in reversed(prefix):
            condition = (value > bound) | (value == bound) & condition
        return condition

    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    return F.aggregate(
        F.expr(f"array({strides})"),
        F.lit(0),
        lambda acc, stride: F.when(
            is_at_or_above_boundary(acc + stride), acc + stride
        ).otherwise(acc),
    )
