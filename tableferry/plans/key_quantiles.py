"""Quantiles for single-column and composite keys of any orderable type."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    TimestampType,
)

from tableferry.operators.ordering import POSITION_COLUMN, with_positions
from tableferry.plans.splits import SAMPLES_PER_RANGE, KeyDistribution
from tableferry.storage.scratch import scratch_space


def key_quantiles(keys_df: DataFrame, num_ranges: int) -> list[list[int | str | None]]:
    """Return the ascending split points that divide ``keys_df`` into ``num_ranges`` ranges of similar size.

    Each split point is the first key of a range other than the first. Duplicate keys may yield fewer split points.
    Keys are compared column by column, nulls first, so a skewed value is split on the subsequent columns.
    Integers are returned unchanged and other values as Spark SQL literals. A single integer column uses a
    quantile sketch. Other keys are sampled, so range sizes deviate from the target by about 7%. The sample is
    sorted on the cluster, and only the split points are collected to the driver.
    """
    if num_ranges < 2:
        return []
    keys_df = keys_df.toDF(*(f"key_{index}" for index in range(len(keys_df.columns))))
    if len(keys_df.columns) == 1 and isinstance(
        keys_df.schema[0].dataType, IntegralType
    ):
        return [
            [boundary]
            for boundary in KeyDistribution.of(keys_df, F.col("key_0")).cuts(num_ranges)
        ]
    fraction = min(num_ranges * SAMPLES_PER_RANGE / max(keys_df.count(), 1), 1.0)
    with scratch_space(keys_df.sparkSession) as scratch:
        sample = with_positions(
            scratch.stage(keys_df.sample(fraction, seed=0)).rows,
            [],
            keys_df.columns,
            scratch,
        )
        boundaries_df = sample.rows.where(
            f"{POSITION_COLUMN} > 0 AND {POSITION_COLUMN} * {num_ranges} % {max(sample.count, 1)} < {num_ranges}"
        )
        boundary_rows = boundaries_df.select(
            POSITION_COLUMN,
            *(
                _sql_literal(F.col(field.name), field.dataType)
                for field in keys_df.schema
            ),
        ).collect()
    return [
        list(boundary)
        for boundary, _ in itertools.groupby(row[1:] for row in sorted(boundary_rows))
    ]


def _sql_literal(value: Column, data_type: DataType) -> Column:
    """Format a value as a SQL literal that is safe for any string and independent of the session time zone."""
    if isinstance(data_type, IntegralType):
        return value
    if isinstance(data_type, TimestampType):
        return F.concat(
            F.lit("timestamp_micros("), F.unix_micros(value).cast("string"), F.lit(")")
        )
    if isinstance(data_type, (StringType, BinaryType)):
        prefix, encoded = "CAST(X'", F.hex(value)
    else:
        prefix = "CAST('"
        encoded = F.replace(value.cast("string"), F.lit("'"), F.lit(r"\'"))
    return F.concat(F.lit(prefix), encoded, F.lit(f"' AS {data_type.simpleString()})"))
