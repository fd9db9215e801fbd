"""Distributed prefix sums and row numbers for data too large to sort in one task.

Each window partition runs in a single task, which is a bottleneck when partitions are few or skewed.
Here the ordered rows are split into blocks that are processed in parallel, and only the per-block
totals are accumulated sequentially.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.buckets import range_index
from tableferry.functions.columns import columns
from tableferry.operators.joins import broadcast_if_small, null_safe_join
from tableferry.plans.splits import KeyDistribution
from tableferry.storage.scratch import ScratchSpace, StagedRows

BLOCK_COLUMN = "_block"
POSITION_COLUMN = "_position"
ROWS_PER_BLOCK = 1_000_000
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33


def key_block_index(
    distribution: KeyDistribution, key: Column, rows_per_block: int = ROWS_PER_BLOCK
) -> Column:
    """Return a block index that is non-decreasing in ``key``, with roughly equal key counts per block."""
    num_blocks = max(
        math.ceil(distribution.row_count / rows_per_block),
        distribution.spark.sparkContext.defaultParallelism,
    )
    return range_index(key, distribution.cuts(num_blocks))


def with_prefix_sum(
    df: DataFrame, key: Column, block: Column, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all rows with a smaller ``key``.

    Keys must be unique, and ``block`` must come from :func:`key_block_index`.
    """
    blocked_df = df.withColumns({BLOCK_COLUMN: block, "_value": value})
    preceding_blocks = Window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        blocked_df.groupBy(BLOCK_COLUMN)
        .agg(F.sum("_value").alias("_total"))
        .select(BLOCK_COLUMN, F.sum("_total").over(preceding_blocks).alias("_offset"))
    )
    preceding_rows = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.coalesce("_offset", F.lit(0)) + F.coalesce(
        F.sum("_value").over(preceding_rows), F.lit(0)
    )
    # Safe to broadcast: there is one offset per block, and the size of the key sketch bounds the block count.
    return (
        blocked_df.join(F.broadcast(offsets_df), BLOCK_COLUMN)
        .withColumn(output_col, prefix_sum)
        .drop(BLOCK_COLUMN, "_value", "_offset")
    )


def with_positions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchSpace,
    few_groups: bool = False,
    **metrics: Column,
) -> StagedRows:
    """Add ``POSITION_COLUMN``, the zero-based row number within each group, ordered by ``order_by``.

    Range partitioning spreads skewed groups across partitions, and rows with equal sort keys are split
    by their input partition. The sorted rows are staged because range boundaries are sampled and would
    change if Spark recomputed the sort. The ``metrics`` aggregates are computed during staging. With
    ``few_groups``, the group offsets are also staged and, if small enough, broadcast, so that reading
    the result needs no shuffle.
    """
    sort_cols = columns([*group_by, *order_by])
    partitioned_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .drop("_origin")
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    staged = scratch.stage(sorted_df, **metrics)
    blocked_df = staged.rows.withColumn(BLOCK_COLUMN, F.shiftright("_serial", ROW_BITS))

    preceding_blocks = Window.partitionBy(*columns(group_by)).orderBy(BLOCK_COLUMN)
    preceding_blocks = preceding_blocks.rowsBetween(Window.unboundedPreceding, -1)
    block_stats_df = blocked_df.groupBy(BLOCK_COLUMN, *columns(group_by)).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_serial").alias("_first")
    )
    offset = F.coalesce(F.sum("_rows").over(preceding_blocks), F.lit(0)) - F.col(
        "_first"
    )
    offsets_df = block_stats_df.select(
        BLOCK_COLUMN, *columns(group_by), offset.alias("_shift")
    )
    if few_groups:
        staged_offsets = scratch.stage(offsets_df)
        offsets_df = broadcast_if_small(staged_offsets.rows, staged_offsets.count)
    joined_df = null_safe_join(blocked_df, offsets_df, [BLOCK_COLUMN, *group_by])
    position = (F.col("_serial") + F.col("_shift")).alias(POSITION_COLUMN)
    return replace(staged, rows=joined_df.select(*columns(df.columns), position))
