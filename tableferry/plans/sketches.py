"""Tree aggregation for building sketches over inputs with many partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column, columns

PARTITIONS_PER_MERGE = 512


class MergeableAggregate(NamedTuple):
    """A partial aggregate expression and the function that merges its results."""

    build: Column
    merge: Callable[[Column], Column]


def count_aggregate(value: Column) -> MergeableAggregate:
    return MergeableAggregate(
        F.count(value), lambda counts: F.coalesce(F.sum(counts), F.lit(0))
    )


def tree_aggregate(
    df: DataFrame, group_by: Sequence[str] = (), **aggregates: MergeableAggregate
) -> DataFrame:
    """Compute the named aggregates per group, or over all rows, using a two-level merge.

    By default Spark sends every task's sketch to a single task. With a million input partitions and
    sketches of a few hundred kilobytes, that task would be the job's bottleneck.
    """
    merge_bucket = (F.spark_partition_id() % PARTITIONS_PER_MERGE).alias("_merger")
    partial_aggs = [
        aggregate.build.alias(name) for name, aggregate in aggregates.items()
    ]
    final_aggs = [
        aggregate.merge(column(name)).alias(name)
        for name, aggregate in aggregates.items()
    ]
    return (
        df.groupBy(*columns(group_by), merge_bucket)
        .agg(*partial_aggs)
        .groupBy(*columns(group_by))
        .agg(*final_aggs)
    )
