"""Exports with a specific layout: balanced files, or partitions by column, day or predicate result."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tableferry.functions.buckets import range_index, to_utc_date
from tableferry.functions.columns import column
from tableferry.jobs.transfer import export_rows
from tableferry.operators.compare import compare_checksums, group_checksums
from tableferry.operators.filters import parse_predicate
from tableferry.operators.ordering import key_block_index, with_prefix_sum
from tableferry.options import WriteOptions
from tableferry.plans.splits import KeyDistribution
from tableferry.progress import RowCounter, WriteReport
from tableferry.sources.folders import read_folder, overwrite_partitions
from tableferry.storage.files import Location

VERDICT_COLUMN = "verdict"
VERDICT_VALUES = ("true", "false", "unknown")
# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def export_balanced_files(
    df: DataFrame,
    key: str,
    directory: str,
    files: int,
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Export ``files`` files of contiguous key ranges whose row counts differ by at most one.

    ``key`` must be a unique integer column. Only that column is ranked to find the file boundaries,
    and full rows are then shuffled once. Each file is written by a single task, so choose ``files``
    to suit the table size.
    """
    distribution = KeyDistribution.of(df, column(key))
    files = max(1, min(files, distribution.row_count))
    rows_per_file, remainder = divmod(distribution.row_count, files)
    boundary_ranks = [i * rows_per_file + min(i, remainder) for i in range(1, files)]
    block_index = key_block_index(distribution, column(key))
    ranked_df = with_prefix_sum(
        df.select(column(key)), column(key), block_index, F.lit(1), "_rank"
    )
    # Collects only one key per file.
    boundaries = sorted(
        row[key]
        for row in ranked_df.where(F.col("_rank").isin(boundary_ranks)).collect()
    )
    partitioned_df = df.repartitionById(files, range_index(column(key), boundaries))
    return export_rows(
        partitioned_df.sortWithinPartitions(column(key)), directory, options=options
    )


def build_file_manifest(df: DataFrame, key: str) -> DataFrame:
    """Return each file's key range, row count and running total in key order. ``df`` must be read from files."""
    min_key_col = f"first_{key}"
    max_key_col = f"last_{key}"
    file_stats_df = df.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.min(column(key)).alias(min_key_col),
        F.max(column(key)).alias(max_key_col),
        F.count(F.lit(1)).alias("row_count"),
    )
    # The unpartitioned window only processes one row per file.
    window = Window.orderBy(column(min_key_col), "file_name")
    return file_stats_df.select(
        F.row_number().over(window).alias("file_no"),
        "*",
        F.sum("row_count").over(window).alias("rows_so_far"),
    )


def export_partitioned(
    df: DataFrame,
    partition_col: str,
    directory: str,
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Export one partition per value of ``partition_col``, including null.

    The rebalance hint writes each small partition as one file and splits skewed ones across multiple tasks.
    """
    return export_rows(
        df.hint("rebalance", column(partition_col)), directory, [partition_col], options
    )


def export_by_predicate(
    df: DataFrame,
    predicate: str,
    directory: str,
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Split ``df`` into the partitions ``verdict=true``, ``false`` and ``unknown`` in a single pass.

    Exporting a filter and then its negation would lose rows where the predicate is null. All three
    partitions are readable, even when empty.
    """
    predicate_result = F.coalesce(
        parse_predicate(df, predicate).cast("string"), F.lit("unknown")
    )
    spark = df.sparkSession
    with RowCounter(spark, directory, options.report_seconds) as counter:
        with Location(spark, directory).replacement() as staging:
            count = overwrite_partitions(
                df.withColumn(VERDICT_COLUMN, predicate_result),
                str(staging),
                VERDICT_COLUMN,
            )
            for name in {
                f"{VERDICT_COLUMN}={name}" for name in VERDICT_VALUES
            } - staging.listing().keys():
                df.limit(0).write.parquet(str(staging / name))
        return counter.finish(count)


@dataclass(frozen=True)
class DayPartitionChange:
    """The outcome of a refresh for one day partition: ``added``, ``removed``, ``rewritten`` or ``kept``."""

    day: date | None
    action: str
    old_rows: int
    new_rows: int


def day_column_name(timestamp_col: str) -> str:
    return f"{timestamp_col}_day"


def export_by_day(
    df: DataFrame,
    timestamp_col: str,
    directory: str,
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Export one partition per UTC date of ``timestamp_col``."""
    day_col = day_column_name(timestamp_col)
    return export_partitioned(
        df.withColumn(day_col, to_utc_date(column(timestamp_col))),
        day_col,
        directory,
        options,
    )


def refresh_day_partitions(
    df: DataFrame,
    timestamp_col: str,
    directory: str,
    options: WriteOptions = WriteOptions(),
) -> list[DayPartitionChange]:
    """Sync a day-partitioned export with ``df``, modifying only the partitions that differ.

    Partitions are compared by checksum, so only the rows being written are shuffled. An interrupted
    refresh is completed by the next run.
    """
    spark = df.sparkSession
    day_col = day_column_name(timestamp_col)
    existing_df = read_folder(
        spark, directory, StructType([*df.schema, StructField(day_col, DateType())])
    )
    old_checksums, new_checksums = (
        group_checksums(side, to_utc_date(column(timestamp_col)), day_col)
        for side in (existing_df.drop(day_col), df)
    )
    action = (
        F.when(F.col("source_count") == 0, "added")
        .when(F.col("target_count") == 0, "removed")
        .when(F.col("is_equal"), "kept")
        .otherwise("rewritten")
    )
    comparison_df = compare_checksums(old_checksums, new_checksums, day_col).select(
        column(day_col), action, "source_count", "target_count"
    )
    # Collects only one row per partition.
    changes = [DayPartitionChange(*row) for row in comparison_df.collect()]

    def get_partition_values(*actions: str) -> list[str]:
        return [
            str(change.day or NULL_PARTITION)
            for change in changes
            if change.action in actions
        ]

    with RowCounter(spark, directory, options.report_seconds) as counter:
        dated_df = df.withColumn(day_col, to_utc_date(column(timestamp_col)))
        partition_value = F.coalesce(
            column(day_col).cast("string"), F.lit(NULL_PARTITION)
        )
        changed_df = dated_df.where(
            partition_value.isin(get_partition_values("added", "rewritten"))
        )
        count = overwrite_partitions(
            changed_df.hint("rebalance", column(day_col)), directory, day_col
        )
        for removed_day in get_partition_values("removed"):
            (Location(spark, directory) / f"{day_col}={removed_day}").set_aside()
        counter.finish(count)
    return changes
