"""Live monitoring tables for transfers: arrival lag and run progress.

Each is a streaming aggregation whose updated groups are upserted into a small keyed table. Spark
emits the full current value of each group, so replaying a micro-batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.buckets import to_utc_date
from tableferry.functions.columns import column
from tableferry.operators.joins import lookup_join
from tableferry.operators.run_log import compute_period_totals, find_stalls
from tableferry.sources.parquet_table import ParquetTable
from tableferry.storage.scratch import scratch_space
from tableferry.streaming.base import StreamConfig, deduplicate_stream


def landing_lag(
    df: DataFrame, delivery_date_col: str, event_time_col: str
) -> DataFrame:
    """Count rows per delivery date and ``lag_class``, which buckets the UTC days from event time to delivery."""
    lag_days = F.datediff(
        column(delivery_date_col), to_utc_date(column(event_time_col))
    )
    lag_class = (
        F.when(lag_days.isNull(), "unknown")
        .when(lag_days < 0, "ahead")
        .when(lag_days == 0, "same_day")
        .when(lag_days == 1, "next_day")
        .when(lag_days <= 7, "week")
        .otherwise("older")
    )
    return df.groupBy(column(delivery_date_col), lag_class.alias("lag_class")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(column(event_time_col)).alias(f"oldest_{event_time_col}"),
        F.max(column(event_time_col)).alias(f"newest_{event_time_col}"),
    )


def monitor_landing_lag(
    stream: DataFrame,
    delivery_date_col: str,
    event_time_col: str,
    path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Continuously upsert the :func:`landing_lag` aggregates into the table at ``path``."""
    table = ParquetTable(stream.sparkSession, path, [delivery_date_col, "lag_class"])
    return _upsert_aggregates(
        landing_lag(stream, delivery_date_col, event_time_col), table, config
    )


def monitor_runs(
    task_events: DataFrame,
    path: str,
    config: StreamConfig,
    stalls_path: str | None = None,
) -> StreamingQuery:
    """Maintain each run's totals per 30-second window at ``path`` and, optionally, its stalls at ``stalls_path``.

    Cumulative counts are derived on read with ``with_running_totals`` from :mod:`tableferry.operators.run_log`, so a
    late event updates one stored row and corrects every later total. After each micro-batch, stalls are recomputed
    for the affected runs: new stalls are upserted, and those split or invalidated by a late event are deleted.
    """
    spark = task_events.sparkSession
    events_df = task_events.select("task_id", "run_id", "ended", "rows_out")
    totals_df = compute_period_totals(deduplicate_stream(events_df, "task_id"))
    totals_table = ParquetTable(spark, path, ["run_id", "period_start"])
    if stalls_path is None:
        return _upsert_aggregates(totals_df, totals_table, config)
    totals_table.create_if_absent(totals_df.schema)
    stalls_table = ParquetTable(
        spark, stalls_path, ["run_id", "stalled_from"]
    ).create_if_absent(find_stalls(totals_table.read()).schema)

    def update_stalls(updates_df: DataFrame) -> None:
        run_ids = updates_df.select("run_id").distinct()
        periods_df, previous_stalls = (
            lookup_join(
                table.read_near(run_ids), run_ids, ["run_id"], "left_semi", table.keys
            )
            for table in (totals_table, stalls_table)
        )
        current_stalls = find_stalls(periods_df)
        obsolete_stalls = previous_stalls.join(
            current_stalls, stalls_table.keys, "left_anti"
        ).withColumn("_is_gone", F.lit(True))
        stalls_table.revise(
            current_stalls.subtract(previous_stalls).unionByName(
                obsolete_stalls, allowMissingColumns=True
            ),
            F.col("_is_gone"),
        )

    return _upsert_aggregates(totals_df, totals_table, config, update_stalls)


def _upsert_aggregates(
    aggregates_df: DataFrame,
    table: ParquetTable,
    config: StreamConfig,
    after_upsert: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    table.create_if_absent(aggregates_df.schema)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if after_upsert is None:
            return table.revise(updates_df)
        with scratch_space(table.spark) as scratch:
            updates_df = scratch.stage(updates_df).rows
            table.revise(updates_df)
            after_upsert(updates_df)

    return config.start(
        table.spark,
        aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
    )
