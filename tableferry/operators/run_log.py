"""Build reports on past runs from the events logged by their write tasks.

``tasks_df`` has one row per finished attempt: ``task_id, run_id, split_no, outcome, launched, ended,
rows_out, bytes_out``. Duplicate events may occur and share a ``task_id``. ``runs_df`` has one row
per run: ``run_id, run_mode, write_method, started``.

Events are pre-aggregated by split or period before joins and windows to limit skew, so a run's size
in those steps depends on its duration rather than its share of all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.buckets import MICROS_PER_SECOND, floor_div, period_start
from tableferry.operators.joins import lookup_join

REPORT_INTERVAL_SECONDS = 30
STALL_THRESHOLD_SECONDS = 2 * REPORT_INTERVAL_SECONDS


def deduplicate_tasks(tasks_df: DataFrame, *cols: str) -> DataFrame:
    """Return distinct task events with only ``task_id`` and ``cols``."""
    return tasks_df.select("task_id", *cols).distinct()


def compute_run_totals(tasks_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the reported and committed row counts for each run.

    ``reported_rows`` sums all task attempts. ``committed_rows`` includes only the first successful
    attempt per split, and ``open_splits`` counts the splits that a restart must write again.
    """
    events_df = deduplicate_tasks(
        tasks_df, "run_id", "split_no", "outcome", "ended", "rows_out"
    )
    successful_attempt = F.when(
        F.col("outcome") == "success", F.struct("ended", "task_id", "rows_out")
    )
    splits_df = events_df.groupBy("run_id", "split_no").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("rows_out").alias("reported"),
        F.min(successful_attempt).alias("first"),
    )
    aggregates = {
        "task_count": F.sum("tasks"),
        "reported_rows": F.sum("reported"),
        "committed_rows": F.sum("first.rows_out"),
        "open_splits": F.count_if(F.col("first").isNull()),
    }
    run_totals_df = splits_df.groupBy("run_id").agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    all_runs_df = runs_df.select("run_id", "run_mode").join(
        run_totals_df, "run_id", "full"
    )
    return all_runs_df.select(
        "run_id",
        "run_mode",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in aggregates],
    )


def build_progress_reports(
    tasks_df: DataFrame,
    runs_df: DataFrame,
    interval_seconds: int = REPORT_INTERVAL_SECONDS,
) -> DataFrame:
    """Return progress reports for each run in ``runs_df``, one every ``interval_seconds`` from its start.

    Each task is counted in the first report at or after its end time. Reports with no tasks are omitted.
    """
    events_df = deduplicate_tasks(tasks_df, "run_id", "ended", "rows_out")
    joined_df = lookup_join(
        events_df, runs_df.select("run_id", "started"), ["run_id"], "inner", ["task_id"]
    )
    interval_micros = interval_seconds * MICROS_PER_SECOND
    elapsed_micros = F.unix_micros("ended") - F.unix_micros("started")
    report_no = F.greatest(
        floor_div(elapsed_micros + (interval_micros - 1), interval_micros), F.lit(1)
    )
    reports_df = joined_df.groupBy(
        "run_id", "started", report_no.alias("report_no")
    ).agg(*_task_aggregates())
    return reports_df.select(
        "run_id",
        "report_no",
        F.timestamp_micros(
            F.unix_micros("started") + F.col("report_no") * interval_micros
        ).alias("report_at"),
        "task_count",
        "rows_added",
        _cumulative_rows("report_no").alias("rows_so_far"),
    )


def compute_period_totals(
    events_df: DataFrame, interval_seconds: int = REPORT_INTERVAL_SECONDS
) -> DataFrame:
    """Aggregate already deduplicated events by run and clock-aligned period. Also supports streaming input."""
    grouped = events_df.groupBy(
        "run_id", period_start(F.col("ended"), interval_seconds).alias("period_start")
    )
    return grouped.agg(
        *_task_aggregates(),
        F.min("ended").alias("first_ended"),
        F.max("ended").alias("last_ended"),
    )


def with_running_totals(periods_df: DataFrame) -> DataFrame:
    """Return the counts from :func:`compute_period_totals` with a cumulative row count per run."""
    running_total = _cumulative_rows("period_start").alias("rows_so_far")
    return periods_df.select(
        "run_id", "period_start", "task_count", "rows_added", running_total
    )


def find_stalls(
    periods_df: DataFrame, threshold_seconds: int = STALL_THRESHOLD_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a run's task completions.

    ``periods_df`` comes from :func:`compute_period_totals`. As long as periods are no longer than
    ``threshold_seconds``, a stall cannot fall entirely within one period.
    """
    run_window = Window.partitionBy("run_id").orderBy("period_start")
    gaps_df = periods_df.select(
        "run_id",
        F.col("last_ended").alias("stalled_from"),
        F.lead("first_ended").over(run_window).alias("stalled_until"),
        _cumulative_rows("period_start").alias("rows_before"),
    )
    return gaps_df.where(
        F.unix_micros("stalled_until") - F.unix_micros("stalled_from")
        > threshold_seconds * MICROS_PER_SECOND
    )


def _task_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("task_count"),
        F.sum(F.coalesce("rows_out", F.lit(0))).alias("rows_added"),
    ]


def _cumulative_rows(order_col: str) -> Column:
    cumulative_window = (
        Window.partitionBy("run_id")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("rows_added").over(cumulative_window)
