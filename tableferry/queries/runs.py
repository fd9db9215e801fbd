"""Queries for the CLI entry point and for run metrics: rows written and write duration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.cli import run_command
from tableferry.jobs.forecast import backtest_write_time
from tableferry.jobs.transfer import export_table, import_table
from tableferry.operators.run_log import build_progress_reports, compute_run_totals
from tableferry.queries.common import (
    ACTIVE,
    CUTOFF,
    CUTOFF_SQL,
    ID_NOT_NULL_FILTER,
    LATEST_VERSION_RULE,
    CUTOFF_FILTER,
    input_path,
    input_table,
    load,
    create_report_df,
    copy_input_table,
)
from tableferry.settings import JOB_PREFIX, STORE_PREFIX, URL_SETTING
from tableferry.sources.folders import read_folder
from tableferry.storage.files import Location
from tableferry.storage.scratch import new_work_folder

CALL_OUTCOMES_SQL = f"""
SELECT * FROM (VALUES
    ('export', 0, (SELECT count(*) FROM source_rows)), ('import', 0, (SELECT count(*) FROM source_rows)),
    ('repeated_flag', 0, (SELECT count(*) FROM source_rows WHERE {ACTIVE})),
    ('no_directory', 2, 0), ('wrong_mode', 1, 0), ('no_address', 1, 0), ('bad_filter', 1, 0)
) calls(call_name, exit_code, rows_written)
"""


def run_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three valid and four invalid CLI invocations; return their exit codes and row counts."""
    work_dir = Location(spark, new_work_folder(spark))

    def write_config(name: str, entries: dict[str, str]) -> list[str]:
        (work_dir / name).write_text(
            "".join(f"{key}={value}\n" for key, value in entries.items())
        )
        return ["--config", str(work_dir / name), "--table", "source_rows"]

    source_args = write_config("source.conf", {URL_SETTING: data_dir})
    restore_args = write_config(
        "restore.conf",
        {
            URL_SETTING: f"{work_dir}/store",
            f"{JOB_PREFIX}keys": "id",
            f"{STORE_PREFIX}batch.rows": "20000",
        },
    )
    no_url_args = write_config("no_address.conf", {f"{JOB_PREFIX}keys": "id"})
    full_dir_args = ["--directory", f"{work_dir}/whole"]
    other_dir_args = ["--directory", f"{work_dir}/other"]
    export_args = ["--mode", "export"]
    invocations = {
        "export": [*source_args, *export_args, *full_dir_args],
        "import": [*restore_args, "--mode", "import", *full_dir_args],
        "repeated_flag": [
            *source_args,
            *export_args,
            *other_dir_args,
            "--verbose",
            "--filter",
            "id < 0",
            "--filter",
            ACTIVE,
        ],
        "no_directory": [*source_args, *export_args],
        "wrong_mode": [*source_args, "--mode", "Export", *other_dir_args],
        "no_address": [*no_url_args, *export_args, *other_dir_args],
        "bad_filter": [
            *source_args,
            *export_args,
            *other_dir_args,
            "--filter",
            "nope = 1",
        ],
    }
    results = {
        name: run_command(arguments, spark) for name, arguments in invocations.items()
    }
    rows = [
        (name, result.exit_code, result.rows_written)
        for name, result in results.items()
    ]
    return create_report_df(
        spark, "call_name STRING, exit_code INT, rows_written BIGINT", rows
    )


ROWS_WRITTEN_PER_JOB_SQL = f"""
SELECT 'export_all' AS job_name, count(*) AS rows_written FROM source_rows
UNION ALL SELECT 'export_active', count(*) FROM source_rows WHERE {ACTIVE}
UNION ALL SELECT 'export_none', count(*) FROM source_rows WHERE id IS NULL
UNION ALL SELECT 'import_cutoff', count(*) FROM landing_rows WHERE {ID_NOT_NULL_FILTER} AND dt <= {CUTOFF_SQL}
"""


def rows_written_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three exports and an import, and return the row count reported by each job."""
    source = input_table(spark, data_dir, "source_rows")
    target = copy_input_table(spark, data_dir, "target_rows")
    landing_path = input_path(data_dir, "landing_rows")
    reports = {
        "export_all": export_table(source, new_work_folder(spark)),
        "export_active": export_table(source, new_work_folder(spark), ACTIVE),
        "export_none": export_table(source, new_work_folder(spark), "id IS NULL"),
        "import_cutoff": import_table(
            landing_path,
            target,
            f"{ID_NOT_NULL_FILTER} AND {CUTOFF_FILTER}",
            LATEST_VERSION_RULE,
        ),
    }
    rows = [(name, report.rows_written) for name, report in reports.items()]
    return create_report_df(spark, "job_name STRING, rows_written BIGINT", rows)


RUN_TOTALS_SQL = """
WITH tasks AS (
    SELECT *, outcome = 'success' AND row_number() OVER (
        PARTITION BY run_id, split_no, outcome ORDER BY ended, task_id) = 1 AS counts
    FROM (SELECT DISTINCT * FROM task_ends))
SELECT run_id, run_mode, count(task_id) AS task_count, CAST(coalesce(sum(rows_out), 0) AS BIGINT) AS reported_rows,
       CAST(coalesce(sum(rows_out) FILTER (counts), 0) AS BIGINT) AS committed_rows,
       count(DISTINCT split_no) - count(*) FILTER (counts) AS open_splits
FROM transfer_runs FULL JOIN tasks USING (run_id) GROUP BY run_id, run_mode
"""


def rows_written_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate task events per run, showing how much failed and duplicate attempts inflate the row count."""
    return compute_run_totals(
        load(spark, data_dir, "task_ends"), load(spark, data_dir, "transfer_runs")
    )


PROGRESS_REPORTS_SQL = """
WITH tasks AS (
    SELECT run_id, started, rows_out,
           greatest((epoch_us(ended) - epoch_us(started) + 29999999) // 30000000, 1) AS report_no
    FROM (SELECT DISTINCT * FROM task_ends) JOIN transfer_runs USING (run_id))
SELECT run_id, report_no, started + to_seconds(30 * report_no) AS report_at, count(*) AS task_count,
       CAST(coalesce(sum(rows_out), 0) AS BIGINT) AS rows_added,
       CAST(sum(coalesce(sum(rows_out), 0)) OVER (PARTITION BY run_id ORDER BY report_no) AS BIGINT) AS rows_so_far
FROM tasks GROUP BY run_id, started, report_no
"""


def rows_written_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each run's 30-second progress reports of cumulative rows written."""
    return build_progress_reports(
        load(spark, data_dir, "task_ends"), load(spark, data_dir, "transfer_runs")
    )


def learn_write_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a task duration model on the runs before a cutoff, and predict durations for later runs."""
    tasks_df = load(spark, data_dir, "task_ends")
    runs_df = load(spark, data_dir, "transfer_runs")
    output_dir = new_work_folder(spark)
    backtest_write_time(tasks_df, runs_df, F.lit(CUTOFF).cast("timestamp"), output_dir)
    return read_folder(spark, output_dir)
