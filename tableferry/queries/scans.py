"""Queries that exercise each table scan, filter and sink in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.filters import Filter, select_rows
from tableferry.operators.upsert import upsert
from tableferry.options import Method, UpsertRule, WriteOptions
from tableferry.queries.common import (
    ACTIVE,
    CUTOFF_SQL,
    ID_NOT_NULL_FILTER,
    LATEST_VERSION_RULE,
    CUTOFF_FILTER,
    input_path,
    input_table,
    latest_per_key_sql,
    load,
    registered,
    copy_input_table,
    target_after_upsert_sql,
)
from tableferry.settings import Settings
from tableferry.sources.catalog import CatalogTable
from tableferry.sources.folders import read_folder, write_folder
from tableferry.storage.scratch import new_work_folder

ALL_LINES_SQL = "SELECT * FROM row_lines"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table given only its name and the store URL."""
    return Settings.of({"url": data_dir}).table(spark, "row_lines").read()


def scan_table_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a keyed table as eight key ranges, each pruning the files outside its range."""
    return (
        copy_input_table(spark, data_dir, "row_lines", pieces=8)
        .read_ranges(8)
        .drop("range_no")
    )


ALL_LANDING_ROWS_SQL = "SELECT * FROM landing_rows"


def scan_parquet_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of Parquet files as one table, inferring the schema from the files."""
    return read_folder(spark, input_path(data_dir, "landing_rows"))


ALL_TASK_EVENTS_SQL = "SELECT * FROM task_ends"


def scan_catalog_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table from the session catalog by a slash-separated path."""
    with registered(spark, data_dir, {"run_log/tasks": "task_ends"}):
        return CatalogTable(spark, "run_log/tasks").read()


ALL_RUNS_SQL = "SELECT * FROM transfer_runs"


def project_all_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose a DataFrame to SQL under a custom view name and select all of its columns."""
    runs_df = load(spark, data_dir, "transfer_runs")
    return select_rows(runs_df, Filter("runs.run_id IS NOT NULL", view="runs"))


LARGE_SUCCESSFUL_TASKS_SQL = (
    "SELECT * FROM task_ends WHERE outcome = 'success' AND NOT rows_out < 1000"
)


def filter_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by a SQL predicate, keeping large successful tasks and dropping those with null metrics."""
    return select_rows(
        load(spark, data_dir, "task_ends"),
        "outcome = 'success' AND NOT rows_out < 1000",
    )


ALL_TARGET_ROWS_SQL = "SELECT * FROM target_rows"


def filter_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a whitespace-only filter, which keeps every row."""
    return select_rows(load(spark, data_dir, "target_rows"), " \t\n")


ACTIVE_LANDING_ROWS_SQL = f"SELECT * FROM landing_rows WHERE {ACTIVE}"


def filter_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter on a numeric and a string predicate, both pushed down to the Parquet scan."""
    return select_rows(load(spark, data_dir, "landing_rows"), ACTIVE)


LANDING_ROWS_UNTIL_CUTOFF_SQL = f"SELECT * FROM landing_rows WHERE dt <= {CUTOFF_SQL}"


def filter_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows up to and including an ISO 8601 timestamp, with microsecond precision."""
    return select_rows(load(spark, data_dir, "landing_rows"), CUTOFF_FILTER)


LANDING_LINES_SQL = "SELECT * FROM landing_lines"


def sink_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table to a directory, then overwrite it with another so that only the second remains."""
    output_dir = new_work_folder(spark)
    for table_name in ("row_lines", "landing_lines"):
        write_folder(
            input_table(spark, data_dir, table_name).read(), output_dir, in_place=True
        )
    return read_folder(spark, output_dir)


UPSERTED_TARGET_SQL = target_after_upsert_sql(
    latest_per_key_sql(f"landing_rows WHERE {ID_NOT_NULL_FILTER}")
)


def sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one DataFrame into another as a pure transformation, leaving the caller to persist the result."""
    incoming_df = select_rows(load(spark, data_dir, "landing_rows"), ID_NOT_NULL_FILTER)
    return upsert(
        load(spark, data_dir, "target_rows"), incoming_df, ["id"], LATEST_VERSION_RULE
    )


TARGET_WITH_SOURCE_ROWS_SQL = target_after_upsert_sql("SELECT * FROM source_rows")


def sink_bulk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a DataFrame directly into a stored table using the bulk upsert method."""
    table = copy_input_table(spark, data_dir, "target_rows", pieces=8)
    table.upsert(
        load(spark, data_dir, "source_rows"),
        UpsertRule(),
        WriteOptions(Method.BULK_UPSERT),
    )
    return table.read()
