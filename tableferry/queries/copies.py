"""Table-to-table copies staged through Parquet directories."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.jobs import copies
from tableferry.jobs.copies import Route
from tableferry.jobs.replay import LogReplayer
from tableferry.queries.common import (
    ACTIVE,
    CUTOFF_SQL,
    PRIMARY_KEYS,
    ROW_COLUMNS,
    CUTOFF_FILTER,
    input_path,
    input_table,
    latest_per_key_sql,
    load,
    create_report_df,
    copy_input_table,
    target_after_upsert_sql,
)
from tableferry.sources.folders import read_folder
from tableferry.sources.parquet_table import ParquetTable
from tableferry.storage.ledger import Ledger
from tableferry.storage.scratch import new_work_folder

TARGET_AFTER_FILTERED_COPY_SQL = target_after_upsert_sql(
    f"SELECT * FROM source_rows WHERE {ACTIVE} AND dt <= {CUTOFF_SQL}"
)


def copy_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active source rows and import those written up to the cutoff into the target."""
    route = _route_to_target(spark, data_dir)
    copies.copy_table(route, export_where=ACTIVE, import_where=CUTOFF_FILTER)
    return route.target.read()


COMMITTED_WRITES_SQL = """app_writes JOIN app_txns USING (txn_id)
    WHERE outcome = 'commit' AND ended <= TIMESTAMPTZ '2026-02-10 18:00:00+00'"""
SOURCE_ROWS_AT_CUT_OVER_SQL = f"""
WITH last_writes AS ({latest_per_key_sql(COMMITTED_WRITES_SQL, order="ended DESC, txn_id DESC, ver DESC")})
SELECT {ROW_COLUMNS} FROM last_writes WHERE NOT is_delete
UNION ALL SELECT {ROW_COLUMNS} FROM source_rows ANTI JOIN last_writes USING (id)
"""


def copy_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore source_rows and replay committed transactions in two runs: up to 12:00, then up to 18:00 UTC."""
    work_dir = new_work_folder(spark)
    log_dfs = [load(spark, data_dir, name) for name in ("app_txns", "app_writes")]
    table = ParquetTable(spark, f"{work_dir}/table", ["id"])
    for hour in (12, 18):
        replayer = LogReplayer(
            input_path(data_dir, "source_rows"),
            table,
            *log_dfs,
            Ledger(spark, f"{work_dir}/ledger"),
        )
        replayer.until(datetime(2026, 2, 10, hour, tzinfo=UTC))
    return table.read()


TYPED_ROWS_WITH_SORTED_ENTRIES_SQL = (
    "SELECT * REPLACE (list_sort(map_entries(kv)) AS kv) FROM typed_rows"
)


def copy_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a table covering every data type to a new table, returning its map column as sorted entries."""
    route = _route_to_new_table(spark, data_dir, "typed_rows")
    copies.copy_table(route)
    return route.target.read().withColumn("kv", F.array_sort(F.map_entries("kv")))


TARGET_AFTER_INCREMENT_SQL = target_after_upsert_sql(
    "SELECT * FROM source_rows WHERE coalesce(ver > (SELECT max(ver) FROM target_rows), true)"
)


def copy_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the target incrementally by copying only the rows above its high-water mark."""
    route = _route_to_target(spark, data_dir)
    copies.copy_incremental(route, "ver", Ledger(spark, new_work_folder(spark)))
    return route.target.read()


ROWS_TO_REPAIR_SQL = """
SELECT if(id IN (SELECT id FROM target_rows), 'different', 'missing') AS reason, *
FROM (FROM source_rows EXCEPT FROM target_rows)
"""


def copy_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a drifted target by copying missing or mismatched rows, and return those rows."""
    route = _route_to_target(spark, data_dir)
    copies.copy_differences(route)
    return read_folder(spark, route.directory)


NORTHERN_TENANT_TOTALS_SQL = """
SELECT tenant_id, count(s.id) AS row_count, CAST(coalesce(sum(lines), 0) AS BIGINT) AS line_count,
       CAST(sum(amount) AS DECIMAL(32, 9)) AS amount_sum
FROM tenants LEFT JOIN source_rows s USING (tenant_id)
LEFT JOIN (SELECT id, count(*) AS lines FROM row_lines GROUP BY id) l ON l.id = s.id
WHERE home_zone = 'north' GROUP BY tenant_id
"""


def copy_related_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy north-zone tenants with their related rows and lines, and aggregate the new tables by tenant."""
    tenants_route, rows_route, lines_route = (
        _route_to_new_table(spark, data_dir, name)
        for name in ("tenants", "source_rows", "row_lines")
    )
    copies.copy_related(
        tenants_route,
        "home_zone = 'north'",
        [(rows_route, "tenant_id"), (lines_route, "id")],
    )

    line_counts_df = (
        lines_route.target.read().groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    )
    totals_df = (
        rows_route.target.read()
        .join(line_counts_df, "id", "left")
        .groupBy("tenant_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("lines").alias("line_count"),
            F.sum("amount").alias("amount_sum"),
        )
    )
    all_tenants_df = (
        tenants_route.target.read()
        .select("tenant_id")
        .join(totals_df, "tenant_id", "left")
    )
    return all_tenants_df.fillna(0, ["row_count", "line_count"])


BACKED_UP_TABLES = ("tenants", "source_rows", "row_lines", "typed_rows")
TABLE_SIZES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_exported, count(*) AS rows_imported, count(*) AS table_rows,
        (SELECT list(column_name) FROM (DESCRIBE {name})) AS column_names FROM {name}"""
    for name in BACKED_UP_TABLES
)


def copy_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and restore four tables, stopping after two and resuming in a second run."""
    routes = {
        name: _route_to_new_table(spark, data_dir, name) for name in BACKED_UP_TABLES
    }
    ledger = Ledger(spark, new_work_folder(spark))
    copies.copy_tables(list(routes.values()), ledger, at_most=2)
    reports = {
        report.target: report
        for report in copies.copy_tables(list(routes.values()), ledger)
    }

    def build_report_row(name: str) -> tuple:
        restored_df = routes[name].target.read()
        report = reports[routes[name].target.name]
        return (
            name,
            report.rows_exported,
            report.rows_imported,
            restored_df.count(),
            restored_df.columns,
        )

    counts_ddl = "rows_exported BIGINT, rows_imported BIGINT, table_rows BIGINT"
    return create_report_df(
        spark,
        f"table_name STRING, {counts_ddl}, column_names ARRAY<STRING>",
        map(build_report_row, routes),
    )


def _route_to_target(spark: SparkSession, data_dir: str) -> Route:
    source = input_table(spark, data_dir, "source_rows")
    return Route(
        source, new_work_folder(spark), copy_input_table(spark, data_dir, "target_rows")
    )


def _route_to_new_table(spark: SparkSession, data_dir: str, name: str) -> Route:
    work_dir = new_work_folder(spark)
    return Route(
        input_table(spark, data_dir, name),
        f"{work_dir}/folder",
        ParquetTable(spark, f"{work_dir}/table", PRIMARY_KEYS[name]),
    )
