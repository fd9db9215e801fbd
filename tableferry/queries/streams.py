"""Queries that run the streaming jobs by replaying static tables.

Each table is split randomly into two deliveries, so writes arrive out of order and duplicates can
span deliveries. The job stops after the first delivery and restarts from its checkpoint for the second.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.operators.run_log import with_running_totals
from tableferry.queries.common import (
    ACTIVE,
    ID_NOT_NULL_FILTER,
    latest_per_key_sql,
    load,
    copy_input_table,
    utc_day_sql,
)
from tableferry.sources.folders import read_folder, write_folder
from tableferry.sources.parquet_table import ParquetTable
from tableferry.storage.files import Location
from tableferry.storage.scratch import new_work_folder
from tableferry.streaming.base import StreamConfig, read_parquet_stream
from tableferry.streaming.exports import read_zones, stream_history, stream_to_zones
from tableferry.streaming.imports import ChildImport, stream_upserts
from tableferry.streaming.monitors import monitor_landing_lag, monitor_runs

NUM_DELIVERIES = 2


def stream_import_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming files into the target table, keeping the highest ``ver`` for each id."""
    table = copy_input_table(spark, data_dir, "target_rows")
    _replay_deliveries(
        lambda config, stream: stream_upserts(
            stream.where(ID_NOT_NULL_FILTER), table, "ver", config, ignore=["drop_day"]
        ),
        load(spark, data_dir, "landing_rows"),
    )
    return table.read()


DISTINCT_ACTIVE_WRITES_SQL = f"SELECT DISTINCT * FROM landing_rows WHERE {ACTIVE}"


def stream_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append active writes to a history directory, deduplicating redelivered rows."""
    landing_df = load(spark, data_dir, "landing_rows")
    history_dir = new_work_folder(spark)
    _replay_deliveries(
        lambda config, stream: stream_history(
            stream, history_dir, "ver", config, ACTIVE
        ),
        landing_df,
    )
    return read_folder(spark, history_dir, landing_df.schema)


ROUTING_OUTCOMES_SQL = """
SELECT CASE WHEN id IS NULL THEN 'null_key' WHEN t.tenant_id IS NULL THEN 'no_tenant'
            WHEN t.home_zone IS NULL THEN 'no_zone' ELSE 'routed' END AS outcome,
       if(id IS NULL, NULL, t.home_zone) AS home_zone, count(*) AS row_count, max(ver) AS last_ver
FROM landing_rows l LEFT JOIN tenants t ON l.tenant_id = t.tenant_id GROUP BY 1, 2
"""


def stream_import_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming rows to their tenant's home zone or to quarantine; count rows per outcome and zone."""
    landing_df = load(spark, data_dir, "landing_rows")
    tenants_df = load(spark, data_dir, "tenants")
    output_dir = new_work_folder(spark)
    _replay_deliveries(
        lambda config, stream: stream_to_zones(
            stream, "id", tenants_df, "tenant_id", "home_zone", output_dir, config
        ),
        landing_df,
    )
    grouped = read_zones(spark, output_dir, landing_df.schema, "home_zone").groupBy(
        "outcome", "home_zone"
    )
    return grouped.agg(
        F.count(F.lit(1)).alias("row_count"), F.max("ver").alias("last_ver")
    )


LINES_WRITTEN_OR_WAITING_SQL = f"""
SELECT *, if(id IN (SELECT id FROM target_rows UNION SELECT id FROM landing_rows WHERE {ID_NOT_NULL_FILTER}), 'written', 'waiting')
    AS line_state
FROM ({latest_per_key_sql(f"landing_lines WHERE {ID_NOT_NULL_FILTER} AND line_no IS NOT NULL", "id, line_no")})
"""


def stream_import_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import lines once their parent row is stored or has arrived; return both written and pending lines."""
    work_dir = new_work_folder(spark)
    target_df = load(spark, data_dir, "target_rows")
    job = ChildImport(
        ParquetTable(spark, f"{work_dir}/lines", ["id", "line_no"]),
        "id",
        "ver",
        f"{work_dir}/state",
    )
    _replay_deliveries(
        lambda config, child_stream, parent_stream: job.start(
            child_stream, parent_stream, target_df, config
        ),
        load(spark, data_dir, "landing_lines"),
        load(spark, data_dir, "landing_rows"),
    )
    written_df = job.table.read().withColumn("line_state", F.lit("written"))
    return written_df.union(
        job.waiting.read().withColumn("line_state", F.lit("waiting"))
    )


LANDING_LAG_SQL = f"""
SELECT drop_day,
       CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'ahead' WHEN lag = 0 THEN 'same_day'
            WHEN lag = 1 THEN 'next_day' WHEN lag <= 7 THEN 'week' ELSE 'older' END AS lag_class,
       count(*) AS row_count, min(dt) AS oldest_dt, max(dt) AS newest_dt
FROM (SELECT drop_day, dt, drop_day - {utc_day_sql("dt")} AS lag FROM landing_rows) GROUP BY 1, 2
"""


def stream_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by delivery day and arrival lag, to help choose a safe cutoff for imports."""
    landing_df = load(spark, data_dir, "landing_rows")
    output_path = new_work_folder(spark)
    _replay_deliveries(
        lambda config, stream: monitor_landing_lag(
            stream, "drop_day", "dt", output_path, config
        ),
        landing_df,
    )
    return ParquetTable(spark, output_path).read()


ROWS_PER_PERIOD_SQL = """
SELECT run_id, time_bucket(INTERVAL 30 SECONDS, ended) AS period_start, count(*) AS task_count,
       CAST(coalesce(sum(rows_out), 0) AS BIGINT) AS rows_added,
       CAST(sum(coalesce(sum(rows_out), 0)) OVER (PARTITION BY run_id ORDER BY min(ended)) AS BIGINT) AS rows_so_far
FROM (SELECT DISTINCT * FROM task_ends) GROUP BY 1, 2
"""


def stream_rows_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming task events into rows written per run and 30-second window, with running totals."""
    return with_running_totals(_run_task_monitor(spark, data_dir))


RUN_STALLS_SQL = """
SELECT run_id, ended AS stalled_from, lead(ended) OVER in_order AS stalled_until,
       CAST(sum(coalesce(sum(rows_out), 0)) OVER in_order AS BIGINT) AS rows_before
FROM (SELECT DISTINCT * FROM task_ends) GROUP BY run_id, ended
WINDOW in_order AS (PARTITION BY run_id ORDER BY ended)
QUALIFY epoch_us(stalled_until) - epoch_us(stalled_from) > 60000000
"""


def stream_run_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stalls longer than two progress report intervals from streaming task events."""
    stalls_path = new_work_folder(spark)
    _run_task_monitor(spark, data_dir, stalls_path)
    return ParquetTable(spark, stalls_path).read()


def _run_task_monitor(
    spark: SparkSession, data_dir: str, stalls_path: str | None = None
) -> DataFrame:
    output_path = new_work_folder(spark)
    _replay_deliveries(
        lambda config, events: monitor_runs(events, output_path, config, stalls_path),
        load(spark, data_dir, "task_ends"),
    )
    return ParquetTable(spark, output_path).read()


def _replay_deliveries(
    start_query: Callable[..., StreamingQuery], *dfs: DataFrame
) -> None:
    """Move each delivery into the input directories and run ``start_query(config, *streams)`` until it catches up."""
    spark = dfs[0].sparkSession
    work_dir = Location(spark, new_work_folder(spark))
    for i, df in enumerate(dfs):
        delivery = F.floor(F.rand(seed=i) * NUM_DELIVERIES)
        write_folder(
            df.withColumn("delivery", delivery), f"{work_dir}/held-{i}", ["delivery"]
        )
        (work_dir / f"inbox-{i}").make_folder()
    for delivery in range(NUM_DELIVERIES):
        for i in range(len(dfs)):
            staged_dir = work_dir / f"held-{i}" / f"delivery={delivery}"
            if staged_dir.exists():
                staged_dir.move_to(work_dir / f"inbox-{i}" / str(delivery))
        streams = [
            read_parquet_stream(spark, f"{work_dir}/inbox-{i}", df.schema)
            for i, df in enumerate(dfs)
        ]
        start_query(StreamConfig(f"{work_dir}/checkpoint"), *streams).awaitTermination()
