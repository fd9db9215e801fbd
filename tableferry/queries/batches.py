"""Queries that write size-limited batches to a custom sink with retries, either as read or ordered per tenant."""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import TransientError
from tableferry.functions.columns import row_size_bytes
from tableferry.jobs.sending import write_batches
from tableferry.operators.batches import Batch, PreparedLanes, Sink, prepare_lanes
from tableferry.operators.joins import null_safe_join
from tableferry.options import UNLIMITED_BYTES, WriteOptions
from tableferry.queries.common import ROW_SIZE_SQL, union_with_label, load
from tableferry.settings import Settings
from tableferry.sources.folders import read_folder
from tableferry.sources.sinks import FolderSink
from tableferry.storage.scratch import scratch_space, new_work_folder


def sink_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write row_lines as read, in batches of at most 2,000 rows, and return the sink's contents."""
    return _round_trip_through_sink(
        load(spark, data_dir, "row_lines"), WriteOptions(max_rows=2_000)
    )


def sink_batch_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write target_rows as read, in batches of at most 256 KiB, and return the sink's contents."""
    return _round_trip_through_sink(
        load(spark, data_dir, "target_rows"), WriteOptions(max_bytes=256 * 1024)
    )


def sink_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write source_rows as read to a sink that drops acknowledgements. Each row is stored exactly once."""
    options = WriteOptions(max_rows=2_000, first_pause_seconds=0.001)
    return _round_trip_through_sink(
        load(spark, data_dir, "source_rows"), options, unreliable=True
    )


def _round_trip_through_sink(
    df: DataFrame, options: WriteOptions, unreliable: bool = False
) -> DataFrame:
    spark = df.sparkSession
    sink = _create_sink(df.sparkSession)
    write_batches(
        df,
        _FlakySink(sink) if unreliable else sink,
        new_work_folder(spark),
        options=options,
    )
    return sink.read(spark, df.schema)


ROW_LIMITED_BATCHES_SQL = """
WITH placed AS (
    SELECT tenant_id, ver, row_number() OVER (PARTITION BY tenant_id ORDER BY ver) AS place FROM landing_rows)
SELECT max_rows, tenant_id, (place - 1) // max_rows + 1 AS batch_no, count(*) AS row_count,
       min(ver) AS first_ver, max(ver) AS last_ver, max(place) AS rows_so_far
FROM (SELECT *, unnest([50000, 100]) AS max_rows FROM placed) GROUP BY ALL
"""


def write_batches_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tenant's rows in version order, with the default row limit and with a limit of 100."""
    landing_df = load(spark, data_dir, "landing_rows")
    ledgers = {}
    with scratch_space(spark) as scratch:
        prepared_lanes = prepare_lanes(landing_df, ["tenant_id"], ["ver"], scratch)
        for overrides in ({}, {"batch.rows": "100"}):
            options = replace(_options(data_dir, overrides), max_bytes=UNLIMITED_BYTES)
            ledgers[options.max_rows] = _write_batches_by_tenant(
                spark, prepared_lanes, _create_sink(spark), "ver", options
            )
    output_cols = [
        "max_rows",
        "tenant_id",
        "batch_no",
        "row_count",
        "first_ver",
        "last_ver",
        "rows_so_far",
    ]
    return union_with_label("max_rows", ledgers).select(*output_cols)


BYTE_LIMITED_BATCHES_SQL = f"""
WITH RECURSIVE placed AS (
    SELECT coalesce(CAST(tenant_id AS VARCHAR), '') AS lane, tenant_id, ver, {ROW_SIZE_SQL} AS size,
           row_number() OVER (PARTITION BY tenant_id ORDER BY ver) AS place FROM landing_rows),
summed AS MATERIALIZED (SELECT *, sum(size) OVER (PARTITION BY lane ORDER BY place) AS through FROM placed),
starts AS (SELECT *, unnest([20971520, 16384]) AS max_bytes FROM summed),
reach AS MATERIALIZED (
    SELECT s.max_bytes, s.lane, s.place, least(greatest(coalesce(e.place, 0), s.place), s.place + 49999) AS last_place
    FROM (SELECT *, through - size + max_bytes AS allowed FROM starts) s
    ASOF LEFT JOIN summed e ON s.lane = e.lane AND s.allowed >= e.through),
batches AS (
    SELECT *, CAST(1 AS BIGINT) AS batch_no FROM reach WHERE place = 1
    UNION ALL SELECT r.*, batch_no + 1 FROM batches b
    JOIN reach r ON r.max_bytes = b.max_bytes AND r.lane = b.lane AND r.place = b.last_place + 1)
SELECT CAST(max_bytes AS BIGINT) AS max_bytes, f.tenant_id, batch_no, b.last_place - b.place + 1 AS row_count,
       CAST(l.through - f.through + f.size AS BIGINT) AS byte_count, f.ver AS first_ver, l.ver AS last_ver
FROM batches b JOIN summed f ON f.lane = b.lane AND f.place = b.place
JOIN summed l ON l.lane = b.lane AND l.place = b.last_place
"""


def write_batches_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tenant's rows in version order, with the default size limit and with a limit of 16 KiB."""
    landing_df = load(spark, data_dir, "landing_rows")
    ledgers = {}
    with scratch_space(spark) as scratch:
        prepared_lanes = prepare_lanes(
            landing_df, ["tenant_id"], ["ver"], scratch, stored_row_size(landing_df)
        )
        for overrides in ({}, {"batch.sizelimit": "16384"}):
            options = _options(data_dir, overrides)
            ledgers[options.max_bytes] = _write_batches_by_tenant(
                spark, prepared_lanes, _create_sink(spark), "ver", options
            )
    output_cols = [
        "tenant_id",
        "batch_no",
        "row_count",
        "byte_count",
        "first_ver",
        "last_ver",
    ]
    return union_with_label("max_bytes", ledgers).select(
        F.col("max_bytes").cast("long"), *output_cols
    )


def stored_row_size(landing_df: DataFrame) -> Column:
    """Return a landing row's stored size: 56 bytes of numeric and timestamp columns plus its three strings."""
    return row_size_bytes(landing_df.drop("drop_day").schema)


RETRIED_BATCHES_SQL = """
WITH placed AS (SELECT tenant_id, id, row_number() OVER (PARTITION BY tenant_id ORDER BY id) AS place FROM source_rows)
SELECT tenant_id, (place - 1) // 50000 + 1 AS batch_no, min(id) AS first_id, count(*) AS row_count,
       CAST((min(id) % 3 + 3) % 3 + 1 AS INT) AS attempts, row_count * attempts AS rows_sent, count(*) AS stored_rows
FROM placed GROUP BY 1, 2
"""


def write_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that retries are idempotent, using a sink keyed on id that stores batches and then reports failure.

    Returns each batch with its attempt count, the rows sent across all attempts, and the number of ids stored.
    """
    source_df = load(spark, data_dir, "source_rows")
    sink = _create_sink(spark)
    options = WriteOptions(max_bytes=UNLIMITED_BYTES, first_pause_seconds=0.001)
    ledger_df = _write_batches_by_tenant(
        spark, source_df, _FlakySink(sink), "id", options
    )
    sink_df = sink.read(
        spark, source_df.select("tenant_id", "id").schema, ["id"], with_batch_no=True
    )
    stored_counts_df = sink_df.groupBy("tenant_id", "batch_no").agg(
        F.count("id").alias("stored_rows")
    )
    return null_safe_join(
        ledger_df, stored_counts_df, ["tenant_id", "batch_no"], "left"
    ).select(
        "tenant_id",
        "batch_no",
        "first_id",
        "row_count",
        "attempts",
        (F.col("row_count") * F.col("attempts")).alias("rows_sent"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
    )


@dataclass(frozen=True)
class _FlakySink:
    """Simulates up to two lost acknowledgements per batch, depending on the batch's minimum id."""

    sink: FolderSink

    def __call__(self, batch: Batch) -> None:
        self.sink(batch)
        if batch.attempt <= pc.min(batch.rows["id"]).as_py() % 3:
            raise TransientError("The acknowledgement was lost")

    def commit(self, lane: str, batches: int) -> None:
        self.sink.commit(lane, batches)


def _create_sink(spark: SparkSession) -> FolderSink:
    return FolderSink(new_work_folder(spark))


def _options(data_dir: str, overrides: dict[str, str]) -> WriteOptions:
    return Settings.of({"url": data_dir, **overrides}).write_options()


def _write_batches_by_tenant(
    spark: SparkSession,
    source: DataFrame | PreparedLanes,
    sink: Sink,
    order_col: str,
    options: WriteOptions,
) -> DataFrame:
    ledger_dir = new_work_folder(spark)
    write_batches(source, sink, ledger_dir, ["tenant_id"], [order_col], options)
    return read_folder(spark, ledger_dir)
