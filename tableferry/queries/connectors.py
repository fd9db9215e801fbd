"""Export and import queries that go through a configurable connector, here the mock in :mod:`.stand_in`."""

from __future__ import annotations

import math
import secrets
from collections.abc import Iterator
from dataclasses import replace

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.jobs.transfer import (
    EXPORT,
    IMPORT,
    Transfer,
    import_rows,
    import_table,
    run_transfer,
)
from tableferry.options import WriteOptions
from tableferry.queries.common import input_path, load, create_report_df
from tableferry.queries.stand_in import (
    FORMAT,
    LIMIT_OPTIONS,
    StandInConnector,
    StandInTable,
)
from tableferry.settings import Settings
from tableferry.sources import connector
from tableferry.sources.parquet_table import ParquetTable
from tableferry.sources.table import Table
from tableferry.storage.scratch import StagedRows, new_work_folder

TUNED_WRITE_OPTIONS = {
    connector.METHOD_OPTION: "BULK_UPSERT",
    connector.ROWS_OPTION: "1000",
    connector.BYTES_OPTION: "1048576",
}
RUN_REPORT_SCHEMA = """run_name STRING, write_method STRING, batch_rows INT, size_limit BIGINT, retry_count INT,
    succeeded BOOLEAN, rows_written BIGINT, table_rows BIGINT, matching_rows BIGINT, largest_batch BIGINT"""
COUNT_REPORT_SCHEMA = """store_kind STRING, run_name STRING, input_rows BIGINT, succeeded BOOLEAN, rows_written BIGINT,
    table_rows BIGINT, progress ARRAY<BIGINT>"""
STORE_FAILURE_MESSAGE = "The store has broken down"


def create_store(spark: SparkSession) -> dict[str, str]:
    """Create an empty store and return its URL and credentials."""
    spark.dataSource.register(StandInConnector)
    # Spark looks up Python data sources in the calling thread's active session.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    return {
        "url": new_work_folder(spark),
        "auth.login": "transfer",
        "auth.password": secrets.token_hex(),
    }


def create_populated_table(
    store_options: dict[str, str], name: str, df: DataFrame
) -> StandInTable:
    table = StandInTable({**store_options, connector.TABLE_OPTION: name}).create(
        df.schema
    )
    import_rows(df, _settings(store_options).table(df.sparkSession, name))
    return table


def copy_native_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert source_rows into a table that holds stale versions of half the rows, and return that table.

    Both the export and the import use the connector, which receives the read path, write method, batch, retry
    and login settings. Every batch fails once, so the copy succeeds only if the retry count is passed through.
    """
    store_options = create_store(spark)
    source_df = load(spark, data_dir, "source_rows")
    stale_df = source_df.where("id % 2 = 0").withColumn(
        "note", F.lit(None).cast("string")
    )
    return copy_via_connector(store_options, source_df, stale_df)


def copy_via_connector(
    store_options: dict[str, str], source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Export a table populated from ``source_df`` and import it twice into one populated from ``target_df``."""
    spark = source_df.sparkSession
    export_dir = new_work_folder(source_df.sparkSession)
    create_populated_table(store_options, "live/rows", source_df)
    create_populated_table(store_options, "copy/rows", target_df)
    settings = _settings(
        {
            **store_options,
            **TUNED_WRITE_OPTIONS,
            "useReadTable": "true",
            connector.RETRIES_OPTION: "3",
            "failing.attempts": "1",
        }
    )
    run_transfer(spark, Transfer(EXPORT, "live/rows", export_dir), settings)
    for _ in range(2):
        run_transfer(spark, Transfer(IMPORT, "copy/rows", export_dir), settings)
    return settings.table(spark, "copy/rows").read()


def import_through_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert source_rows into a copy of target_rows three times, with every batch failing once.

    The first run disables retries, the second uses the defaults, and the third uses tuned settings. Returns one
    row per run with the options the connector received, the outcome and the table's resulting row counts.
    """
    store_options = create_store(spark)
    source_df = load(spark, data_dir, "source_rows")
    report_rows = []
    mock_table = create_populated_table(
        store_options, "rows", load(spark, data_dir, "target_rows")
    )
    target_table = _settings(store_options).table(spark, "rows")
    transfer = Transfer(IMPORT, "rows", input_path(data_dir, "source_rows"))
    for run_name, overrides in {
        "no_retry": {connector.RETRIES_OPTION: "0"},
        "defaults": {},
        "tuned": TUNED_WRITE_OPTIONS,
    }.items():
        settings = _settings(
            {
                **store_options,
                connector.TABLE_OPTION: "another",
                "failing.attempts": "1",
                **overrides,
            }
        )
        try:
            outcome = True, run_transfer(spark, transfer, settings).rows_written
        except PythonException as error:
            outcome = False, error.rows_written
        *_, received_options = calls = mock_table.calls()
        limits = (int(received_options[option]) for option in LIMIT_OPTIONS)
        largest_batch = _max_batch_rows(
            spark, f"{store_options['url']}/rows/batches", len(calls) - 1
        )
        row_counts = _count_rows_and_matches(target_table.read(), source_df)
        report_rows.append(
            (
                run_name,
                received_options[connector.METHOD_OPTION],
                *limits,
                *outcome,
                *row_counts,
                largest_batch,
            )
        )
    return create_report_df(spark, RUN_REPORT_SCHEMA, report_rows)


def import_live_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import source_rows in chunks of at most a quarter of the rows, into a Parquet table and through a connector.

    In the first run the chunk with the highest id fails permanently; a rerun completes the import. Returns one row
    per run with its outcome, the table's resulting row count and the counts passed to the progress callback.
    """
    source_df = load(spark, data_dir, "source_rows")
    store_options = create_store(spark)
    table_dir = new_work_folder(spark)
    source_count, report_rows = source_df.count(), []
    options = WriteOptions(commit_rows=max(math.ceil(source_count / 4), 1))
    StandInTable({**store_options, connector.TABLE_OPTION: "rows"}).create(
        source_df.schema
    )
    parquet_args = (spark, table_dir, ["id"])
    connector_args = (spark, FORMAT, "rows", ["id"], store_options)
    tables = {
        ("files", "broken"): _FailingParquetTable(*parquet_args).create_if_absent(
            source_df.schema
        ),
        ("files", "rerun"): ParquetTable(*parquet_args),
        ("connector", "broken"): _FailingConnectorTable(*connector_args),
        ("connector", "rerun"): connector.ConnectorTable(*connector_args),
    }
    for run_labels, table in tables.items():
        progress_counts: list[int] = []
        try:
            report = import_table(
                input_path(data_dir, "source_rows"),
                table,
                options=options,
                watch=progress_counts.append,
            )
            outcome = True, report.rows_written
        except Exception as error:
            if STORE_FAILURE_MESSAGE not in str(error):
                raise
            outcome = False, error.rows_written
        report_rows.append(
            (
                *run_labels,
                source_count,
                *outcome,
                table.read().count(),
                list(dict.fromkeys(progress_counts)),
            )
        )
    return create_report_df(spark, COUNT_REPORT_SCHEMA, report_rows)


class _FailureInjector(Table):
    """Fails every task that writes rows from the chunk with the highest id."""

    def portions(self, staged: StagedRows, *args, **kwargs) -> Iterator[StagedRows]:
        remaining_rows = staged.count
        for chunk in super().portions(staged, *args, **kwargs):
            # Chunks are yielded in key order.
            remaining_rows -= chunk.count
            failing_df = chunk.rows.where(
                F.isnull(F.assert_true(F.isnull("id"), STORE_FAILURE_MESSAGE))
            )
            yield chunk if remaining_rows else replace(chunk, rows=failing_df)


class _FailingParquetTable(_FailureInjector, ParquetTable):
    """A Parquet table that fails on the last chunk."""


class _FailingConnectorTable(_FailureInjector, connector.ConnectorTable):
    """A connector table that fails on the last chunk."""


def _count_rows_and_matches(
    target_df: DataFrame, source_df: DataFrame
) -> tuple[int, int]:
    join_inputs = [
        df.select("id", F.struct(*source_df.columns).alias(name))
        for name, df in (("held", target_df), ("sent", source_df))
    ]
    return (
        join_inputs[0]
        .join(join_inputs[1], "id", "left")
        .agg(F.count("held"), F.count_if(F.expr("held <=> sent")))
        .first()
    )


def _max_batch_rows(spark: SparkSession, batches_dir: str, call_index: int) -> int:
    df = (
        spark.read.schema("id BIGINT")
        .option("pathGlobFilter", f"{call_index:06d}-*")
        .parquet(batches_dir)
    )
    return df.groupBy("_metadata.file_name").count().agg(F.max("count")).first()[0] or 0


def _settings(store_options: dict[str, str]) -> Settings:
    return Settings.of(store_options, {"format": FORMAT})
