"""Full and filtered exports, safe overwrites, and file and partition layouts."""

from __future__ import annotations

from dataclasses import astuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import TransferError
from tableferry.jobs import layouts, subsets, transfer
from tableferry.jobs.transfer import EXPORT, Transfer, export_rows, run_transfer
from tableferry.queries.common import (
    ACTIVE,
    PRIMARY_KEYS,
    input_path,
    input_table,
    union_with_label,
    load,
    registered,
    create_report_df,
    copy_input_table,
    utc_day_sql,
)
from tableferry.settings import Settings
from tableferry.sources.catalog import CatalogTable
from tableferry.sources.folders import read_folder
from tableferry.sources.parquet_table import ParquetTable
from tableferry.sources.table import RANGE_NO_COL
from tableferry.storage.ledger import Ledger
from tableferry.storage.scratch import new_work_folder

ALL_SOURCE_ROWS_SQL = "SELECT * FROM source_rows"


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all of source_rows using a table name and settings, as the CLI does."""
    return _run_export(spark, data_dir, None)


ACTIVE_SOURCE_ROWS_SQL = f"SELECT * FROM source_rows WHERE {ACTIVE}"


def export_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source rows that match a SQL predicate."""
    return _run_export(spark, data_dir, ACTIVE)


def _run_export(spark: SparkSession, data_dir: str, where: str | None) -> DataFrame:
    export_dir = new_work_folder(spark)
    run_transfer(
        spark,
        Transfer(EXPORT, "source_rows", export_dir, where),
        Settings.of({"url": data_dir}),
    )
    return read_folder(spark, export_dir)


FOLDER_BEFORE_AND_AFTER_RERUN_SQL = """
SELECT 'after_failure' AS phase, * FROM target_rows
UNION ALL SELECT 'after_rerun', * FROM source_rows
"""


def export_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check recovery by injecting a failure while overwriting an existing export, then rerunning.

    Returns the directory contents ``after_failure`` (still the previous export) and ``after_rerun``.
    """
    work_dir = new_work_folder(spark)
    export_dir = f"{work_dir}/export"
    snapshot_dir = f"{work_dir}/after_failure"
    transfer.export_table(input_table(spark, data_dir, "target_rows"), export_dir)
    source = _FailsOnFirstRead(spark, input_path(data_dir, "source_rows"))
    try:
        transfer.export_table(source, export_dir)
    except (PySparkException, Py4JJavaError) as error:
        if source.FAULT not in str(error):
            raise
    else:
        raise TransferError("The export that was made to fail has succeeded")
    export_rows(read_folder(spark, export_dir), snapshot_dir)
    transfer.export_table(source, export_dir)
    dfs_by_phase = {
        "after_failure": read_folder(spark, snapshot_dir),
        "after_rerun": read_folder(spark, export_dir),
    }
    return union_with_label("phase", dfs_by_phase)


class _FailsOnFirstRead(ParquetTable):
    """A table whose first scan fails at its maximum id, while other rows are being written."""

    FAULT = "Deliberate failure of a recovery drill"
    _has_failed = False

    def read(self) -> DataFrame:
        df = super().read()
        if self._has_failed:
            return df
        self._has_failed = True
        max_id = df.agg(F.max("id")).first()[0]
        if max_id is None:
            df = df.unionByName(self.spark.range(1), allowMissingColumns=True)
            max_id = 0
        return df.where(F.assert_true(F.col("id") != max_id, self.FAULT).isNull())


ROWS_BY_TABLE_PATH_SQL = """
SELECT 'myschema/mytable' AS table_path, * FROM source_rows
UNION ALL SELECT 'myschema.mytable', * FROM source_rows
UNION ALL SELECT 'table_in_root', * FROM target_rows
"""


def export_catalog_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two tables in the catalog and export them by slash-separated and dotted paths."""
    work_dir, dfs_by_path = new_work_folder(spark), {}
    with registered(
        spark,
        data_dir,
        {"myschema/mytable": "source_rows", "table_in_root": "target_rows"},
    ):
        for index, path in enumerate(
            ["myschema/mytable", "myschema.mytable", "table_in_root"]
        ):
            transfer.export_table(CatalogTable(spark, path), f"{work_dir}/{index}")
            dfs_by_path[path] = read_folder(spark, f"{work_dir}/{index}")
    return union_with_label("table_path", dfs_by_path)


def export_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a keyed table as 64 independent range scans of similar size, tagging rows with ``range_no``.

    source_rows is first loaded into a table clustered by key, as in a database, so that each scan
    reads only its own key range.
    """
    export_dir = new_work_folder(spark)
    export_rows(
        copy_input_table(spark, data_dir, "source_rows", pieces=64).read_ranges(64),
        export_dir,
    )
    return read_folder(spark, export_dir)


def export_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a keyed table in four key ranges, stopping after two and resuming in a second run."""
    table = copy_input_table(spark, data_dir, "source_rows", pieces=4)
    export_dir = new_work_folder(spark)
    ledger = Ledger(spark, new_work_folder(spark))
    transfer.export_resumable(table, export_dir, ledger, steps=4, at_most=2)
    transfer.export_resumable(table, export_dir, ledger, steps=4)
    return read_folder(spark, export_dir).drop(RANGE_NO_COL)


def export_even_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 32 balanced files in id order and return a manifest computed from them."""
    export_dir = new_work_folder(spark)
    layouts.export_balanced_files(
        load(spark, data_dir, "source_rows"), "id", export_dir, files=32
    )
    return layouts.build_file_manifest(read_folder(spark, export_dir), "id")


TENANT_MANIFEST_SQL = """
SELECT tenant_id, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
       CAST(sum(amount) AS DECIMAL(32, 9)) AS amount_sum,
       CAST(coalesce(sum(strlen(note)), 0) AS BIGINT) AS note_bytes
FROM source_rows GROUP BY tenant_id
"""


def export_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export source_rows partitioned by tenant and return a manifest computed from the written files."""
    source_df = load(spark, data_dir, "source_rows")
    export_dir = new_work_folder(spark)
    layouts.export_partitioned(source_df, "tenant_id", export_dir)
    return (
        read_folder(spark, export_dir, source_df.schema)
        .groupBy("tenant_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum("amount").alias("amount_sum"),
            F.coalesce(F.sum(F.octet_length("note")), F.lit(0)).alias("note_bytes"),
        )
    )


DAY_CHANGES_SQL = f"""
WITH sides AS (SELECT *, 1 AS was, 0 AS now FROM target_rows UNION ALL SELECT *, 0, 1 FROM source_rows),
distinct_rows AS (SELECT * EXCLUDE (was, now), sum(was) AS was, sum(now) AS now FROM sides GROUP BY ALL)
SELECT {utc_day_sql("dt")} AS dt_day,
       CASE WHEN sum(was) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'removed'
            WHEN bool_and(was = now) THEN 'kept' ELSE 'rewritten' END AS day_action,
       CAST(sum(was) AS BIGINT) AS old_rows, CAST(sum(now) AS BIGINT) AS new_rows
FROM distinct_rows GROUP BY 1
"""


def export_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive target_rows by day, refresh the archive from source_rows, and report the action per partition."""
    archive_dir = new_work_folder(spark)
    layouts.export_by_day(load(spark, data_dir, "target_rows"), "dt", archive_dir)
    changes = layouts.refresh_day_partitions(
        load(spark, data_dir, "source_rows"), "dt", archive_dir
    )
    return create_report_df(
        spark,
        "dt_day DATE, day_action STRING, old_rows BIGINT, new_rows BIGINT",
        map(astuple, changes),
    )


SAMPLE_WITH_LINE_COUNTS_SQL = """
SELECT s.*, (SELECT count(*) FROM row_lines l WHERE l.id = s.id) AS line_count
FROM source_rows s WHERE substr(md5(CAST(id AS VARCHAR)), 1, 2) < '1a'
"""


def export_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deterministic 10% sample of source_rows and their lines; return the rows with line counts."""
    work_dir = new_work_folder(spark)
    rows_dir = f"{work_dir}/rows"
    lines_dir = f"{work_dir}/lines"
    subsets.export_sample(
        load(spark, data_dir, "source_rows"),
        load(spark, data_dir, "row_lines"),
        "id",
        PRIMARY_KEYS["row_lines"],
        (rows_dir, lines_dir),
    )
    line_counts_df = (
        read_folder(spark, lines_dir)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    return (
        read_folder(spark, rows_dir)
        .join(line_counts_df, "id", "left")
        .fillna({"line_count": 0})
    )
