"""Input tables, filters and SQL fragments shared by the queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableferry.functions.columns import quoted
from tableferry.jobs.transfer import export_table
from tableferry.operators.filters import FilterLike
from tableferry.operators.joins import union_all
from tableferry.options import UpsertRule
from tableferry.sources.catalog import catalog_name
from tableferry.sources.folders import read_folder
from tableferry.sources.parquet_table import ParquetTable
from tableferry.sources.table import split_table_path
from tableferry.storage.files import Location
from tableferry.storage.scratch import new_work_folder

PRIMARY_KEYS = {
    "source_rows": ["id"],
    "target_rows": ["id"],
    "typed_rows": ["id"],
    "row_lines": ["id", "line_no"],
    "tenants": ["tenant_id"],
}

CUTOFF = "2026-02-03T00:00:00.000000Z"
ACTIVE = "id > 100 AND status='active'"
CUTOFF_FILTER = f"dt <= '{CUTOFF}'"
ID_NOT_NULL_FILTER = "id IS NOT NULL"

# Keep the latest version of each key. The landing date (drop_day) is not stored.
LATEST_VERSION_RULE = UpsertRule(
    order_by=["ver"], ignore=["drop_day"], ties_are_copies=True
)

ROW_COLUMNS = "id, ver, tenant_id, parent_id, status, dt, amount, attrs, note"
CUTOFF_SQL = "TIMESTAMPTZ '2026-02-03 00:00:00+00'"
ROW_SIZE_SQL = "56 + coalesce(strlen(status), 0) + coalesce(strlen(attrs), 0) + coalesce(strlen(note), 0)"


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_folder(spark, input_path(data_dir, name))


def input_table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    """Return an input table for reading."""
    return ParquetTable(spark, input_path(data_dir, name), PRIMARY_KEYS.get(name, ()))


def copy_input_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    path: str | None = None,
    pieces: int | None = None,
) -> ParquetTable:
    """Create a writable copy of an input table, with its primary key."""
    table = ParquetTable(spark, path or new_work_folder(spark), PRIMARY_KEYS[name])
    return table.create(load(spark, data_dir, name), pieces)


@contextmanager
def registered(
    spark: SparkSession, data_dir: str, tables: Mapping[str, str]
) -> Iterator[None]:
    """Register input tables in the session catalog under their table paths for the duration of the block.

    They are external tables, so dropping them leaves their files intact. Existing schemas are
    reused and are not dropped.
    """
    with ExitStack() as cleanup:
        for path, name in tables.items():
            for schema in map(quoted, split_table_path(path)[:-1]):
                if not spark.catalog.databaseExists(schema):
                    spark.sql(
                        f"CREATE SCHEMA {schema} LOCATION :folder",
                        {"folder": new_work_folder(spark)},
                    )
                    cleanup.callback(spark.sql, f"DROP SCHEMA {schema}")
            spark.catalog.createTable(
                catalog_name(path),
                str(Location(spark, input_path(data_dir, name))),
                "parquet",
            )
            cleanup.callback(spark.sql, f"DROP TABLE {catalog_name(path)}")
        yield


def export_and_read(
    spark: SparkSession, data_dir: str, name: str, where: FilterLike
) -> DataFrame:
    """Export an input table with a filter and read the output back."""
    export_dir = new_work_folder(spark)
    export_table(input_table(spark, data_dir, name), export_dir, where)
    return read_folder(spark, export_dir)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        [
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        ]
    )


def create_report_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a job's report, which has one row per table, call or day."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def latest_per_key_sql(
    from_clause: str, key: str = "id", order: str = "ver DESC"
) -> str:
    """Build SQL that selects the first row per key by ``order``. ``from_clause`` is the text after ``FROM``."""
    return f"SELECT * FROM {from_clause} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


def target_after_upsert_sql(updates_sql: str) -> str:
    """Build SQL for target_rows after upserting the full rows returned by ``updates_sql``."""
    return f"""
WITH winners AS ({updates_sql})
SELECT {ROW_COLUMNS} FROM winners
UNION ALL SELECT {ROW_COLUMNS} FROM target_rows ANTI JOIN winners USING (id)
"""


def utc_day_sql(timestamp_expr: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"
