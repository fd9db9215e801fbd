"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableferry.progress import tagged_jobs


def create_spark_session(base_dir: Path) -> SparkSession:
    """Create a local session tuned for small jobs, with its files in ``base_dir``. Each task gets two attempts."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    spark = SparkSession.builder.master("local[4,2]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    return spark


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset in which NaN equals NaN and -0.0 differs from 0.0."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(_to_hashable, rows))


def values(df: DataFrame, column: str) -> list:
    return sorted(df.select(column).toArrow()[0].to_pylist())


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_duckdb_query(data_dir, sql)
    assert df.columns == expected.column_names
    assert to_multiset(df) == to_multiset(expected)


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Write each DataFrame as a Parquet table in ``data_dir`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def list_data_files(directory: Path) -> set[Path]:
    """Return the relative paths of the Parquet files in ``directory``, skipping hidden paths as a reader would."""
    relative_paths = (
        path.relative_to(directory) for path in directory.rglob("*.parquet")
    )
    return {
        path
        for path in relative_paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    }


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def metered(spark: SparkSession) -> Iterator[Counter]:
    """Collect the block's job metrics on exit: rows ``read``, ``written`` and ``shuffled``, plus ``shuffled_bytes``."""
    tag = uuid.uuid4().hex
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    with tagged_jobs(spark, tag):
        yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # A long-running session evicts stages from the status store, starting with skipped ones.
        if jvm_context.statusTracker().getStageInfo(stage_id).isDefined():
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
            metrics.update(
                shuffled=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
            )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float) and (
        math.isnan(value) or (value == 0 and math.copysign(1, value) < 0)
    ):
        return repr(value)
    return value
