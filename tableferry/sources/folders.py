"""Read and write Parquet folders, the interchange format for moving rows between tables."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import Refused
from tableferry.operators.filters import (
    FilterLike,
    as_filter,
    summarise_error,
    select_rows,
)
from tableferry.sources.pruning import prune_files
from tableferry.storage.files import Location
from tableferry.threads import parallel_map

# How long to wait for a folder that is missing mid-swap before treating the swap as interrupted.
SWAP_TIMEOUT_SECONDS = 2.0
# Columns of a binaryFile listing, excluding partition columns.
FILE_COLUMNS = ("path", "modificationTime", "length", "content")


def read_folder(
    spark: SparkSession, directory: str, schema: StructType | None = None
) -> DataFrame:
    """Read all Parquet files in ``directory`` as one DataFrame, inferring the schema unless one is given.

    Subfolders named ``column=value`` add a partition column, and filters on it prune whole subfolders.
    If an export was killed while swapping the folder, the previous export is restored and read.
    """
    return _load(spark, directory, format="parquet", schema=schema)


def read_uniform_folder(
    spark: SparkSession, directory: str, where: FilterLike = None
) -> DataFrame | None:
    """Read the rows of a folder that match the filter, or return ``None`` if it prunes every partition.

    Spark infers the schema from a single file, which would drop other files' columns or fill them with nulls.
    Files that differ in column names or types are therefore rejected. Files in pruned partitions are never
    opened, either for this check or for schema inference.
    """
    files = _load(spark, directory, format="binaryFile")
    partition_cols = files.drop(*FILE_COLUMNS).columns
    if not partition_cols and len(files._jdf.inputFiles()) < 2:
        return select_rows(read_folder(spark, directory), where)
    files = prune_files(files, partition_cols, as_filter(where))
    sample_files = dict(
        _read_footer_schemas(files, directory)
        .groupBy("schema")
        .agg(F.min("file"))
        .collect()
    )
    if not sample_files:
        return None
    readable_files = [
        file for schema_hash, file in sample_files.items() if schema_hash is not None
    ] or sample_files.values()
    schemas = [read_folder(spark, file).schema for file in sorted(readable_files)]
    if (
        len(
            field_sets := {
                frozenset((f.name, f.dataType.simpleString()) for f in schema)
                for schema in schemas
            }
        )
        > 1
    ):
        mismatched_cols = sorted(
            {
                name
                for name, _ in frozenset.union(*field_sets)
                - frozenset.intersection(*field_sets)
            }
        )
        raise Refused(
            f"The files in {directory} differ in {', '.join(mismatched_cols)}; import them with import_mixed"
        )
    return select_rows(read_folder(spark, directory, schemas[0]), where)


def read_partition_folder(spark: SparkSession, subfolder: str) -> DataFrame:
    """Read a single ``column=value`` subfolder, including its partition column."""
    return spark.read.option(
        "basePath", str(Location(spark, subfolder).parent)
    ).parquet(subfolder)


def read_by_schema(spark: SparkSession, *directories: str) -> list[DataFrame]:
    """Read the files in these folders into one DataFrame per distinct schema.

    Merging the schemas instead would make a missing column indistinguishable from an all-null one.
    Footers are read on the executors. A folder with a single schema is read as a whole, so individual
    file paths are only collected to the driver for mixed-schema folders.
    """
    paths_by_schema: dict[int, list[str]] = {}
    for directory in directories:
        footers_df = _read_footer_schemas(
            _load(spark, directory, format="binaryFile"), directory
        ).dropna()
        distinct_schemas = footers_df.select("schema").distinct().collect()
        for path, schema_hash in (
            [(directory, distinct_schemas[0].schema)]
            if len(distinct_schemas) == 1
            else footers_df.toLocalIterator()
        ):
            paths_by_schema.setdefault(schema_hash, []).append(path)
    if not paths_by_schema:
        raise Refused(f"There are no Parquet files in {', '.join(directories)}")
    return [
        spark.read.option("recursiveFileLookup", True).parquet(*paths)
        for paths in paths_by_schema.values()
    ]


def write_folder(
    rows: DataFrame,
    directory: str,
    partition_by: Sequence[str] = (),
    in_place: bool = False,
) -> int:
    """Overwrite ``directory`` with ``rows`` and return the number of rows written.

    Files are written to a sibling folder that is swapped in once all are complete, so a failed
    write leaves the previous contents readable. ``in_place`` uses Spark's plain overwrite instead,
    which clears the folder first but keeps no previous copy and needs no rename.
    """
    folder = Location(rows.sparkSession, directory)
    with nullcontext(folder) if in_place else folder.replacement() as path:
        count = _write(rows, str(path), partition_by, "static")
        if count == 0 and partition_by:
            # An empty partitioned write creates no subfolders, so write one empty file to preserve the schema.
            rows.limit(0).write.mode("append").parquet(str(path))
    return count


def overwrite_partitions(rows: DataFrame, directory: str, partition_by: str) -> int:
    """Overwrite only the partitions present in ``rows``, once all are written, and return the row count."""
    return _write(rows, directory, [partition_by], "dynamic")


def arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Convert a Spark path to an Arrow file system and path, for use inside tasks."""
    if urlsplit(path).scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write(
    rows: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> int:
    # Observing in the write stage keeps the count exact, because Spark counts each of its tasks only once.
    observation = Observation()
    observed_df = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*partition_by).parquet(path)
    return observation.get["rows"]


def _load(spark: SparkSession, directory: str, **how: object) -> DataFrame:
    try:
        try:
            return spark.read.load(directory, **how)
        except AnalysisException:
            Location(spark, directory).undo_cut_off_swap(SWAP_TIMEOUT_SECONDS)
            return spark.read.load(directory, **how)
    except AnalysisException as error:
        raise Refused(f"Cannot read {directory}: {summarise_error(error)}") from error


def _read_footer_schemas(files: DataFrame, directory: str) -> DataFrame:
    """Return each listed ``file`` with a hash of its ``schema``.

    The hash is null for non-Parquet files, which are left for the scan to handle. Only footers are fetched: on the
    executors, or in driver threads if Arrow cannot access the file system.
    """
    spark = files.sparkSession
    try:
        arrow_path(str(Location(spark, directory)))
    except (OSError, pa.ArrowException):
        paths = files.select("path").toArrow()["path"]
        schemas = pa.array(
            parallel_map(partial(_schema_hash_with_hadoop, spark), paths.to_pylist()),
            pa.string(),
        )
        schemas_df = spark.createDataFrame(pa.table({"file": paths, "schema": schemas}))
    else:
        schemas_df = files.select("path").mapInArrow(
            _read_schemas_with_arrow, "file STRING, schema STRING"
        )
    return schemas_df.select(
        "file", F.when(F.isnotnull("schema"), F.xxhash64("schema")).alias("schema")
    )


def _read_schemas_with_arrow(
    listings: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def read_schema_string(file: str) -> str | None:
        filesystem, path = arrow_path(file)
        try:
            return repr(
                sorted(
                    (field.name, str(field.type))
                    for field in pq.read_schema(path, filesystem=filesystem)
                )
            )
        except pa.ArrowInvalid:
            return None

    for listing in listings:
        schemas = map(read_schema_string, listing["path"].to_pylist())
        yield pa.record_batch(
            {"file": listing["path"], "schema": pa.array(schemas, pa.string())}
        )


def _schema_hash_with_hadoop(spark: SparkSession, file: str) -> str | None:
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(file)
    try:
        footer = reader.readFooter(
            spark._jsparkSession.sessionState().newHadoopConf(), path
        )
    except Py4JJavaError as error:
        if "is not a Parquet file" in str(error):
            return None
        raise
    return hashlib.sha256(
        footer.getFileMetaData().getSchema().toString().encode()
    ).hexdigest()
