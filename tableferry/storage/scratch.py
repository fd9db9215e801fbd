"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage, and the files survive executor loss, so a job that
loses nodes resumes from its last intermediate result.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.progress import SCRATCH_TAG, tagged_jobs
from tableferry.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise Refused(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for results that must outlive the call that writes them."""
    return str(shared_folder(spark) / f"work-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class StagedRows:
    """A materialized DataFrame, with the row count and metrics observed while writing it."""

    rows: DataFrame
    count: int
    measured: dict[str, Any]


class ScratchSpace:
    """A per-job staging area in the shared directory."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._numbers = itertools.count()

    def stage(self, rows: DataFrame, **metrics: Column) -> StagedRows:
        """Write ``rows`` to Parquet and read them back, computing the aggregate ``metrics`` during the write."""
        spark, path = rows.sparkSession, self._new_path()
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        with tagged_jobs(spark, SCRATCH_TAG):
            rows.observe(
                observation, F.count(F.lit(1)).alias("_count"), *metric_cols
            ).write.parquet(path)
        observed = observation.get
        return StagedRows(
            spark.read.schema(rows.schema).parquet(path),
            observed.pop("_count"),
            observed,
        )

    def stage_in_turn(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Write ``dfs`` sequentially and read them back as one DataFrame. ``dfs`` must not be empty."""
        path = self._new_path()
        for df in dfs:
            with tagged_jobs(df.sparkSession, SCRATCH_TAG):
                df.write.mode("append").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def stage_files(self, rows: DataFrame, rows_per_file: int) -> str:
        """Write ``rows`` to files of at most ``rows_per_file`` rows and return their directory."""
        path = self._new_path()
        with tagged_jobs(rows.sparkSession, SCRATCH_TAG):
            rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        return path

    def _new_path(self) -> str:
        return str(self._folder / f"step-{next(self._numbers)}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a temporary scratch space. DataFrames staged in it cannot be read after the context exits."""
    with shared_folder(spark).temporary_child("scratch-") as folder:
        yield ScratchSpace(folder)
