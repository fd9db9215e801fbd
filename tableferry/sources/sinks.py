"""A built-in sink for batched writes."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.operators.batches import Batch
from tableferry.operators.upsert import KEY_COUNT_COL, latest_per_key
from tableferry.options import UpsertRule
from tableferry.sources.folders import arrow_path
from tableferry.storage.files import Location


@dataclass(frozen=True)
class FolderSink:
    """A staging sink that writes each batch as one Parquet file in ``directory``, which all executors must share.

    Files are named by batch number, so resending a batch is idempotent. A lane's files stay in a hidden
    subdirectory until the lane is committed. Use a separate directory for each job.
    """

    directory: str

    def __call__(self, batch: Batch) -> None:
        fs, root = arrow_path(self.directory)
        staging_dir = f"{root}/.{_folder_name(batch.lane)}"
        fs.create_dir(staging_dir)
        temp_path = f"{staging_dir}/.draft-{uuid.uuid4().hex}"
        pq.write_table(batch.rows, temp_path, filesystem=fs)
        fs.move(temp_path, f"{staging_dir}/{batch.number:012d}.parquet")

    def commit(self, lane: str, batches: int) -> None:
        fs, root = arrow_path(self.directory)
        if not fs.get_file_info(
            f"{root}/{_folder_name(lane)}/{batches:012d}.parquet"
        ).is_file:
            fs.move(f"{root}/.{_folder_name(lane)}", f"{root}/{_folder_name(lane)}")

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        keys: Sequence[str] = (),
        with_batch_no: bool = False,
    ) -> DataFrame:
        """Read the committed rows, optionally with the ``batch_no`` of the batch that wrote them.

        If ``keys`` is given, deduplicate by key, keeping the last row that the key's lane sent.
        """
        Location(spark, self.directory).make_folder()
        df = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.directory)
        )
        if with_batch_no:
            df = df.withColumn(
                "batch_no",
                F.substring_index("_metadata.file_name", ".", 1).cast("long"),
            )
        if not keys:
            return df
        rule = UpsertRule(["_sent"], ignore=["_sent"], ties_are_copies=True)
        sequenced_df = df.withColumn(
            "_sent", F.struct("_metadata.file_path", "_metadata.row_index")
        )
        return latest_per_key(sequenced_df, keys, rule).drop(KEY_COUNT_COL)


def _folder_name(lane: str) -> str:
    return hashlib.md5(lane.encode()).hexdigest()
