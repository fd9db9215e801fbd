"""Shared streaming utilities: reading an input directory, deduplicating redelivered rows, and starting queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Keep state on disk because it grows with the stream. Explicit session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An executor may host hundreds of state stores, so share one memory budget and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    max_bytes_per_batch: int = 256 * 2**30,
) -> DataFrame:
    """Stream the Parquet files under ``directory`` recursively, splitting any backlog into bounded micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.option("recursiveFileLookup", True).parquet(directory)


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ``id_col`` value, no matter how far apart the duplicates arrive.

    Streaming deduplication has no map-side step and would shuffle all duplicates of a row to one
    task. To limit skew, each task first deduplicates its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = (
                batch[id_col]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            yield batch.take(np.unique(codes, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger interval of a streaming query.

    ``every`` is an interval such as ``"30 seconds"``. If unset, the query processes the available data and stops.
    """

    checkpoint: str
    every: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _with_state_store_defaults(spark):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _with_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply the state store defaults temporarily. A query copies the session config when it starts."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
