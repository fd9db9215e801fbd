"""Count the rows acknowledged by a connector, task by task, while a write is running.

A write task succeeds only after the connector has accepted all of its rows. Spark merges a task's accumulator
updates on success and discards them on failure, so each task can simply count the rows it sends to the connector.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.progress import ProgressCallback


class AckedRowCounter:
    """Tracks the ``total`` rows from successful tasks across one or more writes, calling ``on_progress`` on each update."""

    def __init__(self, on_progress: ProgressCallback):
        self.total = 0
        self._progress = on_progress
        self._counted: set[int] = set()

    def counting(self, df: DataFrame, weight: Column) -> DataFrame:
        """Instrument ``df`` for the next write, counting each row as ``weight``. Only the weights are sent to Python."""
        self._counted = set()
        accumulator = df.sparkSession.sparkContext.accumulator(
            self, _PartitionCountsParam()
        )

        @F.arrow_udf("boolean")
        def count(weights: Iterator[pa.Array]) -> Iterator[pa.Array]:
            total = 0
            for batch in weights:
                total += pc.sum(batch, min_count=0).as_py()
                accumulator.add({TaskContext.get().partitionId(): total})
                yield pa.repeat(True, len(batch))

        return df.where(count.asNondeterministic()(weight))

    def update(self, partition_counts: Mapping[int, int]) -> None:
        """Add per-partition row counts to the total, skipping partitions already counted by another task attempt."""
        for partition_id in partition_counts.keys() - self._counted:
            self._counted.add(partition_id)
            self.total += partition_counts[partition_id]
            self._progress(self.total)


class _PartitionCountsParam(AccumulatorParam):
    """Tasks accumulate into a plain dict, which the driver merges into its :class:`AckedRowCounter`."""

    def zero(self, value: object) -> dict[int, int]:
        return {}

    def addInPlace(self, counts, updates: Mapping[int, int]):
        counts.update(updates)
        return counts
