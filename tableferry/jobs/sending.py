"""Writes rows to a custom sink that has no Spark writer, such as a service's bulk endpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tableferry.operators.batches import SEGMENT_ROWS, PreparedLanes, Sink, send_batches
from tableferry.options import WriteOptions
from tableferry.progress import RowCounter, WriteReport
from tableferry.sources.folders import write_folder
from tableferry.storage.scratch import scratch_space


def write_batches(
    rows: DataFrame | PreparedLanes,
    sink: Sink,
    ledger_directory: str,
    group_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    options: WriteOptions = WriteOptions(),
    size: Column | None = None,
    segment_rows: int = SEGMENT_ROWS,
) -> WriteReport:
    """Send ``rows`` to ``sink`` in batches and write the batch ledger to ``ledger_directory``.

    See :func:`tableferry.operators.batches.send_batches` for the batching rules and the ledger
    schema. The reported total counts each row once, even if its batch was retried.
    """
    spark = (rows.rows if isinstance(rows, PreparedLanes) else rows).sparkSession
    rows_sent = spark.sparkContext.accumulator(0)
    observation = Observation()
    counter = RowCounter(
        spark, "the batch sink", options.report_seconds, probe=lambda: rows_sent.value
    )
    with counter, scratch_space(spark) as scratch:
        ledger_df = send_batches(
            rows,
            sink,
            scratch,
            group_by,
            order_by,
            options,
            size,
            rows_sent,
            segment_rows,
        )
        write_folder(
            ledger_df.observe(observation, F.sum("row_count").alias("rows")),
            ledger_directory,
        )
        return counter.finish(observation.get["rows"] or 0)
