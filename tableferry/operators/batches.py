"""Send rows to a caller-provided sink in batches limited by row count and byte size, with retries.

Batches are built and sent on the executors. The result is a ledger with one row per batch.

Each group (a "lane") has its batches applied in order, regardless of its size. Batch boundaries are always
computed in parallel. A :class:`StagingSink` also receives batches in parallel and applies them when the group is
committed. A plain function applies each batch immediately, so it gets a group's batches sequentially, one segment
per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableferry.errors import Refused
from tableferry.functions.buckets import floor_div
from tableferry.functions.columns import columns, row_size_bytes
from tableferry.operators.joins import broadcast_if_small, lookup_join
from tableferry.operators.ordering import POSITION_COLUMN, with_positions
from tableferry.operators.packing import find_block_entries, pack_batches
from tableferry.options import WriteOptions
from tableferry.retry import retrying
from tableferry.storage.scratch import ScratchSpace, StagedRows

# Approximate number of a group's rows sent by one task. Larger groups are split across tasks.
SEGMENT_ROWS = 250_000

LANE = "_lane"
SIZE = "_size"
BATCHES_BEFORE = "_batches_before"
ROWS_BEFORE = "_rows_before"
ARRIVAL_COLUMN = "_arrival"
LEDGER_COUNTS_SCHEMA = (
    "batch_no LONG, row_count LONG, byte_count LONG, rows_so_far LONG, attempts INT"
)
TRANSIENT_ERRORS = (ConnectionError, TimeoutError)


@dataclass(frozen=True)
class Batch:
    """A batch of complete rows sent to a sink.

    ``lane`` identifies the group and ``number`` is the batch's 1-based sequence number within it.
    Both are stable across retries, so a sink can use them as an idempotency key.
    """

    rows: pa.Table
    lane: str
    number: int
    attempt: int


Sink = Callable[[Batch], None]


@runtime_checkable
class StagingSink(Protocol):
    """A sink that stages batches until commit, so a lane's batches may arrive out of order."""

    def __call__(self, batch: Batch) -> None:
        """Stage the batch under its lane and number without applying it."""

    def commit(self, lane: str, batches: int) -> None:
        """Apply the lane's batches in ascending order. Called after all have arrived, and must be idempotent."""


@dataclass(frozen=True)
class PreparedLanes(StagedRows):
    """Rows with lane and size columns, split by lane length.

    A ``short`` lane is sorted by the single task that sends it, so its ``POSITION_COLUMN`` is only a tiebreaker.
    In ``long`` lanes that column is the row's exact position, which is used to split the lane across tasks.
    """

    short: DataFrame
    long: StagedRows


def prepare_lanes(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchSpace,
    size: Column | None = None,
    segment_rows: int = SEGMENT_ROWS,
) -> PreparedLanes:
    """Stage rows with their sizes and a fixed order, so :func:`send_batches` can reuse them under any batch limits.

    Only groups with more than ``segment_rows`` rows are sorted and numbered here. There are few such groups,
    regardless of the total group count.
    """
    helper_columns = {
        LANE: _lane_key(group_by),
        ARRIVAL_COLUMN: F.monotonically_increasing_id(),
    }
    staged = scratch.stage(_with_row_size(df, size).withColumns(helper_columns))
    long_lanes = scratch.stage(
        staged.rows.groupBy(LANE)
        .count()
        .where(F.col("count") > segment_rows)
        .select(LANE)
    )
    short_rows = staged.rows
    long_rows = staged.rows.limit(0)
    if long_lanes.count:
        short_rows = lookup_join(
            staged.rows,
            long_lanes.rows,
            [LANE],
            "left_anti",
            [ARRIVAL_COLUMN],
            long_lanes.count,
        )
        long_rows = lookup_join(
            staged.rows,
            long_lanes.rows,
            [LANE],
            "left_semi",
            [ARRIVAL_COLUMN],
            long_lanes.count,
        )
    numbered = with_positions(
        long_rows,
        [LANE],
        [*order_by, ARRIVAL_COLUMN],
        scratch,
        few_groups=True,
        widest=F.max(SIZE),
    )
    return PreparedLanes(
        staged.rows.drop(ARRIVAL_COLUMN),
        staged.count,
        {},
        short_rows.withColumnRenamed(ARRIVAL_COLUMN, POSITION_COLUMN),
        numbered,
    )


def send_batches(
    rows: DataFrame | PreparedLanes,
    sink: Sink,
    scratch: ScratchSpace,
    group_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    options: WriteOptions = WriteOptions(),
    size: Column | None = None,
    sent_counter: Accumulator | None = None,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Send ``rows`` to ``sink`` and return a ledger of the batches sent, staged in ``scratch``.

    Each group is batched in ``order_by`` order. A batch ends before the row that would exceed a limit,
    and a row larger than the byte limit gets its own batch. Without ``group_by`` or ``order_by``, each
    input partition is a group and there is no shuffle. For batches to be deterministic across retries,
    rows that tie on ``order_by`` should be exact duplicates. ``sink`` must be idempotent: a batch is
    retried after a ``TransientError``, ``ConnectionError`` or ``TimeoutError``.

    The ledger contains the group columns, ``lane``, ``batch_no``, ``row_count``, ``byte_count``,
    ``rows_so_far`` (cumulative per group), ``attempts``, and ``first_`` and ``last_`` for each sort column.
    """
    if group_by and not order_by:
        raise Refused(
            "Groups need an order, or their batches would differ from one try to the next"
        )
    if not order_by:
        sorted_rounds = [
            _one_segment_per_lane(
                _with_row_size(rows, size).withColumn(
                    LANE, F.spark_partition_id().cast("string")
                )
            )
        ]
    else:
        if not isinstance(rows, PreparedLanes):
            rows = prepare_lanes(rows, group_by, order_by, scratch, size, segment_rows)
        short_rows, long_rows, rows = rows.short, rows.long, rows.rows.drop(LANE, SIZE)
        block_rows = max(1, segment_rows // options.max_rows) * options.max_rows
        segments = _one_segment_per_lane(short_rows).unionByName(
            _split_into_segments(long_rows, options, scratch, block_rows)
        )
        rounds = (
            [segments]
            if isinstance(sink, StagingSink)
            else _iter_segment_rounds(segments, block_rows, scratch)
        )
        sort_columns = [LANE, *columns(order_by), POSITION_COLUMN]
        sorted_rounds = (
            df.repartition(LANE, ROWS_BEFORE).sortWithinPartitions(*sort_columns)
            for df in rounds
        )

    ledger_fields = [rows.schema[name] for name in group_by]
    ledger_fields += StructType.fromDDL(f"lane STRING, {LEDGER_COUNTS_SCHEMA}").fields
    ledger_fields += [
        StructField(f"{prefix}_{name}", rows.schema[name].dataType)
        for name in order_by
        for prefix in ("first", "last")
    ]
    ledger_schema = StructType(ledger_fields).toNullable()
    sender = _BatchSender(
        sink,
        options,
        rows.columns,
        list(group_by),
        list(order_by),
        to_arrow_schema(ledger_schema),
        sent_counter,
    )
    ledger = scratch.stage_in_turn(
        df.mapInArrow(sender.send_partition, ledger_schema) for df in sorted_rounds
    )
    if isinstance(sink, StagingSink):
        batch_counts = ledger.groupBy("lane").agg(F.max("batch_no").alias("batches"))
        batch_counts.mapInArrow(sender.commit_lanes, batch_counts.schema).write.format(
            "noop"
        ).mode("append").save()
    return ledger


def _iter_segment_rounds(
    segments: DataFrame, block_rows: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Return one DataFrame per round, where round n contains the nth segment of every lane that has one."""
    segment_index = floor_div(F.col(ROWS_BEFORE), block_rows)
    partitioned = segments.withColumn("_depth", segment_index).repartitionByRange(
        "_depth", LANE
    )
    staged = scratch.stage(
        partitioned.sortWithinPartitions("_depth"), deepest=F.max("_depth")
    )
    return (
        staged.rows.where(f"_depth = {round_no}")
        for round_no in range((staged.measured["deepest"] or 0) + 1)
    )


def _with_row_size(df: DataFrame, size: Column | None) -> DataFrame:
    size = row_size_bytes(df.schema) if size is None else size
    return df.withColumn(SIZE, F.coalesce(size.cast("long"), F.lit(0)))


def _lane_key(group_by: Sequence[str]) -> Column:
    if not group_by:
        return F.lit("")
    return F.to_json(
        F.struct(*columns(group_by)),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )


def _split_into_segments(
    numbered: StagedRows, options: WriteOptions, scratch: ScratchSpace, block_rows: int
) -> DataFrame:
    """Assign each lane's numbered rows to segments of bounded length that start on a batch boundary."""
    df = numbered.rows.drop(ARRIVAL_COLUMN)
    block = floor_div(F.col(POSITION_COLUMN), block_rows)
    if (
        numbered.count <= block_rows
        or numbered.measured["widest"] * options.max_rows <= options.max_bytes
    ):
        # With a single block, or when only the row limit can end a batch, every block starts on a batch boundary.
        return df.withColumns(
            {
                ROWS_BEFORE: block * block_rows,
                BATCHES_BEFORE: block * (block_rows // options.max_rows),
            }
        )
    sizes = df.select(
        F.col(LANE).alias("lane"),
        F.col(POSITION_COLUMN).alias("position"),
        F.col(SIZE).alias("size"),
    )
    entries = find_block_entries(sizes, numbered.count, block_rows, options, scratch)
    return _join_block_entries(df.withColumn("_block", block), entries, scratch)


def _one_segment_per_lane(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {ROWS_BEFORE: F.lit(0).cast("long"), BATCHES_BEFORE: F.lit(0).cast("long")}
    )


def _join_block_entries(
    df: DataFrame, entries: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join each row to the last entry at or before its position, from either its own block or the previous one."""
    candidates = entries.select(
        F.col("lane").alias(LANE),
        F.explode(F.array("block", F.col("block") + 1)).alias("_block"),
        F.struct("start", "batches_before").alias("entry"),
    )
    entries_by_block = candidates.groupBy(LANE, "_block").agg(
        F.min("entry").alias("_earlier"), F.max("entry").alias("_later")
    )
    lookup = scratch.stage(entries_by_block)
    entry = F.when(
        F.col(POSITION_COLUMN) >= F.col("_later.start"), F.col("_later")
    ).otherwise(F.col("_earlier"))
    segments = df.join(broadcast_if_small(lookup.rows, lookup.count), [LANE, "_block"])
    segments = segments.withColumns(
        {ROWS_BEFORE: entry["start"], BATCHES_BEFORE: entry["batches_before"]}
    )
    return segments.drop("_block", "_earlier", "_later")


@dataclass(frozen=True)
class _BatchSender:
    """Sends one task's batches, holding at most one batch and one Arrow chunk in memory."""

    send: Sink
    options: WriteOptions
    row_columns: list[str]
    group_by: list[str]
    order_by: list[str]
    ledger_schema: pa.Schema
    sent: Accumulator | None

    def send_partition(
        self, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (lane, cumulative_rows, batch_no), segment_chunks in groupby(
            _split_chunks_by_segment(chunks), itemgetter(0)
        ):
            ledger_rows = []
            for batch in pack_batches(
                map(itemgetter(1), segment_chunks),
                lambda chunk: chunk[SIZE].to_numpy(),
                self.options,
            ):
                batch_no = batch_no + 1
                cumulative_rows = cumulative_rows + batch.num_rows
                ledger_rows.append(self._send(batch, lane, batch_no, cumulative_rows))
            yield pa.RecordBatch.from_pylist(ledger_rows, self.ledger_schema)

    def commit_lanes(
        self, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            for commit_args in chunk.to_pylist():
                retrying(
                    lambda _: self.send.commit(**commit_args),
                    self.options,
                    also_after=TRANSIENT_ERRORS,
                )
            yield chunk

    def _send(
        self, batch: pa.Table, lane: str, batch_no: int, cumulative_rows: int
    ) -> dict:
        payload = batch.select(self.row_columns)

        def send_once(attempt_no: int) -> int:
            self.send(Batch(payload, lane, batch_no, attempt_no))
            return attempt_no

        attempts = retrying(send_once, self.options, also_after=TRANSIENT_ERRORS)
        ledger_row = {"lane": lane, "batch_no": batch_no, "attempts": attempts}
        ledger_row |= {"row_count": batch.num_rows, "rows_so_far": cumulative_rows}
        ledger_row["byte_count"] = int(batch[SIZE].to_numpy().sum())
        ledger_row |= {name: batch[name][0].as_py() for name in self.group_by}
        for name in self.order_by:
            ledger_row |= {
                f"first_{name}": batch[name][0].as_py(),
                f"last_{name}": batch[name][-1].as_py(),
            }
        if self.sent is not None:
            self.sent.add(batch.num_rows)
        return ledger_row


def _split_chunks_by_segment(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split Arrow chunks at segment boundaries, yielding ``(segment_key, slice)`` pairs."""
    for chunk in chunks:
        if not chunk.num_rows:
            continue
        lane_codes = chunk[LANE].dictionary_encode().indices.to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(lane_codes) | np.diff(chunk[ROWS_BEFORE].to_numpy()))
            + 1
        )
        for start, end in zip([0, *boundaries], [*boundaries, chunk.num_rows]):
            segment_key = tuple(
                chunk[name][start].as_py()
                for name in (LANE, ROWS_BEFORE, BATCHES_BEFORE)
            )
            yield segment_key, chunk.slice(start, end - start)
