"""Compute size-limited batch boundaries in parallel for groups of any size.

A batch ends before the row that would exceed a limit, so each boundary depends on the previous one
and a naive implementation is sequential. However, a batch has at most ``max_rows`` rows, so the first
batch in a block has at most that many possible start positions. For each of them, the block computes
a transition: where the next block's first batch would start, and after how many batches. Transitions
are then composed a few blocks at a time, so each task processes a bounded number of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.buckets import floor_div
from tableferry.options import WriteOptions
from tableferry.storage.scratch import ScratchSpace

FAN_IN = 16

BLOCK_TRANSITION_SCHEMA = "lane STRING, block LONG, start LONG, next LONG, batches LONG"
BLOCK_ENTRY_SCHEMA = "lane STRING, block LONG, start LONG, batches_before LONG"


def find_block_entries(
    sizes_df: DataFrame,
    max_lane_rows: int,
    rows_per_block: int,
    options: WriteOptions,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the first batch that starts in each block as ``lane, block, start, batches_before``.

    ``sizes_df`` has the columns ``lane, position, size``. Each lane is batched independently, and block
    *b* starts at position ``b * rows_per_block``. ``rows_per_block`` must be at least ``options.max_rows``.
    The final block may be omitted if no batch starts in it.
    """
    max_rows = options.max_rows
    max_bytes = options.max_bytes

    def compute_transitions(key: tuple[str, int], pdf: pd.DataFrame) -> pd.DataFrame:
        lane, block = key
        block_start = block * rows_per_block
        ends = find_batch_ends(
            pdf.sort_values("position")["size"].to_numpy(), max_rows, max_bytes
        )[:rows_per_block]
        exits, batch_counts = _follow_pointers(ends, np.ones_like(ends), len(ends))
        # A batch carried over from the previous block cannot end later than one starting at this block's first row.
        starts = np.arange(min(ends[0] + 1, max_rows, len(ends)))
        return pd.DataFrame(
            {
                "lane": lane,
                "block": block,
                "start": block_start + starts,
                "next": block_start + exits[starts],
                "batches": batch_counts[starts],
            }
        )

    # Each block also receives the first rows of the next block, to determine where its last batch ends.
    block = floor_div(F.col("position"), rows_per_block)
    is_lookahead = (block > 0) & (F.col("position") % rows_per_block < max_rows)
    blocks = F.explode(
        F.when(is_lookahead, F.array(block, block - 1)).otherwise(F.array(block))
    )
    transitions_df = (
        sizes_df.withColumn("block", blocks)
        .groupBy("lane", "block")
        .applyInPandas(compute_transitions, BLOCK_TRANSITION_SCHEMA)
    )
    return _entries(
        scratch.stage(transitions_df).rows, -(-max_lane_rows // rows_per_block), scratch
    )


def find_batch_ends(sizes: np.ndarray, max_rows: int, max_bytes: int) -> np.ndarray:
    """Return the exclusive end index of a batch starting at each row. An oversized row gets its own batch."""
    cumulative_bytes = np.cumsum(sizes, dtype=np.int64)
    ends_by_bytes = np.searchsorted(
        cumulative_bytes, cumulative_bytes - sizes + max_bytes, side="right"
    )
    index = np.arange(len(sizes))
    return np.clip(ends_by_bytes, index + 1, index + max_rows)


def pack_batches(
    chunks: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.Table], np.ndarray],
    options: WriteOptions,
) -> Iterator[pa.Table]:
    """Regroup ``chunks`` into batches within the row and byte limits, buffering at most one batch and one chunk."""
    pending = None
    for chunk in filter(len, chunks):
        table = pa.Table.from_batches([chunk])
        table = table if pending is None else pa.concat_tables([pending, table])
        ends = find_batch_ends(
            get_row_sizes(table), options.max_rows, options.max_bytes
        )
        start = 0
        while ends[start] < table.num_rows:
            yield table.slice(start, ends[start] - start)
            start = ends[start]
        pending = table.slice(start)
    if pending is not None:
        yield pending


def batch_number(row_size: Column, options: WriteOptions) -> Column:
    """Split each existing partition into batches within the limits and return a globally unique batch ID."""

    @F.arrow_udf("long")
    def assign_batch_ids(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_id = TaskContext.get().partitionId() << 32
        pending = np.zeros(0, np.int64)
        for chunk in chunks:
            sizes = np.concatenate([pending, chunk.to_numpy()])
            ends = find_batch_ends(sizes, options.max_rows, options.max_bytes)
            starts = [0]
            while ends[starts[-1]] < len(sizes):
                starts.append(ends[starts[-1]])
            yield pa.array(
                batch_id
                + np.searchsorted(
                    starts[1:], np.arange(len(pending), len(sizes)), side="right"
                )
            )
            batch_id = batch_id + len(starts) - 1
            pending = sizes[starts[-1] :]

    return assign_batch_ids.asNondeterministic()(row_size)


def _entries(links: DataFrame, block_count: int, scratch: ScratchSpace) -> DataFrame:
    """Find block entries recursively: merge adjacent blocks, then traverse from each merged block's entry."""
    grouped_df = links.withColumn("parent", floor_div(F.col("block"), FAN_IN))
    if block_count <= FAN_IN:
        return grouped_df.groupBy("lane").applyInPandas(
            lambda pdf: _traverse_transitions(pdf, 0, 0), BLOCK_ENTRY_SCHEMA
        )
    merged_df = grouped_df.groupBy("lane", "parent").applyInPandas(
        _merge_block_transitions, BLOCK_TRANSITION_SCHEMA
    )
    parent_entries_df = _entries(
        scratch.stage(merged_df).rows, -(-block_count // FAN_IN), scratch
    )

    def traverse_from_entry(
        transitions_pdf: pd.DataFrame, entry_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if entry_pdf.empty:
            return entry_pdf
        return _traverse_transitions(
            transitions_pdf,
            entry_pdf["start"].item(),
            entry_pdf["batches_before"].item(),
        )

    cogrouped = grouped_df.groupBy("lane", "parent").cogroup(
        parent_entries_df.groupBy("lane", "block")
    )
    return cogrouped.applyInPandas(traverse_from_entry, BLOCK_ENTRY_SCHEMA)


def _merge_block_transitions(links: pd.DataFrame) -> pd.DataFrame:
    """Compose the transitions of consecutive blocks into those of a single parent block."""
    links = links.sort_values("start", ignore_index=True)
    starts = links["start"].to_numpy()
    next_starts = links["next"].to_numpy()
    next_indices = np.searchsorted(starts, next_starts)
    is_exit = starts[np.minimum(next_indices, len(starts) - 1)] != next_starts
    # A transition that exits these blocks gets an out-of-range target that encodes its own index.
    targets = np.where(is_exit, len(starts) + np.arange(len(starts)), next_indices)
    exits, batch_counts = _follow_pointers(
        targets, links["batches"].to_numpy(), len(starts)
    )
    merged_pdf = links.assign(
        block=links["parent"],
        next=next_starts[exits - len(starts)],
        batches=batch_counts,
    )
    return merged_pdf.loc[
        links["block"] == links["block"].iloc[0],
        ["lane", "block", "start", "next", "batches"],
    ]


def _traverse_transitions(
    links: pd.DataFrame, start: int, batches_before: int
) -> pd.DataFrame:
    transitions_by_start = links.set_index("start")
    entries = []
    while start in transitions_by_start.index:
        transition = transitions_by_start.loc[start]
        entries.append((transition["lane"], transition["block"], start, batches_before))
        start = transition["next"]
        batches_before = batches_before + transition["batches"]
    return pd.DataFrame(entries, columns=["lane", "block", "start", "batches_before"])


def _follow_pointers(
    targets: np.ndarray, lengths: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each index, return the first reachable target at or beyond ``limit`` and the total path length."""
    targets, lengths = targets.copy(), lengths.copy()
    while (unresolved := np.flatnonzero(targets < limit)).size:
        successors = targets[unresolved]
        lengths[unresolved] += lengths[successors]
        targets[unresolved] = targets[successors]
    return targets, lengths
