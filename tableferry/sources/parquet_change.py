"""Applying incoming rows to the files of a Parquet table, at a cost that follows the change.

Only the pieces that the keys fall in are looked at. Of those, a file whose statistics place it outside the incoming
keys' reach is skipped, and the others give at first only their key columns. A filter of the incoming keys picks
out the stored rows that may be affected, which tells the files that hold a replaced row. Those alone are read
whole and rewritten, and their other rows pass from file to file without a shuffle.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import columns
from tableferry.operators.joins import estimate_size_bytes, fits_broadcast
from tableferry.operators.key_filter import KeyFilter
from tableferry.operators.portions import GREATEST, LEAST
from tableferry.operators.upsert import KEY_COUNT_COL, resolve_upserts
from tableferry.options import Method, Overwrite, UpsertRule, WriteOptions
from tableferry.sources.layout import BUCKET_COL, TableLayout
from tableferry.sources.pieces import (
    REST,
    BucketStore,
    source_file_column,
    rebalance_by_bucket,
)
from tableferry.storage.scratch import ScratchSpace, StagedRows

FILE_COL = "tableferry_file"
# Once a piece has more part-filled files than this, the next change to it merges them.
MOST_PART_FILLED_FILES = 16
# How many bytes of Parquet a task takes on when rows go to their piece without a shuffle.
BYTES_PER_TASK = 16 << 20
# The scan of the stored rows is given at most this many stretches of keys to look in.
MOST_STRETCHES = 64


@dataclass(frozen=True)
class IncomingStats:
    """The ``counts`` of incoming rows for each piece that gets any, and a condition that all their keys meet."""

    counts: dict[int, int]
    reach: str = "true"

    @staticmethod
    def measures(layout: TableLayout) -> dict[str, Column]:
        """The ends of the incoming keys, which :meth:`of` expects among what was measured."""
        first = layout.position()[0]
        return {LEAST: F.min(first), GREATEST: F.max(first)}

    @classmethod
    def of(cls, incoming: StagedRows, layout: TableLayout) -> IncomingStats:
        """Several pieces take a job, with a row for each. A hashed first key column has no neighbours to reach."""
        if layout.cuts:
            by_piece = layout.with_piece(incoming.rows).groupBy(BUCKET_COL)
            found = by_piece.agg(
                F.count(F.lit(1)), *cls.measures(layout).values()
            ).collect()
        else:
            found = [
                (
                    layout.numbers[0],
                    incoming.count,
                    incoming.measured[LEAST],
                    incoming.measured[GREATEST],
                )
            ]
        counts = {number: count for number, count, _, _ in found}
        if not layout.ordered_keys or not found:
            return cls(counts)
        key = columns(layout.keys)[0]
        stretches = _merge_intervals(sorted((low, high) for _, _, low, high in found))
        return cls(
            counts,
            " OR ".join(
                f"{key} >= {low} AND {key} <= {high}" for low, high in stretches
            ),
        )


@dataclass(frozen=True)
class TableChange:
    """``incoming`` rows, one per key and each with its piece, and their ``arrivals`` in a table that is held."""

    pieces: BucketStore
    incoming: StagedRows
    arrivals: IncomingStats
    options: WriteOptions
    scratch: ScratchSpace

    def apply(self, rule: UpsertRule) -> int:
        """Store the rows that ``rule`` lets in, all or none, and count them. One with 0 ``COPIES`` deletes its key."""
        rows = self.incoming.rows
        layout = self.pieces.layout
        is_patch = not set(layout.schema.names) <= set(rows.columns)
        if not is_patch and self._is_large_append():
            return self._rewrite([], rows, KeyFilter(layout.keys))
        key_filter = self._filter_of(rows, self.incoming.count)
        suspects = self._suspects(self.pieces.read(self.arrivals.counts), key_filter)
        if is_patch:
            suspects = self._suspects(
                self.pieces.read_files(self._files_hit(suspects, key_filter)),
                key_filter,
            )
        elif rule.overwrite == Overwrite.ALWAYS:
            return self._rewrite(
                self._files_hit(suspects, key_filter), rows, key_filter
            )

        # An accepted row takes the columns that it lacks from the stored one, and so also that row's file.
        accepted = self.scratch.stage(
            resolve_upserts(rows, suspects, layout.keys, rule),
            files=F.collect_set(FILE_COL),
        )
        if not accepted.count:
            return 0
        if accepted.count < self.incoming.count:
            key_filter = self._filter_of(accepted.rows, accepted.count)
        return self._rewrite(
            accepted.measured["files"], accepted.rows.drop(FILE_COL), key_filter
        )

    @cached_property
    def _files(self) -> list[str]:
        return self.pieces.files(self.arrivals.counts)

    @property
    def _looks_first(self) -> bool:
        """Whether to find out which files are hit. Where each piece is one file, only the bulk method stops to look."""
        has_choice = len({file.partition("/")[0] for file in self._files}) < len(
            self._files
        )
        return bool(self._files) and (
            has_choice or self.options.method != Method.UPSERT
        )

    def _is_large_append(self) -> bool:
        """Whether the keys are so many that a filter takes a job to build, and no stored row is within their reach."""
        if fits_broadcast(
            self.incoming.rows.sparkSession,
            self.incoming.measured["key_bytes"],
            self.incoming.count,
        ):
            return False
        if not self._looks_first:
            return not self._files
        return (
            self.pieces.read(self.arrivals.counts).where(self.arrivals.reach).isEmpty()
        )

    def _suspects(self, stored: DataFrame, key_filter: KeyFilter) -> DataFrame:
        names = columns(self.pieces.layout.schema.names)
        return key_filter.suspects(
            stored.where(self.arrivals.reach).select(
                *names, source_file_column().alias(FILE_COL)
            )
        )

    def _filter_of(self, rows: DataFrame, count: int) -> KeyFilter:
        return KeyFilter.of(
            rows,
            self.pieces.layout.keys,
            count,
            self.incoming.measured["key_bytes"],
            self.scratch,
        )

    def _files_hit(self, suspects: DataFrame, key_filter: KeyFilter) -> list[str]:
        """The files that hold an incoming key or, without a look, all that may."""
        if not self._looks_first:
            return self._files
        if key_filter.exact is None:
            keys = self.pieces.layout.keys
            suspects = suspects.join(
                self.incoming.rows.select(*columns(keys)).hint("merge"),
                keys,
                "left_semi",
            )
        return suspects.agg(F.collect_set(FILE_COL)).first()[0]

    def _rewrite(
        self, hit: Sequence[str], changes: DataFrame, key_filter: KeyFilter
    ) -> int:
        """Write ``changes``, whose keys the filter holds, with the other rows of the files ``hit``, in their place."""
        loose = _files_to_compact(self._files)
        stored = self.pieces.read_files(sorted(set(hit) - loose))
        if key_filter.exact is not None:
            merged = (
                _union_by_name(
                    changes, key_filter.others(self.pieces.read_files(loose))
                )
                if loose
                else changes
            )
            merged = (
                rebalance_by_bucket(merged)
                if len(self.arrivals.counts) > 1
                else _coalesce_for_write(merged)
            )
        else:
            merged = self._paired(
                changes,
                _union_by_name(
                    key_filter.suspects(stored), self.pieces.read_files(loose)
                ),
            )
        rows = _union_by_name(merged, key_filter.others(stored)).where(
            f"NOT {KEY_COUNT_COL} <=> 0"
        )
        return self.pieces.write(
            rows, self.options, loose.union(hit), let_in=F.count(KEY_COUNT_COL)
        )["let_in"]

    def _paired(self, changes: DataFrame, suspects: DataFrame) -> DataFrame:
        """The changes, and the stored rows that none of them replaces.

        One range shuffle both pairs them and lays out the new files, where a join would scatter each piece
        over all tasks and need a second shuffle to gather it.
        """
        place = columns([BUCKET_COL, *self.pieces.layout.keys])
        rank = F.row_number().over(
            Window.partitionBy(*place).orderBy(F.isnull(KEY_COUNT_COL))
        )
        return (
            _union_by_name(changes, suspects)
            .repartitionByRange(*place)
            .withColumn("_rank", rank)
            .where("_rank = 1")
        )


def _merge_intervals(stretches: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ascending stretches, joined across all but the widest gaps so that at most ``MOST_STRETCHES`` are left."""
    lows, highs = zip(*stretches)
    breaks = sorted(
        heapq.nlargest(
            MOST_STRETCHES - 1,
            range(1, len(lows)),
            key=lambda at: lows[at] - highs[at - 1],
        )
    )
    return [
        (lows[start], highs[end - 1])
        for start, end in zip([0, *breaks], [*breaks, len(lows)])
    ]


def _union_by_name(rows: DataFrame, more: DataFrame) -> DataFrame:
    return rows.unionByName(more, allowMissingColumns=True)


def _coalesce_for_write(rows: DataFrame) -> DataFrame:
    """Rows from files that all go to one piece need no shuffle, only so few tasks that those write full files."""
    return rows.coalesce(max(math.ceil(estimate_size_bytes(rows) / BYTES_PER_TASK), 1))


def _files_to_compact(files: Sequence[str]) -> set[str]:
    """The part-filled files of the pieces that have too many of them."""
    by_piece = defaultdict(list)
    for file in files:
        if f"/{REST}" in file:
            by_piece[file.partition("/")[0]].append(file)
    return {
        file
        for own in by_piece.values()
        if len(own) > MOST_PART_FILLED_FILES
        for file in own
    }
