"""Map the keys of a Parquet table to range buckets."""

from __future__ import annotations

import itertools
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tableferry.functions.buckets import composite_range_index, long_array_literal
from tableferry.functions.columns import column, columns
from tableferry.sources.key_order import Boundary

BUCKET_COL = "key_piece"
LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key columns, bucket split points (``cuts``) and bucket IDs (``numbers``).

    A key's position is a list of integers: its leading integer columns unchanged, to preserve locality, followed by
    a hash of any remaining columns. Every key column contributes, so even a heavily skewed value can be split.
    """

    schema: StructType
    keys: list[str]
    cuts: list[list[int]]
    numbers: list[int]

    @property
    def ordered_keys(self) -> list[str]:
        return list(
            itertools.takewhile(
                lambda key: isinstance(self.schema[key].dataType, IntegralType),
                self.keys,
            )
        )

    @property
    def is_in_key_order(self) -> bool:
        return self.ordered_keys == self.keys

    def holds_rows_of(self, other: TableLayout) -> bool:
        """Return whether both layouts have the same column names, types and key."""
        return (
            self.keys == other.keys
            and self.schema.simpleString() == other.schema.simpleString()
        )

    def position(self) -> list[Column]:
        hashed_keys = self.keys[len(self.ordered_keys) :]
        return [
            *map(column, self.ordered_keys),
            *([F.xxhash64(*columns(hashed_keys))] if hashed_keys else []),
        ]

    def padded(self, prefix: Sequence, fill_value: object) -> list:
        """Pad a position prefix to full length with ``fill_value``."""
        width = len(self.ordered_keys) + (not self.is_in_key_order)
        return [*prefix, *[fill_value] * (width - len(prefix))]

    def cut_at(self, split_points: Collection[Sequence[int]]) -> TableLayout:
        """Return this layout with extra split points. Each part of a split bucket gets a previously unused ID."""
        merged_points = sorted(map(list, set(map(tuple, [*self.cuts, *split_points]))))
        parent_ids = [
            self.numbers[0],
            *(self.numbers[bisect_right(self.cuts, point)] for point in merged_points),
        ]
        part_counts = Counter(parent_ids)
        new_ids = itertools.count(max(self.numbers) + 1)
        return replace(
            self,
            cuts=merged_points,
            numbers=[
                next(new_ids) if part_counts[parent_id] > 1 else parent_id
                for parent_id in parent_ids
            ],
        )

    def with_piece(self, df: DataFrame) -> DataFrame:
        """Add the bucket column. It depends only on the key, so an update never moves a row between buckets."""
        return df.withColumn(
            BUCKET_COL,
            self._number_at(composite_range_index(self.position(), self.cuts)),
        )

    def pieces_of(self, keys_df: DataFrame) -> list[int]:
        """Return the buckets that may contain the keys in ``keys_df``, which has all key columns or a prefix."""
        prefix_keys = list(itertools.takewhile(keys_df.columns.__contains__, self.keys))
        if not self.cuts or not prefix_keys:
            return self.numbers
        typed_df = keys_df.select(
            *[column(key).cast(self.schema[key].dataType) for key in prefix_keys]
        )
        prefix = (
            self.position()
            if prefix_keys == self.keys
            else [column(key) for key in self.ordered_keys[: len(prefix_keys)]]
        )
        first, last = (
            composite_range_index(self.padded(prefix, F.lit(bound)), self.cuts)
            for bound in (LOWEST, HIGHEST)
        )
        indices_df = typed_df.select(
            first.alias("first"), last.alias("last")
        ).distinct()
        indices_df = indices_df.select(
            F.explode(F.sequence("first", "last")).alias("place")
        )
        return indices_df.agg(F.collect_set(self._number_at(F.col("place")))).first()[0]

    def covering(self, start: Boundary | None, end: Boundary | None) -> list[int]:
        """Return the buckets that may contain keys from ``start`` up to ``end``; ``None`` means unbounded."""
        num_ordered_keys = len(self.ordered_keys)
        first = (
            0
            if start is None
            else bisect_right(self.cuts, self.padded(start[:num_ordered_keys], LOWEST))
        )
        if end is None:
            return self.numbers[first:]
        bisect_fn = bisect_left if self.is_in_key_order else bisect_right
        return self.numbers[
            first : bisect_fn(self.cuts, self.padded(end[:num_ordered_keys], HIGHEST))
            + 1
        ]

    def _number_at(self, index: Column) -> Column:
        is_identity = self.numbers == list(range(len(self.numbers)))
        return (
            index
            if is_identity
            else F.get(long_array_literal(self.numbers), index).cast("int")
        )
