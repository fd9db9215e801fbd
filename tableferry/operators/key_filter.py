"""Pre-filter a large table against a set of keys without a shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import columns
from tableferry.operators.joins import fits_broadcast
from tableferry.storage.scratch import ScratchSpace

# Each key sets four bits in one 64-bit word. At four keys per word, the false positive rate is about 1 in 200.
BITS_PER_KEY = 4
KEYS_PER_WORD = 4
# Caps the broadcast at about 80 MB as a hash table.
MAX_BLOOM_WORDS = 1 << 21
# At this many keys the largest filter has a false positive rate of about 1 in 6. Beyond that it is not worth building.
MOST_KEYS = 16 * MAX_BLOOM_WORDS
WORD, BITS = "_filter_word", "_filter_bits"


@dataclass(frozen=True)
class KeyFilter:
    """Splits rows into possible matches and definite non-matches for a set of keys.

    Keys that fit the broadcast threshold are broadcast directly as ``exact``. Larger key sets use a blocked
    Bloom filter of ``word_count`` words, stored as a small table that is built and probed with built-in
    functions. If neither is available, every row is a possible match.
    """

    keys: Sequence[str]
    exact: DataFrame | None = None
    words: DataFrame | None = None
    word_count: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        count: int,
        key_bytes: int,
        scratch: ScratchSpace,
    ) -> KeyFilter:
        """Build a filter from ``rows``. ``count`` and ``key_bytes`` are upper bounds on row count and total key size."""
        if fits_broadcast(rows.sparkSession, key_bytes, count):
            return cls(keys, exact=F.broadcast(rows.select(*columns(keys))))
        if count > MOST_KEYS:
            return cls(keys)
        word_count = min(max(math.ceil(count / KEYS_PER_WORD), 1), MAX_BLOOM_WORDS)
        bloom_df = rows.groupBy(_bloom_word_index(keys, word_count).alias(WORD)).agg(
            F.bit_or(_bloom_bit_mask(keys)).alias(BITS)
        )
        return cls(
            keys, words=F.broadcast(scratch.stage(bloom_df).rows), word_count=word_count
        )

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return every row that matches a key, possibly with false positives."""
        return self._matched(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the definite non-matches, the complement of :meth:`suspects`."""
        return self._matched(rows, "left_anti")

    def _matched(self, rows: DataFrame, how: str) -> DataFrame:
        if self.exact is not None:
            return rows.join(self.exact, list(self.keys), how)
        if self.words is None:
            return rows.where(F.lit(how == "left_semi"))
        all_bits_set = F.bitwise_not(BITS).bitwiseAND(_bloom_bit_mask(self.keys)) == 0
        return rows.join(
            self.words,
            (F.col(WORD) == _bloom_word_index(self.keys, self.word_count))
            & all_bits_set,
            how,
        )


def _bloom_word_index(keys: Sequence[str], word_count: int) -> Column:
    return (
        F.shiftrightunsigned(F.xxhash64(*columns(keys)), 6 * BITS_PER_KEY) % word_count
    )


def _bloom_bit_mask(keys: Sequence[str]) -> Column:
    hash_expr = f"xxhash64({', '.join(columns(keys))})"
    bit_positions = (
        f"CAST(shiftright({hash_expr}, {6 * bit}) & 63 AS INT)"
        for bit in range(BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
