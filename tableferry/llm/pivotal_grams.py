"""Find all word pairs at edit distance 1 using the pivotal prefix filter (Deng, Li and Feng, 2014).

Bigrams are ranked by ascending frequency. A word's *prefix* is its three rarest bigrams, and its *pivots* are the
two non-overlapping prefix bigrams with the lowest total frequency. A single edit cannot change both pivots, so in
any matching pair, the word whose prefix ends in the rarer bigram has a pivot in the other word's prefix.

A positional filter narrows the candidates. If the edit follows the shared bigram, the words are identical from
their start through the bigram; if it precedes it, they are identical from the bigram to their end. The remainder
is the *gap* that must contain the edit. Words are bucketed by the bigram, its position and the text outside the
gap. Oversized buckets are not self-joined: their gap is bisected and their words are re-bucketed for each half.
This finds every pair while bounding the number of comparisons per word in each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.batches import to_code_points, iter_slices
from tableferry.operators.joins import lookup_join, union_all
from tableferry.storage.scratch import ScratchSpace, StagedRows

GRAM_LENGTH = 2
NUM_PIVOTS = 2
PREFIX_LENGTH = 3
MIN_WORD_LENGTH = PREFIX_LENGTH + GRAM_LENGTH - 1
# A prefix also includes repeats of its last bigram. An edit creates at most two bigrams, so two extra are enough.
PREFIX_LENGTH_WITH_TIES = PREFIX_LENGTH + GRAM_LENGTH
# Hash slots for counting bigrams. Latin-1 bigrams never collide with each other; others may collide and tie in rank.
NUM_SLOTS = 1 << 16
# Broadcast up to this many oversized buckets (about 30 MB as a hash table) to avoid shuffling all index entries.
MOST_BROADCAST_BUCKETS = 1_000_000


def extract_bigrams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, position and hash slot of every bigram."""
    lengths = np.array([len(word) for word in words])
    code_points = to_code_points(words).astype(np.int64)
    word_ids = np.repeat(np.arange(len(words)), lengths)
    positions = np.arange(len(code_points)) - (np.cumsum(lengths) - lengths)[word_ids]
    starts = np.flatnonzero(positions + GRAM_LENGTH <= lengths[word_ids])
    return (
        word_ids[starts],
        positions[starts],
        (code_points[starts] * 256 + code_points[starts + 1]) % NUM_SLOTS,
    )


def choose_pivots(
    positions: np.ndarray, weights: np.ndarray, count: int = NUM_PIVOTS
) -> np.ndarray:
    """Return a mask of the ``count`` disjoint bigrams with minimum total weight in each row of sorted ``positions``."""
    rows = np.arange(len(positions))
    width = positions.shape[1]
    # `cost[k, i]` is the minimum weight of k disjoint bigrams among the first i; `n_before[:, i]` end before bigram i.
    n_before = (positions[:, None, :] + GRAM_LENGTH <= positions[:, :, None]).sum(
        axis=2
    )
    cost = np.full((count + 1, width + 1, len(rows)), np.inf)
    cost[0] = 0
    for k in range(1, count + 1):
        for i in range(width):
            cost[k, i + 1] = np.minimum(
                cost[k, i], cost[k - 1, n_before[:, i], rows] + weights[:, i]
            )

    selected = np.zeros(positions.shape, bool)
    remaining = np.full(len(rows), count)
    end = np.full(len(rows), width)
    for i in reversed(range(width)):
        selected[:, i] = (i < end) & (
            cost[remaining, i + 1, rows] < cost[remaining, i, rows]
        )
        remaining = remaining - selected[:, i]
        end = np.where(selected[:, i], n_before[:, i], end)
    return selected


def compute_prefixes(words: Sequence[str], frequencies: np.ndarray) -> pa.StructArray:
    """Return each word's prefix: the rank of its ``last`` bigram, and each bigram's ``position`` and ``pivot`` flag."""
    word_ids, positions, slots = extract_bigrams(words)
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))[slots]
    rank_order = np.lexsort((ranks, word_ids))
    word_starts = np.flatnonzero(positions == 0)
    rarest = rank_order[word_starts[:, None] + np.arange(PREFIX_LENGTH)]
    last_rank = ranks[rarest[:, -1]]
    by_position = np.sort(rarest, axis=1)
    is_pivot = np.zeros(len(word_ids), bool)
    is_pivot[by_position] = choose_pivots(
        positions[by_position], frequencies[slots[by_position]]
    )

    # The sort only reorders bigrams within a word, so `positions` also gives their per-word index in rank order.
    indices = rank_order[
        (positions < PREFIX_LENGTH_WITH_TIES)
        & (ranks[rank_order] <= last_rank[word_ids])
    ]
    grams = pa.StructArray.from_arrays(
        [positions[indices].astype(np.int32), is_pivot[indices]], ["position", "pivot"]
    )
    offsets = np.searchsorted(word_ids[indices], np.arange(len(words) + 1)).astype(
        np.int32
    )
    fields = [last_rank.astype(np.int32), pa.ListArray.from_arrays(offsets, grams)]
    return pa.StructArray.from_arrays(fields, ["last", "grams"])


def find_similar_word_pairs(
    words: DataFrame, scratch: ScratchSpace, bucket_size: int = 64
) -> DataFrame:
    """Return the distinct pairs of words that differ by one inserted, deleted or substituted code point.

    ``words`` must have unique ``word`` values of at least ``MIN_WORD_LENGTH`` code points, each with a count ``n``.
    The result has columns ``word``, ``n``, ``other`` and ``other_n``, and is valid only while ``scratch`` is open.
    """
    entries = _build_index(words, scratch)
    bucketed_dfs = []
    while True:
        bucket_key = "span, start, stop, left(word, start), right(word, span - stop)"
        keyed = entries.withColumn("bucket", F.expr(f"xxhash64({bucket_key})"))
        # A bucket with a one-code-point gap holds at most one word per letter, and all of its words match.
        bucket_counts = keyed.where("stop - start > 1").groupBy("bucket").count()
        oversized = scratch.stage(
            bucket_counts.where(F.col("count") > bucket_size).select("bucket")
        )
        bucketed_dfs.append(_join_buckets(keyed, oversized, "left_anti"))
        if not oversized.count:
            return _verified(union_all(bucketed_dfs))
        entries = _bisect_gaps(
            scratch.stage(
                _join_buckets(keyed, oversized, "left_semi").drop("bucket")
            ).rows
        )


def _join_buckets(entries: DataFrame, buckets: StagedRows, how: str) -> DataFrame:
    if buckets.count <= MOST_BROADCAST_BUCKETS:
        return entries.join(F.broadcast(buckets.rows), "bucket", how)
    return lookup_join(entries, buckets.rows, ["bucket"], how, ["word"], buckets.count)


def _count_bigrams(words: DataFrame) -> np.ndarray:
    """Return the number of bigram occurrences in each hash slot."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(NUM_SLOTS, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["word"]):
                totals += np.bincount(
                    extract_bigrams(batch["word"][chunk].to_pylist())[2],
                    minlength=NUM_SLOTS,
                )
        yield pa.record_batch({"slot": np.flatnonzero(totals), "n": totals[totals > 0]})

    partials = words.select("word").mapInArrow(count_partition, "slot long, n long")
    counts = partials.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(NUM_SLOTS, np.int64)
    frequencies[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    return frequencies


def _build_index(words: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build an index entry for the gap [``start``, ``stop``) on each side of every prefix bigram.

    Gap offsets refer to the longer word of a pair, whose length ``span`` is this word's length or one more.
    """
    frequencies = _count_bigrams(words)

    @F.arrow_udf("last int, grams array<struct<position: int, pivot: boolean>>")
    def prefix_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_prefixes(batch[chunk].to_pylist(), frequencies)
                for chunk in iter_slices(batch)
            ]
        )

    prefixes = scratch.stage(
        words.select("word", "n", prefix_udf("word").alias("prefix"))
    ).rows
    first_pivot = (
        "array_min(filter(prefix.grams, gram -> gram.pivot)).position AS first_pivot"
    )
    grams = prefixes.selectExpr("word", "n", "prefix", first_pivot).selectExpr(
        "*", "inline(prefix.grams)"
    )
    # An edit is either before the second pivot or after the first, so each pivot only needs to cover that one side.
    gap_before = "pivot AND position > first_pivot, 0, position + shift"
    gap_after = (
        f"position = first_pivot, position + {GRAM_LENGTH}, length(word) + shift"
    )
    gaps = f"stack(2, {gap_before}, {gap_after}) AS (pivot, start, stop)"
    entries = grams.withColumn("shift", F.explode(F.lit([0, 1])))
    return entries.selectExpr(
        "word", "n", "prefix.last", "length(word) + shift AS span", gaps
    ).where("start < stop")


def _bisect_gaps(entries: DataFrame) -> DataFrame:
    midpoint = "shiftright(start + stop, 1)"
    halves = f"stack(2, start, {midpoint}, {midpoint}, stop) AS (start, stop)"
    return entries.selectExpr(*entries.drop("start", "stop").columns, halves)


def _verified(entries: DataFrame) -> DataFrame:
    """Join pivots to prefixes with an equal or higher last rank, then verify each candidate's edit distance."""
    # Spark reuses one shuffle for both sides of the self-join only if it cannot filter or prune them differently.
    # The pivot flag is therefore encoded in the sign of the rank, and all columns are non-nullable.
    signed_rank = "coalesce(if(pivot, last, ~last), 0) AS rank"
    entries = entries.selectExpr(
        "bucket", "coalesce(word, '') AS word", "n", signed_rank
    )
    candidates = entries.alias("a").hint("merge").join(entries.alias("b"), "bucket")
    is_ordered = f"(if(a.rank < 0, {NUM_SLOTS}, a.rank), a.word) < (greatest(b.rank, ~b.rank), b.word)"
    pairs = candidates.where(f"{is_ordered} AND levenshtein(a.word, b.word, 1) = 1")
    return pairs.selectExpr(
        "a.word", "a.n", "b.word AS other", "b.n AS other_n"
    ).distinct()
