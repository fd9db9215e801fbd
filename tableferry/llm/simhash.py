"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.llm.batches import to_bytes_list, iter_slices
from tableferry.llm.components import connected_components
from tableferry.llm.frames import join_decisions, row_content_key, materialise, text_of
from tableferry.operators.joins import lookup_join, union_all
from tableferry.storage.scratch import ScratchSpace, scratch_space

SEED = 42
ALL_BITS_MASK = -1
# Number of blocks that two similar fingerprints are guaranteed to share. At Hamming distance 2 they cover 38 bits,
# enough to separate unrelated documents in a corpus of 100 billion.
SHARED_BLOCKS = 3
SHINGLES_PER_BATCH = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, start, None) for start in range(width))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                simhash(text, shingle_words)
                for chunk in iter_slices(texts)
                for text in to_bytes_list(texts[chunk])
            ],
            pa.int64(),
        )

    return simhash_udf(text)


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchSpace,
    bucket_size: int = 512,
) -> DataFrame:
    """Return all pairs (``low``, ``high``) of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    The bits are split into blocks. Two similar fingerprints differ in at most ``max_distance`` blocks, so for
    some choice of that many free (masked-out) blocks they match on the remaining bits, which form the join key.
    Buckets larger than ``bucket_size`` are not self-joined: their free bits are split into blocks recursively.
    This finds every pair while comparing each fingerprint with at most ``bucket_size`` others per bucket.
    """
    pending = fingerprints.select(
        "fingerprint", F.lit(ALL_BITS_MASK).cast("long").alias("free")
    )
    masks, pair_dfs = [ALL_BITS_MASK], []
    while masks:
        submasks = [
            F.lit(_free_block_masks(mask, max_distance)).cast("array<long>")
            for mask in masks
        ]
        submasks_by_mask = F.map_from_arrays(
            F.lit(masks).cast("array<long>"), F.array(*submasks)
        )
        keyed = pending.select(
            "fingerprint", F.explode(submasks_by_mask[F.col("free")]).alias("free")
        )
        keyed = (keyed.distinct() if pair_dfs else keyed).withColumn(
            "shared", F.expr("fingerprint & ~free")
        )
        join_keys = ["free", "shared"]
        oversized_counts = (
            keyed.groupBy(*join_keys)
            .count()
            .where(F.col("count") > max(bucket_size, 2**max_distance))
        )
        oversized = scratch.stage(
            oversized_counts.select(*join_keys), masks=F.collect_set("free")
        )

        joinable = lookup_join(
            keyed,
            oversized.rows,
            join_keys,
            "left_anti",
            ["fingerprint"],
            oversized.count,
        )
        # Force a sort-merge join: Spark's size estimate ignores the explode (one row per mask), so it would broadcast.
        pairs = joinable.withColumnRenamed("fingerprint", "low").hint("merge")
        pairs = pairs.join(joinable.withColumnRenamed("fingerprint", "high"), join_keys)
        pair_dfs.append(
            pairs.where(
                f"low < high AND bit_count(low ^ high) <= {max_distance}"
            ).select("low", "high")
        )
        if masks := sorted(oversized.measured["masks"]):
            oversized_rows = lookup_join(
                keyed,
                oversized.rows,
                join_keys,
                "left_semi",
                ["fingerprint"],
                oversized.count,
            )
            pending = scratch.stage(oversized_rows).rows
    return union_all(pair_dfs).distinct()


def _free_block_masks(mask: int, max_distance: int) -> list[int]:
    """Split the bits of ``mask`` into blocks and return a signed mask for each choice of ``max_distance`` blocks."""
    bits = [
        -(1 << bit) if bit == 63 else 1 << bit for bit in range(64) if mask >> bit & 1
    ]
    num_blocks = min(max_distance + SHARED_BLOCKS, len(bits))
    blocks = [sum(bits[offset::num_blocks]) for offset in range(num_blocks)]
    return [
        sum(free_blocks)
        for free_blocks in itertools.combinations(blocks, min(max_distance, num_blocks))
    ]


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Shingles are ``shingle_words`` words long and ASCII-lowercased; a shorter text is a single shingle. Null
    text and text without words get fingerprint 0 and are matched like any other. Fingerprints are deduplicated
    before the search, so exact copies add no pairs. Null IDs sort last and become the group ID only if the group
    has no other. All words of a document are held in memory in one task, taking about ten times the size of its
    text. Other columns are ignored, and empty input produces an empty result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    id_column: str = "doc_id"
    text_column: str = "text"

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest ID) for each input row."""
        return self._grouped(docs).select(
            "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
        )

    def drop_from(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ID in each group, with all its columns. Duplicate rows are kept only once."""
        keep_keys = (
            self._grouped(docs)
            .where(F.col("key") == F.col("first.key"))
            .select("key", F.lit(True).alias("stays"))
        )
        return (
            join_decisions(docs, self._key, keep_keys.distinct())
            .where("stays")
            .dropDuplicates(["key"])
            .select("row.*")
        )

    @property
    def _key(self) -> Column:
        return row_content_key(text_of(self.text_column), column(self.id_column))

    def _grouped(self, docs: DataFrame) -> DataFrame:
        hash_col = fingerprint(text_of(self.text_column), self.shingle_words).alias(
            "fingerprint"
        )
        df = materialise(
            docs.select(
                column(self.id_column).alias("doc_id"), self._key.alias("key"), hash_col
            )
        ).rows
        with scratch_space(docs.sparkSession) as scratch:
            sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
            deduped = scratch.stage(
                df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
            ).rows
            components = connected_components(
                find_similar_pairs(deduped, self.max_distance, scratch), scratch
            )
            matched = deduped.join(
                components.rows.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
            canonical = scratch.stage(
                matched.groupBy("root").agg(F.min("first").alias("first"))
            )
            matched = lookup_join(
                matched.drop("first"),
                canonical.rows,
                ["root"],
                "inner",
                ["fingerprint"],
                canonical.count,
            )
            unmatched = deduped.join(
                components.rows, F.col("fingerprint") == F.col("node"), "left_anti"
            )
            groups = materialise(matched.drop("root").unionByName(unmatched))
        return lookup_join(
            df, groups.rows, ["fingerprint"], "inner", ["key"], groups.count
        )
