"""Document fingerprints that support paragraph-level diffs between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests. It has a fixed size and only
needs capacity for the paragraphs that differ. A diff is computed by subtracting two fingerprints and decoding
(peeling) the result. If there are too many differences, it is retried with larger tables until decoding succeeds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.functions.columns import column
from tableferry.llm.batches import to_bytes_list, iter_slices
from tableferry.llm.frames import row_content_key, materialise, text_of
from tableferry.llm.invertible_sketch import (
    NUM_HASHES,
    KeySets,
    build,
    from_binary,
    count_keys,
    peel,
    subtract,
    to_binary,
)
from tableferry.operators.joins import lookup_join
from tableferry.storage.scratch import scratch_space

# Multiplier applied to the table size on each retry.
GROWTH_FACTOR = 2
DIFF_FIELD_TYPES = {
    "cells": "int",
    "removed": "array<long>",
    "added": "array<long>",
    "likeness": "double",
}
DIFF_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DIFF_FIELD_TYPES.items()
)


@dataclass(frozen=True)
class ParagraphSketch:
    """Builds and diffs fingerprints of ``cells`` 16-byte cells, enough to decode about ``cells / 2`` differences.

    Paragraphs are split on line breaks. One longer than ``run_on_bytes`` is also split at the next sentence
    boundary, so that texts without line breaks can be compared; ``None`` disables this. Surrounding whitespace
    and paragraph order are ignored, and each occurrence of a repeated paragraph is counted.

    A diff contains the digests of the ``removed`` and ``added`` paragraphs, the number of ``cells`` used to decode
    them, and ``likeness``, the exact Jaccard similarity of the paragraphs. Null or blank texts have no paragraphs
    and are identical to each other. Equal texts have equal fingerprints. Each text, however long, is loaded in full
    by one task, and table size scales with the diff. Other columns are ignored, and empty input gives an empty result.
    """

    cells: int = 24
    run_on_bytes: int | None = 256

    def __post_init__(self) -> None:
        if self.cells < NUM_HASHES or self.cells % NUM_HASHES:
            raise Refused(
                f"The cells of a fingerprint must be a positive multiple of {NUM_HASHES}"
            )

    def paragraphs(self, text: bytes) -> dict[int, bytes]:
        """Return the paragraphs keyed by digest. The hash is seeded with the occurrence index so repeats differ."""
        pattern = (
            rb"\S[^\n]*"
            if self.run_on_bytes is None
            else rb"\S[^\n]{0,%d}[^\n.!?]*[.!?]*" % self.run_on_bytes
        )
        by_digest, occurrences = {}, Counter()
        for paragraph in map(bytes.rstrip, re.findall(pattern, text)):
            by_digest[
                xxhash.xxh64_intdigest(paragraph, occurrences[paragraph]) - 2**63
            ] = paragraph
            occurrences[paragraph] += 1
        return by_digest

    def fingerprint(self, text_column: str = "text") -> Column:
        """Return the fingerprint of ``text_column`` as a binary column."""

        @F.arrow_udf("binary")
        def build_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    to_binary(build(self._digests(texts[chunk]), self.cells))
                    for chunk in iter_slices(texts)
                ]
            )

        return build_fingerprints(text_of(text_column))

    def difference(self, old_fingerprint: Column, new_fingerprint: Column) -> Column:
        """Compute a diff from two fingerprints alone. ``likeness`` is null if they are too small to decode it.

        A null fingerprint is treated as an empty text. One built with a different number of cells fails the job.
        """

        @F.arrow_udf(DIFF_SCHEMA)
        def diff_fingerprints(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
            return _diff_sketches(
                from_binary(old_batch, self.cells), from_binary(new_batch, self.cells)
            )

        empty_fingerprint = F.lit(
            build(self._digests(pa.array([""])), self.cells).tobytes()
        )
        return diff_fingerprints(
            F.coalesce(old_fingerprint, empty_fingerprint),
            F.coalesce(new_fingerprint, empty_fingerprint),
        )

    def compare(self, text_column: str, other_columns: Sequence[str]) -> Column:
        """Return the ``fingerprints`` of all given columns and the ``differences`` from the first to each other one.

        Every diff is complete, because pairs that fail to decode are retried with larger tables.
        """

        @F.arrow_udf(
            f"fingerprints array<binary>, differences array<struct<{DIFF_SCHEMA}>>"
        )
        def compare_texts(*text_arrays: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._compared([texts[chunk] for texts in text_arrays])
                    for chunk in iter_slices(text_arrays[0])
                ]
            )

        return compare_texts(*map(text_of, [text_column, *other_columns]))

    def paragraphs_with(self, digests: Column, text_column: str = "text") -> Column:
        """Return the paragraphs that match ``digests``, in document order.

        Use this to resolve a diff to text: look up ``removed`` in the old text or ``added`` in the new one. Null
        and unmatched digests are ignored. A text with no digests to look up is not sent to the Python worker.
        """

        @F.arrow_udf("array<string>")
        def find_paragraphs(texts: pa.Array, digest_lists: pa.Array) -> pa.Array:
            matches = [
                [
                    paragraph
                    for digest, paragraph in self.paragraphs(text).items()
                    if digest in target_digests
                ]
                for chunk in iter_slices(texts)
                for text, target_digests in zip(
                    to_bytes_list(texts[chunk]),
                    map(set, digest_lists[chunk].to_pylist()),
                )
            ]
            return pa.array(matches, pa.list_(pa.string()))

        digests = F.coalesce(digests, F.array().cast("array<long>"))
        return find_paragraphs(
            F.when(F.size(digests) > 0, text_of(text_column)).otherwise(""), digests
        )

    def changes(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Diff two versions of a corpus, returning one row for each ``doc_id`` in either.

        The initial join uses only fingerprints. Pairs that fail to decode are then retried from their full texts.
        A document missing from one version is treated as empty there. Rows with a null id cannot be matched and
        are dropped. If several texts share an id, the one with the smallest hash is used.
        """
        keyed_dfs = [
            docs.select(
                column(id_column).alias("doc_id"), text_of(text_column).alias(side)
            )
            .dropna(subset="doc_id")
            .withColumn(f"{side}_key", row_content_key(F.col(side)))
            for side, docs in (("old", old_df), ("new", new_df))
        ]
        fingerprint_dfs = [
            docs.select(
                "doc_id",
                F.struct(f"{side}_key", self.fingerprint(side).alias(side)).alias(
                    "version"
                ),
            )
            .groupBy("doc_id")
            .agg(F.min("version").alias("version"))
            .select("doc_id", "version.*")
            for side, docs in zip(("old", "new"), keyed_dfs)
        ]
        pairs = fingerprint_dfs[0].join(fingerprint_dfs[1], "doc_id", "full")
        with scratch_space(old_df.sparkSession) as scratch:
            difference = self.difference(F.col("old"), F.col("new")).alias("difference")
            first_pass = scratch.stage(
                pairs.select("doc_id", "old_key", "new_key", difference)
            ).rows
            failed = retried = first_pass.where("difference.likeness IS NULL").drop(
                "difference"
            )
            for side, docs in zip(("old", "new"), keyed_dfs):
                join_keys = ["doc_id", f"{side}_key"]
                texts = lookup_join(
                    docs, failed.select(*join_keys), join_keys, "left_semi", join_keys
                )
                retried = retried.join(
                    texts.dropDuplicates(join_keys).hint("merge"), join_keys, "left"
                )
            larger_sketch = ParagraphSketch(
                GROWTH_FACTOR * self.cells, self.run_on_bytes
            )
            retried = retried.select(
                "doc_id",
                larger_sketch.compare("old", ["new"])["differences"][0].alias(
                    "difference"
                ),
            )
            decoded = first_pass.where("difference.likeness IS NOT NULL").select(
                "doc_id", "difference"
            )
            return materialise(
                decoded.union(retried).select("doc_id", "difference.*")
            ).rows

    def _digests(self, texts: pa.Array) -> KeySets:
        return KeySets.of(
            pa.array(
                [list(self.paragraphs(text)) for text in to_bytes_list(texts)],
                pa.list_(pa.int64()),
            )
        )

    def _compared(self, text_arrays: Sequence[pa.Array]) -> pa.StructArray:
        base, *others = digests = [self._digests(texts) for texts in text_arrays]
        fingerprints = _columns_to_lists(
            [to_binary(build(key_sets, self.cells)) for key_sets in digests]
        )
        differences = _columns_to_lists(
            [_diff_with_retry(base, other, self.cells) for other in others]
        )
        return pa.StructArray.from_arrays(
            [fingerprints, differences], ["fingerprints", "differences"]
        )


def _diff_with_retry(old: KeySets, new: KeySets, num_cells: int) -> pa.StructArray:
    diffs = _diff_sketches(build(old, num_cells), build(new, num_cells))
    failed = diffs.field("likeness").is_null().to_numpy(zero_copy_only=False)
    if not failed.any():
        return diffs
    retried = _diff_with_retry(
        old.subset(failed), new.subset(failed), GROWTH_FACTOR * num_cells
    )
    indices = np.where(
        failed, len(diffs) + np.cumsum(failed) - 1, np.arange(len(diffs))
    )
    return pa.concat_arrays([diffs, retried]).take(indices)


def _diff_sketches(old: np.ndarray, new: np.ndarray) -> pa.StructArray:
    is_decoded, removed, added = peel(subtract(old, new))
    intersection_size = count_keys(old) - removed.sizes
    union_size = count_keys(old) + added.sizes
    similarity = pa.array(
        np.divide(
            intersection_size, union_size, out=np.ones(len(old)), where=union_size > 0
        ),
        mask=~is_decoded,
    )
    cell_counts = pa.array(np.full(len(old), old.shape[1], np.int32))
    return pa.StructArray.from_arrays(
        [cell_counts, removed.as_lists(), added.as_lists(), similarity],
        list(DIFF_FIELD_TYPES),
    )


def _columns_to_lists(columns: Sequence[pa.Array]) -> pa.ListArray:
    """Combine columns of the same type into a single column with one list per row."""
    num_columns = len(columns)
    num_rows = len(columns[0])
    values = pa.concat_arrays(columns).take(
        np.arange(num_columns * num_rows).reshape(num_columns, num_rows).T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_columns, values
    )
