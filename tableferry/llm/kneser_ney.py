"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) with counts stored in a DataFrame.

The symbols are UTF-8 bytes, so the model needs no vocabulary or tokenizer, an n-gram fits in a 64-bit
integer without hashing, and a context has at most 255 continuations, which bounds its row size. An n-gram
is encoded as a leading 1 followed by its bytes; dropping the last byte gives its context.

For scoring, documents are hash-partitioned into blocks. Each block's distinct contexts are joined with the
distributed counts, and the block is scored from the matching rows. No machine ever holds the whole model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.llm.batches import (
    to_bytes_list,
    compress_text,
    decompress_texts,
    iter_slices,
    iter_windows,
)
from tableferry.llm.frames import materialise, text_of
from tableferry.storage.scratch import scratch_space

# Two bytes that never occur in UTF-8 mark the start and end of a text. Every byte except START can be predicted.
START, END = b"\xff", b"\xfe"
ALPHABET_SIZE = 255
MAX_ORDER = 7
# Fallback discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
WINDOW = 1 << 21
BYTES_PER_ROW = 64
# Every block looks up the common contexts, so the join is salted: the counts are replicated once per this many blocks.
BLOCKS_PER_COPY = 1024


def grams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, window by window, the text index and encoded n-gram ending at each byte and each end marker."""
    padded = [START * (order - 1) + text + END for text in texts]
    all_codes = np.frombuffer(b"".join(padded), np.uint8)
    for window, text_indices in iter_windows(padded, order - 1, WINDOW):
        codes = all_codes[window]
        num_ngrams = max(len(codes) - order + 1, 0)
        ngrams = np.ones(num_ngrams, np.int64)
        for offset in range(order):
            ngrams <<= 8
            ngrams |= codes[offset : offset + num_ngrams]
        is_predicted = codes[order - 1 :] != START[0]
        yield text_indices[:num_ngrams][is_predicted], ngrams[is_predicted]


def ngram_suffix(numbers: np.ndarray, length: int) -> np.ndarray:
    return numbers & ((1 << 8 * length) - 1) | 1 << 8 * length


def estimate_discounts(count_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate an order's three discounts from the number of its n-grams with counts 1 to 4."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return DEFAULT_DISCOUNTS
    base = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * base * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else DEFAULT_DISCOUNTS


class ProbabilityEstimator:
    """Computes n-gram probabilities from a subset of the model's rows, which must cover all queried contexts."""

    def __init__(self, rows: pa.Table, discounts: np.ndarray):
        self._order = len(discounts)
        self._contexts = rows["context"].combine_chunks()
        counts = rows["counts"].combine_chunks()
        row_indices = pc.list_parent_indices(counts).to_numpy()
        counts = counts.flatten().to_numpy()
        contexts = self._contexts.to_numpy()[row_indices]
        ngram_discounts = discounts[
            np.log2(contexts + 0.5).astype(int) // 8, np.minimum(counts, 3) - 1
        ]
        totals = np.bincount(row_indices, counts, len(rows))
        self._grams = pa.array(
            contexts << 8
            | np.frombuffer(b"".join(rows["symbols"].to_pylist()), np.uint8)
        )
        # The last entry is a sentinel for failed lookups: an unseen n-gram has a discounted probability of 0,
        # and an unseen context backs off entirely to the shorter one.
        self._shares = np.append((counts - ngram_discounts) / totals[row_indices], 0.0)
        self._left_over = np.append(
            np.bincount(row_indices, ngram_discounts, len(rows)) / totals, 1.0
        )

    def probabilities(self, numbers: np.ndarray) -> np.ndarray:
        suffixes = np.concatenate(
            [ngram_suffix(numbers, length) for length in range(1, self._order + 1)]
        )
        discounted_probs = self._shares[
            pc.index_in(suffixes, self._grams).fill_null(-1).to_numpy()
        ]
        backoffs = self._left_over[
            pc.index_in(suffixes >> 8, self._contexts).fill_null(-1).to_numpy()
        ]
        probs = np.full(len(numbers), 1 / ALPHABET_SIZE)
        for discounted, backoff in zip(
            discounted_probs.reshape(self._order, -1), backoffs.reshape(self._order, -1)
        ):
            probs = discounted + backoff * probs
        return probs


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``counts`` has one row per ``context``, with the next ``symbols`` and their ``counts``.

    The highest order stores occurrence counts; lower orders store continuation counts (distinct preceding bytes).
    ``discounts`` has one row per order.
    """

    counts: DataFrame
    discounts: np.ndarray

    def score(
        self,
        docs: DataFrame,
        label: Column,
        text_column: str = "text",
        block_bytes: int = 32 << 20,
    ) -> DataFrame:
        """Return one row per input row with ``label``, ``n_symbols`` and the total ``log_probability``.

        The end marker counts as a symbol, so a null or empty text has one. Texts are compressed and shuffled once.
        """
        discounts = self.discounts
        text = text_of(text_column)
        total_bytes = (
            docs.agg(F.sum(F.octet_length(text) + BYTES_PER_ROW)).first()[0] or 0
        )
        num_blocks = max(
            math.ceil(total_bytes / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        block = (
            F.coalesce(F.pmod(F.xxhash64(label, text), F.lit(num_blocks)), F.lit(0))
            .cast("int")
            .alias("block")
        )
        blocks = docs.select(
            block, label.alias("label"), compress_text(text).alias("text")
        )
        blocks = blocks.repartitionById(num_blocks, "block")

        def extract_contexts(rows: pa.Table) -> pa.Table:
            contexts = np.zeros(0, np.int64)
            for chunk in iter_slices(rows["text"]):
                for _, ngrams in grams(
                    decompress_texts(rows["text"][chunk]), len(discounts)
                ):
                    contexts = np.union1d(contexts, pc.unique(ngrams >> 8).to_numpy())
            contexts = np.unique(
                np.concatenate(
                    [ngram_suffix(contexts, length) for length in range(len(discounts))]
                )
            )
            return pa.table(
                {
                    "asker": pa.repeat(rows["block"][0], len(contexts)),
                    "context": contexts,
                }
            )

        def score_block(rows: pa.Table, block_counts: pa.Table) -> pa.Table:
            estimator = ProbabilityEstimator(block_counts, discounts)
            totals = np.zeros(len(rows))
            n_symbols = np.zeros(len(rows), np.int64)
            for chunk in iter_slices(rows["text"]):
                texts = decompress_texts(rows["text"][chunk])
                n_symbols[chunk] = [len(text) + 1 for text in texts]
                for text_indices, ngrams in grams(texts, len(discounts)):
                    encoded = pc.dictionary_encode(ngrams)
                    log_probs = np.log(
                        estimator.probabilities(encoded.dictionary.to_numpy())
                    )
                    totals[chunk] += np.bincount(
                        text_indices, log_probs[encoded.indices.to_numpy()], len(texts)
                    )
            return pa.table(
                {
                    "label": rows["label"],
                    "n_symbols": n_symbols,
                    "log_probability": totals,
                }
            )

        lookups = blocks.groupBy("block").applyInArrow(
            extract_contexts, "asker int, context long"
        )
        num_copies = math.ceil(num_blocks / BLOCKS_PER_COPY)
        counts = self.counts.withColumn(
            "copy", F.expr(f"explode(sequence(0, {num_copies - 1}))")
        ).hint("merge")
        block_counts = lookups.withColumn("copy", F.col("asker") % num_copies).join(
            counts, ["context", "copy"]
        )
        block_counts = block_counts.drop("copy").repartitionById(num_blocks, "asker")
        schema = f"label {blocks.schema['label'].dataType.simpleString()}, n_symbols long, log_probability double"
        return (
            blocks.groupBy("block")
            .cogroup(block_counts.groupBy("asker"))
            .applyInArrow(score_block, schema)
        )


def train_kneser_ney(
    reference_docs: DataFrame, order: int = 5, text_column: str = "text"
) -> KneserNeyModel:
    """Train a model by counting every n-gram of every text, without truncation or pruning.

    Null texts are treated as empty, and duplicate rows are each counted. Empty input gives a uniform distribution.
    """
    if not 1 <= order <= MAX_ORDER:
        raise Refused(f"The order must be from 1 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], WINDOW):
                for _, ngrams in grams(to_bytes_list(batch["text"][chunk]), order):
                    yield pa.record_batch(
                        list(np.unique(ngrams, return_counts=True)), ["gram", "count"]
                    )

    partial_counts = reference_docs.select(
        text_of(text_column).alias("text")
    ).mapInArrow(count_ngrams, "gram long, count long")
    with scratch_space(reference_docs.sparkSession) as scratch:
        highest_order = scratch.stage(
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        ).rows
        lengths = F.explode(F.lit(list(range(2, order + 1))).cast("array<int>")).alias(
            "length"
        )
        suffixes = (
            highest_order.select("gram", lengths)
            .select(_ngram_suffix_column("length").alias("gram"), "length")
            .distinct()
        )
        lower_orders = suffixes.groupBy(
            (F.col("length") - 1).alias("order"),
            _ngram_suffix_column("length - 1").alias("gram"),
        ).count()
        counts = highest_order.withColumn("order", F.lit(order)).unionByName(
            lower_orders
        )

        continuations = F.sort_array(
            F.collect_list(F.struct(F.expr("gram & 255").alias("symbol"), "count"))
        )
        by_context = counts.groupBy(
            "order", F.shiftright("gram", 8).alias("context")
        ).agg(continuations.alias("next"))
        symbols = F.unhex(
            F.array_join(
                F.transform(
                    "next.symbol", lambda symbol: F.lpad(F.hex(symbol), 2, "0")
                ),
                "",
            )
        )
        packed = by_context.select(
            "order",
            "context",
            symbols.alias("symbols"),
            F.col("next.count").alias("counts"),
        )
        model_counts = materialise(packed).rows

    low_counts = model_counts.select("order", F.explode("counts").alias("times")).where(
        "times <= 4"
    )
    low_counts = low_counts.groupBy("order", "times").count().collect()
    discounts = [
        estimate_discounts(
            {row.times: row["count"] for row in low_counts if row.order == n}
        )
        for n in range(1, order + 1)
    ]
    return KneserNeyModel(model_counts.drop("order"), np.array(discounts))


def _ngram_suffix_column(length_expr: str) -> Column:
    return F.expr(
        f"gram & (shiftleft(1L, 8 * ({length_expr})) - 1) | shiftleft(1L, 8 * ({length_expr}))"
    )
