"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.functions.columns import column
from tableferry.llm.batches import to_code_points, iter_slices, iter_windows
from tableferry.llm.frames import text_of
from tableferry.storage.scratch import scratch_space

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
# The broadcast matrix holds NUM_BUCKETS floats per language, so this caps it at 128 MiB.
MAX_LANGUAGES = 256
LANGUAGES_PER_TASK = 32
WINDOW = 1 << 18
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE_CODE_POINT = np.uint32(ord(" "))


def hash_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every n-gram, one bounded window at a time.

    Case is ignored. Non-letter ASCII characters are treated as spaces, and n-grams that contain only spaces or
    two consecutive spaces are skipped, so that punctuation and markup do not affect the prediction.
    """
    padded = [f" {text.lower()} " for text in texts]
    all_codes = to_code_points(padded)
    for window, text_indices in iter_windows(padded, MAX_NGRAM_LENGTH - 1, WINDOW):
        codes = all_codes[window]
        is_space = (codes < 128) & ((codes < ord("a")) | (codes > ord("z")))
        codes = np.where(is_space, SPACE_CODE_POINT, codes)
        is_valid_pair = ~(is_space[:-1] & is_space[1:])
        hashes = codes * HASH_MULTIPLIER
        is_valid_ngram = np.ones(len(codes), bool)
        starts = [np.flatnonzero(~is_space[:WINDOW])]
        buckets = [hashes[starts[0]]]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[offset:]
            ) * HASH_MULTIPLIER
            is_valid_ngram = is_valid_ngram[:-1] & is_valid_pair[offset - 1 :]
            starts.append(np.flatnonzero(is_valid_ngram[:WINDOW]))
            buckets.append(hashes[starts[-1]])
        yield text_indices[np.concatenate(starts)], np.concatenate(buckets) >> (
            32 - BUCKET_BITS
        )


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log prior and a row of per-bucket log probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predictor(self, docs: DataFrame, text_column: str = "text") -> Column:
        """Return a struct column for ``docs`` with the predicted ``lang`` and its posterior probability ``score``.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first. Only the text column is read.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        priors = self.log_priors
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        @F.arrow_udf("lang string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            best = np.full(len(texts), len(priors))
            scores = np.zeros(len(texts))
            for chunk in iter_slices(texts) if len(priors) else ():
                chunk_texts = texts[chunk].to_pylist()
                log_joint = (
                    _log_likelihoods(chunk_texts, broadcast_log_probs.value)
                    + priors[:, None]
                )
                has_letter = np.array(
                    [any(map(str.isalpha, text)) for text in chunk_texts]
                )
                best[chunk] = np.where(
                    has_letter, log_joint.argmax(axis=0), len(priors)
                )
                scores[chunk] = has_letter / np.exp(
                    log_joint - log_joint.max(axis=0)
                ).sum(axis=0)
            return pa.StructArray.from_arrays(
                [pa.array(labels[best], pa.string()), pa.array(scores)],
                ["lang", "score"],
            )

        return predict(text_of(text_column))


def train_language_model(
    docs: DataFrame,
    smoothing: float = 0.1,
    *,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train a model by counting the n-grams of all labelled texts, without truncation.

    Rows with a null language are skipped, null texts are treated as empty, and duplicate rows are each counted.
    Empty input gives a model with no languages. Raises ``Refused`` if there are more than ``MAX_LANGUAGES``.
    """
    labelled = docs.select(
        column(lang_column).cast("string").alias("lang"),
        text_of(text_column).alias("text"),
    )
    partial_counts = labelled.dropna().mapInArrow(
        _count_ngrams, "lang string, bucket int, count long"
    )
    with scratch_space(docs.sparkSession) as scratch:
        counts = scratch.stage(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
        ).rows
        doc_counts = (
            counts.where(F.col("bucket") == NUM_BUCKETS)
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise Refused(f"There are more than {MAX_LANGUAGES} languages")
        languages = sorted(row.lang for row in doc_counts)
        lang_index = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        entries = counts.select(
            (lang_index * (NUM_BUCKETS + 1) + F.col("bucket")).cast("int"), "count"
        ).toArrow()

    count_matrix = np.zeros((len(languages), NUM_BUCKETS + 1))
    count_matrix.flat[entries[0].to_numpy()] = entries[1].to_numpy()
    ngram_counts, doc_counts = (
        count_matrix[:, :NUM_BUCKETS],
        count_matrix[:, NUM_BUCKETS],
    )
    # Ignore buckets unseen in every language; smoothing them would favour the language with the least data.
    seen = ngram_counts.any(axis=0)
    totals = ngram_counts.sum(axis=1, keepdims=True) + smoothing * max(seen.sum(), 1)
    log_probabilities = (np.log((ngram_counts + smoothing) / totals) * seen).astype(
        np.float32
    )
    return LanguageModel(
        languages, np.log(doc_counts / max(doc_counts.sum(), 1)), log_probabilities
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts by language and bucket. The extra bucket ``NUM_BUCKETS`` counts documents."""
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(NUM_BUCKETS + 1, np.int64)
    )

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            lang, bucket_counts = counts.popitem()
            nonzero = np.flatnonzero(bucket_counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero)),
                    "bucket": nonzero,
                    "count": bucket_counts[nonzero],
                }
            )

    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            by_language = defaultdict(list)
            for lang, text in zip(
                batch["lang"][chunk].to_pylist(), batch["text"][chunk].to_pylist()
            ):
                by_language[lang].append(text)
            for lang, texts in by_language.items():
                counts[lang][NUM_BUCKETS] += len(texts)
                for _, buckets in hash_ngrams(texts):
                    counts[lang] += np.bincount(buckets, minlength=NUM_BUCKETS + 1)
                if len(counts) > LANGUAGES_PER_TASK:
                    yield from flush_counts()
    yield from flush_counts()


def _log_likelihoods(texts: Sequence[str], log_probabilities: np.ndarray) -> np.ndarray:
    """Multiply the log probabilities by the sparse n-gram counts, giving one row per language and column per text."""
    totals = np.zeros((len(log_probabilities), len(texts)))
    for text_indices, buckets in hash_ngrams(texts):
        packed_keys, counts = np.unique(
            text_indices << BUCKET_BITS | buckets, return_counts=True
        )
        text_indices = packed_keys >> BUCKET_BITS
        buckets = packed_keys & (NUM_BUCKETS - 1)
        for total, lang_log_probs in zip(totals, log_probabilities):
            total += np.bincount(
                text_indices, lang_log_probs[buckets] * counts, len(texts)
            )
    return totals
