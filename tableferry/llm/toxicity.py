"""Toxicity severity scoring, using ordinal regression on word and character n-gram features from the full text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.llm.batches import to_code_points, iter_slices, iter_windows
from tableferry.llm.frames import text_of
from tableferry.llm.ordinal import SparseMatrix, fit_ordinal, sigmoid
from tableferry.storage.scratch import scratch_space

MIN_STEM_LENGTH = 3
MAX_STEM_LENGTH = 5
# First code point of the East Asian scripts, where two characters often form a word.
FIRST_IDEOGRAPH = 0x2E80
WINDOW = 1 << 16
HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
# Chi-square critical value for p = 0.001 with one degree of freedom.
G_TEST_CRITICAL_VALUE = 10.83
# Minimum odds ratio to select a stem. Without it, common stems that only correlate with length would fill the matrix.
MIN_ODDS_RATIO = 2


def hash_stems(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and 64-bit hash of every stem, processing one bounded window at a time.

    A word is a lowercased run of letters with a boundary marker at each end. Its stems are the word itself, its
    character n-grams of length ``MIN_STEM_LENGTH`` to ``MAX_STEM_LENGTH``, and its ideograph bigrams. These match
    an insult in any inflection, at the end of a compound word, and in scripts without spaces.
    """
    padded = [f" {text.lower()} " for text in texts]
    code_points = to_code_points(padded)
    carry = np.zeros(1, np.int64)
    for window, text_indices in iter_windows(padded, MAX_STEM_LENGTH - 1, WINDOW):
        codes = np.append(code_points[window], np.zeros(MAX_STEM_LENGTH, np.uint32))
        is_letter, text_indices = (
            np.char.isalpha(codes.view("<U1")),
            text_indices[:WINDOW],
        )
        shifted = [
            (codes * is_letter)[offset : offset + len(text_indices)]
            for offset in range(MAX_STEM_LENGTH)
        ]
        hashes = _extend_hashes(_extend_hashes(HASH_MULTIPLIER, shifted[0]), shifted[1])
        in_word = np.ones(len(text_indices), bool)
        is_bigram = np.minimum(shifted[0], shifted[1]) >= FIRST_IDEOGRAPH
        yield text_indices[is_bigram], hashes[is_bigram]
        for last_offset in range(MIN_STEM_LENGTH - 1, MAX_STEM_LENGTH):
            hashes = _extend_hashes(hashes, shifted[last_offset])
            in_word = in_word & (shifted[last_offset - 1] > 0)
            yield text_indices[in_word], hashes[in_word]
            if last_offset == MIN_STEM_LENGTH - 1:
                # A word's hash is a sum over its shortest n-grams, so a partial sum can carry across windows.
                is_word_end = in_word & (shifted[last_offset] == 0)
                prefix_sums = carry + np.cumsum(_extend_hashes(hashes, 1) * in_word)
                word_hashes = np.diff(
                    prefix_sums[is_word_end], prepend=0, append=prefix_sums[-1]
                )
                carry = word_hashes[-1:]
                yield text_indices[is_word_end], word_hashes[:-1]


def log_stem_counts(texts: Sequence[str], stems: np.ndarray) -> SparseMatrix:
    """Return a sparse matrix of ``log(1 + count)``, with a row per text and a column per hash in ``stems``."""
    vocabulary = pa.array(stems)
    num_columns = max(len(stems), 1)
    flat_indices = [np.zeros(0, np.int64)]
    # Prefilter on the leading bits to discard nearly all hashes before the exact lookup.
    prefix_filter = np.zeros(1 << 18, bool)
    prefix_filter[stems >> 46] = True
    for text_indices, hashes in hash_stems(texts):
        candidates = np.flatnonzero(prefix_filter[hashes >> 46])
        if len(candidates):
            stem_indices = (
                pc.index_in(pa.array(hashes[candidates]), vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            flat_indices.append(
                (text_indices[candidates] * num_columns + stem_indices)[
                    stem_indices >= 0
                ]
            )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return SparseMatrix(
        unique_indices // num_columns,
        unique_indices % num_columns,
        np.log1p(counts),
        (len(texts), len(stems)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression model: stem hashes, their weights, and the thresholds between ascending ``grades``."""

    stems: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def scorer(self, text_column: str = "text") -> Column:
        """Return a struct column of ``severity`` (expected grade), ``grade`` (median grade) and ``p_toxic``.

        ``p_toxic`` is the probability of a grade above 0. Null or empty text scores like text with no known stems.
        Ties for the median resolve to the lower grade. Texts are never truncated, and scoring one takes a few
        times its size in memory. Only the text column is read, so duplicate rows get the same score.
        """
        stems = self.stems
        weights = self.weights
        thresholds = self.thresholds
        grades = self.grades

        @F.arrow_udf("severity double, grade int, p_toxic double")
        def score(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for row_slice in iter_slices(texts):
                scores[row_slice] = log_stem_counts(
                    texts[row_slice].to_pylist(), stems
                ).times(weights)
            p_above = sigmoid(scores[:, None] - thresholds)
            grade_probs = -np.diff(p_above, axis=1, prepend=1.0, append=0.0)
            outputs = [
                grade_probs @ grades,
                grades[(p_above > 0.5).sum(axis=1)].astype(np.int32),
                grade_probs @ (grades > 0),
            ]
            return pa.StructArray.from_arrays(
                list(map(pa.array, outputs)), ["severity", "grade", "p_toxic"]
            )

        return score(text_of(text_column))

    def drop_from(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter out the rows that are more likely toxic than not, leaving the rest unchanged."""
        return docs.where(self.scorer(text_column)["grade"] <= 0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str,
    *,
    split_top_grade: int = 1,
    max_examples: int = 20_000,
    penalty: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    Grades are integers, with 0 meaning non-toxic. Binary labels have no severity scale, so
    ``split_top_grade`` can split the highest grade into that many equal-sized grades, based on
    each text's score from an initial fit.

    Feature selection runs in Spark and finds all stems significantly associated with a grade above 0. Only the
    examples' counts of those stems are collected. Labels with a null id, a null grade or no matching document
    are skipped. Texts are deduplicated, keeping the highest grade. If there is only one grade, the model
    predicts it for every text; if there are no examples, it predicts 0.
    """
    valid_labels = labels.select(
        column(id_column).alias("id"), column(grade_column).cast("int").alias("grade")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        column(id_column).alias("id"), text_of(text_column).alias("text")
    )
    deduplicated = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )

    with scratch_space(docs.sparkSession) as scratch:
        examples = scratch.stage(deduplicated, toxic=F.count_if(F.col("grade") > 0))
        stems = _select_predictive_stems(
            examples.rows, examples.count, examples.measured["toxic"]
        )
        with_sort_key = examples.rows.select(
            F.xxhash64("text").alias("order"), "grade", "text"
        )
        features_schema = (
            "order long, grade int, columns array<int>, values array<float>"
        )
        features_df = with_sort_key.mapInArrow(
            lambda batches: _count_stems(batches, stems), features_schema
        )
        table = features_df.orderBy("order").limit(max_examples).toArrow()

    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = (
        pc.list_parent_indices(columns),
        columns.flatten(),
        values.flatten().cast(pa.float64()),
    )
    features = SparseMatrix(
        *(array.to_numpy() for array in coo_arrays), (len(table), len(stems))
    )
    targets = table["grade"].to_numpy().copy()
    model = _fit_model(stems, features, targets, penalty)
    if split_top_grade > 1 and len(model.grades) > 1:
        is_top_grade = targets == targets.max()
        scores = features.times(model.weights)[is_top_grade]
        bin_edges = np.quantile(scores, np.arange(1, split_top_grade) / split_top_grade)
        targets[is_top_grade] += np.searchsorted(bin_edges, scores).astype(
            targets.dtype
        )
        model = _fit_model(stems, features, targets, penalty)
    has_weight = model.weights > 0
    return ToxicityModel(
        stems[has_weight], model.weights[has_weight], model.thresholds, model.grades
    )


def _extend_hashes(hashes: np.ndarray, codes: np.ndarray | int) -> np.ndarray:
    return (hashes ^ (hashes >> 29) ^ codes) * HASH_MULTIPLIER


def _fit_model(
    stems: np.ndarray, features: SparseMatrix, targets: np.ndarray, penalty: float
) -> ToxicityModel:
    grades, ranks = np.unique(targets, return_inverse=True)
    if len(grades) < 2:
        return ToxicityModel(
            stems,
            np.zeros(len(stems)),
            np.zeros(0),
            grades if len(grades) else np.zeros(1, int),
        )
    return ToxicityModel(stems, *fit_ordinal(features, ranks, penalty), grades)


def _select_predictive_stems(examples: DataFrame, total: int, toxic: int) -> np.ndarray:
    """Return the stems that are much more frequent in toxic examples and significant under the G-test."""
    if toxic in (0, total):
        return np.zeros(0, np.int64)
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "stem long, holders long, toxic long"
    )
    counts = partial_counts.groupBy("stem").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    doc_freq = F.col("holders")
    toxic_freq = F.col("toxic")
    toxic_rate = toxic / total
    contingency_cells = [
        (toxic_freq, doc_freq * toxic_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)),
        (toxic - toxic_freq, (total - doc_freq) * toxic_rate),
        (total - toxic - doc_freq + toxic_freq, (total - doc_freq) * (1 - toxic_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    meets_odds_ratio = toxic_freq * (1 - toxic_rate) >= MIN_ODDS_RATIO * toxic_rate * (
        doc_freq - toxic_freq
    )
    significant = (
        counts.where(meets_odds_ratio)
        .select("stem", g_statistic.alias("g"))
        .where(F.col("g") > G_TEST_CRITICAL_VALUE)
    )
    return np.sort(significant.toArrow()["stem"].to_numpy())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            text_indices, hashes = map(
                np.concatenate, zip(*hash_stems(batch["text"][row_slice].to_pylist()))
            )
            hashes_by_text = np.split(
                hashes[np.argsort(text_indices, kind="stable")],
                np.cumsum(np.bincount(text_indices))[:-1],
            )
            unique_stems = [pc.unique(text_hashes) for text_hashes in hashes_by_text]
            is_toxic = (batch["grade"][row_slice].to_numpy() > 0).astype(np.int64)
            toxic_flags = np.repeat(
                is_toxic[: len(unique_stems)], list(map(len, unique_stems))
            )
            counts = pa.table(
                {"stem": pa.concat_arrays(unique_stems), "toxic": toxic_flags}
            ).group_by("stem", use_threads=False)
            counts = counts.aggregate([("toxic", "count"), ("toxic", "sum")])
            output_columns = {
                "stem": counts["stem"],
                "holders": counts["toxic_count"],
                "toxic": counts["toxic_sum"],
            }
            yield from pa.table(output_columns).to_batches()


def _count_stems(
    batches: Iterator[pa.RecordBatch], stems: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            counts = log_stem_counts(batch["text"][row_slice].to_pylist(), stems)
            offsets = np.searchsorted(
                counts.rows, np.arange(counts.shape[0] + 1)
            ).astype(np.int32)
            columns = pa.ListArray.from_arrays(offsets, counts.columns.astype(np.int32))
            values = pa.ListArray.from_arrays(offsets, counts.values.astype(np.float32))
            yield pa.record_batch(
                {
                    "order": batch["order"][row_slice],
                    "grade": batch["grade"][row_slice],
                    "columns": columns,
                    "values": values,
                }
            )
