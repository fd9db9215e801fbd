import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableferry.llm import kneser_ney, perplexity
from tableferry.llm.kneser_ney import (
    DEFAULT_DISCOUNTS,
    END,
    START,
    ProbabilityEstimator,
    grams,
    train_kneser_ney,
)
from tableferry.llm.perplexity import evaluate_perplexity, filter_by_ids
from tests.llm.corpus import (
    index_by_doc_id,
    create_documents_df,
    edge_case_rows,
    generate_text,
    records,
)
from tests.support import create_df, values


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length] = DEFAULT_DISCOUNTS
            if all(n[k] for k in (1, 2, 3, 4)):
                estimated = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[length] = (
                    estimated if min(estimated) > 0 else DEFAULT_DISCOUNTS
                )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = START * (self.order - 1) + (text or "").encode() + END
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 255
        if not (next_counts := self.following.get(ngram[:-1])):
            return lower_order_prob
        discounts = {
            symbol: self.discounts[len(ngram)][min(count, 3) - 1]
            for symbol, count in next_counts.items()
        }
        return (
            next_counts.get(ngram[-1], 0)
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * lower_order_prob
        ) / sum(next_counts.values())

    def log_probability(self, text):
        return sum(
            count * math.log(self.probability(ngram))
            for ngram, count in Counter(self.grams(text)).items()
        )


@pytest.mark.parametrize("order", [1, 5, 7])
def test_scores_match_reference_model(spark, order, no_broadcast, monkeypatch):
    monkeypatch.setattr(kneser_ney, "BLOCKS_PER_COPY", 3)
    rng = random.Random(order)
    train_rows = [
        (doc_id, generate_text(rng, 40, lang), lang, "one")
        for doc_id, lang in enumerate(["aa", "bb"] * 10)
    ] + edge_case_rows(50)
    rows = (
        train_rows[:3]
        + edge_case_rows(400_000 if order == 5 else 100)
        + [(2000, "Unseen \x00 bytes ∆", "aa", None)]
    )
    model = train_kneser_ney(create_documents_df(spark, train_rows), order)
    reference = ReferenceKneserNeyModel([row[1] for row in train_rows], order)
    scored = records(
        model.score(
            create_documents_df(spark, rows), F.col("doc_id"), block_bytes=200_000
        )
    )
    assert model.discounts == pytest.approx(
        np.array([reference.discounts[n] for n in range(1, order + 1)])
    )
    assert sorted(row["log_probability"] for row in scored) == pytest.approx(
        sorted(reference.log_probability(row[1]) for row in rows)
    )

    estimator, ((_, packed_ngrams),) = ProbabilityEstimator(
        model.counts.toArrow(), model.discounts
    ), grams([b"kalo q"], order)
    assert [
        estimator.probabilities(ngram >> 8 << 8 | np.arange(255)).sum()
        for ngram in packed_ngrams
    ] == pytest.approx([1] * 7)


def test_quantile_threshold_is_computed_per_language(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang, "one")
        for doc_id, lang in enumerate(["aa", "aa", "aa", "bb"] * 20)
    ]
    low_quality_rows = [
        (100, "".join(rng.choices("kalomi#% ", k=300)), "aa", "one"),
        (101, generate_text(rng, 80).upper(), "bb", "one"),
    ]
    model = train_kneser_ney(create_documents_df(spark, rows[:30]))
    docs = create_documents_df(
        spark, rows[30:] + low_quality_rows + edge_case_rows(500)
    )
    results = index_by_doc_id(evaluate_perplexity(docs, model))
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} - {None} == {
        100,
        101,
        1001,
        1002,
        1008,
    }
    assert results[1001]["perplexity"] is None
    # Of the two documents with a null language, the one with higher perplexity sets the threshold.
    assert results[1003]["threshold"] == pytest.approx(
        1.25 * results[1003]["perplexity"]
    )

    median_results = records(evaluate_perplexity(docs, model, quantile=0.5, slack=1))
    for lang in ("aa", "bb", None):
        lang_rows = [
            row for row in median_results if row["lang"] == lang and row["perplexity"]
        ]
        median = np.quantile(
            [row["perplexity"] for row in lang_rows], 0.5, method="inverted_cdf"
        )
        assert [(row["threshold"], row["kept"]) for row in lang_rows] == [
            (median, row["perplexity"] <= median) for row in lang_rows
        ]


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = create_documents_df(spark, [])
    single_row_df = create_documents_df(spark, [(1, "kalo", "aa", None)])
    assert index_by_doc_id(
        evaluate_perplexity(single_row_df, train_kneser_ney(empty_df))
    )[1]["perplexity"] == pytest.approx(255, rel=1e-3)
    assert records(evaluate_perplexity(empty_df, train_kneser_ney(single_row_df))) == []


@pytest.mark.parametrize("limit", [0, 10])
def test_filter_by_ids_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, limit, no_broadcast
):
    monkeypatch.setattr(perplexity, "MAX_BROADCAST_IDS", limit)
    ids_df = create_df(
        spark, "doc_id BIGINT", [(1002,), (1002,), (1006,), (None,), (5,)]
    )
    assert values(
        filter_by_ids(create_documents_df(spark, edge_case_rows(5)), ids_df), "doc_id"
    ) == [1002, 1006, 1006]
