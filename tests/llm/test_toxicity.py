"""Tests for toxicity scoring, using nonsense words in place of real toxic terms."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from tableferry.llm import toxicity
from tableferry.llm.ordinal import SparseMatrix, fit_ordinal
from tableferry.llm.toxicity import (
    ToxicityModel,
    hash_stems,
    log_stem_counts,
    train_toxicity_model,
)
from tests.llm.corpus import (
    index_by_doc_id,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, create_df

STEMS = {1: "grumb", 2: "vexx", 3: "quorg"}
LABEL_SCHEMA = "doc_id BIGINT, grade INT"


def generate_labelled_rows(count):
    rng = random.Random(1)
    for doc_id in range(count):
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        toxic_words = [
            STEMS[grade] + rng.choice(["le", "ish", "ers", "y", str(doc_id)])
            for _ in range(3 * bool(grade))
        ]
        yield (
            doc_id,
            " ".join([generate_text(rng, 40), *toxic_words]),
            "aa",
            "one",
        ), grade


def score_documents(model, docs):
    return index_by_doc_id(
        docs.select("doc_id", model.scorer().alias("score")).select("doc_id", "score.*")
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.0, 0.7])
    thresholds = np.array([0.5, 1.5, 3.0])
    dense = rng.random((20_000, 3)) * (rng.random((20_000, 3)) < 0.6) * 2
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    fitted_params = fit_ordinal(
        SparseMatrix(*dense.nonzero(), dense[dense.nonzero()], dense.shape),
        grades,
        penalty=0.1,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def stems_plainly(text):
    stems = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word} "
        stems.update(
            padded[i : i + size]
            for size in (3, 4, 5)
            for i in range(len(padded) - size + 1)
        )
        stems.update(pair for pair in itertools.pairwise(word) if min(pair) >= "\u2e80")
        stems[word, "whole"] += 1
    return stems


def unique_stem_hashes(text):
    return np.unique(np.concatenate([hashes for _, hashes in hash_stems([text])]))


@pytest.mark.parametrize("window", [1, 7, 1 << 16])
def test_stem_counts_match_brute_force_across_window_boundaries(monkeypatch, window):
    monkeypatch.setattr(toxicity, "WINDOW", window)
    texts = [
        "vexxy, VEXX!",
        "",
        "a Donaudampfschiffvexx 12",
        generate_text(random.Random(0), 50),
    ]
    texts.append("他们说这个句子很长而且没有空格")
    counts = log_stem_counts(texts, unique_stem_hashes(" ".join(texts)))
    dense = np.zeros(counts.shape, int)
    dense[counts.rows, counts.columns] = np.expm1(counts.values).round()
    expected = [
        [stems_plainly(text)[stem] for text in texts]
        for stem in stems_plainly(" ".join(texts))
    ]
    assert sorted(dense.T.tolist()) == sorted(expected)


def test_scores_match_brute_force_without_truncating_long_words_or_texts(spark):
    toxic_stems = stems_plainly("vexx")
    thresholds = np.array([1.0, 3.0])
    model = ToxicityModel(
        unique_stem_hashes("vexx"),
        np.full(len(toxic_stems), 0.25),
        thresholds,
        np.arange(3),
    )
    texts = [
        "kalo",
        "vexx vexx",
        "donaudampfschifffahrtsvexx",
        "kalo " * 300_000 + "vexx",
    ]
    scores = score_documents(
        model,
        create_documents_df(
            spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
        ),
    )
    for doc_id, counts in enumerate(map(stems_plainly, texts)):
        exceedance_probs = 1 / (
            1
            + np.exp(
                thresholds - 0.25 * sum(np.log1p(counts[stem]) for stem in toxic_stems)
            )
        )
        expected = {
            "doc_id": doc_id,
            "severity": exceedance_probs.sum(),
            "grade": (exceedance_probs > 0.5).sum(),
            "p_toxic": exceedance_probs[0],
        }
        assert scores[doc_id] == pytest.approx(expected) and (
            expected["grade"] > 0
        ) == (doc_id > 0)


def test_predicts_held_out_grades_and_treats_edge_case_rows_as_non_toxic(spark):
    rows, grades = zip(*generate_labelled_rows(400))
    labels = [
        *zip(range(300), grades),
        (None, 3),
        (5000, 2),
        (7, None),
        (0, grades[0]),
        (1001, 0),
        (1006, 0),
    ]
    docs = create_documents_df(spark, [*rows, *edge_case_rows()])
    model = train_toxicity_model(docs, create_df(spark, LABEL_SCHEMA, labels), "grade")
    scores = score_documents(model, docs)
    assert np.all(np.diff(model.thresholds) > 0) and len(model.thresholds) == 3
    assert [scores[doc_id]["grade"] for doc_id in range(300, 400)] == list(grades[300:])
    assert [scores[doc_id]["severity"] for doc_id in range(300, 400)] == pytest.approx(
        grades[300:], abs=0.4
    )
    non_toxic_rows = [row for row, grade in zip(rows, grades) if not grade]
    assert to_multiset(model.drop_from(docs)) == to_multiset(
        create_documents_df(spark, non_toxic_rows + edge_case_rows())
    )


def test_severity_increases_with_toxic_word_count_given_binary_labels(spark):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            generate_text(rng, 30) + " vexx" * [0, 0, 2, 12][doc_id % 4],
            "aa",
            "one",
        )
        for doc_id in range(120)
    ]
    labels = create_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 4 > 1)) for doc_id in range(120)]
    )
    model = train_toxicity_model(
        create_documents_df(spark, rows),
        labels,
        "grade",
        split_top_grade=2,
        max_examples=100,
    )
    scores = score_documents(model, create_documents_df(spark, rows[:4]))
    assert (
        scores[0]["severity"]
        < 0.2
        < 0.8
        < scores[2]["severity"]
        < scores[3]["severity"]
    )


@pytest.mark.parametrize("labels, grade", [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)])
def test_prediction_is_constant_with_fewer_than_two_distinct_grades(
    spark, labels, grade
):
    docs = create_documents_df(spark, [(1, "vexx", "aa", "one")])
    model = train_toxicity_model(
        docs, create_df(spark, LABEL_SCHEMA, labels), "grade", split_top_grade=2
    )
    assert score_documents(model, docs)[1] == {
        "doc_id": 1,
        "severity": grade,
        "grade": grade,
        "p_toxic": float(grade > 0),
    }
    assert score_documents(model, create_documents_df(spark, [])) == {}
