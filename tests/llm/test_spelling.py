"""Tests for spelling normalisation, using synthetic words."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry import Refused
from tableferry.llm import pivotal_grams
from tableferry.llm.pivotal_grams import (
    NUM_SLOTS,
    choose_pivots,
    find_similar_word_pairs,
    compute_prefixes,
)
from tableferry.llm.spelling import SpellingNormaliser
from tableferry.storage.scratch import scratch_space
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import to_multiset, create_df, plan


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        len(longer) - len(shorter) == 1
        and shorter[prefix_length:] == longer[prefix_length + 1 :]
    )


def reference_corrections(words, min_length=7, min_count=2, dominance=10):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {word: [] for word in counts}
    corrections = {}
    for left, right in itertools.combinations(counts, 2):
        if abs(len(left) - len(right)) <= 1 and is_one_edit_apart(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if best and counts[best] >= dominance * counts[word] else None
        )

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def extract_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


@given(
    st.lists(st.tuples(st.integers(1, 2), st.integers(0, 5)), min_size=5, max_size=7),
    st.integers(2, 3),
)
def test_pivots_are_minimum_weight_disjoint_bigrams(bigrams, num_pivots):
    positions = np.cumsum([gap for gap, _ in bigrams])
    weights = np.array([weight for _, weight in bigrams])
    choices = map(list, itertools.combinations(range(len(bigrams)), num_pivots))
    disjoint = [choice for choice in choices if np.diff(positions[choice]).min() >= 2]
    chosen = np.flatnonzero(
        choose_pivots(positions[None], weights[None], num_pivots)[0]
    ).tolist()
    assert chosen in disjoint and weights[chosen].sum() == min(
        weights[choice].sum() for choice in disjoint
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text("ab", min_size=5, max_size=14),
    st.integers(0, 13),
    st.text("abc", max_size=1),
    st.integers(0, 9),
)
def test_similar_word_prefix_contains_pivot_even_with_repeated_bigrams(
    word, edit_index, replacement, seed
):
    variant = word[:edit_index] + replacement + word[edit_index + 1 :]
    prefixes = compute_prefixes(
        [word, variant], np.random.default_rng(seed).integers(0, 3, NUM_SLOTS)
    ).to_pylist()
    for (left, left_prefix), (right, right_prefix) in itertools.permutations(
        zip((word, variant), prefixes)
    ):
        pivots = [gram["position"] for gram in left_prefix["grams"] if gram["pivot"]]
        position_pairs = itertools.product(
            pivots, [gram["position"] for gram in right_prefix["grams"]]
        )
        aligned = [
            (left_pos, right_pos)
            for left_pos, right_pos in position_pairs
            if right_pos - left_pos in (0, len(right) - len(left))
        ]
        shares_pivot = any(
            right.startswith(left[left_pos : left_pos + 2], right_pos)
            for left_pos, right_pos in aligned
        )
        assert len(pivots) == 2 and (
            shares_pivot or left_prefix["last"] > right_prefix["last"]
        )


@pytest.mark.parametrize("most_broadcast", [0, 10_000])
def test_splits_oversized_buckets_without_losing_pairs(
    spark, monkeypatch, no_broadcast, most_broadcast
):
    def capture_max_bucket_size(entries_df):
        max_bucket_sizes.append(
            entries_df.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        )
        return original_verified(entries_df)

    rng = random.Random(0)
    original_verified = pivotal_grams._verified
    max_bucket_sizes = []
    monkeypatch.setattr(pivotal_grams, "_verified", capture_max_bucket_size)
    monkeypatch.setattr(pivotal_grams, "MOST_BROADCAST_BUCKETS", most_broadcast)
    words = sorted(
        {"".join(rng.choices("abc", k=rng.randint(4, 7))) for _ in range(1200)}
    )
    with scratch_space(spark) as scratch:
        pairs_df = find_similar_word_pairs(
            create_df(spark, "word STRING, n LONG", [(word, 1) for word in words]),
            scratch,
            bucket_size=16,
        )
        actual = to_multiset(
            sorted([row.word, row.other]) for row in pairs_df.collect()
        )
        assert "ReusedExchange [bucket" in plan(pairs_df)
    assert actual == to_multiset(
        pair for pair in itertools.combinations(words, 2) if is_one_edit_apart(*pair)
    )
    assert max_bucket_sizes[0] <= 32


def test_corrections_resolve_transitively_and_break_ties_lexicographically(spark):
    chain = {"harbours": 2000, "harbourz": 200, "harbourzz": 20, "harbourzzz": 2}
    counts = {
        **chain,
        "ferrymen": 30,
        "ferryman": 30,
        "ferrymän": 3,
        "ferrymn": 4,
        "onlyonce": 1,
        "short": 9,
    }
    words = [(word,) for word in [*Counter(counts).elements(), None, ""]]
    groups_df = SpellingNormaliser().group(
        create_df(spark, "`a.word` STRING", words), "a.word"
    )
    assert to_multiset(groups_df) == to_multiset(
        reference_corrections(Counter(counts).elements())
    )
    by_word = {row.word: (row.form, row.root) for row in groups_df.collect()}
    assert by_word["harbourzzz"] == ("harbourzz", "harbours") and by_word[
        "ferrymän"
    ] == ("ferryman", "ferryman")
    assert by_word["ferrymn"] == (None, "ferrymn")


def test_edge_case_documents_match_brute_force(spark):
    long_word = "a" * 50_000
    texts = [
        generate_text(random.Random(2), 3000),
        f"{long_word} {long_word} {long_word}b {long_word}B",
    ]
    texts.append("ÄRGERLICH Ärgerlich ärgerlich×ärgerlich")
    rows = [
        *edge_case_rows(2_000),
        *((doc_id, text, "aa", "one") for doc_id, text in enumerate(texts)),
    ]
    expected = reference_corrections(
        word for row in rows for word in extract_words(row[1])
    )
    assert to_multiset(
        SpellingNormaliser().of_documents(create_documents_df(spark, rows))
    ) == to_multiset(expected)
    assert (
        SpellingNormaliser().of_documents(create_documents_df(spark, [])).count() == 0
    )


@pytest.mark.parametrize("wrong", [{"min_length": 3}, {"dominance": 1}])
def test_rejects_settings_that_would_miss_pairs_or_create_cycles(wrong):
    with pytest.raises(Refused):
        SpellingNormaliser(**wrong)
