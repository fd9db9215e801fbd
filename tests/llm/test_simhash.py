import itertools
import random
import re

import pytest
import xxhash

from tableferry.llm.components import connected_components
from tableferry.llm.simhash import NearDuplicateDetector, find_similar_pairs, simhash
from tableferry.storage.scratch import scratch_space
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import to_multiset, create_df


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    [
        "",
        "One",
        "one TWO",
        "a b c d",
        "É é x\x1cy z",
        "a a a a b",
        "many words " * 40_000,
    ],
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode(), 3) == reference_simhash(text)


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(2, 512), (2, 4), (3, 30), (0, 4)]
)
def test_finds_all_pairs_when_oversized_buckets_are_split(
    spark, max_distance, bucket_size
):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample([*range(0, 64, 5), 63], rng.randint(0, 4)))
        for _ in range(240)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )
    with scratch_space(spark) as scratch:
        pairs_df = find_similar_pairs(
            create_df(spark, "fingerprint BIGINT", zip(fingerprints)),
            max_distance,
            scratch,
            bucket_size,
        )
        assert to_multiset(pairs_df) == to_multiset(
            pair
            for pair in itertools.combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        )


def test_connected_components_on_path_star_and_random_graphs(spark, no_broadcast):
    rng = random.Random(2)
    path_nodes = rng.sample(range(-30, 30), 60)
    edges = [
        *itertools.pairwise(path_nodes),
        *((500, n) for n in range(400, 450)),
        *(rng.sample(range(100, 160), 2) for _ in range(45)),
    ]
    edges = {tuple(sorted(edge)) for edge in edges}
    with scratch_space(spark) as scratch:
        roots_df = connected_components(
            create_df(spark, "low BIGINT, high BIGINT", edges), scratch
        ).rows
        assert to_multiset(roots_df) == to_multiset(
            reference_connected_components(set(itertools.chain(*edges)), edges).items()
        )


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(3)
    original = generate_text(rng, 1500)
    rows = [
        (doc_id, original + f" extra{doc_id}" * (doc_id % 4), "aa", "one")
        for doc_id in range(20)
    ]
    rows += [
        (doc_id, generate_text(rng, 40), "aa", "one") for doc_id in range(20, 40)
    ] + edge_case_rows(3000)
    fingerprints = [reference_simhash(text) for _, text, _, _ in rows]
    roots = reference_connected_components(
        fingerprints,
        (
            pair
            for pair in itertools.combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= 2
        ),
    )
    canonical_rows = {}
    for row, fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: (pair[0][0] is None, pair[0][0] or 0)
    ):
        canonical_rows.setdefault(roots[fingerprint], row)
    assert len(canonical_rows) < len(roots)

    docs = create_documents_df(spark, rows)
    assert to_multiset(NearDuplicateDetector().groups(docs)) == to_multiset(
        (row[0], fingerprint, canonical_rows[roots[fingerprint]][0])
        for row, fingerprint in zip(rows, fingerprints)
    )
    assert to_multiset(NearDuplicateDetector().drop_from(docs)) == to_multiset(
        create_documents_df(spark, canonical_rows.values())
    )


def test_handles_empty_input(spark):
    assert NearDuplicateDetector().groups(create_documents_df(spark, [])).count() == 0
