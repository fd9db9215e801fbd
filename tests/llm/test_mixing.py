import hashlib
import json
import math
import random
from collections import Counter
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from tableferry import Refused
from tableferry.llm import mixing
from tableferry.llm.mixing import SourceMixer, plain_text_weight
from tableferry.storage.scratch import ScratchSpace
from tests.llm.corpus import create_documents_df, edge_case_rows, records, split_words
from tests.support import to_multiset, create_df, plan

MIX = SourceMixer(weights=(1, 2, 3))


def reference_targets(sizes, weights=(1, 2, 3)):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    remaining, targets = sum(sizes.values()), {}
    while uncapped_weights:
        shares = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (capped := [name for name in shares if shares[name] > 3 * sizes[name]]):
            return targets | shares
        for name in capped:
            targets[name], remaining = 3 * sizes[name], remaining - 3 * sizes[name]
            del uncapped_weights[name]
    return targets


def reference_mix(rows):
    """Yield each row's ID and copy count, using per-source cumulative word counts in sampling-key order."""
    keyed_rows, sizes = [], Counter()
    for (doc_id, text, _, source), count in Counter(rows).items():
        text = text or ""
        row_key = json.dumps(
            [str(doc_id), source], ensure_ascii=False, separators=(",", ":")
        )
        quality = 1 / (1 + 100 * text.count("#") / max(len(text), 1))
        for occurrence in range(count):
            hash_value = 42
            for part in (
                bytes(4),
                hashlib.md5((row_key + text).encode()).digest(),
                occurrence.to_bytes(8, "little"),
            ):
                hash_value = xxhash.xxh64_intdigest(part, hash_value)
            keyed_rows.append(
                (
                    -math.log(((hash_value >> 12) + 0.5) / 2**52) / quality,
                    doc_id,
                    source,
                    len(split_words(text)),
                )
            )
            sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    prefix_sums = Counter()
    for _, doc_id, source, size in sorted(keyed_rows):
        epochs, remainder = divmod(targets[source], sizes[source] or 1)
        yield doc_id, epochs + (prefix_sums[source] + size / 2 < remainder)
        prefix_sums[source] += size


def skewed_rows():
    rng = random.Random(1)
    counts = {"hot": 600, "Z": 3, "é": 60, "": 45, "😀": 100, "￿": 28, None: 150}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "word " * rng.randint(0, 20), "aa", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (2000, None, None, "wordless")]


def test_meets_targets_with_full_epochs_plus_partial_epoch(spark, either_join):
    rows = skewed_rows()
    source_by_id = {row[0]: row[3] for row in rows}
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    plan_rows = records(MIX.plan(create_documents_df(spark, rows), plain_text_weight()))
    assert len(plan_rows) == len(rows)
    for source, target in reference_targets(sizes).items():
        source_rows = [
            row for row in plan_rows if source_by_id[row["doc_id"]] == source
        ]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 10
        epochs = target // sizes[source] if sizes[source] else 0
        assert {row["copies"] for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = create_documents_df(spark, skewed_rows())
    plan_df = MIX.plan(docs, plain_text_weight())
    assert to_multiset(plan_df) == to_multiset(
        MIX.plan(docs.repartition(7), plain_text_weight())
    )
    assert to_multiset(plan_df) != to_multiset(
        replace(MIX, seed=1).plan(docs, plain_text_weight())
    )


def test_mix_matches_reference_without_python_udfs(spark, monkeypatch):
    def capture_query_plan(scratch, df, **metrics):
        query_plans.append(plan(df))
        return original_stage(scratch, df, **metrics)

    original_stage = ScratchSpace.stage
    query_plans = []
    monkeypatch.setattr(ScratchSpace, "stage", capture_query_plan)
    rows = [*skewed_rows(), *[(3000, "a # b", "aa", "hot")] * 40]
    assert to_multiset(
        MIX.plan(create_documents_df(spark, rows), plain_text_weight()).select(
            "doc_id", "copies"
        )
    ) == to_multiset(reference_mix(rows))
    assert query_plans and not any(
        keyword in query_plan
        for query_plan in query_plans
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_duplicate_rows_are_sampled_individually(spark, monkeypatch):
    monkeypatch.setattr(mixing, "REPEATS_PER_RUN", 7)
    docs = create_documents_df(
        spark, [(1, "word " * 10, "aa", "one"), (2, "word " * 10, "aa", "two")] * 100
    )
    assert Counter(
        row["source"] for row in records(MIX.apply(docs, plain_text_weight()))
    ) == {"one": 67, "two": 133}


def test_sampling_probability_follows_quality_weight(spark):
    docs = create_df(
        spark,
        "doc_id BIGINT, text STRING, source STRING",
        [(doc_id, "word", "one") for doc_id in range(6000)],
    )
    quality = F.get(
        F.array(F.lit(1.0), F.lit(4.0), F.lit(None)), (F.col("doc_id") % 3).cast("int")
    )
    sample_counts = Counter(
        row["doc_id"] % 3
        for row in records(SourceMixer(budget=0.1).apply(docs, quality))
    )
    assert (
        sample_counts.total() == 600
        and sample_counts[2] == 0
        and 3 < sample_counts[1] / sample_counts[0] < 4.5
    )


def test_edge_case_rows_are_planned_and_replicated_with_all_columns(spark):
    docs = create_documents_df(spark, edge_case_rows())
    plan_rows = records(MIX.plan(docs, plain_text_weight()))
    mixed_df = MIX.apply(docs, plain_text_weight())
    assert to_multiset(
        (row["doc_id"], row["size"]) for row in plan_rows
    ) == to_multiset((row[0], len(split_words(row[1]))) for row in edge_case_rows())
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
        (row["doc_id"],) for row in plan_rows for _ in range(row["copies"])
    )
    assert (
        mixed_df.columns == docs.columns
        and to_multiset(mixed_df).keys() <= to_multiset(docs).keys()
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert records(MIX.plan(create_documents_df(spark, []), plain_text_weight())) == []
    with pytest.raises(Refused):
        SourceMixer(weights=(1, 0))
