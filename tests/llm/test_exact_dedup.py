import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tableferry.llm.exact_dedup import ExactDeduplicator
from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support import to_multiset, plan

FIRST_BATCH = [
    (50, "a  b\n", "aa", "one"),
    (51, "a b", "aa", "one"),
    (52, "A b ", "aa", "one"),
    *edge_case_rows(),
]
SECOND_BATCH = [
    (7, "a\t\r\nb ", None, None),
    (60, "a b", "bb", "two"),
    (61, "a b", "aa", "one"),
    (8, "A b\x0b", "aa", "one"),
]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.fixture
def deliver(spark, tmp_path):
    def append_and_run(rows, **job_options):
        docs_df = create_documents_df(spark, rows)
        input_dir = str(tmp_path / "in box")
        docs_df.write.mode("append").parquet(input_dir)
        job = ExactDeduplicator(
            spark, input_dir, docs_df.schema, str(tmp_path / "job"), **job_options
        )
        query = job.start()
        query.awaitTermination()
        return job.decisions().drop("place"), query

    return append_and_run


def test_state_survives_restart_and_later_smaller_id_becomes_canonical(deliver):
    assert to_multiset(deliver(FIRST_BATCH)[0]) == to_multiset(
        reference_duplicate_groups(FIRST_BATCH)
    )
    decisions_df, query = deliver(SECOND_BATCH)
    assert to_multiset(decisions_df) == to_multiset(
        reference_duplicate_groups(FIRST_BATCH + SECOND_BATCH)
    )
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert (
        query.lastProgress.stateOperators[0].numRowsTotal
        == decisions_df.select("digest").distinct().count()
    )


def test_long_highly_compressible_duplicates_are_not_broadcast(deliver, monkeypatch):
    def capture_plan(*args):
        result_df = original_compared(*args)
        plans.append(plan(result_df))
        return result_df

    original_compared = ExactDeduplicator._compared
    plans = []
    monkeypatch.setattr(ExactDeduplicator, "_compared", capture_plan)
    rows = [(doc_id, "word " * 10_000, None, None) for doc_id in range(400)]
    assert to_multiset(deliver(rows)[0]) == to_multiset(
        reference_duplicate_groups(rows)
    )
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plans[0]) == ["digest"]
    assert "first_text" in plans[0].partition("BroadcastExchange")[2]


def test_hash_collisions_do_not_drop_distinct_documents(deliver, no_broadcast):
    deliver(FIRST_BATCH, digest=lambda text: F.lit("always the same"))
    decisions_df, _ = deliver(
        SECOND_BATCH, digest=lambda text: F.lit("always the same")
    )
    assert to_multiset(decisions_df.drop("digest")) == to_multiset(
        row[:-1] for row in reference_duplicate_groups(FIRST_BATCH + SECOND_BATCH)
    )


def test_replayed_batch_is_recorded_once(deliver, monkeypatch):
    def fail_before_commit(job, updates, batch_id):
        original_record(job, updates, batch_id)
        raise OSError("The machine went away")

    original_record = ExactDeduplicator._record
    monkeypatch.setattr(ExactDeduplicator, "_record", fail_before_commit)
    with pytest.raises(Exception, match="went away"):
        deliver(FIRST_BATCH[:3])
    monkeypatch.undo()
    assert to_multiset(deliver(SECOND_BATCH)[0]) == to_multiset(
        reference_duplicate_groups(FIRST_BATCH[:3] + SECOND_BATCH)
    )


def test_empty_table(deliver):
    assert deliver([])[0].count() == 0
