"""Tests for the corpus pipeline stages, including edge-case rows."""

import os
import random
import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from tableferry.llm import queries
from tableferry.llm.frames import materialise
from tableferry.llm.mixing import plain_text_weight
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text, records
from tests.support import to_multiset, create_df, values, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus with a boilerplate footer, a synthetic toxic word in every fifth document, and one near-duplicate."""
    rng = random.Random(1)
    bodies = [
        generate_text(rng, 60) + " vexx vexx" * (doc_id % 5 == 0)
        for doc_id in range(100)
    ]
    rows = [
        (doc_id, f"{body}\nPrinted on day {doc_id}", "aa", "ab"[doc_id % 2])
        for doc_id, body in enumerate(bodies)
    ]
    rows.append((100, bodies[3].upper(), "aa", "b"))
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    labels = create_df(
        spark,
        "doc_id BIGINT, toxic INT",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(70)],
    )
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )


def test_each_stage_produces_expected_output(spark, folder):
    docs = queries.table(spark, folder, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialise(stage(spark, docs, folder)).rows
    non_toxic_ids = [doc_id for doc_id in range(100) if doc_id % 5]
    assert (
        values(outputs["toxicity"], "doc_id")
        == values(outputs["line_dedup"], "doc_id")
        == [*non_toxic_ids, 100]
    )
    assert values(
        outputs["line_dedup"].where("text LIKE '%Printed%' OR n_chars <> length(text)"),
        "doc_id",
    ) == [1]
    assert values(outputs["near_dedup"], "doc_id") == non_toxic_ids
    mixed_rows = records(outputs["mixing"])
    assert (
        1.7
        < sum(row["source"] == "b" for row in mixed_rows)
        / sum(row["source"] == "a" for row in mixed_rows)
        < 2.3
    )
    assert to_multiset(
        (row["doc_id"], re.sub(r"</w>|\s", "", row["decoded"]))
        for row in records(outputs["bpe"])
    ) == to_multiset(
        (row["doc_id"], re.sub(r"\s", "", row["text"].lower())) for row in mixed_rows
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", 12),
        ("line_dedup", 12),
        ("near_dedup", 7),
        ("mixing", None),
        ("bpe", 12),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = create_documents_df(spark, edge_case_rows()).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result = materialise(stage(spark, docs, folder))
    assert result.count == (
        kept
        or sum(values(queries.SOURCE_MIXER.plan(docs, plain_text_weight()), "copies"))
    )
    assert (
        name == "bpe"
        or result.rows.dtypes == docs.dtypes
        and set(values(result.rows, "key")) == {"extra"}
    )
    assert materialise(stage(spark, docs.limit(0), folder)).count == 0


def test_deduplication_keeps_one_near_duplicate_intact(spark, folder):
    lines = generate_text(random.Random(2), 20_000).split("\n")
    near_duplicates = [
        "\n".join([*lines[:i], lines[i] + " edited", *lines[i + 1 :]]) for i in range(8)
    ]
    docs = create_documents_df(
        spark,
        [(doc_id, text, "aa", "a") for doc_id, text in enumerate(near_duplicates)],
    )
    cleaned_df = materialise(
        corpus_pipeline.drop_recurring_lines(spark, docs, folder)
    ).rows
    assert cleaned_df.columns == docs.columns
    assert (
        values(corpus_pipeline.drop_near_duplicates(spark, cleaned_df, folder), "text")
        == near_duplicates[:1]
    )


def fail_first_attempt(docs):
    """Return the same rows, but make each task fail on its first attempt after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("The task was lost")

    return docs.mapInArrow(yield_then_fail, docs.schema)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_output_is_unchanged_by_task_retries(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = queries.table(spark, folder, "documents")
    expected = to_multiset(stage(spark, docs, folder))
    assert (
        expected
        and to_multiset(stage(spark, fail_first_attempt(docs), folder)) == expected
    )


def test_pipeline_encodes_sample_documents(spark):
    encoded_df = corpus_pipeline.run(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    )
    assert (
        encoded_df.count() > 100
        and encoded_df.where("n_tokens * 4 <> length(token_ids)").isEmpty()
    )
