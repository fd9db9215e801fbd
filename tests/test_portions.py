"""Tests for the cost of writing in portions when the Spark session is configured for much larger data."""

import uuid

import pytest
from pyspark.sql import functions as F

from tableferry import ParquetTable, Refused, TransientError, WriteOptions
from tableferry.operators.key_filter import KeyFilter
from tableferry.operators.portions import iter_portions, stage_for_portions
from tableferry.progress import tagged_jobs
from tableferry.sources.pieces import BucketStore
from tableferry.storage.scratch import ScratchSpace, scratch_space
from tests.support import (
    to_multiset,
    configured,
    list_data_files,
    create_df,
    metered,
    plan,
    values,
)

SCHEMA = "id BIGINT, note STRING"


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), ["id"])


@pytest.fixture
def as_files(spark, tmp_path):
    def create_parquet_df(rows):
        path = str(tmp_path / uuid.uuid4().hex)
        create_df(spark, SCHEMA, rows).write.parquet(path)
        return spark.read.parquet(path)

    return create_parquet_df


def fixed_partitions_conf(num_partitions):
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def test_portion_job_count_is_independent_of_shuffle_partitions(spark):
    def count_jobs(partitions):
        tag = uuid.uuid4().hex
        jvm_context = spark.sparkContext._jsc.sc()
        with configured(spark, fixed_partitions_conf(partitions)), scratch_space(
            spark
        ) as scratch:
            with tagged_jobs(spark, tag):
                portions = list(
                    iter_portions(
                        scratch.stage(spark.range(200)), [F.col("id")], 80, scratch
                    )
                )
            ids_by_portion = [values(portion.rows, "id") for portion in portions]
        assert (
            sum(ids_by_portion, []) == list(range(200))
            and max(map(len, ids_by_portion)) <= 80
        )
        jvm_context.listenerBus().waitUntilEmpty()
        return len(jvm_context.statusTracker().getJobIdsForTag(tag))

    assert 0 < count_jobs(partitions=2) == count_jobs(partitions=20)


def test_single_bucket_upsert_avoids_shuffle_and_writes_one_file(
    spark, tmp_path, monkeypatch
):
    def capture_plan_and_write(store, df, *args, **kwargs):
        plans.append(plan(df).replace("BroadcastExchange", ""))
        return original_write(store, df, *args, **kwargs)

    table = ParquetTable(spark, str(tmp_path / "table"), ["id"])
    original_write = BucketStore.write
    plans = []
    monkeypatch.setattr(BucketStore, "write", capture_plan_and_write)
    with configured(spark, fixed_partitions_conf(20)):
        assert table.upsert(spark.range(200).selectExpr("id % 100 AS id")) == 200
    assert (
        len(plans) == len(list_data_files(tmp_path / "table")) == 1
        and "Exchange" not in plans[0]
    )
    assert values(table.read(), "id") == list(range(100))


def test_new_keys_are_staged_once_without_key_filter(
    spark, table, as_files, no_broadcast, monkeypatch
):
    source_df = as_files((key * 7 % 200, "new") for key in range(200))
    monkeypatch.setattr(KeyFilter, "of", lambda *_: pytest.fail("A filter was built"))
    with metered(spark) as metrics:
        assert (
            table.upsert(source_df, options=WriteOptions(max_rows=20, commit_rows=80))
            == 200
        )
    assert metrics["written"] == 2 * 200
    assert to_multiset(table.read()) == to_multiset(source_df)


def test_key_range_upsert_prunes_files_in_single_bucket(
    spark, table, as_files, either_join
):
    existing = dict.fromkeys(range(0, 10_000, 2), "stored")
    changes = dict.fromkeys(range(190, 211), "new")
    table.create(
        as_files(existing.items()).coalesce(1), options=WriteOptions(max_rows=100)
    )
    changes_df = as_files(changes.items())
    with metered(spark) as metrics:
        table.upsert(changes_df, options=WriteOptions(commit_rows=16))
    assert 0 < metrics["read"] < len(existing)
    assert to_multiset(table.read()) == to_multiset((existing | changes).items())


def test_filtered_input_is_read_once_before_sorting(spark, as_files):
    filtered_df = as_files((key, "new") for key in range(200)).where("id % 2 = 0")
    with scratch_space(spark) as scratch, metered(spark) as metrics:
        assert (
            stage_for_portions(filtered_df, 100, [F.col("id")], 10, scratch).count
            == 100
        )
    assert metrics["read"] == 200


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (1, None), (2, ""), (5, "b")],
        [(2**63 - 1, None), (-(2**63), ""), (0, None), (5, "b")],
    ],
    ids=["no rows", "repeated key", "null texts and outermost keys"],
)
def test_upsert_in_portions_handles_edge_cases(table, as_files, no_broadcast, rows):
    existing_rows = [(0, "stored"), (3, None), (5, "stored")]
    table.create(as_files(existing_rows), options=WriteOptions(max_rows=1))
    assert table.upsert(as_files(rows), options=WriteOptions(commit_rows=2)) == len(
        rows
    )
    assert to_multiset(table.read()) == to_multiset(dict(existing_rows + rows).items())


def test_null_key_is_rejected_before_first_portion(table, as_files, no_broadcast):
    with pytest.raises(Refused, match="1 incoming rows have a null"):
        table.upsert(
            as_files([(1, "a"), (None, "b"), (2, "c")]),
            options=WriteOptions(commit_rows=1),
        )
    assert not table.exists()


def test_input_sort_is_retried_after_transient_error(
    table, as_files, no_broadcast, monkeypatch
):
    def fail_once(*_):
        monkeypatch.undo()
        raise TransientError("The file system did not answer")

    monkeypatch.setattr(ScratchSpace, "stage_files", fail_once)
    assert (
        table.upsert(
            as_files([(1, "a"), (2, "b")]),
            options=WriteOptions(commit_rows=1, first_pause_seconds=0),
        )
        == 2
    )


def test_unordered_portions_cover_all_rows_and_report_per_portion_metrics(spark):
    rows = [(None, "a"), (None, None), (1, "b"), (1, "b"), (2, None)]
    with scratch_space(spark) as scratch:
        portions = list(
            iter_portions(
                scratch.stage(create_df(spark, SCHEMA, rows)),
                (),
                2,
                scratch,
                ids=F.sum("id"),
            )
        )
        rows_by_portion = [portion.rows.collect() for portion in portions]
    assert to_multiset(sum(rows_by_portion, [])) == to_multiset(rows) and [
        portion.count for portion in portions
    ] == [2, 2, 1]
    assert [portion.measured for portion in portions] == [
        {"ids": sum(row.id or 0 for row in portion_rows)}
        for portion_rows in rows_by_portion
    ]
