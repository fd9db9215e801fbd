"""Tests for ParquetTable storage layout, crash recovery and concurrent writes."""

import json
import logging
import random
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableferry import (
    Method,
    Overwrite,
    ParquetTable,
    Refused,
    TransferError,
    TransientError,
    UpsertRule,
    WriteOptions,
)
from tableferry.jobs.imports import import_with_undo
from tableferry.jobs.transfer import import_rows
from tableferry.operators import key_filter
from tableferry.operators.key_filter import KeyFilter
from tableferry.operators.upsert import deduplicate_by_key
from tableferry.plans.splits import KeyDistribution, select_balanced_cuts
from tableferry.sources import parquet_change
from tableferry.sources.parquet_change import TableChange
from tableferry.sources.pieces import BucketStore
from tableferry.storage import swap
from tableferry.storage.files import Location
from tableferry.storage.scratch import scratch_space
from tests.support import (
    to_multiset,
    configured,
    list_data_files,
    create_df,
    plan,
    values,
)

SCHEMA = "id BIGINT, note STRING"
EXISTING_ROWS = [(key, "stored") for key in range(0, 400, 10)]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "table"


@pytest.fixture
def table(spark, folder):
    return ParquetTable(spark, str(folder), ["id"]).create(
        create_df(spark, SCHEMA, EXISTING_ROWS), pieces=4
    )


def pieces_of(files):
    return {file.parts[0] for file in files}


def count_rows_per_file(folder):
    return sorted(
        pq.read_metadata(folder / file).num_rows for file in list_data_files(folder)
    )


def test_upsert_rewrites_only_affected_buckets(spark, table, folder, either_join):
    files_before = list_data_files(folder)
    table.upsert(create_df(spark, SCHEMA, [(0, "new"), (395, "new")]))
    assert pieces_of(files_before - list_data_files(folder)) == {
        "key_piece=0",
        "key_piece=3",
    }
    assert to_multiset(table.read()) == to_multiset(
        [(0, "new"), (395, "new"), *EXISTING_ROWS[1:]]
    )


@pytest.mark.parametrize(
    "threshold, shuffle",
    [("10MB", "hashpartitioning(key_piece"), ("-1", "rangepartitioning")],
)
def test_rewrite_has_single_shuffle(spark, table, monkeypatch, threshold, shuffle):
    def record_plan(store, df, options, replaced, **metrics):
        plans.append(plan(df))
        return dict.fromkeys(metrics, 0)

    plans = []
    monkeypatch.setattr(BucketStore, "write", record_plan)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        table.upsert(create_df(spark, SCHEMA, [(0, "new"), (395, "new")]))
    (rewrite_plan,) = plans
    assert rewrite_plan.count(" Exchange ") == 1 and shuffle in rewrite_plan


@pytest.mark.parametrize(
    "rule",
    [UpsertRule(), UpsertRule(["note"], Overwrite.IF_NEWER)],
    ids=["always", "if_newer"],
)
def test_sparse_upsert_rewrites_only_affected_files_and_shuffles_few_rows(
    spark, folder, monkeypatch, rule, either_join
):
    def record_shuffled_ids(table_change, changes_df, candidates_df):
        shuffled_ids.extend(values(candidates_df, "id"))
        return original_paired(table_change, changes_df, candidates_df)

    existing = dict.fromkeys(range(0, 2000, 2), "a")
    original_paired = TableChange._paired
    shuffled_ids = []
    table = ParquetTable(spark, str(folder), ["id"])
    table.create(
        create_df(spark, SCHEMA, existing.items()),
        pieces=2,
        options=WriteOptions(max_rows=50),
    )
    files_before = list_data_files(folder)
    changes = dict.fromkeys([10, 777, 1000, 1990], "b")
    monkeypatch.setattr(TableChange, "_paired", record_shuffled_ids)
    assert table.upsert(create_df(spark, SCHEMA, changes.items()), rule) == 4
    assert (
        len(files_before) >= 20
        and len(files_before - list_data_files(folder)) == 3
        and len(shuffled_ids) < 10
    )
    assert to_multiset(table.read()) == to_multiset((existing | changes).items())


@pytest.mark.parametrize("most_keys, most_suspects", [(1000, 1300), (999, 30_000)])
def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcast, monkeypatch, most_keys, most_suspects
):
    monkeypatch.setattr(key_filter, "MOST_KEYS", most_keys)
    df = spark.range(30_000).selectExpr("id % 7 AS `a.b`", "CAST(id AS STRING) AS name")
    with scratch_space(spark) as scratch:
        prefilter = KeyFilter.of(
            df.where("name % 30 = 0"), ["a.b", "name"], 1000, 20_000, scratch
        )
        candidates = to_multiset(prefilter.suspects(df))
        non_candidates = to_multiset(prefilter.others(df))
    assert (
        to_multiset(df.where("name % 30 = 0")) <= candidates
        and len(candidates) <= most_suspects
    )
    assert candidates + non_candidates == to_multiset(df)


def test_small_files_are_compacted(spark, folder, monkeypatch, either_join):
    monkeypatch.setattr(parquet_change, "MOST_PART_FILLED_FILES", 2)
    table = ParquetTable(spark, str(folder), ["id"])
    for i in range(4):
        table.upsert(
            create_df(spark, SCHEMA, EXISTING_ROWS[: i + 1]),
            UpsertRule(overwrite=Overwrite.NEVER),
        )
    assert count_rows_per_file(folder) == [4] and to_multiset(
        table.read()
    ) == to_multiset(EXISTING_ROWS[:4])


def test_bulk_upsert_only_appends_files_to_buckets_without_updates(
    spark, table, folder, either_join
):
    files_before = list_data_files(folder)
    table.upsert(
        create_df(spark, SCHEMA, [(0, "new"), (5, "new"), (395, "new")]),
        options=WriteOptions(Method.BULK_UPSERT),
    )
    assert pieces_of(files_before - list_data_files(folder)) == {"key_piece=0"}
    assert pieces_of(list_data_files(folder) - files_before) == {
        "key_piece=0",
        "key_piece=3",
    }
    assert to_multiset(table.read()) == to_multiset(
        [(0, "new"), (5, "new"), (395, "new"), *EXISTING_ROWS[1:]]
    )


def test_insert_only_upsert_preserves_existing_files_and_is_idempotent(
    spark, table, folder
):
    files_before = list_data_files(folder)
    df = create_df(spark, SCHEMA, [(0, "new"), (5, "new")])
    assert table.upsert(df, UpsertRule(overwrite=Overwrite.NEVER)) == 1
    files_after = list_data_files(folder)
    assert table.upsert(df, UpsertRule(overwrite=Overwrite.NEVER)) == 0
    assert files_before < files_after == list_data_files(folder)


def test_stale_rows_do_not_rewrite_files(spark, tmp_path, folder):
    schema = "id BIGINT, ver BIGINT"
    table = ParquetTable(spark, str(folder), ["id"]).create(
        create_df(spark, schema, [(key, 5) for key in range(40)]), pieces=4
    )
    files_before = list_data_files(folder)
    assert (
        table.upsert(
            create_df(spark, schema, [(0, 4), (39, 5)]),
            UpsertRule(["ver"], Overwrite.IF_NEWER),
        )
        == 0
    )
    assert list_data_files(folder) == files_before


def test_row_group_ending_in_wide_row_stays_within_byte_limit(spark, table, folder):
    rng = random.Random(1)
    options = WriteOptions(max_bytes=20_000)
    wide_rows = [
        (
            key,
            "".join(
                map(chr, rng.choices(range(33, 127), k=8000 if key == 316 else 1000))
            ),
        )
        for key in range(301, 317)
    ]
    for incoming_rows in (wide_rows, [(399, "narrow")]):
        table.upsert(create_df(spark, SCHEMA, incoming_rows), options=options)
        footers = [pq.read_metadata(folder / file) for file in list_data_files(folder)]
        assert (
            max(
                footer.row_group(i).total_byte_size
                for footer in footers
                for i in range(footer.num_row_groups)
            )
            <= 20_000
        )


@pytest.mark.parametrize(
    "width", [999_900, 1_500_000], ids=["just within", "oversized"]
)
def test_single_wide_row_does_not_affect_other_batch_sizes(spark, folder, width):
    rng = random.Random(1)
    options = WriteOptions(max_bytes=1_000_000)
    widths = [200] * 3000 + [width] + [156_250] * 8
    df = create_df(
        spark,
        SCHEMA,
        [(key, rng.randbytes(size // 2).hex()) for key, size in enumerate(widths)],
    )
    ParquetTable(spark, str(folder), ["id"]).create(df.coalesce(1), options=options)
    assert count_rows_per_file(folder) == [1, 2, 6, 3000]


def test_chunks_are_committed_reported_and_retried_individually(
    spark, table, monkeypatch
):
    def fail_later_chunks(store, df, *args, **metrics):
        attempted_ids.append(values(df.where("note = 'new'"), "id"))
        if len(attempted_ids) in (2, 4):
            raise (
                TransientError("The file system did not answer")
                if len(attempted_ids) == 2
                else OSError("bad disk")
            )
        return original_write(store, df, *args, **metrics)

    original_write = BucketStore.write
    attempted_ids = []
    progress_counts = []
    incoming_rows = [(key, "new") for key in range(0, 400, 45)]
    options = WriteOptions(commit_rows=3, first_pause_seconds=0)
    with monkeypatch.context() as patched, pytest.raises(OSError) as exc_info:
        patched.setattr(BucketStore, "write", fail_later_chunks)
        import_rows(
            create_df(spark, SCHEMA, incoming_rows * 2),
            table,
            options=options,
            watch=progress_counts.append,
        )
    assert attempted_ids == [
        [0, 45, 90],
        [135, 180, 225],
        [135, 180, 225],
        [270, 315, 360],
    ]
    assert progress_counts == [0, 6, 12] and exc_info.value.rows_written == 12
    assert to_multiset(table.read()) == to_multiset(
        dict(EXISTING_ROWS + incoming_rows[:6]).items()
    )
    assert table.upsert(create_df(spark, SCHEMA, incoming_rows), options=options) == 9
    assert to_multiset(table.read()) == to_multiset(
        dict(EXISTING_ROWS + incoming_rows).items()
    )


@pytest.mark.parametrize("fails", [False, True])
def test_progress_counts_only_incoming_rows(spark, table, monkeypatch, caplog, fails):
    def fail(*_):
        raise OSError("bad disk")

    if fails:
        monkeypatch.setattr(ParquetTable, "_split_crowded", fail)
    with caplog.at_level(logging.INFO, "tableferry"), (
        pytest.raises(OSError) if fails else nullcontext()
    ):
        import_rows(
            create_df(spark, SCHEMA, [(0, "new")]),
            table,
            options=WriteOptions(report_seconds=0.01),
        )
    progress_counts = [
        record.args[1] for record in caplog.records if "ows written" in record.msg
    ]
    assert (
        progress_counts == sorted(progress_counts)
        and progress_counts[0] == 0
        and progress_counts[-1] == 1
    )


def test_row_groups_respect_batch_limits(spark, folder):
    rng = random.Random(1)
    rows = [(key, rng.randbytes(400 if key > 500 else 2).hex()) for key in range(1000)]
    options = WriteOptions(max_rows=120, max_bytes=20_000)
    ParquetTable(spark, str(folder), ["id"]).upsert(
        create_df(spark, SCHEMA, rows), options=options
    )
    footers = [pq.read_metadata(folder / file) for file in list_data_files(folder)]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert sum(group.num_rows for group in row_groups) == 1000
    assert max(group.num_rows for group in row_groups) == 120
    assert max(group.total_byte_size for group in row_groups) <= 20_000


def test_bucket_remains_writable_after_all_rows_are_deleted(spark, table, either_join):
    changes_df = create_df(
        spark,
        f"{SCHEMA}, gone BOOLEAN",
        [(key, "kept", key < 200) for key, _ in EXISTING_ROWS[:21]],
    )
    table.revise(changes_df, F.col("gone"))
    assert to_multiset(table.read()) == to_multiset(
        [(200, "kept"), *EXISTING_ROWS[21:]]
    )
    table.upsert(create_df(spark, SCHEMA, [(1, "back")]))
    assert table.read().count() == 21


def test_failed_write_leaves_table_unchanged(spark, table, monkeypatch):
    def fail_on_last_row(store, df, *args, **metrics):
        return original_write(
            store,
            df.where("assert_true(id <> 390, 'bad disk') IS NULL"),
            *args,
            **metrics,
        )

    original_write = BucketStore.write
    monkeypatch.setattr(BucketStore, "write", fail_on_last_row)
    with pytest.raises(Exception, match="bad disk"):
        table.upsert(create_df(spark, SCHEMA, [(0, "new"), (390, "new")]))
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_write_is_retried_after_transient_error_even_if_already_committed(
    spark, table, monkeypatch
):
    def fail_twice(*args, **metrics):
        attempts.append(original_write(*args, **metrics))
        if len(attempts) <= 2:
            raise TransientError("The file system did not answer")
        return attempts[-1]

    original_write, attempts = BucketStore.write, []
    monkeypatch.setattr(BucketStore, "write", fail_twice)
    df = create_df(spark, SCHEMA, [(0, "new"), (390, "new")])
    assert table.upsert(df, options=WriteOptions(retries=2, first_pause_seconds=0)) == 2
    assert to_multiset(table.read()) == to_multiset(
        [(0, "new"), (390, "new"), *EXISTING_ROWS[1:-1]]
    )


@pytest.mark.parametrize("next_use", ["read", "write"])
@pytest.mark.parametrize("moves_made", [0, 1, 5])
def test_interrupted_swap_is_completed_on_next_access(
    spark, table, folder, monkeypatch, next_use, moves_made
):
    def move_until_interrupted(source, target):
        if not remaining_moves.acquire(blocking=False):
            raise KeyboardInterrupt
        original_move(source, target)

    original_move = swap._move
    remaining_moves = threading.Semaphore(moves_made)
    changes = [(0, "new"), (390, "new")]
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(swap, "_move", move_until_interrupted)
        table.upsert(create_df(spark, SCHEMA, changes))
    new_rows = [(105, "new")] if next_use == "write" else []
    if new_rows:
        table.upsert(create_df(spark, SCHEMA, new_rows))
    expected = to_multiset([*new_rows, *changes, *EXISTING_ROWS[1:-1]])
    assert (
        to_multiset(table.read())
        == expected
        == to_multiset(spark.read.parquet(str(folder)).drop("key_piece"))
    )


def test_table_is_recovered_after_interrupted_rebucketing(
    spark, table, folder, tmp_path
):
    folder.rename(tmp_path / ".previous-table")
    table.upsert(create_df(spark, SCHEMA, [(105, "new")]))
    assert to_multiset(table.read()) == to_multiset([(105, "new"), *EXISTING_ROWS])


def test_large_input_is_deduplicated_only_if_it_has_duplicate_keys_or_is_nondeterministic(
    spark, tmp_path, no_broadcast
):
    create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (2, "c")]).write.parquet(
        str(tmp_path / "input")
    )
    df = spark.read.parquet(str(tmp_path / "input"))
    for where, expect_shuffle in (
        ("note <> 'c'", False),
        ("true", True),
        ("note <> 'c' AND rand() < id", True),
    ):
        deduplicated_df = deduplicate_by_key(df.where(where), ["id"], UpsertRule())
        assert ("Exchange" in plan(deduplicated_df)) == expect_shuffle
        assert values(deduplicated_df, "id") == [1, 2]


def test_write_fails_if_bucket_folder_is_missing(spark, table, folder, tmp_path):
    (folder / "key_piece=1").rename(tmp_path / "elsewhere")
    with pytest.raises(TransferError, match="lost its folder"):
        table.upsert(create_df(spark, SCHEMA, [(105, "new")]))


def count_rows_per_key_bucket(spark, folder):
    return values(spark.read.parquet(str(folder)).groupBy("key_piece").count(), "count")


@pytest.mark.parametrize("method", Method)
def test_oversized_bucket_is_split_without_rewriting_other_buckets(
    spark, table, folder, method
):
    files_before = list_data_files(folder)
    rows = [(key, "new") for key in range(1000, 1090)]
    ParquetTable(spark, str(folder), rows_per_piece=10).upsert(
        create_df(spark, SCHEMA, rows), options=WriteOptions(method)
    )
    assert pieces_of(files_before - list_data_files(folder)) == {"key_piece=3"}
    assert max(count_rows_per_key_bucket(spark, folder)) <= 11
    table.upsert(create_df(spark, SCHEMA, [(1089, "newer")]))
    assert (
        to_multiset(table.read())
        == to_multiset(table.read_ranges(5).drop("range_no"))
        == to_multiset([*EXISTING_ROWS, *rows[:-1], (1089, "newer")])
    )


def test_append_only_table_splits_last_bucket(spark, folder):
    table = ParquetTable(spark, str(folder), ["id"], rows_per_piece=10).create(
        create_df(spark, SCHEMA, [])
    )
    for start in range(0, 40, 8):
        table.upsert(
            create_df(spark, SCHEMA, EXISTING_ROWS[start : start + 8]),
            UpsertRule(overwrite=Overwrite.NEVER),
        )
    assert max(count_rows_per_key_bucket(spark, folder)) <= 20 and to_multiset(
        table.read()
    ) == to_multiset(EXISTING_ROWS)


@pytest.mark.parametrize(
    "owner, step", [(BucketStore, "save_layout"), (Location, "set_aside")]
)
def test_interrupted_split_does_not_lose_or_duplicate_rows(
    spark, table, folder, monkeypatch, owner, step
):
    def interrupt(*_):
        raise KeyboardInterrupt

    small_bucket_table = ParquetTable(spark, str(folder), rows_per_piece=3)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(owner, step, interrupt)
        small_bucket_table.upsert(create_df(spark, SCHEMA, EXISTING_ROWS[:1]))
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)
    small_bucket_table.upsert(create_df(spark, SCHEMA, EXISTING_ROWS[:1]))
    assert to_multiset(
        spark.read.parquet(str(folder)).drop("key_piece")
    ) == to_multiset(EXISTING_ROWS)


def test_import_with_undo_blocks_concurrent_writers(
    spark, table, folder, tmp_path, monkeypatch
):
    def import_with_concurrent_writer(*args):
        concurrent_writer.start()
        concurrent_writer.join(timeout=3)
        assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)
        return import_rows(*args)

    concurrent_writer = threading.Thread(
        target=ParquetTable(spark, str(folder)).upsert,
        args=[create_df(spark, SCHEMA, [(0, "other")])],
    )
    monkeypatch.setattr(
        "tableferry.jobs.imports.import_rows", import_with_concurrent_writer
    )
    import_with_undo(
        create_df(spark, SCHEMA, [(0, "new")]), table, str(tmp_path / "undo")
    )
    concurrent_writer.join()
    assert (0, "other") in to_multiset(table.read())


def test_string_keys_are_hash_bucketed(spark, folder):
    rows = [(f"key {n}", n) for n in range(40)]
    table = ParquetTable(spark, str(folder), ["name"]).create(
        create_df(spark, "name STRING, n INT", rows), pieces=4
    )
    table.upsert(create_df(spark, "name STRING, n INT", [("key 7", -1)]))
    assert len(pieces_of(list_data_files(folder))) == 4
    assert to_multiset(table.read()) == to_multiset(
        [*rows[:7], ("key 7", -1), *rows[8:]]
    )
    assert values(table.read_ranges(4).groupBy("range_no").count(), "count") == [
        10,
        10,
        10,
        10,
    ]


@pytest.mark.parametrize("second_type", ["BIGINT", "STRING"])
def test_skewed_leading_key_column_is_split_on_second_column(
    spark, folder, second_type
):
    df = spark.range(4000).selectExpr(
        "if(id < 3500, 101, id) AS id", f"CAST(id AS {second_type}) AS line"
    )
    table = ParquetTable(spark, str(folder), ["id", "line"], rows_per_piece=500)
    table.upsert(df)
    assert count_rows_per_key_bucket(spark, folder) == pytest.approx([500] * 8, rel=0.3)
    for num_ranges in (5, 8):
        ranges_df = table.read_ranges(num_ranges)
        assert values(ranges_df.groupBy("range_no").count(), "count") == pytest.approx(
            [4000 / num_ranges] * num_ranges, rel=0.3
        )
    assert to_multiset(ranges_df.drop("range_no")) == to_multiset(df)
    assert to_multiset(df.where("id = 101")) <= to_multiset(
        table.read_near(create_df(spark, "id INT", [(101,)]))
    )
    assert 0 < table.read_near(df.where("line = 7")).count() < 700


@pytest.mark.parametrize(
    "value",
    [
        "concat('it\\'s \\\\ ', id)",
        "CAST(concat(X'FF', CAST(id AS STRING)) AS BINARY)",
        "timestamp_micros(1775311200000000 + id * 60000001)",
        "date_from_unix_date(CAST(id AS INT))",
        "CAST(id / 1e9 AS DECIMAL(22, 9))",
    ],
)
def test_plain_parquet_is_read_in_balanced_ranges_for_any_composite_key_type(
    spark, folder, far_time_zone, value
):
    spark.range(120).selectExpr(
        "if(id < 70, NULL, 'hot') AS `a.b`", f"{value} AS c"
    ).write.parquet(str(folder))
    table = ParquetTable(spark, str(folder), ["a.b", "c"])
    scans = [
        to_multiset(scan)
        for scan in table.range_scans(json.loads(json.dumps(table.key_cuts(3))))
    ]
    assert list(map(len, scans)) == [40] * 3 and sum(
        scans, to_multiset([])
    ) == to_multiset(table.read())


def test_concurrent_writers_do_not_lose_updates(spark, folder):
    def write(writer_id):
        ParquetTable(spark, str(folder), ["id"]).upsert(
            create_df(spark, SCHEMA, [(writer_id, "own"), (-1, "shared")])
        )

    with ThreadPoolExecutor(4) as executor:
        list(executor.map(write, range(4)))
    assert to_multiset(ParquetTable(spark, str(folder)).read()) == to_multiset(
        [(-1, "shared"), *((n, "own") for n in range(4))]
    )


def test_snapshot_is_isolated_from_concurrent_write(spark, table):
    writer = threading.Thread(
        target=table.upsert, args=[create_df(spark, SCHEMA, [(0, "new")])]
    )
    with table.snapshot() as snapshot_df:
        writer.start()
        writer.join(timeout=4)
        assert to_multiset(snapshot_df) == to_multiset(EXISTING_ROWS)
    writer.join()
    assert (0, "new") in to_multiset(table.read())


def test_each_range_uses_separate_scan(table):
    ranges_df = table.read_ranges(4)
    assert plan(ranges_df).count("FileScan") == 4 and "Exchange" not in plan(ranges_df)
    assert to_multiset(ranges_df.drop("range_no")) == to_multiset(EXISTING_ROWS)


def test_balanced_bucket_boundaries_are_reused_without_scanning_keys(
    spark, table, folder, monkeypatch
):
    boundaries = BucketStore.open(Location(spark, str(folder))).layout.cuts
    monkeypatch.setattr(
        KeyDistribution, "of", lambda *_: pytest.fail("The keys were read")
    )
    assert table.key_cuts(4) == boundaries and table.key_cuts(2) == boundaries[1:2]


def test_ranges_stay_balanced_when_buckets_are_skewed(spark, table):
    table.upsert(create_df(spark, SCHEMA, [(key, "new") for key in range(1000, 1120)]))
    range_sizes = values(table.read_ranges(4).groupBy("range_no").count(), "count")
    assert len(range_sizes) == 4 and sum(range_sizes) == 160 and max(range_sizes) <= 42


@pytest.mark.parametrize(
    "row_counts, ranges, chosen",
    [
        ([5, 5, 5, 5], 4, [10, 20, 30]),
        ([9, 0, 1, 10], 2, [30]),
        ([1, 1, 1, 17], 2, None),
        ([5, 5, 5, 5], 5, None),
        ([0, 0, 0, 0], 2, None),
        ([5, 5, 5, 5], 1, []),
    ],
)
def test_existing_boundaries_are_reused_only_if_balanced(row_counts, ranges, chosen):
    assert select_balanced_cuts([10, 20, 30], row_counts, ranges) == chosen


def test_rejects_mismatched_or_missing_key_and_non_table_folder(
    spark, table, folder, tmp_path
):
    df = create_df(spark, SCHEMA, [(1, "x")])
    with pytest.raises(Refused, match=r"key of .* is \(id\)"):
        ParquetTable(spark, str(folder), ["note"]).upsert(df)
    with pytest.raises(Refused, match="not known"):
        ParquetTable(spark, str(tmp_path / "new")).upsert(df)
    df.write.parquet(str(tmp_path / "plain"))
    with pytest.raises(Refused, match="not empty"):
        ParquetTable(spark, str(tmp_path / "plain"), ["id"]).upsert(df)
