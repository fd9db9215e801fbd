import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableferry import Refused, TransientError, WriteOptions, read_folder, write_batches
from tableferry.operators.batches import Batch, prepare_lanes
from tableferry.operators.packing import find_batch_ends, batch_number
from tableferry.options import UNLIMITED_BYTES
from tableferry.retry import retrying
from tableferry.sources.sinks import FolderSink
from tableferry.storage.scratch import scratch_space
from tests.support import to_multiset, configured, create_df, metered, values

SCHEMA = "owner BIGINT, ver BIGINT, size BIGINT"


def expected_batch_lengths(sizes, max_rows, max_bytes):
    """Compute batch lengths row by row, as a reference implementation."""
    lengths, batch_bytes = [], 0
    for size in sizes:
        if not lengths or lengths[-1] == max_rows or batch_bytes + size > max_bytes:
            lengths.append(0)
            batch_bytes = 0
        lengths[-1] += 1
        batch_bytes += size
    return lengths


def expected_ledger(rows, options):
    ledger = []
    for owner, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), lambda row: row[0]
    ):
        group, start = list(group), 0
        for batch_no, length in enumerate(
            expected_batch_lengths(
                [row[2] for row in group], options.max_rows, options.max_bytes
            ),
            1,
        ):
            batch, start = group[start : start + length], start + length
            ledger.append(
                (
                    owner,
                    batch_no,
                    length,
                    sum(row[2] for row in batch),
                    start,
                    1,
                    batch[0][1],
                    batch[-1][1],
                )
            )
    return ledger


@pytest.mark.parametrize(
    "sizes, max_rows, lengths",
    [
        ([10] * 7, 3, [3, 3, 1]),
        ([40] * 5, 10, [2, 2, 1]),
        ([50, 50, 1], 10, [2, 1]),
        ([10, 250, 0, 10], 10, [1, 1, 2]),
    ],
)
def test_batch_closes_before_exceeding_row_or_byte_limit(sizes, max_rows, lengths):
    assert expected_batch_lengths(sizes, max_rows, 100) == lengths


@given(st.lists(st.integers(0, 130), min_size=1), st.integers(1, 6))
def test_batch_ends_match_reference_implementation(sizes, max_rows):
    ends = find_batch_ends(np.array(sizes), max_rows, 100)
    assert list(ends) == [
        start + expected_batch_lengths(sizes[start:], max_rows, 100)[0]
        for start in range(len(sizes))
    ]


@pytest.mark.parametrize(
    "max_bytes, segment_rows",
    [(100, 100_000), (UNLIMITED_BYTES, 20), (700, 20), (100, 200), (100, 5)],
    ids=[
        "short groups",
        "long by rows",
        "long with room for any five",
        "long by bytes",
        "chained over three levels",
    ],
)
def test_ledger_and_sink_match_reference_implementation(
    spark, tmp_path, max_bytes, segment_rows
):
    rng = random.Random(segment_rows)
    rows = [(7, ver, rng.choice([0, 1, 20, 33, 50, 100, 140])) for ver in range(900)]
    rows += [(7, 450, rows[450][2])] * 500
    rows += (
        [(None, ver, 34) for ver in range(1000, 1101)]
        + [(8, 2000, 5)]
        + [(9, ver, 1) for ver in range(3000, 3020)]
    )
    rng.shuffle(rows)
    options = WriteOptions(max_rows=5, max_bytes=max_bytes)
    sink_path = str(tmp_path / "sink")
    ledger_path = str(tmp_path / "ledger")
    small_chunks_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, small_chunks_conf):
        write_kwargs = {
            "group_by": ["owner"],
            "order_by": ["ver"],
            "segment_rows": segment_rows,
        }
        source_df = create_df(spark, SCHEMA, rows)
        report = write_batches(
            source_df,
            FolderSink(sink_path),
            ledger_path,
            options=options,
            size=F.col("size"),
            **write_kwargs,
        )
    assert report.rows_written == len(rows)
    assert to_multiset(read_folder(spark, ledger_path).drop("lane")) == to_multiset(
        expected_ledger(rows, options)
    )
    assert to_multiset(pq.read_table(sink_path)) == to_multiset(rows)


@pytest.mark.parametrize("segment_rows", [20, 1000], ids=["long group", "short group"])
def test_batches_are_applied_in_order_regardless_of_group_size(
    spark, tmp_path, segment_rows
):
    def append_to_log(batch):
        with open(tmp_path / f"{batch.rows['owner'][0]}.log", "a") as log:
            log.write(f"{batch.number}\n")

    df = (
        spark.range(100)
        .selectExpr("if(id < 90, 7, 8) AS owner", "id AS ver", "id % 3 AS slot")
        .repartition(3)
    )
    write_kwargs = {
        "group_by": ["owner"],
        "order_by": ["ver"],
        "options": WriteOptions(max_rows=5),
        "segment_rows": segment_rows,
    }
    write_batches(df, append_to_log, str(tmp_path / "ledger"), **write_kwargs)
    assert (tmp_path / "7.log").read_text().split() == [
        str(batch_no) for batch_no in range(1, 19)
    ]

    sink = FolderSink(str(tmp_path / "sink"))
    write_batches(df, sink, str(tmp_path / "ledger"), **write_kwargs)
    assert values(sink.read(spark, df.schema, ["owner", "slot"]), "ver") == [
        87,
        88,
        89,
        97,
        98,
        99,
    ]


@pytest.mark.parametrize("long_rows, most_trips", [(0, 2.3), (200, 2.5), (1000, 3.3)])
def test_shuffles_once_per_write_plus_once_for_large_groups(
    spark, tmp_path, long_rows, most_trips
):
    rng, payload_bytes = random.Random(1), 2000
    rows = [
        (None if ver < long_rows else ver % 20, ver, rng.randbytes(payload_bytes))
        for ver in range(1000)
    ]
    source_df = create_df(spark, "owner BIGINT, ver BIGINT, body BINARY", rows)
    with scratch_space(spark) as scratch, metered(spark) as metrics:
        prepared = prepare_lanes(
            source_df, ["owner"], ["ver"], scratch, segment_rows=100
        )
        for max_bytes in (15_000, 30_000):
            sink, options = FolderSink(str(tmp_path / str(max_bytes))), WriteOptions(
                max_rows=20, max_bytes=max_bytes
            )
            report = write_batches(
                prepared,
                sink,
                str(tmp_path / "ledger"),
                ["owner"],
                ["ver"],
                options,
                segment_rows=100,
            )
            assert report.rows_written == len(rows)
    assert 0 < metrics["shuffled_bytes"] < most_trips * len(rows) * payload_bytes
    assert to_multiset(sink.read(spark, source_df.schema)) == to_multiset(rows)


def test_handles_nulls_and_duplicates_at_segment_size_boundary(
    spark, tmp_path, either_join
):
    group_sizes = {None: 21, 1: 20, 2: 45, 3: 1}
    options = WriteOptions(max_rows=5, max_bytes=100)
    records = (
        [(None, 40)] * 3
        + [(1, None)] * 6
        + [(2, 140)]
        + [(ver // 2, 30) for ver in range(6, 41)]
    )
    rows = [
        (owner, *record)
        for owner, group_size in group_sizes.items()
        for record in records[:group_size]
    ]
    source_df = create_df(spark, SCHEMA, rows[::-1])
    sink_path = str(tmp_path / "sink")
    ledger_path = str(tmp_path / "ledger")
    write_batches(
        source_df,
        FolderSink(sink_path),
        ledger_path,
        ["owner"],
        ["ver"],
        options,
        F.col("size"),
        segment_rows=20,
    )
    expected = expected_ledger(
        [(owner, ver or 0, size or 0) for owner, ver, size in rows], options
    )
    assert to_multiset(
        read_folder(spark, ledger_path)
        .drop("lane")
        .fillna(0, ["first_ver", "last_ver"])
    ) == to_multiset(expected)
    assert to_multiset(pq.read_table(sink_path)) == to_multiset(rows)


def test_staged_batches_are_invisible_until_lane_is_committed(spark, tmp_path):
    sink = FolderSink(str(tmp_path / "sink"))
    schema = spark.range(0).schema
    sink(Batch(pa.table({"id": [2]}), "lane", 2, 1))
    assert sink.read(spark, schema).count() == 0
    sink(Batch(pa.table({"id": [1]}), "lane", 1, 1))
    for _ in range(2):
        sink.commit("lane", 2)
    assert values(sink.read(spark, schema), "id") == [1, 2]


def test_batch_numbers_continue_across_arrow_chunks(spark):
    sizes = random.Random(1).choices([0, 1, 20, 33, 50, 100, 140], k=200)
    df = create_df(spark, "size BIGINT", zip(sizes)).coalesce(1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        batch_numbers = values(
            df.select(
                batch_number(
                    F.col("size"), WriteOptions(max_rows=5, max_bytes=100)
                ).alias("n")
            ),
            "n",
        )
    assert [
        len(list(batch)) for _, batch in groupby(batch_numbers)
    ] == expected_batch_lengths(sizes, 5, 100)


def test_batches_each_partition_separately_without_order_by(spark, tmp_path):
    df = spark.range(0, 14, numPartitions=2)
    ledger_path = str(tmp_path / "ledger")
    report = write_batches(
        df, lambda batch: None, ledger_path, options=WriteOptions(max_bytes=24)
    )
    assert report.rows_written == 14
    assert values(read_folder(spark, ledger_path), "row_count") == [1, 1, 3, 3, 3, 3]


def test_sink_is_not_called_for_empty_input(spark, tmp_path):
    def fail_if_called(batch):
        raise AssertionError("There is nothing to send")

    report = write_batches(
        create_df(spark, SCHEMA, []),
        fail_if_called,
        str(tmp_path / "ledger"),
        ["owner"],
        ["ver"],
    )
    assert report.rows_written == 0


def test_rejects_group_by_without_order_by(spark, tmp_path):
    with pytest.raises(Refused):
        write_batches(
            create_df(spark, SCHEMA, []), print, str(tmp_path / "ledger"), ["owner"]
        )


def test_retries_only_failed_batch_and_counts_it_once(spark, tmp_path):
    def flaky_sink(batch):
        if batch.number == 2 and batch.attempt <= 2:
            raise (TransientError if batch.attempt == 1 else ConnectionResetError)(
                "Overloaded"
            )

    df = create_df(spark, SCHEMA, [(1, ver, 1) for ver in range(6)])
    ledger_path = str(tmp_path / "ledger")
    options = WriteOptions(max_rows=2, retries=2, first_pause_seconds=0)
    assert (
        write_batches(
            df, flaky_sink, ledger_path, order_by=["ver"], options=options
        ).rows_written
        == 6
    )
    assert to_multiset(
        read_folder(spark, ledger_path).select("batch_no", "attempts")
    ) == to_multiset([(1, 1), (2, 3), (3, 1)])
    with pytest.raises(Exception, match="Overloaded"):
        write_batches(
            df,
            flaky_sink,
            ledger_path,
            order_by=["ver"],
            options=WriteOptions(max_rows=2, retries=1),
        )


class ThrottledError(Exception):
    is_transient = True


@pytest.mark.parametrize(
    "error, attempts",
    [(TransientError, 4), (ThrottledError, 4), (TimeoutError, 4), (ValueError, 1)],
)
def test_transient_errors_exhaust_retries_and_permanent_errors_fail_fast(
    error, attempts
):
    recorded_attempts = []

    def failing_write(attempt):
        recorded_attempts.append(attempt)
        raise error

    with pytest.raises(error):
        retrying(
            failing_write,
            WriteOptions(retries=3, first_pause_seconds=0),
            also_after=(TimeoutError,),
        )
    assert recorded_attempts == list(range(1, attempts + 1))
