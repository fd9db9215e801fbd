"""Tests for streaming jobs with restarts, out-of-order input and replayed micro-batches."""

from datetime import timedelta

import pytest
from pyspark.sql.types import StructType

from tableferry import ParquetTable, read_folder
from tableferry.operators.run_log import with_running_totals
from tableferry.streaming.base import StreamConfig, read_parquet_stream
from tableferry.streaming.exports import read_zones, stream_history, stream_to_zones
from tableferry.streaming.imports import ChildImport, stream_upserts, upsert_ledger
from tableferry.streaming.monitors import monitor_runs
from tests.support import to_multiset, list_data_files, create_df, utc

SCHEMA = "id BIGINT, ver BIGINT, note STRING"


class Inbox:
    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def receive(self, *rows):
        create_df(self.spark, self.schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(str(self.folder))

    def stream(self):
        return read_parquet_stream(
            self.spark, str(self.folder), StructType.fromDDL(self.schema)
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda schema, name="inbox": Inbox(spark, tmp_path / name, schema)


@pytest.fixture
def run(tmp_path):
    return StreamConfig(str(tmp_path / "checkpoint"))


def delete_checkpoint_commit(tmp_path, batch_id):
    """Simulate a job killed after writing a batch but before committing it to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=True)


def test_upserts_keep_latest_row_and_count_replayed_batch_once(
    spark, inbox, run, tmp_path
):
    table = ParquetTable(spark, str(tmp_path / "table"), ["id"]).create(
        create_df(spark, SCHEMA, [(1, 5, "stored")])
    )
    source = inbox(SCHEMA)
    source.receive((1, 5, "tie"), (2, 9, "newest"))
    stream_upserts(source.stream(), table, "ver", run).awaitTermination()
    delete_checkpoint_commit(tmp_path, 0)
    source.receive((2, 8, "late"), (3, 1, None))
    stream_upserts(source.stream(), table, "ver", run).awaitTermination()
    assert to_multiset(table.read()) == to_multiset(
        [(1, 5, "stored"), (2, 9, "newest"), (3, 1, None)]
    )
    assert upsert_ledger(table, run).last() == {"batch_id": 1, "rows_so_far": 2}


def test_history_deduplicates_writes(spark, inbox, run, tmp_path):
    source = inbox(SCHEMA)
    history_path = str(tmp_path / "history")
    source.receive(*[(1, 2**62, "a")] * 3, (1, 2**62 + 1, "b"), (None, 3, "out"))
    stream_history(
        source.stream(), history_path, "ver", run, "id > 0"
    ).awaitTermination()
    delete_checkpoint_commit(tmp_path, 0)
    source.receive((1, 2**62, "a"), (2, 1, "late"))
    stream_history(
        source.stream(), history_path, "ver", run, "id > 0"
    ).awaitTermination()
    assert to_multiset(read_folder(spark, history_path)) == to_multiset(
        [(1, 2**62, "a"), (1, 2**62 + 1, "b"), (2, 1, "late")]
    )


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, inbox, tmp_path
):
    source = inbox(SCHEMA)
    history_path = str(tmp_path / "history")
    query = stream_history(
        source.stream(),
        history_path,
        "ver",
        StreamConfig(str(tmp_path / "checkpoint"), "100 milliseconds"),
    )
    try:
        for version in (1, 2):
            source.receive((1, version, None))
            query.processAllAvailable()
            assert read_folder(spark, history_path).count() == version
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_zone_values_are_preserved_exactly(spark, inbox, run, tmp_path, either_join):
    zones = [
        "north",
        "north ",
        "North",
        "",
        "007",
        "a/b=%2F+ü",
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    owners_df = create_df(spark, "owner INT, zone STRING", enumerate(zones))
    source = inbox("id INT, owner INT")
    source.receive(
        *[(1, owner) for owner in range(8)], (1, 0), (None, 0), (1, None), (1, 99)
    )
    stream_to_zones(
        source.stream(), "id", owners_df, "owner", "zone", str(tmp_path / "out"), run
    ).awaitTermination()
    delete_checkpoint_commit(tmp_path, 0)
    updated_owners_df = create_df(
        spark, "owner INT, zone STRING", [(0, "elsewhere by now")]
    )
    stream_to_zones(
        source.stream(),
        "id",
        updated_owners_df,
        "owner",
        "zone",
        str(tmp_path / "out"),
        run,
    ).awaitTermination()
    expected = [(1, owner, "routed", zone) for owner, zone in enumerate(zones[:-1])] + [
        (1, 0, "routed", "north")
    ]
    expected += [(1, 7, "no_zone", None), (None, 0, "null_key", None)]
    expected += [(1, None, "no_tenant", None), (1, 99, "no_tenant", None)]
    assert to_multiset(
        read_zones(spark, str(tmp_path / "out"), source.stream().schema, "zone")
    ) == to_multiset(expected)


def test_child_rows_are_buffered_across_restarts_until_parent_arrives(
    spark, inbox, run, tmp_path, no_broadcast
):
    lines = inbox("id BIGINT, line BIGINT, ver BIGINT", "lines")
    parents = inbox("id BIGINT", "parents")
    table = ParquetTable(spark, str(tmp_path / "table"), ["id", "line"])
    job = ChildImport(table, "id", "ver", str(tmp_path / "state"))

    def run_import():
        job.start(
            lines.stream(), parents.stream(), create_df(spark, "id BIGINT", [(1,)]), run
        ).awaitTermination()
        return to_multiset(job.table.read()), to_multiset(job.waiting.read())

    lines.receive(
        (1, 1, 5), (2, 1, 7), (2, 1, 6), (3, 1, 8), (None, 1, 9), (1, None, 9)
    )
    assert run_import() == (
        to_multiset([(1, 1, 5)]),
        to_multiset([(2, 1, 7), (3, 1, 8)]),
    )
    parents.receive((2,), (2,), (None,))
    lines.receive((1, 1, 4), (2, 1, 3), (3, 1, 2))
    expected = to_multiset([(1, 1, 5), (2, 1, 7)]), to_multiset([(3, 1, 8)])
    assert run_import() == expected
    delete_checkpoint_commit(tmp_path, 1)
    assert run_import() == expected

    pending_files_before = list_data_files(tmp_path / "state" / "waiting")
    parents.receive((5,))
    lines.receive((4, 1, 1), (5, 1, 1))
    assert run_import() == (
        to_multiset([(1, 1, 5), (2, 1, 7), (5, 1, 1)]),
        to_multiset([(3, 1, 8), (4, 1, 1)]),
    )
    assert pending_files_before < list_data_files(tmp_path / "state" / "waiting")


def test_late_event_corrects_totals_and_retracts_stall(
    spark, inbox, run, tmp_path, far_time_zone
):
    events = inbox("task_id BIGINT, run_id BIGINT, ended TIMESTAMP, rows_out BIGINT")
    periods_path = str(tmp_path / "periods")
    times = [
        utc("2026-02-01 10:00:00") + timedelta(seconds=seconds)
        for seconds in (0, 60, 120)
    ]
    stalls_table = ParquetTable(spark, str(tmp_path / "stalls"))
    events.receive(
        (1, 7, times[0], 10),
        (3, 7, times[2], None),
        (8, 8, times[0], 1),
        (9, 8, times[2], 1),
    )
    monitor_runs(
        events.stream(), periods_path, run, stalls_table.name
    ).awaitTermination()
    assert to_multiset(stalls_table.read()) == to_multiset(
        [(7, times[0], times[2], 10), (8, times[0], times[2], 1)]
    )

    delete_checkpoint_commit(tmp_path, 0)
    events.receive((1, 7, times[0], 10), (2, 7, times[1], 5))
    monitor_runs(
        events.stream(), periods_path, run, stalls_table.name
    ).awaitTermination()
    assert to_multiset(stalls_table.read()) == to_multiset([(8, times[0], times[2], 1)])
    periods_df = ParquetTable(spark, periods_path).read().where("run_id = 7")
    assert to_multiset(with_running_totals(periods_df)) == to_multiset(
        [(7, times[0], 1, 10, 10), (7, times[1], 1, 5, 15), (7, times[2], 1, 0, 15)]
    )
