"""Tests for catalog- and connector-backed tables and the options passed to them."""

import json
import math
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tableferry import (
    ConnectorTable,
    Refused,
    Settings,
    Transfer,
    read_folder,
    run_transfer,
)
from tableferry.jobs.transfer import import_rows
from tableferry.queries import connectors
from tableferry.queries.common import load
from tableferry.queries.stand_in import StandInConnector, StandInTable
from tableferry.sources.table import split_table_path
from tests.support import to_multiset, create_df, values

SCHEMA = "id BIGINT, ver BIGINT"


@pytest.mark.parametrize(
    "path, levels",
    [
        ("table_in_root", ["table_in_root"]),
        ("myschema/mytable", ["myschema", "mytable"]),
        ("shop.sales.orders", ["shop", "sales", "orders"]),
        ("/my-schema/v1.2", ["my-schema", "v1.2"]),
    ],
)
def test_splits_table_path_on_slashes_falling_back_to_dots(path, levels):
    assert split_table_path(path) == levels


@pytest.mark.parametrize("path", ["", "a..b", "a//b", "a/../b"])
def test_rejects_empty_path_segments_and_path_traversal(path):
    with pytest.raises(Refused):
        split_table_path(path)


def make_recording_connector():
    """Return a data source class that records the options and rows it receives in its ``url`` directory."""

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            (Path(self.options["url"]) / "read.json").write_text(
                json.dumps(self.options)
            )
            yield from [(1, 5), (2, 5)]

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            with open(Path(self.options["url"]) / "rows.jsonl", "a") as rows_file:
                rows_file.writelines(json.dumps(list(row)) + "\n" for row in rows)
            (Path(self.options["url"]) / "write.json").write_text(
                json.dumps(self.options)
            )
            return WriterCommitMessage()

    class Recording(DataSource):
        @classmethod
        def name(cls):
            return "recording"

        def schema(self):
            return "id BIGINT, ver BIGINT"

        def reader(self, schema):
            return Reader(dict(self.options))

        def writer(self, schema, overwrite):
            return Writer(dict(self.options))

    return Recording


def test_settings_are_passed_to_connector_and_override_defaults(spark, tmp_path):
    spark.dataSource.register(make_recording_connector())
    # The login is a dummy test value.
    catalog_options = {
        "url": str(tmp_path),
        "auth.login": "tester",
        "useReadTable": "true",
    }
    catalog_options |= {"batch.rows": "7", "method": "REPLACE"}
    conf = {
        f"spark.sql.catalog.src.{name}": value
        for name, value in {**catalog_options, "dbtable": "not/this"}.items()
    }
    conf["spark.tableferry.format"] = "recording"
    export_dir = str(tmp_path / "folder")

    assert (
        run_transfer(
            spark, Transfer("export", "a/b", export_dir), Settings(conf)
        ).rows_written
        == 2
    )
    expected_options = {
        name.lower(): value for name, value in catalog_options.items()
    } | {"dbtable": "a/b"}
    assert json.loads((tmp_path / "read.json").read_text()) == expected_options

    read_folder(spark, export_dir).union(
        create_df(spark, SCHEMA, [(2, 6), (3, 1)])
    ).write.parquet(f"{export_dir}-more")
    conf |= {"spark.tableferry.keys": "id", "spark.tableferry.order.by": "ver"}
    report = run_transfer(
        spark, Transfer("import", "a/b", f"{export_dir}-more", "id > 1"), Settings(conf)
    )
    assert report.rows_written == 3
    defaults = {"batch.sizelimit": "20971520", "write.retry.count": "100"}
    assert (
        json.loads((tmp_path / "write.json").read_text()) == expected_options | defaults
    )
    assert to_multiset(
        map(json.loads, (tmp_path / "rows.jsonl").read_text().splitlines())
    ) == to_multiset([(2, 6), (3, 1)])


def test_copy_via_connector_upserts_and_honors_all_settings(spark):
    store_options = connectors.create_store(spark)
    schema = "id BIGINT, note STRING"
    rows = [(key, "x" * (600_000 if key in (2500, 2501) else 1)) for key in range(2600)]
    copied_df = connectors.copy_via_connector(
        store_options,
        create_df(spark, schema, rows).coalesce(1),
        create_df(spark, schema, [(1, "old"), (-1, "own")]),
    )
    assert to_multiset(copied_df) == to_multiset([*rows, (-1, "own")])

    source, target = (
        StandInTable({**store_options, "dbtable": f"{name}/rows"})
        for name in ("live", "copy")
    )
    assert [call["readers"] for call in source.calls() if call["action"] == "read"] == [
        16
    ]
    import_calls = [call for call in target.calls() if call["action"] == "write"][1:]
    assert [(call["method"], call["write.retry.count"]) for call in import_calls] == [
        ("BULK_UPSERT", "3")
    ] * 2
    batches = [pq.read_table(file) for file in target.batch_files()]
    assert (
        max(map(len, batches)) <= 1000
        and max(batch["note"].nbytes for batch in batches) <= 2**20
    )
    with pytest.raises(Refused) as exc_info:
        Settings.of(
            {**store_options, "auth.password": "another"}, {"format": "stand_in"}
        ).table(spark, "copy/rows").read()
    assert "login is wrong" in str(exc_info.value.__cause__)


def create_fake_table(options, batches):
    """Write the id batches to a fake table and return its reader. Rows get their batch index as ver and a 16 KiB note."""
    schema = StructType().add("id", "long").add("ver", "long").add("note", "string")
    table = StandInTable(options).create(schema)
    for ver, ids in enumerate(batches):
        batch = pa.table(
            {"id": ids, "ver": [ver] * len(ids), "note": ["x" * 2**14] * len(ids)}
        )
        table.store(f"{ver:06d}.parquet", batch)
    return StandInConnector(options).reader(schema)


def read_versions_and_peak_memory(reader):
    """Return the reader's (id, ver) pairs and the peak bytes allocated by Arrow while reading."""
    versions = []
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    for partition in reader.partitions():
        for batch in reader.read(partition):
            peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
            versions += zip(batch["id"].to_pylist(), batch["ver"].to_pylist())
    return versions, peak_bytes


def test_shard_is_read_with_bounded_memory(tmp_path):
    # Multiples of 2**36 all map to one shard, which receives 96 MiB. Later batches overwrite some earlier keys.
    batches = [
        [(key % 4000 - 2000) << 36 for key in range(start, start + 64)]
        for start in range(0, 6144, 64)
    ]
    reader = create_fake_table(
        {"url": str(tmp_path), "dbtable": "rows", "useReadTable": "true"}, batches
    )
    versions, peak_bytes = read_versions_and_peak_memory(reader)
    assert to_multiset(versions) == to_multiset(
        {key: ver for ver, ids in enumerate(batches) for key in ids}.items()
    )
    assert peak_bytes < 24 << 20


def test_read_merges_batches_with_mixed_nullability_and_duplicate_ids(spark):
    store_options = connectors.create_store(spark)
    connectors.create_populated_table(
        store_options,
        "rows",
        create_df(spark, SCHEMA, [(key, None) for key in range(100)]),
    )
    table = ConnectorTable(spark, "stand_in", "rows", settings=store_options)
    import_rows(
        spark.range(0, 200, numPartitions=1).selectExpr(
            "50 + id % 100 AS id", "id AS ver"
        ),
        table,
    )
    assert to_multiset(table.read()) == to_multiset(
        (key, key - 50 if key >= 50 else None) for key in range(150)
    )


def test_connector_import_outcomes_reflect_settings(spark, data_dir):
    runs = {
        row[0]: tuple(row[1:])
        for row in connectors.import_through_connector(spark, data_dir).collect()
    }
    source_df, target_df = (
        load(spark, data_dir, name) for name in ("source_rows", "target_rows")
    )
    source_count = source_df.count()
    merged_count = (
        source_df.select("id").union(target_df.select("id")).distinct().count()
    )
    assert runs == {
        "no_retry": (
            "UPSERT",
            50_000,
            20_971_520,
            0,
            False,
            0,
            target_df.count(),
            target_df.intersect(source_df).count(),
            0,
        ),
        "defaults": (
            "UPSERT",
            50_000,
            20_971_520,
            100,
            True,
            source_count,
            merged_count,
            source_count,
            source_count,
        ),
        "tuned": (
            "BULK_UPSERT",
            1000,
            2**20,
            100,
            True,
            source_count,
            merged_count,
            source_count,
            1000,
        ),
    }


def make_flaky_connector():
    """Return a data source class whose write tasks fail.

    Task 1 fails once after writing its rows. Task 3 waits for the `go` marker file, then fails on every attempt.
    """

    class Writer(DataSourceWriter):
        def __init__(self, directory):
            self.folder = Path(directory)

        def write(self, rows):
            task = TaskContext.get()
            ids = [row.id for row in rows]
            deadline = time.monotonic() + 90
            while (
                task.partitionId() == 3
                and not (self.folder / "go").exists()
                and time.monotonic() < deadline
            ):
                time.sleep(0.05)
            if task.partitionId() != 3:
                (self.folder / f"{task.partitionId()}.json").write_text(json.dumps(ids))
            if task.partitionId() == 3 or (
                task.partitionId(),
                task.attemptNumber(),
            ) == (1, 0):
                raise OSError("The node is down")
            return WriterCommitMessage()

    class Shaky(DataSource):
        def writer(self, schema, overwrite):
            return Writer(self.options["url"])

    return Shaky


def test_progress_and_total_count_only_completed_connector_tasks(spark, tmp_path):
    def on_progress(rows_written):
        progress_updates.append(rows_written)
        if rows_written == 3000:
            (tmp_path / "go").touch()

    spark.dataSource.register(make_flaky_connector())
    table = ConnectorTable(spark, "Shaky", "rows", settings={"url": str(tmp_path)})
    progress_updates = []
    with pytest.raises(Exception, match="node is down") as exc_info:
        import_rows(spark.range(0, 4000, numPartitions=4), table, watch=on_progress)
    stored_count = sum(
        len(json.loads(file.read_text())) for file in tmp_path.glob("*.json")
    )
    assert (
        progress_updates == [0, 1000, 2000, 3000]
        and exc_info.value.rows_written == stored_count == 3000
    )


def test_live_count_matches_stored_rows_after_failure_and_rerun(spark, data_dir):
    runs = connectors.import_live_count(spark, data_dir).collect()
    source_count = load(spark, data_dir, "source_rows").count()
    chunk_size = math.ceil(source_count / 4)
    assert [run[:4] for run in runs] == [
        (kind, name, source_count, name == "rerun")
        for kind in ("files", "connector")
        for name in ("broken", "rerun")
    ]
    for run in runs:
        assert (
            run.rows_written == run.table_rows == run.progress[-1]
            and run.progress[0] == 0
        )
        assert (
            run.table_rows == source_count
            if run.succeeded
            else source_count - chunk_size <= run.table_rows < source_count
        )
        assert all(
            0 < current - previous <= chunk_size
            for previous, current in zip(run.progress, run.progress[1:])
        )


def test_table_is_read_with_bounded_memory_after_interrupted_import_and_rerun(tmp_path):
    # Write three quarters of the batches, then all of them, so each reader shard holds about 14 MiB.
    batches = [list(range(start, start + 256)) for start in range(0, 8192, 256)]
    versions, peak_bytes = read_versions_and_peak_memory(
        create_fake_table(
            {"url": str(tmp_path), "dbtable": "rows"}, batches[:24] + batches
        )
    )
    assert sorted(versions) == [(key, 24 + key // 256) for key in range(8192)]
    assert peak_bytes < 7 << 20
