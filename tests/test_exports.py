import logging
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tableferry import (
    ParquetTable,
    Refused,
    Route,
    UpsertRule,
    WriteOptions,
    copy_table,
    export_table,
    read_folder,
)
from tableferry.jobs import layouts
from tableferry.jobs.layouts import DayPartitionChange
from tableferry.jobs.transfer import export_rows, import_rows
from tableferry.queries import exports
from tableferry.sources.folders import read_partition_folder
from tests.support import (
    to_multiset,
    list_data_files,
    create_df,
    utc,
    values,
    write_tables,
)

SCHEMA = "id BIGINT, note STRING"


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("in_place", [False, True])
def test_export_overwrites_existing_folder_contents(spark, tmp_path, out, in_place):
    export_rows(create_df(spark, "other INT, part INT", [(1, 1)]), out, ["part"])
    (tmp_path / "out" / "stray.txt").write_text("not Parquet")
    assert (
        export_rows(
            create_df(spark, SCHEMA, [(1, "a")]), out, in_place=in_place
        ).rows_written
        == 1
    )
    assert to_multiset(read_folder(spark, out)) == to_multiset([(1, "a")])
    assert len(list(tmp_path.glob(".replaced/*/stray.txt"))) == (0 if in_place else 1)


@pytest.mark.parametrize("partition_by", [[], ["note"]])
def test_empty_export_is_readable_and_preserves_schema(spark, out, partition_by):
    df = create_df(spark, SCHEMA, [(1, "a")])
    assert export_rows(df.where("id < 0"), out, partition_by).rows_written == 0
    assert (
        read_folder(spark, out).dtypes == df.dtypes
        and read_folder(spark, out).count() == 0
    )


def test_failed_export_preserves_previous_output_and_logs_progress(
    spark, tmp_path, out, caplog
):
    export_rows(create_df(spark, SCHEMA, [(1, "earlier")]), out)
    # Four tasks occupy the session's four cores, so the failing fifth task starts only after one has finished.
    failing_df = spark.range(0, 500, numPartitions=5).where(
        "assert_true(id < 499, 'broken source') IS NULL"
    )
    with pytest.raises(Exception, match="broken source"):
        export_rows(failing_df, out)
    assert to_multiset(read_folder(spark, out)) == to_multiset([(1, "earlier")])
    (rows_written,) = [
        record.args[1] for record in caplog.records if "before failing" in record.msg
    ]
    assert 100 <= rows_written < 500


def test_invalid_filter_or_missing_table_is_rejected_before_writing(
    spark, tmp_path, out
):
    source = ParquetTable(
        spark,
        write_tables(tmp_path, rows=create_df(spark, SCHEMA, [(1, "a")]))
        + "/rows.parquet",
    )
    for table, where in (
        (source, "nope = 1"),
        (ParquetTable(spark, str(tmp_path / "none")), None),
    ):
        with pytest.raises(Refused):
            export_table(table, out, where)
    assert [path.name for path in tmp_path.iterdir()] == ["rows.parquet"]


def test_progress_is_logged_during_export(spark, out, caplog):
    # Stagger the tasks by one second, because Spark delays publishing metrics for tasks that finish together.
    sleep_expr = "reflect('java.lang.Thread', 'sleep', if(id % 100 = 0, 10 * id, 0L)) IS NOT NULL"
    with caplog.at_level(logging.INFO, "tableferry"):
        export_rows(
            spark.range(0, 400, numPartitions=4).where(sleep_expr),
            out,
            options=WriteOptions(report_seconds=0.1),
        )
    progress_counts = [
        record.args[1] for record in caplog.records if "so far" in record.msg
    ]
    assert progress_counts == sorted(progress_counts) and 300 in progress_counts
    assert caplog.messages[-1] == f"Total rows written to {out}: 400"


def test_retried_task_output_is_written_and_counted_once(spark, tmp_path, out):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor was lost")

    df = spark.range(0, 90, numPartitions=3).selectExpr("id % 30 AS id", "id AS ver")
    flaky_df = df.mapInArrow(fail_at_end_of_first_attempt, df.schema)
    assert export_rows(flaky_df, out).rows_written == 90
    assert to_multiset(read_folder(spark, out)) == to_multiset(df)
    table = ParquetTable(spark, str(tmp_path / "table"), ["id"]).create_if_absent(
        df.schema
    )
    assert import_rows(flaky_df, table, UpsertRule(["ver"])).rows_written == 90
    assert to_multiset(table.read()) == to_multiset(
        (key, 60 + key) for key in range(30)
    )


def test_copy_round_trips_all_data_types(spark, tmp_path, far_time_zone):
    schema = """id BIGINT, i8 TINYINT, flag BOOLEAN, f32 FLOAT, f64 DOUBLE, u64 DECIMAL(20, 0), text STRING, raw BINARY,
        day DATE, ts TIMESTAMP, ts_ntz TIMESTAMP_NTZ, span INTERVAL DAY TO SECOND, xs ARRAY<FLOAT>,
        kv MAP<STRING, INT>, rec STRUCT<x: INT, y: STRING>"""
    rows = [
        (
            -(2**63),
            -128,
            False,
            math.nan,
            -0.0,
            Decimal(2**64 - 1),
            "é\n'\"",
            b"\x00\xff",
            date(2024, 2, 29),
            utc("1969-12-31 23:59:59.999999"),
            datetime(2025, 9, 28, 2, 30),
            timedelta(microseconds=-1),
            [None, -0.0, math.inf],
            [("b", None), ("a", 1)],
            {"x": None, "y": None},
        ),
        (
            0,
            127,
            True,
            -math.inf,
            5e-324,
            Decimal(0),
            "",
            b"",
            date(1970, 1, 1),
            utc("2105-01-01 00:00:00"),
            datetime(1970, 1, 1),
            timedelta(0),
            [],
            [],
            {"x": 0, "y": ""},
        ),
        (2**63 - 1, *[None] * 14),
    ]
    source_df = create_df(spark, schema, rows)
    source = ParquetTable(
        spark, write_tables(tmp_path, rows=source_df) + "/rows.parquet"
    )
    route = Route(
        source,
        str(tmp_path / "folder"),
        ParquetTable(spark, str(tmp_path / "copy"), ["id"]),
    )
    for _ in ("into a new table", "over the stored rows"):
        report = copy_table(route)
        assert (report.rows_exported, report.rows_imported) == (3, 3)
        assert route.target.read().dtypes == source_df.dtypes
        assert to_multiset(route.target.read()) == to_multiset(rows)


@pytest.mark.parametrize("count", [0, 5, 70])
def test_balanced_files_contain_contiguous_key_ranges(spark, tmp_path, count):
    keys = sorted([-(2**63), 2**63 - 1, *(n**7 * (-1) ** n for n in range(68))][:count])
    input_dir = write_tables(
        tmp_path,
        source_rows=create_df(spark, "id BIGINT", [(key,) for key in reversed(keys)]),
    )
    expected, start = [], 0
    for file_index in range(min(32, count)):
        row_count = count // min(32, count) + (file_index < count % min(32, count))
        expected.append(
            (
                file_index + 1,
                keys[start],
                keys[start + row_count - 1],
                row_count,
                start + row_count,
            )
        )
        start += row_count
    manifest_df = exports.export_even_files(spark, input_dir)
    assert to_multiset(manifest_df.drop("file_name")) == to_multiset(expected)
    assert len(set(values(manifest_df, "file_name"))) == len(expected)


def test_balanced_files_are_sorted_by_key(spark, tmp_path, out):
    layouts.export_balanced_files(
        create_df(spark, "id BIGINT", [(key * 7 % 10,) for key in range(10)]),
        "id",
        out,
        files=3,
    )
    ids_per_file = [
        pq.read_table(tmp_path / "out" / file)["id"].to_pylist()
        for file in sorted(list_data_files(tmp_path / "out"))
    ]
    assert ids_per_file == [[0, 1, 2, 3], [4, 5, 6], [7, 8, 9]]


def test_key_ranges_are_ordered_and_balanced_for_skewed_keys(spark, tmp_path):
    keys = [-(2**63), *range(-5, 20), *range(2**63 - 70, 2**63)]
    input_dir = write_tables(
        tmp_path, source_rows=create_df(spark, SCHEMA, [(key, "x") for key in keys])
    )
    exported_rows = sorted(
        to_multiset(exports.export_key_ranges(spark, input_dir)).elements()
    )
    range_numbers = [range_no for _, _, range_no in exported_rows]
    assert [key for key, _, _ in exported_rows] == keys
    assert (
        range_numbers == sorted(range_numbers)
        and 0 <= range_numbers[0]
        and range_numbers[-1] <= 63
    )
    assert max(map(range_numbers.count, range_numbers)) <= math.ceil(len(keys) / 32)


def test_single_partition_folder_is_readable(spark, tmp_path, out):
    df = create_df(
        spark, "id BIGINT, owner BIGINT", [(1, 7), (2, 7), (3, 8), (4, None)]
    )
    layouts.export_partitioned(df, "owner", out)
    assert len(list_data_files(tmp_path / "out")) == 3
    assert to_multiset(read_folder(spark, out, df.schema)) == to_multiset(df)
    assert to_multiset(read_partition_folder(spark, f"{out}/owner=7")) == to_multiset(
        [(1, 7), (2, 7)]
    )


def test_all_three_verdict_partitions_are_readable(spark, out):
    report = layouts.export_by_predicate(
        create_df(spark, SCHEMA, [(1, "a"), (2, None)]), "note = 'a'", out
    )
    assert report.rows_written == 2
    ids_by_verdict = {
        name: values(read_folder(spark, f"{out}/verdict={name}"), "id")
        for name in layouts.VERDICT_VALUES
    }
    assert ids_by_verdict == {"true": [1], "false": [], "unknown": [2]}


def test_refresh_modifies_only_changed_day_partitions(
    spark, tmp_path, out, far_time_zone
):
    schema = "id BIGINT, dt TIMESTAMP, note STRING"
    unchanged_rows = [
        (1, utc("2026-01-01 23:59:59.999999"), "same"),
        (6, utc("1969-12-31 23:00:00"), "same"),
    ]
    old_rows = [
        *unchanged_rows,
        (2, utc("2026-01-02 00:00:00"), None),
        (3, utc("2026-01-03 12:00:00"), "moves"),
        (4, None, "goes"),
    ]
    new_rows = [
        *unchanged_rows,
        (2, utc("2026-01-02 00:00:00"), ""),
        (3, utc("2026-01-04 12:00:00"), "moves"),
    ]
    layouts.export_by_day(create_df(spark, schema, old_rows), "dt", out)
    files_before = list_data_files(tmp_path / "out")

    assert set(
        layouts.refresh_day_partitions(create_df(spark, schema, new_rows), "dt", out)
    ) == {
        DayPartitionChange(date(1969, 12, 31), "kept", 1, 1),
        DayPartitionChange(date(2026, 1, 1), "kept", 1, 1),
        DayPartitionChange(date(2026, 1, 2), "rewritten", 1, 1),
        DayPartitionChange(date(2026, 1, 3), "removed", 1, 0),
        DayPartitionChange(date(2026, 1, 4), "added", 0, 1),
        DayPartitionChange(None, "removed", 1, 0),
    }
    unchanged_partitions = {
        file.parts[0] for file in files_before & list_data_files(tmp_path / "out")
    }
    assert unchanged_partitions == {"dt_day=1969-12-31", "dt_day=2026-01-01"}
    assert to_multiset(read_folder(spark, out).drop("dt_day")) == to_multiset(new_rows)
    assert {
        change.action
        for change in layouts.refresh_day_partitions(
            create_df(spark, schema, new_rows), "dt", out
        )
    } == {"kept"}


def test_refresh_handles_empty_archive_and_empty_source(spark, out):
    df = create_df(spark, "id BIGINT, dt TIMESTAMP", [(1, utc("2026-01-01"))])
    layouts.export_by_day(df.limit(0), "dt", out)
    for source_df, action in ((df, "added"), (df.limit(0), "removed")):
        assert [
            change.action
            for change in layouts.refresh_day_partitions(source_df, "dt", out)
        ] == [action]
        assert to_multiset(read_folder(spark, out).drop("dt_day")) == to_multiset(
            source_df
        )


def test_day_filter_prunes_other_partitions(spark, tmp_path, out):
    df = create_df(
        spark, "id BIGINT, day DATE", [(1, date(2026, 1, 1)), (2, date(2026, 1, 2))]
    )
    layouts.export_partitioned(df, "day", out)
    for file in (tmp_path / "out" / "day=2026-01-02").glob("*.parquet"):
        # Corrupt the file so the test fails if it is read.
        file.write_bytes(b"damaged")
    assert values(
        read_folder(spark, out).where(F.col("day") == date(2026, 1, 1)), "id"
    ) == [1]
