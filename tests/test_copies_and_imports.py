"""Tests for multi-step jobs, which can be interrupted at any point and resumed."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tableferry import (
    Ledger,
    Overwrite,
    ParquetTable,
    Refused,
    Route,
    UpsertRule,
    import_table,
    read_folder,
)
from tableferry.jobs import copies, imports
from tableferry.jobs.text_import import TextImportReport, TextRowParser
from tableferry.jobs.transfer import export_resumable
from tableferry.queries import imports as import_queries
from tests.support import to_multiset, list_data_files, create_df, utc, write_tables

SCHEMA = "id BIGINT, ver BIGINT, note STRING"
BY_VERSION = UpsertRule(["ver"])


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def table(spark, tmp_path):
    def create_table(name, rows, num_files=None):
        return ParquetTable(spark, str(tmp_path / name), ["id"]).create(
            create_df(spark, SCHEMA, rows), num_files
        )

    return create_table


@pytest.fixture
def into_new_table(spark, tmp_path):
    def create_route(source, name):
        return Route(
            source,
            f"{tmp_path}/{name}-folder",
            ParquetTable(spark, f"{tmp_path}/{name}-copy", source.keys),
        )

    return create_route


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger"))


def crash_before_ledger_update(monkeypatch, ledger):
    """Simulate a crash after the next step is applied but before it is recorded in the ledger."""

    def crash(**entry):
        monkeypatch.undo()
        raise SimulatedCrash

    monkeypatch.setattr(ledger, "record", crash)


def test_incremental_copy_preserves_watermark_after_partial_import(
    spark, table, ledger, tmp_path, monkeypatch
):
    source_rows = [(1, 1, "below the mark"), (2, 8, "new"), (3, 9, "newest")]
    route = Route(
        table("source", source_rows),
        str(tmp_path / "folder"),
        table("target", [(4, 5, "stored")]),
    )

    def upsert_latest_then_crash(df, rule, options, progress):
        ParquetTable.upsert(route.target, df.where("ver = 9"), rule, options)
        raise SimulatedCrash

    monkeypatch.setattr(route.target, "upsert", upsert_latest_then_crash)
    with pytest.raises(SimulatedCrash):
        copies.copy_incremental(route, "ver", ledger)
    monkeypatch.undo()

    assert copies.copy_incremental(route, "ver", ledger).rows_imported == 2
    assert to_multiset(route.target.read()) == to_multiset(
        [*source_rows[1:], (4, 5, "stored")]
    )
    assert copies.copy_incremental(route, "ver", ledger).rows_exported == 0
    assert ledger.last() == {"mark": 9}


def test_incremental_copy_into_empty_table_copies_all_rows(table, ledger, tmp_path):
    route = Route(
        table("source", [(1, -4, "a")]), str(tmp_path / "folder"), table("target", [])
    )
    assert copies.copy_incremental(route, "ver", ledger).rows_imported == 1


def test_resumed_export_reuses_ranges_and_completed_files(
    spark, table, ledger, tmp_path, monkeypatch
):
    rows = [(key, 1, "a") for key in range(12)]
    export_dir = tmp_path / "out"
    source = table("source", rows, num_files=2)
    assert (
        export_resumable(
            source, str(export_dir), ledger, 3, "id <> 0", at_most=1
        ).rows_written
        == 2
    )
    completed_files = list_data_files(export_dir)
    crash_before_ledger_update(monkeypatch, ledger)
    with pytest.raises(SimulatedCrash):
        export_resumable(source, str(export_dir), ledger, 3, "id <> 0")
    assert not (export_dir / "_SUCCESS").exists()

    new_rows = [(key, 2, "b") for key in range(100, 200)]
    source.upsert(create_df(spark, SCHEMA, new_rows))
    assert (
        export_resumable(source, str(export_dir), ledger, 3, "id <> 0").rows_written
        == 111
    )
    assert to_multiset(
        read_folder(spark, str(export_dir)).drop("range_no")
    ) == to_multiset(rows[1:] + new_rows)
    assert (
        completed_files < list_data_files(export_dir)
        and (export_dir / "_SUCCESS").exists()
    )
    with pytest.raises(Refused, match="empty folder"):
        export_resumable(
            source, str(export_dir), Ledger(spark, str(tmp_path / "other")), 3
        )


def test_copy_differences_is_idempotent_and_never_deletes(table, tmp_path):
    source_rows = [(1, 1, "same"), (2, 1, ""), (3, 1, "missing")]
    target = table("target", [source_rows[0], (2, 1, None), (4, 1, "x")])
    route = Route(table("source", source_rows), str(tmp_path / "folder"), target)
    assert copies.copy_differences(route).rows_imported == 2
    assert to_multiset(route.target.read()) == to_multiset([*source_rows, (4, 1, "x")])
    assert copies.copy_differences(route).rows_exported == 0


def test_copy_tables_resumes_and_skips_completed_tables(
    table, into_new_table, ledger, tmp_path, monkeypatch
):
    routes = [into_new_table(table(name, [(1, 1, name)]), name) for name in ("a", "b")]
    assert len(copies.copy_tables(routes, ledger, at_most=1)) == 1
    completed_files = list_data_files(tmp_path / "a-folder"), list_data_files(
        tmp_path / "a-copy"
    )
    crash_before_ledger_update(monkeypatch, ledger)
    with pytest.raises(SimulatedCrash):
        copies.copy_tables(routes, ledger)

    assert [report.rows_imported for report in copies.copy_tables(routes, ledger)] == [
        1,
        1,
    ]
    assert completed_files == (
        list_data_files(tmp_path / "a-folder"),
        list_data_files(tmp_path / "a-copy"),
    )
    assert to_multiset(routes[1].target.read()) == to_multiset([(1, 1, "b")])


def test_copy_related_copies_matching_child_rows_without_broadcast(
    spark, table, into_new_table, tmp_path, no_broadcast
):
    lines_df = create_df(
        spark, "id BIGINT, line BIGINT", [(1, 1), (1, 2), (2, 1), (7, 1)]
    )
    child_table = ParquetTable(spark, str(tmp_path / "lines"), ["id", "line"]).create(
        lines_df
    )
    parent_route = into_new_table(table("rows", [(1, 1, "in"), (2, 1, "out")]), "rows")
    child_route = into_new_table(child_table, "lines")
    assert [
        report.rows_imported
        for report in copies.copy_related(
            parent_route, "note = 'in'", [(child_route, "id")]
        )
    ] == [1, 2]
    assert to_multiset(child_route.target.read()) == to_multiset([(1, 1), (1, 2)])


@pytest.mark.parametrize(
    "overwrite, expected",
    [
        (Overwrite.ALWAYS, [(1, 2, "late and old"), (2, 7, "tenth")]),
        (Overwrite.IF_NEWER, [(1, 9, "first"), (2, 7, "tenth")]),
        (Overwrite.NEVER, [(1, 9, "first"), (2, 4, "second")]),
    ],
)
def test_deliveries_are_applied_in_order_across_restarts(
    spark, table, ledger, monkeypatch, overwrite, expected
):
    landing_rows = [
        (1, 9, "first", 1),
        (1, 2, "late and old", 2),
        (2, 4, "second", 2),
        (2, 7, "tenth", 10),
        (2, 6, "x", 10),
    ]
    landing_df = create_df(spark, f"{SCHEMA}, batch INT", landing_rows)
    target = table("target", [])
    rule = UpsertRule(["ver"], overwrite)
    crash_before_ledger_update(monkeypatch, ledger)
    with pytest.raises(SimulatedCrash):
        imports.import_deliveries(landing_df, "batch", target, ledger, rule, per_step=2)
    imports.import_deliveries(landing_df, "batch", target, ledger, rule, at_most=1)
    assert imports.get_pending_deliveries(landing_df, "batch", ledger) == ["2", "10"]
    imports.import_deliveries(landing_df, "batch", target, ledger, rule)
    assert to_multiset(target.read()) == to_multiset(expected)
    assert (
        imports.import_deliveries(
            landing_df, "batch", target, ledger, rule
        ).rows_written
        == 0
    )


def test_imports_directory_with_mixed_schemas(spark, table, tmp_path):
    input_dir = str(tmp_path / "mixed files")
    target = table("target", [(1, 9, "stored"), (2, 9, "stored")])
    create_df(spark, SCHEMA, [(1, 1, None)]).write.parquet(input_dir)
    create_df(spark, "ver BIGINT, id BIGINT", [(2, 2), (2, 2), (3, None)]).write.mode(
        "append"
    ).parquet(input_dir)
    assert (
        imports.import_mixed(
            [input_dir], target, "id IS NOT NULL", BY_VERSION
        ).rows_written
        == 3
    )
    assert to_multiset(target.read()) == to_multiset([(1, 1, None), (2, 2, "stored")])


def test_undo_restores_table_after_repeated_import(spark, table, tmp_path):
    original_rows = [(1, 5, "same"), (2, 5, None), (3, 5, "idle")]
    target = table("target", original_rows, num_files=2)
    undo_dir = str(tmp_path / "undo")
    incoming_df = create_df(spark, SCHEMA, [(1, 5, "same"), (2, 5, ""), (0, 1, "new")])
    for _ in range(2):
        imports.import_with_undo(incoming_df, target, undo_dir, BY_VERSION)
    assert to_multiset(read_folder(spark, undo_dir)) == to_multiset(
        [("restore", 2, 5, None), ("delete", 0, None, None)]
    )
    imports.undo_import(target, undo_dir)
    assert to_multiset(target.read()) == to_multiset(original_rows)


def test_rejects_missing_and_empty_directories(table, tmp_path):
    target = table("target", [(1, 1, "a")])
    (tmp_path / "empty").mkdir()
    for name in ("missing", "empty"):
        with pytest.raises(Refused, match="Cannot read"):
            import_table(str(tmp_path / name), target)


@pytest.mark.parametrize("null_ids", [0, 1])
def test_import_validation_accepts_only_valid_inputs(spark, tmp_path, null_ids):
    day = date(2026, 1, 1)
    landing_rows = [(2, 1, "a", day), (3, 2, "b", day), (3, 2, "b", day)] + [
        (None, 3, "c", day)
    ] * null_ids
    input_dir = write_tables(
        tmp_path,
        target_rows=create_df(spark, SCHEMA, [(1, 1, "x"), (2, 1, "y")]),
        landing_rows=create_df(spark, f"{SCHEMA}, drop_day DATE", landing_rows),
    )
    result_df = import_queries.import_validation(spark, input_dir)
    rejected_cases = ["no_key", "unknown_column", "no_folder", "bad_filter"] + [
        "raw"
    ] * null_ids
    expected = [(name, False, 0, 2, False) for name in rejected_cases]
    expected += [
        (name, True, 3, 3, True) for name in {"clean", "raw"} - set(rejected_cases)
    ]
    assert to_multiset(
        result_df.withColumn("reason", result_df.reason.isNull())
    ) == to_multiset(expected)


def test_text_parser_enforces_strict_formats_and_quarantines_invalid_rows(
    spark, tmp_path, far_time_zone
):
    # The invalid values are synthetic test data.
    invalid_values = {
        "id": [None, "", "-1", "+1", "1.0", "1\n", "\t1", "١", "1" * 19],
        "dt": [
            "",
            "2026-02-30T00:00:00Z",
            "2025-02-29T00:00:00Z",
            "2026-02-01T24:00:00Z",
            "2026-02-01T23:59:60Z",
            "1969-12-31T23:59:59Z",
            "2026-02-01 00:00:00",
            "2026-02-01T00:00:00.1234567Z",
            "2026-02-01T00:00:00.Z",
        ],
        "amount": ["", "1,5", ".5", "5.", "1e3", "+1", "1" * 14, "0.0000000001", "NaN"],
    }
    valid_row = {
        "id": " 007 ",
        "dt": "2024-02-29T23:59:59.25Z ",
        "amount": "-9999999999999.999999999",
    }
    invalid_rows = [
        (*{**valid_row, name: text}.values(), [name], 1)
        for name, texts in invalid_values.items()
        for text in texts
    ]
    invalid_rows.append(("x", "y", "z", ["id", "dt", "amount"], 2))
    rows = [row[:3] for row in invalid_rows for _ in range(row[4])] + [
        tuple(valid_row.values()),
        ("9" * 18, None, None),
    ]
    target_schema = StructType.fromDDL("id BIGINT, dt TIMESTAMP, amount DECIMAL(22, 9)")
    parser = TextRowParser(
        create_df(spark, "id STRING, dt STRING, amount STRING", rows),
        target_schema,
        ["id"],
    )

    assert parser.quarantine(str(tmp_path / "bad")) == TextImportReport(
        valid_rows=2, quarantined_rows=29
    )
    assert to_multiset(read_folder(spark, str(tmp_path / "bad"))) == to_multiset(
        invalid_rows
    )
    expected_rows = [
        (7, utc("2024-02-29 23:59:59.25"), Decimal(valid_row["amount"])),
        (10**18 - 1, None, None),
    ]
    assert to_multiset(parser.valid()) == to_multiset(expected_rows)
