"""Tests for imports with undo: input evaluation and the undo records saved for edge cases."""

import pytest
from pyspark.sql import functions as F

from tableferry import (
    Overwrite,
    ParquetTable,
    Refused,
    UpsertRule,
    WriteOptions,
    read_folder,
)
from tableferry.jobs.imports import import_with_undo, undo_import
from tableferry.operators.conflicts import build_undo_rows
from tests.support import to_multiset, create_df

SCHEMA = "id BIGINT, ver INT, note STRING"
EXISTING_ROWS = [(1, 5, None), (2, 5, None), (3, 5, "stored")]
BY_VERSION = UpsertRule(["ver"])


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), ["id"]).create(
        create_df(spark, SCHEMA, EXISTING_ROWS)
    )


@pytest.fixture
def undo(tmp_path):
    return str(tmp_path / "undo")


def test_input_is_evaluated_once_for_undo_folder_and_import(spark, table, undo):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def make_note(key):
        udf_calls.add(1)
        return "new"

    source_df = spark.range(10).select(
        "id", F.lit(6).alias("ver"), make_note("id").alias("note")
    )
    assert import_with_undo(source_df, table, undo, BY_VERSION).rows_written == 10
    assert udf_calls.value == 10


@pytest.mark.parametrize(
    "overwrite, restored",
    [
        (Overwrite.ALWAYS, EXISTING_ROWS[1:]),
        (Overwrite.IF_NEWER, EXISTING_ROWS[1:2]),
        (Overwrite.NEVER, []),
    ],
)
def test_undo_handles_duplicate_keys_and_null_values(
    spark, table, undo, overwrite, restored
):
    source_df = create_df(
        spark,
        SCHEMA,
        [
            (1, 5, None),
            (1, 4, "old"),
            (2, 6, ""),
            (2, 6, ""),
            (3, None, None),
            (4, 1, None),
        ],
    )
    rule = UpsertRule(["ver"], overwrite)
    expected = to_multiset(
        [("delete", 4, None, None), *(("restore", *row) for row in restored)]
    )
    assert (
        to_multiset(build_undo_rows(source_df, table.read(), ["id"], rule)) == expected
    )
    import_with_undo(source_df, table, undo, rule)
    assert to_multiset(read_folder(spark, undo)) == expected
    undo_import(table, undo)
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_undo_reverts_import_committed_in_portions(
    spark, table, undo, tmp_path, no_broadcast
):
    rows = [(key, 6, "new") for key in range(2, 6)]
    create_df(spark, SCHEMA, rows).write.parquet(str(tmp_path / "input"))
    import_with_undo(
        read_folder(spark, str(tmp_path / "input")),
        table,
        undo,
        options=WriteOptions(commit_rows=2),
    )
    assert to_multiset(table.read()) == to_multiset([EXISTING_ROWS[0], *rows])
    undo_import(table, undo)
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_empty_input_writes_empty_undo_folder(spark, table, undo):
    assert (
        import_with_undo(
            create_df(spark, SCHEMA, []), table, undo, BY_VERSION
        ).rows_written
        == 0
    )
    undo_import(table, undo)
    assert read_folder(spark, undo).isEmpty() and to_multiset(
        table.read()
    ) == to_multiset(EXISTING_ROWS)


def test_null_key_is_rejected_before_table_is_modified(spark, table, undo):
    with pytest.raises(Refused, match="2 incoming rows have a null"):
        import_with_undo(
            create_df(spark, SCHEMA, [(None, 1, "a"), (None, 2, "b"), (1, 6, "c")]),
            table,
            undo,
            BY_VERSION,
        )
    assert to_multiset(table.read()) == to_multiset(EXISTING_ROWS)


def test_integer_overflow_fails_with_no_rows_written(spark, table, undo):
    with pytest.raises(Exception, match="does not fit") as exc_info:
        import_with_undo(
            create_df(spark, "id BIGINT, ver BIGINT", [(1, 2**40)]),
            table,
            undo,
            BY_VERSION,
        )
    assert exc_info.value.rows_written == 0 and to_multiset(
        table.read()
    ) == to_multiset(EXISTING_ROWS)
