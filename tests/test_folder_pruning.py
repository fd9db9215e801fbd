"""Tests for partition pruning: an import opens no files in partitions that its filter excludes."""

import pytest

from tableferry import Filter, ParquetTable, Refused, import_table
from tableferry.sources import folders
from tableferry.sources.folders import read_uniform_folder
from tableferry.sources.pruning import prune_files
from tests.support import to_multiset, create_df, values


@pytest.fixture(scope="module")
def tree(spark, tmp_path_factory):
    """Partitioned dataset: days 1 and 2 share a schema, day 3 has an extra column, day 0 is deliberately corrupt."""
    root = tmp_path_factory.mktemp("tree")
    for day, extra_columns in ((1, []), (2, []), (3, ["0 AS extra"])):
        spark.range(day * 10, day * 10 + 2).selectExpr(
            "id", "'ann' AS user", *extra_columns
        ).write.parquet(f"{root}/day={day}")
    (root / "day=0").mkdir()
    (root / "day=0" / "part-0.parquet").write_text("This is no Parquet file.")
    return str(root)


@pytest.mark.parametrize(
    "text, days",
    [
        ("day = 1", [1]),
        ("DAY BETWEEN 1 AND 2 AND id IS NOT NULL", [1, 2]),
        (
            "source.day IN (1, 3) AND (user = 'ann' OR length > 5) ORDER BY id LIMIT 5",
            [1, 3],
        ),
        ("day = 1 AND id = 10 OR day = 2 AND id = 20", [1, 2]),
        ("NOT (day < 2 OR id = 5)", [2, 3]),
        ("day = 1 AND id IN (SELECT id FROM other)", [1]),
        ("NOT (day < 2 AND id = 5)", [0, 1, 2, 3]),
        ("day = 1 OR id = 20", [0, 1, 2, 3]),
        ("day + rand(1) < 0.5", [0, 1, 2, 3]),
        ("day = 1 AND id > (SELECT avg(id) FROM source)", [0, 1, 2, 3]),
        ("day = 1 UNION SELECT * FROM source", [0, 1, 2, 3]),
        (None, [0, 1, 2, 3]),
    ],
)
def test_prunes_only_files_excluded_by_partition_values(spark, tree, text, days):
    files_df = prune_files(
        spark.read.format("binaryFile").load(tree), ["day"], Filter(text)
    )
    assert values(files_df.select("day").distinct(), "day") == days


@pytest.mark.parametrize("arrow_can_reach", [True, False])
def test_ignores_pruned_partitions_and_validates_selected_ones(
    spark, tree, monkeypatch, arrow_can_reach
):
    def raise_unsupported_filesystem(path):
        raise OSError(path)

    if not arrow_can_reach:
        monkeypatch.setattr(folders, "arrow_path", raise_unsupported_filesystem)
    df = read_uniform_folder(
        spark, tree, "day IN (1, 2) AND id % 2 = 0 AND user = 'ann'"
    )
    assert to_multiset(df) == to_multiset([(10, "ann", 1), (20, "ann", 2)])
    assert read_uniform_folder(spark, tree, "day = 3").columns == [
        "id",
        "user",
        "extra",
        "day",
    ]
    with pytest.raises(Refused, match="differ in extra"):
        read_uniform_folder(spark, tree, "day >= 2")
    with pytest.raises(Exception, match="day=0"):
        read_uniform_folder(spark, tree, "day <= 1").collect()


def test_fully_pruned_import_writes_nothing_and_invalid_filter_is_rejected(
    spark, tree, tmp_path
):
    table = ParquetTable(spark, str(tmp_path / "table"), ["id"]).create(
        create_df(spark, "id BIGINT", [(1,)])
    )
    assert import_table(tree, table, "day = 9").rows_written == 0 and values(
        table.read(), "id"
    ) == [1]
    for predicate in (
        "day = = 1",
        "no_such_function(day)",
        "day = 1 AND no_such_column",
    ):
        with pytest.raises(Refused, match="Bad filter"):
            import_table(tree, table, predicate)
