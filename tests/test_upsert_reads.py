"""Tests for file and column pruning during upserts into a Parquet table."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from tableferry import Overwrite, ParquetTable, UpsertRule, WriteOptions
from tableferry.sources import parquet_change
from tableferry.sources.layout import HIGHEST, LOWEST
from tests.support import to_multiset, list_data_files, create_df

SCHEMA = "id BIGINT, ver INT, note STRING"
EXISTING_ROWS = {key: (key, 1, "stored") for key in range(0, 800, 2)}
SMALL_FILE_OPTIONS = WriteOptions(max_rows=20, retries=0)
UPSERT_RULES = {
    "always": UpsertRule(),
    "newer": UpsertRule(["ver"], Overwrite.IF_NEWER),
}


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "table"


@pytest.fixture
def table(spark, folder):
    """Create four buckets of five files each, without checksums so corrupt data does not fail nearby footer reads."""
    local_fs = spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark._jsc.hadoopConfiguration()
    )
    local_fs.setWriteChecksum(False)
    try:
        return ParquetTable(spark, folder, ["id"]).create(
            create_df(spark, SCHEMA, EXISTING_ROWS.values()), 4, SMALL_FILE_OPTIONS
        )
    finally:
        local_fs.setWriteChecksum(True)


@contextmanager
def unreadable(folder, name, spared_keys):
    """Simulate corruption by temporarily zeroing column `name` in files whose key range has none of `spared_keys`."""
    original_contents = {}
    for path in (folder / file for file in list_data_files(folder)):
        row_group = pq.read_metadata(path).row_group(0)
        chunks = {
            chunk.path_in_schema: chunk
            for chunk in map(row_group.column, range(row_group.num_columns))
        }
        if not any(
            chunks["id"].statistics.min <= key <= chunks["id"].statistics.max
            for key in spared_keys
        ):
            original_contents[path], chunk = path.read_bytes(), chunks[name]
            with path.open("r+b") as file:
                file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
                file.write(bytes(chunk.total_compressed_size))
    assert len(original_contents) >= 10
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def assert_table_matches(table, *upserted_rows):
    assert to_multiset(table.read()) == to_multiset(
        (EXISTING_ROWS | {row[0]: row for row in upserted_rows}).values()
    )


@pytest.mark.parametrize("rule", UPSERT_RULES)
def test_upsert_reads_only_footers_of_files_outside_key_ranges(
    spark, table, folder, rule, either_join
):
    rows = [(key, 2, "new") for key in (10, 11, 12, 500, 9000)]
    with unreadable(folder, "id", [10, 12, 500]):
        assert (
            table.upsert(
                create_df(spark, SCHEMA, rows), UPSERT_RULES[rule], SMALL_FILE_OPTIONS
            )
            == 5
        )
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            table.read().collect()
    assert_table_matches(table, *rows)


@pytest.mark.parametrize(
    "keys", [(2, 180, 181, 620, 790), (3, 181)], ids=["stored keys", "new keys"]
)
def test_partial_upsert_reads_omitted_columns_only_from_matched_files(
    spark, table, folder, keys, either_join
):
    with unreadable(folder, "note", EXISTING_ROWS.keys() & keys):
        table.upsert(
            create_df(spark, "id BIGINT, ver INT", [(key, 2) for key in keys]),
            options=SMALL_FILE_OPTIONS,
        )
    assert_table_matches(
        table, *[(key, 2, "stored" if key in EXISTING_ROWS else None) for key in keys]
    )


@pytest.mark.parametrize("most", [1, 2, 64])
def test_merged_key_ranges_cover_all_keys_including_bigint_bounds(
    spark, table, monkeypatch, most
):
    monkeypatch.setattr(parquet_change, "MOST_STRETCHES", most)
    for version in (2, 3):
        rows = [(key, version, "new") for key in (LOWEST, 0, 300, 420, 798, HIGHEST)]
        table.upsert(create_df(spark, SCHEMA, rows), options=SMALL_FILE_OPTIONS)
    assert_table_matches(table, *rows)
