import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tableferry
from tableferry import (
    Method,
    Overwrite,
    ParquetTable,
    Refused,
    Settings,
    WriteOptions,
    read_folder,
    read_settings,
)
from tableferry.cli import CommandResult, parse_flags, run_command
from tests.support import to_multiset, create_df, values, write_tables

REPO_ROOT = Path(tableferry.__file__).parent.parent
CATALOG_CONF_PREFIX = "spark.sql.catalog.src."


def test_repeated_flag_uses_last_value_and_unknown_flags_are_ignored():
    flags = parse_flags(
        [
            "my.conf",
            "--mode",
            "a",
            "--other",
            "--filter",
            "-id < 0",
            "--mode",
            "b",
            "--table",
        ]
    )
    assert flags == {"--config": "my.conf", "--mode": "b", "--filter": "-id < 0"}
    assert parse_flags([]) == {"--config": "tableferry.conf"}


def test_missing_argument_prints_usage(capsys):
    assert run_command(["--mode", "export", "--table", "t"]) == CommandResult(2)
    assert capsys.readouterr().err.startswith("usage:")


def test_unreadable_settings_file_fails_command(tmp_path):
    args = [
        "--config",
        str(tmp_path / "none.xml"),
        "--mode",
        "export",
        "--table",
        "t",
        "--directory",
        "d",
    ]
    assert run_command(args) == CommandResult(1)


def test_reads_xml_and_conf_settings_files(tmp_path):
    (tmp_path / "a.xml").write_text("""<?xml version="1.0" encoding="UTF-8"?>
        <!DOCTYPE properties SYSTEM "http://java.sun.com/dtd/properties.dtd">
        <properties>
            <entry key="url">a=1&amp;b=2</entry> <!-- <entry key="off">1</entry> --> <entry key="blank"/>
            <entry key="cores">4</entry>
        </properties>""")
    (tmp_path / "a.conf").write_text("url = a=1&b=2\n# off=1\n\nblank=\ncores  4\n")
    for name in ("a.xml", "a.conf"):
        assert read_settings(str(tmp_path / name)) == {
            "url": "a=1&b=2",
            "blank": "",
            "cores": "4",
        }


@pytest.mark.parametrize(
    "example", sorted((REPO_ROOT / "conf").iterdir()), ids=lambda path: path.name
)
def test_example_settings_are_valid(example):
    settings = Settings(read_settings(str(example)))
    assert settings.write_options() and settings.rule()


def test_settings_override_write_defaults():
    assert Settings(
        {f"{CATALOG_CONF_PREFIX}url": "/t"}
    ).write_options() == WriteOptions(Method.UPSERT, 50_000, 20_971_520, 100)
    catalog_options = {
        "url": "/t",
        "method": "bulk_upsert",
        "batch.rows": "5",
        "batch.sizelimit": "6",
        "write.retry.count": "0",
    }
    conf = {
        CATALOG_CONF_PREFIX + name: value for name, value in catalog_options.items()
    }
    assert Settings(conf).write_options() == WriteOptions(Method.BULK_UPSERT, 5, 6, 0)
    rule = Settings(
        {
            **conf,
            "spark.tableferry.overwrite": "if_newer",
            "spark.tableferry.order.by": " ver ",
        }
    ).rule()
    assert (rule.order_by, rule.overwrite) == (("ver",), Overwrite.IF_NEWER)


@pytest.mark.parametrize(
    "name, value",
    [("method", "MERGE"), ("batch.rows", "many"), ("batch.rows", "0"), ("url", "")],
)
def test_rejects_invalid_setting(name, value):
    with pytest.raises(Refused):
        Settings(
            {f"{CATALOG_CONF_PREFIX}url": "/t", CATALOG_CONF_PREFIX + name: value}
        ).write_options()


def test_export_supports_cross_table_filter_with_range_reads(spark, tmp_path):
    store_dir = write_tables(
        tmp_path / "store", wanted=create_df(spark, "id BIGINT", [(2,), (3,), (4,)])
    )
    ParquetTable(spark, f"{store_dir}/shop/orders", ["id"]).create(
        create_df(spark, "id BIGINT", [(n,) for n in range(9)])
    )
    (tmp_path / "job.conf").write_text(
        f"{CATALOG_CONF_PREFIX}url={store_dir}\n{CATALOG_CONF_PREFIX}useReadTable=true\nspark.tableferry.read.ranges=3\n"
        "spark.tableferry.filter.tables=wanted\nspark.tableferry.filter.view=mine\n"
    )
    filter_sql = "mine.id IN (SELECT id FROM wanted) ORDER BY id DESC LIMIT 2"
    args = [
        "--mode",
        "export",
        "--table",
        "shop.orders",
        "--directory",
        f"{tmp_path}/out",
        "--filter",
        filter_sql,
    ]
    assert run_command([str(tmp_path / "job.conf"), *args], spark) == CommandResult(
        0, 2
    )
    assert values(read_folder(spark, f"{tmp_path}/out"), "id") == [3, 4]


def test_cli_creates_its_own_spark_session(data_dir, tmp_path):
    (tmp_path / "tableferry.conf").write_text(
        f'<properties><entry key="{CATALOG_CONF_PREFIX}url">{data_dir}</entry>'
        '<entry key="spark.executor.cores">2</entry></properties>'
    )
    args = ["--mode", "export", "--table", "transfer_runs", "--directory", "out"]
    env = {**os.environ, "PYTHONPATH": str(REPO_ROOT)}
    result = subprocess.run(
        [sys.executable, "-m", "tableferry", *args],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
    )
    original = pq.read_table(f"{data_dir}/transfer_runs.parquet")
    exported = pq.read_table(tmp_path / "out")
    assert result.returncode == 0
    assert f"Total rows written to out: {original.num_rows}" in result.stderr
    assert exported.schema.types == original.schema.types and to_multiset(
        exported
    ) == to_multiset(original)
