"""Parse the settings file and build job configuration from its entries."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import TypeVar
from xml.etree import ElementTree

from pyspark.sql import SparkSession

from tableferry.errors import Refused
from tableferry.operators.filters import Filter
from tableferry.options import Method, Overwrite, UpsertRule, WriteOptions
from tableferry.sources import connector
from tableferry.sources.catalog import CatalogTable, MergedTable
from tableferry.sources.connector import ConnectorTable
from tableferry.sources.database import DatabaseTable, KeylessTable
from tableferry.sources.parquet_table import ParquetTable
from tableferry.sources.table import Table, split_table_path
from tableferry.storage.files import Location

Value = TypeVar("Value")

# The table store is configured like a Spark catalog; job settings have their own prefix.
CATALOG = "src"
CATALOG_SETTING = f"spark.sql.catalog.{CATALOG}"
STORE_PREFIX = f"{CATALOG_SETTING}."
JOB_PREFIX = "spark.tableferry."
URL_SETTING = f"{STORE_PREFIX}url"

# Store settings that this library handles itself and therefore excludes from JDBC connection properties.
READ_PATH_OPTION = "useReadTable"
RESERVED_STORE_OPTIONS = {
    "url",
    READ_PATH_OPTION,
    *connector.connector_options(WriteOptions()),
}


def read_settings(path: str, spark: SparkSession | None = None) -> dict[str, str]:
    """Parse a settings file containing Java XML properties or ``key=value`` lines.

    A path with a URI scheme is read through Spark, so its resource settings arrive too late to affect the session.
    """
    if re.match(r"\w\w+:/", path):
        spark = (
            spark
            or SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
        )
        content = Location(spark, path).read_bytes()
    else:
        content = Path(path).read_bytes()
    if content.lstrip(b"\xef\xbb\xbf \t\r\n").startswith(b"<"):
        entries = ElementTree.fromstring(content).iter("entry")
        return {entry.attrib["key"]: entry.text or "" for entry in entries}
    lines = (line.strip() for line in content.decode("utf-8-sig").splitlines())
    matches = (
        re.match(r"([^=\s]*)\s*=?\s*(.*)", line)
        for line in lines
        if line and line[0] != "#"
    )
    return {match[1]: match[2] for match in matches}


class Settings:
    """Builds tables, filters and write options from settings. Requires a store URL or a catalog."""

    def __init__(self, entries: Mapping[str, str]):
        self._entries = dict(entries)
        self._store = entries_with_prefix(STORE_PREFIX, entries)
        self._job = entries_with_prefix(JOB_PREFIX, entries)
        if not self._store.get("url") and CATALOG_SETTING not in entries:
            raise Refused(
                f"The settings lack {URL_SETTING}, the address of the table store"
            )

    @classmethod
    def of(
        cls,
        store_entries: Mapping[str, object],
        job_entries: Mapping[str, object] | None = None,
    ) -> Settings:
        """Create settings from unprefixed store and job entries."""
        entries = {
            STORE_PREFIX + name: str(value) for name, value in store_entries.items()
        }
        return cls(
            entries
            | {
                JOB_PREFIX + name: str(value)
                for name, value in (job_entries or {}).items()
            }
        )

    def table(self, spark: SparkSession, path: str) -> Table:
        """Return the table at ``path``, using the implementation selected by the settings."""
        return self._table(spark, path, self._names("keys"))

    def filter(self, spark: SparkSession, predicate: str | None) -> Filter:
        """Build a filter from ``predicate``, which may be followed by any clauses valid after ``WHERE``."""
        paths = self._names("filter.tables")
        tables = {
            split_table_path(path)[-1]: self._table(spark, path, ()).read()
            for path in paths
        }
        return Filter(
            predicate,
            tables,
            self._job.get("filter.view", Filter.view),
            allow_clauses=True,
        )

    def rule(self) -> UpsertRule:
        overwrite = _parse_setting(self._job, "overwrite", Overwrite, Overwrite.ALWAYS)
        return UpsertRule(
            self._names("order.by"), overwrite, self._names("ignore.columns")
        )

    def write_options(self) -> WriteOptions:
        defaults = WriteOptions()
        return WriteOptions(
            method=_parse_setting(
                self._store, connector.METHOD_OPTION, self._method, defaults.method
            ),
            max_rows=_parse_setting(
                self._store, connector.ROWS_OPTION, int, defaults.max_rows
            ),
            max_bytes=_parse_setting(
                self._store, connector.BYTES_OPTION, int, defaults.max_bytes
            ),
            retries=_parse_setting(
                self._store, connector.RETRIES_OPTION, int, defaults.retries
            ),
            report_seconds=_parse_setting(
                self._job, "report.seconds", float, defaults.report_seconds
            ),
            commit_rows=_parse_setting(
                self._job, "commit.rows", int, defaults.commit_rows
            ),
        )

    def read_ranges(self) -> int | None:
        """Return the number of key ranges to read separately, or None if the bulk read path is disabled.

        Also returns None for a connector, which receives the setting and chooses its own read strategy.
        """
        if self._is_native or not _is_enabled(self._store, READ_PATH_OPTION):
            return None
        return _parse_setting(self._job, "read.ranges", int, 64)

    def export_in_place(self) -> bool:
        return _is_enabled(self._job, "export.in.place")

    @property
    def _is_native(self) -> bool:
        has_catalog = CATALOG_SETTING in self._entries and not self._store.get(
            "url", ""
        ).startswith("jdbc:")
        return "format" in self._job or has_catalog

    def _table(self, spark: SparkSession, path: str, keys: tuple[str, ...]) -> Table:
        if "format" in self._job:
            return ConnectorTable(spark, self._job["format"], path, keys, self._store)
        if self._is_native:
            # Spark loads catalogs from the session config, and a caller's session may lack these entries.
            spark.conf.set(CATALOG_SETTING, self._entries[CATALOG_SETTING])
            for name, value in self._store.items():
                spark.conf.set(STORE_PREFIX + name, value)
            table_cls = MergedTable if _is_enabled(self._job, "merge") else CatalogTable
            return table_cls(spark, path, CATALOG, keys, self._store)
        url = self._store["url"]
        if url.startswith("jdbc:"):
            properties = {
                k: v for k, v in self._store.items() if k not in RESERVED_STORE_OPTIONS
            }
            num_connections = _parse_setting(self._job, "connections", int, 8)
            table_cls = (
                KeylessTable if _is_enabled(self._job, "keyless") else DatabaseTable
            )
            return table_cls(spark, url, path, keys, properties, num_connections)
        table_dir = "/".join([url.rstrip("/"), *split_table_path(path)])
        if (
            not Location(spark, table_dir).exists()
            and Location(spark, f"{table_dir}.parquet").exists()
        ):
            table_dir += ".parquet"
        return ParquetTable(spark, table_dir, keys)

    def _method(self, name: str) -> Method:
        # A connector may support its own write methods, so it receives the setting verbatim.
        return Method.UPSERT if self._is_native else Method(name.upper())

    def _names(self, setting: str) -> tuple[str, ...]:
        return tuple(
            filter(None, map(str.strip, self._job.get(setting, "").split(",")))
        )


def entries_with_prefix(prefix: str, entries: Mapping[str, str]) -> dict[str, str]:
    """Return the entries whose keys start with ``prefix``, with the prefix removed."""
    return {
        key.removeprefix(prefix): value
        for key, value in entries.items()
        if key.startswith(prefix)
    }


def _is_enabled(entries: Mapping[str, str], name: str) -> bool:
    return entries.get(name, "").strip().lower() == "true"


def _parse_setting(
    entries: Mapping[str, str], name: str, parse: Callable[[str], Value], default: Value
) -> Value:
    if name not in entries:
        return default
    try:
        return parse(entries[name].strip())
    except ValueError:
        raise Refused(
            f"{entries[name]!r} is not a valid value for the setting {name}"
        ) from None
