"""A fake distributed database connector: a Python data source backed by a shared directory, with no server.

It handles job settings as a real connector would. It checks credentials, splits each task's rows into batches
limited by ``batch.rows`` and ``batch.sizelimit``, retries a failed batch up to ``write.retry.count`` times,
and upserts on ``id``. Each batch is one file, and reads stream the latest row for each id, shard by shard.
``failing.attempts`` makes that many attempts of every batch fail, to simulate an overloaded database.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql.types import StructType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tableferry.errors import Refused, TransientError
from tableferry.operators.packing import pack_batches
from tableferry.options import Method, WriteOptions
from tableferry.retry import retrying
from tableferry.sources import connector
from tableferry.sources.folders import arrow_path

FORMAT = "stand_in"
KEY, SHARD = "id", "_shard"
SHARDS = 16
# Number of read partitions, unless `useReadTable` requests one per shard.
QUERY_PARTITIONS = 4
# The reader flushes its buffer once it holds this many bytes, or rows from this many files.
CHUNK_BYTES, CHUNK_FILES = 1 << 20, 256
PASSWORD_OPTION = "auth.password"
LIMIT_OPTIONS = (
    connector.ROWS_OPTION,
    connector.BYTES_OPTION,
    connector.RETRIES_OPTION,
)


class StandInTable:
    """The storage directory and call log of the table identified by ``options``."""

    def __init__(self, options: Mapping[str, str]):
        self.options = {name.lower(): value for name, value in options.items()}
        self.system, store_path = arrow_path(self.options["url"])
        self.folder = f"{store_path}/{self.options[connector.TABLE_OPTION]}"

    def create(self, schema: StructType) -> StandInTable:
        """Create an empty table that is accessible with the current credentials."""
        for subdir in ("batches", "calls"):
            self.system.create_dir(f"{self.folder}/{subdir}")
        self._save("table.json", {"schema": schema.jsonValue(), "login": self._login})
        return self

    def schema(self) -> StructType:
        metadata = self._load("table.json")
        if metadata["login"] != self._login:
            raise Refused("The login is wrong")
        return StructType.fromJson(metadata["schema"])

    def note_call(self, **details: object) -> int:
        """Append the options (without the password) and ``details`` to the call log; return the call number."""
        call_no = len(self._listed("calls"))
        self._save(
            f"calls/{call_no:06d}",
            {
                name: value
                for name, value in self.options.items()
                if name != PASSWORD_OPTION
            }
            | details,
        )
        return call_no

    def calls(self) -> list[dict]:
        return [self._load(f"calls/{name}") for name in self._listed("calls")]

    def batch_files(self) -> list[str]:
        return [
            f"{self.folder}/batches/{name}"
            for name in self._listed("batches")
            if not name.startswith(".")
        ]

    def store(self, name: str, rows: pa.Table) -> None:
        """Write a batch atomically, with one row group per shard."""
        shards = (
            rows[KEY].to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
        ) % SHARDS
        temp_path = f"{self.folder}/batches/.{name}"
        sharded = rows.append_column(SHARD, pa.array(shards.astype(np.int32)))
        with pq.ParquetWriter(
            temp_path, sharded.schema, filesystem=self.system
        ) as writer:
            for shard in np.unique(shards):
                writer.write_table(sharded.filter(shards == shard))
        self.system.move(temp_path, f"{self.folder}/batches/{name}")

    def shard_of(self, path: str, shard: int) -> pa.Table | None:
        """Read one shard's rows from a batch file, or return None if it has none. Other row groups are skipped."""
        with pq.ParquetFile(path, filesystem=self.system) as file:
            footer = file.metadata
            shard_columns = (
                footer.row_group(i).column(footer.num_columns - 1)
                for i in range(footer.num_row_groups)
            )
            row_groups = [
                i
                for i, column in enumerate(shard_columns)
                if column.statistics.min == shard
            ]
            return (
                file.read_row_groups(row_groups, use_threads=False).drop_columns(SHARD)
                if row_groups
                else None
            )

    @property
    def _login(self) -> str:
        return hashlib.sha256(
            repr(
                [self.options.get("auth.login"), self.options.get(PASSWORD_OPTION)]
            ).encode()
        ).hexdigest()

    def _listed(self, subdir: str) -> list[str]:
        return sorted(
            entry.base_name
            for entry in self.system.get_file_info(
                pyarrow.fs.FileSelector(f"{self.folder}/{subdir}")
            )
        )

    def _load(self, name: str) -> dict:
        with self.system.open_input_stream(f"{self.folder}/{name}") as file:
            return json.loads(file.read())

    def _save(self, name: str, value: dict) -> None:
        with self.system.open_output_stream(f"{self.folder}/{name}") as file:
            file.write(json.dumps(value).encode())


class StandInConnector(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return StandInTable(self.options).schema()

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(StandInTable(self.options), to_arrow_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(StandInTable(self.options))


class _Reader(DataSourceReader):
    def __init__(self, table: StandInTable, schema: pa.Schema):
        self._table = table
        self._schema = schema
        self._files = table.batch_files()
        self._readers = (
            SHARDS if table.options.get("usereadtable") == "true" else QUERY_PARTITIONS
        )
        table.note_call(action="read", readers=self._readers)

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(range(first_shard, SHARDS, self._readers))
            for first_shard in range(self._readers)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for shard in partition.value:
            latest_first = (
                self._table.shard_of(path, shard) for path in reversed(self._files)
            )
            yield from _deduplicate_chunks(
                _iter_chunks(rows.cast(self._schema) for rows in latest_first if rows)
            )


class _Writer(DataSourceArrowWriter):
    def __init__(self, table: StandInTable):
        options = table.options
        limits = (int(options[name]) for name in LIMIT_OPTIONS)
        self._options = WriteOptions(
            Method(options[connector.METHOD_OPTION]), *limits, first_pause_seconds=0.001
        )
        self._table = table
        self._columns = table.schema().names
        self._call = table.note_call(action="write")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        failing_attempts = int(self._table.options.get("failing.attempts", 0))
        partition_id = TaskContext.get().partitionId()
        for batch_no, rows in enumerate(
            pack_batches(iterator, _row_sizes, self._options)
        ):

            def write_batch(attempt_no: int) -> None:
                if attempt_no <= failing_attempts:
                    raise TransientError("The database is overloaded")
                self._table.store(
                    f"{self._call:06d}-{partition_id:06d}-{batch_no:06d}.parquet",
                    rows.select(self._columns),
                )

            retrying(write_batch, self._options)
        return WriterCommitMessage()


def _iter_chunks(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= CHUNK_BYTES or len(buffer) == CHUNK_FILES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _deduplicate_chunks(chunks: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Yield the first row per id. Only seen ids are retained, in sorted runs each at most half as long as the previous."""
    sorted_runs: list[np.ndarray] = []
    for rows in chunks:
        ids, first_indices = np.unique(rows[KEY].to_numpy(), return_index=True)
        for run in sorted_runs:
            is_new = np.searchsorted(run, ids) == np.searchsorted(
                run, ids, side="right"
            )
            ids = ids[is_new]
            first_indices = first_indices[is_new]
        if len(ids):
            yield from rows.take(first_indices).to_batches()
            while sorted_runs and len(sorted_runs[-1]) < 2 * len(ids):
                ids = np.sort(np.concatenate([sorted_runs.pop(), ids]), kind="stable")
            sorted_runs.append(ids)


def _row_sizes(rows: pa.Table) -> np.ndarray:
    sizes = np.zeros(len(rows), np.int64)
    for column in rows.columns:
        is_variable_width = column.type in (pa.string(), pa.binary())
        sizes += (
            pc.binary_length(column).fill_null(0).to_numpy()
            if is_variable_width
            else max(column.type.bit_width // 8, 1)
        )
    return sizes
