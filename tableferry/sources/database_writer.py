"""Write rows to a database in batches that commit exactly once, using a fixed number of Spark jobs.

Rows are assigned a batch number and staged in scratch storage. All executors then insert them concurrently into one
staging table. From that point no rows leave the database: parallel connections each take the next batch number and
apply that batch to the target table in its own transaction. The transaction also writes to a commit log table, so a
batch whose acknowledgement was lost is detected and not applied again. If the database lacks the space to hold the
input twice, these steps run one chunk at a time.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import Incomplete, TransferError, TransientError
from tableferry.functions.columns import row_size_bytes
from tableferry.operators.packing import batch_number
from tableferry.operators.upsert import KEY_COUNT_COL
from tableferry.options import WriteOptions
from tableferry.progress import ProgressCallback
from tableferry.retry import retrying, sql_states
from tableferry.sources.jdbc import Database, ColumnKind, LazyConnection
from tableferry.storage.scratch import ScratchSpace, StagedRows
from tableferry.threads import parallel_map

BATCH, SERIAL, SIZE = "tableferry_batch", "tableferry_serial", "tableferry_size"
# A row is wide if fewer than this many rows of its size fit in the byte limit. Wide rows are inserted separately so
# that they do not reduce the batch size of every request.
WIDE_ROWS_PER_REQUEST = 128
# Treat the database as unavailable after this many consecutive batches have failed permanently.
MAX_CONSECUTIVE_FAILURES = 3
DUPLICATE_KEY_SQL_STATE = "23505"


@dataclass(frozen=True)
class RowBatch:
    """The ``row_count`` rows of ``source`` whose ``BATCH`` is ``number``, deduplicated from ``copies`` input rows."""

    source: DataFrame
    number: int
    row_count: int
    copies: int


# Runs one attempt (numbered from 1) of a batch's transaction and returns the row count to report for the batch.
CommitCallback = Callable[[RowBatch, int, Callable[[], int]], int]


def stage_rows(
    rows: DataFrame, options: WriteOptions, scratch: ScratchSpace, **metrics: Column
) -> StagedRows:
    """Stage ``rows`` with a ``SIZE`` column for :func:`insert_all`, so that every attempt sees the same rows."""
    if SIZE not in rows.columns:
        rows = rows.withColumn(SIZE, row_size_bytes(rows.drop(KEY_COUNT_COL).schema))
    size_metrics = {
        "widest": F.max(SIZE),
        "widest_narrow": F.max(F.when(_is_narrow(options), F.col(SIZE))),
    }
    return scratch.stage(rows, **size_metrics, **metrics)


def assign_batches(rows: DataFrame, options: WriteOptions) -> DataFrame:
    """Assign ``rows`` to batches within the limits, in input order, and give each row a unique ``SERIAL`` ID."""
    sized_df = rows.withColumn(SIZE, row_size_bytes(rows.drop(KEY_COUNT_COL).schema))
    return sized_df.withColumns(
        {
            BATCH: batch_number(F.col(SIZE), options),
            SERIAL: F.monotonically_increasing_id(),
        }
    )


def insert_all(
    database: Database,
    staged: StagedRows,
    table: str,
    read_inserted: Callable[[], DataFrame],
    options: WriteOptions,
) -> None:
    """Insert each row exactly once, from all executors in parallel, keeping requests within the limits.

    ``read_inserted`` reads table columns that have a unique index. If Spark reruns a task that already committed,
    the task violates that index instead of duplicating its rows. A retry sends only the missing rows.
    """
    remaining = staged.count

    def insert_missing_rows(attempt: int) -> None:
        nonlocal remaining
        missing_df, made_progress = staged.rows, True
        if attempt > 1:
            inserted_df = read_inserted()
            missing_df = staged.rows.join(inserted_df, inserted_df.columns, "left_anti")
            previous_remaining, remaining = remaining, missing_df.count()
            made_progress = remaining < previous_remaining
            if remaining + inserted_df.count() < staged.count:
                raise TransferError(f"The rows for {table} hold a duplicate key")
        try:
            for is_narrow, max_row_bytes in _size_classes(staged):
                rows_per_request = max(
                    min(options.max_rows, options.max_bytes // max(max_row_bytes, 1)), 1
                )
                rows = missing_df.where(_is_narrow(options) == is_narrow).drop(
                    SIZE, KEY_COUNT_COL
                )
                database.write(rows, table, "append", batchsize=str(rows_per_request))
        except Exception as error:
            # A duplicate key error that recurs without progress means the input itself contains duplicates.
            if made_progress and DUPLICATE_KEY_SQL_STATE in sql_states(error):
                raise TransientError(
                    "A task met rows that it had already inserted"
                ) from error
            raise

    retrying(insert_missing_rows, options)


@dataclass(frozen=True)
class BatchWriter:
    """Applies batches of rows with the columns ``names`` to ``table``.

    ``statement`` builds the SQL that applies rows from a parenthesised subquery, or from a table if ``needs_table``
    is set. ``side_table`` returns an unused name for an auxiliary table alongside the target, given its purpose.
    """

    database: Database
    table: str
    names: Sequence[str]
    statement: Callable[[str], str]
    needs_table: bool
    side_table: Callable[[str], str]
    options: WriteOptions

    def run(
        self,
        chunks: Iterable[StagedRows],
        commit: CommitCallback,
        progress: ProgressCallback,
        scratch: ScratchSpace,
    ) -> int:
        """Write rows prepared by :func:`assign_batches` and :func:`stage_rows`, and return the row count to report.

        Only one chunk is staged in the database at a time, and only failed batches are retried. If a batch fails
        permanently, the others are still written and :class:`Incomplete` is raised.
        """
        queue = _BatchQueue(progress)
        for chunk in chunks:
            queue.refill(_batches(chunk.rows, scratch))
            self._deliver(chunk, queue, commit)
            if queue.is_down:
                break
        if queue.first_failure:
            message = f"{queue.failures} batches did not reach {self.table}: {queue.first_failure}"
            raise Incomplete(message) from queue.first_failure
        return queue.total

    def _deliver(
        self, chunk: StagedRows, queue: _BatchQueue, commit: CommitCallback
    ) -> None:
        with ExitStack() as stack:
            staging_table = self._filled_staging_table(chunk, stack)
            num_connections = self.database.connections
            commit_log = self._temporary(
                "receipts",
                "(batch_no BIGINT NOT NULL PRIMARY KEY, changed BIGINT)",
                stack,
            )
            inherit_job_context = inheritable_thread_target(self.database.spark)
            worker = inherit_job_context(
                lambda _: self._work(queue, staging_table, commit_log, commit)
            )
            parallel_map(worker, range(num_connections), num_connections)

    def _filled_staging_table(self, staged: StagedRows, stack: ExitStack) -> str:
        database, (batch_col, serial_col) = self.database, map(
            self.database.column, (BATCH, SERIAL)
        )
        metadata_cols = (
            f"CAST(0 AS BIGINT) AS {batch_col}, CAST(0 AS BIGINT) AS {serial_col}"
        )
        kinds = (
            {} if database.takes_null_varchars else database.column_kinds(self.table)
        )
        templates = {
            name: (
                "CAST({0} AS CLOB) AS {0}"
                if kinds.get(name) == ColumnKind.TEXT
                else "{0}"
            )
            for name in self.names
        }
        data_cols = ", ".join(
            template.format(database.column(name))
            for name, template in templates.items()
        )
        staging_table = self._temporary(
            "staging", self._like_table(f"{data_cols}, {metadata_cols}"), stack
        )
        database.execute(
            f"CREATE UNIQUE INDEX {staging_table.rpartition('.')[2]}_rows ON {staging_table} ({batch_col}, {serial_col})"
        )
        predicates = [
            f"MOD({serial_col}, {database.connections}) = {partition}"
            for partition in range(database.connections)
        ]
        insert_all(
            database,
            staged,
            staging_table,
            lambda: database.read(staging_table, predicates).select(SERIAL),
            self.options,
        )
        return staging_table

    def _work(
        self,
        queue: _BatchQueue,
        staging_table: str,
        commit_log: str,
        commit: CommitCallback,
    ) -> None:
        """Apply batches from the queue sequentially over a single connection."""
        if not (batch := queue.take()):
            return
        with ExitStack() as stack:
            batch_table = (
                self._temporary("batch", self._like_table(self._columns), stack)
                if self.needs_table
                else None
            )
            conn = stack.enter_context(closing(LazyConnection(self.database)))

            def commit_batch(batch: RowBatch, attempt: int) -> int:
                return commit(
                    batch,
                    attempt,
                    partial(
                        self._apply,
                        conn,
                        batch,
                        attempt > 1,
                        staging_table,
                        commit_log,
                        batch_table,
                    ),
                )

            while batch:
                queue.settle(
                    partial(retrying, partial(commit_batch, batch), self.options)
                )
                batch = queue.take()

    def _apply(
        self,
        conn: LazyConnection,
        batch: RowBatch,
        is_retry: bool,
        staging_table: str,
        commit_log: str,
        batch_table: str | None,
    ) -> int:
        """Apply a batch in one transaction, via this connection's ``batch_table`` if the statement needs a table."""
        batch_query = f"SELECT {self._columns} FROM {staging_table} WHERE {self.database.column(BATCH)} = {batch.number}"
        try:
            with conn.transaction(self.database.properties.get("isolationLevel")):
                commit_record = is_retry and conn.first_row(
                    f"SELECT changed FROM {commit_log} WHERE batch_no = {batch.number}"
                )
                if commit_record:
                    return commit_record[0]
                if batch_table:
                    conn.update(f"DELETE FROM {batch_table}")
                    conn.update(f"INSERT INTO {batch_table} {batch_query}")
                rows_affected = conn.update(
                    self.statement(batch_table or f"({batch_query})")
                )
                conn.update(
                    f"INSERT INTO {commit_log} VALUES ({batch.number}, {rows_affected})"
                )
                return rows_affected
        except Exception as error:
            if DUPLICATE_KEY_SQL_STATE in sql_states(error):
                raise TransientError(
                    "Another writer has inserted one of the keys meanwhile"
                ) from error
            raise

    def _temporary(self, purpose: str, definition: str, stack: ExitStack) -> str:
        return stack.enter_context(
            self.database.temporary_table(self.side_table(purpose), definition)
        )

    def _like_table(self, select_list: str) -> str:
        return f"AS SELECT {select_list} FROM {self.table} WITH NO DATA"

    @property
    def _columns(self) -> str:
        return ", ".join(map(self.database.column, self.names))


class _BatchQueue:
    """Thread-safe queue that distributes batches to workers and tracks rows written and failures."""

    def __init__(self, progress: ProgressCallback):
        self._batches = iter(())
        self._progress = progress
        self._turn = threading.Lock()
        self.total = self.failures = self._failed_in_a_row = 0
        self.first_failure: Exception | None = None

    @property
    def is_down(self) -> bool:
        return self._failed_in_a_row >= MAX_CONSECUTIVE_FAILURES

    def refill(self, batches: Iterator[RowBatch]) -> None:
        self._batches = batches

    def take(self) -> RowBatch | None:
        with self._turn:
            return None if self.is_down else next(self._batches, None)

    def settle(self, write_batch: Callable[[], int]) -> None:
        try:
            rows_written = write_batch()
        except Exception as error:
            with self._turn:
                self.failures, self._failed_in_a_row = (
                    self.failures + 1,
                    self._failed_in_a_row + 1,
                )
                self.first_failure = self.first_failure or error
        else:
            with self._turn:
                self.total, self._failed_in_a_row = self.total + rows_written, 0
                self._progress(self.total)


def _batches(rows: DataFrame, scratch: ScratchSpace) -> Iterator[RowBatch]:
    """Iterate over the batches in ``rows``. The batch list is also staged, then fetched one file split at a time."""
    counts_df = rows.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(KEY_COUNT_COL).alias("copies")
    )
    batches_df = scratch.stage(
        counts_df.hint("rebalance").sortWithinPartitions(BATCH)
    ).rows
    return (RowBatch(rows, *entry) for entry in batches_df.toLocalIterator())


def _is_narrow(options: WriteOptions) -> Column:
    return F.col(SIZE) <= options.max_bytes // min(
        WIDE_ROWS_PER_REQUEST, options.max_rows
    )


def _size_classes(staged: StagedRows) -> Iterator[tuple[bool, int]]:
    """Yield ``(is_narrow, max_row_bytes)`` for the narrow rows and the wide rows, skipping empty classes."""
    max_narrow_bytes = staged.measured["widest_narrow"]
    max_row_bytes = staged.measured["widest"]
    if max_narrow_bytes is not None:
        yield True, max_narrow_bytes
    if max_row_bytes != max_narrow_bytes:
        yield False, max_row_bytes
