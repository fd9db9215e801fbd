"""A keyed table stored as plain Parquet. An upsert rewrites only the files that contain a row it replaces."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import Refused
from tableferry.functions.columns import column, columns, row_size_bytes
from tableferry.operators.filters import FilterLike
from tableferry.operators.key_filter import MOST_KEYS
from tableferry.operators.portions import stage_for_portions
from tableferry.operators.upsert import (
    KEY_COUNT_COL,
    conform_to_schema,
    count_if_keys_unique,
    deduplicate_by_key,
    writable_fields,
)
from tableferry.options import Overwrite, UpsertRule, WriteOptions
from tableferry.plans.key_quantiles import key_quantiles
from tableferry.plans.splits import select_balanced_cuts
from tableferry.progress import ProgressCallback, unreported
from tableferry.retry import retrying
from tableferry.sources.folders import read_folder
from tableferry.sources.key_order import Boundary, KeyOrder, key_ranges
from tableferry.sources.layout import BUCKET_COL, TableLayout
from tableferry.sources.parquet_change import IncomingStats, TableChange
from tableferry.sources.pieces import (
    LAYOUT_FILE,
    BucketStore,
    rebalance_by_bucket,
    bucket_filter_sql,
)
from tableferry.sources.table import Table, input_metrics, reject_null_keys
from tableferry.storage.files import Location
from tableferry.storage.lock import writer_lock
from tableferry.storage.scratch import ScratchSpace, StagedRows, scratch_space
from tableferry.storage.swap import is_swap_in_progress

ROWS_PER_BUCKET = 4_000_000


@dataclass(frozen=True)
class PreparedUpsert:
    """Deduplicated input rows, ``staged`` for a table with this ``layout`` and a batch size of ``most_rows``."""

    staged: StagedRows
    layout: TableLayout
    most_rows: int


class ParquetTable(Table):
    """A keyed table stored in the directory ``path``.

    A plain Parquet file or directory can also be read as a table, but not written to. A lock serializes writers
    to prevent lost updates. A write is committed in atomic batches, each covering a key range. If it fails,
    earlier batches stay committed and rerunning it completes the write. A bucket that a write would leave with
    more than twice ``rows_per_piece`` rows is split without affecting the other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        rows_per_piece: int = ROWS_PER_BUCKET,
    ):
        super().__init__(spark, str(path), keys)
        self._folder = Location(spark, path)
        self._rows_per_piece = rows_per_piece
        self._holder = threading.local()

    def exists(self) -> bool:
        return (self._folder / LAYOUT_FILE).exists()

    def read(self) -> DataFrame:
        return (
            self._settled(_read_all_buckets).drop(BUCKET_COL)
            if self.exists()
            else read_folder(self.spark, self.name)
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``keys_df`` map to, or all rows if it lacks the columns for pruning."""
        return self._settled(
            lambda pieces: pieces.read(pieces.layout.pieces_of(keys_df))
        ).drop(BUCKET_COL)

    def key_cuts(self, num_ranges: int) -> list[Boundary]:
        """See :meth:`Table.key_cuts`. Use bucket boundaries if they give balanced ranges, avoiding a key scan."""
        if (
            self.exists()
            and (store := BucketStore.open(self._folder)).layout.is_in_key_order
        ):
            cuts = store.layout.cuts
            if 0 < num_ranges - 1 <= len(cuts) and (
                balanced_cuts := select_balanced_cuts(
                    cuts, store.row_counts(), num_ranges
                )
            ):
                return balanced_cuts
        return super().key_cuts(num_ranges)

    def range_scans(self, cuts: Sequence[Boundary]) -> list[DataFrame]:
        if not self.exists():
            return super().range_scans(cuts)
        layout, table_df = self._settled(
            lambda pieces: (pieces.layout, _read_all_buckets(pieces))
        )
        order = KeyOrder(columns(layout.keys), frozenset())
        conditions = (
            f"{bucket_filter_sql(layout.covering(*bounds))} AND {order.between(*bounds)}"
            for bounds in key_ranges(cuts)
        )
        return [table_df.where(condition).drop(BUCKET_COL) for condition in conditions]

    @contextmanager
    def snapshot(self, where: FilterLike = None) -> Iterator[DataFrame]:
        """See :meth:`Table.snapshot`. Concurrent writers can stage their rows but must wait to commit them."""
        with self.exclusive():
            yield self.select(where)

    @contextmanager
    def exclusive(self) -> Iterator[Callable[[], None]]:
        """See :meth:`Table.exclusive`. Yield a function that raises if the writer lock has been lost."""
        if getattr(self._holder, "check_lease", None):
            yield self._holder.check_lease
            return
        with writer_lock(self._folder) as self._holder.check_lease:
            try:
                self._folder.undo_cut_off_swap()
                yield self._holder.check_lease
            finally:
                self._holder.check_lease = None

    def create(
        self,
        df: DataFrame,
        pieces: int | None = None,
        options: WriteOptions = WriteOptions(),
    ) -> ParquetTable:
        """Create the table from ``df``, whose keys must already be unique (e.g. rows read from another table)."""
        with self.exclusive():
            self._refuse_occupied_folder()
            self._fill(df, pieces, options)
        return self

    def create_if_absent(self, schema: StructType) -> ParquetTable:
        """Create an empty table if it does not already exist."""
        with self.exclusive():
            if not self.exists():
                self._refuse_occupied_folder()
                with self._folder.replacement() as staging:
                    BucketStore(staging, self._single_piece(schema)).save_layout()
        return self

    def prepare(
        self,
        df: DataFrame,
        scratch: ScratchSpace,
        rule: UpsertRule = UpsertRule(),
        options: WriteOptions = WriteOptions(),
    ) -> PreparedUpsert:
        """Conform ``df`` to the schema, deduplicate and stage it, for callers that need the rows before the upsert.

        Pass the result to :meth:`upsert` in place of the DataFrame, with the same ``rule`` and ``options``.
        """
        layout = self._layout_or_new(StructType(writable_fields(df, rule)))
        conformed_df = conform_to_schema(df, layout.schema, self.keys, rule)
        unique_count = count_if_keys_unique(conformed_df, layout.keys, rule)
        deduplicated_df = deduplicate_by_key(
            conformed_df, layout.keys, rule, unique_count
        )
        return self._stage(deduplicated_df, layout, options, scratch, unique_count)

    def upsert(
        self,
        rows: DataFrame | PreparedUpsert,
        rule: UpsertRule = UpsertRule(),
        options: WriteOptions = WriteOptions(),
        progress: ProgressCallback = unreported,
    ) -> int:
        """See :meth:`Table.upsert`. If the table does not exist, it is created from the input."""
        progress(0)
        with scratch_space(self.spark) as scratch:
            prepared = (
                rows
                if isinstance(rows, PreparedUpsert)
                else self.prepare(rows, scratch, rule, options)
            )
            return self._write(prepared, rule, options, progress, scratch)

    def revise(
        self,
        df: DataFrame,
        delete_condition: Column | None = None,
        options: WriteOptions = WriteOptions(),
    ) -> None:
        """Upsert full rows, at most one per key, but delete the keys of rows that match ``delete_condition``."""
        layout = BucketStore.open(self._folder).layout
        key_count = (
            F.lit(1)
            if delete_condition is None
            else F.when(delete_condition, 0).otherwise(1)
        )
        typed_cols = [
            column(f.name).cast(f.dataType) if f.name in layout.keys else column(f.name)
            for f in layout.schema
        ]
        with scratch_space(self.spark) as scratch:
            prepared = self._stage(
                df.select(*typed_cols, key_count.alias(KEY_COUNT_COL)),
                layout,
                options,
                scratch,
            )
            self._write(prepared, UpsertRule(), options, unreported, scratch)

    def recut(
        self, pieces: int | None = None, options: WriteOptions = WriteOptions()
    ) -> None:
        """Rewrite the whole table into balanced buckets and compact its files."""
        with self._held() as store:
            self._fill(_read_all_buckets(store).drop(BUCKET_COL), pieces, options)

    def _stage(
        self,
        df: DataFrame,
        layout: TableLayout,
        options: WriteOptions,
        scratch: ScratchSpace,
        known_count: int = 0,
    ) -> PreparedUpsert:
        """Materialize the input so that it is read before the lock is acquired and every retry sees the same rows."""

        def get_batch_size(input_count: int) -> int:
            return options.commit_rows or self._usual_portion(input_count, layout)

        order = layout.position()
        metrics = _staging_metrics(layout)
        staged = retrying(
            lambda _: stage_for_portions(
                df, known_count, order, get_batch_size(known_count), scratch, **metrics
            ),
            options,
        )
        return PreparedUpsert(
            staged, layout, get_batch_size(known_count or staged.count)
        )

    def _write(
        self,
        prepared: PreparedUpsert,
        rule: UpsertRule,
        options: WriteOptions,
        progress: ProgressCallback,
        scratch: ScratchSpace,
    ) -> int:
        """Validate all input rows, then commit them one batch at a time."""
        staged = prepared.staged
        layout = prepared.layout
        total = 0
        reject_null_keys(staged.measured, layout.keys)
        if not self.exists():
            self.create_if_absent(layout.schema)
        for batch in self.portions(
            staged,
            layout.position(),
            prepared.most_rows,
            scratch,
            **_staging_metrics(layout),
        ):
            applied_count, affected_buckets = retrying(
                lambda _: self._commit(batch, layout, rule, options), options
            )
            total += (
                batch.measured["copies"]
                if rule.overwrite == Overwrite.ALWAYS
                else applied_count
            )
            progress(total)
            retrying(
                lambda _: self._split_crowded(
                    affected_buckets if applied_count else (), options
                ),
                options,
            )
        return total

    def _usual_portion(self, input_count: int, layout: TableLayout) -> int:
        """Return the default batch size: one bucket of rows per core, or the key filter limit for a sparse change."""
        is_sparse = 4 * input_count < len(layout.numbers) * self._rows_per_piece
        return max(
            MOST_KEYS,
            (
                0
                if is_sparse
                else self.spark.sparkContext.defaultParallelism * self._rows_per_piece
            ),
        )

    def _commit(
        self,
        batch: StagedRows,
        expected_layout: TableLayout,
        rule: UpsertRule,
        options: WriteOptions,
    ) -> tuple[int, set[int]]:
        """Commit one batch and return the number of rows applied and the affected bucket IDs.

        A bucket that the batch alone would make oversized is split first, so that the rows are written only once.
        """
        with self._held() as store, scratch_space(self.spark) as scratch:
            if not store.layout.holds_rows_of(expected_layout):
                raise Refused(
                    f"{self.name} has meanwhile been created with other columns"
                )
            batch_stats = IncomingStats.of(batch, store.layout)
            if oversized_buckets := [
                bucket_id
                for bucket_id, count in batch_stats.counts.items()
                if count > 2 * self._rows_per_piece
            ]:
                incoming_df = store.layout.with_piece(batch.rows).where(
                    bucket_filter_sql(oversized_buckets)
                )
                store = self._split(store, oversized_buckets, options, incoming_df)
                batch_stats = IncomingStats.of(batch, store.layout)
            bucketed_batch = replace(batch, rows=store.layout.with_piece(batch.rows))
            return TableChange(
                store, bucketed_batch, batch_stats, options, scratch
            ).apply(rule), set(batch_stats.counts)

    def _split_crowded(
        self, affected_buckets: Collection[int], options: WriteOptions
    ) -> None:
        max_rows = 2 * self._rows_per_piece
        if not (
            candidates := BucketStore.open(self._folder).may_exceed(
                affected_buckets, max_rows
            )
        ):
            return
        with self._held() as store:
            counts_df = (
                store.read(set(candidates) & set(store.layout.numbers))
                .groupBy(BUCKET_COL)
                .count()
            )
            if oversized_buckets := [
                row[BUCKET_COL]
                for row in counts_df.where(F.col("count") > max_rows).collect()
            ]:
                self._split(store, oversized_buckets, options)

    def _split(
        self,
        pieces: BucketStore,
        bucket_ids: Collection[int],
        options: WriteOptions,
        incoming_df: DataFrame | None = None,
    ) -> BucketStore:
        positions_df = pieces.read(bucket_ids).select(*pieces.layout.position())
        if incoming_df is not None:
            positions_df = positions_df.union(
                incoming_df.select(*pieces.layout.position())
            )
        return pieces.split(
            key_quantiles(positions_df, self._pieces_for(positions_df)), options
        )

    def _fill(self, df: DataFrame, pieces: int | None, options: WriteOptions) -> None:
        """Write a complete new table in similarly sized buckets and publish it atomically."""
        layout = self._single_piece(df.schema)
        cuts = key_quantiles(
            df.select(*layout.position()), pieces or self._pieces_for(df)
        )
        layout = replace(layout, cuts=cuts, numbers=list(range(len(cuts) + 1)))
        bucketed_df = layout.with_piece(df.withColumn(KEY_COUNT_COL, F.lit(1)))
        with self._folder.replacement() as staging:
            new_store = BucketStore(staging, layout, self._holder.check_lease)
            metrics = new_store.write(
                rebalance_by_bucket(bucketed_df) if cuts else bucketed_df,
                options,
                **input_metrics(layout.keys),
            )
            reject_null_keys(metrics, layout.keys)
            new_store.save_layout()

    @contextmanager
    def _held(self) -> Iterator[BucketStore]:
        """Yield the bucket store under the writer lock, after recovering from any interrupted write."""
        with self.exclusive() as check_lease:
            store = replace(BucketStore.open(self._folder), check_lease=check_lease)
            store.recover()
            yield store

    def _settled[Listed](self, list_files: Callable[[BucketStore], Listed]) -> Listed:
        """List the files to read, acquiring the lock only if a file swap is in progress or was interrupted."""
        with suppress(AnalysisException):
            result = list_files(BucketStore.open(self._folder))
            if not is_swap_in_progress(self._folder):
                return result
        with self._held() as store:
            return list_files(store)

    def _layout_or_new(self, schema: StructType) -> TableLayout:
        if not self.exists():
            # Acquiring the lock restores a table whose replacement was interrupted.
            with self.exclusive():
                if not self.exists():
                    self._refuse_occupied_folder()
                    return self._single_piece(schema)
        return BucketStore.open(self._folder).layout

    def _single_piece(self, schema: StructType) -> TableLayout:
        names_by_lower = {name.lower(): name for name in schema.names}
        if BUCKET_COL in names_by_lower:
            raise Refused(f"A table cannot store a column named {BUCKET_COL}")
        if missing := [key for key in self.keys if key.lower() not in names_by_lower]:
            raise Refused(f"The input lacks the key column {', '.join(missing)}")
        return TableLayout(
            schema.toNullable(),
            [names_by_lower[key.lower()] for key in self.keys],
            [],
            [0],
        )

    def _pieces_for(self, df: DataFrame) -> int:
        return math.ceil(df.count() / self._rows_per_piece)

    def _refuse_occupied_folder(self) -> None:
        if self._folder.listing():
            raise Refused(f"Cannot create a table in {self.name}, which is not empty")

    def _declared_keys(self) -> list[str]:
        return BucketStore.open(self._folder).layout.keys if self.exists() else []


def _staging_metrics(layout: TableLayout) -> dict[str, Column]:
    key_bytes = F.sum(row_size_bytes(layout.schema[key] for key in layout.keys))
    return {
        "key_bytes": key_bytes,
        **input_metrics(layout.keys),
        **IncomingStats.measures(layout),
    }


def _read_all_buckets(pieces: BucketStore) -> DataFrame:
    return pieces.read(pieces.layout.numbers)
