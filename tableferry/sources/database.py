"""SQL database tables accessed through JDBC."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.errors import Refused
from tableferry.functions.columns import any_of, column, columns, quoted
from tableferry.operators.filters import FilterLike, select_rows
from tableferry.operators.upsert import (
    KEY_COUNT_COL,
    conform_to_schema,
    deduplicate_by_key,
    writable_fields,
)
from tableferry.options import Overwrite, UpsertRule, WriteOptions
from tableferry.progress import ProgressCallback, unreported
from tableferry.retry import retrying
from tableferry.sources.database_filters import (
    build_pushdown_condition,
    block_text_pushdown,
)
from tableferry.sources.database_ranges import RangePlanner
from tableferry.sources.database_writer import (
    BatchWriter,
    RowBatch,
    insert_all,
    assign_batches,
    stage_rows,
)
from tableferry.sources.jdbc import ALWAYS_TRUE_SQL, Database, ColumnKind
from tableferry.sources.key_order import Boundary, KeyOrder, key_ranges
from tableferry.sources.table import (
    RANGE_NO_COL,
    Table,
    input_metrics,
    split_table_path,
    reject_null_keys,
)
from tableferry.storage.scratch import ScratchSpace, StagedRows, scratch_space

# Spark creates unbounded text columns by default, which databases cannot index. Text key columns in a
# new table use this length, or the length of their longest value if that is greater.
TEXT_KEY_LENGTH = 1024
# Maximum number of columns used to range-partition a keyless table.
MAX_SPLIT_COLUMNS = 16
ORDERED_KINDS = (ColumnKind.WHOLE_NUMBER, ColumnKind.EXACT_VALUE, ColumnKind.TEXT)


class DatabaseTable(Table):
    """The table ``name`` in the database at ``url``.

    ``properties`` are passed to every connection and to Spark's JDBC source, and are never logged. Reads
    and writes use up to ``num_connections`` connections. Upserts require the standard ``MERGE`` statement
    and permission to create staging tables in the same schema. If concurrent writers update the same keys,
    set the ``isolationLevel`` property to a level at which ``MERGE`` cannot cause lost updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        keys: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
        num_connections: int = 8,
    ):
        super().__init__(spark, name, keys)
        self._levels = split_table_path(name)
        self._database = Database(spark, url, properties or {}, num_connections)

    def exists(self) -> bool:
        return self._database.column_kinds(self._sql_name) is not None

    def read(self) -> DataFrame:
        """Read all rows over parallel connections, partitioned at the boundaries from :meth:`key_cuts`."""
        return self._read(
            self._sql_name, self._conditions(self.key_cuts(self._database.connections))
        )

    def select(
        self,
        where: FilterLike,
        num_ranges: int | None = None,
        metrics: Observation | None = None,
    ) -> DataFrame:
        """See :meth:`Table.select`. Safe predicates, including text equality, are pushed down to the database.

        Spark reapplies the full filter, so text is compared exactly regardless of the database's collation.
        Once the result has been written, ``rows`` in ``metrics`` is the number of rows fetched from the database.
        """
        predicates = self._conditions(
            self.key_cuts(num_ranges or self._database.connections)
        )
        return self._selected(self._sql_name, predicates, where, metrics)

    def select_between(
        self, start: Boundary | None, end: Boundary | None, where: FilterLike
    ) -> DataFrame:
        """See :meth:`Table.select_between`. The range is split further so that it is read over all connections."""
        range_filter = self._order().between(start, end)
        predicates = self._conditions(
            self._planner().cuts(self._database.connections, range_filter)
        )
        return self._selected(
            self._sql_name,
            [f"{range_filter} AND {predicate}" for predicate in predicates],
            where,
        )

    def key_cuts(self, num_ranges: int, by: Sequence[str] = ()) -> list[Boundary]:
        """See :meth:`Table.key_cuts`. Boundaries follow the database's sort order for ``by``, or the key by default.

        A keyless table is split on all columns that the database can compare, so duplicate rows share a range.
        """
        return self._planner(by).cuts(num_ranges)

    def range_scans(self, boundaries: Sequence[Boundary]) -> list[DataFrame]:
        return [
            self._read(self._sql_name, [predicate])
            for predicate in self._conditions(boundaries)
        ]

    def read_ranges(self, num_ranges: int, by: Sequence[str] = ()) -> DataFrame:
        """See :meth:`Table.read_ranges`. Range boundaries come from :meth:`key_cuts`, with nulls sorted first."""
        df = self._read(
            self._sql_name, self._conditions(self.key_cuts(num_ranges, by), by)
        )
        return df.withColumn(RANGE_NO_COL, F.spark_partition_id())

    def create(
        self, df: DataFrame, options: WriteOptions = WriteOptions()
    ) -> DatabaseTable:
        """Create the table with its primary key and load ``df``, which must have unique keys."""
        with scratch_space(self.spark) as scratch:
            staged = self._checked(
                df.withColumn(KEY_COUNT_COL, F.lit(1)), options, scratch
            )
            df = staged.rows.select(*columns(df.columns))
            self._create_empty(df)
            keys = self.keys
            nullable_kinds = {
                kind for name, kind in self._kinds().items() if name not in keys
            }
            if (
                self._database.takes_null_varchars
                or ColumnKind.TEXT not in nullable_kinds
            ):
                insert_all(
                    self._database,
                    staged,
                    self._sql_name,
                    lambda: self.read().select(*columns(keys)),
                    options,
                )
            else:
                self.upsert(df, options=options)
        return self

    def upsert(
        self,
        df: DataFrame,
        rule: UpsertRule = UpsertRule(),
        options: WriteOptions = WriteOptions(),
        progress: ProgressCallback = unreported,
    ) -> int:
        """See :meth:`Table.upsert`. If the table does not exist, it is created from the input.

        The entire input is validated, deduplicated by key and split into size-limited batches before
        :mod:`.database_writer` writes it. If a batch fails permanently, committed batches are not rolled back and
        :class:`Incomplete` is raised. Rows are staged in the database all at once, or in chunks of
        ``options.commit_rows``; a batch that spans a chunk boundary is committed in two parts.
        """

        def commit(
            batch: RowBatch, attempt: int, transaction: Callable[[], int]
        ) -> int:
            affected_rows = self.commit_batch(batch, attempt, transaction)
            return batch.copies if rule.overwrite == Overwrite.ALWAYS else affected_rows

        progress(0)
        is_new = not self.exists()
        schema = (
            StructType(writable_fields(df, rule))
            if is_new
            else self._read(self._sql_name).schema
        )
        output_df = self._outgoing(conform_to_schema(df, schema, self.keys, rule), rule)
        col_names = output_df.drop(KEY_COUNT_COL).columns
        with scratch_space(self.spark) as scratch:
            staged = self._checked(assign_batches(output_df, options), options, scratch)
            if is_new:
                self._create_empty(staged.rows.select(*columns(col_names)))
            build_sql = self._statement(col_names, rule)
            database = self._database
            needs_table = bool(self.keys) and not database.merges_from_queries
            writer = BatchWriter(
                database,
                self._sql_name,
                col_names,
                build_sql,
                needs_table,
                self._side_table,
                options,
            )
            chunks = self.portions(
                staged, (), options.commit_rows or staged.count, scratch
            )
            # Size every chunk's requests from the widest rows in the entire input.
            chunks_with_metrics = (
                replace(chunk, measured=staged.measured) for chunk in chunks
            )
            return writer.run(chunks_with_metrics, commit, progress, scratch)

    def commit_batch(
        self, batch: RowBatch, attempt: int, transaction: Callable[[], int]
    ) -> int:
        """Run one attempt of a batch's transaction. ``attempt`` is 1-based. Override to add throttling or tracing."""
        return transaction()

    @contextmanager
    def snapshot(self, where: FilterLike = None) -> Iterator[DataFrame]:
        """See :meth:`Table.snapshot`.

        Parallel connections would each see the table at a different point in time. For a consistent read, the
        table is first copied in one serializable statement, and the copy is read while the original keeps changing.
        """
        boundaries = retrying(
            lambda _: self.key_cuts(self._database.connections), WriteOptions()
        )
        query = f"SELECT * FROM {self._sql_name}"
        with self._database.temporary_table(
            self._side_table("snapshot"), f"AS {query} WITH NO DATA"
        ) as copy:
            retrying(
                lambda _: self.execute(
                    f"INSERT INTO {copy} {query}", isolation="SERIALIZABLE"
                ),
                WriteOptions(),
            )
            self._add_primary_key(copy, self._declared_keys())
            yield self._selected(copy, self._conditions(boundaries), where)

    def execute(self, *statements: str, isolation: str | None = None) -> int:
        """Run SQL statements in one transaction and return the number of affected rows."""
        return self._database.execute(*statements, isolation=isolation)

    def _planner(self, by: Sequence[str] = ()) -> RangePlanner:
        kinds = self._kinds()
        pk_cols = self._declared_keys()
        matches_index = (
            key == term and kinds[key] in ORDERED_KINDS
            for key, term in zip(pk_cols, by or pk_cols)
        )
        indexed_terms = sum(itertools.takewhile(bool, matches_index))
        is_keyless = not (by or pk_cols or self._given_keys)
        return RangePlanner(
            self._database, self._sql_name, self._order(by), indexed_terms, is_keyless
        )

    def _order(self, by: Sequence[str] = ()) -> KeyOrder:
        pk_cols = self._declared_keys()
        quote = self._database.column
        if by or pk_cols or self._given_keys:
            terms = list(map(quote, by or self.keys))
        else:
            kinds = self._kinds()
            terms = [
                quote(name) for name, kind in kinds.items() if kind in ORDERED_KINDS
            ]
            terms += [
                f"LENGTH({quote(name)})"
                for name, kind in kinds.items()
                if kind == ColumnKind.LONG_TEXT
            ]
            terms = terms[:MAX_SPLIT_COLUMNS]
        return KeyOrder(terms, frozenset(terms) - set(map(quote, pk_cols)))

    def _conditions(
        self, bounds: Sequence[Boundary], by: Sequence[str] = ()
    ) -> list[str]:
        return (
            list(itertools.starmap(self._order(by).between, key_ranges(bounds)))
            if bounds
            else [ALWAYS_TRUE_SQL]
        )

    def _read(
        self, table: str, predicates: Sequence[str] = (ALWAYS_TRUE_SQL,)
    ) -> DataFrame:
        return block_text_pushdown(self._database.read(table, predicates))

    def _selected(
        self,
        table: str,
        predicates: Sequence[str],
        where: FilterLike,
        metrics: Observation | None = None,
    ) -> DataFrame:
        full_df = self._read(table, predicates)
        scan_df = self._database.read(table, predicates)
        pushed_df = scan_df.where(
            build_pushdown_condition(
                select_rows(full_df, where, scan_df), scan_df, self._kinds()
            )
        )
        # The observation also stops Spark from combining the two filters and optimising the second away.
        observed_df = pushed_df.observe(
            metrics or f"fetched-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows")
        )
        return select_rows(full_df, where, block_text_pushdown(observed_df))

    def _outgoing(self, conformed_df: DataFrame, rule: UpsertRule) -> DataFrame:
        """Return the deduplicated rows with ``KEY_COUNT_COL``. Writing in key order makes deadlocks unlikely."""
        return deduplicate_by_key(conformed_df, self.keys, rule).sortWithinPartitions(
            *columns(self.keys)
        )

    def _checked(
        self, df: DataFrame, options: WriteOptions, scratch: ScratchSpace
    ) -> StagedRows:
        staged = stage_rows(df, options, scratch, **input_metrics(self.keys))
        reject_null_keys(staged.measured, self.keys)
        self._refuse_ambiguous_times(staged.rows)
        return staged

    def _statement(
        self, col_names: Sequence[str], rule: UpsertRule
    ) -> Callable[[str], str]:
        """Return a function that builds the ``MERGE`` statement for a source with these columns."""
        all_cols, keys = (
            [self._database.column(name) for name in names]
            for names in (col_names, self.keys)
        )
        clauses = ["ON " + " AND ".join(f"t.{key} = s.{key}" for key in keys)]
        updates = ", ".join(
            f"{name} = s.{name}" for name in all_cols if name not in keys
        )
        if updates and rule.overwrite == Overwrite.ALWAYS:
            clauses.append(f"WHEN MATCHED THEN UPDATE SET {updates}")
        elif updates and rule.overwrite == Overwrite.IF_NEWER:
            version_col = self._database.column(rule.order_by[0])
            is_newer = f"(t.{version_col} IS NULL OR s.{version_col} > t.{version_col})"
            clauses.append(f"WHEN MATCHED AND {is_newer} THEN UPDATE SET {updates}")
        values = ", ".join(f"s.{name}" for name in all_cols)
        clauses.append(
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(all_cols)}) VALUES ({values})"
        )
        return (
            lambda source: f"MERGE INTO {self._sql_name} t USING {source} s {' '.join(clauses)}"
        )

    def _refuse_ambiguous_times(self, df: DataFrame) -> None:
        """Reject timestamps made ambiguous by DST, since JDBC writes timezone-naive columns in the JVM's time zone."""
        jvm_tz = self.spark._jvm.java.util.TimeZone.getDefault()
        if not jvm_tz.observesDaylightTime():
            return
        ntz_names = set(df.columns)
        if self.exists():
            target_schema = self._database.read(
                self._sql_name, preferTimestampNTZ="true"
            ).schema
            ntz_names = {
                field.name
                for field in target_schema
                if field.dataType == TimestampNTZType()
            }
        dst_offset = F.make_dt_interval(secs=F.lit(jvm_tz.getDSTSavings() // 1000))
        ts_cols = [
            column(f.name)
            for f in df.schema
            if f.name in ntz_names and f.dataType == TimestampType()
        ]
        to_local = partial(F.from_utc_timestamp, tz=jvm_tz.getID())
        if not df.where(
            any_of(to_local(ts) == to_local(ts + dst_offset) for ts in ts_cols)
        ).isEmpty():
            raise Refused(
                f"Some times would come back an hour late in {jvm_tz.getID()}; run the JVMs in UTC"
            )

    def _create_empty(self, df: DataFrame) -> None:
        keys = {key.lower() for key in self.keys}
        fields = [
            StructField(f.name, f.dataType, f.name.lower() not in keys)
            for f in df.schema
        ]
        text_keys = [f for f in fields if not f.nullable and f.dataType == StringType()]
        jdbc_options = {}
        if text_keys and "createTableColumnTypes" not in self._database.properties:
            max_lengths = df.agg(
                *[F.max(F.octet_length(column(key.name))) for key in text_keys]
            ).first()
            lengths = (max(length or 0, TEXT_KEY_LENGTH) for length in max_lengths)
            col_types = ", ".join(
                f"{quoted(key.name)} VARCHAR({length})"
                for key, length in zip(text_keys, lengths)
            )
            jdbc_options["createTableColumnTypes"] = col_types
        empty_df = self.spark.createDataFrame([], StructType(fields)).limit(0)
        self._database.write(empty_df, self._sql_name, "errorifexists", **jdbc_options)
        self._add_primary_key(self._sql_name, self.keys)

    def _add_primary_key(self, table: str, keys: Sequence[str]) -> None:
        if keys:
            self.execute(
                f"ALTER TABLE {table} ADD PRIMARY KEY ({', '.join(map(self._database.column, keys))})"
            )

    def _side_table(self, prefix: str) -> str:
        return self._database.table(
            [*self._levels[:-1], f"{prefix}_{uuid.uuid4().hex[:16]}"]
        )

    def _kinds(self) -> dict[str, ColumnKind]:
        kinds = self._database.column_kinds(self._sql_name)
        if kinds is None:
            raise Refused(
                f"The database has no table {self.name} that this login can read"
            )
        return kinds

    def _declared_keys(self) -> list[str]:
        return self._database.primary_key(self._levels)

    @cached_property
    def _sql_name(self) -> str:
        return self._database.table(self._levels)


class KeylessTable(DatabaseTable):
    """A database table without a key, such as a log, that may contain duplicate rows.

    An import inserts only the missing rows (``EXCEPT ALL``), so each row's final count is the greater of its counts
    in the input and the table. An empty table becomes an exact copy, and an interrupted import can be completed by
    rerunning it. The returned total is the number of rows inserted.
    """

    @property
    def keys(self) -> list[str]:
        if self._declared_keys() or self._given_keys:
            raise Refused(f"{self.name} has a key, so its rows cannot repeat")
        return []

    def create(
        self, df: DataFrame, options: WriteOptions = WriteOptions()
    ) -> KeylessTable:
        """Create the table and load ``df``."""
        self._create_empty(df)
        self.upsert(df, options=options)
        return self

    def _outgoing(self, conformed_df: DataFrame, rule: UpsertRule) -> DataFrame:
        if rule.order_by or rule.overwrite != Overwrite.ALWAYS:
            raise Refused(f"{self.name} has no key, so no row can win over another")
        write_cols = columns(
            field.name for field in writable_fields(conformed_df, rule)
        )
        df = conformed_df.select(*write_cols)
        if self.exists() and self._database.first_row(
            f"SELECT 1 FROM {self._sql_name} FETCH FIRST 1 ROWS ONLY"
        ):
            df = df.exceptAll(self.read().select(*write_cols))
        return df.withColumn(KEY_COUNT_COL, F.lit(1))

    def _statement(
        self, col_names: Sequence[str], rule: UpsertRule
    ) -> Callable[[str], str]:
        col_list = ", ".join(map(self._database.column, col_names))
        return (
            lambda source: f"INSERT INTO {self._sql_name} ({col_list}) SELECT {col_list} FROM {source} s"
        )
