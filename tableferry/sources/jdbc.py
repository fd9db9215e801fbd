"""Run statements, reads and writes against a SQL database using shared JDBC connection settings.

Row data always moves directly between the executors and the database. The driver opens its own connections
only to run statements.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from decimal import Decimal
from enum import Enum
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tableferry.options import WriteOptions
from tableferry.retry import is_transient, retrying

SIMPLE_IDENTIFIER_REGEX = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
ALWAYS_TRUE_SQL = "1 = 1"


class ColumnKind(Enum):
    """Column categories by the SQL operations they support, each listing its ``java.sql.JDBCType`` names."""

    WHOLE_NUMBER = ("TINYINT", "SMALLINT", "INTEGER", "BIGINT")
    EXACT_VALUE = ("NUMERIC", "DECIMAL", "DATE", "TIMESTAMP")
    TEXT = ("CHAR", "VARCHAR", "NCHAR", "NVARCHAR")
    # Many databases can neither compare nor sort these types.
    LONG_TEXT = ("LONGVARCHAR", "LONGNVARCHAR", "CLOB", "NCLOB")
    OTHER = ()


class Database:
    """JDBC client for ``url``, limited to ``max_connections`` connections. ``properties`` are never logged."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        max_connections: int,
    ):
        self.spark = spark
        self.connections = max_connections
        self.properties = {"fetchsize": "10000", **properties}
        self._url = url

    @property
    def merges_from_queries(self) -> bool:
        """Whether the source of a ``MERGE`` can be a subquery. Derby accepts only a table."""
        return not self._url.startswith("jdbc:derby:")

    @property
    def takes_null_varchars(self) -> bool:
        """Whether Spark can insert a null into a ``VARCHAR``. Spark binds it as a ``CLOB``, which Derby rejects."""
        return not self._url.startswith("jdbc:derby:")

    def column(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    def table(self, name_parts: Sequence[str]) -> str:
        """Build a qualified table name. Simple identifiers stay unquoted so the database's case folding applies."""
        return ".".join(
            part if SIMPLE_IDENTIFIER_REGEX.fullmatch(part) else self.column(part)
            for part in name_parts
        )

    def literal(self, value: object) -> str | None:
        if isinstance(value, Decimal):
            return f"{value:f}"
        return None if value is None else str(self._dialect.compileValue(value))

    def read(
        self,
        table: str,
        predicates: Sequence[str] = (ALWAYS_TRUE_SQL,),
        **settings: str,
    ) -> DataFrame:
        """Read the table with one partition, and therefore one connection, per predicate."""
        properties = self.properties | settings
        return self.spark.read.jdbc(
            self._url, table, predicates=list(predicates), properties=properties
        )

    def write(self, rows: DataFrame, table: str, mode: str, **settings: str) -> None:
        """Write ``rows`` in a single Spark job, with one transaction per task."""
        rows.write.jdbc(
            self._url,
            table,
            mode,
            {"numPartitions": str(self.connections), **self.properties, **settings},
        )

    def execute(self, *statements: str, isolation: str | None = None) -> int:
        """Run statements in one transaction and return the number of affected rows."""
        with closing(LazyConnection(self)) as conn, conn.transaction(isolation):
            return sum(map(conn.update, statements))

    def first_row(self, query: str) -> list:
        with closing(LazyConnection(self)) as conn:
            return conn.first_row(query)

    def column_kinds(self, table: str) -> dict[str, ColumnKind] | None:
        """Return the kind of each column, or ``None`` if the table is missing or not readable by this user."""
        with closing(self.connect()) as connection:
            try:
                empty_result = connection.createStatement().executeQuery(
                    f"SELECT * FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                if is_transient(error):
                    raise
                return None
            metadata = empty_result.getMetaData()
            sql_types = self.spark._jvm.java.sql.Types
            ordinals = range(1, metadata.getColumnCount() + 1)
            kind_by_type = {
                getattr(sql_types, name): kind
                for kind in ColumnKind
                for name in kind.value
            }
            return {
                metadata.getColumnLabel(i): kind_by_type.get(
                    metadata.getColumnType(i), ColumnKind.OTHER
                )
                for i in ordinals
            }

    def primary_key(self, name_parts: Sequence[str]) -> list[str]:
        with closing(self.connect()) as connection:
            metadata = connection.getMetaData()
            fold_case = str
            if metadata.storesUpperCaseIdentifiers():
                fold_case = str.upper
            elif metadata.storesLowerCaseIdentifiers():
                fold_case = str.lower
            name_parts = [
                fold_case(part) if SIMPLE_IDENTIFIER_REGEX.fullmatch(part) else part
                for part in name_parts
            ]
            schema_name = (
                name_parts[-2] if len(name_parts) > 1 else connection.getSchema()
            )
            result_set = metadata.getPrimaryKeys(None, schema_name, name_parts[-1])
            key_cols = {}
            while result_set.next():
                key_cols[result_set.getInt("KEY_SEQ")] = result_set.getString(
                    "COLUMN_NAME"
                )
        return [key_cols[ordinal] for ordinal in sorted(key_cols)]

    @contextmanager
    def temporary_table(self, name: str, definition: str) -> Iterator[str]:
        """Create a table and drop it on exit. Both are retried, as concurrent DDL can deadlock on the catalog."""
        retry_options = WriteOptions(retries=5)
        retrying(
            lambda _: self.execute(f"CREATE TABLE {name} {definition}"), retry_options
        )
        try:
            yield name
        finally:
            retrying(lambda _: self.execute(f"DROP TABLE {name}"), retry_options)

    def connect(self):
        """Open a JDBC connection the same way Spark does for its tasks."""
        return self._connector.apply(-1)

    @cached_property
    def _connector(self):
        jvm = self.spark._jvm
        options_class = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        # JDBCOptions requires a table name, even though opening a connection does not use it.
        jdbc_options = options_class(
            self._url, "unused", jvm.PythonUtils.toScalaMap(self.properties)
        )
        return self._dialect.createConnectionFactory(jdbc_options)

    @cached_property
    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self._url
        )


class LazyConnection:
    """A connection for a single thread, opened on first use and reopened after a failed transaction."""

    def __init__(self, database: Database):
        self._database = database
        self._open = None

    def close(self) -> None:
        connection, self._open = self._open, None
        if connection is not None:
            with suppress(Py4JJavaError), closing(connection):
                connection.rollback()

    @contextmanager
    def transaction(self, isolation: str | None = None) -> Iterator[None]:
        """Commit the block's statements atomically, rolling back on error."""
        try:
            if isolation and isolation != "NONE":
                connection_class = self._database.spark._jvm.java.sql.Connection
                self._connection.setTransactionIsolation(
                    getattr(connection_class, f"TRANSACTION_{isolation}")
                )
            yield
            self._connection.commit()
        except BaseException:
            self.close()
            raise

    def update(self, sql: str) -> int:
        with closing(self._connection.createStatement()) as statement:
            return statement.executeUpdate(sql)

    def first_row(self, query: str) -> list:
        """Return the values of the query's first row, or an empty list if there are no rows."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(query)
            return _row_values(result_set) if result_set.next() else []

    def chosen_rows(
        self, query: str, select_indices: Callable[[int], Iterable[int]]
    ) -> list[list]:
        """Return the rows of a small result set at the zero-based indices given by ``select_indices(row_count)``."""
        result_set_class = self._database.spark._jvm.java.sql.ResultSet
        scrollable_statement = self._connection.createStatement(
            result_set_class.TYPE_SCROLL_INSENSITIVE, result_set_class.CONCUR_READ_ONLY
        )
        with closing(scrollable_statement) as statement:
            result_set = statement.executeQuery(query)
            indices = select_indices(result_set.getRow()) if result_set.last() else ()
            return [
                _row_values(result_set)
                for index in indices
                if result_set.absolute(index + 1)
            ]

    @property
    def _connection(self):
        if self._open is None:
            self._open = self._database.connect()
            self._open.setAutoCommit(False)
        return self._open


def _row_values(result_set) -> list:
    return [
        result_set.getObject(index + 1)
        for index in range(result_set.getMetaData().getColumnCount())
    ]
