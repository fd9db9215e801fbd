"""Apply user-supplied Spark SQL filters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.functions.columns import quoted

CANDIDATES_NAME = "_candidates"


@dataclass(frozen=True)
class Filter:
    """The body of a ``WHERE`` clause and the tables available to its subqueries.

    The filtered DataFrame is aliased as ``view``, and ``tables`` exposes additional DataFrames by name.
    Catalog tables do not need to be listed. The text must be a predicate unless ``allow_clauses`` is
    set, so that an accidental ``LIMIT`` cannot truncate a copy. When set, the predicate may be followed
    by ``ORDER BY``, ``LIMIT``, ``UNION`` and so on. Like any SQL, filters are treated as trusted input.
    """

    text: str | None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    view: str = "source"
    allow_clauses: bool = False


FilterLike = Filter | str | None


def as_filter(where: FilterLike) -> Filter:
    return where if isinstance(where, Filter) else Filter(where)


def select_rows(
    df: DataFrame, where: FilterLike = None, candidates_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows that match the filter, with all columns. A blank filter matches every row.

    Syntax errors and unknown columns raise ``Refused`` before any job runs. Table aliases are scoped to
    the query, so concurrent jobs cannot see each other's. If ``candidates_df`` is given, it must contain
    every row that could match, and only its rows are evaluated. Subqueries still see all of ``df``.
    """
    where = as_filter(where)
    candidates_df = df if candidates_df is None else candidates_df
    if not (where.text or "").strip():
        return candidates_df
    dfs_by_alias = {**where.tables, where.view: df, CANDIDATES_NAME: candidates_df}
    dfs_by_placeholder = {
        f"frame{index}": table_df
        for index, table_df in enumerate(dfs_by_alias.values())
    }
    ctes = ", ".join(
        f"{_escape_braces(quoted(alias))} AS (SELECT * FROM {{{placeholder}}})"
        for alias, placeholder in zip(dfs_by_alias, dfs_by_placeholder)
    )
    condition = where.text if where.allow_clauses else f"(\n{where.text}\n)"
    query = _escape_braces(
        f"SELECT * FROM {CANDIDATES_NAME} AS {quoted(where.view)} WHERE {condition}"
    )
    try:
        return df.sparkSession.sql(f"WITH {ctes} {query}", **dfs_by_placeholder)
    except AnalysisException as error:
        raise Refused(f"Bad filter {where.text!r}: {summarise_error(error)}") from error


def parse_predicate(df: DataFrame, text: str) -> Column:
    """Parse a predicate into a nullable boolean column, raising ``Refused`` if it is invalid for ``df``."""
    select_rows(df, text)
    return F.expr(text)


def summarise_error(error: Exception) -> str:
    """Return the first line of a Spark error, omitting the query plan."""
    return str(error).strip().partition("\n")[0]


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
