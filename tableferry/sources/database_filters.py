"""Collation-safe predicate pushdown for JDBC sources.

A database collation may ignore case, accents or trailing spaces, so text comparisons can differ from Spark's.
Identical strings are equal under any collation, however, so a pushed-down equality returns a superset of the
matching rows, and Spark drops the false positives when it reapplies the full filter.
Pushing down ``<>``, ``<`` or ``LIKE`` on text could lose rows, so those are evaluated only in Spark.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableferry.functions.columns import any_of, column
from tableferry.sources.jdbc import ColumnKind

# Comparison operators, keyed by the class name of the Spark data source filter.
COMPARISONS = {
    "EqualTo": operator.eq,
    "EqualNullSafe": lambda left, right: left.eqNullSafe(right),
    "GreaterThan": operator.gt,
    "GreaterThanOrEqual": operator.ge,
    "LessThan": operator.lt,
    "LessThanOrEqual": operator.le,
}
# Strings that every database interprets the same way in a literal and in a LIKE pattern, respectively.
SAFE_LITERAL_REGEX = re.compile(r"[^\\\x00]*")
SAFE_PATTERN_REGEX = re.compile(r"[\w .,:/@-]*")


def block_text_pushdown(scan_df: DataFrame) -> DataFrame:
    """Wrap text columns in a no-op expression so that Spark does not push down filters on them."""
    text_cols = _text_columns(scan_df)
    exprs = {
        name: F.concat(column(name), F.lit("")) if name in text_cols else column(name)
        for name in scan_df.columns
    }
    return scan_df.select(
        *[expr.alias(name, metadata={}) for name, expr in exprs.items()]
    )


def build_pushdown_condition(
    filtered_df: DataFrame, scan_df: DataFrame, kinds: Mapping[str, ColumnKind]
) -> Column:
    """Build a pushdown condition on ``scan_df`` that matches a superset of the rows ``filtered_df`` needs.

    The scan's filters are extracted from Spark's physical plan and relaxed until they are safe to push down.
    """
    relation = scan_df._jdf.queryExecution().analyzed().relation()
    text_cols = _text_columns(scan_df)

    def relax_filter(source_filter, negated: bool = False) -> Column:
        op = source_filter.productPrefix()
        if op == "Not":
            return relax_filter(source_filter.child(), not negated)
        if op in ("And", "Or"):
            left = relax_filter(source_filter.left(), negated)
            right = relax_filter(source_filter.right(), negated)
            return left & right if (op == "And") != negated else left | right
        if op not in ("IsNull", "IsNotNull", "In", *COMPARISONS):
            return F.lit(True)
        field = scan_df.schema[source_filter.attribute()]
        col = column(field.name)
        if op in ("IsNull", "IsNotNull"):
            return col.isNull() if (op == "IsNull") != negated else col.isNotNull()
        values = list(source_filter.values()) if op == "In" else [source_filter.value()]
        if field.name in text_cols:
            is_equality = (
                op in ("EqualTo", "EqualNullSafe", "In")
                and not negated
                and None not in values
            )
            return (
                _may_equal(col, values, kinds[field.name])
                if is_equality
                else F.lit(True)
            )
        literals = [F.lit(value).cast(field.dataType) for value in values]
        condition = (
            col.isin(literals) if op == "In" else COMPARISONS[op](col, *literals)
        )
        return ~condition if negated else condition

    leaves = _iter_scala_collection(
        filtered_df._jdf.queryExecution().sparkPlan().collectLeaves()
    )
    scans = [
        leaf
        for leaf in leaves
        if leaf.productPrefix() == "RowDataSourceScanExec"
        and leaf.relation() == relation
    ]
    filters = [
        reduce(
            operator.and_,
            map(relax_filter, _iter_scala_collection(s.filters())),
            F.lit(True),
        )
        for s in scans
    ]
    return any_of(filters) if filters else F.lit(True)


def _may_equal(col: Column, values: list[str], kind: ColumnKind) -> Column:
    if kind == ColumnKind.TEXT and all(map(SAFE_LITERAL_REGEX.fullmatch, values)):
        return col.isin(values)
    if kind == ColumnKind.LONG_TEXT and all(map(SAFE_PATTERN_REGEX.fullmatch, values)):
        return any_of(col.startswith(value) & col.endswith(value) for value in values)
    return F.lit(True)


def _text_columns(df: DataFrame) -> set[str]:
    return {field.name for field in df.schema if field.dataType == StringType()}


def _iter_scala_collection(scala_collection) -> Iterator:
    iterator = scala_collection.iterator()
    while iterator.hasNext():
        yield iterator.next()
