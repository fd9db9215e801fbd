"""Partition pruning: find the files that a filter can match using only their partition directory names.

Spark prunes partitions only after it has a schema, which it infers from an arbitrary file. Choosing that file, and
validating the others against it, requires pruning first. The filter is therefore parsed by Spark but not resolved.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.operators.filters import Filter, summarise_error

# Plan nodes that can follow a filter without depending on any row it drops.
TRAILING_PLAN_NODES = {"GlobalLimit", "LocalLimit", "Offset", "Sort", "Project"}


def prune_files(
    files_df: DataFrame, partition_cols: Sequence[str], where: Filter
) -> DataFrame:
    """Drop the files that the filter excludes based on ``partition_cols``. Keep all files if pruning may be unsafe."""
    if not partition_cols or not (where.text or "").strip():
        return files_df
    spark = files_df.sparkSession
    aliased_df = files_df.alias(where.view)
    known_cols = {
        f"{prefix}{name}".lower()
        for name in partition_cols
        for prefix in ("", f"{where.view}.")
    }

    def build_partition_predicate(expr, negated: bool = False) -> Column:
        node_name = expr.nodeName()
        if node_name == "Not":
            return build_partition_predicate(expr.child(), not negated)
        if node_name in ("And", "Or"):
            left = build_partition_predicate(expr.left(), negated)
            right = build_partition_predicate(expr.right(), negated)
            return left & right if (node_name == "And") != negated else left | right
        leaves = expr.collectLeaves()
        if not all(
            _is_evaluable(leaves.apply(index), known_cols)
            for index in range(leaves.size())
        ):
            return F.lit(True)
        predicate = Column(
            getattr(spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils").column(
                expr
            )
        )
        if (
            not aliased_df.where(predicate)
            ._jdf.queryExecution()
            .analyzed()
            .deterministic()
        ):
            return F.lit(True)
        return ~predicate if negated else predicate

    try:
        plan = (
            spark._jsparkSession.sessionState()
            .sqlParser()
            .parsePlan(f"SELECT * FROM t AS t WHERE {where.text}")
        )
        while plan.nodeName() in TRAILING_PLAN_NODES:
            plan = plan.child()
        # A subquery on the view being filtered may read any partition.
        self_reference = re.search(
            rf"\bselect\b.*\b{re.escape(where.view)}\b(?!`?\s*\.)",
            where.text,
            re.I | re.S,
        )
        return (
            aliased_df.where(build_partition_predicate(plan.condition()))
            if plan.nodeName() == "Filter" and not self_reference
            else files_df
        )
    except AnalysisException as error:
        raise Refused(f"Bad filter {where.text!r}: {summarise_error(error)}") from error


def _is_evaluable(leaf, known_cols: set[str]) -> bool:
    """Return whether an expression leaf is a literal, a zero-argument function call or one of ``known_cols``."""
    if leaf.nodeName() == "UnresolvedAttribute":
        return leaf.nameParts().mkString(".").lower() in known_cols
    return leaf.nodeName() in ("Literal", "UnresolvedFunction")
