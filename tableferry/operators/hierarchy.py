"""Traverse parent-child hierarchies in self-referencing tables.

Traversal uses pointer jumping: each iteration doubles the distance covered, so a depth of one million
takes twenty iterations. Only keys and counters are processed, never full rows. Dangling references,
cycles and heavily skewed parent keys are all supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.operators.joins import lookup_join, union_all
from tableferry.storage.scratch import ScratchSpace


def find_descendants(
    df: DataFrame, key: str, parent_key: str, is_start: Column, scratch: ScratchSpace
) -> DataFrame:
    """Return the start rows and all their descendants as ``key, start, hops``.

    ``start`` is the nearest start row at or above each row, and ``hops`` is the distance to it.
    """
    is_start_node = F.coalesce(is_start, F.lit(False))
    # `ahead` is the ancestor `hops` levels up; once `done` is true, it is the start row.
    state_df = df.where(is_start_node | column(parent_key).isNotNull()).select(
        column(key).alias("node"),
        F.when(is_start_node, column(key)).otherwise(column(parent_key)).alias("ahead"),
        F.when(is_start_node, 0).otherwise(1).cast("long").alias("hops"),
        is_start_node.alias("done"),
    )
    metrics = {"done": F.count_if("done")}
    staged = scratch.stage(state_df, **metrics)
    resolved_df = staged.rows.where("done")
    max_rows = staged.count
    # If an iteration resolves no rows, there are no deeper descendants; the rest can never reach a start row.
    while 0 < staged.measured["done"] < staged.count:
        pending_df = staged.rows.where("NOT done")
        pointers_df = resolved_df.union(pending_df).selectExpr(
            "node AS ahead", "struct(ahead, hops, done) AS further"
        )
        # The inner join drops rows whose ancestor chain ends without reaching a start row.
        advanced_df = lookup_join(
            pending_df, pointers_df, ["ahead"], "inner", ["node"], max_rows
        )
        state_df = advanced_df.selectExpr(
            "node", "further.ahead", "hops + further.hops AS hops", "further.done"
        )
        staged = scratch.stage(state_df, **metrics)
        resolved_df = resolved_df.union(staged.rows.where("done"))
    return resolved_df.select(
        F.col("node").alias(key),
        F.col("ahead").alias("start"),
        F.col("hops").cast("int"),
    )


def find_ancestors(
    df: DataFrame, key: str, parent_key: str, is_start: Column, scratch: ScratchSpace
) -> DataFrame:
    """Return the start rows and all their ancestors as ``key, hops``, using the shortest distance.

    A key referenced as a parent is included even if it has no row of its own.
    """
    # `ahead` is the ancestor `stride` levels up, and `hops` is known for all keys closer than `stride`.
    state_df = df.select(
        column(key).alias("node"),
        column(parent_key).alias("ahead"),
        F.when(is_start, 0).cast("long").alias("hops"),
    )
    metrics = {
        "reached": F.count("hops"),
        "climbing": F.expr("count_if(ahead IS NOT NULL AND hops IS NOT NULL)"),
    }
    staged = scratch.stage(
        state_df.where("ahead IS NOT NULL OR hops IS NOT NULL"), **metrics
    )
    stride, prev_reached = 1, 0
    while staged.measured["climbing"] and staged.measured["reached"] > prev_reached:
        edges_df = staged.rows.where("ahead IS NOT NULL")
        pointers_df = edges_df.selectExpr("node AS ahead", "ahead AS further")
        advanced_df = lookup_join(
            edges_df.drop("hops"),
            pointers_df,
            ["ahead"],
            "inner",
            ["node"],
            staged.count,
        )
        # Merge each key's new pointer, existing distance and propagated distances in a single aggregation.
        updates = [
            advanced_df.selectExpr("node", "further AS ahead", "NULL AS hops"),
            staged.rows.where("hops IS NOT NULL").selectExpr(
                "node", "NULL AS ahead", "hops"
            ),
            edges_df.where("hops IS NOT NULL").selectExpr(
                "ahead AS node", "NULL AS ahead", f"hops + {stride} AS hops"
            ),
        ]
        state_df = (
            union_all(updates)
            .groupBy("node")
            .agg(F.max("ahead").alias("ahead"), F.min("hops").alias("hops"))
        )
        stride = 2 * stride
        prev_reached = staged.measured["reached"]
        staged = scratch.stage(state_df, **metrics)
    return staged.rows.where("hops IS NOT NULL").select(
        F.col("node").alias(key), F.col("hops").cast("int")
    )


def compute_depths(
    df: DataFrame, key: str, parent_key: str, scratch: ScratchSpace
) -> DataFrame:
    """Return each row's depth and root as ``key, wave, root``, excluding cycles and their descendants.

    A row whose parent is null or missing from ``df`` is a root and has ``wave`` 0.
    """
    parents_df = df.select(
        column(key).alias(parent_key), F.lit(True).alias("_has_parent")
    )
    edges_df = lookup_join(
        df.select(column(key), column(parent_key)),
        parents_df,
        [parent_key],
        "left",
        [key],
        df.count(),
    )
    depths_df = find_descendants(
        edges_df, key, parent_key, F.col("_has_parent").isNull(), scratch
    )
    return depths_df.select(
        column(key), F.col("hops").alias("wave"), F.col("start").alias("root")
    )
