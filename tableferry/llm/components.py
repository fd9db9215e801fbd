"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.operators.joins import lookup_join
from tableferry.storage.scratch import ScratchSpace, StagedRows


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> StagedRows:
    """Map each ``node`` to ``root``, the smallest node in its component. Edges must be distinct, with ``low`` < ``high``.

    Each component converges to a star in a number of iterations logarithmic in its size, and the edge count
    never grows. Every iteration is materialised to scratch storage. Edges of high-degree nodes are salted in
    the root lookup join to avoid skew.
    """
    while True:
        edges_df = scratch.stage(edges_df).rows
        symmetric_edges_df = edges_df.selectExpr(
            "stack(2, low, high, high, low) AS (node, other)"
        )
        nodes = symmetric_edges_df.groupBy("node").agg(
            F.least(F.min("other"), "node").alias("root"), F.count("*").alias("degree")
        )
        nodes = scratch.stage(
            nodes,
            unsettled=F.count_if(
                (F.col("root") < F.col("node")) & (F.col("degree") > 1)
            ),
        )
        roots_df = nodes.rows.drop("degree")
        if not nodes.measured["unsettled"]:
            return StagedRows(roots_df, nodes.count, {})

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star_df = lookup_join(
            edges_df.withColumnRenamed("low", "node"),
            roots_df,
            ["node"],
            "inner",
            ["high"],
            nodes.count,
        )
        large_star_df = large_star_df.select(
            F.col("root").alias("low"), "high"
        ).distinct()
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbour = F.min("low").over(Window.partitionBy("high"))
        other_endpoint = F.when(F.col("low") == min_neighbour, F.col("high")).otherwise(
            F.col("low")
        )
        edges_df = large_star_df.select(
            min_neighbour.alias("low"), other_endpoint.alias("high")
        ).distinct()
