"""Single-pass estimates that shuffle only partial aggregates, regardless of input size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import column, columns
from tableferry.operators.filters import parse_predicate
from tableferry.plans.sketches import (
    MergeableAggregate,
    count_aggregate,
    tree_aggregate,
)

# Sketch and sample sizes, with their error bounds.
HLL_LG_CONFIG_K = 15  # 0.6% standard error
THETA_LG_NOM_ENTRIES = 16  # 0.4% of the union
MAX_TRACKED_ITEMS = 8192  # overestimates counts by at most 0.05% of the rows
SAMPLE_ROWS = 100_000  # selectivity estimates have a standard error below 0.2%


def estimate_key_cardinality(df: DataFrame, key: str, delivery_col: str) -> DataFrame:
    """Return ``row_count`` and the estimated distinct and cumulative distinct key counts per delivery."""
    sketch = MergeableAggregate(
        F.hll_sketch_agg(column(key), HLL_LG_CONFIG_K), F.hll_union_agg
    )
    sketches_df = tree_aggregate(
        df, [delivery_col], row_count=count_aggregate(F.lit(1)), sketch=sketch
    )
    # The unpartitioned window only processes one sketch per delivery.
    cumulative_window = Window.orderBy(column(delivery_col)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches_df.select(
        column(delivery_col),
        "row_count",
        F.hll_sketch_estimate("sketch").alias("keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "keys_so_far"
        ),
    )


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find values that account for at least ``min_fraction`` of a column's non-null rows.

    All ``key_cols`` must have the same type. Returns ``key_column, key_value, est_rows, total_rows``.
    The threshold is 75% of ``min_fraction``, so sketch error may include a slightly rarer value but
    never excludes a hot key.
    """
    values_df = df.unpivot([], columns(key_cols), "key_column", "value").where(
        F.col("value").isNotNull()
    )
    max_tracked = F.lit(max(MAX_TRACKED_ITEMS, int(64 / min_fraction)))
    sketch = MergeableAggregate(
        F.call_function("approx_top_k_accumulate", F.col("value"), max_tracked),
        lambda sketches: F.call_function("approx_top_k_combine", sketches, max_tracked),
    )
    sketches_df = tree_aggregate(
        values_df, ["key_column"], sketch=sketch, total_rows=count_aggregate(F.lit(1))
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_fraction))
    )
    top_k_df = sketches_df.select(
        "key_column", F.inline(top_k).alias("key_value", "est_rows"), "total_rows"
    )
    return top_k_df.where(
        F.col("est_rows") >= 0.75 * min_fraction * F.col("total_rows")
    )


def compute_row_size_stats(
    df: DataFrame,
    row_size: Column,
    delivery_col: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return ``row_count, total_bytes, max_bytes`` and the row size percentiles per delivery.

    Row sizes have low cardinality regardless of the row count, so an exact histogram is as cheap
    as a sketch.
    """
    histogram_df = df.groupBy(column(delivery_col), row_size.alias("size")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    delivery_window = Window.partitionBy(column(delivery_col))
    cumulative_df = histogram_df.withColumns(
        {
            "up_to": F.sum("rows").over(delivery_window.orderBy("size")),
            "row_count": F.sum("rows").over(delivery_window),
        }
    )

    def size_at_percentile(percentile: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("up_to") >= percentile * F.col("row_count"), F.col("size")
            )
        )

    return cumulative_df.groupBy(column(delivery_col), "row_count").agg(
        F.sum(F.col("size") * F.col("rows")).alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        *[
            size_at_percentile(percentile).alias(f"p{percentile}_bytes")
            for percentile in percentiles
        ],
    )


def estimate_filter_counts(
    df: DataFrame,
    keys: Sequence[str],
    filters: Mapping[str, str],
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Estimate how many rows match each named SQL predicate, as ``filter_name, table_rows, est_rows``.

    All predicates are evaluated on one sample of about ``sample_rows`` rows. Sampling by key hash
    makes the sample uniform across the table and independent of the file layout.
    """
    table_rows = df.count()
    num_buckets = max(1, table_rows // sample_rows)
    sample_df = df.where(F.pmod(F.xxhash64(*columns(keys)), F.lit(num_buckets)) == 0)

    def estimate_count(name: str, predicate: str) -> Column:
        selectivity = F.count_if(parse_predicate(df, predicate)) / F.greatest(
            F.count(F.lit(1)), F.lit(1)
        )
        return F.struct(
            F.lit(name).alias("filter_name"),
            F.lit(table_rows).cast("long").alias("table_rows"),
            F.round(selectivity * table_rows).cast("long").alias("est_rows"),
        )

    estimates = F.array(
        *[estimate_count(name, predicate) for name, predicate in filters.items()]
    )
    return sample_df.agg(estimates.alias("estimates")).select(F.inline("estimates"))


def build_key_sketch(df: DataFrame, key: str) -> DataFrame:
    """Build a Theta sketch of the keys as one ``row_count, sketch`` row for :func:`estimate_upsert_counts`."""
    sketch_agg = F.theta_sketch_agg(column(key), THETA_LG_NOM_ENTRIES)
    sketch = MergeableAggregate(
        sketch_agg, lambda sketches: F.theta_union_agg(sketches, THETA_LG_NOM_ENTRIES)
    )
    return tree_aggregate(df, row_count=count_aggregate(F.lit(1)), sketch=sketch)


def estimate_upsert_counts(
    source_sketch_df: DataFrame, target_sketch_df: DataFrame
) -> DataFrame:
    """Return ``stored_rows, est_updates, est_inserts, est_final_rows`` from the source and target key sketches."""
    union_df = source_sketch_df.select(F.col("sketch").alias("arriving")).unionByName(
        target_sketch_df.select(
            F.col("sketch").alias("held"), F.col("row_count").alias("stored_rows")
        ),
        allowMissingColumns=True,
    )
    sketches_df = union_df.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in union_df.columns]
    )
    inserts = F.theta_sketch_estimate(F.theta_difference("arriving", "held"))
    return sketches_df.select(
        "stored_rows",
        F.theta_sketch_estimate(F.theta_intersection("arriving", "held")).alias(
            "est_updates"
        ),
        inserts.alias("est_inserts"),
        (F.col("stored_rows") + inserts).alias("est_final_rows"),
    )
