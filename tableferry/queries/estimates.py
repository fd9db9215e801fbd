"""Low-cost profiling of input data for transfer planning. Most results are approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.plans import estimates
from tableferry.plans.splits import compute_split_points
from tableferry.queries.batches import stored_row_size
from tableferry.queries.common import ACTIVE, CUTOFF_FILTER, load

CANDIDATE_FILTERS = {
    "active": ACTIVE,
    "until_cutoff": CUTOFF_FILTER,
    "one_tenant": "tenant_id = 1007",
    "no_note": "note IS NULL",
}


def plan_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 63 boundary ids that split landing_rows into 64 similarly sized ranges, without sorting."""
    split_points_df = compute_split_points(
        load(spark, data_dir, "landing_rows"), F.col("id"), 64
    )
    return split_points_df.withColumnRenamed("boundary", "boundary_id")


def estimate_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct id count for each daily delivery, both per day and cumulatively."""
    cardinality_df = estimates.estimate_key_cardinality(
        load(spark, data_dir, "landing_rows"), "id", "drop_day"
    )
    return cardinality_df.withColumnsRenamed(
        {"keys": "day_ids", "keys_so_far": "ids_so_far"}
    )


def estimate_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids and tenants with at least 1% of landing_rows, which would overload a single writer."""
    return estimates.find_hot_keys(
        load(spark, data_dir, "landing_rows"), ["id", "tenant_id"]
    )


def estimate_row_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row size distribution of each daily delivery to help choose batch limits."""
    landing_df = load(spark, data_dir, "landing_rows")
    return estimates.compute_row_size_stats(
        landing_df, stored_row_size(landing_df), "drop_day"
    )


def estimate_filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many source rows match each of four candidate export filters."""
    return estimates.estimate_filter_counts(
        load(spark, data_dir, "source_rows"), ["id"], CANDIDATE_FILTERS
    )


def estimate_insert_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many ids importing landing_rows would update and insert, using a key sketch of each table."""
    incoming_sketch, target_sketch = (
        estimates.build_key_sketch(load(spark, data_dir, name), "id")
        for name in ("landing_rows", "target_rows")
    )
    return estimates.estimate_upsert_counts(incoming_sketch, target_sketch)
