"""Join and union helpers, including joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.columns import (
    columns,
    fixed_row_size_bytes,
    quoted,
    row_size_bytes,
)

SALT_COLUMN = "_salt"
NUM_SALTS = 1024
# Hash table overhead per row, on top of the row's own size.
BYTES_PER_ENTRY = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate for ``df``, which is very large if no statistics exist."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(spark: SparkSession, total_bytes: int, row_count: int = 0) -> bool:
    """Return whether data of this size fits within the session's broadcast threshold."""
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return total_bytes + BYTES_PER_ENTRY * row_count <= threshold


def is_broadcastable(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether the in-memory size of ``df`` fits within the session's broadcast threshold.

    Compressed files can be thousands of times smaller, so file size is only used to rule out a broadcast.
    Otherwise the data is scanned, unless ``row_count`` is given and the rows are fixed-width.
    """
    spark = df.sparkSession
    row_width = fixed_row_size_bytes(df.schema)
    if not fits_broadcast(spark, estimate_size_bytes(df), row_count or 0):
        return False
    if row_count == 0 or None not in (row_count, row_width):
        return fits_broadcast(spark, row_count * (row_width or 0), row_count)
    total_bytes, row_count = df.agg(
        F.sum(row_size_bytes(df.schema)), F.count(F.lit(1))
    ).first()
    return fits_broadcast(spark, total_bytes or 0, row_count)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join if ``df`` :func:`is_broadcastable`, else a sort-merge join. Assumes no key skew."""
    return F.broadcast(df) if is_broadcastable(df, row_count) else df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str],
    lookup_row_count: int | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, which has one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup table is broadcast if it
    :func:`is_broadcastable`. Otherwise ``df`` is salted on the ``salt_by`` columns, which should vary among
    rows with the same key. Only the (key, salt) pairs present in ``df`` are looked up, so ``lookup_df`` is
    not replicated for every salt and hot keys do not need to be known in advance.
    """
    if is_broadcastable(lookup_df, lookup_row_count):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    # The merge hints stop Spark from auto-broadcasting either side based on its compressed size.
    salted_df = df.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(*columns(salt_by)), F.lit(NUM_SALTS))
    )
    matched_df = (
        salted_df.select(*columns(keys), SALT_COLUMN)
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )
    return salted_df.join(matched_df.hint("merge"), [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so nulls match as they do in ``GROUP BY``."""
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
        )
    )
    joined_df = left_df.join(right_df.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {
                key: F.coalesce(quoted(key), alias)
                for key, alias in right_aliases.items()
            }
        )
    return joined_df.drop(*right_aliases.values())


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, as a balanced tree because each union reanalyses its whole plan."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).union(union_all(dfs[mid:]))
