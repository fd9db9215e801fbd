"""Dry-run analysis of an import: compute its effects without writing anything.

The version column holds an integer for each write. Higher is newer, and rows with the same version are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import any_null, column, columns, get_struct_field
from tableferry.operators.compare import row_differs, join_source_and_target
from tableferry.operators.ordering import key_block_index
from tableferry.operators.upsert import (
    KEY_COUNT_COL,
    resolve_upserts,
    conform_to_schema,
    latest_per_key,
)
from tableferry.options import UpsertRule
from tableferry.plans.splits import KeyDistribution
from tableferry.storage.scratch import StagedRows

KEY_EFFECTS = ("insert", "unchanged", "downgrade", "update", "untouched")
UNDO_ACTION = "undo_action"
RESTORE = "restore"
DELETE = "delete"


def count_import_effects(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    version: str,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Count rows by the effect an import would have on them, returning ``effect, row_count``.

    Each incoming row gets the first effect that applies: ``null_key``; ``repeat`` (a duplicate);
    ``superseded`` (the input has a newer version of its key); ``insert``; ``unchanged``;
    ``downgrade`` (the existing row is newer); ``update``. ``untouched`` counts the other existing rows.
    """
    rule = UpsertRule([version], ignore=ignore)
    conformed = conform_to_schema(incoming, existing.schema, keys, rule)
    has_key = ~any_null(keys)
    distinct_writes = conformed.groupBy(*columns(keys), column(version)).agg(
        F.count(F.lit(1)).alias(KEY_COUNT_COL)
    )
    input_counts = distinct_writes.agg(
        F.sum(F.when(~has_key, F.col(KEY_COUNT_COL))).alias("null_key"),
        F.sum(F.when(has_key, F.col(KEY_COUNT_COL) - 1)).alias("repeat"),
        F.count_if(has_key).alias("superseded"),
    )

    latest = latest_per_key(conformed.where(has_key), keys, rule).drop(KEY_COUNT_COL)
    effect = (
        F.when(F.col("source").isNull(), "untouched")
        .when(F.col("target").isNull(), "insert")
        .when(~row_differs(latest.schema), "unchanged")
        .when(
            get_struct_field("target", version) > get_struct_field("source", version),
            "downgrade",
        )
        .otherwise("update")
    )
    outcome_counts = (
        join_source_and_target(latest, existing, keys, "full")
        .select(effect.alias("effect"))
        .agg(
            *[F.count_if(F.col("effect") == name).alias(name) for name in KEY_EFFECTS],
            # Every distinct write was counted as superseded above, so subtract the latest one for each key.
            (-F.count_if(F.col("effect") != "untouched")).alias("superseded"),
        )
    )
    counts = [
        totals.unpivot([], totals.columns, "effect", "row_count")
        for totals in (input_counts, outcome_counts)
    ]
    by_effect = counts[0].union(counts[1]).groupBy("effect")
    return by_effect.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"))


def find_key_conflicts(
    incoming: DataFrame, keys: Sequence[str], version: str, delivery: str
) -> DataFrame:
    """Find keys with multiple incoming versions, where the result depends on write order.

    Returns the keys with ``row_count, ver_count, first_ver, last_ver, day_count`` (number of deliveries) and
    ``late_vers``, the number of late-arriving versions (those delivered after a higher version).

    A hot key has too many versions for a single window partition, so the first window runs within each block
    of versions. A second window over the key's blocks finds versions that are late relative to higher blocks.
    """
    keyed = incoming.where(~any_null(keys)).select(
        F.struct(*columns(keys)).alias("key"),
        column(version).alias("ver"),
        column(delivery).alias("day"),
    )
    distinct_writes = keyed.groupBy("key", "ver", "day").agg(
        F.count(F.lit(1)).alias("copies")
    )
    with_block = distinct_writes.withColumn(
        "block", key_block_index(KeyDistribution.of(keyed, F.col("ver")), F.col("ver"))
    )
    higher_versions_window = Window.partitionBy("key", "block").orderBy(F.desc("ver"))
    higher_versions_window = higher_versions_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    higher_blocks_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("block"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    block_stats = (
        with_block.withColumn(
            "is_late", F.col("day") > F.min("day").over(higher_versions_window)
        )
        .groupBy("key", "block", "day")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("vers"),
            F.min("ver").alias("first"),
            F.max("ver").alias("last"),
            F.count_if("is_late").alias("late"),
        )
    )
    late_count = F.when(
        F.col("day") > F.min("day").over(higher_blocks_window), F.col("vers")
    ).otherwise(F.col("late"))
    key_stats = (
        block_stats.withColumn("late", late_count)
        .groupBy("key")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("vers").alias("ver_count"),
            F.min("first").alias("first_ver"),
            F.max("last").alias("last_ver"),
            F.count_distinct("day").alias("day_count"),
            F.sum("late").alias("late_vers"),
        )
    )
    return key_stats.where(F.col("ver_count") > 1).select(
        "key.*", *key_stats.columns[1:]
    )


def build_undo_rows(
    incoming: DataFrame | StagedRows,
    existing: DataFrame,
    keys: Sequence[str],
    rule: UpsertRule,
) -> DataFrame:
    """Build the rows needed to roll back an import: one per changed key, with an ``undo_action`` column.

    A ``restore`` row contains the existing row's current values. A ``delete`` row contains only the new key.
    ``StagedRows`` input is assumed to be already deduplicated by key and conformed to the table schema.
    """
    if isinstance(incoming, StagedRows):
        latest = incoming.rows
    else:
        latest = latest_per_key(
            conform_to_schema(incoming, existing.schema, keys, rule), keys, rule
        )
    common_columns = [name for name in existing.columns if name in latest.columns]
    upserts = resolve_upserts(
        latest, existing.select(*columns(common_columns)), keys, rule
    )
    before = existing.select(
        *columns(keys), F.struct(*columns(existing.columns)).alias("target")
    )
    after = upserts.select(
        *columns(keys), F.struct(*columns(common_columns)).alias("source")
    )
    is_new = F.col("target").isNull()
    changed = after.join(before, list(keys), "left").where(
        is_new | row_differs(after.schema["source"].dataType)
    )
    return changed.select(
        F.when(is_new, DELETE).otherwise(RESTORE).alias(UNDO_ACTION),
        *[
            column(name) if name in keys else get_struct_field("target", name)
            for name in existing.columns
        ],
    )
