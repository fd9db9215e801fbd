"""Queries that reconcile ``target_rows`` against the source table it was copied from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.buckets import floor_div
from tableferry.operators import compare
from tableferry.operators.compare import ForeignKey
from tableferry.queries.common import ROW_COLUMNS, load

_COLUMN_NAMES = ROW_COLUMNS.split(", ")
_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)"
    for name in _COLUMN_NAMES[1:]
)

ROW_DIFFERENCES_SQL = f"""
SELECT * FROM (
    SELECT coalesce(s.id, t.id) AS id,
           CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END AS kind,
           s.ver AS source_ver, t.ver AS target_ver,
           [name FOR name IN [{_CHANGED_COLUMNS_SQL}] IF name IS NOT NULL AND s.id = t.id] AS changed_columns
    FROM source_rows s FULL JOIN target_rows t ON s.id = t.id)
WHERE kind <> 'different' OR len(changed_columns) > 0
"""


def verify_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every id that is missing, extra or different in the target, with the differing columns."""
    return compare.diff_rows(
        *_load_source_and_target(spark, data_dir), ["id"], show=["ver"]
    )


COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(s.id) - count(s.{name}) AS source_nulls,
        count(t.id) - count(t.{name}) AS target_nulls,
        count(DISTINCT s.{name}) AS source_distinct, count(DISTINCT t.{name}) AS target_distinct,
        count(*) FILTER (s.id = t.id AND s.{name} IS DISTINCT FROM t.{name}) AS mismatches,
        count(*) FILTER (s.ver = t.ver AND s.{name} IS DISTINCT FROM t.{name}) AS same_ver_mismatches
    FROM source_rows s FULL JOIN target_rows t ON s.id = t.id"""
    for name in _COLUMN_NAMES
)


def verify_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target column by column to detect lost nulls, rounding or truncated strings."""
    return compare.profile_columns(
        *_load_source_and_target(spark, data_dir), ["id"], "ver"
    )


def verify_range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of 256 ids that differ, using checksums computed independently on each side."""
    range_no = floor_div(F.col("id"), 256)
    source_checksums, target_checksums = (
        compare.group_checksums(df, range_no, "range_no")
        for df in _load_source_and_target(spark, data_dir)
    )
    return compare.compare_checksums(source_checksums, target_checksums, "range_no")


MISSING_ID_RANGES_SQL = """
WITH marked AS (SELECT s.id, t.id AS found, count(t.id) OVER (ORDER BY s.id) AS found_so_far
                FROM source_rows s LEFT JOIN target_rows t ON s.id = t.id)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM marked WHERE found IS NULL GROUP BY found_so_far
"""


def verify_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the ids missing from the target into the fewest ranges to backfill."""
    return compare.find_missing_ranges(*_load_source_and_target(spark, data_dir), "id")


DANGLING_REFERENCES_SQL = """
WITH broken AS (
    SELECT 'parent' AS ref_kind, parent_id AS missing_id FROM target_rows
    WHERE parent_id NOT IN (SELECT id FROM target_rows)
    UNION ALL SELECT 'tenant', tenant_id FROM target_rows WHERE tenant_id NOT IN (SELECT tenant_id FROM tenants)
    UNION ALL SELECT 'line', id FROM row_lines WHERE id NOT IN (SELECT id FROM target_rows))
SELECT ref_kind, missing_id, count(*) AS row_count,
       ref_kind <> 'tenant' AND missing_id IN (SELECT id FROM source_rows) AS in_source
FROM broken WHERE missing_id IS NOT NULL GROUP BY ref_kind, missing_id
"""


def verify_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List parent, tenant and line foreign key violations, and whether each missing key exists in the source."""
    source_df, target_df = _load_source_and_target(spark, data_dir)
    target_ids = target_df.select("id")
    source_ids = source_df.select("id")
    return compare.find_foreign_key_violations(
        [
            ForeignKey("parent", target_df.select("parent_id"), target_ids, source_ids),
            ForeignKey(
                "tenant",
                target_df.select("tenant_id"),
                load(spark, data_dir, "tenants").select("tenant_id"),
            ),
            ForeignKey(
                "line",
                load(spark, data_dir, "row_lines").select("id"),
                target_ids,
                source_ids,
            ),
        ]
    )


def _load_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "source_rows"), load(spark, data_dir, "target_rows")
