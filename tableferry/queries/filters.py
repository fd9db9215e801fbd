"""Exports with advanced SQL filters: functions, subqueries and trailing clauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import predicates
from tableferry.jobs.layouts import VERDICT_COLUMN, VERDICT_VALUES, export_by_predicate
from tableferry.operators.filters import Filter
from tableferry.queries.common import (
    CUTOFF,
    CUTOFF_SQL,
    export_and_read,
    union_with_label,
    load,
)
from tableferry.sources.folders import read_folder
from tableferry.storage.scratch import new_work_folder

ROWS_BY_PREDICATE_RESULT_SQL = """
SELECT CASE status = 'active' AND amount > 100 WHEN true THEN 'true' WHEN false THEN 'false'
       ELSE 'unknown' END AS verdict, * FROM source_rows
"""


def filter_null_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition source_rows by whether a predicate evaluates to true, false or unknown (null)."""
    source_df = load(spark, data_dir, "source_rows")
    export_dir = new_work_folder(spark)
    export_by_predicate(source_df, "status = 'active' AND amount > 100", export_dir)
    dfs_by_verdict = {
        verdict: read_folder(
            spark, f"{export_dir}/{VERDICT_COLUMN}={verdict}", source_df.schema
        )
        for verdict in VERDICT_VALUES
    }
    return union_with_label(VERDICT_COLUMN, dfs_by_verdict)


ACTIVE_WEEKDAY_ROWS_SQL = """
SELECT * FROM source_rows
WHERE regexp_full_match(status, ' *[Aa][Cc][Tt][Ii][Vv][Ee] *')
  AND isodow(make_timestamp(epoch_us(dt))) <= 5 AND floor(amount) > 50 AND length(note) >= 20
"""


def filter_scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export active rows (ignoring case and padding) from UTC weekdays with a minimum amount and note length."""
    filter_sql = f"""lower(trim(status)) = 'active' AND {predicates.utc_weekday("dt")} < 5
        AND floor(amount) > 50 AND char_length(note) >= 20"""
    return export_and_read(spark, data_dir, "source_rows", filter_sql)


# DuckDB reads the first occurrence of a duplicate JSON key, so this query assumes unique keys.
URGENT_API_ROWS_SQL = """
SELECT * FROM source_rows
WHERE CASE WHEN json_valid(attrs) THEN
    json_type(attrs, '$.src') = 'VARCHAR' AND json_extract_string(attrs, '$.src') = 'api'
    AND json_type(attrs, '$.prio') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract_string(attrs, '$.prio') AS DOUBLE) >= 3 END
"""


def filter_json_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows whose attrs is a JSON object with src "api" and a prio of at least 3."""
    api_predicate = predicates.json_object_matches(
        "attrs", "src STRING", "doc.src = 'api'"
    )
    filter_sql = (
        f"{api_predicate} AND {predicates.json_number_at_least('attrs', 'prio', 3)}"
    )
    return export_and_read(spark, data_dir, "source_rows", filter_sql)


ROWS_WITH_LARGE_MEMBERS_SQL = """
SELECT id, xs, kv['a'] AS kv_a, rec FROM typed_rows
WHERE rec.x >= 0 AND (len([x FOR x IN xs IF x > 50 AND NOT isnan(x)]) > 0 OR kv['a'] >= 50)
"""


def filter_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export typed_rows filtered on a struct field, array elements and a map value."""
    filter_sql = "rec.x >= 0 AND (exists(xs, x -> x > 50 AND NOT isnan(x)) OR try_element_at(kv, 'a') >= 50)"
    exported_df = export_and_read(spark, data_dir, "typed_rows", filter_sql)
    return exported_df.select(
        "id", "xs", F.try_element_at("kv", F.lit("a")).alias("kv_a"), "rec"
    )


GOLD_ROWS_WITH_LARGE_LINES_SQL = """
SELECT * FROM source_rows
WHERE tenant_id IN (SELECT tenant_id FROM tenants WHERE tier = 'gold')
  AND id IN (SELECT id FROM row_lines WHERE qty >= 10)
"""


def filter_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold-tier tenants' rows that have a line with a quantity of at least 10.

    ``DISTINCT`` deduplicates the join keys from row_lines before the shuffle.
    """
    filter_sql = """tenant_id IN (SELECT tenant_id FROM tenants WHERE tier = 'gold')
        AND id IN (SELECT DISTINCT id FROM row_lines WHERE qty >= 10)"""
    return export_and_read(
        spark,
        data_dir,
        "source_rows",
        _filter_with_tables(spark, data_dir, filter_sql, "tenants", "row_lines"),
    )


ROWS_WITHOUT_POSITIVE_LINES_SQL = """
SELECT * FROM source_rows s WHERE NOT EXISTS (SELECT 1 FROM row_lines l WHERE l.id = s.id AND qty > 0)
"""


def filter_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rows that have no line with a positive quantity."""
    filter_sql = """NOT EXISTS (
        SELECT 1 FROM (SELECT DISTINCT id FROM row_lines WHERE qty > 0) stocked WHERE stocked.id = source.id)"""
    return export_and_read(
        spark,
        data_dir,
        "source_rows",
        _filter_with_tables(spark, data_dir, filter_sql, "row_lines"),
    )


ROWS_NOT_IN_LISTS_SQL = """
SELECT 'not_basic' AS filter_name, * FROM source_rows
WHERE tenant_id NOT IN (SELECT tenant_id FROM tenants WHERE tier = 'basic')
UNION ALL SELECT 'leaves', * FROM source_rows
WHERE id NOT IN (SELECT parent_id FROM source_rows WHERE parent_id IS NOT NULL)
UNION ALL SELECT 'leaves_with_nulls', * FROM source_rows WHERE id NOT IN (SELECT parent_id FROM source_rows)
"""


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three exports with ``NOT IN`` filters; the last is empty if its subquery returns any null."""
    basic_tenants_sql = "SELECT tenant_id FROM tenants WHERE tier = 'basic'"
    not_basic_predicate = predicates.not_in(
        "source.tenant_id", basic_tenants_sql, members_repeat=False
    )
    filters = {
        "not_basic": _filter_with_tables(
            spark, data_dir, not_basic_predicate, "tenants"
        ),
        "leaves": predicates.not_in(
            "source.id", "SELECT parent_id FROM source WHERE parent_id IS NOT NULL"
        ),
        "leaves_with_nulls": predicates.not_in(
            "source.id", "SELECT parent_id FROM source"
        ),
    }
    dfs_by_filter = {
        name: export_and_read(spark, data_dir, "source_rows", where)
        for name, where in filters.items()
    }
    return union_with_label("filter_name", dfs_by_filter)


ROWS_ABOVE_MEAN_SQL = """
WITH units AS (SELECT *, CAST(CAST(amount AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT) AS units FROM source_rows)
SELECT * EXCLUDE (units) FROM units
WHERE units * (SELECT count(units) FROM units) > (SELECT sum(units) FROM units)
"""


def filter_scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rows whose amount is above the table's exact mean."""
    return export_and_read(
        spark,
        data_dir,
        "source_rows",
        predicates.above_mean("amount", "source", scale=9),
    )


LATEST_ROW_PER_TENANT_SQL = """
SELECT * FROM source_rows
QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY dt DESC NULLS LAST, id DESC) = 1
"""


def filter_window_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each tenant's latest row.

    Spark applies the rank limit within each task first, which avoids shuffling all of a large
    tenant's rows to one partition.
    """
    filter_sql = """id IN (SELECT id FROM (
        SELECT id, row_number() OVER (PARTITION BY tenant_id ORDER BY dt DESC NULLS LAST, id DESC) AS place
        FROM source) WHERE place = 1)"""
    return export_and_read(spark, data_dir, "source_rows", filter_sql)


LARGEST_AMOUNTS_SQL = (
    "SELECT * FROM source_rows ORDER BY amount DESC NULLS LAST, id LIMIT 100"
)


def filter_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top 100 rows by amount, using ``ORDER BY`` and ``LIMIT`` clauses after the predicate."""
    where = Filter(
        "true ORDER BY amount DESC NULLS LAST, id LIMIT 100", allow_clauses=True
    )
    return export_and_read(spark, data_dir, "source_rows", where)


ACTIVE_ROW_SETS_SQL = """
WITH a AS (SELECT * FROM source_rows WHERE status = 'active'), b AS (SELECT * FROM target_rows WHERE status = 'active')
SELECT 'union' AS set_op, * FROM (FROM a UNION FROM b)
UNION ALL SELECT 'intersect', * FROM (FROM a INTERSECT FROM b)
UNION ALL SELECT 'except', * FROM (FROM a EXCEPT FROM b)
"""


def filter_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the union, intersection and difference of the active source and target rows."""
    tables = {"target_rows": load(spark, data_dir, "target_rows")}
    dfs_by_operation = {}
    for operation in ("union", "intersect", "except"):
        filter_sql = f"status = 'active' {operation.upper()} SELECT * FROM target_rows WHERE status = 'active'"
        dfs_by_operation[operation] = export_and_read(
            spark,
            data_dir,
            "source_rows",
            Filter(filter_sql, tables, allow_clauses=True),
        )
    return union_with_label("set_op", dfs_by_operation)


EXPIRED_ROWS_SQL = f"""
SELECT s.* FROM source_rows s JOIN tenants USING (tenant_id)
WHERE keep_days >= 0 AND epoch_us(dt) < epoch_us({CUTOFF_SQL}) - CAST(keep_days AS HUGEINT) * 86400000000
"""


def export_expired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the rows older than their tenant's retention period as of the cutoff."""
    expired_predicate = predicates.older_than_days(
        "source.dt", f"TIMESTAMP '{CUTOFF}'", "owner.keep_days"
    )
    filter_sql = f"""EXISTS (SELECT 1 FROM tenants owner
        WHERE owner.tenant_id = source.tenant_id AND owner.keep_days >= 0 AND {expired_predicate})"""
    return export_and_read(
        spark,
        data_dir,
        "source_rows",
        _filter_with_tables(spark, data_dir, filter_sql, "tenants"),
    )


def _filter_with_tables(
    spark: SparkSession, data_dir: str, filter_sql: str, *table_names: str
) -> Filter:
    return Filter(
        filter_sql, {name: load(spark, data_dir, name) for name in table_names}
    )
