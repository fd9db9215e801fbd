"""Imports into a copy of a keyed table, plus pre- and post-import diagnostics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.errors import Refused
from tableferry.jobs import imports, transfer
from tableferry.jobs.layouts import export_partitioned
from tableferry.jobs.text_import import TextRowParser, import_text
from tableferry.jobs.transfer import IMPORT, Transfer, run_transfer
from tableferry.operators.conflicts import count_import_effects, find_key_conflicts
from tableferry.options import Overwrite, UpsertRule
from tableferry.queries.common import (
    CUTOFF_SQL,
    ID_NOT_NULL_FILTER,
    LATEST_VERSION_RULE,
    ROW_COLUMNS,
    CUTOFF_FILTER,
    input_path,
    latest_per_key_sql,
    load,
    create_report_df,
    copy_input_table,
    target_after_upsert_sql,
)
from tableferry.settings import Settings
from tableferry.sources.folders import read_folder
from tableferry.sources.parquet_table import ParquetTable
from tableferry.storage.ledger import Ledger
from tableferry.storage.scratch import new_work_folder

LATEST_LANDED_SQL = latest_per_key_sql(f"landing_rows WHERE {ID_NOT_NULL_FILTER}")
LATEST_PATCHES_SQL = latest_per_key_sql(f"patch_rows WHERE {ID_NOT_NULL_FILTER}")

TARGET_AFTER_IMPORT_SQL = target_after_upsert_sql(LATEST_LANDED_SQL)


def import_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landing_rows into the target using a table name and settings, as the CLI does."""
    return _run_import(spark, data_dir, ID_NOT_NULL_FILTER)


TARGET_AFTER_IMPORT_UNTIL_CUTOFF_SQL = target_after_upsert_sql(
    latest_per_key_sql(
        f"landing_rows WHERE {ID_NOT_NULL_FILTER} AND dt <= {CUTOFF_SQL}"
    )
)


def import_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the rows written up to the cutoff, ignoring any later versions of a key."""
    return _run_import(spark, data_dir, f"{ID_NOT_NULL_FILTER} AND {CUTOFF_FILTER}")


def import_bulk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with the BULK_UPSERT method, which rewrites only the files containing replaced rows."""
    return _run_import(
        spark, data_dir, ID_NOT_NULL_FILTER, pieces=16, method="BULK_UPSERT"
    )


def _run_import(
    spark: SparkSession,
    data_dir: str,
    where: str,
    pieces: int | None = None,
    **store_options: str,
) -> DataFrame:
    root_dir = new_work_folder(spark)
    table = copy_input_table(
        spark, data_dir, "target_rows", f"{root_dir}/target", pieces
    )
    settings = Settings.of(
        {"url": root_dir, **store_options},
        {"order.by": "ver", "ignore.columns": "drop_day"},
    )
    run_transfer(
        spark,
        Transfer(IMPORT, "target", input_path(data_dir, "landing_rows"), where),
        settings,
    )
    return table.read()


def import_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import landing_rows into a new table, keeping the latest version of each id."""
    table = ParquetTable(spark, new_work_folder(spark), ["id"])
    transfer.import_table(
        input_path(data_dir, "landing_rows"),
        table,
        ID_NOT_NULL_FILTER,
        UpsertRule(["ver"]),
    )
    return table.read()


TARGET_AFTER_PATCHES_SQL = target_after_upsert_sql(f"""
SELECT p.id, p.ver, t.tenant_id, t.parent_id, p.status, t.dt, t.amount, t.attrs, p.note
FROM ({LATEST_PATCHES_SQL}) p LEFT JOIN target_rows t USING (id)""")


def import_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the four columns in patch_rows, preserving existing values in the other columns."""
    return _import_folder(
        spark,
        data_dir,
        "patch_rows",
        "target_rows",
        ID_NOT_NULL_FILTER,
        LATEST_VERSION_RULE,
    )


LINES_AFTER_IMPORT_SQL = f"""
WITH winners AS ({latest_per_key_sql(f"landing_lines WHERE {ID_NOT_NULL_FILTER} AND line_no IS NOT NULL", "id, line_no")})
SELECT * FROM winners UNION ALL SELECT * FROM row_lines ANTI JOIN winners USING (id, line_no)
"""


def import_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landing_lines into row_lines on the composite key (id, line_no)."""
    return _import_folder(
        spark,
        data_dir,
        "landing_lines",
        "row_lines",
        f"{ID_NOT_NULL_FILTER} AND line_no IS NOT NULL",
        LATEST_VERSION_RULE,
    )


TARGET_AFTER_NEWER_WRITES_SQL = target_after_upsert_sql(
    f"""
SELECT l.* FROM ({LATEST_LANDED_SQL}) l LEFT JOIN target_rows t USING (id) WHERE t.ver IS NULL OR l.ver > t.ver"""
)


def import_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only rows newer than the existing version, so late-arriving data cannot overwrite newer data."""
    rule = replace(LATEST_VERSION_RULE, overwrite=Overwrite.IF_NEWER)
    return _import_folder(
        spark, data_dir, "landing_rows", "target_rows", ID_NOT_NULL_FILTER, rule
    )


TARGET_AFTER_INSERT_ONLY_SQL = target_after_upsert_sql(
    f"SELECT * FROM ({LATEST_LANDED_SQL}) ANTI JOIN target_rows USING (id)"
)


def import_missing_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ids missing from the target as new files, without rewriting existing files."""
    rule = replace(LATEST_VERSION_RULE, overwrite=Overwrite.NEVER)
    return _import_folder(
        spark, data_dir, "landing_rows", "target_rows", ID_NOT_NULL_FILTER, rule
    )


def _import_folder(
    spark: SparkSession,
    data_dir: str,
    source_name: str,
    target_name: str,
    where: str,
    rule: UpsertRule,
) -> DataFrame:
    table = copy_input_table(spark, data_dir, target_name)
    transfer.import_table(input_path(data_dir, source_name), table, where, rule)
    return table.read()


SELECTED_DAYS_FILTER = (
    f"drop_day BETWEEN DATE '2026-02-01' AND DATE '2026-02-03' AND {ID_NOT_NULL_FILTER}"
)
TARGET_AFTER_SELECTED_DAYS_SQL = target_after_upsert_sql(
    latest_per_key_sql(f"landing_rows WHERE {SELECTED_DAYS_FILTER}")
)


def import_partition_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition landing_rows by day and import three days, using partition pruning to skip the rest."""
    partitioned_dir = new_work_folder(spark)
    table = copy_input_table(spark, data_dir, "target_rows")
    export_partitioned(
        load(spark, data_dir, "landing_rows"), "drop_day", partitioned_dir
    )
    transfer.import_table(
        partitioned_dir, table, SELECTED_DAYS_FILTER, LATEST_VERSION_RULE
    )
    return table.read()


TARGET_AFTER_DAILY_DROPS_SQL = target_after_upsert_sql(
    latest_per_key_sql(
        f"landing_rows WHERE {ID_NOT_NULL_FILTER}", order="drop_day DESC, ver DESC"
    )
)


def import_daily_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the daily deliveries in order, stopping halfway and resuming in a second run."""
    table = copy_input_table(spark, data_dir, "target_rows")
    ledger = Ledger(spark, new_work_folder(spark))
    landing_df = load(spark, data_dir, "landing_rows").where(ID_NOT_NULL_FILTER)
    rule = UpsertRule(["ver"])
    first_run_limit = (
        len(imports.get_pending_deliveries(landing_df, "drop_day", ledger)) // 2
    )
    imports.import_deliveries(
        landing_df, "drop_day", table, ledger, rule, at_most=first_run_limit
    )
    imports.import_deliveries(landing_df, "drop_day", table, ledger, rule)
    return table.read()


TARGET_AFTER_ROWS_AND_PATCHES_SQL = target_after_upsert_sql(
    f"""
WITH whole AS ({LATEST_LANDED_SQL}),
writes AS (SELECT id, ver, status, note, 0 AS is_patch FROM whole
           UNION ALL SELECT id, ver, status, note, 1 FROM patch_rows WHERE {ID_NOT_NULL_FILTER}),
base AS (SELECT {ROW_COLUMNS} FROM whole UNION ALL SELECT * FROM target_rows ANTI JOIN whole USING (id))
SELECT w.id, w.ver, b.tenant_id, b.parent_id, w.status, b.dt, b.amount, b.attrs, w.note
FROM ({latest_per_key_sql("writes", order="ver DESC, is_patch DESC")}) w LEFT JOIN base b USING (id)"""
)


def import_mixed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import full rows and partial updates together, as if applied sequentially in version order."""
    table = copy_input_table(spark, data_dir, "target_rows")
    input_dirs = [input_path(data_dir, name) for name in ("landing_rows", "patch_rows")]
    imports.import_mixed(input_dirs, table, ID_NOT_NULL_FILTER, LATEST_VERSION_RULE)
    return table.read()


TARGET_AFTER_CONCURRENT_WRITERS_SQL = f"""
WITH imported AS ({target_after_upsert_sql(f'''
    SELECT l.id, l.ver, l.tenant_id, l.parent_id, t.status, l.dt, l.amount, l.attrs, t.note
    FROM ({LATEST_LANDED_SQL}) l LEFT JOIN target_rows t USING (id) WHERE t.ver IS NULL OR l.ver > t.ver''')})
SELECT id, i.ver, tenant_id, parent_id, if(p.ver IS NULL, i.status, p.status) AS status, dt, amount, attrs,
       if(p.ver IS NULL, i.note, p.note) AS note
FROM imported i FULL JOIN ({LATEST_PATCHES_SQL}) p USING (id)
"""


def import_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six import scenarios, most of them invalid, against the original target and report each outcome."""
    landing_dir = input_path(data_dir, "landing_rows")
    scenarios = {
        "no_key": (
            landing_dir,
            ID_NOT_NULL_FILTER,
            replace(LATEST_VERSION_RULE, ignore=["drop_day", "id"]),
        ),
        "unknown_column": (
            landing_dir,
            ID_NOT_NULL_FILTER,
            replace(LATEST_VERSION_RULE, ignore=[]),
        ),
        "no_folder": (new_work_folder(spark), ID_NOT_NULL_FILTER, LATEST_VERSION_RULE),
        "bad_filter": (landing_dir, "id >", LATEST_VERSION_RULE),
        "raw": (landing_dir, None, LATEST_VERSION_RULE),
        "clean": (landing_dir, ID_NOT_NULL_FILTER, LATEST_VERSION_RULE),
    }
    table, outcomes = None, []
    for scenario, (input_dir, where, rule) in scenarios.items():
        table = table or copy_input_table(spark, data_dir, "target_rows")
        try:
            rows_written, reason = (
                transfer.import_table(input_dir, table, where, rule).rows_written,
                None,
            )
        except Refused as error:
            rows_written, reason = 0, str(error).replace(input_dir, "the folder")
        outcomes.append(
            (scenario, reason is None, rows_written, table.read().count(), reason)
        )
        if reason is None:
            table = None
    schema = "trial STRING, accepted BOOLEAN, rows_written BIGINT, table_rows BIGINT, reason STRING"
    return create_report_df(spark, schema, outcomes)


SAME_ROW_SQL = " AND ".join(
    f"w.{name} IS NOT DISTINCT FROM t.{name}" for name in ROW_COLUMNS.split(", ")
)
IMPORT_EFFECTS_SQL = f"""
WITH effects AS (
    SELECT CASE WHEN w.id IS NULL THEN 'null_key' WHEN copy_no > 1 THEN 'repeat'
                WHEN w.ver < last_ver THEN 'superseded' WHEN t.id IS NULL THEN 'insert'
                WHEN {SAME_ROW_SQL} THEN 'unchanged' WHEN t.ver > w.ver THEN 'downgrade' ELSE 'update' END AS effect
    FROM (SELECT *, row_number() OVER (PARTITION BY ver) AS copy_no, max(ver) OVER (PARTITION BY id) AS last_ver
          FROM landing_rows) w LEFT JOIN target_rows t ON w.id = t.id
    UNION ALL SELECT 'untouched' FROM target_rows ANTI JOIN landing_rows USING (id))
SELECT name AS effect, count(effects.effect) AS row_count
FROM unnest(['null_key', 'repeat', 'superseded', 'insert', 'unchanged', 'downgrade', 'update', 'untouched']) names(name)
LEFT JOIN effects ON effects.effect = name GROUP BY name
"""


def import_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that importing landing_rows would insert, update, downgrade or skip."""
    incoming_df, target_df = (
        load(spark, data_dir, name) for name in ("landing_rows", "target_rows")
    )
    return count_import_effects(
        incoming_df, target_df, ["id"], "ver", ignore=["drop_day"]
    )


KEYS_IN_SEVERAL_VERSIONS_SQL = f"""
WITH writes AS (
    SELECT id, ver, drop_day, count(*) AS copies,
           min(drop_day) OVER (PARTITION BY id ORDER BY ver DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS first_newer_day
    FROM landing_rows WHERE {ID_NOT_NULL_FILTER} GROUP BY id, ver, drop_day)
SELECT id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS ver_count, min(ver) AS first_ver,
       max(ver) AS last_ver, count(DISTINCT drop_day) AS day_count,
       count(*) FILTER (drop_day > first_newer_day) AS late_vers
FROM writes GROUP BY id HAVING count(*) > 1
"""


def import_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids with multiple versions in landing_rows and count the versions that arrived out of order."""
    return find_key_conflicts(
        load(spark, data_dir, "landing_rows"), ["id"], "ver", "drop_day"
    )


UNDO_ROWS_SQL = f"""
SELECT if(t.id IS NULL, 'delete', 'restore') AS undo_action, w.id, t.* EXCLUDE (id)
FROM ({LATEST_LANDED_SQL}) w LEFT JOIN target_rows t ON w.id = t.id WHERE NOT ({SAME_ROW_SQL})
"""


def import_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import landing_rows with an undo log, roll back the import, and return the undo log."""
    table = copy_input_table(spark, data_dir, "target_rows")
    undo_dir = new_work_folder(spark)
    imports.import_with_undo(
        load(spark, data_dir, "landing_rows").where(ID_NOT_NULL_FILTER),
        table,
        undo_dir,
        LATEST_VERSION_RULE,
    )
    imports.undo_import(table, undo_dir)
    return read_folder(spark, undo_dir)


CONVERTED_TEXT_SQL = r"""
SELECT *,
    CASE WHEN regexp_full_match(id, ' *[0-9]{1,18} *') THEN TRY_CAST(trim(id) AS BIGINT) END AS id_value,
    CASE WHEN regexp_full_match(dt, ' *\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z *')
          AND trim(dt) >= '1970' THEN TRY_CAST(trim(dt) AS TIMESTAMPTZ) END AS dt_value,
    CASE WHEN regexp_full_match(amount, ' *-?[0-9]{1,13}(\.[0-9]{1,9})? *')
         THEN TRY_CAST(trim(amount) AS DECIMAL(22, 9)) END AS amount_value,
    [name FOR name IN [if(id_value IS NULL, 'id', NULL), if(dt_value IS NULL AND dt IS NOT NULL, 'dt', NULL),
                       if(amount_value IS NULL AND amount IS NOT NULL, 'amount', NULL)] IF name IS NOT NULL]
        AS bad_columns
FROM text_rows
"""
TARGET_AFTER_TEXT_IMPORT_SQL = target_after_upsert_sql(f"""
SELECT id_value AS id, w.ver, t.tenant_id, t.parent_id, w.status, dt_value AS dt, amount_value AS amount,
       t.attrs, t.note
FROM ({latest_per_key_sql(f"({CONVERTED_TEXT_SQL}) WHERE len(bad_columns) = 0", "id_value")}) w
LEFT JOIN target_rows t ON t.id = id_value""")


def import_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import text_rows, casting values to the target schema and quarantining invalid rows."""
    table = copy_input_table(spark, data_dir, "target_rows")
    import_text(
        load(spark, data_dir, "text_rows"),
        table,
        new_work_folder(spark),
        UpsertRule(["ver"]),
    )
    return table.read()


QUARANTINED_TEXT_SQL = f"""
SELECT ver, id, status, dt, amount, bad_columns, count(*) AS copies
FROM ({CONVERTED_TEXT_SQL}) WHERE len(bad_columns) > 0 GROUP BY ALL
"""


def import_text_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate text_rows against a schema and return the quarantined rows."""
    schema = StructType.fromDDL("id BIGINT, dt TIMESTAMP, amount DECIMAL(22, 9)")
    quarantine_dir = new_work_folder(spark)
    TextRowParser(load(spark, data_dir, "text_rows"), schema, ["id"]).quarantine(
        quarantine_dir
    )
    return read_folder(spark, quarantine_dir)
