"""Exports that traverse the parent-child hierarchy in source_rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.jobs import subsets
from tableferry.queries.common import ACTIVE, load
from tableferry.sources.folders import read_folder
from tableferry.storage.scratch import new_work_folder

ACTIVE_ROWS_WITH_ANCESTORS_SQL = f"""
WITH RECURSIVE reached(id, hops) USING KEY (id) AS (
    SELECT id, 0 FROM source_rows WHERE {ACTIVE}
    UNION ALL SELECT DISTINCT s.parent_id, r.hops + 1 FROM reached r JOIN source_rows s USING (id)
    WHERE s.parent_id IS NOT NULL AND s.parent_id NOT IN (SELECT id FROM recurring.reached))
SELECT s.*, hops FROM source_rows s JOIN reached USING (id)
"""


def export_with_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active rows and all their ancestors, so the subset preserves referential integrity."""
    export_dir = new_work_folder(spark)
    subsets.export_with_ancestors(
        load(spark, data_dir, "source_rows"), "id", "parent_id", ACTIVE, export_dir
    )
    return read_folder(spark, export_dir)


BLOCKED_ROWS_WITH_DESCENDANTS_SQL = """
WITH RECURSIVE below AS (
    SELECT id, id AS start_id, 0 AS hops FROM source_rows WHERE status = 'blocked'
    UNION ALL SELECT s.id, start_id, hops + 1 FROM below b JOIN source_rows s ON s.parent_id = b.id
    WHERE s.status IS DISTINCT FROM 'blocked')
SELECT s.*, start_id, hops FROM source_rows s JOIN below USING (id)
"""


def export_with_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the blocked rows and all their descendants, to archive or migrate entire subtrees."""
    source_df = load(spark, data_dir, "source_rows")
    export_dir = new_work_folder(spark)
    subsets.export_with_descendants(
        source_df, "id", "parent_id", "status = 'blocked'", export_dir
    )
    return read_folder(spark, export_dir)


IMPORT_WAVES_SQL = """
WITH RECURSIVE ordered AS (
    SELECT id, 0 AS wave, id AS root_id FROM source_rows s
    WHERE NOT EXISTS (SELECT 1 FROM source_rows p WHERE p.id = s.parent_id)
    UNION ALL SELECT s.id, wave + 1, root_id FROM ordered o JOIN source_rows s ON s.parent_id = o.id)
SELECT id, parent_id, wave, root_id FROM source_rows LEFT JOIN ordered USING (id)
"""


def import_parents_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows by hierarchy depth so parents precede children; return each row's depth as ``wave``."""
    export_dir = new_work_folder(spark)
    subsets.export_by_depth(
        load(spark, data_dir, "source_rows"), "id", "parent_id", export_dir
    )
    schema = StructType.fromDDL("id BIGINT, parent_id BIGINT, wave INT, root_id BIGINT")
    return read_folder(spark, export_dir, schema).select(*schema.names)
