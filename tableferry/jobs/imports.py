"""Import jobs that go beyond a single upsert: backlogs, mixed schemas and imports with rollback."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.functions.columns import column
from tableferry.jobs.transfer import export_rows, import_rows
from tableferry.operators.conflicts import DELETE, UNDO_ACTION, build_undo_rows
from tableferry.operators.filters import FilterLike, select_rows
from tableferry.operators.upsert import merge_partial_writes
from tableferry.options import Overwrite, UpsertRule, WriteOptions
from tableferry.progress import RowCounter, WriteReport
from tableferry.sources.folders import read_by_schema, read_folder
from tableferry.sources.parquet_table import ParquetTable
from tableferry.sources.table import Table
from tableferry.storage.files import Location
from tableferry.storage.ledger import Ledger
from tableferry.storage.scratch import scratch_space


def get_pending_deliveries(
    df: DataFrame, delivery_col: str, ledger: Ledger
) -> list[str]:
    """Return the values of ``delivery_col`` (e.g. dates) not yet imported, as strings in ascending value order."""
    completed = {name for entry in ledger.entries() for name in entry["deliveries"]}
    distinct_df = (
        df.select(column(delivery_col))
        .distinct()
        .select(column(delivery_col), column(delivery_col).cast("string"))
    )
    # Collects only one row per delivery.
    deliveries = distinct_df.collect()
    if any(name is None for _, name in deliveries):
        raise Refused(
            f"Some rows have no {delivery_col}, so they have no place in the order"
        )
    return [name for _, name in sorted(deliveries) if name not in completed]


def import_deliveries(
    df: DataFrame,
    delivery_col: str,
    table: Table,
    ledger: Ledger,
    rule: UpsertRule = UpsertRule(),
    per_step: int = 7,
    at_most: int | None = None,
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Import pending deliveries as if applied sequentially, recording each in ``ledger`` once complete.

    Each step batches up to ``per_step`` deliveries into one upsert, with later deliveries taking precedence.
    This produces the same table with far less write amplification. ``at_most`` limits the number of
    deliveries per run. ``delivery_col`` is not written to the table.
    """
    if rule.overwrite == Overwrite.ALWAYS:
        rule = replace(rule, order_by=[delivery_col, *rule.order_by])
    elif rule.overwrite == Overwrite.NEVER:
        # The earliest delivery takes precedence here, which a single upsert's ordering cannot express.
        per_step = 1
    rule = replace(rule, ignore=[*rule.ignore, delivery_col])
    pending = get_pending_deliveries(df, delivery_col, ledger)[:at_most]
    total_rows = 0
    delivery_type = df.schema[delivery_col].dataType
    for start in range(0, len(pending), per_step):
        batch = pending[start : start + per_step]
        batch_df = df.where(
            column(delivery_col).isin(
                [F.lit(name).cast(delivery_type) for name in batch]
            )
        )
        rows_written = import_rows(batch_df, table, rule, options).rows_written
        ledger.record(deliveries=batch, rows_written=rows_written)
        total_rows += rows_written
    return WriteReport(table.name, total_rows)


def import_mixed(
    directories: Sequence[str],
    table: Table,
    where: FilterLike = None,
    rule: UpsertRule = UpsertRule(),
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Import files with different schemas. Each row updates only the columns present in its file.

    Rows are applied in ``rule.order_by`` order, regardless of the existing values. Columns that no row
    sets are first read from the table, under :meth:`Table.exclusive`.
    """
    if rule.overwrite != Overwrite.ALWAYS:
        raise Refused(
            "Files with different columns can only be imported over the stored rows"
        )
    input_dfs = [
        select_rows(df, where) for df in read_by_schema(table.spark, *directories)
    ]
    with table.exclusive():
        return import_rows(
            merge_partial_writes(table.read(), input_dfs, table.keys, rule),
            table,
            options=options,
        )


def import_with_undo(
    df: DataFrame,
    table: ParquetTable,
    undo_directory: str,
    rule: UpsertRule = UpsertRule(),
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Write an undo log to ``undo_directory``, then run the import.

    Use a separate directory for each import. An existing one is preserved, since it may come from an earlier
    attempt that already modified the table. The input is read and deduplicated once for both steps.
    """
    with table.exclusive(), scratch_space(table.spark) as scratch:
        if Location(table.spark, undo_directory).exists():
            return import_rows(df, table, rule, options)
        existing_df = table.read()
        with RowCounter(
            table.spark, "scratch space", options.report_seconds
        ) as counter:
            prepared = table.prepare(df, scratch, rule, options)
            counter.finish(prepared.staged.count)
        export_rows(
            build_undo_rows(prepared.staged, existing_df, table.keys, rule),
            undo_directory,
            options=options,
        )
        return import_rows(prepared, table, rule, options)


def undo_import(
    table: ParquetTable, undo_directory: str, options: WriteOptions = WriteOptions()
) -> None:
    """Roll back the import logged in ``undo_directory``: restore updated rows and delete inserted rows."""
    table.revise(
        read_folder(table.spark, undo_directory), F.col(UNDO_ACTION) == DELETE, options
    )
