"""Table-to-table copies. Each is staged through a Parquet directory, which is retained as a backup."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.jobs.subsets import filter_by_parent_keys
from tableferry.jobs.transfer import export_rows, import_table
from tableferry.operators.compare import find_rows_to_repair
from tableferry.operators.filters import FilterLike, select_rows
from tableferry.options import UpsertRule, WriteOptions
from tableferry.sources.folders import read_folder
from tableferry.sources.table import Table
from tableferry.storage.ledger import Ledger


@dataclass(frozen=True)
class Route:
    """The source table, staging directory and target table of a copy."""

    source: Table
    directory: str
    target: Table


@dataclass(frozen=True)
class CopyReport:
    """Row counts for the export and import steps of a copy."""

    target: str
    rows_exported: int
    rows_imported: int


def copy_table(
    route: Route,
    export_where: FilterLike = None,
    import_where: FilterLike = None,
    rule: UpsertRule = UpsertRule(),
    options: WriteOptions = WriteOptions(),
) -> CopyReport:
    """Export the source and import the result into the target, with an optional filter on each step."""
    return _move(
        select_rows(route.source.read(), export_where),
        route,
        options,
        import_where,
        rule,
    )


def copy_incremental(
    route: Route,
    version_col: str,
    ledger: Ledger,
    options: WriteOptions = WriteOptions(),
) -> CopyReport:
    """Copy rows whose integer ``version_col`` is above the high-water mark, then advance the mark.

    The initial mark is the target's maximum version. It is saved before the target is modified; otherwise
    a partial import would look complete and a rerun would skip the rows it had not yet written.
    """
    if ledger.last() is None:
        ledger.record(mark=_get_max_version(route.target.read(), version_col))
    watermark = ledger.last()["mark"]
    df = route.source.read()
    report = _move(
        df if watermark is None else df.where(column(version_col) > watermark),
        route,
        options,
    )
    if report.rows_exported:
        ledger.record(
            mark=_get_max_version(
                read_folder(df.sparkSession, route.directory), version_col
            )
        )
    return report


def copy_differences(
    route: Route, options: WriteOptions = WriteOptions()
) -> CopyReport:
    """Copy only the rows that are missing or different in the target. Nothing is deleted.

    The export has an additional ``reason`` column, set to ``missing`` or ``different``.
    """
    diff_df = find_rows_to_repair(
        route.source.read(), route.target.read(), route.target.keys
    )
    return _move(diff_df, route, options, rule=UpsertRule(ignore=["reason"]))


def copy_related(
    root: Route,
    where: FilterLike,
    descendants: Sequence[tuple[Route, str]],
    options: WriteOptions = WriteOptions(),
) -> list[CopyReport]:
    """Copy the root rows that match ``where``, then the related rows of each descendant table.

    Each descendant is paired with its foreign key to the preceding table. Child rows are filtered against
    the parent's export and imported after it, which preserves referential integrity.
    """
    reports = [copy_table(root, where, options=options)]
    parent = root
    for route, fk_col in descendants:
        parent_df = read_folder(route.source.spark, parent.directory)
        reports.append(
            _move(
                filter_by_parent_keys(
                    route.source.read(), route.target.keys, parent_df, fk_col
                ),
                route,
                options,
            )
        )
        parent = route
    return reports


def copy_tables(
    routes: Sequence[Route],
    ledger: Ledger,
    at_most: int | None = None,
    options: WriteOptions = WriteOptions(),
) -> list[CopyReport]:
    """Copy the tables not yet marked complete in ``ledger``, and return reports for all completed tables.

    ``at_most`` limits the number of tables per run, for example to fit a maintenance window.
    """
    completed = {entry["target"] for entry in ledger.entries()}
    for route in [route for route in routes if route.target.name not in completed][
        :at_most
    ]:
        ledger.record(**asdict(copy_table(route, options=options)))
    return [CopyReport(**entry) for entry in ledger.entries()]


def _move(
    df: DataFrame,
    route: Route,
    options: WriteOptions,
    where: FilterLike = None,
    rule: UpsertRule = UpsertRule(),
) -> CopyReport:
    export_report = export_rows(df, route.directory, options=options)
    import_report = import_table(route.directory, route.target, where, rule, options)
    return CopyReport(
        route.target.name, export_report.rows_written, import_report.rows_written
    )


def _get_max_version(df: DataFrame, version_col: str) -> int | None:
    return df.agg(F.max(column(version_col))).first()[0]
