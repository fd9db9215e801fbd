"""Core export and import jobs, and an entry point that runs either one from settings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import Refused
from tableferry.operators.filters import FilterLike
from tableferry.options import UpsertRule, WriteOptions
from tableferry.progress import ProgressCallback, RowCounter, WriteReport, unreported
from tableferry.settings import Settings
from tableferry.sources.folders import read_uniform_folder, write_folder
from tableferry.sources.key_order import key_ranges
from tableferry.sources.parquet_table import PreparedUpsert
from tableferry.sources.table import RANGE_NO_COL, Table
from tableferry.storage.files import Location
from tableferry.storage.ledger import Ledger

log = logging.getLogger(__name__)

EXPORT, IMPORT = "export", "import"


def export_rows(
    df: DataFrame,
    directory: str,
    partition_by: Sequence[str] = (),
    options: WriteOptions = WriteOptions(),
    in_place: bool = False,
) -> WriteReport:
    """Overwrite ``directory`` with ``df``, reporting progress during the write."""
    with RowCounter(df.sparkSession, directory, options.report_seconds) as counter:
        return counter.finish(write_folder(df, directory, partition_by, in_place))


def export_table(
    table: Table,
    directory: str,
    where: FilterLike = None,
    options: WriteOptions = WriteOptions(),
    num_ranges: int | None = None,
    in_place: bool = False,
) -> WriteReport:
    """Export the rows of ``table`` that match the filter to a Parquet directory.

    The scan, filter and write run in one stage with no shuffle. Set ``num_ranges`` to read the table
    as that many key ranges when the source does not partition its scans evenly.
    """
    return export_rows(
        table.select(where, num_ranges), directory, options=options, in_place=in_place
    )


def export_resumable(
    table: Table,
    directory: str,
    ledger: Ledger,
    steps: int,
    where: FilterLike = None,
    at_most: int | None = None,
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Export a large table with checkpoints, writing each key range to a ``range_no=<n>`` subdirectory.

    The first run requires an empty directory and records the range boundaries in ``ledger``. Each run
    writes up to ``at_most`` pending ranges, and the final run adds a ``_SUCCESS`` marker. The report
    covers all completed ranges. The filter is applied to each range independently.
    """
    output_dir = Location(table.spark, directory)
    if ledger.last() is None:
        if output_dir.listing():
            raise Refused(
                f"A resumable export needs an empty folder, which {directory} is not"
            )
        ledger.record(cuts=table.key_cuts(steps))
    plan, *completed = ledger.entries()
    ranges = key_ranges(plan["cuts"])
    for range_no in range(len(completed), len(ranges))[:at_most]:
        range_df = table.select_between(*ranges[range_no], where)
        report = export_rows(
            range_df, f"{output_dir}/{RANGE_NO_COL}={range_no}", options=options
        )
        completed.append({"rows_written": report.rows_written})
        ledger.record(**completed[-1])
    if len(completed) == len(ranges):
        (output_dir / "_SUCCESS").write_text("")
    return WriteReport(directory, sum(entry["rows_written"] for entry in completed))


def export_snapshot(
    table: Table,
    directory: str,
    where: FilterLike = None,
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Export a point-in-time snapshot of ``table`` that is unaffected by concurrent writes."""
    with table.snapshot(where) as snapshot_df:
        return export_rows(snapshot_df, directory, options=options)


def import_rows(
    source: DataFrame | PreparedUpsert,
    table: Table,
    rule: UpsertRule = UpsertRule(),
    options: WriteOptions = WriteOptions(),
    watch: ProgressCallback = unreported,
) -> WriteReport:
    """Upsert ``source`` into ``table``, logging the running count of written rows and passing it to ``watch``.

    A Parquet table also accepts a :class:`PreparedUpsert` that it created.
    """
    with RowCounter(
        table.spark, table.name, options.report_seconds, watch=watch
    ) as counter:
        return counter.finish(table.upsert(source, rule, options, counter.delivered))


def import_table(
    directory: str,
    table: Table,
    where: FilterLike = None,
    rule: UpsertRule = UpsertRule(),
    options: WriteOptions = WriteOptions(),
    watch: ProgressCallback = unreported,
) -> WriteReport:
    """Upsert the rows of a Parquet directory that match the filter into ``table`` using :func:`import_rows`.

    The filter applies only to source rows, and before ``rule``. The directory, filter, columns, keys
    and schema consistency across files are all validated before the table is modified. Partitions
    pruned by the filter are never opened; if all are pruned, the import is a no-op.
    """
    source_df = read_uniform_folder(table.spark, directory, where)
    if source_df is None:
        log.info(
            "The filter selects no sub-folder of %s. Total rows written to %s: 0",
            directory,
            table.name,
        )
        return WriteReport(table.name, 0)
    return import_rows(source_df, table, rule, options, watch)


@dataclass(frozen=True)
class Transfer:
    """An export or import job as specified on the command line."""

    mode: str
    table: str
    directory: str
    filter: str | None = None

    def __post_init__(self) -> None:
        if self.mode not in (EXPORT, IMPORT):
            raise Refused(
                f"The mode must be {EXPORT!r} or {IMPORT!r}, not {self.mode!r}"
            )


def run_transfer(
    spark: SparkSession, transfer: Transfer, settings: Settings
) -> WriteReport:
    """Run ``transfer`` against the table store configured in ``settings``. Does not stop the Spark session."""
    log.info("Starting %s", transfer)
    table = settings.table(spark, transfer.table)
    options = settings.write_options()
    where = settings.filter(spark, transfer.filter)
    if transfer.mode == IMPORT:
        return import_table(transfer.directory, table, where, settings.rule(), options)
    return export_table(
        table,
        transfer.directory,
        where,
        options,
        settings.read_ranges(),
        settings.export_in_place(),
    )
