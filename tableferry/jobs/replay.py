"""Completes the migration of a live table: restores its export, then replays transactions committed since."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.functions.columns import any_null
from tableferry.jobs.transfer import import_table
from tableferry.operators.joins import lookup_join
from tableferry.operators.upsert import KEY_COUNT_COL, latest_per_key
from tableferry.options import UpsertRule, WriteOptions
from tableferry.progress import RowCounter
from tableferry.sources.parquet_table import ParquetTable
from tableferry.sources.table import reject_null_keys
from tableferry.storage.ledger import Ledger
from tableferry.storage.scratch import scratch_space


@dataclass(frozen=True)
class ReplayReport:
    """Counts of keys by their last replayed operation: upsert or delete."""

    rows_upserted: int
    rows_deleted: int


@dataclass(frozen=True)
class LogReplayer:
    """Restores ``table`` from the export in ``directory`` and replays a transaction log up to a point in time.

    ``transactions`` has ``txn_id``, ``ended`` and ``outcome``. ``writes`` has ``txn_id``, ``ver``, ``is_delete``
    and the table's columns. ``ledger`` checkpoints the restore and the timestamp replayed so far, so later
    calls resume from there. An interrupted call is safe to retry.
    """

    directory: str
    table: ParquetTable
    transactions: DataFrame
    writes: DataFrame
    ledger: Ledger
    options: WriteOptions = WriteOptions()

    @property
    def complete_until(self) -> datetime | None:
        timestamp = (self.ledger.last() or {}).get("complete_until")
        return timestamp and datetime.fromisoformat(timestamp)

    def until(self, cutover: datetime) -> ReplayReport:
        """Apply transactions committed at or before ``cutover`` in commit order. The last write per key wins."""
        if cutover.tzinfo is None:
            raise Refused("The cut-over needs a time zone")
        if self.ledger.last() is None:
            self.ledger.record(
                restored=import_table(
                    self.directory, self.table, options=self.options
                ).rows_written
            )
        watermark = self.complete_until
        if watermark is not None and cutover <= watermark:
            return ReplayReport(0, 0)

        spark, keys = self.table.spark, self.table.keys
        is_committed = (F.col("outcome") == "commit") & (
            F.col("ended") <= F.lit(cutover)
        )
        committed_df = self.transactions.where(
            is_committed
            if watermark is None
            else is_committed & (F.col("ended") > F.lit(watermark))
        )
        writes_df = lookup_join(
            self.writes,
            committed_df.select("txn_id", "ended"),
            ["txn_id"],
            "inner",
            ["ver"],
        )
        latest_df = latest_per_key(
            writes_df,
            keys,
            UpsertRule(["ended", "txn_id", "ver"], ties_are_copies=True),
        )
        counter = RowCounter(
            spark, self.table.name, self.options.report_seconds, probe=lambda: 0
        )
        with counter, scratch_space(spark) as scratch:
            changes = scratch.stage(
                latest_df.drop(KEY_COUNT_COL),
                deleted=F.count_if("is_delete"),
                null_keys=F.count_if(any_null(keys)),
            )
            reject_null_keys(changes.measured, keys)
            self.table.revise(changes.rows, F.col("is_delete"), self.options)
            counter.finish(changes.count)
        report = ReplayReport(
            changes.count - changes.measured["deleted"], changes.measured["deleted"]
        )
        self.ledger.record(complete_until=cutover.isoformat(), **vars(report))
        return report
