"""Streaming upserts into tables.

Spark may replay a micro-batch after a restart. Stored rows are only overwritten by newer versions, so
the writes are idempotent and independent of arrival order.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.columns import any_null, column, columns
from tableferry.jobs.transfer import import_rows
from tableferry.operators.joins import lookup_join
from tableferry.operators.upsert import KEY_COUNT_COL, latest_per_key
from tableferry.options import Overwrite, UpsertRule, WriteOptions
from tableferry.sources.parquet_table import ParquetTable
from tableferry.sources.table import Table
from tableferry.storage.ledger import Ledger
from tableferry.storage.scratch import scratch_space
from tableferry.streaming.base import StreamConfig

log = logging.getLogger(__name__)


def stream_upserts(
    stream: DataFrame,
    table: Table,
    version_col: str,
    config: StreamConfig,
    ignore: Sequence[str] = (),
    options: WriteOptions = WriteOptions(),
) -> StreamingQuery:
    """Upsert incoming rows whose key is new or whose ``version_col`` is greater than the stored value."""
    rule = UpsertRule([version_col], Overwrite.IF_NEWER, ignore)
    ledger = upsert_ledger(table, config)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_entry = ledger.last() or {"batch_id": -1, "rows_so_far": 0}
        if batch_id > last_entry["batch_id"]:
            total_rows = (
                last_entry["rows_so_far"]
                + import_rows(batch_df, table, rule, options).rows_written
            )
            ledger.record(batch_id=batch_id, rows_so_far=total_rows)
            log.info("Rows streamed into %s so far: %d", table.name, total_rows)

    return config.start(table.spark, stream.writeStream.foreachBatch(upsert_batch))


def upsert_ledger(table: Table, config: StreamConfig) -> Ledger:
    """Return the ledger in which :func:`stream_upserts` records each batch ID and the cumulative ``rows_so_far``."""
    return Ledger(table.spark, f"{config.checkpoint}/rows_written")


@dataclass(frozen=True)
class ChildImport:
    """Imports child rows, buffering each one indefinitely until its parent arrives.

    ``link`` is the join key between parents and children. Known parents and pending children are
    stored in tables rather than in streaming state, so one parent's children are distributed
    across many tasks and pending rows can be queried.
    """

    table: ParquetTable
    link: str
    version: str
    state_directory: str
    options: WriteOptions = WriteOptions()

    @property
    def waiting(self) -> ParquetTable:
        return ParquetTable(
            self.table.spark, f"{self.state_directory}/waiting", self.table.keys
        )

    @property
    def known_parents(self) -> ParquetTable:
        return ParquetTable(
            self.table.spark, f"{self.state_directory}/known_parents", [self.link]
        )

    def start(
        self,
        children: DataFrame,
        parents: DataFrame,
        stored_parents: DataFrame,
        config: StreamConfig,
    ) -> StreamingQuery:
        """Start consuming both streams. On the first run, ``stored_parents`` seeds the known parents."""
        if not self.known_parents.exists():
            self.known_parents.upsert(
                stored_parents.select(column(self.link)), options=self.options
            )
        self.table.create_if_absent(children.schema)
        self.waiting.create_if_absent(children.schema)
        valid_children = children.where(~any_null(self.table.keys)).withColumn(
            "_is_parent", F.lit(False)
        )
        parent_keys = parents.where(~any_null([self.link])).select(
            column(self.link), F.lit(True).alias("_is_parent")
        )
        combined_df = valid_children.unionByName(parent_keys, allowMissingColumns=True)
        return config.start(
            self.table.spark, combined_df.writeStream.foreachBatch(self._apply)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process only the children in this batch and the pending children whose parent is in it.

        Children are deleted from ``waiting`` only after they are written to the table, so a failure loses no rows.
        """
        keys = self.table.keys
        join_keys = [self.link]
        parents_table = self.known_parents
        pending_table = self.waiting
        rule = UpsertRule([self.version], Overwrite.IF_NEWER)
        with scratch_space(self.table.spark) as scratch:
            new_parents = scratch.stage(
                batch_df.where("_is_parent").select(*columns(join_keys)).distinct()
            )
            if new_parents.count:
                parents_table.upsert(
                    new_parents.rows,
                    UpsertRule(overwrite=Overwrite.NEVER),
                    self.options,
                )
            resolved_df = lookup_join(
                pending_table.read_near(new_parents.rows),
                new_parents.rows,
                join_keys,
                "left_semi",
                keys,
                new_parents.count,
            )
            resolved = scratch.stage(resolved_df)

            children_df = latest_per_key(
                batch_df.where("NOT _is_parent").drop("_is_parent"), keys, rule
            ).drop(KEY_COUNT_COL)
            children_df = scratch.stage(children_df).rows
            parents_df = parents_table.read_near(children_df).withColumn(
                "_is_due", F.lit(True)
            )
            has_parent = F.col("_is_due").isNotNull()
            joined = scratch.stage(
                lookup_join(children_df, parents_df, join_keys, "left", keys),
                early=F.count_if(~has_parent),
            )

            ready_df = (
                joined.rows.where(has_parent).drop("_is_due").unionByName(resolved.rows)
            )
            import_rows(ready_df, self.table, rule, self.options)
            if joined.measured["early"]:
                pending_table.upsert(
                    joined.rows.where(~has_parent).drop("_is_due"), rule, self.options
                )
            if resolved.count:
                pending_table.revise(resolved.rows, F.lit(True), self.options)
