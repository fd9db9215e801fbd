"""Tables accessed through a database's native Spark connector.

The connector handles batching, retries and upserts. This module prepares the rows,
passes the settings through, and counts acknowledged rows.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.functions.columns import any_null, column
from tableferry.operators.filters import summarise_error
from tableferry.operators.portions import stage_for_portions
from tableferry.operators.upsert import (
    KEY_COUNT_COL,
    resolve_upserts,
    conform_to_schema,
    count_if_keys_unique,
    deduplicate_by_key,
    writable_fields,
)
from tableferry.options import Overwrite, UpsertRule, WriteOptions
from tableferry.progress import ProgressCallback, unreported
from tableferry.sources.acknowledgements import AckedRowCounter
from tableferry.sources.table import Table, reject_null_keys
from tableferry.storage.scratch import scratch_space

# Option names that the connector expects.
METHOD_OPTION = "method"
ROWS_OPTION = "batch.rows"
BYTES_OPTION = "batch.sizelimit"
RETRIES_OPTION = "write.retry.count"
TABLE_OPTION = "dbtable"


def connector_options(options: WriteOptions) -> dict[str, str]:
    return {
        METHOD_OPTION: str(options.method),
        ROWS_OPTION: str(options.max_rows),
        BYTES_OPTION: str(options.max_bytes),
        RETRIES_OPTION: str(options.retries),
    }


class UpsertingTable(Table):
    """A table whose data store treats appended rows as upserts on its primary key.

    ``settings`` are passed unchanged to reads and writes, and override the write options. ``keys``
    is optional. If given, the input is deduplicated by key first, which determines the row that is
    kept and avoids repeated writes to hot keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str],
        settings: Mapping[str, str] | None,
    ):
        super().__init__(spark, name, keys)
        self._settings = dict(settings or {})

    def read(self) -> DataFrame:
        try:
            return self._load()
        except AnalysisException as error:
            raise Refused(
                f"Cannot read {self.name}: {summarise_error(error)}"
            ) from error

    def upsert(
        self,
        df: DataFrame,
        rule: UpsertRule = UpsertRule(),
        options: WriteOptions = WriteOptions(),
        progress: ProgressCallback = unreported,
    ) -> int:
        """See :meth:`Table.upsert`. Rows are counted when the task that sends them to the connector finishes.

        Tasks write concurrently, in a single job or in one job per chunk of ``options.commit_rows`` rows. After a
        failure, the store contains every counted row and possibly some batches from interrupted tasks.
        """
        progress(0)
        if self._given_keys or rule.order_by or rule.overwrite != Overwrite.ALWAYS:
            df, min_row_count = self._accepted(df, rule)
        else:
            df, min_row_count = df.withColumn(KEY_COUNT_COL, F.lit(1)), 0
        weight = (
            F.col(KEY_COUNT_COL) if rule.overwrite == Overwrite.ALWAYS else F.lit(1)
        )
        write_cols = [column(field.name) for field in writable_fields(df, rule)]
        ack_counter = AckedRowCounter(progress)
        with closing(self._parts(df, min_row_count, options.commit_rows)) as chunks:
            for chunk_df in chunks:
                output_df = ack_counter.counting(chunk_df, weight).select(*write_cols)
                self._append(
                    output_df, {**connector_options(options), **self._settings}
                )
        return ack_counter.total

    def _parts(
        self, df: DataFrame, min_row_count: int, max_chunk_rows: int | None
    ) -> Iterator[DataFrame]:
        if max_chunk_rows is None:
            yield df
            return
        sort_cols = list(map(column, self._given_keys))
        with scratch_space(self.spark) as scratch:
            staged = stage_for_portions(
                df, min_row_count, sort_cols, max_chunk_rows, scratch
            )
            for chunk in self.portions(staged, sort_cols, max_chunk_rows, scratch):
                yield chunk.rows

    def _accepted(self, df: DataFrame, rule: UpsertRule) -> tuple[DataFrame, int]:
        """Return the rows to upsert under ``rule``, deduplicated by key, and a lower bound on their count."""
        target_df, keys = self.read(), self.keys
        conformed_df = conform_to_schema(df, target_df.schema, keys, rule)
        reject_null_keys(
            {"null_keys": conformed_df.where(any_null(keys)).count()}, keys
        )
        unique_count = count_if_keys_unique(conformed_df, keys, rule)
        deduped_df = deduplicate_by_key(conformed_df, keys, rule, unique_count)
        common_cols = [
            column(name) for name in target_df.columns if name in deduped_df.columns
        ]
        upserts_df = resolve_upserts(
            deduped_df, target_df.select(*common_cols), keys, rule
        )
        return upserts_df, unique_count if rule.overwrite == Overwrite.ALWAYS else 0

    @abstractmethod
    def _load(self) -> DataFrame: ...

    @abstractmethod
    def _append(self, df: DataFrame, options: Mapping[str, str]) -> None: ...


class ConnectorTable(UpsertingTable):
    """The table ``name``, accessed through the Spark data source ``source``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        name: str,
        keys: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, name, keys, settings)
        self._source = source

    def _load(self) -> DataFrame:
        reader = self.spark.read.format(self._source).options(**self._settings)
        return reader.option(TABLE_OPTION, self.name).load()

    def _append(self, df: DataFrame, options: Mapping[str, str]) -> None:
        writer = df.write.format(self._source).mode("append").options(**options)
        writer.option(TABLE_OPTION, self.name).save()
