"""Import string-typed source data, quarantining rows that fail type conversion."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tableferry.functions.columns import any_of, column, columns
from tableferry.functions.text import parse_text
from tableferry.jobs.transfer import import_rows
from tableferry.options import UpsertRule, WriteOptions
from tableferry.sources.folders import write_folder
from tableferry.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TextImportReport:
    """Counts of valid and quarantined input rows. Both include duplicates."""

    valid_rows: int
    quarantined_rows: int


class TextRowParser:
    """Parses the string columns of the input rows into the types defined by ``schema``.

    Nulls are valid except in key columns, and key values must be unsigned.
    """

    def __init__(self, rows: DataFrame, schema: StructType, keys: Sequence[str]):
        self._rows = rows
        self._converted: dict[str, Column] = {}
        self._is_bad: dict[str, Column] = {}
        string_columns = {
            field.name.lower(): field.name
            for field in rows.schema
            if field.dataType == StringType()
        }
        for field in schema:
            name = string_columns.get(field.name.lower())
            is_key = field.name in keys
            if name and (is_key or field.dataType != StringType()):
                parsed = self._converted[name] = parse_text(
                    column(name), field.dataType, signed=not is_key
                )
                self._is_bad[name] = parsed.isNull() & (
                    column(name).isNotNull() | is_key
                )

    def valid(self) -> DataFrame:
        """Return the rows in which every value parses, converted to the target types."""
        return self._rows.where(~any_of(self._is_bad.values())).withColumns(
            self._converted
        )

    def quarantine(self, directory: str) -> TextImportReport:
        """Write each distinct invalid row with its raw values, its ``bad_columns`` and a ``copies`` count."""
        column_errors = [
            F.when(is_bad, F.lit(name)) for name, is_bad in self._is_bad.items()
        ]
        bad_columns = F.array_compact(F.array(*column_errors)).cast("array<string>")
        bad_row = F.struct(
            *columns(self._rows.columns), bad_columns.alias("bad_columns")
        )
        # Valid rows all share a null grouping key, so one pass gives exact valid and invalid counts.
        grouped = self._rows.groupBy(
            F.when(any_of(self._is_bad.values()), bad_row).alias("row")
        )
        is_valid = F.col("row").isNull()
        observation = Observation()
        counts_df = grouped.agg(F.count(F.lit(1)).alias("copies")).observe(
            observation,
            F.sum(F.when(is_valid, F.col("copies"))).alias("valid"),
            F.sum(F.when(~is_valid, F.col("copies"))).alias("bad"),
        )
        write_folder(counts_df.where(~is_valid).select("row.*", "copies"), directory)
        report = TextImportReport(
            observation.get["valid"] or 0, observation.get["bad"] or 0
        )
        log.info(
            "%d rows are valid, %d are set aside in %s",
            report.valid_rows,
            report.quarantined_rows,
            directory,
        )
        return report


def import_text(
    rows: DataFrame,
    table: Table,
    quarantine_directory: str,
    rule: UpsertRule = UpsertRule(),
    options: WriteOptions = WriteOptions(),
) -> TextImportReport:
    """Convert ``rows`` to the table's types, quarantine the invalid rows and upsert the valid ones."""
    parser = TextRowParser(rows, table.read().schema, table.keys)
    report = parser.quarantine(quarantine_directory)
    import_rows(parser.valid(), table, rule, options)
    return report
