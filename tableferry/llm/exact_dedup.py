"""Exact deduplication of a growing folder of documents, as a stateful stream of built-in operators.

State is stored in RocksDB and never expires. For each digest it holds the id and location (file and row)
of the first occurrence, but not the text. A later document with the same digest is a duplicate candidate: both
texts are read back from the source and compared byte by byte, so a hash collision cannot drop a document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.columns import column, row_size_bytes
from tableferry.llm.frames import materialise, text_of
from tableferry.operators.joins import lookup_join
from tableferry.operators.key_filter import KeyFilter
from tableferry.storage.files import Location
from tableferry.storage.scratch import ScratchSpace, scratch_space
from tableferry.streaming.base import StreamConfig, read_parquet_stream

# Matches a run of whitespace that is not already a single space.
IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# File pruning is applied only when the texts to fetch span at most this many files.
MAX_LISTED_FILES = 10_000
FIRST_OCCURRENCE_COLUMNS = {
    "doc_id": "first_id",
    "place": "first_place",
    "text": "first_text",
}


def normalise_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, IRREGULAR_SPACE_PATTERN, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally deduplicates ``source``, a Parquet file or folder whose files must remain in place once written.

    State and results are stored in ``folder``, which must be accessible to all executors. After a restart or
    executor loss, the job resumes from there and records each row exactly once.
    """

    spark: SparkSession
    source: str
    schema: StructType
    folder: str
    id_column: str = "doc_id"
    text_column: str = "text"
    digest: Callable[[Column], Column] = sha256
    max_bytes_per_batch: int = 256 * 2**30

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Process all new files and stop, or keep polling for more if ``trigger_interval`` is set."""
        stream = read_parquet_stream(
            self.spark, self._pattern, self.schema, self.max_bytes_per_batch
        )
        row = F.struct(
            F.current_timestamp().alias("seen"),
            column(self.id_column).alias("doc_id"),
            _row_location(),
        )
        digest = self.digest(normalise_whitespace(text_of(self.text_column))).alias(
            "digest"
        )
        # Map-side aggregation prevents skew on hot digests. The unioned input rows bypass the state store.
        first_seen = (
            stream.select(digest, row.alias("row"))
            .groupBy("digest")
            .agg(F.min("row").alias("row"))
        )
        updates = first_seen.union(
            stream.select(F.lit(None).alias("digest"), row.alias("row"))
        )
        writer = updates.writeStream.outputMode("update").foreachBatch(self._record)
        return StreamConfig(f"{self.folder}/state", trigger_interval).start(
            self.spark, writer
        )

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for every row processed so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``place``.

        Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null
        text is treated as empty. Exactly one row per duplicate group is kept: the one with the smallest id,
        regardless of arrival order. Null ids sort last, and ties are broken by ``place``. Other columns are
        ignored, and empty input gives an empty result. Texts of any length are hashed and compared in full;
        state grows with the number of distinct texts, not with their size or duplicate count.
        """
        ledger = self._ledger()
        group_keys = ["first_place", "variant"]
        sort_key = F.struct(F.isnull("doc_id"), "doc_id", "place")
        groups = materialise(
            ledger.groupBy(*group_keys).agg(
                F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
            )
        )
        return lookup_join(
            ledger, groups.rows, group_keys, "inner", ["place"], groups.count
        ).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("keeper.place") == F.col("place")).alias("kept"),
            "digest",
            "place",
        )

    @property
    def _pattern(self) -> str:
        """``source`` as a glob. Streams treat a plain path as a directory, but a glob can also match a single file."""
        parent, separator, name = self.source.rstrip("/").rpartition("/")
        return f"{parent}{separator}{{{re.sub(r'([{},])', r'\\\1', name)}}}"

    def _ledger(self) -> DataFrame:
        location_type = "struct<file: string, row: bigint>"
        id_type = self.schema[self.id_column].dataType.simpleString()
        ledger_schema = f"doc_id {id_type}, place {location_type}, digest string, first_id {id_type}, first_place {location_type}, variant string"
        ledger_dir = Location(self.spark, f"{self.folder}/ledger")
        ledger_dir.make_folder()
        return (
            self.spark.read.schema(ledger_schema)
            .option("recursiveFileLookup", True)
            .parquet(str(ledger_dir))
        )

    def _record(self, updates: DataFrame, batch_id: int) -> None:
        """Write each new row and its first occurrence to the ledger. A replayed batch overwrites its own output."""
        spark = updates.sparkSession
        with scratch_space(spark) as scratch:
            batch_df = scratch.stage(updates).rows.select(
                "row.doc_id", "row.place", "digest"
            )
            first_seen = batch_df.where("digest IS NOT NULL")
            new_rows = batch_df.where("digest IS NULL").drop("digest")
            # A new row that is not the first occurrence of its digest is a duplicate candidate.
            joined = scratch.stage(
                new_rows.join(first_seen.drop("doc_id").hint("merge"), "place", "left")
            ).rows
            self_match_columns = {
                "first_id": F.col("doc_id"),
                "first_place": F.col("place"),
                "variant": F.lit(""),
            }
            ledger_rows = self._compared(
                joined.where("digest IS NULL").drop("digest"), first_seen, scratch
            )
            ledger_rows = ledger_rows.unionByName(
                joined.where("digest IS NOT NULL").withColumns(self_match_columns)
            )
            with Location(
                spark, f"{self.folder}/ledger/batch-{batch_id}"
            ).replacement() as output_dir:
                ledger_rows.write.parquet(str(output_dir))

    def _compared(
        self, candidates: DataFrame, first_seen: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Join each candidate to the first occurrence of its digest and compare their texts.

        ``variant`` is empty if the bytes match. On a hash collision it is the candidate's text, prefixed with ``=``.
        """
        candidate_texts = self._with_texts(candidates, scratch).withColumn(
            "digest", self.digest(F.col("text"))
        )
        originals = first_seen.join(
            candidate_texts.select("digest").distinct().hint("merge"),
            "digest",
            "left_semi",
        )
        originals = self._with_texts(originals, scratch).withColumnsRenamed(
            FIRST_OCCURRENCE_COLUMNS
        )
        is_identical = F.col("text").cast("binary") == F.col("first_text").cast(
            "binary"
        )
        variant = F.when(is_identical, "").otherwise(F.concat(F.lit("="), "text"))
        pairs = lookup_join(candidate_texts, originals, ["digest"], "inner", ["place"])
        return pairs.withColumn("variant", variant).drop("text", "first_text")

    def _with_texts(self, df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Add the normalised ``text`` at each row's ``place``. Most other source rows are filtered before the join."""
        requested = scratch.stage(df, size=F.sum(row_size_bytes([df.schema["place"]])))
        files = [
            row.file
            for row in requested.rows.select("place.file")
            .distinct()
            .limit(MAX_LISTED_FILES + 1)
            .collect()
        ]
        source_df = (
            df.sparkSession.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self._pattern)
        )
        source_texts = source_df.select(
            _row_location(), text_of(self.text_column).alias("text")
        )
        if len(files) <= MAX_LISTED_FILES:
            source_texts = source_texts.where(F.col("place.file").isin(files))
        key_filter = KeyFilter.of(
            requested.rows,
            ["place"],
            requested.count,
            requested.measured["size"] or 0,
            scratch,
        )
        fetched = key_filter.suspects(source_texts).join(
            requested.rows.hint("merge"), "place"
        )
        fetched = scratch.stage(
            fetched.withColumn("text", normalise_whitespace(F.col("text")))
        )
        if fetched.count != requested.count:
            raise FileNotFoundError(
                f"{requested.count - fetched.count} documents are no longer in {self.source}"
            )
        return fetched.rows


def _row_location() -> Column:
    file_path = F.col("_metadata.file_path").alias("file")
    row_index = F.col("_metadata.row_index").alias("row")
    return F.struct(file_path, row_index).alias("place")
