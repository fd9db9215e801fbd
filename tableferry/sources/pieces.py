"""A directory of Parquet files bucketed by key, with one subdirectory per bucket.

The subdirectories are ordinary partitions written by Spark's own writer. Any Parquet reader can read the directory
and sees the bucket as the partition column ``key_piece``. Each file holds one write batch, sorted by key.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tableferry.errors import TransferError
from tableferry.functions.columns import columns, row_size_bytes
from tableferry.operators.packing import batch_number
from tableferry.options import WriteOptions
from tableferry.sources.layout import LOWEST, BUCKET_COL, TableLayout
from tableferry.storage.files import Location
from tableferry.storage.ledger import Ledger
from tableferry.storage.swap import file_swap, recover_swaps

LAYOUT_FILE = "_table.json"
# Ledger of the layout versions after the first; each entry is written atomically.
LAYOUT_VERSIONS_DIR = "_layouts"
# Allowance for the space a value may take in a file beyond its raw size.
ENCODING_OVERHEAD_BYTES = 8
BATCH_COL = "tableferry_batch"
# The file name prefix records whether the file reached a size limit or holds a task's remaining rows for the
# bucket. It is followed by an upper bound on the file's row count.
FULL, REST = "full-", "rest-"
FILE_ROW_LIMIT_REGEX = re.compile(rf"/(?:{FULL}|{REST})(\d+)-")


def bucket_filter_sql(bucket_ids: Collection[int]) -> str:
    return (
        f"{BUCKET_COL} IN ({', '.join(map(str, sorted(bucket_ids)))})"
        if bucket_ids
        else "false"
    )


def rebalance_by_bucket(rows: DataFrame) -> DataFrame:
    """Repartition rows by bucket, letting Spark split a large bucket across several tasks."""
    return rows.hint("rebalance", BUCKET_COL)


def source_file_column() -> Column:
    """Return a column with each stored row's source file, in the format of :meth:`BucketStore.files`."""
    return F.expr(f"concat('{BUCKET_COL}=', {BUCKET_COL}, '/', _metadata.file_name)")


@dataclass(frozen=True)
class BucketStore:
    """Reads and writes the buckets in ``folder``.

    ``check_lease`` is called before each change and raises if this writer no longer holds the table lock.
    """

    folder: Location
    layout: TableLayout
    check_lease: Callable[[], None] = lambda: None

    @classmethod
    def open(cls, folder: Location) -> BucketStore:
        metadata = json.loads((folder / LAYOUT_FILE).read_bytes())
        metadata |= Ledger(folder.spark, str(folder / LAYOUT_VERSIONS_DIR)).last() or {}
        bucket_ids = metadata.get("numbers", list(range(len(metadata["cuts"]) + 1)))
        layout = TableLayout(
            StructType.fromJson(metadata["schema"]), metadata["keys"], [], bucket_ids
        )
        # A boundary saved as a single number sorts before every position with that prefix.
        cuts = [
            cut if isinstance(cut, list) else layout.padded([cut], LOWEST)
            for cut in metadata["cuts"]
        ]
        return cls(folder, replace(layout, cuts=cuts))

    def save_layout(self) -> None:
        """Create a directory for every bucket, so that a missing one can be detected, then save the layout."""
        self.check_lease()
        layout = self.layout
        existing_names = set(self.folder.find("*"))
        for name in set(map(_bucket_dir_name, layout.numbers)) - existing_names:
            (self.folder / name).make_folder()
        versioned_metadata = {"cuts": layout.cuts, "numbers": layout.numbers}
        if LAYOUT_FILE in existing_names:
            Ledger(self.folder.spark, str(self.folder / LAYOUT_VERSIONS_DIR)).record(
                **versioned_metadata
            )
        else:
            static_metadata = {"keys": layout.keys, "schema": layout.schema.jsonValue()}
            (self.folder / LAYOUT_FILE).write_text(
                json.dumps(static_metadata | versioned_metadata)
            )

    def split(
        self, cuts: Collection[Sequence[int]], options: WriteOptions
    ) -> BucketStore:
        """Split the buckets that contain the boundaries in ``cuts``, without rewriting any others.

        The split commits when the new layout is saved; :meth:`recover` cleans up whether or not it committed.
        """
        new_store = replace(self, layout=self.layout.cut_at(cuts))
        if replaced_buckets := set(self.layout.numbers) - set(new_store.layout.numbers):
            new_store.write(
                rebalance_by_bucket(
                    new_store.layout.with_piece(self.read(replaced_buckets))
                ),
                options,
            )
            new_store.save_layout()
            new_store.recover()
        return new_store

    def read(self, bucket_ids: Collection[int]) -> DataFrame:
        """Read the given buckets, including the bucket column, without listing any other subdirectory."""
        return self.read_files(list(map(_bucket_dir_name, sorted(bucket_ids))))

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given files or subdirectories, including the bucket column."""
        if not files:
            return self.read(self.layout.numbers[:1]).where(F.lit(False))
        root = str(self.folder)
        schema = StructType(
            [*self.layout.schema, StructField(BUCKET_COL, IntegerType())]
        )
        reader = self.folder.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*[f"{root}/{name}" for name in files])

    def files(self, bucket_ids: Collection[int]) -> list[str]:
        """List the files in the given buckets, as paths relative to the table directory."""
        return self.folder.find(
            *(f"{_bucket_dir_name(bucket_id)}/*.parquet" for bucket_id in bucket_ids)
        )

    def may_exceed(self, bucket_ids: Collection[int], row_count: int) -> list[int]:
        """Return the buckets that may hold more than ``row_count`` rows, based on the bounds in their file names."""
        upper_bounds = Counter()
        for file in self.files(bucket_ids):
            match = FILE_ROW_LIMIT_REGEX.search(file)
            upper_bounds[_parse_bucket_numbers(file)[0]] += (
                int(match[1]) if match else math.inf
            )
        return [
            bucket_id for bucket_id, bound in upper_bounds.items() if bound > row_count
        ]

    def row_counts(self) -> list[int]:
        """Return the row count of each bucket, in layout order. Only the Parquet footers are read."""
        counts = dict(
            self.read(self.layout.numbers).groupBy(BUCKET_COL).count().collect()
        )
        return [counts.get(bucket_id, 0) for bucket_id in self.layout.numbers]

    def write(
        self,
        rows: DataFrame,
        options: WriteOptions,
        replaced_files: Collection[str] = (),
        **metrics: Column,
    ) -> dict[str, Any]:
        """Atomically add ``rows`` to their buckets in place of ``replaced_files`` and return the observed ``metrics``.

        A new file is started before a row would exceed a limit, based on each row's measured size. A row larger
        than the byte limit gets its own file.
        """
        self.check_lease()
        schema = self.layout.schema
        keys = columns(self.layout.keys)
        observation = Observation()
        metrics["row_count"] = F.count(F.lit(1))
        observed_df = rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
        sorted_df = observed_df.select(
            *columns(schema.names), BUCKET_COL
        ).sortWithinPartitions(BUCKET_COL, *keys)
        batched_df = sorted_df.withColumn(
            BATCH_COL,
            batch_number(
                row_size_bytes(schema) + ENCODING_OVERHEAD_BYTES * len(schema), options
            ),
        )
        with file_swap(self.folder) as swap:
            batched_df.sortWithinPartitions(
                BUCKET_COL, BATCH_COL, *keys
            ).write.partitionBy(BUCKET_COL, BATCH_COL).parquet(str(swap.draft))
            self.check_lease()
            staged_files = swap.draft.find(f"{BUCKET_COL}=*/{BATCH_COL}=*/*.parquet")
            metric_values = observation.get
            swap.commit(
                _final_file_paths(
                    staged_files, min(options.max_rows, metric_values["row_count"])
                ),
                replaced_files,
            )
        return metric_values

    def recover(self) -> None:
        """Complete any interrupted write and archive directories orphaned by a split. Raise if a bucket is missing."""
        recover_swaps(self.folder)
        existing_dirs = set(self.folder.find(f"{BUCKET_COL}=*"))
        expected_dirs = set(map(_bucket_dir_name, self.layout.numbers))
        if missing_dirs := expected_dirs - existing_dirs:
            raise TransferError(
                f"{self.folder} has lost its folder {min(missing_dirs)}"
            )
        for name in existing_dirs - expected_dirs:
            (self.folder / name).set_aside()


def _bucket_dir_name(number: int) -> str:
    return f"{BUCKET_COL}={number}"


def _parse_bucket_numbers(path: str) -> tuple[int, ...]:
    return tuple(map(int, re.findall(r"=(\d+)/", path)))


def _final_file_paths(staged_files: Sequence[str], max_rows: int) -> dict[str, str]:
    """Map the staged files, which Spark partitioned by bucket and batch, to their final paths."""
    partitions = list(map(_parse_bucket_numbers, staged_files))
    written_partitions = set(partitions)
    write_tag = f"{max_rows}-{uuid.uuid4().hex}"
    return {
        staged_file: f"{_bucket_dir_name(bucket_id)}/{FULL if (bucket_id, batch + 1) in written_partitions else REST}{write_tag}-{index:06d}.parquet"
        for index, ((bucket_id, batch), staged_file) in enumerate(
            sorted(zip(partitions, staged_files))
        )
    }
