"""Utilities for processing Arrow batches of text in slices of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
# Spark's defaults let a batch of documents grow to 64 MiB, and both the JVM and Python hold copies of it.
ARROW_BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def set_default_batch_limits(spark: SparkSession) -> None:
    """Set Arrow batch limits suited to text data, without overriding any the session already sets."""
    for key, limit in ARROW_BATCH_LIMITS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, limit)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`set_default_batch_limits` for the duration of the ``with`` block."""
    unset_keys = [
        key for key in ARROW_BATCH_LIMITS if spark.conf.get(key, None) is None
    ]
    set_default_batch_limits(spark)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, whose allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about ``target_bytes`` each. Rows are never split."""
    row_sizes = (
        pc.binary_length(texts)
        .fill_null(0)
        .to_numpy(zero_copy_only=False)
        .astype(np.int64)
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // target_bytes, prepend=-1)
    ).tolist()
    yield from map(slice, starts, [*starts[1:], len(texts)])
    release_memory()


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def to_code_points(texts: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def iter_windows(
    texts: Sequence[str | bytes], overlap: int, stride: int = SLICE_BYTES
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield sliding windows over the concatenated texts, each with the index of the text at every position.

    Windows start ``stride`` apart and extend ``overlap`` positions into the next window, so arrays
    computed per window stay small regardless of text length.
    """
    end_offsets = np.cumsum([len(text) for text in texts], dtype=np.int64)
    total_length = int(end_offsets[-1]) if len(end_offsets) else 0
    for start in range(0, total_length, stride):
        stop = min(start + stride + overlap, total_length)
        yield slice(start, stop), np.repeat(
            np.arange(len(end_offsets)),
            np.diff(end_offsets.clip(start, stop), prepend=start),
        )


def compress_text(text: Column) -> Column:
    """Compress a text column with Zstandard, to about two thirds of its shuffle size under Spark's own codec."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        return pa.array(
            [
                compressor.compress(text)
                for row_slice in iter_slices(texts)
                for text in to_bytes_list(texts[row_slice])
            ],
            pa.binary(),
        )

    return compress(text)


def decompress_texts(compressed: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()))
