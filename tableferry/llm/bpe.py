"""BPE encoding with chunk-level deduplication across documents.

Texts are split by content-defined chunking: a rolling hash picks boundaries from nearby bytes only, so
duplicates and shared passages produce the same chunks at any offset. A chunk shared by several documents
is encoded once and its tokens are joined back to each of them. Chunk boundaries can fall inside words, so
the text around each boundary is re-encoded. The result is identical to tokenizing each text in full.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableferry.errors import Refused
from tableferry.functions.columns import column
from tableferry.llm.batches import (
    SLICE_BYTES,
    to_bytes_list,
    compress_text,
    decompress_texts,
    iter_slices,
)
from tableferry.llm.frames import row_content_key, materialise, text_of

# Gear hash table with one random number per byte value. The hash shifts and sums the entries for the last 32 bytes.
GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")
MIN_CHUNK_BYTES = 64
MAX_CACHED_WORDS = 250_000
INITIAL_OVERLAP = 8
WHITESPACE_PATTERN = re.compile(rb"\s")
UP_TO_LAST_SPACE_PATTERN = re.compile(rb".*\s", re.DOTALL)
LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
PUNCTUATION_MARKS = ",.;:!?"
PLAIN_WORD_PATTERN = re.compile(f"[{LATIN_LETTERS}]+(?P<stop>[{PUNCTUATION_MARKS}]?)")


def find_chunk_boundaries(text: bytes, average_bytes: int) -> list[int]:
    """Return the byte offsets of the text's chunk boundaries, which never split a UTF-8 character."""
    byte_values = np.frombuffer(text, np.uint8)
    hashes = GEAR_TABLE[byte_values]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    offsets = np.flatnonzero(hashes < 2**32 // average_bytes)
    offsets = offsets[
        (byte_values[offsets] & 0xC0 != 0x80)
        & (np.diff(offsets, prepend=0) >= min(MIN_CHUNK_BYTES, average_bytes))
    ]
    return [0, *offsets.tolist(), len(text)] if text else []


class CachingEncoder(dict):
    """Encodes text to packed token IDs with a per-word cache. IDs are 16-bit if the vocabulary fits."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.dtype = np.dtype(
            "<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._merge, self._spelling = (
            self.tokenizer.model.tokenize,
            _build_letter_mapping(self.tokenizer),
        )

    def __call__(self, text: bytes) -> bytes:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not (self._spelling and (plain_match := PLAIN_WORD_PATTERN.fullmatch(text))):
            packed_ids = self._packed(
                self.tokenizer.encode(text, add_special_tokens=False).ids
            )
        elif plain_match["stop"]:
            packed_ids = self[word[:-1]] + self[word[-1:]]
        else:
            packed_ids = self._packed(
                [token.id for token in self._merge(text.translate(self._spelling))]
            )
        self[word] = packed_ids
        return packed_ids

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each Latin letter to its normalised, pre-tokenized form, or return ``None`` if that depends on context.

    Normalisation and pre-tokenization take twice as long as the BPE merges; the mapping lets plain words skip both.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not tokenizer.pre_tokenizer or any(
        set(token) <= set(LATIN_LETTERS + PUNCTUATION_MARKS) for token in added_tokens
    ):
        return None
    mapping = {ord(letter): "".join(pre_tokenize(letter)) for letter in LATIN_LETTERS}
    probe = LATIN_LETTERS + LATIN_LETTERS[::-1]
    is_consistent = all(
        pre_tokenize(probe + suffix)
        == [probe.translate(mapping), *pre_tokenize(suffix)]
        for suffix in ["", *PUNCTUATION_MARKS]
    )
    return mapping if is_consistent else None


def make_decoder(tokenizer: Tokenizer) -> Callable[[list[bytes | None]], pa.Array]:
    """Return a function that decodes packed IDs. If the tokenizer has no decoder, tokens are joined with spaces."""
    vocabulary = pa.array(
        map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
    )

    def decode(packed_ids: list[bytes | None]) -> pa.Array:
        id_arrays = [
            None if ids is None else np.frombuffer(ids, "<u4") for ids in packed_ids
        ]
        if tokenizer.decoder:
            texts = (
                (
                    None
                    if ids is None
                    else tokenizer.decode(ids.tolist(), skip_special_tokens=False)
                )
                for ids in id_arrays
            )
            return pa.array(texts, pa.string())
        ids = pa.array(id_arrays, pa.list_(pa.uint32()))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                ids.offsets, vocabulary.take(ids.values), mask=ids.is_null()
            ),
            " ",
        )

    return decode


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def merge_chunk_tokens(
    text: bytes,
    pieces: Iterable[tuple[int, int, bytes]],
    encode: Callable[[bytes], bytes],
) -> bytes:
    """Merge the (start, end, tokens) of consecutive chunks into the tokens of the full ``text``.

    At each boundary, a window on either side is re-encoded separately. If both match the existing tokens
    exactly, those tokens are replaced by the encoding of the combined window; otherwise the window size
    doubles. Windows end at whitespace or at the edge of the text or chunk, so the worst case re-encodes
    everything up to the end of the chunk.
    """
    tokens = bytearray()
    for start, end, chunk_tokens in pieces:
        for overlap in (INITIAL_OVERLAP << attempt for attempt in itertools.count()):
            left_match = UP_TO_LAST_SPACE_PATTERN.match(
                text, max(start - 2 * overlap, 0), start
            )
            right_match = WHITESPACE_PATTERN.search(
                text, min(start + overlap, end), end
            )
            if not left_match and start > 2 * overlap:
                continue
            low = left_match.end() if left_match and start > 2 * overlap else 0
            high = right_match.start() if right_match else end
            left_tokens = encode(text[low:start])
            right_tokens = encode(text[start:high])
            if tokens.endswith(left_tokens) and chunk_tokens.startswith(right_tokens):
                tokens[len(tokens) - len(left_tokens) :] = (
                    encode(text[low:high]) + chunk_tokens[len(right_tokens) :]
                )
                break
            if (low, high) == (0, end):
                tokens[:] = encode(text[:end])
                break
    return bytes(tokens)


@dataclass(frozen=True)
class BpeCodec:
    """Encodes and decodes text with a ``tokenizers`` JSON definition whose tokens never contain or span whitespace.

    No special tokens are added, and the file's truncation and padding settings are ignored.
    """

    definition: str
    average_chunk_bytes: int = 1024

    @classmethod
    def from_file(cls, path: str, average_chunk_bytes: int = 1024) -> BpeCodec:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        encoder = CachingEncoder(tokenizer_json)
        probe = " One  two,\n\tthree's 45 "
        expected_ids = encoder.tokenizer.encode(probe, add_special_tokens=False).ids
        if (
            np.frombuffer(encoder(probe.encode()), encoder.dtype).tolist()
            != expected_ids
        ):
            raise Refused(f"The tokens of {path} depend on white space")
        return cls(tokenizer_json, average_chunk_bytes)

    def encode(
        self,
        docs_df: DataFrame,
        decode: bool = False,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Tokenize each input row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``reused_bytes``.

        Token IDs are packed as little-endian unsigned 32-bit integers. ``reused_bytes`` counts the bytes of text
        in shared chunks. Null or empty text has no tokens. Document IDs may be null, duplicate rows are preserved,
        other columns are ignored, and empty input gives an empty result. ``decode`` adds a ``decoded`` column
        equivalent to :meth:`decoder`, without needing a second Python worker per task.

        Texts are compressed and shuffled once, and both joins reuse that shuffle. Adaptive query execution splits
        the skewed join partition of a very common chunk. Duplicate texts are distributed by document ID; only rows
        with the same ID and text must go to the same task, which streams through them. Each text and its tokens
        are held in memory in a single task, regardless of length.
        """
        tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
            self.definition
        )
        average_bytes = self.average_chunk_bytes
        text = text_of(text_column)
        key = F.coalesce(row_content_key(text, column(id_column)), F.lit(b"")).alias(
            "key"
        )
        split_df = docs_df.select(key, text.alias("text")).mapInArrow(
            lambda batches: _split_into_chunks(batches, average_bytes),
            "key binary, start int, end int, digest binary",
        )
        chunks_df = materialise(split_df).rows
        distinct_chunks_df = chunks_df.groupBy("digest").agg(
            F.min(F.struct("key", "start", "end")).alias("home"),
            F.max("key").alias("last"),
        )
        shared_chunks_df = distinct_chunks_df.where(
            F.col("home.key") != F.col("last")
        ).select("digest", "home.*")
        chunks_to_encode_df = shared_chunks_df.groupBy("key").agg(
            F.collect_list(F.struct("start", "end", "digest")).alias("chunks")
        )

        # Pack the row into a single struct so that both joins reuse the same shuffle.
        doc_struct = F.struct(
            column(id_column).alias("doc_id"), compress_text(text).alias("text")
        ).alias("doc")
        texts_df = docs_df.select(key, doc_struct).repartition("key")
        encoded_chunks_df = (
            texts_df.join(chunks_to_encode_df, "key")
            .dropDuplicates(["key"])
            .mapInArrow(
                lambda batches: _encode_chunks(
                    batches, CachingEncoder(tokenizer_broadcast.value)
                ),
                "digest binary, tokens binary",
            )
        )
        occurrences_df = chunks_df.join(encoded_chunks_df, "digest")
        # Duplicate rows share a key, so collect_list would give each of them the chunks of every duplicate.
        doc_chunks_df = occurrences_df.groupBy("key").agg(
            F.collect_set(F.struct("start", "end", "tokens")).alias("chunks")
        )
        id_type = docs_df.select(column(id_column)).schema[0].dataType.simpleString()
        return texts_df.join(doc_chunks_df, "key", "left").mapInArrow(
            lambda batches: _assemble_documents(
                batches, CachingEncoder(tokenizer_broadcast.value), decode
            ),
            f"doc_id {id_type}, n_tokens long, token_ids binary, reused_bytes long{', decoded string' * decode}",
        )

    def decoder(self, encoded_df: DataFrame, ids_column: str = "token_ids") -> Column:
        """Return a column that decodes the packed IDs in ``encoded_df``, preserving special tokens and nulls."""
        tokenizer_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
            self.definition
        )

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode_ids = make_decoder(load_tokenizer(tokenizer_broadcast.value))
            for batch in batches:
                yield pa.concat_arrays(
                    [
                        decode_ids(batch[row_slice].to_pylist())
                        for row_slice in iter_slices(batch)
                    ]
                )

        return decode(column(ids_column))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], average_bytes: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "key": pa.binary(),
            "start": pa.int32(),
            "end": pa.int32(),
            "digest": pa.binary(),
        }
    )
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            chunks = [
                {
                    "key": key,
                    "start": start,
                    "end": end,
                    "digest": hashlib.sha256(text[start:end]).digest()[:16],
                }
                for key, text in zip(
                    batch["key"][row_slice].to_pylist(),
                    to_bytes_list(batch["text"][row_slice]),
                )
                for start, end in itertools.pairwise(
                    find_chunk_boundaries(text, average_bytes)
                )
            ]
            yield pa.RecordBatch.from_pylist(chunks, schema)


def _texts_with_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, list[tuple[bytes, list[dict]]]]]:
    for batch in batches:
        compressed = batch["doc"].field("text")
        for row_slice in iter_slices(compressed, SLICE_BYTES // 4):
            chunks = (
                doc_chunks or []
                for doc_chunks in batch["chunks"][row_slice].to_pylist()
            )
            yield batch["doc"].field("doc_id")[row_slice], list(
                zip(decompress_texts(compressed[row_slice]), chunks)
            )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], encoder: CachingEncoder
) -> Iterator[pa.RecordBatch]:
    for _, docs in _texts_with_chunks(batches):
        tokens_by_digest = {
            chunk["digest"]: encoder(text[chunk["start"] : chunk["end"]])
            for text, chunks in docs
            for chunk in chunks
        }
        yield pa.record_batch(
            {
                "digest": pa.array(tokens_by_digest.keys(), pa.binary()),
                "tokens": pa.array(tokens_by_digest.values(), pa.binary()),
            }
        )


def _assemble_documents(
    batches: Iterator[pa.RecordBatch], encoder: CachingEncoder, decode: bool
) -> Iterator[pa.RecordBatch]:
    decode_ids = make_decoder(encoder.tokenizer) if decode else None
    for doc_ids, docs in _texts_with_chunks(batches):
        packed_ids, reused_bytes = [], []
        for text, chunks in docs:
            tokens_by_span = {
                (chunk["start"], chunk["end"]): chunk["tokens"] for chunk in chunks
            }
            spans = itertools.pairwise(
                sorted({0, len(text), *itertools.chain(*tokens_by_span)})
            )
            pieces = (
                (
                    *span,
                    (
                        tokens_by_span[span]
                        if span in tokens_by_span
                        else encoder(text[slice(*span)])
                    ),
                )
                for span in spans
            )
            packed_ids.append(
                np.frombuffer(merge_chunk_tokens(text, pieces, encoder), encoder.dtype)
                .astype("<u4")
                .tobytes()
            )
            reused_bytes.append(sum(end - start for start, end in tokens_by_span))
        token_counts = [len(tokens) // 4 for tokens in packed_ids]
        output_columns = {
            "doc_id": doc_ids,
            "n_tokens": token_counts,
            "token_ids": packed_ids,
            "reused_bytes": reused_bytes,
        }
        yield pa.record_batch(
            output_columns | {"decoded": decode_ids(packed_ids)}
            if decode
            else output_columns
        )
