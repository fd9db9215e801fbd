import itertools
import os
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry import Refused
from tableferry.llm import bpe
from tableferry.llm.bpe import (
    LATIN_LETTERS,
    PUNCTUATION_MARKS,
    BpeCodec,
    CachingEncoder,
    find_chunk_boundaries,
    merge_chunk_tokens,
    load_tokenizer,
)
from tableferry.llm.queries import load_word_codec
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text, records
from tests.support import to_multiset, create_df

TEXT_FRAGMENTS = [
    "the",
    "Ferry",
    "'s",
    "'",
    "re",
    " ",
    " ",
    "\n",
    " ",
    "\x1c",
    "e",
    "́",
    "Σ",
    "İ",
    "12",
    "!?",
    "😀",
    "<|endoftext|>",
    "<|",
    "x" * 40,
]


@pytest.fixture(scope="module")
def codec():
    return load_word_codec()


@pytest.fixture(scope="module")
def encoder(codec):
    return CachingEncoder(codec.definition)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
    st.sets(st.integers(0, 300), max_size=25),
)
def test_merged_chunk_tokens_match_tokenizer_for_any_split(encoder, text, split_points):
    boundaries = sorted(
        {len(text[:offset].encode()) for offset in [0, *split_points, len(text)]}
    )
    data = text.encode()
    chunks = [
        (start, end, encoder(data[start:end]))
        for start, end in itertools.pairwise(boundaries)
    ]
    tokens = np.frombuffer(merge_chunk_tokens(data, chunks, encoder), encoder.dtype)
    assert (
        tokens.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, max_examples=400)
@given(st.text(LATIN_LETTERS + PUNCTUATION_MARKS + " '", max_size=30))
def test_plain_word_fast_path_matches_tokenizer(encoder, text):
    tokens = np.frombuffer(encoder(text.encode()), encoder.dtype)
    assert (
        tokens.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_insertion_changes_only_nearby_chunks():
    def split_chunks(text):
        return {
            text[start:end].decode()
            for start, end in itertools.pairwise(find_chunk_boundaries(text, 128))
        }

    text = generate_text(random.Random(1), 2000, "bb").encode()
    assert (
        len(split_chunks(text)) > 30
        and len(split_chunks(text) - split_chunks(b"A new first sentence. " + text))
        <= 2
    )


def test_token_ids_and_decoded_text_match_tokenizer(spark, codec, either_join):
    rng = random.Random(2)
    tokenizer = load_tokenizer(codec.definition)
    passage = generate_text(rng, 300, "bb")
    rows = [
        (
            doc_id,
            generate_text(rng, doc_id) + passage + generate_text(rng, 30),
            "aa",
            "one",
        )
        for doc_id in range(12)
    ]
    rows += [
        (20, "x" * 3000, None, None),
        (21, "x" * 3000, None, None),
        *edge_case_rows(),
    ]
    encoded_df = replace(codec, average_chunk_bytes=64).encode(
        create_documents_df(spark, rows), decode=True
    )
    actual = records(encoded_df.withColumn("decoded_later", codec.decoder(encoded_df)))
    assert all(row["decoded"] == row["decoded_later"] for row in actual)

    expected = [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        for row in rows
    ]
    assert to_multiset(
        (row["doc_id"], row["n_tokens"], row["token_ids"], row["decoded"])
        for row in actual
    ) == to_multiset(
        (
            doc_id,
            len(ids),
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        for doc_id, ids in expected
    )
    assert all(
        row["reused_bytes"] > 0.7 * len(passage.encode())
        for row in actual
        if row["doc_id"] in range(12)
    )


def test_duplicate_rows_receive_each_shared_chunk_once(
    spark, codec, encoder, monkeypatch
):
    original_texts_with_chunks = bpe._texts_with_chunks

    def fail_on_duplicate_chunks(batches):
        for ids, docs in original_texts_with_chunks(batches):
            if any(
                len(chunks) > len({chunk["start"] for chunk in chunks})
                for _, chunks in docs
            ):
                raise ValueError("A text was sent one of its chunks twice")
            yield ids, docs

    monkeypatch.setattr(bpe, "_texts_with_chunks", fail_on_duplicate_chunks)
    text = generate_text(random.Random(3), 200)
    ids = [1] * 40 + [None] * 40 + [2]
    docs_df = create_documents_df(
        spark, [(doc_id, text, "aa", "one") for doc_id in ids]
    )
    encoded_df = (
        replace(codec, average_chunk_bytes=64)
        .encode(docs_df)
        .select("doc_id", "token_ids", "reused_bytes")
    )
    tokens = np.array(
        encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
    ).tobytes()
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, tokens, len(text)) for doc_id in ids
    )


def test_empty_table_and_null_ids(spark, codec):
    assert records(codec.encode(create_documents_df(spark, []))) == []
    null_df = create_df(spark, "token_ids BINARY", [(None,)])
    assert to_multiset(null_df.select(codec.decoder(null_df))) == to_multiset([(None,)])


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(Refused, match="white space"):
        BpeCodec.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
