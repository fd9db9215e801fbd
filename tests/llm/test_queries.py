"""Tests for the built-in queries against the sample tables."""

import hashlib
import html
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableferry.llm import queries
from tests.llm.corpus import index_by_doc_id, records, split_words
from tests.support import assert_matches_sql, write_tables

HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 3 = 1"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return index_by_doc_id(
        queries.table(spark, data_dir, "documents").fillna("", "text")
    )


def fraction_matching(condition, predictions_df, labels_df):
    joined_df = predictions_df.alias("found").join(labels_df.alias("given"), "doc_id")
    return joined_df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_exact_duplicates_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir),
        data_dir,
        queries.EQUAL_TEXT_GROUPS_SQL,
    )


def test_main_text_matches_article_element_content(spark, data_dir):
    pages = queries.table(spark, data_dir, "pages")
    results = records(
        queries.html_main_text(spark, data_dir).join(pages, ["page_id", "url"])
    )
    assert len(results) == pages.count()
    for row in results:
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part)).split()
            for part in re.split("</?(?:p|h1|br)>", article)
        )
        assert row["text"] == "\n".join(" ".join(words) for words in blocks if words)
        assert row["n_chars"] == len(row["text"])


def test_fingerprints_match_hex_encoded_reference_simhash(spark, data_dir, docs):
    results = index_by_doc_id(queries.simhash_groups(spark, data_dir))
    for doc_id, row in docs.items():
        words = row["text"].encode().lower().split()
        shingles = [
            b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        hash_bits = [
            f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles
        ]
        majority_bits = "".join(
            "01"[2 * bit_column.count("1") > len(hash_bits)]
            for bit_column in zip(*hash_bits)
        )
        assert results[doc_id]["fingerprint"] == f"{int(majority_bits or '0', 2):016x}"


def test_token_digests_match_reference_tokenizer(spark, data_dir, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    results = index_by_doc_id(queries.bpe_round_trip(spark, data_dir))
    for doc_id, row in docs.items():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected = [
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        ]
        assert [
            results[doc_id][name]
            for name in ("n_tokens", "ids_sha256", "decoded_sha256")
        ] == expected


def test_each_source_is_within_half_a_document_of_target(spark, data_dir, docs):
    results = index_by_doc_id(queries.source_mix(spark, data_dir))
    sampled_words = Counter()
    for doc_id, row in docs.items():
        assert (
            results[doc_id]["taken"]
            <= 3 * results[doc_id]["size"]
            == 3 * len(split_words(row["text"]))
        )
        sampled_words[row["source"], results[doc_id]["target"]] += results[doc_id][
            "taken"
        ]
    for (source, target), word_count in sampled_words.items():
        sizes = [
            row["size"]
            for doc_id, row in results.items()
            if docs[doc_id]["source"] == source
        ]
        assert abs(word_count - target) <= max(sizes) / 2


def test_line_deduplication_removes_only_whole_lines(spark, data_dir, docs):
    results = index_by_doc_id(queries.recurring_lines(spark, data_dir))
    for doc_id, row in docs.items():
        before, after = (
            Counter(filter(None, text.split("\n")))
            for text in (row["text"], results[doc_id]["text"] or "")
        )
        assert (
            after <= before and (before - after).total() == results[doc_id]["n_dropped"]
        )
    assert 0 < sum(row["n_dropped"] > 0 for row in results.values()) < len(docs)


@pytest.mark.parametrize(
    "query, table, verdict, agreement",
    [
        (
            queries.quality_outliers,
            "labels",
            "base_failed OR found.kept = (quality = 1)",
            0.98,
        ),
        (queries.language_id, "documents", "lang_pred = lang", 0.98),
        (queries.toxicity_severity, "labels", "found.toxic = (given.toxic = 1)", 0.96),
        (queries.perplexity_filter, "labels", "kept = (quality = 1)", 0.9),
    ],
)
def test_predictions_agree_with_sample_labels(
    spark, data_dir, query, table, verdict, agreement
):
    assert (
        fraction_matching(
            verdict, query(spark, data_dir), queries.table(spark, data_dir, table)
        )
        >= agreement
    )


@pytest.mark.parametrize(
    "query, verdict, agreement",
    [
        (queries.toxicity_severity, "found.toxic = (given.toxic = 1)", 0.98),
        (queries.perplexity_filter, "kept = (quality = 1)", 0.9),
    ],
)
def test_predictions_agree_with_held_out_labels(
    spark, tmp_path, query, verdict, agreement
):
    """Use the largest sample, as the others have too few toxic documents to cover every toxic term in training."""
    largest_sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (
        queries.table(spark, largest_sample_dir, name)
        for name in ("documents", "labels")
    )
    training_dir = write_tables(
        tmp_path, documents=documents, labels=labels.where(f"NOT {HOLDOUT_FILTER}")
    )
    assert (
        fraction_matching(
            verdict, query(spark, training_dir), labels.where(HOLDOUT_FILTER)
        )
        >= agreement
    )
