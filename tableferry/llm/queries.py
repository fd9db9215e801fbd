"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.bpe import BpeCodec
from tableferry.llm.exact_dedup import ExactDeduplicator
from tableferry.llm.html_text import main_text
from tableferry.llm.kneser_ney import train_kneser_ney
from tableferry.llm.language import train_language_model
from tableferry.llm.line_templates import LineTemplateDeduplicator
from tableferry.llm.mixing import SourceMixer, plain_text_weight
from tableferry.llm.perplexity import evaluate_perplexity, filter_by_ids
from tableferry.llm.quality_outliers import detect_quality_outliers
from tableferry.llm.simhash import NearDuplicateDetector
from tableferry.llm.toxicity import ToxicityModel, train_toxicity_model
from tableferry.storage.scratch import new_work_folder

NEAR_DUPLICATE_DETECTOR = NearDuplicateDetector(shingle_words=3, max_distance=2)
SOURCE_MIXER = SourceMixer(weights=(1, 2, 3), budget=1.0, max_epochs=3)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a three-grade toxicity model (harmless, mild, severe) from the binary labels in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    return train_toxicity_model(docs, labels, "toxic", split_top_grade=2)


def load_word_codec(tokenizer_dir: str | None = None) -> BpeCodec:
    return BpeCodec.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers within its language and source."""
    return detect_quality_outliers(table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training by ID checksum."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    prediction = train_language_model(docs.where(~held_out)).predictor(docs)
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select(
        "doc_id",
        "held_out",
        F.col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page, along with its length."""
    texts = table(spark, data_dir, "pages").select(
        "page_id", "url", main_text().alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


EQUAL_TEXT_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
       sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
WINDOW equal AS (PARTITION BY plain)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest ID that has the same text after whitespace normalisation."""
    source_path = f"{data_dir}/documents.parquet"
    job = ExactDeduplicator(
        spark,
        source_path,
        spark.read.parquet(source_path).schema,
        new_work_folder(spark),
    )
    job.start().awaitTermination()
    return job.decisions().select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = NEAR_DUPLICATE_DETECTOR.groups(table(spark, data_dir, "documents"))
    groups = groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    encoded = load_word_codec().encode(table(spark, data_dir, "documents"), decode=True)
    ids_hash = F.sha2("token_ids", 256)
    decoded_hash = F.sha2("decoded", 256)
    return encoded.select(
        "doc_id",
        "n_tokens",
        ids_hash.alias("ids_sha256"),
        decoded_hash.alias("decoded_sha256"),
        "reused_bytes",
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity from 0 to 2 and flag toxic documents."""
    score = build_toxicity_model(spark, data_dir).scorer().alias("score")
    scores = (
        table(spark, data_dir, "documents")
        .select("doc_id", score)
        .select("doc_id", "score.*")
    )
    return scores.withColumn("toxic", F.col("grade") > 0)


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on high-quality, non-toxic documents."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    return evaluate_perplexity(
        docs,
        train_kneser_ney(
            filter_by_ids(docs, labels.where("quality = 1 AND toxic = 0"))
        ),
    )


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose templates recur across documents, returning the cleaned documents and those templates."""
    return LineTemplateDeduplicator().report(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights cycling through 1, 2 and 3."""
    return SOURCE_MIXER.plan(table(spark, data_dir, "documents"), plain_text_weight())
