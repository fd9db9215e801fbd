"""Converts raw documents to token ids for training: filter, clean, deduplicate, mix and encode.

Each stage reads the full output of the previous one, which is first materialised to shared storage. Every
stage handles nulls in any column, empty and very long texts, duplicate rows and an empty table. All but the
last preserve their input columns, regardless of name. Stages that run Python lower the session's Arrow batch
limits unless they are already set explicitly; :func:`run` restores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.batches import set_default_batch_limits, small_batches
from tableferry.llm.frames import materialise
from tableferry.llm.line_templates import LineTemplateDeduplicator
from tableferry.llm.mixing import plain_text_weight
from tableferry.llm.queries import (
    NEAR_DUPLICATE_DETECTOR,
    SOURCE_MIXER,
    table,
    build_toxicity_model,
    load_word_codec,
)
from tableferry.storage.scratch import scratch_space


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    set_default_batch_limits(spark)
    return build_toxicity_model(spark, sf_dir).drop_from(docs)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop boilerplate lines and update ``n_chars`` if present. All rows are kept, and null texts stay null.

    Near-duplicates count as one document, so they reach the next stage intact and one of them is kept there. The
    first occurrence of each line template is preserved, so a passage shared by many documents is also kept once.
    """
    set_default_batch_limits(spark)
    cleaned = LineTemplateDeduplicator(
        keep_first=True, near_copies=NEAR_DUPLICATE_DETECTOR
    ).drop_from(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    set_default_batch_limits(spark)
    return NEAR_DUPLICATE_DETECTOR.drop_from(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times according to the source mix. Null counts as a separate source."""
    return SOURCE_MIXER.apply(docs, plain_text_weight())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per input row, with packed ``token_ids`` and their decoded text. A null text has no tokens."""
    set_default_batch_limits(spark)
    return (
        load_word_codec()
        .encode(docs, decode=True)
        .select("doc_id", "n_tokens", "token_ids", "decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs, (*upstream_stages, final_stage) = table(spark, sf_dir, "documents"), (
        stage for _, stage in STAGES
    )
    with small_batches(spark), scratch_space(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir)).rows
        return materialise(final_stage(spark, docs, sf_dir)).rows
