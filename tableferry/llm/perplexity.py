"""A quality filter that rejects the texts with the highest perplexity under a model trained on reference text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.llm.frames import null_safe_group_key, materialise
from tableferry.llm.kneser_ney import KneserNeyModel
from tableferry.operators.joins import lookup_join

# Broadcast up to this many ids (about 50 MB as a hash table) to avoid shuffling the texts.
MAX_BROADCAST_IDS = 1_000_000
DECIMALS = 4


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` whose id appears in ``ids``. Duplicates in ``ids`` have no effect."""
    distinct_ids = materialise(ids.select(column(id_column)).distinct())
    lookup = (
        F.broadcast(distinct_ids.rows)
        if distinct_ids.count <= MAX_BROADCAST_IDS
        else distinct_ids.rows
    )
    return docs.join(lookup, id_column, "left_semi")


def evaluate_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    quantile: float = 0.8,
    slack: float = 1.25,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_symbols``, ``perplexity``, ``threshold`` and ``kept`` for each input row.

    A language's threshold is ``slack`` times the ``quantile`` of its documents' per-byte perplexities. A slack
    of 1 cuts at the quantile itself; a larger one avoids dropping texts from a language with no low-quality ones.
    The quantile is exact over all documents, using log perplexities rounded to four decimals. It is computed
    from value counts, without sorting the texts. Texts exactly at the threshold are kept.

    A null or empty text has no perplexity, is excluded from the quantile and is not kept. A null language is a
    separate group. Ids are only passed through, so they may be null, and duplicate rows are each counted. A very
    long text increases the size of its scoring block by its own size. Other columns are ignored, and empty
    input gives an empty result.
    """
    label = F.struct(
        column(id_column).alias("doc_id"), column(lang_column).alias("lang")
    )
    log_perplexity = F.when(
        F.col("n_symbols") > 1,
        F.round(-F.col("log_probability") / F.col("n_symbols"), DECIMALS),
    )
    scored = model.score(docs, label, text_column).select(
        "label.*", "n_symbols", log_perplexity.alias("surprise")
    )
    scores = materialise(
        scored.withColumn("language", null_safe_group_key(F.col("lang")))
    ).rows

    quantiles = _quantiles_by_language(scores.dropna(subset="surprise"), quantile)
    thresholds = materialise(
        quantiles.select("language", (slack * F.exp("surprise")).alias("threshold"))
    )
    joined = lookup_join(
        scores,
        thresholds.rows,
        ["language"],
        "left",
        ["doc_id", "surprise"],
        thresholds.count,
    )
    is_kept = F.coalesce(F.exp("surprise") <= F.col("threshold"), F.lit(False)).alias(
        "kept"
    )
    return joined.select(
        "doc_id",
        "lang",
        "n_symbols",
        F.exp("surprise").alias("perplexity"),
        "threshold",
        is_kept,
    )


def _quantiles_by_language(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute each language's log perplexity quantile by finding its histogram bin, then its value in that bin."""
    counts = scores.groupBy("language", "surprise").count()
    bins = counts.groupBy(
        "language", F.floor("surprise", F.lit(DECIMALS // 2)).alias("band")
    ).agg(
        F.sum("count").alias("texts"),
        F.collect_list(F.struct("surprise", "count")).alias("values"),
    )
    language_window = Window.partitionBy("language")
    count_below = F.sum("texts").over(language_window.orderBy("band")) - F.col("texts")
    bins = bins.withColumns(
        {"below": count_below, "total": F.sum("texts").over(language_window)}
    )
    quantile_bins = bins.where(
        f"{quantile}D BETWEEN below / total AND (below + texts) / total"
    )
    cumulative_count = F.col("below") + F.sum("count").over(
        Window.partitionBy("language", "band").orderBy("surprise")
    )
    values = quantile_bins.select("*", F.inline("values")).withColumn(
        "share", cumulative_count / F.col("total")
    )
    return (
        values.where(F.col("share") >= quantile)
        .groupBy("language")
        .agg(F.min("surprise").alias("surprise"))
    )
