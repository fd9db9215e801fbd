"""Quality filters that reject documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.llm.frames import null_safe_group_key, materialise, text_of
from tableferry.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tableferry.llm.text_statistics import text_statistics
from tableferry.storage.scratch import scratch_space

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Feature expressions, transformed to be approximately normal, mapped to their minimum meaningful standard deviation.
FEATURE_STD_FLOORS = {
    "ln(n_words)": 0.25,
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_dup_lines / n_words)": 0.04,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


def detect_quality_outliers(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    inlier_share: float = 0.9999,
    prior_texts: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Return ``doc_id``, the five text statistics, ``base_failed``, ``kept`` and ``distance`` for each input row.

    A document fails the base rules if it is too short or too repetitive. The rest are scored against the
    minimum covariance determinant (MCD) estimate for their language and source, and are kept if the squared
    Mahalanobis ``distance`` is within the ``inlier_share`` quantile of the chi-square distribution. Each source's
    estimate is shrunk toward the language-level estimate, which has the weight of ``prior_texts`` documents.
    Small sources thus rely on their language and large ones on their own data, with a smooth transition between.

    Null text is treated as empty and fails the base rules with a null distance. A null language or source forms
    its own group; a language's only document cannot be an outlier and is kept. Tied documents share their weight
    in an estimate and get the same result. IDs are only passed through, so they may be null, and duplicate rows
    are each counted. All words of a document are held in memory and sorted in one task, regardless of its size.
    Other columns are ignored, and empty input produces an empty result.
    """
    lang = column(lang_column)
    source = column(source_column)
    stats_df = docs.select(
        column(id_column).alias("doc_id"),
        F.xxhash64(null_safe_group_key(lang)).alias("language"),
        F.xxhash64(null_safe_group_key(lang, source)).alias("origin"),
        F.inline(F.array(text_statistics(text_of(text_column)))),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < max(min_words, 1)) | is_repetitive
    features = {
        f"x{axis}": F.when(~failed, F.expr(formula))
        for axis, formula in enumerate(FEATURE_STD_FLOORS)
    }
    estimator = RobustCovariance(list(FEATURE_STD_FLOORS.values()))

    with scratch_space(docs.sparkSession) as scratch:
        df = scratch.stage(
            stats_df.withColumns(
                {"base_failed": failed, "spread": F.xxhash64("*"), **features}
            )
        ).rows
        valid_df = df.where("NOT base_failed")
        group_key = F.explode(F.array("origin", "language")).alias("cell")
        estimates = estimator.fit(
            valid_df.select(group_key, "spread", *features), scratch
        )
        parent_groups = valid_df.selectExpr(
            "origin AS cell", "language AS parent"
        ).distinct()
        estimates = estimator.shrunk(estimates, parent_groups, prior_texts, scratch)
        is_inlier = F.col("distance") <= chi_square_quantile(
            inlier_share, len(FEATURE_STD_FLOORS)
        )
        is_kept = (~F.col("base_failed") & is_inlier).alias("kept")
        distance = F.round("distance", 6).alias("distance")
        scored_df = estimator.distances(
            df.withColumnRenamed("origin", "cell"), estimates
        )
        return materialise(
            scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed", is_kept, distance)
        ).rows
