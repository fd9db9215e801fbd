"""Predict the write time for a given data volume from past runs.

Task duration is modelled as a fixed cost plus a cost per row and per byte, separately for each mode
and write method. The fit needs only sums, so training is one aggregation over any number of tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.buckets import MICROS_PER_SECOND
from tableferry.operators.joins import lookup_join
from tableferry.operators.run_log import deduplicate_tasks

MIN_TRAINING_SAMPLES = 20
# Row and byte counts are treated as collinear if their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-9
WRITE_KIND_COL = "_kind"


def get_task_durations(tasks_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the deduplicated successful tasks that have metrics, with their run's columns and ``took_micros``."""
    successful_df = tasks_df.where(
        "outcome = 'success' AND rows_out IS NOT NULL AND bytes_out IS NOT NULL"
    )
    deduplicated_df = deduplicate_tasks(
        successful_df, "run_id", "launched", "ended", "rows_out", "bytes_out"
    )
    run_lookup_df = runs_df.select("run_id", "run_mode", "write_method", "started")
    joined_df = lookup_join(
        deduplicated_df, run_lookup_df, ["run_id"], "inner", ["task_id"]
    )
    return joined_df.withColumn(
        "took_micros", F.unix_micros("ended") - F.unix_micros("launched")
    )


@dataclass(frozen=True)
class WriteTimeModel:
    """Regression coefficients in microseconds per write kind, and a fallback mean for kinds with too few samples."""

    costs: DataFrame
    mean_micros: float | None

    @classmethod
    def fit(cls, training_df: DataFrame) -> WriteTimeModel:
        """Fit least squares to the output of :func:`get_task_durations`. Exact sums make the fit deterministic."""
        source_cols = {"r": "rows_out", "b": "bytes_out", "t": "took_micros"}
        decimal_cols = {
            name: F.col(source).cast("decimal(19,0)")
            for name, source in source_cols.items()
        }
        products = {
            a + b: decimal_cols[a] * decimal_cols[b]
            for a, b in combinations_with_replacement(decimal_cols, 2)
            if a != "t"
        }
        sums_df = training_df.groupBy(_write_kind().alias(WRITE_KIND_COL)).agg(
            F.count(F.lit(1)).alias("n"),
            *[
                F.sum(term).alias(name)
                for name, term in (decimal_cols | products).items()
            ],
        )
        task_count, total_micros = sums_df.agg(F.sum("n"), F.sum("t")).first()

        def mean(name: str) -> Column:
            return F.col(name).cast("double") / F.col("n")

        def covariance(pair: str) -> Column:
            return mean(pair) - mean(pair[0]) * mean(pair[1])

        var_r, cov_rb, var_b, cov_rt, cov_bt = map(
            covariance, ("rr", "rb", "bb", "rt", "bt")
        )
        determinant = var_r * var_b - cov_rb * cov_rb
        is_full_rank = (
            (var_r > 0)
            & (var_b > 0)
            & (determinant > COLLINEARITY_TOLERANCE * var_r * var_b)
        )
        per_row = (
            F.when(is_full_rank, (cov_rt * var_b - cov_bt * cov_rb) / determinant)
            .when(var_r > 0, cov_rt / var_r)
            .otherwise(0.0)
        )
        per_byte = (
            F.when(is_full_rank, (cov_bt * var_r - cov_rt * cov_rb) / determinant)
            .when((var_r <= 0) & (var_b > 0), cov_bt / var_b)
            .otherwise(0.0)
        )
        intercept = mean("t") - per_row * mean("r") - per_byte * mean("b")
        coefficients_df = sums_df.where(F.col("n") >= MIN_TRAINING_SAMPLES).select(
            WRITE_KIND_COL,
            intercept.alias("fixed"),
            per_row.alias("per_row"),
            per_byte.alias("per_byte"),
        )
        return cls(
            coefficients_df, float(total_micros / task_count) if task_count else None
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to rows with ``run_mode, write_method, rows_out, bytes_out``.

        The prediction is never negative, and is null only if there was no training data.
        """
        joined_df = lookup_join(
            df.withColumn(WRITE_KIND_COL, _write_kind()),
            self.costs,
            [WRITE_KIND_COL],
            "left",
            df.columns,
        )
        fitted = (
            F.col("fixed")
            + F.col("per_row") * F.col("rows_out")
            + F.col("per_byte") * F.col("bytes_out")
        )
        micros = F.coalesce(fitted, F.lit(self.mean_micros).cast("double"))
        seconds = F.when(micros < 0, 0.0).otherwise(micros / MICROS_PER_SECOND)
        return joined_df.select(*df.columns, seconds.alias("predicted_seconds"))


def _write_kind() -> Column:
    return F.struct("run_mode", "write_method")
