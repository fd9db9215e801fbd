"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in Spark SQL.

A group's estimate is the mean and covariance of the most concentrated half of its points. It is initialised
from the median and interquartile range, then refined by concentration steps (Rousseeuw and Van Driessen, 1999):
select the half of the points closest to the current estimate and re-estimate from them. A final reweighting
step re-estimates from all inliers.

Each step is a single aggregation. Points are pre-aggregated into narrow distance bins before the shuffle, so a
skewed group costs no more than any other and only its bins are sorted. The boundary bin gets a fractional weight.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.operators.joins import lookup_join, union_all
from tableferry.storage.scratch import ScratchSpace, StagedRows

BINS_PER_LOG_UNIT = 100
REWEIGHTING_QUANTILE = 0.975
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for points with columns ``cell`` (group key), ``spread`` (hash for salting), ``x0``, ``x1``, ...

    ``floors`` holds the minimum meaningful standard deviation of each feature. Their squares are added
    to the variances, which keeps the covariance matrix invertible when most points share a value.
    """

    floors: Sequence[float]
    tolerance: float = 0.005
    max_steps: int = 50

    def fit(self, points: DataFrame, scratch: ScratchSpace) -> StagedRows:
        """Return one row per group with its ``size``, means ``m``, covariance matrix ``c`` and precision matrix ``p``.

        Each group converges independently, once its log determinant decreases by less than ``tolerance``.
        """
        initial = self._inverted(self._around_median(points)).withColumn(
            "log_determinant", F.lit(math.inf)
        )
        active, converged = scratch.stage(initial), []
        is_improving = F.col("before") - F.col("log_determinant") >= self.tolerance
        while active.count and len(converged) < self.max_steps:
            support = self._nearest_half(points, active).groupBy(
                "cell", F.col("log_determinant").alias("before")
            )
            step = scratch.stage(
                self._inverted(support.agg(*self._moments(0.5))),
                moving=F.count_if(is_improving),
            )
            converged.append(step.rows.where(~is_improving).drop("before"))
            active = StagedRows(
                step.rows.where(is_improving).drop("before"),
                step.measured["moving"],
                {},
            )

        is_inlier = F.col("distance") <= chi_square_quantile(
            REWEIGHTING_QUANTILE, len(self.floors)
        )
        scored = self.distances(
            points, scratch.stage(union_all([*converged, active.rows]))
        )
        sums = scored.groupBy("cell", is_inlier.cast("int").alias("share")).agg(
            *self._sums()
        )
        moments = sums.groupBy("cell").agg(
            F.sum("n").alias("size"), *self._moments(REWEIGHTING_QUANTILE)
        )
        return scratch.stage(self._inverted(moments))

    def shrunk(
        self,
        estimates: StagedRows,
        parents: DataFrame,
        prior_size: float,
        scratch: ScratchSpace,
    ) -> StagedRows:
        """Shrink the estimate of each ``cell`` in ``parents`` toward its ``parent``, weighted as ``prior_size`` points."""
        moments = [
            *(f"m{i}" for i in self._axes),
            *(f"c{i}_{j}" for i, j in self._pairs),
        ]
        priors = estimates.rows.selectExpr(
            "cell AS parent", *(f"{name} AS prior_{name}" for name in moments)
        )
        joined = lookup_join(
            estimates.rows.join(parents, "cell"),
            priors,
            ["parent"],
            "inner",
            ["cell"],
            estimates.count,
        )
        joined = joined.withColumn("own", F.col("size") / (F.col("size") + prior_size))
        blend = "own * {0} + (1 - own) * prior_{0}".format
        delta = "(m{0} - prior_m{0})".format
        means = [f"{blend(f'm{i}')} AS m{i}" for i in self._axes]
        covariances = [
            f"{blend(f'c{i}_{j}')} + own * (1 - own) * {delta(i)} * {delta(j)} AS c{i}_{j}"
            for i, j in self._pairs
        ]
        return scratch.stage(
            self._inverted(joined.selectExpr("cell", *means, *covariances))
        )

    def distances(self, points: DataFrame, estimates: StagedRows) -> DataFrame:
        """Add each point's squared Mahalanobis ``distance`` and the ``log_determinant`` of its group's estimate.

        Both are null for groups without an estimate.
        """
        terms = (
            f"{1 if i == j else 2} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._pairs
        )
        joined = lookup_join(
            points, estimates.rows, ["cell"], "left", ["spread"], estimates.count
        )
        return joined.select(
            *points.columns,
            "log_determinant",
            F.abs(F.expr(" + ".join(terms))).alias("distance"),
        )

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(itertools.combinations_with_replacement(self._axes, 2))

    def _around_median(self, points: DataFrame) -> DataFrame:
        quartiles = (
            F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
            for i in self._axes
        )
        variance = "pow((q{0}[2] - q{0}[0]) / {1}, 2)".format
        covariances = (
            f"{variance(i, NORMAL_IQR) if i == j else '0D'} AS c{i}_{j}"
            for i, j in self._pairs
        )
        medians = (f"q{i}[1] AS m{i}" for i in self._axes)
        return (
            points.groupBy("cell")
            .agg(*quartiles)
            .selectExpr("cell", *medians, *covariances)
        )

    def _sums(self) -> list[Column]:
        first_order = [f"sum(x{i}) AS s{i}" for i in self._axes]
        second_order = [f"sum(x{i} * x{j}) AS s{i}_{j}" for i, j in self._pairs]
        return [F.expr(sql) for sql in ["count(*) AS n", *first_order, *second_order]]

    def _nearest_half(self, points: DataFrame, estimates: StagedRows) -> DataFrame:
        distance_bin = F.floor(F.log1p("distance") * BINS_PER_LOG_UNIT).alias("ring")
        scored = self.distances(points, estimates).where("log_determinant IS NOT NULL")
        bins = scored.groupBy("cell", "log_determinant", distance_bin).agg(
            *self._sums()
        )
        window = Window.partitionBy("cell")
        n_support = F.floor((F.sum("n").over(window) + len(self.floors) + 1) / 2)
        n_closer = F.sum("n").over(window.orderBy("ring")) - F.col("n")
        return bins.withColumn(
            "share",
            F.greatest(
                F.lit(0.0), F.least(F.lit(1.0), (n_support - n_closer) / F.col("n"))
            ),
        )

    def _moments(self, support_fraction: float) -> list[Column]:
        """Compute means and covariances from the weighted sums, with a consistency correction for truncated tails."""
        dof = len(self.floors)
        correction = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, dof), dof + 2
        )
        mean = "(sum(share * s{}) / sum(share * n))".format
        means = [f"{mean(i)} AS m{i}" for i in self._axes]
        covariances = [
            f"{correction}D * ({mean(f'{i}_{j}')} - {mean(i)} * {mean(j)}) AS c{i}_{j}"
            for i, j in self._pairs
        ]
        return list(map(F.expr, means + covariances))

    def _inverted(self, moments: DataFrame) -> DataFrame:
        """Invert each covariance matrix with the sweep operator. The determinant is the product of the pivots."""

        def entry(i: int, j: int) -> str:
            return f"p{min(i, j)}_{max(i, j)}"

        def sweep_entry(i: int, j: int, pivot: int) -> str:
            if pivot not in (i, j):
                return f"{entry(i, j)} - {entry(i, pivot)} * {entry(j, pivot)} / {entry(pivot, pivot)}"
            return f"{-1 if i == j else entry(i, j)} / {entry(pivot, pivot)}"

        input_columns = moments.columns
        regularised = (
            f"c{i}_{j} + {self.floors[i] ** 2 if i == j else 0}D AS {entry(i, j)}"
            for i, j in self._pairs
        )
        df = moments.selectExpr(*input_columns, "0D AS log_determinant", *regularised)
        for pivot in self._axes:
            log_determinant = (
                f"log_determinant + ln({entry(pivot, pivot)}) AS log_determinant"
            )
            entries = (
                f"{sweep_entry(i, j, pivot)} AS {entry(i, j)}" for i, j in self._pairs
            )
            df = df.selectExpr(*input_columns, log_determinant, *entries)
        inverse = (f"-{entry(i, j)} AS {entry(i, j)}" for i, j in self._pairs)
        return df.selectExpr(*input_columns, "log_determinant", *inverse)
