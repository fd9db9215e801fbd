"""Split a key space into ranges of similar row count, in one pass and without a sort."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.plans.sketches import (
    MergeableAggregate,
    count_aggregate,
    tree_aggregate,
)

# The size of the KLL quantile sketch. It retains about three times this many keys, is exact for
# fewer rows than this, and otherwise has a rank error of about 0.03%. Unlike `percentile_approx`
# it preserves 64-bit keys instead of converting them to doubles.
KLL_SKETCH_SIZE = 16_384
SAMPLES_PER_RANGE = 200
# The fraction by which a range between existing split points may exceed its target row count.
MAX_RANGE_SKEW = 0.25


def compute_split_points(df: DataFrame, key: Column, num_ranges: int) -> DataFrame:
    """Return the keys that split ``df`` into ``num_ranges`` ranges, as ``split_no, boundary, total_rows``.

    Null keys are ignored. A hot key can appear as the boundary of several ranges.
    """
    sketch_df = _build_kll_sketch(df, key)
    boundaries = F.when(
        F.col("total_rows") > 0, _quantiles(F.col("sketch"), num_ranges)
    )
    boundaries_df = sketch_df.select(
        F.posexplode(boundaries).alias("place", "boundary"), "total_rows"
    )
    return boundaries_df.select(
        (F.col("place") + 1).alias("split_no"), "boundary", "total_rows"
    )


def select_balanced_cuts[Cut](
    split_points: Sequence[Cut], row_counts: Sequence[int], num_ranges: int
) -> list[Cut] | None:
    """Select the ``split_points`` that give ``num_ranges`` balanced ranges, or ``None`` if too few or too skewed.

    ``row_counts`` holds the row counts before the first split point, between each pair, and from the last onward.
    """
    *cumulative_counts, total_rows = np.cumsum(row_counts).tolist()
    if len(split_points) < num_ranges - 1 or total_rows == 0:
        return None
    cumulative_counts, target_size = (
        np.array(cumulative_counts),
        total_rows / num_ranges,
    )
    selected_indices = sorted(
        {
            int(np.abs(cumulative_counts - split_no * target_size).argmin())
            for split_no in range(1, num_ranges)
        }
    )
    max_size = np.diff([0, *cumulative_counts[selected_indices], total_rows]).max()
    return (
        [split_points[index] for index in selected_indices]
        if max_size <= (1 + MAX_RANGE_SKEW) * target_size
        else None
    )


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of an integer key, stored as a sketch of bounded size."""

    spark: SparkSession
    row_count: int
    sketch: bytes

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> KeyDistribution:
        row_count, sketch = _build_kll_sketch(df, key).first()
        return cls(df.sparkSession, row_count, bytes(sketch))

    def cuts(self, num_ranges: int) -> list[int]:
        """Return the sorted lower bounds of all ranges but the first. Duplicate keys may yield fewer bounds."""
        if num_ranges < 2 or self.row_count == 0:
            return []
        quantiles = _quantiles(F.lit(self.sketch), num_ranges)
        return sorted(set(self.spark.sql("SELECT 1").select(quantiles).first()[0]))


def _build_kll_sketch(df: DataFrame, key: Column) -> DataFrame:
    sketch_agg = F.kll_sketch_agg_bigint(key.cast("long"), KLL_SKETCH_SIZE)
    sketch = MergeableAggregate(
        sketch_agg, lambda sketches: F.kll_merge_agg_bigint(sketches, KLL_SKETCH_SIZE)
    )
    return tree_aggregate(df, total_rows=count_aggregate(key), sketch=sketch)


def _quantiles(sketch: Column, num_ranges: int) -> Column:
    ranks = ", ".join(
        f"{split_no / num_ranges!r}D" for split_no in range(1, num_ranges)
    )
    return F.kll_sketch_get_quantile_bigint(sketch, F.expr(f"array({ranks})"))
