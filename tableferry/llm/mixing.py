"""Mixing sources to target weights by Efraimidis-Spirakis sampling, with built-in functions alone.

A source's target is first met by complete epochs, in which each of its documents is taken once. For the
rest, each document draws an exponential key divided by its quality weight, and documents are taken in the
order of their keys until the words add up. That is weighted sampling without replacement.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.functions.columns import column, row_hash
from tableferry.llm.frames import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    join_decisions,
    count_matches,
    null_safe_group_key,
    row_content_key,
    materialise,
    text_of,
)
from tableferry.operators.joins import lookup_join
from tableferry.operators.ordering import POSITION_COLUMN, with_positions
from tableferry.storage.scratch import ScratchSpace, StagedRows, scratch_space

MIN_QUALITY = 1e-6
# The repeats of one row are numbered in runs of this many, each of which may go to another task.
REPEATS_PER_RUN = 100_000


def plain_text_weight(text_column: str = "text") -> Column:
    """A quality weight that is 1 for plain prose and halves at one markup symbol in a hundred characters."""
    text = text_of(text_column)
    return 1 / (
        1
        + 100
        * count_matches(text, SYMBOL_PATTERN)
        / F.greatest(F.length(text), F.lit(1))
    )


@dataclass(frozen=True)
class SourceMixer:
    """Sources share ``budget`` times the corpus's words by ``weights``, but none is repeated over ``max_epochs``.

    The weights are dealt to the sources in the order of their names, and start over when they run out. What
    a source cannot supply is shared out among the others. Documents are taken whole: the last one if at
    least half of it fits, so a source misses its target by at most half a document.

    A null source is one of its own and comes last. A null text has no words. A quality that is null or not
    positive counts as the least. Keys come from ``seed`` and the row's id, source and text, so reruns agree
    and ids may be null. Rows that repeat all three are numbered, and each draws a key of its own. Texts are
    only counted and hashed, so a long one costs no more than its size. Other columns play no part, and an
    empty table gives an empty result.
    """

    weights: Sequence[int] = (1,)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if (
            not self.weights
            or min(self.weights) <= 0
            or self.budget < 0
            or self.max_epochs < 1
        ):
            raise Refused(
                "Weights and epochs must be positive, and the budget must not be negative"
            )

    def plan(self, docs: DataFrame, quality: Column) -> DataFrame:
        """A row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``."""
        taken = (F.col("size") * F.col("copies")).alias("taken")
        return self._decided(docs, quality).rows.select(
            "doc_id", "size", "source_size", "target", taken, "copies"
        )

    def apply(self, docs: DataFrame, quality: Column) -> DataFrame:
        """The mix itself: each row, with all its columns, as many times as it is taken."""
        decided = self._decided(docs, quality)
        keyed = join_decisions(
            docs,
            self._key,
            decided.rows.where("repeat = 0").select("key", "rows", "copies"),
        )
        rows = keyed.where("rows = 1").select("row", "copies")
        if decided.measured["repeats"]:
            content = row_hash([keyed.schema["row"]]).alias("content")
            with scratch_space(docs.sparkSession) as scratch:
                repeats = keyed.where("rows > 1").select("row", "key", content)
                numbered = with_positions(
                    repeats, ["key"], ["content"], scratch
                ).rows.hint("merge")
                paired = numbered.withColumnRenamed(POSITION_COLUMN, "repeat").join(
                    decided.rows, ["key", "repeat"]
                )
                rows = rows.union(materialise(paired.select("row", "copies")).rows)
        return rows.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("row.*")

    @property
    def _key(self) -> Column:
        return row_content_key(
            text_of(self.text_column),
            column(self.id_column),
            column(self.source_column),
        )

    def _decided(self, docs: DataFrame, quality: Column) -> StagedRows:
        """A row per input row: which ``repeat`` it is among the ``rows`` with its ``key``, and its ``copies``."""
        sized = docs.select(
            self._key.alias("key"),
            column(self.id_column).alias("doc_id"),
            column(self.source_column).cast("string").alias("source"),
            count_matches(text_of(self.text_column), WORD_PATTERN).alias("size"),
            F.greatest(
                F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
            ).alias("quality"),
        )
        units = sized.groupBy("key", "doc_id", "source", "size").agg(
            F.max("quality").alias("quality"), F.count("*").alias("rows")
        )
        with scratch_space(docs.sparkSession) as scratch:
            units = _explode_repeats(
                scratch.stage(
                    units.withColumn("origin", null_safe_group_key(F.col("source")))
                ).rows
            )
            sources = self._targets(units, scratch)
            drawn = lookup_join(
                units.drop("source"),
                sources.rows,
                ["origin"],
                "inner",
                ["key"],
                sources.count,
            )
            uniform = (
                F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "key", "repeat"), 12)
                + 0.5
            ) / 2**52
            ordered = self._with_words_before(
                drawn.withColumn("draw", -F.log(uniform) / F.col("quality")), scratch
            )

            epochs = F.coalesce(
                F.floor(F.try_divide("target", "source_size")), F.lit(0)
            )
            fits = F.col("before") + F.col("size") / 2 < F.col(
                "target"
            ) - epochs * F.col("source_size")
            copies = (epochs + fits.cast("int")).cast("int").alias("copies")
            decided = ordered.select(
                "key",
                "repeat",
                "rows",
                "doc_id",
                "size",
                "source_size",
                "target",
                copies,
            )
            return materialise(decided, repeats=F.count_if(F.col("repeat") > 0))

    def _targets(self, units: DataFrame, scratch: ScratchSpace) -> StagedRows:
        """A row per source. Only sums over all sources are collected, so there may be any number of them."""
        sizes = units.groupBy(
            "origin", "source", F.isnull("source").alias("unnamed")
        ).agg(
            F.sum("size").alias("source_size"),
            F.count("*").alias("units"),
            F.avg("quality").alias("mean_quality"),
        )
        ranked = with_positions(
            scratch.stage(sizes).rows, [], ["unnamed", "source"], scratch
        ).rows
        weight = F.get(
            F.lit(list(self.weights)),
            (F.col(POSITION_COLUMN) % len(self.weights)).cast("int"),
        )
        totals = {"words": F.sum("source_size"), "weights": F.sum("weight")}
        sources = scratch.stage(ranked.withColumn("weight", weight), **totals)
        words, weights = (Fraction(sources.measured[name] or 0) for name in totals)
        words *= Fraction(self.budget)

        # The words per unit of weight rise until no further source runs out.
        most = self.max_epochs * F.col("source_size")
        full = 0
        level = float(words / (weights or 1))
        while True:
            exhausted = sources.rows.where(most < level * F.col("weight"))
            count, supplied, spent = exhausted.agg(
                F.count("*"), F.sum(most), F.sum("weight")
            ).first()
            if count in (full, sources.count):
                break
            full = count
            level = max(level, float((words - supplied) / (weights - Fraction(spent))))
        target = F.least(most.cast("double"), level * F.col("weight")).alias("target")
        return StagedRows(
            sources.rows.select(
                "origin", "source_size", "units", "mean_quality", target
            ),
            sources.count,
            {},
        )

    def _with_words_before(self, drawn: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Add ``before``: the words of the source's documents with smaller keys.

        The keys' known distribution cuts a source into ranges of similar size without sampling. Ranges are
        sorted in parallel, and only their totals are added up in sequence, so no source is one task's. There are
        as many ranges as a range has documents: a hundred thousand each for a source of ten billion.
        """
        place = -F.expm1(-F.col("draw") * F.col("mean_quality"))
        ranged = scratch.stage(
            drawn.withColumn("range", F.floor(place * F.ceil(F.sqrt("units"))))
        ).rows
        totals = ranged.groupBy("origin", "range").agg(F.sum("size").alias("words"))
        offset = F.sum("words").over(
            Window.partitionBy("origin").orderBy("range")
        ) - F.col("words")
        offsets = totals.select("origin", "range", offset.alias("offset"))
        in_range = Window.partitionBy("origin", "range").orderBy(
            "draw", "key", "repeat"
        )
        within = F.sum("size").over(in_range) - F.col("size")
        return ranged.join(offsets, ["origin", "range"]).withColumn(
            "before", F.col("offset") + within
        )


def _explode_repeats(units: DataFrame) -> DataFrame:
    """Each unit as often as its ``rows`` say, numbered from 0 in ``repeat``."""
    starts = F.expr(f"explode(sequence(0L, rows - 1, {REPEATS_PER_RUN}L))")
    runs = (
        units.where("rows > 1").withColumn("start", starts).repartition("key", "start")
    )
    numbers = F.expr(
        f"explode(sequence(start, least(start + {REPEATS_PER_RUN}, rows) - 1))"
    )
    single = units.where("rows = 1").withColumn("repeat", F.lit(0).cast("long"))
    return single.union(runs.withColumn("repeat", numbers).drop("start"))
