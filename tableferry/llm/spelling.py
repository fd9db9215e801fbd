"""Spelling normalisation: map each rare word in a corpus to a much more frequent word at edit distance 1."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.llm.frames import materialise, text_of
from tableferry.llm.pivotal_grams import MIN_WORD_LENGTH, find_similar_word_pairs
from tableferry.operators.joins import lookup_join
from tableferry.storage.scratch import ScratchSpace, scratch_space

LATIN_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingNormaliser:
    """Finds the canonical form of each word with at least ``min_length`` code points and ``min_count`` occurrences.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's form is its
    most frequent neighbour, provided that neighbour is at least ``dominance`` times as frequent. Ties go to the
    smallest word in code-point order. A form can have a form of its own; the end of that chain is the word's root.

    Null and empty texts and words are skipped, and duplicate rows are each counted. Other columns are ignored,
    and empty input produces an empty result. Each text is held in memory in one task, and the number of index
    entries per word is bounded regardless of its length.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10
    letter: str = LATIN_LETTER_PATTERN
    bucket_size: int = 64

    def __post_init__(self) -> None:
        if self.min_length < MIN_WORD_LENGTH:
            raise Refused(
                f"A word needs {MIN_WORD_LENGTH} code points to have two disjoint bigrams"
            )
        if self.dominance <= 1:
            raise Refused(
                "A form must be more frequent than its variants, or forms could go round in a circle"
            )

    def words(self, text_column: str = "text") -> Column:
        """Tokenise the text into an array of ASCII-lowercased words of at least ``min_length`` letters."""
        tokens = F.regexp_extract_all(
            text_of(text_column), F.lit(f"{self.letter}{{{self.min_length},}}"), 0
        )
        return F.transform(tokens, _ascii_lower)

    def of_documents(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Tokenise the documents and apply :meth:`group` to their words."""
        return self.group(docs.select(F.explode(self.words(text_column)).alias("word")))

    def group(self, occurrences: DataFrame, word_column: str = "word") -> DataFrame:
        """Aggregate occurrences into one row per ``word`` with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

        A word without a form has null ``form`` and ``form_n``, and is its own root.
        """
        words = occurrences.select(text_of(word_column).alias("word")).where(
            F.length("word") >= self.min_length
        )
        counts = (
            words.groupBy("word")
            .agg(F.count("*").alias("n"))
            .where(F.col("n") >= self.min_count)
        )
        with scratch_space(occurrences.sparkSession) as scratch:
            counts = scratch.stage(counts).rows
            forms = scratch.stage(
                self._with_forms(
                    counts, find_similar_word_pairs(counts, scratch, self.bucket_size)
                )
            ).rows
            resolved = forms.join(
                _resolve_roots(forms, scratch), "word", "left"
            ).withColumn("root", F.coalesce("root", "word"))
            return materialise(
                resolved.select("word", "form", "root", "n", "n_near", "form_n")
            ).rows

    def _with_forms(self, counts: DataFrame, pairs: DataFrame) -> DataFrame:
        neighbours = pairs.selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
        )
        best_match = F.min(F.struct((-F.col("form_n")).alias("rarity"), "form")).alias(
            "best"
        )
        joined = counts.join(
            neighbours.groupBy("word").agg(F.count("*").alias("n_near"), best_match),
            "word",
            "left",
        )
        is_dominant = -F.col("best.rarity") >= self.dominance * F.col("n")
        return joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_dominant, F.col("best.form")).alias("form"),
            F.when(is_dominant, -F.col("best.rarity")).alias("form_n"),
        )


def _resolve_roots(forms: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops on every pass."""
    links = scratch.stage(
        forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    while True:
        current = links.rows.select("word", "root")
        next_hops = links.rows.selectExpr("word AS root", "root AS onward")
        updated = lookup_join(
            current, next_hops, ["root"], "left", ["word"], links.count
        )
        updated = updated.selectExpr(
            "word", "coalesce(onward, root) AS root", "onward IS NOT NULL AS moved"
        )
        links = scratch.stage(updated, moved=F.count_if("moved"))
        if not links.measured["moved"]:
            return links.rows.drop("moved")


def _ascii_lower(word: Column) -> Column:
    """Lowercase A-Z. Most words are already lowercase, and checking for that is much cheaper than ``translate``."""
    lowered = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(word.rlike("[A-Z]"), lowered).otherwise(word)
