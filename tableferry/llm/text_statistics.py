"""Per-document word, symbol and repetition counts, computed using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.llm.frames import SYMBOL_PATTERN, WORD_PATTERN, count_matches, let

WINDOW = 3
POSITION_BITS = 31
POSITION_MASK = 2**POSITION_BITS - 1


def text_statistics(text: Column) -> Column:
    """Return a struct of five counts, all 0 for empty text. Time and memory scale with the text's length.

    The fields are ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters in ``#*$%&|<>``);
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line); and ``n_repeat_words`` (words
    covered by a word trigram that occurs more than once in the text).
    """

    def build_stats(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sort by hash first, as that is cheap, then by text only where hashes match."""

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), POSITION_BITS).bitwiseOR(
            start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), pack_hash_and_start
    )
    candidates = _filter_duplicate_keys(
        packed_hashes, lambda packed: F.shiftright(packed, POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    positions = F.transform(
        duplicates,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + (WINDOW - 1)),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_same_key(item: Column, i: Column) -> Column:
            return key(item) == key(F.get(sorted_items, i))

        return F.filter(
            sorted_items,
            lambda item, i: has_same_key(item, i - 1) | has_same_key(item, i + 1),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
