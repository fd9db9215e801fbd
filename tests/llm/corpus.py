"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import functions as F

from tests.support import create_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ten", "sur", "a", "no"],
    "bb": ["zü", "rsch", "pf", "öng", "wä", "ix", "be"],
}
# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key row spread cell distance kept size block label fingerprint first drops copies chunks _salt".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def edge_case_rows(long_text_words: int = 150_000):
    """Return rows covering nulls in every column, empty and very long texts, ties and duplicates."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 70)
    return [
        (1001, None, "aa", "one"),
        (1002, "", "aa", "one"),
        (1003, " \t\r\n\x0b\x0c", None, None),
        (None, generate_text(rng, 60), "aa", "one"),
        (None, None, None, None),
        (1004, generate_text(rng, 80), None, "one"),
        (1005, generate_text(rng, 80), "aa", None),
        (1006, duplicate_text, "aa", "two"),
        (1006, duplicate_text, "aa", "two"),
        (1007, duplicate_text, "aa", "two"),
        (1008, "Ünï cödé 😀 é İΣ x <|endoftext|>y it's 12,5%", "bb", "two"),
        (1009, generate_text(rng, long_text_words), "aa", "two"),
    ]


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from ``rows``, with extra columns to expose name collisions."""
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return create_df(spark, SCHEMA, rows).withColumns(extra_cols).repartition(3)


def records(df):
    return df.toArrow().to_pylist()


def index_by_doc_id(df):
    return {row["doc_id"]: row for row in records(df)}
