"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.storage.files import Location
from tableferry.storage.scratch import ScratchSpace, StagedRows, new_work_folder

# Words are delimited by ASCII whitespace, consistent with the tasks that split raw bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_of(name: str) -> Column:
    """Return the column as a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def null_safe_group_key(*values: Column) -> Column:
    """Encode the values as a single non-null string key, so that nulls match each other in joins."""
    return F.to_json(F.array(*(value.cast("string") for value in values)))


def row_content_key(text: Column, *extra_columns: Column) -> Column:
    """Return a 128-bit content hash to use as a row key, since ids may be null or duplicated."""
    return F.unhex(
        F.md5(
            F.concat(
                null_safe_group_key(*extra_columns) if extra_columns else F.lit(""),
                text,
            )
        )
    )


def join_decisions(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``decisions`` on ``key``, nesting the original columns in a ``row`` struct.

    Nesting prevents name collisions between the caller's columns and the operator's.
    """
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(
        decisions, "key", "left"
    )


def materialise(df: DataFrame, **metrics: Column) -> StagedRows:
    """Write ``df`` to shared storage, so that the result outlives the call and survives executor loss."""
    spark = df.sparkSession
    return ScratchSpace(Location(spark, new_work_folder(spark))).stage(df, **metrics)
