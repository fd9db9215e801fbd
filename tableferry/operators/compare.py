"""Reconcile a target against its source. Both must have the same columns and one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampType,
)

from tableferry.functions.columns import (
    NESTED_TYPES,
    any_of,
    column,
    columns,
    to_comparable,
    is_distinct_from,
    get_struct_field,
    rows_checksum,
)
from tableferry.operators.joins import null_safe_join, union_all
from tableferry.operators.ordering import (
    ROWS_PER_BLOCK,
    key_block_index,
    with_prefix_sum,
)
from tableferry.plans.splits import KeyDistribution


def join_source_and_target(
    source: DataFrame, target: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys``, returning the keys and each side's row as a ``source`` or ``target`` struct, null if absent."""

    def nest_row(df: DataFrame, side: str) -> DataFrame:
        return df.select(*columns(keys), F.struct(*columns(source.columns)).alias(side))

    return nest_row(source, "source").join(nest_row(target, "target"), list(keys), how)


def column_differs(field: StructField) -> Column:
    """Check whether ``field`` differs between the two sides of :func:`join_source_and_target`."""
    return is_distinct_from(
        get_struct_field("source", field.name),
        get_struct_field("target", field.name),
        field.dataType,
    )


def row_differs(schema: StructType) -> Column:
    return any_of(map(column_differs, schema))


def diff_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str], show: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each key where the source and target differ.

    ``kind`` is ``missing`` (source only), ``extra`` (target only) or ``different``, in which case
    ``changed_columns`` lists the mismatched columns. The ``show`` columns are included from both sides.
    """
    joined = join_source_and_target(source, target, keys, "full")
    kind = (
        F.when(F.col("target").isNull(), "missing")
        .when(F.col("source").isNull(), "extra")
        .when(row_differs(source.schema), "different")
    )
    changed_columns = [
        F.when(
            (F.col("kind") == "different") & column_differs(field), F.lit(field.name)
        )
        for field in source.schema
    ]
    display_columns = [
        get_struct_field(side, name).alias(f"{side}_{name}")
        for name in show
        for side in ("source", "target")
    ]
    diffs = joined.withColumn("kind", kind).where(F.col("kind").isNotNull())
    return diffs.select(
        *columns(keys),
        "kind",
        *display_columns,
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
    )


def find_rows_to_repair(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows that are missing or different in the target, with a leading ``reason`` column."""
    reason = F.when(F.col("target").isNull(), "missing").when(
        row_differs(source.schema), "different"
    )
    joined = join_source_and_target(source, target, keys, "left")
    return joined.select(reason.alias("reason"), "source.*").where(
        F.col("reason").isNotNull()
    )


def profile_columns(
    source: DataFrame, target: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Return each column's null count and exact distinct count per side, and its number of mismatched keys.

    ``same_ver_mismatches`` counts mismatches at the same ``version``, which a later write cannot explain.
    """
    same_version = ~column_differs(source.schema[version])
    mismatch_counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(column_differs(field)).alias("mismatches"),
            F.count_if(column_differs(field) & same_version).alias(
                "same_ver_mismatches"
            ),
        )
        for field in source.schema
    ]
    mismatches = join_source_and_target(source, target, keys, "inner").agg(
        F.array(*mismatch_counts).alias("counts")
    )

    # A single aggregation over (column, value) covers all columns on both sides. Map-side partial
    # aggregation means a heavily skewed value is shuffled only once per task.
    unpivoted = _unpivot_columns(source, True).unionByName(
        _unpivot_columns(target, False)
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count_if("is_source").alias("source"),
        F.count_if(~F.col("is_source")).alias("target"),
    )
    is_null = F.col("value").isNull()
    sides = ("source", "target")
    value_stats = value_counts.select(
        "column_name",
        *[F.when(is_null, F.col(side)).alias(f"{side}_nulls") for side in sides],
        *[
            (~is_null & (F.col(side) > 0)).cast("long").alias(f"{side}_distinct")
            for side in sides
        ],
    )
    partial_stats = value_stats.unionByName(
        mismatches.select(F.inline("counts")), allowMissingColumns=True
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in partial_stats.columns[1:]
    ]
    return partial_stats.groupBy("column_name").agg(*totals)


def group_checksums(df: DataFrame, group: Column, group_name: str) -> DataFrame:
    """Return ``<group_name>, row_count, checksum`` for each value of ``group``, computed from one side only."""
    checksum = rows_checksum(df.schema.fields).alias("checksum")
    return df.groupBy(group.alias(group_name)).agg(
        F.count(F.lit(1)).alias("row_count"), checksum
    )


def compare_checksums(
    source: DataFrame, target: DataFrame, group_name: str
) -> DataFrame:
    """Full outer join two :func:`group_checksums` results and add an ``is_equal`` column."""

    def prefix_columns(checksums: DataFrame, side: str) -> DataFrame:
        return checksums.withColumnsRenamed(
            {"row_count": f"{side}_count", "checksum": f"{side}_checksum"}
        )

    joined = null_safe_join(
        prefix_columns(source, "source"),
        prefix_columns(target, "target"),
        [group_name],
        "full",
    )
    return joined.select(
        column(group_name),
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("source_count", "target_count")
        ],
        "source_checksum",
        "target_checksum",
        F.col("source_checksum").eqNullSafe(F.col("target_checksum")).alias("is_equal"),
    )


def find_missing_ranges(
    source: DataFrame, target: DataFrame, key: str, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return the maximal ranges of source keys missing from the target: ``first_<key>, last_<key>, row_count``.

    Uses gaps and islands: missing keys are in the same range when the same number of present keys precede them.
    """
    target_keys = target.select(column(key), F.lit(1).alias("_present"))
    flagged = source.select(column(key)).join(target_keys, key, "left")
    block = key_block_index(
        KeyDistribution.of(source, column(key)), column(key), rows_per_block
    )
    with_run_id = with_prefix_sum(
        flagged, column(key), block, F.col("_present"), "_run"
    )
    runs = with_run_id.where(F.col("_present").isNull()).groupBy("_run")
    return runs.agg(
        F.min(column(key)).alias(f"first_{key}"),
        F.max(column(key)).alias(f"last_{key}"),
        F.count(F.lit(1)).alias("row_count"),
    ).drop("_run")


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key to validate, described by single-column DataFrames.

    ``held`` has the referencing values, ``present`` the existing parent keys, and ``obtainable`` the parent
    keys available in the source.
    """

    kind: str
    held: DataFrame
    present: DataFrame
    obtainable: DataFrame | None = None


def find_foreign_key_violations(foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return foreign key values with no matching parent key: ``ref_kind, missing_id, row_count, in_source``.

    References are aggregated before the join, so a hot key joins as a single row.
    """

    def find_orphans(foreign_key: ForeignKey) -> DataFrame:
        references = foreign_key.held.toDF("missing_id").where(
            F.col("missing_id").isNotNull()
        )
        reference_counts = references.groupBy("missing_id").agg(
            F.count(F.lit(1)).alias("row_count")
        )
        orphans = reference_counts.join(
            foreign_key.present.toDF("missing_id"), "missing_id", "left_anti"
        )
        in_source = F.lit(False)
        if foreign_key.obtainable is not None:
            source_keys = foreign_key.obtainable.toDF("missing_id").withColumn(
                "_found", F.lit(True)
            )
            orphans = orphans.join(source_keys, "missing_id", "left")
            in_source = F.col("_found").isNotNull()
        kind = F.lit(foreign_key.kind).alias("ref_kind")
        return orphans.select(
            kind, "missing_id", "row_count", in_source.alias("in_source")
        )

    return union_all([find_orphans(foreign_key) for foreign_key in foreign_keys])


def _unpivot_columns(df: DataFrame, is_source: bool) -> DataFrame:
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _to_comparable_bytes(field).alias("value"),
        )
        for field in df.schema
    ]
    return df.select(F.inline(F.array(*entries))).withColumn(
        "is_source", F.lit(is_source)
    )


def _to_comparable_bytes(field: StructField) -> Column:
    """Encode a column as binary so that two encodings are equal if and only if the values are equal."""
    value = column(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        value = value + 0.0
    elif isinstance(field.dataType, NESTED_TYPES):
        timestamp_formats = {
            name: "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
            for name in ("timestampFormat", "timestampNTZFormat")
        }
        value = F.to_json(
            to_comparable(value, field.dataType),
            {"timeZone": "UTC", **timestamp_formats},
        )
    return (
        value
        if isinstance(field.dataType, BinaryType)
        else value.cast("string").cast("binary")
    )
