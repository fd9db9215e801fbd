"""Upsert steps: conform the input to the target schema, deduplicate by key and merge with existing rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.errors import Refused
from tableferry.functions.columns import (
    column,
    columns,
    is_distinct_from,
    get_struct_field,
    row_hash,
)
from tableferry.operators.joins import estimate_size_bytes, fits_broadcast
from tableferry.options import Overwrite, UpsertRule

# Number of input rows that a deduplicated row represents.
KEY_COUNT_COL = "_copies"


def writable_fields(df: DataFrame, rule: UpsertRule) -> list[StructField]:
    """Return the fields of ``df`` to write to the target table."""
    excluded_names = {name.lower() for name in (*rule.ignore, KEY_COUNT_COL)}
    return [field for field in df.schema if field.name.lower() not in excluded_names]


def conform_to_schema(
    df: DataFrame, schema: StructType, keys: Sequence[str], rule: UpsertRule
) -> DataFrame:
    """Rename and cast the columns of ``df`` to match ``schema``, comparing names case-insensitively.

    Only key and ordering columns are required. Unknown columns raise ``Refused``, and a value that does
    not fit its target type fails the job rather than being rounded, truncated or set to null.
    """
    target_fields = {field.name.lower(): field for field in schema}
    source_fields = {field.name.lower(): field for field in writable_fields(df, rule)}
    if unknown := [
        field.name for name, field in source_fields.items() if name not in target_fields
    ]:
        raise Refused(f"The table has no column {', '.join(unknown)}")
    if missing := [key for key in keys if key.lower() not in source_fields]:
        raise Refused(f"The input lacks the key column {', '.join(missing)}")
    input_names = {name.lower() for name in df.columns}
    if missing := [name for name in rule.order_by if name.lower() not in input_names]:
        raise Refused(f"The input lacks the ordering column {', '.join(missing)}")
    cast_cols = [
        _strict_cast(source_fields[name], field)
        for name, field in target_fields.items()
        if name in source_fields
    ]
    passthrough_cols = [
        name for name in df.columns if name.lower() not in source_fields
    ]
    return df.select(*cast_cols, *columns(passthrough_cols))


def latest_per_key(df: DataFrame, keys: Sequence[str], rule: UpsertRule) -> DataFrame:
    """Return the latest row per key by ``rule.order_by``, with the key's row count in ``KEY_COUNT_COL``.

    Partial aggregation reduces a hot key to one row per task before the shuffle. Ties are broken by
    the highest row hash, so the result does not depend on how the input is partitioned.
    """
    fields = writable_fields(df, rule)
    key_names = {key.lower() for key in keys}
    value_fields = [field for field in fields if field.name.lower() not in key_names]
    rank = F.struct(
        *columns(rule.order_by),
        row_hash([] if rule.ties_are_copies else value_fields).alias("_tie"),
    )
    latest_values = F.max_by(
        F.struct(*columns(field.name for field in value_fields)), rank
    )
    key_count = (
        F.sum(KEY_COUNT_COL) if KEY_COUNT_COL in df.columns else F.count(F.lit(1))
    )
    latest_df = df.groupBy(*columns(keys)).agg(
        latest_values.alias("_winner"), key_count.alias(KEY_COUNT_COL)
    )
    output_cols = [
        (
            get_struct_field("_winner", field.name)
            if field in value_fields
            else column(field.name)
        )
        for field in fields
    ]
    return latest_df.select(*output_cols, KEY_COUNT_COL)


def count_if_keys_unique(df: DataFrame, keys: Sequence[str], rule: UpsertRule) -> int:
    """Return the row count if all keys are unique, or 0 if there are duplicates or the check is skipped.

    Input without ordering columns is usually an export of another table. For large inputs, checking
    uniqueness on the key columns alone is much cheaper than deduplicating full rows.
    """
    may_be_unique = (
        not rule.order_by
        and KEY_COUNT_COL not in df.columns
        and len(writable_fields(df, rule)) > len(keys)
    )
    if (
        not may_be_unique
        or fits_broadcast(df.sparkSession, estimate_size_bytes(df))
        or not _is_deterministic(df)
    ):
        return 0
    key_counts_df = df.groupBy(*columns(keys)).agg(
        F.count(F.lit(1)).alias(KEY_COUNT_COL)
    )
    num_keys, max_rows_per_key = key_counts_df.agg(
        F.count(F.lit(1)), F.max(KEY_COUNT_COL)
    ).first()
    return num_keys if max_rows_per_key == 1 else 0


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    rule: UpsertRule,
    unique_row_count: int | None = None,
) -> DataFrame:
    """Deduplicate with :func:`latest_per_key`, skipping the full-row shuffle if keys are found to be unique.

    Callers that have already run :func:`count_if_keys_unique` can pass its result as ``unique_row_count``.
    """
    if unique_row_count is None:
        unique_row_count = count_if_keys_unique(df, keys, rule)
    if not unique_row_count:
        return latest_per_key(df, keys, rule)
    column_names = [field.name for field in writable_fields(df, rule)]
    return df.select(*columns(column_names), F.lit(1).cast("long").alias(KEY_COUNT_COL))


def resolve_upserts(
    updates_df: DataFrame, target_df: DataFrame, keys: Sequence[str], rule: UpsertRule
) -> DataFrame:
    """Return the deduplicated updates that ``rule`` allows to be written, with all target columns.

    Columns missing from the input keep their existing values, or are null for new keys. Both sides
    have one row per key, so the join cannot be skewed, and only the required target columns are read.
    """
    missing_cols = [
        name for name in target_df.columns if name not in updates_df.columns
    ]
    if rule.overwrite == Overwrite.ALWAYS and not missing_cols:
        return updates_df
    existing_df = target_df.select(
        *columns(keys), F.struct(*columns(target_df.columns)).alias("_stored")
    )
    joined_df = updates_df.join(
        existing_df.withColumn("_is_stored", F.lit(True)), list(keys), "left"
    )
    is_new = F.col("_is_stored").isNull()
    if rule.overwrite == Overwrite.NEVER:
        joined_df = joined_df.where(is_new)
    elif rule.overwrite == Overwrite.IF_NEWER:
        version_col = rule.order_by[0]
        existing_version = get_struct_field("_stored", version_col)
        joined_df = joined_df.where(
            is_new
            | existing_version.isNull()
            | (column(version_col) > existing_version)
        )
    existing_values = [get_struct_field("_stored", name) for name in missing_cols]
    return joined_df.select(*columns(updates_df.columns), *existing_values)


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    rule: UpsertRule = UpsertRule(),
) -> DataFrame:
    """Return the result of upserting ``source_df`` into ``target_df``, without writing anything."""
    updates_df = latest_per_key(
        conform_to_schema(source_df, target_df.schema, keys, rule), keys, rule
    )
    accepted_df = resolve_upserts(updates_df, target_df, keys, rule).drop(KEY_COUNT_COL)
    unchanged_df = target_df.join(
        accepted_df.select(*columns(keys)), list(keys), "left_anti"
    )
    return unchanged_df.unionByName(accepted_df).select(*columns(target_df.columns))


def merge_partial_writes(
    target_df: DataFrame,
    source_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    rule: UpsertRule,
) -> DataFrame:
    """Merge inputs with different column sets into full rows, as if applying them one row at a time.

    Rows are applied in ``rule.order_by`` order. On a tie, rows with fewer columns are applied last, since
    a partial update amends the write it belongs to. Each column therefore takes its value from the last
    row that includes it, falling back to the target row. A single aggregation finds all of these values.
    """
    conformed_dfs = [
        conform_to_schema(df, target_df.schema, keys, rule) for df in source_dfs
    ]
    conformed_dfs.sort(key=lambda df: (-len(writable_fields(df, rule)), df.columns))
    # Each input is packed into its own struct column, which is null for rows from the other inputs.
    dfs_by_struct = {f"_input_{index}": df for index, df in enumerate(conformed_dfs)}

    def pack_input(index: int, struct_col: str) -> DataFrame:
        fields = writable_fields(dfs_by_struct[struct_col], rule)
        rank = F.struct(
            *columns(rule.order_by),
            F.lit(index).alias("_number"),
            row_hash(fields).alias("_tie"),
        )
        payload = F.struct(
            rank.alias("_rank"), *columns(field.name for field in fields)
        )
        return dfs_by_struct[struct_col].select(
            *columns(keys), payload.alias(struct_col)
        )

    writes_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        starmap(pack_input, enumerate(dfs_by_struct)),
    )
    latest_writes_df = writes_df.groupBy(*columns(keys)).agg(
        *[
            F.max_by(struct_col, get_struct_field(struct_col, "_rank")).alias(
                struct_col
            )
            for struct_col in dfs_by_struct
        ],
        F.count(F.lit(1)).alias(KEY_COUNT_COL),
    )

    def resolve_column(name: str) -> Column:
        source_structs = [
            struct_col
            for struct_col, df in dfs_by_struct.items()
            if name in df.columns and name not in rule.ignore
        ]
        ranks = F.array(
            *[get_struct_field(struct_col, "_rank") for struct_col in source_structs]
        )
        value = column(name)
        for struct_col in source_structs:
            value = F.when(
                get_struct_field(struct_col, "_rank") == F.array_max(ranks),
                get_struct_field(struct_col, name),
            ).otherwise(value)
        return value.alias(name)

    value_cols = [
        resolve_column(name) for name in target_df.columns if name not in keys
    ]
    return latest_writes_df.join(target_df, list(keys), "left").select(
        *columns(keys), *value_cols, KEY_COUNT_COL
    )


def _is_deterministic(df: DataFrame) -> bool:
    """Return whether recomputing ``df`` gives the same rows. A filter on ``rand()``, for example, does not."""
    return df._jdf.queryExecution().analyzed().deterministic()


def _strict_cast(source_field: StructField, target_field: StructField) -> Column:
    value = column(source_field.name)
    if source_field.dataType.simpleString() == target_field.dataType.simpleString():
        return (
            value
            if source_field.name == target_field.name
            else value.alias(target_field.name)
        )
    cast_value = value.try_cast(target_field.dataType)
    error_message = f"A value of column {source_field.name} does not fit {target_field.dataType.simpleString()}"
    cast_failed = value.isNotNull() & (
        cast_value.isNull()
        | _is_lossy_cast(
            value, source_field.dataType, cast_value, target_field.dataType
        )
    )
    return (
        F.when(cast_failed, F.raise_error(error_message))
        .otherwise(cast_value)
        .alias(target_field.name)
    )


def _is_lossy_cast(
    value: Column, source_type: DataType, cast_value: Column, target_type: DataType
) -> Column:
    """Return whether a successful cast lost information, meaning the value does not round-trip.

    A value can have many string representations, so for strings only digits beyond the target type's
    precision count as a loss.
    """
    if isinstance(source_type, NullType) or isinstance(target_type, StringType):
        return F.lit(False)
    if not isinstance(source_type, StringType):
        nullable_type = ArrayType(source_type).toNullable().elementType
        return is_distinct_from(cast_value.try_cast(nullable_type), value, source_type)
    if isinstance(target_type, DecimalType):
        max_scale_value = value.try_cast(
            DecimalType(38, 38 - target_type.precision + target_type.scale)
        )
        return (max_scale_value != cast_value) | value.rlike(
            rf"\.\d{{{target_type.scale}}}\d*[1-9]\d*\s*$"
        )
    if isinstance(target_type, (FloatType, DoubleType)):
        # Rounding the cast value to the string's number of significant digits must reproduce those digits.
        number_format = F.format_string(
            "%%.%de", F.greatest(F.length(_significant_digits(value)) - 1, F.lit(0))
        )
        return _significant_digits(
            F.printf(number_format, cast_value.cast("double"))
        ) != _significant_digits(value)
    if isinstance(target_type, (TimestampType, TimestampNTZType)):
        return value.rlike(r"\.\d{6}\d*[1-9]")
    if isinstance(target_type, DateType):
        return ~value.try_cast("timestamp_ntz").eqNullSafe(
            cast_value.cast("timestamp_ntz")
        )
    return F.lit(False)


def _significant_digits(numeric_string: Column) -> Column:
    """Extract the significant digits from a numeric string."""
    return F.btrim(F.regexp_replace(numeric_string, r"[eE].*|\D", ""), F.lit("0"))
