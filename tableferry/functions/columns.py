"""Helpers for quoting, comparing, sizing and hashing columns of any schema."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# Bytes per value for fixed-width types. Fixed-width types not listed here count as 8 bytes.
FIXED_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    DecimalType: 16,
}
NESTED_TYPES = (ArrayType, MapType, StructType)
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, *NESTED_TYPES)


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.expr(quoted(name))


def columns(names: Iterable[str]) -> list[str]:
    """Quote column names for use in ``select``, ``groupBy`` and similar methods."""
    return [quoted(name) for name in names]


def get_struct_field(struct_col: str, name: str) -> Column:
    """Return the field ``name`` of ``struct_col``. Selecting it preserves the field name."""
    return F.expr(f"{quoted(struct_col)}.{quoted(name)}")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(names: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns(names)) or "false")


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert any maps in ``value`` to sorted entry arrays, since Spark cannot compare maps."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    entry_type = (
        StructType().add("key", data_type.keyType).add("value", data_type.valueType)
    )
    return F.array_sort(to_comparable(F.map_entries(value), ArrayType(entry_type)))


def is_distinct_from(left: Column, right: Column, data_type: DataType) -> Column:
    """Check whether two values differ, using null-safe equality."""
    return ~to_comparable(left, data_type).eqNullSafe(to_comparable(right, data_type))


def value_size_bytes(value: Column, data_type: DataType) -> Column:
    """Return the unencoded size of a value in bytes: its fixed width, or else the size of its content."""
    if isinstance(data_type, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        size = F.aggregate(
            value, F.expr("0L"), lambda acc, x: acc + value_size_bytes(x, element_type)
        )
    elif isinstance(data_type, MapType):
        size = value_size_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        size += value_size_bytes(F.map_values(value), ArrayType(data_type.valueType))
    elif isinstance(data_type, StructType):
        size = sum(
            (value_size_bytes(value[f.name], f.dataType) for f in data_type), F.lit(0)
        )
    else:
        size = F.lit(FIXED_WIDTHS.get(type(data_type), 8))
    return F.coalesce(size, F.expr("0L"))


def row_size_bytes(fields: Iterable[StructField]) -> Column:
    """Return the size of a row in bytes, as counted toward batch size limits."""
    fixed_bytes, variable_sizes = 0, []
    for field in fields:
        if isinstance(field.dataType, VARIABLE_WIDTH_TYPES):
            variable_sizes.append(value_size_bytes(column(field.name), field.dataType))
        else:
            fixed_bytes += FIXED_WIDTHS.get(type(field.dataType), 8)
    return sum(variable_sizes, F.expr(f"{fixed_bytes}L"))


def fixed_row_size_bytes(fields: Sequence[StructField]) -> int | None:
    """Return the constant row size in bytes, or ``None`` if any field has a variable width."""
    if any(isinstance(field.dataType, VARIABLE_WIDTH_TYPES) for field in fields):
        return None
    return sum(FIXED_WIDTHS.get(type(field.dataType), 8) for field in fields)


def row_hash(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Return a 64-bit row hash that is sensitive to which column holds each value or null."""
    hash_inputs = [F.lit(seed)]
    for field in fields:
        value = to_comparable(column(field.name), field.dataType)
        hash_inputs += [F.isnull(value), value]
        if isinstance(field.dataType, NESTED_TYPES):
            # xxhash64 skips nested nulls, so also hash the JSON form to capture their positions.
            hash_inputs.append(F.to_json(value, {"timeZone": "UTC"}))
    return F.xxhash64(*hash_inputs)


def rows_checksum(fields: Sequence[StructField]) -> Column:
    """Return an aggregate expression for an order-independent checksum of a group's rows.

    It sums two independent row hashes, so it supports map-side partial aggregation.
    """
    hash_sums = [F.sum(row_hash(fields, seed).cast("decimal(20,0)")) for seed in (1, 2)]
    return F.md5(F.concat_ws(":", F.count(F.lit(1)), *hash_sums))


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)
