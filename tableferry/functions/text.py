"""Strict parsing of strings into typed values. Invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

from tableferry.errors import Refused

# A UTC timestamp, such as 2026-02-01T08:30:00.25Z. The cast validates the calendar date.
UTC_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Maximum number of digits guaranteed not to overflow each integer type.
MAX_SAFE_DIGITS = {ByteType: 2, ShortType: 4, IntegerType: 9, LongType: 18}
MIN_YEAR = "1970"


def parse_text(text: Column, data_type: DataType, signed: bool = True) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is in the standard format for that type.

    Leading and trailing spaces are trimmed. A plain Spark cast would also accept other formats, drop extra
    decimal places and parse timestamps in the session time zone, all of which silently alter data.
    """
    if isinstance(data_type, StringType):
        return text
    trimmed = F.trim(text)
    is_valid = trimmed.rlike(rf"\A(?:{_pattern(data_type, '-?' if signed else '')})\z")
    if isinstance(data_type, TimestampType):
        is_valid &= trimmed >= MIN_YEAR
    return F.when(is_valid, trimmed.try_cast(data_type))


def _pattern(data_type: DataType, sign: str) -> str:
    if type(data_type) in MAX_SAFE_DIGITS:
        return rf"{sign}[0-9]{{1,{MAX_SAFE_DIGITS[type(data_type)]}}}"
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        integer_part = rf"[0-9]{{1,{integer_digits}}}" if integer_digits else "0"
        fractional_part = (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return sign + integer_part + fractional_part
    if isinstance(data_type, (FloatType, DoubleType)):
        return rf"{sign}[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
    if isinstance(data_type, TimestampType):
        return UTC_TIMESTAMP_PATTERN
    if isinstance(data_type, DateType):
        return DATE_PATTERN
    if isinstance(data_type, BooleanType):
        return "true|false"
    raise Refused(f"Text cannot be converted to {data_type.simpleString()}")
