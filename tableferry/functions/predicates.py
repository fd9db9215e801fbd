"""SQL predicate builders for conditions where the naive SQL is subtly wrong or does not scale.

Each function returns a Spark SQL string that can be used as a filter or embedded in a larger expression.
"""

from __future__ import annotations

from tableferry.functions.buckets import MICROS_PER_SECOND, SECONDS_PER_DAY

MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
# Captures the JSON text up to the next number outside a string (group 1) and that number (group 2).
NEXT_JSON_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def not_in(value: str, subquery: str, members_repeat: bool = True) -> str:
    """Build ``value NOT IN (subquery)`` with SQL null semantics, for a subquery of any size.

    ``subquery`` must return one column. Spark executes ``NOT IN`` by broadcasting the whole result
    to every executor. This version uses a regular anti join, plus one aggregate that detects whether
    the result is empty (null) or contains a null (true).

    The subquery is deduplicated before the join. Pass ``members_repeat=False`` if its values are already
    unique: Spark only splits a skewed ``value`` across tasks when no aggregation precedes the join.
    """
    relation = f"({subquery}) AS listed(_member)"
    has_null = f"(SELECT bool_or(_member IS NULL) FROM {relation})"
    join_relation = (
        f"(SELECT DISTINCT _member FROM {relation})" if members_repeat else relation
    )
    return f"""(NOT coalesce({has_null}, false) AND ({value} IS NOT NULL OR {has_null} IS NULL)
        AND NOT EXISTS (SELECT 1 FROM {join_relation} WHERE _member = {value}))"""


def above_mean(value: str, table: str, scale: int) -> str:
    """Check whether a decimal column with the given ``scale`` exceeds its exact mean in ``table``.

    ``avg`` adds only four decimal places, so a value just above the mean can compare equal to it.
    An unscaled value exceeds the mean if and only if it exceeds the floor of the mean, which
    integer arithmetic computes exactly.
    """
    unscaled = f"CAST({value} * {10**scale}BD AS DECIMAL(38, 0))"
    total = f"sum({unscaled})"
    count = f"nullif(count({value}), 0)"
    return f"{unscaled} > (SELECT ({total} - pmod({total}, {count})) / {count} FROM {table})"


def json_object_matches(json_col: str, schema: str, condition: str) -> str:
    """Check whether ``json_col`` is exactly one valid JSON object that satisfies ``condition``.

    ``schema`` lists the top-level fields to read, such as ``"name STRING, size VARIANT"``, and
    ``condition`` references them as ``doc.name``. For duplicate keys, the last value is used.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the input is
    parsed in an array followed by a sentinel element, and matches only if the sentinel is parsed intact.
    """
    sentinel = f"xxhash64({json_col})"
    parsed_array = f"""from_json(
        concat('[', {json_col}, ',{{"_seal":', {sentinel}, '}}]'),
        'ARRAY<STRUCT<{schema}, _seal BIGINT>>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    return f"""exists(array({parsed_array}), pair ->
        size(pair) = 2 AND get(pair, 1)._seal = {sentinel}
        AND exists(array(get(pair, 0)), doc -> {condition}))"""


def json_number_at_least(json_col: str, field: str, threshold: int) -> str:
    """Check whether ``field`` in ``json_col`` is a number of at least ``threshold``, which must be positive.

    The string ``"3"`` is not a number. The field is parsed twice. Parsing it as a variant gives its type, but
    with duplicate keys an earlier value is used if the last cannot be converted. Parsing with all numbers quoted
    always gives the last value at full precision, which is needed when the nearest double equals the threshold.
    """
    digits = f"regexp_replace(replace(doc.`{field}`, '.', ''), '^0+|[eE].*', '')"
    threshold_digits = str(threshold).rstrip("0")
    digits_check = f"{digits} >= '{threshold_digits}'" + (
        f" AND {digits} < '9'" if threshold_digits == "1" else ""
    )
    value = f"try_cast(doc.`{field}` AS DOUBLE)"
    quoted_json = (
        f"""regexp_replace({json_col}, r'{NEXT_JSON_NUMBER_PATTERN}', '$1"$2"')"""
    )
    comparison = f"{value} > {threshold} OR {value} = {threshold} AND {digits_check}"
    meets_threshold = json_object_matches(quoted_json, f"`{field}` STRING", comparison)
    is_numeric = f"schema_of_variant(doc.`{field}`) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"({meets_threshold} AND {json_object_matches(json_col, f'`{field}` VARIANT', is_numeric)})"


def utc_weekday(timestamp: str) -> str:
    """Return the UTC day of the week (Monday is 0), regardless of the session time zone."""
    micros_since_monday = f"unix_micros({timestamp}) + {3 * MICROS_PER_DAY}"
    return f"(pmod({micros_since_monday}, {7 * MICROS_PER_DAY}) DIV {MICROS_PER_DAY})"


def older_than_days(timestamp: str, cutoff: str, days: str) -> str:
    """Check whether ``timestamp`` is before ``cutoff`` minus ``days``, counting 86,400 seconds per day.

    Subtracting an interval instead would be affected by daylight saving time in the session time zone.
    """
    offset_micros = f"CAST({days} AS DECIMAL(19, 0)) * {MICROS_PER_DAY}"
    return f"unix_micros({timestamp}) < unix_micros({cutoff}) - {offset_micros}"
