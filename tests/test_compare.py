import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tableferry.functions.buckets import floor_div, range_index
from tableferry.operators import compare
from tableferry.operators.conflicts import count_import_effects, find_key_conflicts
from tableferry.operators.joins import lookup_join
from tableferry.queries import verification
from tests.support import to_multiset, create_df, plan, run_duckdb_query, write_tables

SCHEMA = "id BIGINT, a STRING, b STRING, xs ARRAY<INT>, kv MAP<STRING, INT>"


def test_checksums_detect_moved_values_and_ignore_row_order(spark, tmp_path):
    nulls = (None, None, None, None)
    entries = [("k", 1), ("l", 2)]
    map_row = (-1, "x", "y", None, entries)
    reversed_map_row = (-1, "x", "y", None, entries[::-1])
    cases = {
        -1: ([map_row, (-256, *nulls)], [(-256, *nulls), reversed_map_row], True),
        0: ([(0, "x", None, None, None)], [(0, None, "x", None, None)], False),
        1: ([(256, "", None, None, None)], [(256, *nulls)], False),
        2: ([(512, "ab", "c", None, None)], [(512, "a", "bc", None, None)], False),
        3: (
            [(768, "x", None, None, None), (769, *nulls)],
            [(768, *nulls), (769, "x", None, None, None)],
            False,
        ),
        4: (
            [(1024, None, None, [None, 1], None)],
            [(1024, None, None, [1, None], None)],
            False,
        ),
        5: ([(1280, "é", None, None, None)], [(1280, "é", None, None, None)], False),
        6: ([(1536, *nulls)], [], False),
        -2: ([], [(-257, *nulls)], False),
    }
    source_df, target_df = (
        create_df(spark, SCHEMA, [row for case in cases.values() for row in case[side]])
        for side in (0, 1)
    )
    result_df = verification.verify_range_checksums(
        spark, write_tables(tmp_path, source_rows=source_df, target_rows=target_df)
    )
    actual_df = result_df.select(
        "range_no",
        "source_count",
        "target_count",
        F.isnull("source_checksum"),
        F.isnull("target_checksum"),
        "is_equal",
    )
    assert to_multiset(actual_df) == to_multiset(
        (range_no, len(s), len(t), not s, not t, is_equal)
        for range_no, (s, t, is_equal) in cases.items()
    )


def test_checksums_match_row_level_comparison(spark, data_dir):
    expected_sql = """SELECT DISTINCT CAST(floor(id / 256) AS BIGINT) FROM (
        (FROM source_rows EXCEPT FROM target_rows) UNION ALL (FROM target_rows EXCEPT FROM source_rows))"""
    mismatched_df = (
        verification.verify_range_checksums(spark, data_dir)
        .where("NOT is_equal")
        .select("range_no")
    )
    assert to_multiset(mismatched_df) == to_multiset(
        run_duckdb_query(data_dir, expected_sql)
    )


def test_diff_and_profile_support_nested_columns(spark):
    source_rows = [
        (1, "v", "", [1], [("k", 1), ("l", 2)]),
        (2, "v", "x", None, [("k", 1)]),
        (3, "v", "x", [], []),
    ]
    target_rows = [
        (1, "v", None, [1], [("l", 2), ("k", 1)]),
        (2, "w", "x", [], [("k", 2)]),
        (4, "v", "x", [], []),
    ]
    source_df = create_df(spark, SCHEMA, source_rows)
    target_df = create_df(spark, SCHEMA, target_rows)
    expected_diff = [
        (1, "different", ["b"]),
        (2, "different", ["a", "xs", "kv"]),
        (3, "missing", []),
        (4, "extra", []),
    ]
    assert to_multiset(compare.diff_rows(source_df, target_df, ["id"])) == to_multiset(
        expected_diff
    )
    assert compare.diff_rows(source_df, source_df, ["id"]).count() == 0
    expected_profile = [
        ("id", 0, 0, 3, 3, 0, 0),
        ("a", 0, 0, 1, 2, 1, 0),
        ("b", 0, 1, 2, 1, 1, 1),
        ("xs", 1, 0, 2, 2, 1, 0),
        ("kv", 0, 0, 3, 3, 1, 0),
    ]
    assert to_multiset(
        compare.profile_columns(source_df, target_df, ["id"], version="a")
    ) == to_multiset(expected_profile)


def test_missing_ranges_span_block_boundaries(spark):
    rng = random.Random(5)
    keys = sorted(rng.sample(range(-(10**12), 10**12), 300))
    present_keys = {
        key
        for index, key in enumerate(keys)
        if index > 3 and not 100 < index < 220 and rng.random() < 0.6
    }
    source_df, target_df = (
        create_df(spark, "id BIGINT", [(key,) for key in side])
        for side in (keys, [*present_keys, keys[150] + 1])
    )
    gaps = [
        list(group)
        for is_present, group in groupby(keys, present_keys.__contains__)
        if not is_present
    ]
    assert to_multiset(
        compare.find_missing_ranges(source_df, target_df, "id", 20)
    ) == to_multiset((gap[0], gap[-1], len(gap)) for gap in gaps)


def test_incoming_rows_are_classified_by_first_matching_effect(spark):
    schema = "id BIGINT, ver BIGINT, note STRING"
    existing_df = create_df(
        spark, schema, [(1, 10, None), (2, 20, "a"), (3, 30, "a"), (4, 40, "a")]
    )
    incoming_rows = (
        [(None, 1, "x")] * 2
        + [(1, 10, None)] * 3
        + [(1, 9, "x"), (2, 19, "a"), (3, 30, "A"), (5, 50, "x")]
    )
    expected_counts = {
        "null_key": 2,
        "repeat": 2,
        "superseded": 1,
        "unchanged": 1,
        "downgrade": 1,
        "update": 1,
        "insert": 1,
    }
    actual_df = count_import_effects(
        create_df(spark, schema, incoming_rows), existing_df, ["id"], "ver"
    )
    assert to_multiset(actual_df) == to_multiset(
        [*expected_counts.items(), ("untouched", 1)]
    )


def test_version_is_late_when_earlier_delivery_has_higher_version(spark):
    landing_rows = [(1, 5, 1), (1, 3, 1), (1, 4, 2), (1, 4, 2), (1, 9, 2), (1, 6, 3)]
    landing_rows += [(2, 7, 1), (2, 7, 1), (None, 1, 1), (None, 2, 1)]
    conflicts_df = find_key_conflicts(
        create_df(spark, "id BIGINT, ver BIGINT, day INT", landing_rows),
        ["id"],
        "ver",
        "day",
    )
    assert to_multiset(conflicts_df) == to_multiset([(1, 6, 5, 3, 9, 3, 2)])


def test_detects_late_versions_of_hot_key_across_blocks(spark):
    rng = random.Random(2)
    day_by_ver = {
        ver: ver // 25 + rng.choice([0, 0, 0, 1, 4]) for ver in range(-100, 100)
    }
    late_count = sum(
        any(other_ver > ver and day_by_ver[other_ver] < day for other_ver in day_by_ver)
        for ver, day in day_by_ver.items()
    )
    landing_df = create_df(
        spark,
        "a INT, b STRING, ver BIGINT, day INT",
        [(1, "x", *record) for record in day_by_ver.items()],
    )
    expected = (1, "x", 200, 200, -100, 99, len(set(day_by_ver.values())), late_count)
    assert to_multiset(
        find_key_conflicts(landing_df, ["a", "b"], "ver", "day")
    ) == to_multiset([expected])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, no_broadcast, how):
    skewed_df = create_df(
        spark,
        "owner INT, id INT",
        [(owner, n) for n, owner in enumerate([1] * 50 + [2, 3, None])],
    )
    owners_df = create_df(
        spark, "owner INT, name STRING", [(1, "hot"), (2, None), (4, "idle")]
    )
    joined_df = lookup_join(skewed_df, owners_df, ["owner"], how, ["id"])
    assert "Broadcast" not in plan(joined_df) and "_salt" in plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        skewed_df.join(owners_df, "owner", how)
    )


def test_integer_bucketing_is_exact_at_int64_limits(spark):
    keys = [-(2**63), -257, -256, -1, 0, 255, 2**63 - 2, 2**63 - 1]
    boundaries = [-256, 0, 1, 7, 2**63 - 1]
    df = create_df(spark, "id BIGINT", [(key,) for key in keys])
    bucketed_df = df.select(
        "id", floor_div(F.col("id"), 256), range_index(F.col("id"), boundaries)
    )
    assert to_multiset(bucketed_df) == to_multiset(
        (key, key // 256, sum(boundary <= key for boundary in boundaries))
        for key in keys
    )
