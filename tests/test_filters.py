from decimal import Decimal

import pytest

from tableferry import Filter, Refused, read_folder, select_rows
from tableferry.functions import predicates
from tableferry.queries import filters
from tests.support import configured, create_df, plan, utc, values, write_tables

ROWS = [
    (99, "active", utc("2026-02-01 00:00:00")),
    (100, "active", utc("2026-02-02 23:59:59.999999")),
    (101, "active", utc("2026-02-03 00:00:00")),
    (102, "inactive", utc("2026-02-03 00:00:00.000001")),
    (103, None, utc("2026-02-04 00:00:00")),
    (104, "ACTIVE", None),
    (105, "active", utc("2026-01-15 12:00:00")),
]
ALL_IDS = [row[0] for row in ROWS]


@pytest.fixture
def rows(spark):
    return create_df(spark, "id BIGINT, status STRING, dt TIMESTAMP", ROWS)


@pytest.mark.parametrize(
    "text, ids",
    [
        ("id > 100 AND status='active'", [101, 105]),
        ("dt <= '2026-02-03T00:00:00.000000Z'", [99, 100, 101, 105]),
        ("NOT (status = 'active')", [102, 104]),
        ("status IS NULL -- a comment", [103]),
        ("status <> '{braces} {0} :name ?' AND id = 99", [99]),
        ("id = (SELECT max(id) FROM source)", [105]),
        ("id < 0", []),
        (None, ALL_IDS),
        ("", ALL_IDS),
        (" \t\n", ALL_IDS),
    ],
)
def test_selects_rows_matching_filter(rows, far_time_zone, text, ids):
    filtered_df = select_rows(rows, text)
    assert filtered_df.dtypes == rows.dtypes
    assert values(filtered_df, "id") == ids


@pytest.mark.parametrize(
    "text",
    ["nope = 1", "id >", "id IN (SELECT id FROM nowhere)", "true LIMIT 2", "status"],
)
def test_rejects_invalid_filter(rows, text):
    with pytest.raises(Refused, match="Bad filter"):
        select_rows(rows, text)


def test_accepts_boolean_column_as_filter(rows):
    assert values(
        select_rows(rows.withColumn("flag", rows.id == 102), "flag"), "id"
    ) == [102]


def test_trailing_clauses_work_when_allowed(rows):
    assert values(
        select_rows(rows, Filter("true ORDER BY id LIMIT 2", allow_clauses=True)), "id"
    ) == [99, 100]


def test_filter_views_do_not_leak_into_catalog(spark, rows):
    lookup_df = create_df(spark, "id BIGINT", [(102,), (7,)])
    where = Filter(
        "mine.id IN (SELECT id FROM wanted)", {"wanted": lookup_df}, view="mine"
    )
    assert values(select_rows(rows, where), "id") == [102]
    assert not spark.catalog.tableExists("mine") and not spark.catalog.tableExists(
        "wanted"
    )


def test_filter_is_pushed_down_without_shuffle(spark, data_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        df = read_folder(spark, f"{data_dir}/source_rows.parquet")
        query_plan = plan(
            select_rows(
                df,
                "id > 100 AND status='active' AND dt <= '2026-02-03T00:00:00.000000Z'",
            )
        )
    assert (
        "GreaterThan(id,100)" in query_plan
        and "EqualTo(status,active)" in query_plan
        and "LessThanOrEqual(dt," in query_plan
    )
    assert "Exchange" not in query_plan


@pytest.mark.parametrize("members", [[], [None], [1, 1], [1, None], [9]])
@pytest.mark.parametrize("members_repeat", [True, False])
def test_not_in_matches_sql_semantics_without_broadcast(
    spark, no_broadcast, members, members_repeat
):
    df = create_df(spark, "id INT, v INT", [(0, None), (1, 1), (2, 2)])
    tables = {"members": create_df(spark, "m INT", [(member,) for member in members])}
    filtered_df = select_rows(
        df,
        Filter(
            predicates.not_in("source.v", "SELECT m FROM members", members_repeat),
            tables,
        ),
    )
    assert "Broadcast" not in plan(filtered_df)
    assert values(filtered_df, "id") == values(
        select_rows(df, Filter("v NOT IN (SELECT m FROM members)", tables)), "id"
    )


@pytest.mark.parametrize(
    "amounts, above",
    [
        (["1", "2", "3", None], ["3"]),
        (["-0.000000001", "0"], ["0"]),
        (
            ["9999999999999.999999999"] * 3 + ["9999999999999.999999998"],
            ["9999999999999.999999999"] * 3,
        ),
        (["1"] * 30_000 + ["0.999999999"], ["1"] * 30_000),
        ([None], []),
    ],
    ids=["plain", "negative", "largest", "mean a hair below", "all null"],
)
def test_above_mean_uses_exact_mean(spark, amounts, above):
    df = create_df(
        spark,
        "amount DECIMAL(22, 9)",
        [(amount and Decimal(amount),) for amount in amounts],
    )
    filtered_df = select_rows(df, predicates.above_mean("amount", "source", scale=9))
    assert values(filtered_df, "amount") == [Decimal(amount) for amount in above]


def test_json_filter_requires_single_valid_object(spark, tmp_path):
    # The malformed JSON strings are synthetic test data.
    accepted_json = [
        '{"src":"api","prio":3}',
        ' {\n"prio" : 3e0 ,\t"src" : "\\u0061pi" } ',
        '{"src":"web","src":"api","prio":"x","prio":4.5}',
        '{"via":{"a":1,"a":2},"src":"api","prio":100000000000000000000000}',
        '{"src":"api","prio":0.30000000000000000000001E1}',
    ]
    rejected_json = [
        None,
        "",
        "null",
        "src=api",
        '{"src":"api","prio":3',
        '{"src":"api","prio":3} x',
        '{"src":"api","prio":3}]',
        '{"src":"api","prio":3},{"_seal":0}] x',
        '[{"src":"api","prio":3}]',
        "{'src':'api','prio':3}",
        '{"src":"api","prio":3,}',
        '{"src":"api","prio":3,"x":[1,}',
        '{"src":"api","prio":"5"}',
        '{"src":"api","prio":true}',
        '{"src":"api","prio":NaN}',
        '{"src":"api","prio":2.9}',
        '{"src":"api","prio":2.99999999999999999999}',
        '{"src":"api","prio":0.029999999999999999999999999999999999999999999e2}',
        '{"src":"api","prio":4,"prio":{"a":1,"a":2}}',
        '{"src":"api","prio":4,"prio":"4"}',
        '{"src":"api","prio":4,"prio":null}',
        '{"src":"api","prio":4,"prio":"x"}',
        '{"src":"API","prio":3}',
        '{"SRC":"api","prio":3}',
        '{"src":["api"],"prio":3}',
        '{"via":{"src":"api","prio":3}}',
    ]
    df = create_df(
        spark, "id BIGINT, attrs STRING", enumerate(accepted_json + rejected_json)
    )
    exported_df = filters.filter_json_members(
        spark, write_tables(tmp_path, source_rows=df)
    )
    assert values(exported_df, "attrs") == sorted(accepted_json)


def test_weekday_and_age_predicates_ignore_session_time_zone(spark, far_time_zone):
    timestamps = [
        "2026-02-06 23:59:59.999999",
        "2026-02-07 00:00:00",
        "1969-12-28 12:00:00",
        "1969-12-29 00:00:00",
    ]
    df = create_df(spark, "id INT, dt TIMESTAMP", enumerate(map(utc, timestamps)))
    assert values(select_rows(df, f"{predicates.utc_weekday('dt')} < 5"), "id") == [
        0,
        3,
    ]

    # The 200-day lookback spans the start of daylight saving time.
    timestamps = ["2025-07-17 23:59:59.999999", "2025-07-18 00:00:00"]
    df = create_df(spark, "id INT, dt TIMESTAMP", enumerate(map(utc, timestamps)))
    for days, expected_ids in (("200", [0]), ("2147483647", [])):
        age_predicate = predicates.older_than_days(
            "dt", "TIMESTAMP '2026-02-03T00:00:00Z'", days
        )
        assert values(select_rows(df, age_predicate), "id") == expected_ids


def test_ranking_filter_applies_window_group_limit_before_shuffle(spark, data_dir):
    predicate = """id IN (SELECT id FROM (SELECT id, row_number() OVER (PARTITION BY tenant_id ORDER BY dt) AS place
        FROM source) WHERE place = 1)"""
    assert "row_number(), 1, Partial" in plan(
        select_rows(read_folder(spark, f"{data_dir}/source_rows.parquet"), predicate)
    )
