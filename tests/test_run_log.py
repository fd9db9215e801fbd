from datetime import timedelta

from tableferry.operators import run_log
from tests.support import to_multiset, create_df, utc

START = utc("2026-02-01 10:00:07")
TASKS_SCHEMA = "task_id BIGINT, run_id BIGINT, split_no INT, outcome STRING, ended TIMESTAMP, rows_out BIGINT"
RUNS_SCHEMA = "run_id BIGINT, run_mode STRING, started TIMESTAMP"


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def test_only_first_successful_task_per_split_is_committed(spark):
    tasks = [
        (1, 1, 0, "failed", timestamp_at(1), 40),
        (2, 1, 0, "success", timestamp_at(3), 100),
        (2, 1, 0, "success", timestamp_at(3), 100),
        (3, 1, 0, "success", timestamp_at(3), 101),
        (4, 1, 1, "success", timestamp_at(1), None),
        (5, 1, 1, "success", timestamp_at(2), 7),
        (6, 1, 2, "SUCCESS", timestamp_at(2), 5),
        (7, 9, 0, "killed", timestamp_at(2), None),
    ]
    runs_df = create_df(spark, RUNS_SCHEMA, [(1, "export", START), (2, None, START)])
    totals_df = run_log.compute_run_totals(
        create_df(spark, TASKS_SCHEMA, tasks), runs_df
    )
    assert to_multiset(totals_df) == to_multiset(
        [(1, "export", 6, 253, 100, 1), (2, None, 0, 0, 0, 0), (9, None, 1, 0, 0, 1)]
    )


def test_task_is_assigned_to_first_report_at_or_after_its_end_time(spark, either_join):
    task_ends = [(-100, 1), (0, 2), (30, None), (30.000001, 4), (150, 8)]
    tasks = [
        (task_id, 1, 0, "success", timestamp_at(seconds), rows_out)
        for task_id, (seconds, rows_out) in enumerate(task_ends)
    ] * 2
    tasks.append((9, 2, 0, "success", timestamp_at(1), 1))
    reports_df = run_log.build_progress_reports(
        create_df(spark, TASKS_SCHEMA, tasks),
        create_df(spark, RUNS_SCHEMA, [(1, "export", START)]),
    )
    assert to_multiset(reports_df) == to_multiset(
        [
            (1, 1, timestamp_at(30), 3, 3, 3),
            (1, 2, timestamp_at(60), 1, 4, 7),
            (1, 5, timestamp_at(150), 1, 8, 15),
        ]
    )


def test_event_gap_longer_than_one_minute_is_a_stall(spark):
    task_ends = [(0, 1), (60, 2), (61, None), (61, 4), (121.000001, 8), (1000, 16)]
    tasks = [
        (task_id, 1, 0, "failed", timestamp_at(seconds), rows_out)
        for task_id, (seconds, rows_out) in enumerate(task_ends)
    ]
    stalls_df = run_log.find_stalls(
        run_log.compute_period_totals(create_df(spark, TASKS_SCHEMA, tasks))
    )
    assert to_multiset(stalls_df) == to_multiset(
        [
            (1, timestamp_at(61), timestamp_at(121.000001), 7),
            (1, timestamp_at(121.000001), timestamp_at(1000), 15),
        ]
    )
