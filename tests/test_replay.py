from datetime import datetime

import pytest

from tableferry import Ledger, ParquetTable, Refused
from tableferry.jobs.replay import LogReplayer, ReplayReport
from tests.support import to_multiset, create_df, utc

NOON, ONE, TWO = (utc(f"2026-02-10 {hour}:00:00") for hour in (12, 13, 14))
TRANSACTIONS = [
    (1, ONE, "commit"),
    (2, NOON, "commit"),
    (3, ONE, "commit"),
    (4, NOON, "rollback"),
    (5, None, "commit"),
]
TRANSACTIONS += [(6, utc("2026-02-10 13:00:00.000001"), "commit")]
WRITES = [
    (1, 1, False, 10, "committed later, with a smaller ver"),
    (2, 2, False, 10, "committed earlier"),
    (3, 2, True, 20, None),
    (4, 3, False, 20, "stored again"),
    (5, 1, False, 20, "ended at the same time, with a smaller id"),
    (6, 3, False, 30, "deleted in the same transaction"),
    (7, 3, True, 30, None),
    (8, 2, True, 99, None),
    *((9 + txn_id, txn_id, True, 40, None) for txn_id in (4, 5, 6, 7)),
]
EXPECTED = [(10, 1, WRITES[0][-1]), (20, 4, "stored again"), (40, 50, "exported")]


@pytest.fixture
def job(spark, tmp_path):
    export_path = str(tmp_path / "export")
    create_df(
        spark,
        "id BIGINT, ver BIGINT, note STRING",
        [(key, 50, "exported") for key in (10, 20, 30, 40)],
    ).write.parquet(export_path)
    transactions_df = create_df(
        spark, "txn_id BIGINT, ended TIMESTAMP, outcome STRING", TRANSACTIONS
    )
    writes_df = create_df(
        spark,
        "ver BIGINT, txn_id BIGINT, is_delete BOOLEAN, id BIGINT, note STRING",
        WRITES,
    )
    table = ParquetTable(spark, str(tmp_path / "table"), ["id"])
    return LogReplayer(
        export_path,
        table,
        transactions_df,
        writes_df,
        Ledger(spark, str(tmp_path / "ledger")),
    )


def test_replay_applies_last_committed_write_per_key(job, far_time_zone, either_join):
    assert job.until(ONE) == ReplayReport(rows_upserted=2, rows_deleted=2)
    assert (
        to_multiset(job.table.read()) == to_multiset(EXPECTED)
        and job.complete_until == ONE
    )
    assert job.until(NOON) == job.until(ONE) == ReplayReport(0, 0)
    assert job.until(TWO) == ReplayReport(0, 1)


def test_interrupted_replay_resumes_without_reimporting_export(job, monkeypatch):
    def interrupt(*_, **__):
        raise KeyboardInterrupt

    job.until(NOON)
    monkeypatch.setattr("tableferry.jobs.replay.import_table", interrupt)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Ledger, "record", interrupt)
        job.until(ONE)
    assert job.complete_until == NOON
    job.until(ONE)
    assert to_multiset(job.table.read()) == to_multiset(EXPECTED)


def test_cutover_without_time_zone_is_rejected(job):
    with pytest.raises(Refused, match="time zone"):
        job.until(datetime(2026, 2, 10))
