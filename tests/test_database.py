"""Tests for database reads: values, ranges, filters and snapshots."""

import math
import random
import threading
import uuid
from decimal import Decimal

import pytest

from tableferry import export_table
from tableferry.jobs.transfer import export_resumable
from tableferry.queries.common import load
from tableferry.retry import is_transient
from tests.support import plan, utc, values

SCHEMA = "id BIGINT, status STRING, dt TIMESTAMP, amount DECIMAL(22, 9)"
ROWS = [
    (-(2**63), "active", utc("2026-02-03 00:00:00"), Decimal("0.000000001")),
    (
        1,
        "active ",
        utc("2026-02-03 00:00:00.000001"),
        Decimal("-9999999999999.999999999"),
    ),
    (2, "", None, None),
    (3, None, utc("1970-01-01 00:00:00"), Decimal(0)),
    (2**63 - 1, "Ünï\n'\"😀" * 20_000, utc("2036-01-01 00:00:00"), Decimal(1)),
]


@pytest.mark.parametrize(
    "state, passes", [("40001", True), ("08006", True), ("23505", False)]
)
def test_deadlock_and_connection_loss_are_transient_errors(spark, state, passes):
    sql_exception = spark._jvm.java.sql.SQLException("Raised by the test", state)
    with pytest.raises(Exception) as exc_info:
        spark._jvm.java.util.concurrent.CompletableFuture.failedFuture(
            sql_exception
        ).get()
    assert is_transient(exc_info.value) == passes
