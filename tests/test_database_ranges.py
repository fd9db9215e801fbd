"""Tests for splitting a database table into key ranges for parallel reads, for any key type."""

import hashlib
import uuid
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tableferry.sources.database_ranges import RangePlanner, ValueRange
from tests.support import utc

COUNT, RANGES = 600, 6
KEY_GENERATORS = {
    "digests": ("STRING", lambda n: hashlib.md5(bytes(n)).hexdigest()),
    "paths": (
        "STRING",
        lambda n: f"shop/l'été/{n}" if n > 2 else ["", "'", "\U0001f600"][n],
    ),
    "days": (
        "DATE",
        lambda n: date(2025, 1, 1) + timedelta(n) if n else date(1970, 1, 1),
    ),
    "instants": (
        "TIMESTAMP",
        lambda n: utc("2026-02-03" if n else "2036-01-01") + timedelta(microseconds=n),
    ),
    "fractions": ("DECIMAL(22, 9)", lambda n: Decimal(n - 300).scaleb(-9)),
    "unsigned": ("DECIMAL(20, 0)", lambda n: Decimal(2**64 - 1 - n)),
    "bunched numbers": ("BIGINT", lambda n: n if n % 10 else n * 10**15),
    "ever wider gaps": ("BIGINT", lambda n: 2 ** (n + 12) if n < 50 else n),
    "bunched texts": (
        "STRING",
        lambda n: f"7/tenant/{n}" if n % 5 else hashlib.md5(bytes(n)).hexdigest(),
    ),
}
VALUE_STRATEGIES = [
    st.integers(),
    st.text(),
    st.dates(),
    st.datetimes(),
    st.decimals(-(10**30), 10**30, places=8),
]


@pytest.fixture
def counts(monkeypatch):
    """Record each planner count as (row count, whether it covered the whole range without hitting the limit)."""

    def record_count(planner, key_range, limit=None):
        recorded_counts.append(
            (row_count := original_count(planner, key_range, limit), row_count != limit)
        )
        return row_count

    original_count = RangePlanner._count
    recorded_counts = []
    monkeypatch.setattr(RangePlanner, "_count", record_count)
    return recorded_counts


def assert_counted_in_small_ranges(counts):
    assert (
        sum(row_count for row_count, is_complete in counts if is_complete) == COUNT
        and max(counts)[0] < COUNT / 2
    )


@given(
    st.one_of(
        *(st.sets(strategy, min_size=2, max_size=2) for strategy in VALUE_STRATEGIES)
    )
)
def test_midpoint_splits_range_into_non_empty_halves(bounds):
    low, high = sorted(bounds)
    assert low < ValueRange.of(low, high).middle <= high
