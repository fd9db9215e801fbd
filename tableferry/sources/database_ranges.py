"""Partition a database table into similarly sized ranges, using any sort order the database supports.

The database samples every n-th row during a scan and sorts only that sample, whose size depends only on the number
of ranges. If the sort order starts with indexed columns, the table is first divided into slices on those columns
using index lookups, and the slices are counted and sampled over parallel connections. Counts are capped at a limit
and any slice that reaches it is bisected, so no query scans much of the table even if its keys are skewed.
"""

from __future__ import annotations

import itertools
import logging
import os
import string
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import date, datetime
from decimal import MAX_PREC, Decimal, localcontext
from functools import partial
from typing import Any

from tableferry.plans.splits import SAMPLES_PER_RANGE
from tableferry.sources.jdbc import ALWAYS_TRUE_SQL, Database, LazyConnection
from tableferry.sources.key_order import Boundary, KeyOrder
from tableferry.threads import parallel_map

log = logging.getLogger(__name__)

# Initial row limit for count queries. Later passes use a fraction of the table's known row count.
INITIAL_COUNT_LIMIT = 128
# Slices are bisected until the limit grows by this factor in one pass, which bounds wasted counting.
LIMIT_GROWTH_FACTOR = 4
# Slices that are still oversized after this many passes are counted in full.
MAX_PASSES = 128
# Characters that every database supports without escaping, in code-point order.
ALPHANUMERIC_CHARS = string.digits + string.ascii_uppercase + string.ascii_lowercase


@dataclass(frozen=True)
class ValueRange:
    """An inclusive range of JDBC values from ``low`` to ``high``. The upper half starts at ``middle``."""

    low: Any
    high: Any
    middle: Any

    @classmethod
    def of(cls, low: Any, high: Any) -> ValueRange:
        if isinstance(low, str):
            prefix_len = len(os.path.commonprefix([low, high]))
            prefixes = (low[:prefix_len] + char for char in ALPHANUMERIC_CHARS)
            candidates = [
                *(p for p in prefixes if low < p < high[: prefix_len + 1]),
                high[: prefix_len + 1],
            ]
            return cls(low, high, candidates[len(candidates) // 2])
        if isinstance(low, Decimal):
            with localcontext(prec=MAX_PREC):
                return cls(low, high, high - ((high - low) / 2).quantize(high - low))
        start, end = (
            value if isinstance(value, int) else _parse_date_or_datetime(str(value))
            for value in (low, high)
        )
        return cls(low, high, end - (end - start) // 2)


@dataclass(frozen=True, eq=False)
class RangeSlice:
    """The rows matching ``condition``: those that match ``within`` and have sort column number ``term`` in ``span``."""

    condition: str
    within: str
    term: int
    span: ValueRange


@dataclass(frozen=True)
class RangePlanner:
    """Computes range boundaries for ``table`` sorted by ``order``.

    The first ``indexed_terms`` sort columns are non-null numeric, temporal or text columns that form an index prefix.
    With ``count_ties_once``, rows with equal sort keys count as one, so a heavily duplicated row takes up one
    range rather than several.
    """

    database: Database
    table: str
    order: KeyOrder
    indexed_terms: int = 0
    count_ties_once: bool = False

    def cuts(self, num_ranges: int, predicate: str = ALWAYS_TRUE_SQL) -> list[Boundary]:
        """Return the lower boundary of every range except the first, for the rows matching ``predicate``.

        Boundaries are exact if the sample includes all matching rows. Otherwise, range sizes are off by about 7%.
        """
        if not self.order.columns:
            log.warning(
                "No column of %s can be compared, so it is read over one connection",
                self.table,
            )
        if num_ranges < 2 or not self.order.columns:
            return []
        slice_counts = (
            self._counted_stripes(predicate)
            if self.indexed_terms
            else {predicate: self._count(predicate)}
        )
        slices = list(slice_counts)
        counts = list(slice_counts.values())
        num_connections = self.database.connections
        *offsets, total = itertools.accumulate(counts, initial=0)
        ranks = sorted({total * i // num_ranges for i in range(num_ranges)} - {0})
        # An odd step avoids aliasing with data that repeats every two, four or ten rows.
        step = total // (num_ranges * SAMPLES_PER_RANGE) | 1

        def find_boundaries(index: int) -> list[Boundary]:
            slice_ranks = [
                rank - offsets[index]
                for rank in ranks
                if 0 <= rank - offsets[index] < counts[index]
            ]
            return (
                self._sampled(slices[index], step, slice_ranks, counts[index])
                if slice_ranks
                else []
            )

        boundaries = itertools.chain.from_iterable(
            parallel_map(find_boundaries, range(len(slices)), num_connections)
        )
        return [boundary for boundary, _ in itertools.groupby(boundaries)]

    def _counted_stripes(self, predicate: str) -> dict[str, int]:
        """Return the row count of each slice, keyed by its SQL condition, in sort order.

        The count limit never exceeds two connections' share of the rows or a third of the total. Only a slice that
        cannot be bisected ends up larger.
        """
        num_connections = self.database.connections
        slices, counts, limit = self._whole(predicate, 0), {}, INITIAL_COUNT_LIMIT

        def count_pending(max_rows: int | None) -> list[RangeSlice]:
            pending = [s for s in slices if s not in counts]
            results = parallel_map(
                partial(self._count, limit=max_rows),
                [s.condition for s in pending],
                num_connections,
            )
            counts.update(
                (s, count) for s, count in zip(pending, results) if count != max_rows
            )
            return [s for s in pending if s not in counts]

        for _ in range(MAX_PASSES):
            oversized = count_pending(limit)
            target_size = (sum(counts.values()) + limit * len(oversized)) // max(
                num_connections // 2, 3
            )
            if target_size < LIMIT_GROWTH_FACTOR * limit:
                halves = dict(
                    zip(
                        oversized,
                        parallel_map(self._halves, oversized, num_connections),
                    )
                )
                if not any(halves.values()):
                    break
                slices = [part for s in slices for part in halves.get(s) or [s]]
            limit = max(limit, target_size)
        count_pending(None)
        return {s.condition: counts[s] for s in slices}

    def _halves(self, range_slice: RangeSlice) -> list[RangeSlice]:
        """Bisect a slice, narrowing each half to its actual values to skip gaps.

        A single-value slice is bisected on the next indexed column. All comparisons run in the database, and the
        result is empty if the midpoint falls outside the span in the database's sort order.
        """
        span = range_slice.span
        col_index = range_slice.term
        predicate = range_slice.within
        if span.low == span.high:
            subslices = (
                self._whole(range_slice.condition, col_index + 1)
                if col_index + 1 < self.indexed_terms
                else []
            )
            return [half for subslice in subslices for half in self._halves(subslice)]
        key = self.order.columns[col_index]
        midpoint = self.database.literal(span.middle)
        lower, upper = (
            f"{range_slice.condition} AND {key} {op} {midpoint}" for op in ("<", ">=")
        )
        upper_min, lower_max = self._extremes(
            col_index, least_of=upper, greatest_of=lower
        )
        if None in (lower_max, upper_min):
            return []
        return [
            self._stripe(predicate, col_index, span.low, lower_max),
            self._stripe(predicate, col_index, upper_min, span.high),
        ]

    def _whole(self, predicate: str, col_index: int) -> list[RangeSlice]:
        """Return one slice covering all rows that match ``predicate``, or an empty list if none match."""
        bounds = self._extremes(col_index, least_of=predicate, greatest_of=predicate)
        return [] if None in bounds else [self._stripe(predicate, col_index, *bounds)]

    def _stripe(
        self, predicate: str, col_index: int, low: Any, high: Any
    ) -> RangeSlice:
        """Build a slice. A single value uses ``=``, as an index's next column is only usable after an equality."""
        key = self.order.columns[col_index]
        literal = self.database.literal
        comparison = (
            f"= {literal(low)}"
            if low == high
            else f"BETWEEN {literal(low)} AND {literal(high)}"
        )
        return RangeSlice(
            f"{predicate} AND {key} {comparison}",
            predicate,
            col_index,
            ValueRange.of(low, high),
        )

    def _extremes(self, col_index: int, least_of: str, greatest_of: str) -> list:
        filters = {"MIN": least_of, "MAX": greatest_of}
        key = self.order.columns[col_index]
        with closing(LazyConnection(self.database)) as conn:
            return [
                conn.first_row(
                    f"SELECT {agg}({key}) FROM {self.table} WHERE {filters[agg]}"
                )[0]
                for agg in filters
            ]

    def _count(self, predicate: str, limit: int | None = None) -> int:
        source = f"{self.table} WHERE {predicate}"
        if limit:
            source = f"(SELECT 1 AS mark FROM {source} FETCH FIRST {limit} ROWS ONLY) first_rows"
        return int(self.database.first_row(f"SELECT COUNT(*) FROM {source}")[0])

    def _sampled(
        self, predicate: str, step: int, ranks: Sequence[int], row_count: int
    ) -> list[Boundary]:
        """Sample every ``step``-th row and return approximate boundaries at ``ranks`` out of ``row_count`` rows."""
        aliases = {term: f"term_{i}" for i, term in enumerate(self.order.columns)}
        aliased_order = KeyOrder(
            list(aliases.values()),
            frozenset(aliases[term] for term in self.order.nullable),
        )
        aliased_terms = ", ".join(
            f"{term} AS {alias}" for term, alias in aliases.items()
        )
        numbered_sql = f"SELECT {aliased_terms}, ROW_NUMBER() OVER () AS row_no FROM {self.table} WHERE {predicate}"
        select_list = "DISTINCT " * self.count_ties_once + ", ".join(
            aliased_order.columns
        )
        sample_sql = f"SELECT {select_list} FROM ({numbered_sql}) numbered WHERE MOD(row_no - 1, {step}) = 0"
        sorted_sql = (
            f"SELECT * FROM ({sample_sql}) sampled ORDER BY {aliased_order.order_by}"
        )
        with closing(LazyConnection(self.database)) as conn:
            rows = conn.chosen_rows(
                sorted_sql,
                lambda sample_size: [rank * sample_size // row_count for rank in ranks],
            )
        return [list(map(self.database.literal, row)) for row in rows]


def _parse_date_or_datetime(text: str) -> date:
    return datetime.fromisoformat(text) if ":" in text else date.fromisoformat(text)
