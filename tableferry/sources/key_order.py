"""Build standard SQL range predicates for single or composite keys of any type, for use in a database or Spark."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# A position in the key order: an integer or SQL literal for each column, or None for null.
Boundary = Sequence[int | str | None]


def key_ranges(
    split_points: Sequence[Boundary],
) -> list[tuple[Boundary | None, Boundary | None]]:
    """Return the half-open ``[start, end)`` ranges between ascending split points; ``None`` means unbounded."""
    return list(zip([None, *split_points], [*split_points, None]))


@dataclass(frozen=True)
class KeyOrder:
    """Sort order over the quoted ``columns``, nulls first. Only columns in ``nullable`` get null checks,
    so that the database can use an index for the others.
    """

    columns: Sequence[str]
    nullable: frozenset[str]

    @property
    def order_by(self) -> str:
        """The ``ORDER BY`` list. Avoids ``NULLS FIRST``, which some databases lack or ignore with ``DISTINCT``."""
        nulls_first = "CASE WHEN {0} IS NULL THEN 0 ELSE 1 END, {0}".format
        return ", ".join(
            nulls_first(name) if name in self.nullable else name
            for name in self.columns
        )

    def between(self, start: Boundary | None, end: Boundary | None) -> str:
        """Return a predicate for keys from ``start`` (inclusive) to ``end`` (exclusive); ``None`` means unbounded."""
        lower_bound = self._at_or_after(list(zip(self.columns, start or ())))
        return (
            lower_bound
            if end is None
            else f"{lower_bound} AND {self._before(list(zip(self.columns, end)))}"
        )

    def _at_or_after(self, bounds: list[tuple[str, int | str | None]]) -> str:
        if not bounds:
            return "1 = 1"
        (name, value), rest = bounds[0], self._at_or_after(bounds[1:])
        if value is None:
            return f"({name} IS NOT NULL OR {rest})"
        return (
            f"({name} >= {value} AND ({name} > {value} OR {rest}))"
            if bounds[1:]
            else f"{name} >= {value}"
        )

    def _before(self, bounds: list[tuple[str, int | str | None]]) -> str:
        if not bounds:
            return "1 = 0"
        (name, value), rest = bounds[0], self._before(bounds[1:])
        if value is None:
            return f"({name} IS NULL AND {rest})"
        less_than = (
            f"{name} <= {value} AND ({name} < {value} OR {rest})"
            if bounds[1:]
            else f"{name} < {value}"
        )
        return (
            f"({name} IS NULL OR {less_than})"
            if name in self.nullable
            else f"({less_than})"
        )
