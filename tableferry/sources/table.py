"""The base class for all table types, and table path parsing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import Refused
from tableferry.functions.columns import any_null, column, columns
from tableferry.operators.filters import FilterLike, select_rows
from tableferry.operators.joins import union_all
from tableferry.operators.portions import iter_portions
from tableferry.operators.upsert import KEY_COUNT_COL
from tableferry.options import UpsertRule, WriteOptions
from tableferry.plans.key_quantiles import key_quantiles
from tableferry.progress import ProgressCallback, unreported
from tableferry.sources.key_order import Boundary, KeyOrder, key_ranges
from tableferry.storage.scratch import ScratchSpace, StagedRows

RANGE_NO_COL = "range_no"


def split_table_path(path: str) -> list[str]:
    """Split a table path on slashes, or on dots if it contains no slash."""
    parts = path.strip("/").split("/") if "/" in path else path.split(".")
    if any(part in ("", ".", "..") for part in parts):
        raise Refused(f"{path!r} is not a table path")
    return parts


def input_metrics(keys: Sequence[str]) -> dict[str, Column]:
    """Return aggregates over deduplicated rows that count the original input rows and those with a null key."""
    null_key_count = F.sum(F.when(any_null(keys), column(KEY_COUNT_COL)))
    return {
        "copies": F.coalesce(F.sum(KEY_COUNT_COL), F.lit(0)),
        "null_keys": null_key_count,
    }


def reject_null_keys(metrics: Mapping[str, int | None], keys: Sequence[str]) -> None:
    if metrics["null_keys"]:
        raise Refused(
            f"{metrics['null_keys']} incoming rows have a null in the key ({', '.join(keys)})"
        )


class Table(ABC):
    """A table with a primary key."""

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str] = ()):
        self.spark = spark
        self.name = name
        self._given_keys = list(keys)

    @property
    def keys(self) -> list[str]:
        """The key columns declared by the table, falling back to those passed to the constructor."""
        declared_keys = self._declared_keys()
        given_keys = [key.lower() for key in self._given_keys]
        if (
            declared_keys
            and given_keys
            and [key.lower() for key in declared_keys] != given_keys
        ):
            raise Refused(f"The key of {self.name} is ({', '.join(declared_keys)})")
        if not declared_keys and not given_keys:
            raise Refused(f"The key columns of {self.name} are not known")
        return declared_keys or self._given_keys

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows with the table's own schema. Raise :class:`Refused` if the table does not exist."""

    @abstractmethod
    def upsert(
        self,
        rows: DataFrame,
        rule: UpsertRule = UpsertRule(),
        options: WriteOptions = WriteOptions(),
        progress: ProgressCallback = unreported,
    ) -> int:
        """Insert new keys and update existing ones. The operation is idempotent.

        Returns the number of incoming rows, including duplicates, or the number of accepted rows if
        the rule protects existing rows. Tables that know when rows are committed report to
        ``progress``, counting rows the same way.
        """

    def select(self, where: FilterLike, num_ranges: int | None = None) -> DataFrame:
        """Return the rows matching a filter, pushed down where possible. Read in ``num_ranges`` key ranges if given."""
        return select_rows(
            (
                self.read()
                if num_ranges is None
                else self.read_ranges(num_ranges).drop(RANGE_NO_COL)
            ),
            where,
        )

    def select_between(
        self, start: Boundary | None, end: Boundary | None, where: FilterLike
    ) -> DataFrame:
        """Like :meth:`select`, but within one key range from :meth:`key_cuts`. ``None`` means unbounded."""
        cuts = [cut for cut in (start, end) if cut is not None]
        return select_rows(self.range_scans(cuts)[0 if start is None else 1], where)

    def key_cuts(self, num_ranges: int) -> list[Boundary]:
        """Return the boundaries of similarly sized ranges, regardless of key skew, as JSON-serializable full keys."""
        return key_quantiles(self.read().select(*columns(self.keys)), num_ranges)

    def range_scans(self, cuts: Sequence[Boundary]) -> list[DataFrame]:
        """Return one DataFrame per key range between ``cuts``. Each scan pushes its bounds down to the source."""
        df, keys = self.read(), columns(self.keys)
        return [
            df.where(KeyOrder(keys, frozenset(keys)).between(*bounds))
            for bounds in key_ranges(cuts)
        ]

    def read_ranges(self, num_ranges: int) -> DataFrame:
        """Read all rows in at most ``num_ranges`` separate scans, tagging each row with its ``range_no``."""
        scans = self.range_scans(self.key_cuts(num_ranges))
        return union_all(
            [
                scan.selectExpr("*", f"{range_no} AS {RANGE_NO_COL}")
                for range_no, scan in enumerate(scans)
            ]
        )

    def snapshot(self, where: FilterLike = None) -> AbstractContextManager[DataFrame]:
        """Provide a point-in-time view of the matching rows, isolated from concurrent writes during the block."""
        raise Refused(f"{self.name} cannot be read as of one instant")

    def exclusive(self) -> AbstractContextManager:
        """Lock out other writers during the block, making a read-modify-write safe.

        This is a no-op for tables that do not manage their own writer lock.
        """
        return nullcontext()

    def portions(
        self,
        staged: StagedRows,
        order: Sequence[Column],
        max_rows: int,
        scratch: ScratchSpace,
        **metrics: Column,
    ) -> Iterator[StagedRows]:
        """Yield the chunks of a write, each requested after the previous one commits. Override to throttle or trace."""
        return iter_portions(staged, order, max_rows, scratch, **metrics)

    def _declared_keys(self) -> list[str]:
        return []
