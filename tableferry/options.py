"""Write options: conflict resolution, batch limits and retries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from tableferry.errors import Refused

# A byte limit high enough that no batch reaches it.
UNLIMITED_BYTES = 2**62


class Method(StrEnum):
    """The method used to write rows to a table. Both methods produce the same result."""

    UPSERT = "UPSERT"
    BULK_UPSERT = "BULK_UPSERT"


class Overwrite(StrEnum):
    """When an incoming row replaces the existing row with the same key."""

    ALWAYS = "always"
    IF_NEWER = "if_newer"
    NEVER = "never"


@dataclass(frozen=True)
class WriteOptions:
    """Batch size, retry and progress reporting options for a write.

    Writes to a Parquet table or a connector are committed in chunks of at most ``commit_rows`` keys. If unset,
    the table picks the chunk size. A database commits each batch separately and stages one chunk at a time.
    """

    method: Method = Method.UPSERT
    max_rows: int = 50_000
    max_bytes: int = 20_971_520
    retries: int = 100
    first_pause_seconds: float = 0.1
    report_seconds: float = 30.0
    commit_rows: int | None = None

    def __post_init__(self) -> None:
        if self.max_rows < 1 or self.max_bytes < 1:
            raise Refused("Batch limits must be at least 1")
        if self.commit_rows is not None and self.commit_rows < 1:
            raise Refused("A portion must hold at least one row")
        if self.retries < 0:
            raise Refused("The retry count must not be negative")
        if self.report_seconds <= 0:
            raise Refused("The time between progress reports must be positive")


@dataclass(frozen=True)
class UpsertRule:
    """Deduplication and conflict resolution rules for an upsert.

    Incoming rows are deduplicated by key, keeping the greatest by ``order_by``. ``overwrite`` then
    decides whether that row replaces the existing one; ``IF_NEWER`` compares their ``order_by``
    columns. Columns in ``ignore`` can be used for filtering and ordering but are not stored.
    ``ties_are_copies`` declares that rows with the same key and ``order_by`` values are exact
    duplicates, which avoids hashing every value to break ties.
    """

    order_by: Sequence[str] = ()
    overwrite: Overwrite = Overwrite.ALWAYS
    ignore: Sequence[str] = ()
    ties_are_copies: bool = False

    def __post_init__(self) -> None:
        if self.overwrite == Overwrite.IF_NEWER:
            if len(self.order_by) != 1 or self.order_by[0] in self.ignore:
                raise Refused(
                    "Telling newer rows from older ones takes one stored version column"
                )
