"""A checkpoint log of completed steps, used to resume an interrupted job."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from tableferry.storage.files import Location


class Ledger:
    """An append-only directory of small, sequentially numbered JSON entries. Only one job may write at a time.

    A step is recorded after it has been committed. A job interrupted in between reruns the step,
    so steps must be idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def entries(self) -> list[dict[str, Any]]:
        return [self._read(index) for index in range(self._length())]

    def last(self) -> dict[str, Any] | None:
        length = self._length()
        return self._read(length - 1) if length else None

    def record(self, **entry: Any) -> None:
        """Append an entry atomically."""
        with self._folder.temporary_child(".draft-") as temp_file:
            temp_file.write_text(json.dumps(entry))
            temp_file.move_to(self._file(self._length()))

    def _length(self) -> int:
        """Count the entries by binary search, since a stream's ledger grows too large to list on every batch."""
        upper_bound = 1
        while self._file(upper_bound - 1).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda index: not self._file(index).exists(),
        )

    def _file(self, index: int) -> Location:
        return self._folder / f"{index:010d}.json"

    def _read(self, index: int) -> dict[str, Any]:
        return json.loads(self._file(index).read_bytes())
