"""Split a large write into portions that are committed, reported and retried individually."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tableferry.storage.scratch import ScratchSpace, StagedRows

POSITION_COLUMN = "tableferry_place"
# Portions consist of whole files, so a portion can be under its target size by less than one file.
FILES_PER_PORTION = 8
# Metrics with these names are combined with min and max respectively; all others are summed.
LEAST, GREATEST = "least", "greatest"


@dataclass(frozen=True)
class _SortedFiles(StagedRows):
    """Sorted rows staged in ``folder``. ``files`` holds each file's name, row count and metrics in sort order."""

    folder: str
    files: list[Row]

    def portion(self, files: Sequence[Row]) -> StagedRows:
        reader = self.rows.sparkSession.read.schema(self.rows.schema)
        portion_df = reader.parquet(
            *(f"{self.folder}/{file.file_name}" for file in files)
        )
        return StagedRows(portion_df, *_sum_file_metrics(files, self.measured))


def stage_for_portions(
    rows: DataFrame,
    min_row_count: int,
    order: Sequence[Column],
    max_rows: int,
    scratch: ScratchSpace,
    **metrics: Column,
) -> StagedRows:
    """Stage ``rows`` for a call to :func:`iter_portions` with the same arguments.

    ``min_row_count`` is a lower bound on the input size. A Parquet scan known to need several portions is sorted
    during staging, which avoids writing an unsorted copy. Other inputs may be expensive to compute, and sorting
    would evaluate them twice.
    """
    if min_row_count > max_rows and _is_parquet_scan(rows):
        return _write_sorted_files(rows, order, max_rows, scratch, **metrics)
    return scratch.stage(rows, **metrics)


def iter_portions(
    staged: StagedRows,
    order: Sequence[Column],
    max_rows: int,
    scratch: ScratchSpace,
    **metrics: Column,
) -> Iterator[StagedRows]:
    """Yield consecutive portions by ``order``, each with at most ``max_rows`` rows and its own ``metrics``.

    Input that needs more than one portion is sorted and staged again, unless :func:`stage_for_portions` has
    already sorted it. Each portion is then a sequence of whole files, so it can be read without scanning the
    others. Empty input yields no portions.
    """
    if staged.count <= max_rows:
        yield from [staged] if staged.count else []
        return
    if not isinstance(staged, _SortedFiles):
        staged = _write_sorted_files(staged.rows, order, max_rows, scratch, **metrics)
    files, row_count = [], 0
    for file in staged.files:
        if row_count + file["_count"] > max_rows:
            yield staged.portion(files)
            files, row_count = [], 0
        files.append(file)
        row_count += file["_count"]
    yield staged.portion(files)


def _write_sorted_files(
    rows: DataFrame,
    order: Sequence[Column],
    max_rows: int,
    scratch: ScratchSpace,
    **metrics: Column,
) -> _SortedFiles:
    """Write ``rows`` as sorted files and compute all per-file metrics in a single job.

    Collecting one row per file is safe because the driver already holds the file listing.
    """
    rows = (
        rows.repartitionByRange(*order).sortWithinPartitions(*order) if order else rows
    )
    rows = rows.withColumn(POSITION_COLUMN, F.monotonically_increasing_id())
    folder = scratch.stage_files(rows, max(max_rows // FILES_PER_PORTION, 1))
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    aggregates = [
        aggregate.alias(name)
        for name, aggregate in {"_count": F.count(F.lit(1)), **metrics}.items()
    ]
    file_stats_df = staged_df.groupBy("_metadata.file_name").agg(
        F.min(POSITION_COLUMN).alias("_first"), *aggregates
    )
    files = sorted(file_stats_df.collect(), key=itemgetter("_first"))
    return _SortedFiles(
        staged_df.drop(POSITION_COLUMN),
        *_sum_file_metrics(files, metrics),
        folder,
        files,
    )


def _sum_file_metrics(
    files: Sequence[Row], metric_names: Iterable[str]
) -> tuple[int, dict[str, int]]:
    """Return the total row count and combined metrics of ``files``."""

    def aggregate_metric(name: str) -> int:
        combine = {LEAST: min, GREATEST: max}.get(name, sum)
        return combine([file[name] for file in files if file[name] is not None] or [0])

    return aggregate_metric("_count"), {
        name: aggregate_metric(name) for name in metric_names
    }


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a plain Parquet scan, with no filter, join or aggregation."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
