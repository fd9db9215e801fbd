"""Report the number of rows a job has written, while it runs and when it ends."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Spark jobs with this tag write intermediate data and are excluded from progress counts.
SCRATCH_TAG = "tableferry-scratch"
# How long to wait, after a failure, for the metrics of the last tasks.
LISTENER_DRAIN_TIMEOUT_MS = 2000

# Called with the number of input rows committed so far, whenever it changes.
ProgressCallback = Callable[[int], None]


def unreported(rows_so_far: int) -> None:
    """A no-op :data:`ProgressCallback`."""


@dataclass(frozen=True)
class WriteReport:
    """The destination and row count of a completed write."""

    destination: str
    rows_written: int


@contextmanager
def tagged_jobs(spark: SparkSession, tag: str) -> Iterator[None]:
    """Add ``tag`` to the Spark jobs that this thread starts inside the block."""
    spark.sparkContext.addJobTag(tag)
    try:
        yield
    finally:
        spark.sparkContext.removeJobTag(tag)


class RowCounter:
    """Logs the rows written so far at a fixed interval, and the total when the block exits.

    The running count is the last value the destination passed to :meth:`delivered`. If it has not reported
    one, the count comes from ``probe`` or else from Spark's task metrics, which need no extra pass over the
    data but can lag by a few seconds and include work that is later retried. A successful job calls
    :meth:`finish` with its exact count. On failure the running count is logged as the total and attached
    to the exception as ``rows_written``. ``watch`` is called with every count the destination reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        interval: float,
        probe: Callable[[], int] | None = None,
        watch: ProgressCallback = unreported,
    ):
        self._spark = spark
        self._destination = destination
        self._interval = interval
        self._watch = watch
        self._probe = probe or self._task_output_rows
        self._tag = f"tableferry-{uuid.uuid4().hex}"
        self._total: int | None = None
        self._stopped = threading.Event()
        self._reporter = threading.Thread(
            target=self._report_until_stopped, daemon=True
        )

    def __enter__(self) -> RowCounter:
        self._spark.sparkContext.addJobTag(self._tag)
        self._reporter.start()
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._stopped.set()
        self._reporter.join()
        if self._total is None:
            with suppress(Py4JError):
                self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(
                    LISTENER_DRAIN_TIMEOUT_MS
                )
            rows_written = self.so_far()
            log.error(
                "Total rows written to %s before failing: %d",
                self._destination,
                rows_written,
            )
            if error is not None:
                error.rows_written = rows_written
        else:
            log.info("Total rows written to %s: %d", self._destination, self._total)
        self._spark.sparkContext.removeJobTag(self._tag)

    def delivered(self, rows_so_far: int) -> None:
        """Record the number of committed input rows reported by the destination."""
        self._probe = lambda: rows_so_far
        self._watch(rows_so_far)

    def finish(self, rows_written: int) -> WriteReport:
        """Record the exact total."""
        self._total = rows_written
        return WriteReport(self._destination, rows_written)

    def so_far(self) -> int:
        """Return the running count, or 0 if Spark can no longer provide it."""
        try:
            return self._probe()
        except Py4JError:
            return 0

    def _report_until_stopped(self) -> None:
        while not self._stopped.wait(self._interval):
            log.info("Rows written to %s so far: %d", self._destination, self.so_far())

    def _task_output_rows(self) -> int:
        jvm_context = self._spark.sparkContext._jsc.sc()
        get_job_ids = jvm_context.statusTracker().getJobIdsForTag
        job_ids = set(get_job_ids(self._tag)) - set(get_job_ids(SCRATCH_TAG))
        job_infos = filter(
            None, map(self._spark.sparkContext.statusTracker().getJobInfo, job_ids)
        )
        stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage_id).outputRecords()
            for stage_id in stage_ids
        )
