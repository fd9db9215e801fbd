"""Retry idempotent writes after transient failures."""

from __future__ import annotations

import itertools
import logging
import random
import time
from collections.abc import Callable, Iterator
from typing import TypeVar

from tableferry.options import WriteOptions

Result = TypeVar("Result")

MAX_BACKOFF_SECONDS = 30.0

# Java exceptions that indicate a broken or slow connection rather than an invalid request.
TRANSIENT_JAVA_ERRORS = {
    "java.io.InterruptedIOException",
    "java.net.SocketException",
    "java.sql.SQLRecoverableException",
    "java.sql.SQLTransientException",
    "org.apache.hadoop.ipc.RetriableException",
}
# SQLSTATE classes for connection exceptions and transaction rollbacks.
TRANSIENT_SQL_STATES = ("08", "40")
# Appears in the error message when Spark aborts a stage after repeated shuffle fetch failures from lost executors.
FETCH_FAILURE_MESSAGE = "FetchFailedException"


def is_transient(error: BaseException) -> bool:
    """Return whether the write that raised ``error`` may succeed on retry."""
    if getattr(error, "is_transient", False) or any(
        state.startswith(TRANSIENT_SQL_STATES) for state in sql_states(error)
    ):
        return True
    return any(
        TRANSIENT_JAVA_ERRORS.intersection(_class_hierarchy_names(cause))
        or FETCH_FAILURE_MESSAGE in (cause.getMessage() or "")
        for cause in _java_causes(error)
    )


def sql_states(error: BaseException) -> list[str]:
    """Return the SQLSTATE codes of the SQL exceptions in the cause chain of ``error``."""
    causes = [
        cause
        for cause in _java_causes(error)
        if "java.sql.SQLException" in _class_hierarchy_names(cause)
    ]
    return [cause.getSQLState() or "" for cause in causes]


def retrying(
    write: Callable[[int], Result],
    options: WriteOptions,
    also_after: tuple[type[Exception], ...] = (),
) -> Result:
    """Call ``write(attempt)``, counting from 1, until it succeeds or the retries are exhausted.

    Uses exponential backoff with jitter, so that many tasks do not hit a recovering sink at once.
    Errors that are neither transient nor listed in ``also_after`` are raised immediately.
    """
    backoff_seconds = options.first_pause_seconds
    for attempt in itertools.count(1):
        try:
            return write(attempt)
        except Exception as error:
            if attempt > options.retries or not (
                isinstance(error, also_after) or is_transient(error)
            ):
                raise
            logging.getLogger(__name__).info(
                "Attempt %d failed and is repeated: %s", attempt, error
            )
        time.sleep(backoff_seconds * random.uniform(0.5, 1.0))
        backoff_seconds = min(2 * backoff_seconds, MAX_BACKOFF_SECONDS)


def _java_causes(error: BaseException) -> Iterator:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _class_hierarchy_names(java_object) -> Iterator[str]:
    java_class = java_object.getClass()
    while java_class is not None:
        yield java_class.getName()
        java_class = java_class.getSuperclass()
