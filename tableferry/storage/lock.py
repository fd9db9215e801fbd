"""A lease-based lock that serializes writers to a directory across threads and Spark applications."""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from tableferry.errors import TransientError
from tableferry.progress import tagged_jobs
from tableferry.storage.files import Location

log = logging.getLogger(__name__)

LEASE_SECONDS = 120.0
INITIAL_BACKOFF_SECONDS = 0.05
MAX_BACKOFF_SECONDS = 5.0


@contextmanager
def writer_lock(
    folder: Location, lease_seconds: float = LEASE_SECONDS
) -> Iterator[Callable[[], None]]:
    """Wait for the exclusive writer lock on ``folder`` and hold it for the duration of the block.

    A writer creates a lock file (its ticket) and proceeds if it then sees no other, so the file
    system only needs to provide consistent listings. The holder renews its ticket with a heartbeat;
    a dead writer's ticket expires after ``lease_seconds``. If renewal fails, the holder's Spark jobs
    are cancelled and the yielded function, which should be called before each write, raises.
    """
    lock_dir = folder.parent / f".writers-{folder.name}"
    backoff = INITIAL_BACKOFF_SECONDS
    while True:
        with lock_dir.temporary_child("ticket-") as ticket:
            ticket.write_text("")
            if _is_uncontended(ticket, lease_seconds):
                with _lease_heartbeat(ticket, lease_seconds) as check_lease:
                    yield check_lease
                return
        if backoff == INITIAL_BACKOFF_SECONDS:
            log.info("Waiting for another writer of %s", folder)
        time.sleep(random.uniform(0, backoff))
        backoff = min(1.5 * backoff, MAX_BACKOFF_SECONDS)


def _is_uncontended(ticket: Location, lease_seconds: float) -> bool:
    ticket_mtimes = ticket.parent.listing()
    now = ticket_mtimes.pop(ticket.name)
    return all(now - mtime > lease_seconds for mtime in ticket_mtimes.values())


@contextmanager
def _lease_heartbeat(
    ticket: Location, lease_seconds: float
) -> Iterator[Callable[[], None]]:
    released, expires_at = threading.Event(), time.monotonic() + 0.75 * lease_seconds

    def check_lease() -> None:
        if time.monotonic() > expires_at:
            raise TransientError(
                f"The lease {ticket} was lost, so another writer may be at work"
            )

    def renew_lease() -> None:
        nonlocal expires_at
        try:
            while not released.wait(lease_seconds / 4):
                check_lease()
                started_at = time.monotonic()
                ticket.write_text("")
                expires_at = started_at + 0.75 * lease_seconds
        except Exception as error:
            log.error("Giving up the lease %s: %s", ticket, error)
            expires_at = 0.0
            ticket.spark.sparkContext.cancelJobsWithTag(ticket.name)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        with tagged_jobs(ticket.spark, ticket.name):
            yield check_lease
    finally:
        released.set()
        heartbeat_thread.join()
