"""Exception types that callers are expected to handle separately."""


class TransferError(Exception):
    """Base class for errors raised by this library."""


class Refused(TransferError):
    """The job's arguments or input are invalid. Nothing has been modified."""


class TransientError(TransferError):
    """A write failed for a possibly temporary reason and can be retried."""

    # Retry logic checks this flag rather than the type: a task may have both a pickled and an installed
    # copy of the class.
    is_transient = True


class Incomplete(TransferError):
    """Some batches of a write failed permanently. The others were applied, and a rerun writes the remainder."""
