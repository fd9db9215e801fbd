"""Command-line interface: runs one export or import and exits with a code that a scheduler can act on."""

from __future__ import annotations

import logging
import os
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tableferry.errors import Refused
from tableferry.jobs.transfer import Transfer, run_transfer
from tableferry.settings import Settings, read_settings

log = logging.getLogger(__name__)

USAGE = (
    "usage: tableferry [--config SETTINGS] --mode export|import "
    "--table PATH --directory FOLDER [--filter SQL]"
)
FLAGS = ("--config", "--mode", "--table", "--directory", "--filter")
DEFAULT_SETTINGS_FILE = "tableferry.conf"
SUCCEEDED, FAILED, MISUSED = 0, 1, 2

# Defaults for sessions created here; the settings file overrides them. Timestamps written as
# microseconds get Parquet statistics, so predicate pushdown on time can skip most of the data.
SESSION_DEFAULTS = {
    "spark.app.name": "tableferry",
    "spark.ui.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class CommandResult:
    """The outcome of a command. ``rows_written`` is 0 unless it succeeded."""

    exit_code: int
    rows_written: int = 0


def parse_flags(args: Sequence[str]) -> dict[str, str]:
    """Return the last value of each known flag. A leading positional argument is the settings file.

    Unknown flags are ignored. Values may start with a dash, since filter expressions can.
    """
    flags = {"--config": DEFAULT_SETTINGS_FILE}
    if args and not args[0].startswith("--"):
        flags["--config"] = args[0]
    remaining = iter(args)
    for flag in remaining:
        if flag in FLAGS and (value := next(remaining, None)) is not None:
            flags[flag] = value
    return flags


def run_command(
    args: Sequence[str], spark: SparkSession | None = None
) -> CommandResult:
    """Run one command in the given or active session, or in a temporary session if there is neither."""
    spark = spark or SparkSession.getActiveSession()
    flags = parse_flags(args)
    if not {"--mode", "--table", "--directory"} <= flags.keys():
        print(USAGE, file=sys.stderr)
        return CommandResult(MISUSED)
    try:
        transfer = Transfer(
            flags["--mode"],
            flags["--table"],
            flags["--directory"],
            flags.get("--filter"),
        )
        entries = read_settings(flags["--config"], spark)
        settings = Settings(entries)
        with _get_or_create_session(spark, entries) as session:
            return CommandResult(
                SUCCEEDED, run_transfer(session, transfer, settings).rows_written
            )
    except Refused as error:
        log.error("Refused: %s", error)
    except Exception:
        log.exception("The job failed")
    return CommandResult(FAILED)


def main() -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)
    sys.exit(run_command(sys.argv[1:]).exit_code)


@contextmanager
def _get_or_create_session(
    given: SparkSession | None, entries: Mapping[str, str]
) -> Iterator[SparkSession]:
    if given is not None:
        yield given
        return
    defaults = dict(SESSION_DEFAULTS)
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        # Not launched by spark-submit, which would have set the master.
        defaults["spark.master"] = (
            f"local[{entries.get('spark.executor.cores') or '*'}]"
        )
    with SparkSession.builder.config(
        map={**defaults, **entries}
    ).getOrCreate() as session:
        yield session
