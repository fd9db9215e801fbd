"""Transfers table data with Spark: exports to Parquet directories and imports from them as upserts."""

import sys

from pyspark import cloudpickle

from tableferry.errors import Incomplete, Refused, TransferError, TransientError
from tableferry.jobs.copies import Route, copy_table
from tableferry.jobs.sending import write_batches
from tableferry.jobs.transfer import (
    Transfer,
    export_snapshot,
    export_table,
    import_table,
    run_transfer,
)
from tableferry.operators.filters import Filter, select_rows
from tableferry.options import Method, Overwrite, UpsertRule, WriteOptions
from tableferry.progress import WriteReport
from tableferry.settings import Settings, read_settings
from tableferry.sources.connector import ConnectorTable
from tableferry.sources.database import DatabaseTable, KeylessTable
from tableferry.sources.folders import read_folder
from tableferry.sources.parquet_table import ParquetTable
from tableferry.storage.ledger import Ledger

__all__ = [
    "ConnectorTable",
    "DatabaseTable",
    "Filter",
    "Incomplete",
    "KeylessTable",
    "Ledger",
    "Method",
    "Overwrite",
    "ParquetTable",
    "Refused",
    "Route",
    "Settings",
    "Transfer",
    "TransferError",
    "TransientError",
    "UpsertRule",
    "WriteOptions",
    "WriteReport",
    "copy_table",
    "export_snapshot",
    "export_table",
    "import_table",
    "read_folder",
    "read_settings",
    "run_transfer",
    "select_rows",
    "write_batches",
]

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
