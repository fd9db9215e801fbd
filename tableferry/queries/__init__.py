"""Ready-to-run queries for every job, with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``<name>.parquet`` per table, as described in the README, and is never modified.
Queries that write use a new directory under ``spark.checkpoint.dir`` and return the data read back
from it. The ``*_SQL`` constant next to a query defines its expected result in DuckDB SQL.
"""
