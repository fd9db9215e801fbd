"""Export a subset of a table together with its related rows, preserving referential integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import column, columns
from tableferry.jobs.layouts import export_partitioned
from tableferry.jobs.transfer import export_rows
from tableferry.operators.filters import parse_predicate
from tableferry.operators.hierarchy import (
    find_ancestors,
    find_descendants,
    compute_depths,
)
from tableferry.operators.joins import lookup_join
from tableferry.options import WriteOptions
from tableferry.progress import WriteReport
from tableferry.sources.folders import read_folder
from tableferry.storage.scratch import scratch_space

WAVE_COLUMN = "wave"


def filter_by_parent_keys(
    child_df: DataFrame, child_keys: Sequence[str], parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the child rows whose ``join_key`` matches a row in ``parent_df``."""
    matched_df = lookup_join(
        child_df,
        parent_df.select(column(join_key)),
        [join_key],
        "left_semi",
        child_keys,
    )
    return matched_df.select(*columns(child_df.columns))


def is_sampled(key: str, sample_buckets: int) -> Column:
    """Return whether the key hashes into the first ``sample_buckets`` of 256 buckets.

    The bucket is the first byte of the MD5 of the key cast to a string. It depends only on the key,
    so the sample is easy to reproduce in other systems.
    """
    return (
        F.conv(F.substring(F.md5(column(key).cast("string")), 1, 2), 16, 10).cast("int")
        < sample_buckets
    )


def export_sample(
    parent_df: DataFrame,
    child_df: DataFrame,
    key: str,
    child_keys: Sequence[str],
    directories: tuple[str, str],
    sample_buckets: int = 26,
    options: WriteOptions = WriteOptions(),
) -> tuple[WriteReport, WriteReport]:
    """Export a deterministic sample of ``parent_df`` to one directory and the matching child rows to another."""
    parent_dir, child_dir = directories
    parent_report = export_rows(
        parent_df.where(is_sampled(key, sample_buckets)), parent_dir, options=options
    )
    # Child rows have the same key, so the sampling predicate filters out most of them before the join.
    candidates_df = child_df.where(is_sampled(key, sample_buckets))
    sampled_df = filter_by_parent_keys(
        candidates_df, child_keys, read_folder(parent_df.sparkSession, parent_dir), key
    )
    return parent_report, export_rows(sampled_df, child_dir, options=options)


def export_with_ancestors(
    df: DataFrame,
    key: str,
    parent_key: str,
    predicate: str,
    directory: str,
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Export the rows matching ``predicate`` and all their ancestors, to avoid dangling parent references.

    Adds a ``hops`` column with the shortest distance from a matching row.
    """
    with scratch_space(df.sparkSession) as scratch:
        ancestors_df = find_ancestors(
            df, key, parent_key, parse_predicate(df, predicate), scratch
        )
        return export_rows(
            _join_hierarchy_columns(df, ancestors_df, key), directory, options=options
        )


def export_with_descendants(
    df: DataFrame,
    key: str,
    parent_key: str,
    predicate: str,
    directory: str,
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Export the rows matching ``predicate`` and all their descendants.

    Adds ``start_<key>`` and ``hops`` columns with the nearest matching ancestor and the distance to it.
    """
    with scratch_space(df.sparkSession) as scratch:
        descendants_df = find_descendants(
            df, key, parent_key, parse_predicate(df, predicate), scratch
        )
        descendants_df = descendants_df.withColumnRenamed("start", f"start_{key}")
        return export_rows(
            _join_hierarchy_columns(df, descendants_df, key), directory, options=options
        )


def export_by_depth(
    df: DataFrame,
    key: str,
    parent_key: str,
    directory: str,
    options: WriteOptions = WriteOptions(),
) -> WriteReport:
    """Export rows partitioned by depth (``wave``), so importing the partitions in order loads parents first.

    Rows in or descended from a cycle have no topological order and are written to the null partition.
    Also adds a ``root_<key>`` column with the key of each row's root.
    """
    with scratch_space(df.sparkSession) as scratch:
        depths_df = compute_depths(df, key, parent_key, scratch).withColumnRenamed(
            "root", f"root_{key}"
        )
        return export_partitioned(
            _join_hierarchy_columns(df, depths_df, key, "left"),
            WAVE_COLUMN,
            directory,
            options,
        )


def _join_hierarchy_columns(
    df: DataFrame, hierarchy_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    added_columns = [name for name in hierarchy_df.columns if name != key]
    return df.join(hierarchy_df, key, how).select(
        *columns([*df.columns, *added_columns])
    )
