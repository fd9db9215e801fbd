"""Append streams to Parquet directories with exactly-once semantics across failures and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.columns import any_null, column, columns
from tableferry.operators.filters import FilterLike, select_rows
from tableferry.operators.joins import lookup_join
from tableferry.sources.folders import write_folder
from tableferry.storage.files import Location
from tableferry.streaming.base import StreamConfig, deduplicate_stream

AREA, LABEL = "area", "label"
ZONES, QUARANTINE = "zones", "quarantine"
# Prepended to zone partition values so that an empty zone name is not read back as null.
ZONE_PREFIX = "zone-"
BATCH_COL = "batch"


def stream_history(
    stream: DataFrame,
    directory: str,
    write_id_col: str,
    config: StreamConfig,
    where: FilterLike = None,
) -> StreamingQuery:
    """Append the rows that match ``where`` to ``directory``, deduplicated by ``write_id_col``."""
    deduped_df = deduplicate_stream(select_rows(stream, where), write_id_col)
    return config.start(
        stream.sparkSession,
        deduped_df.writeStream.format("parquet").option("path", directory),
    )


def stream_to_zones(
    stream: DataFrame,
    key_col: str,
    owners_df: DataFrame,
    owner_col: str,
    zone_col: str,
    directory: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Append each row, unchanged, to the partition for its owner's zone, or quarantine it if it cannot be routed.

    Rows go to ``area=zones/label=zone-<name>``, or to ``area=quarantine/label=<outcome>``, where the
    outcome is ``null_key``, ``no_tenant`` or ``no_zone``. Each micro-batch adds a subdirectory there. It is written
    once to a hidden staging path and then moved into place, so a replayed batch only completes the pending moves.
    """
    zone_lookup_df = owners_df.select(
        column(owner_col),
        column(zone_col).alias("_zone"),
        F.lit(True).alias("_is_known"),
    )
    quarantine_reason = (
        F.when(any_null([key_col]), "null_key")
        .when(F.col("_is_known").isNull(), "no_tenant")
        .when(F.col("_zone").isNull(), "no_zone")
    )
    area = F.when(quarantine_reason.isNull(), ZONES).otherwise(QUARANTINE).alias(AREA)
    label = F.coalesce(
        quarantine_reason, F.concat(F.lit(ZONE_PREFIX), F.url_encode("_zone"))
    ).alias(LABEL)
    root = Location(stream.sparkSession, directory)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = root / ".incoming" / str(batch_id)
        if not staging_dir.exists():
            joined_df = lookup_join(
                batch_df, zone_lookup_df, [owner_col], "left", [key_col]
            )
            write_folder(
                joined_df.select(*columns(batch_df.columns), area, label),
                str(staging_dir),
                [AREA, LABEL],
            )
        for area_name in (
            name for name in staging_dir.listing() if name.startswith(f"{AREA}=")
        ):
            for label_name in (staging_dir / area_name).listing():
                (staging_dir / area_name / label_name).move_to(
                    root / area_name / label_name / f"{BATCH_COL}={batch_id}"
                )

    root.make_folder()
    return config.start(
        stream.sparkSession, stream.writeStream.foreachBatch(route_batch)
    )


def read_zones(
    spark: SparkSession, directory: str, schema: StructType, zone_col: str
) -> DataFrame:
    """Read the output of :func:`stream_to_zones`, adding each row's ``outcome`` and, if ``routed``, its zone."""
    partition_fields = [
        StructField(name, StringType()) for name in (AREA, LABEL, BATCH_COL)
    ]
    df = spark.read.schema(StructType([*schema, *partition_fields])).parquet(directory)
    is_routed = F.col(AREA) == ZONES
    return df.select(
        *columns(schema.names),
        F.when(is_routed, "routed").otherwise(F.col(LABEL)).alias("outcome"),
        F.when(
            is_routed, F.url_decode(F.substr(LABEL, F.lit(len(ZONE_PREFIX) + 1)))
        ).alias(zone_col),
    )
