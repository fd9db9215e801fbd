"""Backtesting of the write-time model on held-out runs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tableferry.functions.buckets import MICROS_PER_SECOND
from tableferry.plans.write_time import WriteTimeModel, get_task_durations
from tableferry.sources.folders import write_folder
from tableferry.storage.scratch import scratch_space

log = logging.getLogger(__name__)


def backtest_write_time(
    tasks_df: DataFrame, runs_df: DataFrame, cutoff: Column, directory: str
) -> float | None:
    """Train on runs started before ``cutoff`` and predict task durations for the remaining runs.

    Writes ``task_id, run_id, took_seconds, predicted_seconds`` to ``directory`` and returns the mean
    absolute error in seconds, or ``None`` if there is nothing to score.
    """
    with scratch_space(tasks_df.sparkSession) as scratch:
        durations_df = scratch.stage(get_task_durations(tasks_df, runs_df)).rows
        model = WriteTimeModel.fit(durations_df.where(F.col("started") < cutoff))
        predictions_df = model.predict(
            durations_df.where(F.col("started") >= cutoff)
        ).select(
            "task_id",
            "run_id",
            (F.col("took_micros") / MICROS_PER_SECOND).alias("took_seconds"),
            "predicted_seconds",
        )
        observation = Observation()
        mae = F.avg(F.abs(F.col("predicted_seconds") - F.col("took_seconds")))
        write_folder(predictions_df.observe(observation, mae.alias("error")), directory)
    log.info(
        "Mean absolute error on the later runs: %s seconds", observation.get["error"]
    )
    return observation.get["error"]
