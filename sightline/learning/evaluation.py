"""Shared helpers for holdout splits and model evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sightline.sources.data_folder import DataFolder

_log = logging.getLogger(__name__)


def held_out() -> Column:
    """Flag every fifth report number as holdout data, which is scored but excluded from training."""
    return F.expr("number % 5 = 0")


def root_mean_square(error_sql: str) -> Column:
    return F.expr(f"sqrt(avg(pow({error_sql}, 2)))")


def save_predictions_and_metrics(
    warehouse: DataFolder, name: str, predictions_df: DataFrame, **metrics: Column
) -> DataFrame:
    """Save predictions as ``name`` and metrics observed during the write as ``<name>_metrics``."""
    observation = Observation()
    metric_exprs = [
        metric.cast("double").alias(label) for label, metric in metrics.items()
    ]
    saved_df = warehouse.store(name, predictions_df.observe(observation, *metric_exprs))
    metric_values = observation.get
    _log.info("%s: %s", name, metric_values)
    metric_cols = (
        F.lit(value).cast("double").alias(label)
        for label, value in metric_values.items()
    )
    warehouse.store(
        f"{name}_metrics",
        warehouse.spark.range(1, numPartitions=1).select(*metric_cols),
    )
    return saved_df
