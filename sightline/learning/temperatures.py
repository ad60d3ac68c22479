"""Estimate daily temperature from location and date for sightings without weather data."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.sphere import is_valid_position
from sightline.learning.evaluation import (
    held_out,
    root_mean_square,
    save_predictions_and_metrics,
)
from sightline.operators.skew import lookup_join
from sightline.operators.weather import extract_day_measures
from sightline.schemas import WEATHER_KEY
from sightline.sources.data_folder import DataFolder
from sightline.sources.scratch import materialize_with_metrics

# Degrees Fahrenheit: Earth's record extremes, and its mean as a fallback without training data.
_COLDEST = -130.0
_HOTTEST = 135.0
_GLOBAL_MEAN = 59.0


def _build_features() -> Column:
    """Build a vector of smooth spatial terms, latitude-dependent seasonality and a linear trend."""
    lat_scaled = F.col("latitude") / 90
    lon_radians = F.radians("longitude")
    year_angle = F.dayofyear("timestamp") * (2 * math.pi / 365.25)
    seasonal_terms = [
        trig_fn(year_angle * harmonic)
        for harmonic in (1, 2)
        for trig_fn in (F.sin, F.cos)
    ]
    spatial_terms = [
        lat_scaled,
        lat_scaled * lat_scaled,
        F.sin(lon_radians),
        F.cos(lon_radians),
    ]
    trend = (F.year("timestamp") - 2000) / 100
    return array_to_vector(
        F.array(
            *spatial_terms,
            *seasonal_terms,
            *(lat_scaled * term for term in seasonal_terms),
            trend,
        )
    )


def _clip_temperature(temperature: Column) -> Column:
    return F.least(F.greatest(temperature, F.lit(_COLDEST)), F.lit(_HOTTEST))


def estimate_temperatures(warehouse: DataFolder) -> DataFrame:
    """Predict temperatures for held-out sightings and those with no recorded temperature.

    The estimates are saved to a separate table and are never written to the weather cache.
    """
    geocoded_df = warehouse.current("geocoded_history").where(
        is_valid_position() & F.isnotnull("timestamp")
    )
    measures_df = extract_day_measures(warehouse.current("weather_cache"), "temp")
    is_training = F.isnotnull("actual_temp") & ~held_out()
    label = _clip_temperature(F.col("actual_temp"))
    sightings_df, label_stats = materialize_with_metrics(
        lookup_join(geocoded_df, measures_df, WEATHER_KEY).selectExpr(
            "number", "latitude", "longitude", "timestamp", "temp AS actual_temp"
        ),
        mean=F.coalesce(F.avg(F.when(is_training, label)), F.lit(_GLOBAL_MEAN)),
        variance=F.var_pop(F.when(is_training, label)),
    )
    sightings_df = sightings_df.withColumn("features", _build_features())
    if label_stats["variance"]:
        model = LinearRegression(solver="normal", regParam=0.01).fit(
            sightings_df.where(is_training).withColumn("label", label)
        )
        predictions_df = model.transform(sightings_df.where(~is_training))
    else:
        predictions_df = sightings_df.where(~is_training).withColumn(
            "prediction", F.lit(label_stats["mean"])
        )
    predicted_temp = _clip_temperature(F.col("prediction")).alias("predicted_temp")
    return save_predictions_and_metrics(
        warehouse,
        "temperature_estimates",
        predictions_df.select("number", "actual_temp", predicted_temp),
        held_out_sightings=F.count("actual_temp"),
        error=root_mean_square("actual_temp - predicted_temp"),
        error_of_mean=root_mean_square(f"actual_temp - {label_stats['mean']}d"),
    )
