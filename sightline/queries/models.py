"""Queries that train and apply models on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from sightline.learning import (
    forecasts,
    gazetteer,
    regimes,
    report_classes,
    temperatures,
    topics,
)
from sightline.queries.inputs import create_seeded_warehouse


def classify_report_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the class from the narrative for held-out reports and those without a valid class."""
    return report_classes.classify_reports(create_seeded_warehouse(spark, sf_dir))


def impute_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate temperature from location and date for held-out sightings and those missing it."""
    return temperatures.estimate_temperatures(create_seeded_warehouse(spark, sf_dir))


def weather_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the cached days into six weather regimes."""
    return regimes.cluster_weather_regimes(create_seeded_warehouse(spark, sf_dir))


def forecast_monthly_sightings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast monthly sightings per state for 2024, after backtesting over ten years."""
    return forecasts.forecast_months(create_seeded_warehouse(spark, sf_dir))


def narrative_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a topic model on the narratives and return each report's topic distribution."""
    return topics.find_topics(create_seeded_warehouse(spark, sf_dir))


def geocode_free_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Geocode reports that have no map entry from their directions, roads and landmarks."""
    return gazetteer.geocode_reports(create_seeded_warehouse(spark, sf_dir))
