"""Shared query inputs: the run date, source tables and recorded clients from the input folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sightline.sources.data_folder import DataFolder
from sightline.sources.scratch import new_scratch_path
from sightline.sources.tables import load
from sightline.sources.weather_service import RecordedWeatherService
from sightline.sources.web import RecordedWebClient

# Fixed, so that a query's result does not depend on the day it is run.
RUN_DATE = date(2024, 3, 1)


def create_seeded_warehouse(spark: SparkSession, sf_dir: str) -> DataFolder:
    """Create a scratch warehouse seeded with the input folder's tables."""
    return DataFolder(spark, new_scratch_path(spark), seed_folder=sf_dir)


def load_recorded_web(spark: SparkSession, sf_dir: str) -> RecordedWebClient:
    return RecordedWebClient(
        load(spark, sf_dir, "site_pages"), load(spark, sf_dir, "robots_files")
    )


def load_recorded_weather(spark: SparkSession, sf_dir: str) -> RecordedWeatherService:
    return RecordedWeatherService(load(spark, sf_dir, "weather_responses"))


def history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "report_history")


def entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "geocoded_history")


def cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "weather_cache")
