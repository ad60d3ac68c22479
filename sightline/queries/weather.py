"""Queries that populate, repair and parse the weather cache."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import lookups
from sightline.plans import weather
from sightline.plans.warehouse import build_weather
from sightline.queries.inputs import (
    RUN_DATE,
    cache,
    entries,
    load_recorded_weather,
    create_seeded_warehouse,
)
from sightline.schemas import WEATHER_KEY
from sightline.sources.scratch import new_scratch_path
from sightline.sources.tables import load, table_path


def missing_cache_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return uncached ``(hexid, timestamp)`` keys and the number of reports that need each one."""
    return lookups.find_missing_keys(entries(spark, sf_dir), cache(spark, sf_dir))


def unused_cache_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cache keys that match no sighting, counting misses that differ only in time of day."""
    return lookups.find_unused_keys(entries(spark, sf_dir), cache(spark, sf_dir))


def weather_request_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests the next refresh would make, without using API quota."""
    return lookups.build_request_plan(entries(spark, sf_dir), cache(spark, sf_dir))


def refresh_weather_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cache after a refresh limited to one day's request budget."""
    input_paths = table_path(sf_dir, "weather_cache"), table_path(
        sf_dir, "geocoded_history"
    )
    output_path = new_scratch_path(spark)
    service = load_recorded_weather(spark, sf_dir)
    return weather.refresh_cache(
        spark, *input_paths, output_path, service, RUN_DATE
    ).cache


def resume_weather_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the call log of three daily refreshes, the second interrupted before publishing."""
    warehouse = create_seeded_warehouse(spark, sf_dir)
    service = load_recorded_weather(spark, sf_dir)
    day_1, day_2, day_3 = (RUN_DATE + timedelta(days) for days in range(3))
    interrupted_updater = weather.WeatherCacheUpdater(warehouse, service)
    interrupted_updater.refresh(day_1)
    interrupted_updater.collect_answers(day_2)
    restarted_updater = weather.WeatherCacheUpdater(warehouse, service)
    restarted_updater.refresh(day_2)
    restarted_updater.refresh(day_3)
    calls_df = restarted_updater.call_log.read()
    return calls_df.selectExpr(
        "date_pulled AS run_date", *WEATHER_KEY, "outcome", "data"
    )


def hydrate_weather_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all missing keys in batches that fit the daily budget and return the calls made."""
    updater = weather.WeatherCacheUpdater(
        create_seeded_warehouse(spark, sf_dir), load_recorded_weather(spark, sf_dir)
    )
    calls_df = updater.backfill(RUN_DATE)
    return calls_df.select(*WEATHER_KEY, "run_no", "date_pulled", "outcome", "data")


def merge_weather_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the response log into the cache, keeping the earliest response per key."""
    responses_df = load(spark, sf_dir, "weather_responses")
    return weather.merge_responses(create_seeded_warehouse(spark, sf_dir), responses_df)


def retry_failed_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each cached failure as resolved by a later response, permanent or retryable."""
    responses_df = load(spark, sf_dir, "weather_responses")
    return weather.repair_cache(create_seeded_warehouse(spark, sf_dir), responses_df)


def unpack_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the raw cached responses into the typed weather table."""
    return build_weather(create_seeded_warehouse(spark, sf_dir))
