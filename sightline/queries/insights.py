"""Aggregations, text search and approximate statistics over the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.analytics import conditions, dates, places, search, sketches, testimony
from sightline.queries.inputs import cache, entries, history
from sightline.schemas import SOURCE_TABLES
from sightline.sources.tables import load

SEARCH_QUERIES = ("bare footprints mud", "loud knocks creek", "tall figure headlights")
MAIN_MEASURES = ("tempmax", "tempmin", "humidity", "precip", "pressure", "windspeed")


def _load_sources(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return [load(spark, sf_dir, name) for name in SOURCE_TABLES]


def _load_all_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return entries(spark, sf_dir).unionByName(load(spark, sf_dir, "geocoded_batches"))


def source_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find report numbers missing from the reports or the map, and class or year mismatches."""
    return places.reconcile_sources(history(spark, sf_dir), entries(spark, sf_dir))


def normalize_report_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse free-text sighting dates into calendar dates, at the precision the text allows."""
    return dates.parse_sighting_dates(history(spark, sf_dir))


def sighting_counts_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count reports by class at county, state and overall level, ranked by descending count."""
    return places.count_by_place(history(spark, sf_dir))


def yearly_state_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a gap-filled yearly time series of sightings for each state."""
    return places.compute_yearly_trend(history(spark, sf_dir), entries(spark, sf_dir))


def county_outlier_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find map positions that are far from the other sightings in their report's county."""
    return places.find_county_outliers(history(spark, sf_dir), entries(spark, sf_dir))


def repair_mirrored_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return outliers caused by a missing sign or swapped axes, with corrected coordinates."""
    return places.repair_flipped_coordinates(
        county_outlier_points(spark, sf_dir), entries(spark, sf_dir)
    )


def impute_missing_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute positions for reports without a map entry, based on their town or county."""
    return places.impute_positions(history(spark, sf_dir), entries(spark, sf_dir))


def weather_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weather cache coverage and the number of remaining API calls per sighting year."""
    return conditions.cache_coverage_by_year(
        entries(spark, sf_dir), cache(spark, sf_dir)
    )


def moon_phase_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of sightings across moon phases for each class."""
    return conditions.count_by_moon_phase(entries(spark, sf_dir), cache(spark, sf_dir))


def weather_by_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the weather on sighting days by state and season."""
    return conditions.summarize_seasonal_weather(*_load_sources(spark, sf_dir))


def compare_witness_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract witness-reported time of day and conditions, and flag conflicts with weather data."""
    return testimony.verify_weather_claims(*_load_sources(spark, sf_dir))


def report_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top matches in the report narratives for three predefined search queries."""
    return search.search_reports(history(spark, sf_dir), SEARCH_QUERIES)


def approx_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, approximate distinct counts and string lengths for every source column."""
    profiles = (
        sketches.profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(SOURCE_TABLES, _load_sources(spark, sf_dir))
    )
    return reduce(DataFrame.union, profiles)


def approx_weather_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of the main weather measures for each calendar month."""
    return sketches.compute_monthly_quantiles(cache(spark, sf_dir), MAIN_MEASURES)


def approx_lookup_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct weather keys per extraction day, for API quota planning."""
    return sketches.estimate_lookup_demand(_load_all_entries(spark, sf_dir))


def approx_crowded_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cells with an unusually large share of map entries, a sign of default coordinates."""
    return sketches.find_frequent_cells(_load_all_entries(spark, sf_dir))
