"""Weather statistics for sighting days, and weather cache coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.lookups import get_payload_states
from sightline.operators.merge import get_latest_reports
from sightline.operators.skew import lookup_join
from sightline.operators.weather import extract_day_measures
from sightline.schemas import WEATHER_KEY

_MOON_BINS = 8


def cache_coverage_by_year(entries: DataFrame, cache: DataFrame) -> DataFrame:
    """Compute weather cache coverage and the number of API calls still needed per sighting year."""
    return (
        entries.groupBy(*WEATHER_KEY)
        .count()
        .join(get_payload_states(cache), WEATHER_KEY, "left")
        .groupBy(F.year("timestamp").alias("sighting_year"))
        .agg(
            F.sum("count").alias("sightings"),
            F.expr("sum(if(data, count, 0)) AS with_payload"),
            F.expr("sum(if(NOT data, count, 0)) AS failed"),
            F.expr("sum(if(data IS NULL, count, 0)) AS unmatched"),
            F.expr("count_if(data IS NULL AND timestamp IS NOT NULL) AS calls_needed"),
        )
        .withColumn("coverage", F.expr("with_payload / sightings"))
    )


def count_by_moon_phase(entries: DataFrame, cache: DataFrame) -> DataFrame:
    """Count sightings per class in eight moon phase bins, where 0 is new moon and 4 is full."""
    bin_counts_sql = ", ".join(
        f"count_if(bin = {bin_index})" for bin_index in range(_MOON_BINS)
    )
    return (
        lookup_join(
            entries, extract_day_measures(cache, "moonphase"), WEATHER_KEY, "inner"
        )
        .where("moonphase BETWEEN 0 AND 1")
        .withColumn("bin", F.round(F.col("moonphase") * _MOON_BINS) % _MOON_BINS)
        .groupBy("classification")
        .agg(F.count("*").alias("total"), F.expr(f"array({bin_counts_sql}) AS bins"))
        .selectExpr("*", "posexplode(bins) AS (phase_bin, sightings)")
        .selectExpr(
            "classification", "phase_bin", "sightings", "sightings / total AS share"
        )
    )


def summarize_seasonal_weather(
    history: DataFrame, entries: DataFrame, cache: DataFrame
) -> DataFrame:
    """Aggregate weather averages and extremes on sighting days by state and season."""
    measures = extract_day_measures(
        cache, "temp", "humidity", "cloudcover", "tempmin", "tempmax", "precip"
    )
    return (
        lookup_join(entries, measures, WEATHER_KEY, "inner")
        .join(get_latest_reports(history, "state", "season"), "number")
        .groupBy("state", "season")
        .agg(
            F.count("*").alias("sightings"),
            F.avg("temp").alias("mean_temp"),
            F.avg("humidity").alias("mean_humidity"),
            F.avg("cloudcover").alias("mean_cloud"),
            F.min("tempmin").alias("lowest"),
            F.max("tempmax").alias("highest"),
            F.expr("avg(int(precip > 0)) AS wet_share"),
        )
    )
