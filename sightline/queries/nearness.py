"""Spatial proximity queries over the sightings."""

from pyspark.sql import DataFrame, SparkSession

from sightline.analytics import nearness
from sightline.queries.inputs import cache, entries


def nearest_sighting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each sighting's nearest neighbour, at any distance, and the days between them."""
    return nearness.find_nearest_neighbours(entries(spark, sf_dir))


def nearby_weather_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing temperatures from the nearest same-day sighting that has one."""
    return nearness.impute_temperatures(entries(spark, sf_dir), cache(spark, sf_dir))


def sighting_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find density-based sighting clusters of arbitrary shape and separate them from noise."""
    return nearness.find_hotspots(entries(spark, sf_dir))


def sighting_waves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clusters of sightings that are transitively linked in both space and time."""
    return nearness.find_spatiotemporal_clusters(entries(spark, sf_dir))


def shared_weather_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find uncached same-day sightings that are close enough to share a weather lookup."""
    return nearness.find_shared_lookups(entries(spark, sf_dir), cache(spark, sf_dir))


def approx_neighbor_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of neighbours within about 10 km of each sighting, for heat maps."""
    return nearness.estimate_neighbour_density(entries(spark, sf_dir))
