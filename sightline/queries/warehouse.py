"""Queries that build the denormalized sightings table, standalone or as part of a full refresh."""

from pyspark.sql import DataFrame, SparkSession

from sightline.plans import warehouse
from sightline.plans.refresh import run_refresh
from sightline.queries.inputs import (
    RUN_DATE,
    load_recorded_weather,
    load_recorded_web,
    create_seeded_warehouse,
)
from sightline.sources.scratch import new_scratch_path
from sightline.sources.tables import load, table_path


def reports_enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sightings table, which joins report text, location and daily weather."""
    return warehouse.publish_sightings(create_seeded_warehouse(spark, sf_dir))


def build_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a build and return each data quality check's result and whether its table was blocked."""
    return warehouse.build_with_checks(
        spark, new_scratch_path(spark), seed_folder=sf_dir
    ).checks


def publish_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sightings table from rows that pass validation and quarantine the rest."""
    return warehouse.publish_screened(create_seeded_warehouse(spark, sf_dir))


def update_enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sightings inserted or updated by new scraped lines and map entries."""
    lines_df = load(spark, sf_dir, "scraped_lines")
    entries_df = load(spark, sf_dir, "geocoded_batches")
    return warehouse.update_sightings(
        create_seeded_warehouse(spark, sf_dir), lines_df, entries_df
    )


def _refresh_sightings(
    spark: SparkSession, sf_dir: str, seed_folder: str | None
) -> DataFrame:
    web = load_recorded_web(spark, sf_dir)
    result = run_refresh(
        spark,
        new_scratch_path(spark),
        RUN_DATE,
        web=web,
        start_urls=web.index_urls(),
        archives_path=table_path(sf_dir, "map_archives"),
        weather_service=load_recorded_weather(spark, sf_dir),
        seed_folder=seed_folder,
    )
    return result.sightings


def full_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sightings table after a full refresh of a seeded warehouse."""
    return _refresh_sightings(spark, sf_dir, seed_folder=sf_dir)


def first_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sightings table after a full refresh of an empty warehouse."""
    return _refresh_sightings(spark, sf_dir, seed_folder=None)
