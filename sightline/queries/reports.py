"""Queries that read, merge and track changes to the reports."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from sightline.analytics import fields, revisions
from sightline.operators import records
from sightline.plans import reports
from sightline.queries.inputs import (
    RUN_DATE,
    load_recorded_web,
    create_seeded_warehouse,
)
from sightline.schemas import REPORTS
from sightline.sources.csv_files import write_csv
from sightline.sources.data_folder import DataFolder
from sightline.sources.json_files import read_lines
from sightline.sources.scratch import new_scratch_path
from sightline.sources.tables import load, table_path


def read_scraped_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the scraped lines into the report schema, with a rejection reason for invalid lines."""
    lines = read_lines(spark, table_path(sf_dir, "scraped_lines"))
    return records.parse_lines(lines).select("line_id", "reject_reason", *REPORTS.names)


def merge_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the scraped lines into the report history, keeping each report's latest scrape."""
    history_path = table_path(sf_dir, "report_history")
    batch_path = table_path(sf_dir, "scraped_lines")
    return reports.merge_report_lines(
        spark, history_path, batch_path, new_scratch_path(spark)
    )


def ingest_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crawl the sites, merge the records into the report history and return the result."""
    web = load_recorded_web(spark, sf_dir)
    return reports.ingest_sites(
        create_seeded_warehouse(spark, sf_dir), web, web.index_urls()
    )


def migrate_legacy_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate the legacy JSON dump, which has upper-case keys, to the report history schema."""
    output_path = f"{new_scratch_path(spark)}/report_history.csv"
    run_time = datetime.combine(RUN_DATE, time())
    return reports.migrate_dump(
        spark, table_path(sf_dir, "legacy_records"), output_path, run_time
    )


def csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the report history to CSV and read it back from another warehouse."""
    target_folder = DataFolder(spark, new_scratch_path(spark))
    write_csv(
        load(spark, sf_dir, "report_history"), target_folder.csv_path("report_history")
    )
    return target_folder.expose("report_history")


def legacy_schema_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every field in the legacy dump with the inferred common type of its values."""
    return fields.infer_field_types(load(spark, sf_dir, "legacy_records"), "payload")


def scraped_field_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily fill rate of each scraped field, including fields not in the schema."""
    return fields.compute_field_drift(load(spark, sf_dir, "scraped_lines"))


def report_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report's change type and changed columns from merging the scraped lines."""
    scraped = records.get_accepted_lines(load(spark, sf_dir, "scraped_lines"))
    return revisions.build_change_feed(load(spark, sf_dir, "report_history"), scraped)


def report_version_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every version of each report with its validity interval (SCD Type 2)."""
    scraped = records.get_accepted_lines(load(spark, sf_dir, "scraped_lines"))
    return revisions.build_version_timeline(
        load(spark, sf_dir, "report_history"), scraped
    )
