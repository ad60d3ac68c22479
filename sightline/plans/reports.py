"""Jobs that ingest sighting reports into the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from sightline.operators import records
from sightline.operators.crawl import FULL_CRAWL, TEST_CRAWL, crawl, fetch_politely
from sightline.operators.merge import REPORT_RULE
from sightline.plans.parallel import run_concurrently
from sightline.schemas import REPORTS
from sightline.sources.csv_files import read_csv, write_csv
from sightline.sources.data_folder import DataFolder
from sightline.sources.json_files import (
    read_dump,
    read_json_lines,
    read_lines,
    write_lines,
)
from sightline.sources.versions import VersionStore
from sightline.sources.web import Web

_LANDING_SCHEMA = StructType([StructField("url", StringType()), *REPORTS])


def store_pages(warehouse: DataFolder, web: Web, urls: DataFrame) -> DataFrame:
    """Fetch distinct ``url``/``host`` rows under the politeness policy into ``fetched_pages``."""
    return warehouse.store("fetched_pages", fetch_politely(web, urls))


def scrape_sites(
    web: Web, start_urls: DataFrame, output_folder: str, test_mode: bool = False
) -> DataFrame:
    """Crawl from the start URLs and overwrite ``output_folder`` with one JSON line per report page.

    Test mode follows only one state link per index page. Returns the landed records, read back
    with ``url`` and the report schema's columns.
    """
    *_, report_pages = crawl(web, start_urls, TEST_CRAWL if test_mode else FULL_CRAWL)
    landing_path = write_lines(
        report_pages.fetches.select("record").dropna(), output_folder
    )
    return read_json_lines(start_urls.sparkSession, landing_path, _LANDING_SCHEMA)


def ingest_sites(
    warehouse: DataFolder, web: Web, start_urls: DataFrame, test_mode: bool = False
) -> DataFrame:
    """Scrape the sites and publish the merged history, retaining reports removed from the sites."""
    scraped = scrape_sites(
        web, start_urls, f"{warehouse.path}/landing/reports.jsonl", test_mode
    )
    merged = REPORT_RULE.merge(
        warehouse.current("report_history"), scraped, arrival="url"
    )
    return warehouse.publish("report_history", merged, keyed=True)


def merge_report_lines(
    spark: SparkSession, history_path: str | None, batch_path: str, output_folder: str
) -> DataFrame:
    """Upsert JSON lines into the report history, publish it, and quarantine invalid lines.

    Falls back to the output folder's history if there is no table at ``history_path``.
    """
    warehouse = DataFolder(spark, output_folder)
    history = warehouse.current("report_history", history_path)
    accepted, rejected = records.split_valid_lines(read_lines(spark, batch_path))
    merged = REPORT_RULE.merge(history, accepted, arrival="line_id")
    published, _ = run_concurrently(
        spark,
        lambda: warehouse.publish("report_history", merged),
        lambda: warehouse.quarantine("scraped_lines").publish(rejected),
    )
    return published


def migrate_dump(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    run_time: datetime,
    arrays: bool = False,
) -> DataFrame:
    """Convert the legacy JSON dump to a CSV history at ``output_path`` and return the written rows.

    Malformed records are quarantined in ``<output_path>.quarantine``.
    """
    migrated, malformed = records.migrate_records(
        read_dump(spark, dump_path, arrays), run_time
    )
    quarantine = VersionStore(spark, f"{str(output_path).rstrip('/')}.quarantine")
    csv_path, _ = run_concurrently(
        spark,
        lambda: write_csv(migrated, output_path),
        lambda: quarantine.publish(malformed),
    )
    return read_csv(spark, csv_path, REPORTS)
