"""Queries that crawl, parse and audit the recorded sites."""

from pyspark.sql import DataFrame, SparkSession

from sightline.analytics import sites
from sightline.operators import crawl, pages
from sightline.plans.reports import scrape_sites, store_pages
from sightline.queries.inputs import load_recorded_web, create_seeded_warehouse
from sightline.sources.scratch import new_scratch_path
from sightline.sources.tables import load


def _load_pages(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return pages.filter_successful_fetches(
        load(spark, sf_dir, "site_pages"), "fetch_id", *columns
    )


def extract_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract and resolve the links in the stored pages, tagging each with its matching crawl rule."""
    return pages.extract_page_links(_load_pages(spark, sf_dir, "url")).drop("url")


def extract_labeled_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract all label-value pairs from the stored pages, including unknown labels."""
    return pages.extract_page_fields(_load_pages(spark, sf_dir))


def parse_report_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each stored fetch of a report page into a typed report, without crawling."""
    return pages.select_report_columns(
        pages.extract_page_records(_load_pages(spark, sf_dir, "fetched_at"))
    )


def crawl_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crawl from the index pages and return the outcome for each discovered URL."""
    web = load_recorded_web(spark, sf_dir)
    return crawl.build_visit_log(crawl.crawl(web, web.index_urls(), with_records=False))


def polite_fetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crawl permission, per-host schedule slot and response for every known URL."""
    web = load_recorded_web(spark, sf_dir)
    return store_pages(create_seeded_warehouse(spark, sf_dir), web, web.urls())


def scrape_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full crawl and return the records it writes as JSON lines."""
    web = load_recorded_web(spark, sf_dir)
    return scrape_sites(web, web.index_urls(), new_scratch_path(spark))


def scrape_test_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a smoke-test crawl, limited to one state per index page, and return its records."""
    web = load_recorded_web(spark, sf_dir)
    return scrape_sites(web, web.index_urls(), new_scratch_path(spark), test_mode=True)


def dead_link_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find internal links that point to missing or failing pages."""
    return sites.find_dead_links(load(spark, sf_dir, "site_pages"))


def page_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fetches at which a page appeared, changed, vanished or returned."""
    return sites.detect_page_events(load(spark, sf_dir, "site_pages"))


def site_reachability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the link depth of each stored URL from an index page."""
    return sites.compute_link_depths(load(spark, sf_dir, "site_pages"))
