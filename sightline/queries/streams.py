"""Queries that run the streaming jobs until all input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from sightline.queries.inputs import create_seeded_warehouse
from sightline.sources.tables import table_path
from sightline.streaming import feeds, matching, monitors, upserts
from sightline.streaming.runner import Streams


def _build_stream_args(spark: SparkSession, sf_dir: str, *tables: str) -> tuple:
    return Streams(create_seeded_warehouse(spark, sf_dir)), *(
        table_path(sf_dir, name) for name in tables
    )


def stream_merge_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert scraped lines into the report history as they arrive."""
    return upserts.follow_report_lines(
        *_build_stream_args(spark, sf_dir, "scraped_lines")
    )


def stream_map_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert entries into the map history as archives arrive."""
    return upserts.follow_archives(*_build_stream_args(spark, sf_dir, "map_archives"))


def stream_weather_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge API responses into the weather cache as they arrive."""
    return upserts.follow_weather_calls(
        *_build_stream_args(spark, sf_dir, "weather_responses")
    )


def stream_scrape_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse crawled pages into reports as they arrive, deduplicated by URL and report content."""
    return feeds.feed_page_records(*_build_stream_args(spark, sf_dir, "site_pages"))


def stream_missing_weather_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a deduplicated queue of uncached weather keys (cell and day) as map entries arrive."""
    return feeds.feed_weather_requests(
        *_build_stream_args(spark, sf_dir, "geocoded_batches")
    )


def stream_enrich_sightings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one denormalized sighting row for each incoming map entry."""
    return feeds.feed_sightings(*_build_stream_args(spark, sf_dir, "geocoded_batches"))


def stream_match_reports_to_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join new reports to new map entries dated within a week of them."""
    return matching.feed_matches(
        *_build_stream_args(spark, sf_dir, "scraped_lines", "geocoded_batches")
    )


def stream_batch_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate data quality metrics for each daily scrape as its lines arrive."""
    return monitors.watch_scrape_quality(
        *_build_stream_args(spark, sf_dir, "scraped_lines")
    )


def stream_crawl_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize fetches by host and report each session's length, failures and throttling."""
    return monitors.watch_crawl_sessions(
        *_build_stream_args(spark, sf_dir, "site_pages")
    )


def stream_quota_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track weather API calls against the daily quota over sliding 24-hour windows."""
    return monitors.watch_quota(*_build_stream_args(spark, sf_dir, "weather_responses"))
