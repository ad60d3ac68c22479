"""Compare each query that can be expressed in SQL against DuckDB's result on the same tables."""

import pytest

from sightline.queries import (
    insights,
    insights_sql,
    maps,
    maps_sql,
    nearness,
    nearness_sql,
    pages,
    pages_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
    weather,
    weather_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    reports.read_scraped_lines: reports_sql.TYPED_LINES,
    reports.merge_reports: reports_sql.MERGED_REPORTS,
    reports.migrate_legacy_reports: reports_sql.MIGRATED_REPORTS,
    reports.csv_round_trip: reports_sql.STORED_REPORTS,
    reports.legacy_schema_inventory: reports_sql.DUMP_FIELDS,
    reports.scraped_field_drift: reports_sql.FIELD_DRIFT,
    reports.report_change_feed: reports_sql.CHANGE_FEED,
    reports.report_version_timeline: reports_sql.VERSION_TIMELINE,
    pages.page_change_log: pages_sql.PAGE_EVENTS,
    maps.merge_geocoded: maps_sql.MERGED_ENTRIES,
    maps.snapshot_publish: maps_sql.PUBLISHED_VERSIONS,
    maps.geocode_corrections: maps_sql.MOVED_ENTRIES,
    maps.cell_density_pyramid: maps_sql.DENSITY_PYRAMID,
    weather.missing_cache_keys: weather_sql.MISSING_KEYS,
    weather.unused_cache_keys: weather_sql.UNUSED_KEYS,
    weather.refresh_weather_cache: weather_sql.REFRESHED_CACHE,
    weather.resume_weather_refresh: weather_sql.THREE_DAY_CALL_LOG,
    weather.hydrate_weather_cache: weather_sql.BATCHED_CALLS,
    weather.merge_weather_cache: weather_sql.MERGED_CACHE,
    weather.retry_failed_weather: weather_sql.REVIEWED_FAILURES,
    weather.unpack_weather: weather_sql.UNPACKED_WEATHER,
    warehouse.reports_enriched: warehouse_sql.SIGHTINGS,
    warehouse.build_warehouse: warehouse_sql.BUILD_RESULTS,
    warehouse.publish_with_quarantine: warehouse_sql.VALIDATED_SIGHTINGS,
    warehouse.update_enriched: warehouse_sql.CHANGED_SIGHTINGS,
    quality.source_checks: quality_sql.SOURCE_CHECKS,
    quality.weather_checks: quality_sql.WEATHER_CHECKS,
    quality.check_not_null: quality_sql.REPORT_NULL_VIOLATIONS,
    quality.check_unique_keys: quality_sql.DUPLICATE_KEYS,
    quality.check_accepted_values: quality_sql.UNACCEPTED_VALUES,
    quality.check_accepted_range: quality_sql.MEASURES_OUT_OF_RANGE,
    quality.check_not_null_proportion: quality_sql.WEATHER_COMPLETENESS,
    insights.source_reconciliation: insights_sql.RECONCILED_SOURCES,
    insights.normalize_report_dates: insights_sql.SIGHTING_DATES,
    insights.sighting_counts_rollup: insights_sql.COUNTS_BY_PLACE,
    insights.yearly_state_trend: insights_sql.YEARLY_TREND,
    insights.county_outlier_points: insights_sql.COUNTY_OUTLIERS,
    insights.impute_missing_locations: insights_sql.IMPUTED_POSITIONS,
    insights.weather_coverage: insights_sql.WEATHER_COVERAGE,
    insights.moon_phase_distribution: insights_sql.MOON_PHASES,
    insights.weather_by_season: insights_sql.SEASONAL_WEATHER,
    insights.report_search: insights_sql.SEARCH_HITS,
    nearness.nearest_sighting: nearness_sql.NEAREST_SIGHTINGS,
    nearness.nearby_weather_fill: nearness_sql.BORROWED_TEMPERATURES,
    streams.stream_merge_reports: reports_sql.MERGED_REPORTS,
    streams.stream_weather_cache: weather_sql.MERGED_CACHE,
    streams.stream_missing_weather_keys: streams_sql.QUEUED_KEYS,
    streams.stream_enrich_sightings: streams_sql.SIGHTING_FEED,
    streams.stream_match_reports_to_points: streams_sql.MATCHED_REPORTS,
    streams.stream_batch_quality: streams_sql.SCRAPE_QUALITY,
    streams.stream_crawl_sessions: streams_sql.CRAWL_SESSIONS,
    streams.stream_quota_usage: streams_sql.QUOTA_USAGE,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, REFERENCE_SQL[query])


def test_repair_mirrored_points_matches_reference_sql(spark, given_tables):
    repairs_df = insights.repair_mirrored_points(spark, given_tables)
    assert repairs_df.where("new_hexid IS NOT NULL").count() > 0
    assert_matches_sql(
        repairs_df.drop("new_hexid"), given_tables, insights_sql.MIRROR_REPAIRS
    )
