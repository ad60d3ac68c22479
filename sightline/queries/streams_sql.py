"""DuckDB SQL equivalents of :mod:`sightline.queries.streams`, excluding the three merge queries."""

from sightline.queries import shared_sql as shared
from sightline.queries.quality_sql import REQUIRED_COLUMNS

QUEUED_KEYS = """
    SELECT DISTINCT hexid, timestamp
    FROM geocoded_batches ANTI JOIN weather_cache USING (hexid, timestamp)
    WHERE timestamp IS NOT NULL"""

SIGHTING_FEED = f"""
    WITH weather AS {shared.parsed_weather(shared.deduplicated_cache())}
    SELECT * FROM {shared.join_sightings(shared.deduplicate_reports(), "geocoded_batches", "weather", "LEFT")}"""

MATCHED_REPORTS = f"""
    SELECT DISTINCT line_id, number, batch_date, extraction_date, hexid, state, county
    FROM {shared.ACCEPTED_LINES} JOIN geocoded_batches
    ON number = report_number AND abs(batch_date - extraction_date) <= 7"""

SCRAPE_QUALITY = f"""
    SELECT batch_date, count(*) AS line_count, count(reject_reason) AS rejected,
        count(*) FILTER (accepted AND lacking) AS missing_required,
        count(*) FILTER (accepted AND unlisted) AS bad_value,
        count(*) FILTER (accepted AND NOT lacking AND NOT unlisted) AS clean
    FROM (
        SELECT *, reject_reason IS NULL AS accepted,
            {" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS["report_history"])} AS lacking,
            season NOT IN {shared.SEASONS} OR report_class NOT IN {shared.CLASSES} AS unlisted
        FROM {shared.TYPED_LINES})
    GROUP BY batch_date"""

CRAWL_SESSIONS = """
    WITH gaps AS (
        SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at) AS gap
        FROM site_pages),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE)
            OVER (PARTITION BY host ORDER BY fetched_at) AS session
        FROM gaps)
    SELECT host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
        count(*) FILTER (status IS NULL OR status >= 400) AS failed,
        count(*) FILTER (status = 429) AS throttled
    FROM numbered GROUP BY host, session"""

QUOTA_USAGE = """
    SELECT time_bucket(INTERVAL 6 HOUR, called_at) - to_hours(6 * back) AS period_start,
        count(*) AS calls, count(*) FILTER (status < 400) AS succeeded,
        count(*) FILTER (status = 429) AS refused, count(*) FILTER (status IS NULL) AS unanswered,
        count(*) > 1000 AS over_quota
    FROM weather_responses, range(4) periods(back) GROUP BY period_start"""
