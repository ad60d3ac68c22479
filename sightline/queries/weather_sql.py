"""DuckDB SQL equivalents of :mod:`sightline.queries.weather`."""

from sightline.queries import shared_sql as shared

_OUTCOME = """
    CASE WHEN status < 400 THEN 'stored' WHEN status >= 400 THEN 'failed' ELSE 'unreachable' END
    AS outcome, CASE WHEN status < 400 THEN body END AS data"""

_NUMBERED_RESPONSES = """(
    SELECT *, row_number() OVER (PARTITION BY hexid, timestamp ORDER BY response_id) AS attempt
    FROM weather_responses)"""

MISSING_KEYS = f"SELECT * FROM {shared.MISSING_KEYS}"

UNUSED_KEYS = f"""
    SELECT hexid, timestamp, (
        SELECT coalesce(sum(waiting_reports), 0)::BIGINT FROM {shared.MISSING_KEYS} missing
        WHERE missing.hexid = unused.hexid AND missing.timestamp::DATE = unused.timestamp::DATE
    ) AS near_misses
    FROM (
        SELECT hexid, timestamp FROM weather_cache
        EXCEPT SELECT hexid, timestamp FROM geocoded_history) unused
    WHERE hexid IS NOT NULL AND timestamp IS NOT NULL"""

UNPACKED_WEATHER = f"SELECT * FROM {shared.parsed_weather('weather_cache')}"

BATCHED_CALLS = f"""
    SELECT hexid, timestamp, (row_number() OVER (ORDER BY hexid, timestamp) + 900) // 901 AS run_no,
        DATE '2024-03-01' + (run_no - 1)::INT AS date_pulled, {_OUTCOME}
    FROM {shared.MISSING_KEYS}
    LEFT JOIN (SELECT * FROM {_NUMBERED_RESPONSES} WHERE attempt = 1) USING (hexid, timestamp)"""

REFRESHED_CACHE = f"""
    WITH filled AS (
        SELECT * FROM weather_cache
        UNION ALL SELECT hexid, timestamp, date_pulled, data FROM ({BATCHED_CALLS})
        WHERE run_no = 1 AND outcome != 'unreachable')
    SELECT * FROM {shared.deduplicated_cache("filled")}"""


def _cumulative_calls_cte(day: int) -> str:
    return f"""calls_{day} AS MATERIALIZED (
        SELECT * FROM calls_{day - 1}
        UNION ALL SELECT make_date(2024, 3, {day}), hexid, timestamp, {_OUTCOME}
        FROM (
            SELECT hexid, timestamp, count(outcome) + 1 AS attempt
            FROM {shared.MISSING_KEYS} LEFT JOIN calls_{day - 1} USING (hexid, timestamp)
            GROUP BY hexid, timestamp HAVING count(*) FILTER (outcome != 'unreachable') = 0
            ORDER BY hexid, timestamp LIMIT 901)
        LEFT JOIN {_NUMBERED_RESPONSES} USING (hexid, timestamp, attempt))"""


THREE_DAY_CALL_LOG = f"""
    WITH calls_0 AS (
        SELECT date_pulled AS run_date, hexid, timestamp, '' AS outcome, data
        FROM weather_cache WHERE false),
    {", ".join(map(_cumulative_calls_cte, (1, 2, 3)))}
    SELECT * FROM calls_3"""

MERGED_CACHE = """
    SELECT hexid, timestamp, date_pulled, data FROM (
        SELECT *, NULL::BIGINT AS response_id FROM weather_cache
        UNION ALL
        SELECT hexid, timestamp, called_at::DATE, if(status < 400, body, NULL), response_id
        FROM weather_responses WHERE status IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY hexid, timestamp
        ORDER BY date_pulled, response_id NULLS FIRST, data DESC NULLS LAST) = 1"""

REVIEWED_FAILURES = f"""
    WITH good AS (
        SELECT * FROM weather_responses WHERE status < 400 AND body IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY hexid, timestamp ORDER BY called_at, response_id) = 1),
    tried AS (
        SELECT hexid, timestamp, count(*) AS n, bool_or(status IN (400, 404)) AS refused
        FROM weather_responses GROUP BY ALL)
    SELECT hexid, timestamp,
        CASE WHEN body IS NOT NULL THEN 'healed' WHEN refused THEN 'no_data' ELSE 'retry' END
        AS outcome,
        coalesce(n, 0) AS calls, coalesce(called_at::DATE, date_pulled) AS date_pulled, body AS data
    FROM {shared.deduplicated_cache()} cached
    LEFT JOIN good USING (hexid, timestamp) LEFT JOIN tried USING (hexid, timestamp)
    WHERE cached.data IS NULL AND hexid IS NOT NULL AND timestamp IS NOT NULL"""
