"""DuckDB SQL equivalents of :mod:`sightline.queries.warehouse`."""

from sightline.queries import quality_sql as checks
from sightline.queries import shared_sql as shared

_SIGHTINGS_SUBQUERY = shared.join_sightings(
    "report_history", "geocoded_history", shared.parsed_weather("weather_cache")
)

SIGHTINGS = f"SELECT * FROM {_SIGHTINGS_SUBQUERY}"

BUILD_RESULTS = f"""
    WITH reports_enriched AS {_SIGHTINGS_SUBQUERY},
    results AS MATERIALIZED (
        {checks.SOURCE_CHECKS}
        UNION ALL ({checks.WEATHER_CHECKS})
        UNION ALL {checks.not_null("reports_enriched", "number")}
        UNION ALL {checks.unique("reports_enriched", "number")})
    SELECT *, EXISTS (
        SELECT 1 FROM results other WHERE NOT other.passed AND CASE own.table_name
            WHEN 'weather' THEN other.table_name = 'weather_cache'
            WHEN 'reports_enriched' THEN other.table_name != 'reports_enriched'
        END) AS blocked
    FROM results own"""


def _non_null_rows(table: str) -> str:
    predicate = " AND ".join(
        f"{column} IS NOT NULL" for column in checks.REQUIRED_COLUMNS[table]
    )
    return f"{table} WHERE {predicate}"


_IN_RANGE = (
    f"coalesce({name}, 0) BETWEEN 0 AND {bound}"
    for name, bound in checks.BOUNDS.items()
)
_ACCEPTED_VALUES = f"season IN {shared.SEASONS} AND report_class IN {shared.CLASSES}"

VALIDATED_SIGHTINGS = f"""
    WITH reports AS {shared.deduplicate_reports(f"{_non_null_rows('report_history')} AND {_ACCEPTED_VALUES}")},
    entries AS (
        SELECT * FROM {_non_null_rows("geocoded_history")} AND classification IN {shared.CLASSES}),
    weather AS (
        SELECT * FROM {shared.parsed_weather(shared.deduplicated_cache(_non_null_rows("weather_cache")))}
        WHERE moon_phase IS NOT NULL AND {" AND ".join(_IN_RANGE)})
    SELECT * FROM {shared.join_sightings("reports", "entries", "weather")}"""

CHANGED_SIGHTINGS = f"""
    WITH weather AS MATERIALIZED {shared.parsed_weather(shared.deduplicated_cache())},
    earlier AS (
        SELECT * FROM {shared.join_sightings(shared.deduplicate_reports(), "geocoded_history", "weather")}
        WHERE number IS NOT NULL),
    later AS (
        SELECT * FROM {shared.join_sightings(shared.MERGED_REPORTS, shared.MERGED_ENTRIES, "weather")}
        WHERE number IS NOT NULL)
    SELECT if(number IN (SELECT number FROM earlier), 'update', 'insert') AS change, *
    FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)"""
