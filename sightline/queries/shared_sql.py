"""DuckDB subqueries and expressions shared by the reference SQL modules."""

from sightline.operators.weather import DAY_KEYS
from sightline.schemas import (
    MAP_ENTRIES,
    REPORT_CONTENT_COLUMNS,
    REPORTS,
    SIGHTINGS,
    external_name,
)

REPORT_COLUMNS = ", ".join(REPORTS.names)
ENTRY_COLUMNS = ", ".join(MAP_ENTRIES.names)
CLASSES = "('Class A', 'Class B', 'Class C')"
SEASONS = "('Fall', 'Winter', 'Spring', 'Summer', 'Unknown')"
VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"


def order_desc(*columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def first_row_per_key(
    relation: str, key: str, order_by: str, columns: str = "*"
) -> str:
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    return f"(SELECT {columns} FROM {relation} QUALIFY {row_number} = 1)"


def json_object(text: str) -> str:
    """Build SQL that parses ``text`` as JSON, yielding null unless it is a single object."""
    json_expr = f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"
    return f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN {json_expr} END"


def json_integer(document: str, key: str) -> str:
    text = f"({document} ->> '{key}')"
    return f"""CASE WHEN json_type({document}, '{key}') IN ('BIGINT', 'UBIGINT')
        OR json_type({document}, '{key}') = 'VARCHAR' AND regexp_full_match({text}, '[0-9]+')
        THEN try_cast({text} AS BIGINT) END"""


def day_text(key: str) -> str:
    return f"json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.days[0].{key}')"


def day_measure(key: str, kind: str = "DOUBLE") -> str:
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"try_cast(regexp_extract({day_text(key)}, '^{decimal_pattern}$') AS {kind})"


def distance_m(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> str:
    return f"""(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({other_latitude} - {latitude}) / 2), 2)
        + cos(radians({latitude})) * cos(radians({other_latitude}))
        * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)))))"""


def four_digit_year(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '(?:^|\D)(\d{{4}})(?:\D|$)', 1) AS INT)"


def latest_reports(*columns: str) -> str:
    return first_row_per_key(
        "report_history WHERE report_number IS NOT NULL",
        "report_number",
        order_desc("pulled_datetime", *columns),
        f"report_number AS number, {', '.join(columns)}",
    )


def deduplicated_cache(relation: str = "weather_cache") -> str:
    return first_row_per_key(
        relation, "hexid, timestamp", "date_pulled, data DESC NULLS LAST"
    )


def parsed_weather(cache: str) -> str:
    string_columns = ("precip_type", "summary", "conditions")
    columns = (
        (
            f"nullif({day_text(key)}, 'null') AS {name}"
            if name in string_columns
            else f"{day_measure(key, 'FLOAT')} AS {name}"
        )
        for name, key in DAY_KEYS.items()
    )
    return f"(SELECT hexid, timestamp, {', '.join(columns)} FROM {cache} WHERE data IS NOT NULL)"


def join_sightings(
    reports: str, entries: str, weather: str, join_type: str = "FULL"
) -> str:
    return f"""(
        SELECT r.observed, r.location_details, r.county, r.state, r.season,
            e.title, e.latitude, e.longitude,
            coalesce(e.timestamp::DATE::VARCHAR, r.date) AS date,
            coalesce(r.report_number, e.number) AS number,
            coalesce(r.report_class, e.classification) AS classification,
            e.hexid, {", ".join(name for name in SIGHTINGS.names if name in DAY_KEYS)}
        FROM {entries} e
        LEFT JOIN {weather} w ON w.hexid = e.hexid AND w.timestamp = e.timestamp
        {join_type} JOIN {reports} r ON r.report_number = e.number)"""


def _line_value(name: str) -> str:
    typed_columns = {"report_number": "number", "pulled_datetime": "pulled"}
    value = typed_columns.get(name, f"doc ->> '/{external_name(name)}'")
    return f"CASE WHEN reject_reason IS NULL THEN {value} END AS {name}"


TYPED_LINES = rf"""(
    SELECT line_id, batch_date, reject_reason, {", ".join(map(_line_value, REPORTS.names))}
    FROM (
        SELECT *, {json_integer("doc", "report_number")} AS number,
            try_strptime(
                regexp_extract(doc ->> 'pulled_datetime', '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d$'),
                '%Y-%m-%dT%H:%M:%S') AS pulled,
            CASE WHEN doc IS NULL THEN 'malformed'
                WHEN number IS NULL AND (doc ->> 'report_number') IS NOT NULL THEN 'bad_number'
                WHEN pulled IS NULL AND (doc ->> 'pulled_datetime') IS NOT NULL THEN 'bad_time'
            END AS reject_reason
        FROM (SELECT *, {json_object("line")} AS doc FROM scraped_lines)))"""

ACCEPTED_LINES = f"(SELECT * FROM {TYPED_LINES} WHERE reject_reason IS NULL)"

REPORT_CANDIDATES = f"""(
    SELECT {REPORT_COLUMNS}, NULL::BIGINT AS line_id FROM report_history
    UNION ALL SELECT {REPORT_COLUMNS}, line_id FROM {ACCEPTED_LINES})"""
REPORT_ORDER = order_desc("pulled_datetime", "line_id", *REPORT_CONTENT_COLUMNS)


def deduplicate_reports(relation: str = "report_history") -> str:
    return first_row_per_key(
        relation,
        "report_number",
        order_desc("pulled_datetime", *REPORT_CONTENT_COLUMNS),
    )


MERGED_REPORTS = first_row_per_key(
    REPORT_CANDIDATES, "report_number", REPORT_ORDER, REPORT_COLUMNS
)

MERGED_ENTRIES = first_row_per_key(
    "(SELECT *, 0 AS side FROM geocoded_history UNION ALL SELECT *, 1 FROM geocoded_batches)",
    "number",
    order_desc("extraction_date", "side", *MAP_ENTRIES.names),
    ENTRY_COLUMNS,
)

MISSING_KEYS = """(
    SELECT hexid, timestamp, count(*) AS waiting_reports
    FROM geocoded_history ANTI JOIN weather_cache USING (hexid, timestamp)
    WHERE hexid IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL)"""
