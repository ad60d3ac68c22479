"""DuckDB reference SQL for :mod:`sightline.queries.quality` with the default checks."""

from sightline.queries import shared_sql as shared

REQUIRED_COLUMNS = {
    "report_history": "season state county report_number report_class pulled_datetime".split(),
    "geocoded_history": "number title classification timestamp latitude longitude hexid".split(),
    "weather_cache": "hexid timestamp date_pulled".split(),
}
_UNIQUE_KEYS = [
    ("report_history", "report_number"),
    ("geocoded_history", "number"),
    ("geocoded_history", "title"),
]
_ACCEPTED_VALUES = [
    ("report_history", "season", shared.SEASONS),
    ("report_history", "report_class", shared.CLASSES),
    ("geocoded_history", "classification", shared.CLASSES),
]
# Upper bound per column; every lower bound is 0.
BOUNDS = {
    **dict.fromkeys(("humidity", "cloud_cover", "precip_probability"), "100"),
    **dict.fromkeys(("precip_intensity", "visibility", "wind_speed"), "'inf'::FLOAT"),
    "moon_phase": "1",
    "uv_index": "10",
    "wind_bearing": "360",
}
_MIN_NOT_NULL_PROPORTIONS = {
    **dict.fromkeys(("temperature_high", "temperature_low"), 0.95),
    **dict.fromkeys(("temperature_mid", "dew_point", "humidity", "cloud_cover"), 0.9),
    **dict.fromkeys(("precip_probability", "summary", "conditions"), 0.9),
    **dict.fromkeys(("visibility", "wind_bearing", "wind_speed"), 0.9),
}

_WEATHER_CTE = f"WITH weather AS MATERIALIZED {shared.parsed_weather('weather_cache')} "
_union = " UNION ALL ".join


def _check_sql(table: str, column: str, check_name: str, violation_clause: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name,
            count(*) AS failures, count(*) = 0 AS passed
        FROM (SELECT 1 FROM {table} {violation_clause})"""


def not_null(table: str, column: str) -> str:
    return _check_sql(table, column, "not_null", f"WHERE {column} IS NULL")


def unique(table: str, column: str) -> str:
    return _check_sql(
        table, column, "unique", f"GROUP BY {column} HAVING count({column}) > 1"
    )


SOURCE_CHECKS = _union(
    [
        *(
            not_null(table, column)
            for table in REQUIRED_COLUMNS
            for column in REQUIRED_COLUMNS[table]
        ),
        *(unique(*key) for key in _UNIQUE_KEYS),
        *(
            _check_sql(
                table,
                name,
                "accepted_values",
                f"WHERE {name} NOT IN {values} GROUP BY {name}",
            )
            for table, name, values in _ACCEPTED_VALUES
        ),
        _check_sql(
            "weather_cache",
            "hexid,timestamp",
            "unique_combination",
            "GROUP BY hexid, timestamp HAVING count(*) > 1",
        ),
    ]
)

WEATHER_CHECKS = _WEATHER_CTE + _union(
    [
        not_null("weather", "moon_phase"),
        *(
            _check_sql(
                "weather",
                name,
                "accepted_range",
                f"WHERE {name} NOT BETWEEN 0 AND {upper_bound}",
            )
            for name, upper_bound in BOUNDS.items()
        ),
        *(
            _check_sql(
                "weather",
                c,
                "not_null_proportion",
                f"HAVING count({c}) / count(*) < {threshold}",
            )
            for c, threshold in _MIN_NOT_NULL_PROPORTIONS.items()
        ),
    ]
)

REPORT_NULL_VIOLATIONS = _union(
    f"SELECT '{name}' AS column_name, {shared.REPORT_COLUMNS} FROM report_history"
    f" WHERE {name} IS NULL"
    for name in REQUIRED_COLUMNS["report_history"]
)

_DUPLICATE_COUNTS = "count(*) AS row_count, count(DISTINCT whole) AS distinct_rows"

DUPLICATE_KEYS = _union(
    [
        *(
            f"""SELECT '{table}' AS table_name, '{key}' AS column_name, {key}::VARCHAR AS key_value,
                NULL::TIMESTAMP AS key_timestamp, {_DUPLICATE_COUNTS}
            FROM {table} whole GROUP BY {key} HAVING count({key}) > 1"""
            for table, key in _UNIQUE_KEYS
        ),
        f"""SELECT 'weather_cache', 'hexid,timestamp', hexid, timestamp, {_DUPLICATE_COUNTS}
        FROM weather_cache whole GROUP BY hexid, timestamp HAVING count(*) > 1""",
    ]
)

UNACCEPTED_VALUES = _union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS value,
        count(*) AS row_count
    FROM {table} WHERE {name} NOT IN {values} GROUP BY {name}"""
    for table, name, values in _ACCEPTED_VALUES
)

MEASURES_OUT_OF_RANGE = _WEATHER_CTE + _union(
    f"""SELECT hexid, timestamp, '{name}' AS column_name, {name} AS value,
        if({name} < 0, 'below', 'above') AS side
    FROM weather WHERE {name} NOT BETWEEN 0 AND {upper_bound}"""
    for name, upper_bound in BOUNDS.items()
)

WEATHER_COMPLETENESS = _WEATHER_CTE + _union(
    f"""SELECT '{name}' AS column_name, {period} AS period, count(*) AS row_count,
        count({name}) / count(*) AS share, {threshold}::DOUBLE AS at_least,
        share >= {threshold}::DOUBLE AS passed
    FROM weather GROUP BY period"""
    for name, threshold in _MIN_NOT_NULL_PROPORTIONS.items()
    for period in ("'all'", "coalesce((year(timestamp) // 10 * 10) || 's', 'undated')")
)
