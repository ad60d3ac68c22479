"""DuckDB reference SQL for :mod:`sightline.queries.reports`."""

from sightline.operators.records import DUMP_KEYS, LINE_KEYS
from sightline.queries import shared_sql as shared
from sightline.schemas import REPORT_CONTENT_COLUMNS

TYPED_LINES = f"SELECT * EXCLUDE (batch_date) FROM {shared.TYPED_LINES}"

MERGED_REPORTS = f"SELECT * FROM {shared.MERGED_REPORTS}"

STORED_REPORTS = f"SELECT {shared.REPORT_COLUMNS} FROM report_history"

_DUMP = (
    f"(SELECT record_id, {shared.json_object('payload')} AS doc FROM legacy_records)"
)
_DUMP_TEXTS = {name: f"(doc ->> '/{key}')" for name, key in DUMP_KEYS.items()}
_DUMP_VALUES = _DUMP_TEXTS | {
    "report_number": shared.json_integer("doc", "REPORT_NUMBER")
}

MIGRATED_REPORTS = f"""
    SELECT {", ".join(f"{value} AS {name}" for name, value in _DUMP_VALUES.items())},
        TIMESTAMP '2024-03-01' AS pulled_datetime
    FROM {_DUMP} WHERE coalesce({", ".join(_DUMP_TEXTS.values())}) IS NOT NULL"""

DUMP_FIELDS = f"""
    WITH kinds AS (
        SELECT key, CASE
            WHEN type IN ('BIGINT', 'UBIGINT') AND try_cast(value AS BIGINT) IS NOT NULL
            THEN 'bigint'
            WHEN type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'double'
            WHEN type = 'OBJECT' THEN 'struct'
            WHEN type = 'VARCHAR' THEN 'string'
            ELSE nullif(lower(type), 'null') END AS kind
        FROM {_DUMP}, json_each(doc))
    SELECT key AS field_name,
        CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(*) AS present, count(*) - count(kind) AS null_values
    FROM kinds GROUP BY key"""

FIELD_DRIFT = f"""
    WITH objects AS (
        SELECT batch_date, {shared.json_object("line")} AS doc FROM scraped_lines
        WHERE doc IS NOT NULL),
    entries AS (SELECT batch_date, key, value ->> '$' AS text FROM objects, json_each(doc)),
    days AS (SELECT batch_date, count(*) AS records FROM objects GROUP BY ALL),
    names AS (SELECT key, min(batch_date) AS first_seen FROM entries GROUP BY ALL),
    counts AS (SELECT batch_date, key, count(*) AS n FROM entries WHERE text != '' GROUP BY ALL)
    SELECT batch_date, key AS field_name, coalesce(n, 0) AS filled, filled / records AS share,
        first_seen, key IN {tuple(LINE_KEYS.values())} AS declared
    FROM (SELECT * FROM days, names) LEFT JOIN counts USING (batch_date, key)"""

_CHANGED_COLUMN_EXPRS = (
    f"if(o.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)"
    for c in sorted(REPORT_CONTENT_COLUMNS)
)
_NULLED_COLUMN_EXPRS = (
    f"(o.{c} IS NOT NULL AND n.{c} IS NULL)::INT" for c in REPORT_CONTENT_COLUMNS
)
_HAS_NUMBER_FILTER = "WHERE report_number IS NOT NULL"
_NUMBERED_LINES = f"{shared.ACCEPTED_LINES} {_HAS_NUMBER_FILTER}"

CHANGE_FEED = f"""
    SELECT report_number,
        CASE WHEN o.report_number IS NULL THEN 'inserted'
            WHEN n.report_number IS NULL THEN 'kept'
            WHEN n.pulled_datetime IS NULL OR n.pulled_datetime < o.pulled_datetime THEN 'stale'
            WHEN {" AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in REPORT_CONTENT_COLUMNS)}
            THEN 'confirmed'
            ELSE 'updated' END AS change,
        if(change = 'updated', concat_ws(',', {", ".join(_CHANGED_COLUMN_EXPRS)}), NULL) AS changed_columns,
        if(change = 'updated', {" + ".join(_NULLED_COLUMN_EXPRS)}, 0) AS erased
    FROM {shared.deduplicate_reports(f"report_history {_HAS_NUMBER_FILTER}")} o
    FULL JOIN {shared.first_row_per_key(_NUMBERED_LINES, "report_number", shared.REPORT_ORDER)} n
    USING (report_number)"""

VERSION_TIMELINE = f"""
    WITH scrapes AS (
        SELECT *, row({", ".join(REPORT_CONTENT_COLUMNS)}) AS content FROM {shared.REPORT_CANDIDATES}
        {_HAS_NUMBER_FILTER} AND pulled_datetime IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY report_number, pulled_datetime ORDER BY {shared.REPORT_ORDER}) = 1),
    starts AS (
        SELECT *, row_number() OVER by_time AS place,
            count(*) OVER (PARTITION BY report_number) AS total
        FROM scrapes WINDOW by_time AS (PARTITION BY report_number ORDER BY pulled_datetime)
        QUALIFY content IS DISTINCT FROM lag(content) OVER by_time)
    SELECT report_number, (row_number() OVER by_time)::INT AS version,
        pulled_datetime AS valid_from, lead(pulled_datetime) OVER by_time AS valid_to,
        coalesce(lead(place) OVER by_time, total + 1) - place AS scrapes, report_class, observed
    FROM starts WINDOW by_time AS (PARTITION BY report_number ORDER BY pulled_datetime)"""
