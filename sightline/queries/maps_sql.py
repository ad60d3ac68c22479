"""DuckDB reference SQL for the :mod:`sightline.queries.maps` queries that DuckDB can express."""

from sightline.queries import shared_sql as shared
from sightline.schemas import MAP_ENTRIES

MERGED_ENTRIES = f"SELECT * FROM {shared.MERGED_ENTRIES}"

PUBLISHED_VERSIONS = f"""
    WITH loaded AS (
        SELECT *, 0 AS load FROM geocoded_history
        UNION ALL SELECT *, CASE WHEN extraction_date <= '2024-01-10' THEN 1
            WHEN extraction_date <= '2024-01-20' THEN 2 ELSE 3 END FROM geocoded_batches),
    versions AS (SELECT range::INT AS version FROM range(4)),
    contents AS (
        SELECT version, number, row({shared.ENTRY_COLUMNS}) AS content
        FROM versions JOIN loaded ON load <= version
        QUALIFY row_number() OVER (
            PARTITION BY version, number
            ORDER BY {shared.order_desc("extraction_date", "load", *MAP_ENTRIES.names)}) = 1)
    SELECT versions.version, count(own.number) AS row_count,
        count(own.number) - count(earlier.number) AS inserted,
        count(earlier.number) FILTER (own.content IS DISTINCT FROM earlier.content) AS changed,
        versions.version = 3 AS is_current
    FROM versions LEFT JOIN contents own USING (version)
    LEFT JOIN contents earlier ON earlier.number = own.number AND earlier.version = own.version - 1
    GROUP BY versions.version"""

MOVED_ENTRIES = f"""
    SELECT number,
        CASE WHEN greatest(abs(o.latitude), abs(n.latitude)) <= 90
            AND greatest(abs(o.longitude), abs(n.longitude)) <= 180
            THEN {shared.distance_m("o.latitude", "o.longitude", "n.latitude", "n.longitude")}
        END AS moved_m,
        o.hexid != n.hexid AS cell_changed,
        (n.timestamp::DATE - o.timestamp::DATE)::INT AS shifted_days,
        n.timestamp IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM weather_cache c WHERE c.hexid = n.hexid AND c.timestamp = n.timestamp
        ) AS needs_lookup
    FROM geocoded_history o JOIN {shared.MERGED_ENTRIES} n USING (number)
    WHERE o.latitude != n.latitude OR o.longitude != n.longitude
        OR o.timestamp IS DISTINCT FROM n.timestamp"""

DENSITY_PYRAMID = """
    WITH indexed AS (
        SELECT *, try_cast('0x' || hexid AS BIGINT) AS id, (id >> 45) & 127 AS base_cell,
            [(id >> (45 - 3 * level)) & 7 FOR level IN range(1, 11)] AS digits
        FROM geocoded_history WHERE regexp_full_match(hexid, '0*8[aA][0-9a-fA-F]{13}'))
    SELECT resolution,
        printf('%x', (id & ~(15::BIGINT << 52)) | (resolution::BIGINT << 52)
            | ((1::BIGINT << (45 - 3 * resolution)) - 1)) AS cell,
        count(*) AS sightings, count(*) FILTER (classification = 'Class A') AS class_a,
        count(DISTINCT hexid) AS fine_cells,
        min(timestamp)::DATE AS first_day, max(timestamp)::DATE AS last_day
    FROM indexed, (VALUES (3), (5), (7)) levels(resolution)
    WHERE base_cell < 122 AND (id & 32767) = 32767 AND NOT list_contains(digits, 7)
        AND NOT (base_cell IN (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)
            AND regexp_matches(array_to_string(digits, ''), '^0*1'))
    GROUP BY resolution, cell"""
