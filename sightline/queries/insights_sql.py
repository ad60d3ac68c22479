"""DuckDB reference SQL for the exact results of :mod:`sightline.queries.insights`."""

from sightline.queries import shared_sql as shared
from sightline.queries.insights import SEARCH_QUERIES

RECONCILED_SOURCES = f"""
    SELECT number,
        CASE WHEN e.number IS NULL THEN 'reports' WHEN r.number IS NULL THEN 'map' ELSE 'both' END
        AS found_in,
        report_class, classification AS map_class, report_class != classification AS class_conflict,
        (year(timestamp) - {shared.four_digit_year("r.year")})::INT AS year_gap
    FROM {shared.latest_reports("report_class", "year")} r
    FULL JOIN geocoded_history e USING (number)"""

SIGHTING_DATES = rf"""
    SELECT report_number, {shared.four_digit_year("year")} AS sighting_year,
        list_position(
            string_split('jan feb mar apr may jun jul aug sep oct nov dec', ' '),
            lower(regexp_extract(month, '^\s*(...)', 1))) AS sighting_month,
        try(make_date(sighting_year, sighting_month, try_cast(
            regexp_extract(date, '(?i)^\s*(\d\d?)(?:st|nd|rd|th)?\s*$', 1)
            || regexp_extract(date, '^\s*\d\d?/(\d\d?)/\d{{4}}\s*$', 1)
            || regexp_extract(date, '^\s*(?:\d{{4}}-\d\d?-|[A-Za-z]+ )(\d\d?)\s*$', 1) AS INT)))
        AS sighting_date,
        CASE WHEN sighting_date IS NOT NULL THEN 'day'
            WHEN sighting_year + sighting_month IS NOT NULL THEN 'month'
            WHEN sighting_year IS NOT NULL THEN 'year' ELSE 'none' END AS date_precision
    FROM report_history"""

COUNTS_BY_PLACE = f"""
    SELECT *, rank() OVER (
        PARTITION BY level, if(level = 'county', state, NULL) ORDER BY reports DESC) AS place_rank
    FROM (
        SELECT CASE grouping(state, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END
            AS level,
            state, county, count(*) AS reports,
            count(*) FILTER (report_class = 'Class A') AS class_a,
            count(*) FILTER (report_class = 'Class B') AS class_b,
            count(*) FILTER (report_class = 'Class C') AS class_c,
            count(*) FILTER (coalesce(report_class, '') NOT IN {shared.CLASSES}) AS class_other
        FROM {shared.latest_reports("state", "county", "report_class")}
        GROUP BY ROLLUP (state, county))"""

YEARLY_TREND = f"""
    WITH counts AS (
        SELECT state, year(timestamp) AS year, count(*) AS n
        FROM geocoded_history JOIN {shared.latest_reports("state")} USING (number)
        WHERE state IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
    years AS (
        SELECT state, unnest(generate_series(min(year), max(year))) AS year
        FROM counts GROUP BY state),
    series AS (
        SELECT state, year::INT AS sighting_year, coalesce(n, 0) AS sightings
        FROM years LEFT JOIN counts USING (state, year))
    SELECT *, sightings - lag(sightings) OVER in_order AS yearly_change,
        avg(sightings) OVER (in_order ROWS 4 PRECEDING) AS average_5y,
        (sum(sightings) OVER in_order)::BIGINT AS running_total
    FROM series WINDOW in_order AS (PARTITION BY state ORDER BY sighting_year)"""

COUNTY_OUTLIERS = f"""
    SELECT number, state, county, center_latitude, center_longitude,
        {shared.distance_m("latitude", "longitude", "center_latitude", "center_longitude")} / 1000
        AS distance_km
    FROM (
        SELECT *, count(*) OVER place AS points,
            median(latitude) OVER place AS center_latitude,
            median(longitude) OVER place AS center_longitude
        FROM geocoded_history JOIN {shared.latest_reports("state", "county")} USING (number)
        WHERE {shared.VALID_COORDINATES} AND state IS NOT NULL AND county IS NOT NULL
        WINDOW place AS (PARTITION BY state, county))
    WHERE points >= 5 AND distance_km > 100"""

_REPAIRED_DISTANCE_M = shared.distance_m(
    "new_latitude", "new_longitude", "center_latitude", "center_longitude"
)

# Omits the H3 cell of the repaired point, which DuckDB cannot compute.
MIRROR_REPAIRS = f"""
    SELECT number, mistake, new_latitude, new_longitude, {_REPAIRED_DISTANCE_M} / 1000 AS distance_km
    FROM ({COUNTY_OUTLIERS}) JOIN geocoded_history USING (number),
    LATERAL (VALUES
        ('longitude_sign', latitude, -longitude), ('latitude_sign', -latitude, longitude),
        ('both_signs', -latitude, -longitude), ('swapped', longitude, latitude)
    ) readings(mistake, new_latitude, new_longitude)
    WHERE abs(new_latitude) <= 90 AND {_REPAIRED_DISTANCE_M} <= 100000
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY {_REPAIRED_DISTANCE_M}, mistake) = 1"""

_MEDIANS = (
    "count(*) AS donors, median(latitude) AS latitude, median(longitude) AS longitude"
)

IMPUTED_POSITIONS = f"""
    WITH reports AS (
        SELECT number, latitude, longitude,
            nullif(lower(trim(state, ' ')), '') AS state,
            nullif(lower(trim(county, ' ')), '') AS county,
            nullif(lower(trim(nearest_town, ' ')), '') AS town
        FROM {shared.latest_reports("state", "county", "nearest_town")}
        LEFT JOIN (SELECT * FROM geocoded_history WHERE {shared.VALID_COORDINATES}) USING (number)),
    located AS (SELECT * FROM reports WHERE latitude IS NOT NULL),
    towns AS (SELECT state, county, town, 'town' AS basis, {_MEDIANS} FROM located GROUP BY ALL),
    counties AS (SELECT state, county, 'county' AS basis, {_MEDIANS} FROM located GROUP BY ALL)
    SELECT number AS report_number, coalesce(t.basis, c.basis, 'none') AS basis,
        coalesce(t.donors, c.donors, 0) AS donors,
        coalesce(t.latitude, c.latitude) AS latitude,
        coalesce(t.longitude, c.longitude) AS longitude
    FROM reports r LEFT JOIN towns t USING (state, county, town)
    LEFT JOIN counties c USING (state, county)
    WHERE r.latitude IS NULL"""

WEATHER_COVERAGE = f"""
    SELECT year(timestamp)::INT AS sighting_year, count(*) AS sightings,
        count(data) AS with_payload, count(date_pulled) - count(data) AS failed,
        count(*) - count(date_pulled) AS unmatched,
        count(DISTINCT (hexid, timestamp)) FILTER (date_pulled IS NULL AND timestamp IS NOT NULL)
        AS calls_needed,
        count(data) / count(*) AS coverage
    FROM geocoded_history LEFT JOIN {shared.deduplicated_cache()} USING (hexid, timestamp)
    GROUP BY sighting_year"""

MOON_PHASES = f"""
    WITH phases AS MATERIALIZED (
        SELECT classification, {shared.day_measure("moonphase")} AS phase
        FROM geocoded_history JOIN {shared.deduplicated_cache()} USING (hexid, timestamp))
    SELECT classification, bin::INT AS phase_bin,
        count(*) FILTER (floor(phase * 8 + 0.5) % 8 = bin) AS sightings,
        sightings / count(*) AS share
    FROM phases, range(8) bins(bin) WHERE phase BETWEEN 0 AND 1 GROUP BY classification, bin"""

SEASONAL_WEATHER = f"""
    SELECT state, season, count(*) AS sightings,
        avg({shared.day_measure("temp")}) AS mean_temp,
        avg({shared.day_measure("humidity")}) AS mean_humidity,
        avg({shared.day_measure("cloudcover")}) AS mean_cloud,
        min({shared.day_measure("tempmin")}) AS lowest,
        max({shared.day_measure("tempmax")}) AS highest,
        avg(({shared.day_measure("precip")} > 0)::INT) AS wet_share
    FROM geocoded_history JOIN {shared.deduplicated_cache()} USING (hexid, timestamp)
    JOIN {shared.latest_reports("state", "season")} USING (number)
    WHERE data IS NOT NULL GROUP BY state, season"""

SEARCH_HITS = rf"""
    WITH tokens AS (
        SELECT number, lower(unnest(regexp_extract_all(observed, '\pL+'))) AS word
        FROM {shared.latest_reports("observed")}),
    lengths AS (SELECT number, count(*) AS length FROM tokens GROUP BY ALL),
    corpus AS (SELECT count(*) AS reports, avg(length) AS mean_length FROM lengths),
    counts AS (
        SELECT number, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
        FROM tokens GROUP BY number, word),
    terms AS (
        SELECT search, unnest(string_split(search, ' ')) AS word
        FROM unnest({list(SEARCH_QUERIES)}) searches(search)),
    scores AS (
        SELECT search, number, sum(ln(1 + (reports - n + 0.5) / (n + 0.5)) * 2.2 * f
            / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
        FROM terms JOIN counts USING (word) JOIN lengths USING (number), corpus GROUP BY ALL)
    SELECT search,
        (row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, number))::INT
        AS hit_rank,
        number AS report_number, score
    FROM scores QUALIFY hit_rank <= 20"""
