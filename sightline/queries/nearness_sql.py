"""Brute-force DuckDB reference SQL for nearest neighbours in :mod:`sightline.queries.nearness`."""

from sightline.queries import shared_sql as shared

_DISTANCE = shared.distance_m(
    "own.latitude", "own.longitude", "other.latitude", "other.longitude"
)

NEAREST_SIGHTINGS = f"""
    WITH points AS (SELECT * FROM geocoded_history WHERE {shared.VALID_COORDINATES}),
    nearest AS (
        SELECT own.number, min([round({_DISTANCE} * 1000)::BIGINT, other.number])[2] AS choice
        FROM points own JOIN points other ON own.number != other.number GROUP BY own.number)
    SELECT own.number, choice AS nearest_number,
        if(choice IS NULL, NULL, {_DISTANCE}) AS distance_m,
        abs(own.timestamp::DATE - other.timestamp::DATE)::INT AS days_apart
    FROM points own LEFT JOIN nearest USING (number)
    LEFT JOIN points other ON other.number = choice"""

BORROWED_TEMPERATURES = f"""
    WITH points AS MATERIALIZED (
        SELECT number, latitude, longitude, timestamp::DATE AS day,
            {shared.day_measure("temp")} AS temp
        FROM geocoded_history LEFT JOIN {shared.deduplicated_cache()} USING (hexid, timestamp)
        WHERE {shared.VALID_COORDINATES} AND timestamp IS NOT NULL),
    donors AS (
        SELECT own.number, other.number AS donor_number, {_DISTANCE} AS distance_m,
            other.temp AS temperature_mid
        FROM points own JOIN points other USING (day)
        WHERE own.temp IS NULL AND other.temp IS NOT NULL AND distance_m <= 50000
        QUALIFY row_number() OVER (
            PARTITION BY own.number ORDER BY round(distance_m, 3), donor_number) = 1)
    SELECT number, donor_number, distance_m, temperature_mid
    FROM points LEFT JOIN donors USING (number) WHERE temp IS NULL"""
