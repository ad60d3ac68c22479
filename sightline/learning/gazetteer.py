"""Geocode reports from their location text, using a gazetteer built from geocoded reports.

Each report yields location keys (*clues*): directions from a place, a landmark, a road, and its
town, county and state. The gazetteer maps each clue to the median position of the geocoded reports
that share it. Positions are deduplicated per clue so that a map's default position cannot dominate
the median. The error of each clue type is estimated on held-out reports, and each report is
geocoded from its lowest-error clue.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.analytics.places import join_positions
from sightline.functions.sphere import EARTH_RADIUS_M, distance_m
from sightline.functions.text import extract_group
from sightline.learning.evaluation import held_out
from sightline.operators.merge import first_per_key, get_latest_reports
from sightline.operators.proximity import POSITION_COLUMNS
from sightline.operators.skew import lookup_join
from sightline.sources.data_folder import DataFolder
from sightline.sources.scratch import materialize

_LOCATION_COLUMNS = (
    "state",
    "county",
    "nearest_town",
    "nearest_road",
    "location_details",
)

# Key columns for each clue type within a state, ordered from least to most specific.
_LOCATION_KEY_COLUMNS = {
    "state": (),
    "county": ("county",),
    "road": ("county", "road"),
    "town": ("county", "nearest_town"),
    "road_near_town": ("county", "nearest_town", "road"),
    "landmark": ("county", "landmark"),
    "directions": ("county", "origin"),
}

_NUMBER_WORDS = (
    """one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen twenty""".split()
)
_COMPASS_POINTS = (
    "north northeast east southeast south southwest west northwest".split()
)
_PLACE_PATTERN = r"(?:the )?(\p{L}[\p{L}\d' -]*)"
_DIRECTIONS_PATTERN = rf"\b(\d{{1,3}}(?:\.\d+)?|[a-z]+) miles? ({'|'.join(_COMPASS_POINTS)}) of {_PLACE_PATTERN}"
_LANDMARK_PATTERN = rf"\b(?:near|close to|next to) {_PLACE_PATTERN}"
_ROAD_PATTERN = r"\b(?:off|on|along) ((?:route|highway) \d+|[\p{L}' -]{1,80}? (?:road|lane|trail)\b)"

_DEGREES_PER_MILE = math.degrees(1609.344 / EARTH_RADIUS_M)
# Minimum number of positions for the median to be robust to one outlier.
_SUFFICIENT_SUPPORT = 3


def extract_location_clues(reports_df: DataFrame) -> DataFrame:
    """Return one row per report and ``clue``, with its ``basis`` and north/east offsets in degrees."""
    details = F.col("location_details")
    miles_text, heading, origin = (
        F.regexp_extract(details, _DIRECTIONS_PATTERN, group) for group in (1, 2, 3)
    )
    miles = F.coalesce(
        miles_text.try_cast("double"),
        F.nullifzero(F.array_position(F.lit(_NUMBER_WORDS), miles_text)),
    )
    key_exprs = (
        " || ' / ' || ".join(("state", *key_cols))
        for key_cols in _LOCATION_KEY_COLUMNS.values()
    )
    clues_sql = ", ".join(
        f"('{basis}' AS basis, {key_expr} AS clue)"
        for basis, key_expr in zip(_LOCATION_KEY_COLUMNS, key_exprs)
    )
    return (
        reports_df.withColumns(
            {
                name: F.expr(f"nullif(lower(trim({name})), '')")
                for name in _LOCATION_COLUMNS
            }
        )
        .withColumns(
            {
                "road": F.coalesce(
                    extract_group(details, _ROAD_PATTERN), "nearest_road"
                ),
                "landmark": extract_group(details, _LANDMARK_PATTERN),
                "origin": F.when(miles.isNotNull(), origin),
                "away": miles * _DEGREES_PER_MILE,
                "bearing": (F.array_position(F.lit(_COMPASS_POINTS), heading) - 1)
                * (math.pi / 4),
            }
        )
        .withColumn("nearest_town", F.coalesce("nearest_town", "origin"))
        .selectExpr(
            "number",
            *POSITION_COLUMNS,
            "away",
            "bearing",
            f"inline(array({clues_sql}))",
        )
        .where("clue IS NOT NULL")
        .withColumn("north", F.expr("if(basis = 'directions', away * cos(bearing), 0)"))
        .withColumn("east", F.expr("if(basis = 'directions', away * sin(bearing), 0)"))
        .drop("away", "bearing")
    )


def _aggregate_gazetteer_entry(is_training_row: Column) -> Column:
    """Aggregate a clue's support and median position, after subtracting each report's offset."""

    def median(coordinate_sql: str) -> Column:
        return F.percentile_approx(
            F.when(is_training_row, F.expr(coordinate_sql)), 0.5, 200
        )

    return F.struct(
        F.count_if(is_training_row).alias("support"),
        median("latitude - north").alias("latitude"),
        median("longitude - east / cos(radians(latitude))").alias("longitude"),
    )


def _lookup_candidate_positions(
    clues_df: DataFrame, gazetteer_df: DataFrame, entry_col: str
) -> DataFrame:
    longitude_sql = f"{entry_col}.longitude + east / cos(radians({entry_col}.latitude))"
    return (
        lookup_join(clues_df, gazetteer_df, ["basis", "clue"], "inner")
        .where(f"{entry_col}.support > 0")
        .selectExpr(
            *clues_df.columns,
            f"{entry_col}.support",
            f"{entry_col}.support >= {_SUFFICIENT_SUPPORT} AS ample",
            f"greatest(least({entry_col}.latitude + north, 90), -90) AS guessed_latitude",
            f"pmod({longitude_sql} + 180, 360) - 180 AS guessed_longitude",
        )
    )


def geocode_reports(warehouse: DataFolder) -> DataFrame:
    """Estimate a position for each report without one; ``basis`` is ``none`` if no clue matches.

    ``error_km`` is the 80th percentile error on held-out reports with the same clue type and
    support level. Also writes the ``gazetteer`` and ``gazetteer_errors`` tables.
    """
    entries_df = warehouse.current("geocoded_history")
    reports_df = get_latest_reports(
        warehouse.current("report_history"), *_LOCATION_COLUMNS
    )
    reports_df = materialize(join_positions(reports_df, entries_df, "left"))
    ungeocoded_df = reports_df.where("latitude IS NULL")

    geocoded_clues_df = extract_location_clues(
        reports_df.dropna(subset=POSITION_COLUMNS)
    )
    deduped_clues_df = materialize(
        first_per_key(
            geocoded_clues_df, ["basis", "clue", *POSITION_COLUMNS], [F.asc("number")]
        )
    )
    clue_positions_df = deduped_clues_df.groupBy("basis", "clue").agg(
        _aggregate_gazetteer_entry(F.lit(True)).alias("place"),
        _aggregate_gazetteer_entry(~held_out()).alias("trial"),
    )
    gazetteer_df = warehouse.store("gazetteer", clue_positions_df)

    error_km = (
        distance_m(*POSITION_COLUMNS, "guessed_latitude", "guessed_longitude") / 1000
    )
    holdout_groups = _lookup_candidate_positions(
        deduped_clues_df.where(held_out()), gazetteer_df, "trial"
    ).groupBy("basis", "ample")
    errors_df = warehouse.store(
        "gazetteer_errors",
        holdout_groups.agg(
            F.count("*").alias("trials"),
            F.percentile_approx(error_km, 0.8).alias("error_km"),
        ),
    )

    # Broadcast the error table, which has at most two rows per clue type.
    candidates_df = _lookup_candidate_positions(
        extract_location_clues(ungeocoded_df), gazetteer_df, "place"
    ).join(F.broadcast(errors_df), ["basis", "ample"], "left")
    fallback_df = ungeocoded_df.selectExpr("number", "'none' AS basis")
    specificity = F.array_position(F.lit(list(_LOCATION_KEY_COLUMNS)), F.col("basis"))
    best_candidates_df = first_per_key(
        candidates_df.unionByName(fallback_df, allowMissingColumns=True),
        ["number"],
        [F.asc_nulls_last("error_km"), specificity.desc()],
    )
    return best_candidates_df.selectExpr(
        "number AS report_number",
        "basis",
        "clue",
        "coalesce(support, 0) AS support",
        "guessed_latitude AS latitude",
        "guessed_longitude AS longitude",
        "error_km",
    )
