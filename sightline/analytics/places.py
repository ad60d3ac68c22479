"""Analyze reports by state, county and town, and reconcile them with the map entries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.analytics.dates import parse_year
from sightline.functions.hexgrid import point_to_cell
from sightline.functions.sphere import distance_m, is_valid_position
from sightline.operators.kml import CELL_RESOLUTION
from sightline.operators.merge import first_per_key, get_latest_reports
from sightline.operators.ordered import exact_medians
from sightline.operators.proximity import POSITION_COLUMNS
from sightline.operators.skew import lookup_join
from sightline.sources.scratch import materialize

_COUNTY_KEY = ["state", "county"]
_CENTER_COLUMNS = ["center_latitude", "center_longitude"]


def reconcile_sources(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Return which sources contain each report number, and any class or year mismatch."""
    reports = get_latest_reports(history, "report_class", "year").withColumn(
        "written", F.lit(True)
    )
    return reports.join(
        entries.withColumn("mapped", F.lit(True)), "number", "full"
    ).select(
        "number",
        F.expr(
            "if(written AND mapped, 'both', if(written, 'reports', 'map')) AS found_in"
        ),
        "report_class",
        F.col("classification").alias("map_class"),
        F.expr("report_class != classification AS class_conflict"),
        (F.year("timestamp") - parse_year(F.col("year"))).alias("year_gap"),
    )


def count_by_place(history: DataFrame) -> DataFrame:
    """Count reports by class at the county, state and overall levels.

    Counties are ranked by report count within their state, and states against each other.
    """
    count_exprs = {
        "reports": "count(*)",
        "class_a": "count_if(report_class = 'Class A')",
        "class_b": "count_if(report_class = 'Class B')",
        "class_c": "count_if(report_class = 'Class C')",
    }
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs]
    county_counts = (
        get_latest_reports(history, *_COUNTY_KEY, "report_class")
        .groupBy(*_COUNTY_KEY)
        .agg(
            *(F.expr(count_sql).alias(name) for name, count_sql in count_exprs.items())
        )
    )
    # Unlike a rollup, a global aggregate returns a row even when there are no reports.
    grand_total = county_counts.agg(*sum_exprs, F.lit("all").alias("level"))
    level = F.expr("if(grouping(county) = 1, 'state', 'county') AS level")
    subtotals = county_counts.groupingSets([_COUNTY_KEY, ["state"]], *_COUNTY_KEY).agg(
        *sum_exprs, level
    )
    rank_window = Window.partitionBy(
        "level", F.expr("if(level = 'county', state, NULL)")
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level",
        *_COUNTY_KEY,
        *count_exprs,
        F.expr("reports - class_a - class_b - class_c AS class_other"),
        F.rank()
        .over(rank_window.orderBy(F.desc("reports")))
        .cast("bigint")
        .alias("place_rank"),
    )


def get_state_sightings(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``(state, timestamp)`` for each dated map entry whose report has a state."""
    joined = get_latest_reports(history, "state").join(entries, "number")
    return joined.select("state", "timestamp").where(
        "state IS NOT NULL AND timestamp IS NOT NULL"
    )


def compute_yearly_trend(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Count sightings per state and year, filling gaps with zero.

    Includes the year-over-year change, five-year moving average and running total.
    """
    state_window = Window.partitionBy("state").orderBy("sighting_year")
    return (
        get_state_sightings(history, entries)
        .groupBy("state", F.year("timestamp").alias("year"))
        .count()
        .groupBy("state")
        .agg(
            F.expr("map_from_entries(collect_list((year, count))) AS by_year"),
            F.expr("sequence(min(year), max(year)) AS years"),
        )
        .withColumn("sighting_year", F.explode("years"))
        .selectExpr(
            "state", "sighting_year", "coalesce(by_year[sighting_year], 0) AS sightings"
        )
        .select(
            "*",
            (F.col("sightings") - F.lag("sightings").over(state_window)).alias(
                "yearly_change"
            ),
            F.avg("sightings")
            .over(state_window.rowsBetween(-4, 0))
            .alias("average_5y"),
            F.sum("sightings").over(state_window).alias("running_total"),
        )
    )


def join_positions(reports: DataFrame, entries: DataFrame, how: str) -> DataFrame:
    """Join ``reports`` (one row per ``number``) to the entries' valid coordinates."""
    return reports.join(
        entries.where(is_valid_position()).select("number", *POSITION_COLUMNS),
        "number",
        how,
    )


def find_county_outliers(
    history: DataFrame,
    entries: DataFrame,
    threshold_km: float = 100,
    min_points: int = 5,
) -> DataFrame:
    """Find points far from their county's median position, which are likely geocoding errors."""
    reports = get_latest_reports(history, *_COUNTY_KEY).dropna()
    points = materialize(join_positions(reports, entries, "inner"))
    centers = exact_medians(points, _COUNTY_KEY, POSITION_COLUMNS).toDF(
        *_COUNTY_KEY, "points", *_CENTER_COLUMNS
    )
    distance_km = (distance_m(*POSITION_COLUMNS, *_CENTER_COLUMNS) / 1000).alias(
        "distance_km"
    )
    return (
        lookup_join(
            points, centers.where(F.col("points") >= min_points), _COUNTY_KEY, "inner"
        )
        .select("number", *_COUNTY_KEY, *_CENTER_COLUMNS, distance_km)
        .where(F.col("distance_km") > threshold_km)
    )


def repair_flipped_coordinates(
    outliers: DataFrame, entries: DataFrame, max_distance_km: float = 100
) -> DataFrame:
    """Correct the :func:`find_county_outliers` rows caused by a sign error or swapped axes."""
    corrections_sql = """inline(array(
        ('longitude_sign' AS mistake, latitude AS new_latitude, -longitude AS new_longitude),
        ('latitude_sign' AS mistake, -latitude AS new_latitude, longitude AS new_longitude),
        ('both_signs' AS mistake, -latitude AS new_latitude, -longitude AS new_longitude),
        ('swapped' AS mistake, longitude AS new_latitude, latitude AS new_longitude)))"""
    new_position = ("new_latitude", "new_longitude")
    candidates = (
        outliers.join(entries.select("number", *POSITION_COLUMNS), "number")
        .selectExpr("*", corrections_sql)
        .withColumn("distance_km", distance_m(*new_position, *_CENTER_COLUMNS) / 1000)
        .where(
            is_valid_position(*new_position) & (F.col("distance_km") <= max_distance_km)
        )
    )
    return first_per_key(candidates, ["number"], ["distance_km", "mistake"]).select(
        "number",
        "mistake",
        *new_position,
        point_to_cell(*new_position, CELL_RESOLUTION).alias("new_hexid"),
        "distance_km",
    )


def impute_positions(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Impute missing report positions with the town median, falling back to the county median."""
    town_key = [*_COUNTY_KEY, "nearest_town"]
    normalized_columns = {
        name: F.expr(f"nullif(lower(trim({name})), '')") for name in town_key
    }
    # An empty town name is the county-level key. It cannot collide with a real town, because
    # normalization converts empty names to null.
    candidates = materialize(
        join_positions(
            get_latest_reports(history, *town_key).withColumns(normalized_columns),
            entries,
            "left",
        )
    ).withColumn("nearest_town", F.explode(F.array("nearest_town", F.lit(""))))
    medians = exact_medians(candidates.dropna(), town_key, POSITION_COLUMNS)
    match_sql = (
        "if(row_count > 0, (nearest_town, row_count, latitude, longitude), NULL)"
    )
    return (
        lookup_join(
            candidates.where("latitude IS NULL").drop(*POSITION_COLUMNS),
            medians,
            town_key,
        )
        .groupBy("number")
        .agg(F.expr(f"max({match_sql}) AS best"))
        .selectExpr(
            "number AS report_number",
            "if(best IS NULL, 'none', if(best.nearest_town = '', 'county', 'town')) AS basis",
            "coalesce(best.row_count, 0) AS donors",
            "best.latitude",
            "best.longitude",
        )
    )
