"""Proximity analysis of sightings. Entries with invalid coordinates are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.sphere import chord_to_arc_m, is_valid_position
from sightline.functions.times import to_epoch_day
from sightline.operators import cubes, proximity
from sightline.operators.density import add_neighbour_counts
from sightline.operators.lookups import get_cached_keys
from sightline.operators.proximity import (
    POSITION_COLUMNS,
    RadiusGrid,
    deduplicate_points,
)
from sightline.operators.skew import lookup_join
from sightline.operators.weather import extract_day_measures
from sightline.schemas import WEATHER_KEY
from sightline.sources.scratch import materialize


def _select_sightings(entries: DataFrame, *columns: str) -> DataFrame:
    day = to_epoch_day("timestamp").alias("day")
    return entries.where(is_valid_position()).select(
        "number", *POSITION_COLUMNS, day, *columns
    )


def _select_dated_sightings(entries: DataFrame, *columns: str) -> DataFrame:
    return _select_sightings(entries.where("timestamp IS NOT NULL"), *columns)


def find_nearest_neighbours(entries: DataFrame) -> DataFrame:
    """Find each sighting's nearest neighbour at any range, with the distance and days apart."""
    sightings = _select_sightings(entries)
    # Two rows per position are enough: all later rows have the same neighbour as the second.
    row_number = F.row_number().over(
        Window.partitionBy(*POSITION_COLUMNS).orderBy("number")
    )
    point_fields = {name: F.col(name) for name in ("day", *POSITION_COLUMNS)}
    representatives = sightings.withColumn("place", row_number).where("place <= 2")
    points = materialize(
        representatives.select(proximity.make_point(F.col("number"), **point_fields))
    )
    neighbour = F.expr("(seeker.number AS own, target.number, target.day, distance_m)")
    neighbours_by_position = (
        proximity.nearest(points, seeks=F.lit(True), offers=F.lit(True))
        .groupBy(*(f"seeker.{axis}" for axis in POSITION_COLUMNS))
        .agg(F.min(neighbour).alias("first"), F.max(neighbour).alias("later"))
    )
    return (
        lookup_join(sightings, neighbours_by_position, POSITION_COLUMNS)
        .withColumn("other", F.expr("if(number = first.own, first, later)"))
        .selectExpr(
            "number",
            "other.number AS nearest_number",
            "other.distance_m",
            "abs(day - other.day) AS days_apart",
        )
    )


def impute_temperatures(
    entries: DataFrame, cache: DataFrame, radius_m: float = 50_000
) -> DataFrame:
    """Impute missing temperatures from the nearest same-day sighting that has one."""
    with_temp = lookup_join(entries, extract_day_measures(cache, "temp"), WEATHER_KEY)
    sightings = materialize(_select_dated_sightings(with_temp, "temp")).withColumn(
        "lacks", F.isnull("temp")
    )
    points = materialize(
        deduplicate_points(
            sightings,
            "day",
            "lacks",
            zone=F.col("day"),
            temp=F.min_by("temp", "number"),
        )
    )
    donors = proximity.nearest(points, F.col("lacks"), ~F.col("lacks"), radius_m)
    point_donors = points.where("lacks").join(
        donors, F.expr("point.number = seeker.number")
    )
    return lookup_join(
        sightings.where("lacks"), point_donors.drop("lacks"), [*POSITION_COLUMNS, "day"]
    ).selectExpr(
        "number",
        "target.number AS donor_number",
        "distance_m",
        "target.temp AS temperature_mid",
    )


def find_hotspots(
    entries: DataFrame, radius_m: float = 500, min_neighbours: int = 4
) -> DataFrame:
    """Cluster sightings with DBSCAN, returning each one's role, hotspot id and hotspot size.

    A ``core`` sighting has at least ``min_neighbours`` neighbours. A ``border`` sighting has a core
    neighbour and joins the neighbouring hotspot with the smallest id. All others are ``noise``.
    """
    sightings = _select_sightings(entries)
    grid = RadiusGrid(radius_m)
    points = materialize(deduplicate_points(sightings).withColumn("cell", grid.cell()))
    # Every point in a dense cell is a core point, so only count neighbours in sparse cells.
    cell_weights = points.groupBy("cell").agg(F.sum("point.weight").alias("weight"))
    sparse_cells = cell_weights.where(F.col("weight") <= min_neighbours)
    sparse_points = materialize(
        lookup_join(points, sparse_cells, ["cell"], "semi").select("point")
    )
    non_core_ids = materialize(
        grid.neighbours(sparse_points, points)
        .groupBy("seeker.number")
        .agg(F.sum("target.weight").alias("weight"))
        .where(F.col("weight") <= min_neighbours)
        .select("number")
    )
    same_point = F.expr("point.number = number")
    core = materialize(
        proximity.cluster_by_distance(
            points.join(non_core_ids, same_point, "anti"), radius_m
        )
    )
    labelled_core = core.select(
        F.col("point").withField("chain", F.col("chain")).alias("point")
    )
    border = (
        grid.neighbours(points.join(non_core_ids, same_point, "semi"), labelled_core)
        .groupBy("seeker.number")
        .agg(F.min("target.chain").alias("chain"), F.lit("border").alias("role"))
        .join(points, same_point)
        .drop("number")
    )
    members = materialize(border).unionByName(core.withColumn("role", F.lit("core")))
    cluster_sizes = members.groupBy("chain").agg(
        F.sum("point.weight").alias("hotspot_size")
    )
    return lookup_join(
        sightings, lookup_join(members, cluster_sizes, ["chain"]), POSITION_COLUMNS
    ).selectExpr(
        "number",
        "coalesce(role, 'noise') AS role",
        "chain AS hotspot_id",
        "hotspot_size",
    )


def find_spatiotemporal_clusters(
    entries: DataFrame, radius_m: float = 5_000, max_gap_days: int = 7
) -> DataFrame:
    """Assign each dated sighting to a spatiotemporal cluster (``wave_id``).

    Clusters are connected components of sightings linked within ``radius_m`` and ``max_gap_days``.
    """
    sightings = _select_dated_sightings(entries)
    points = materialize(deduplicate_points(sightings, "day", zone=F.col("day")))
    clustered = materialize(
        proximity.cluster_by_distance(points, radius_m, max_gap_days)
    )
    cluster_stats = clustered.groupBy("chain").agg(
        F.sum("point.weight").alias("wave_size"),
        F.date_from_unix_date(F.min("day")).alias("first_day"),
        F.date_from_unix_date(F.max("day")).alias("last_day"),
    )
    return lookup_join(
        sightings,
        lookup_join(clustered, cluster_stats, ["chain"]),
        [*POSITION_COLUMNS, "day"],
    ).selectExpr("number", "chain AS wave_id", "wave_size", "first_day", "last_day")


def find_shared_lookups(
    entries: DataFrame, cache: DataFrame, radius_m: float = 10_000
) -> DataFrame:
    """Assign each uncached sighting to a same-day cluster leader whose weather lookup it can reuse."""
    uncached = materialize(
        _select_dated_sightings(
            lookup_join(entries, get_cached_keys(cache), WEATHER_KEY, "anti")
        )
    )
    key_columns = {name: F.col(name) for name in (*POSITION_COLUMNS, "day")}
    points = materialize(
        deduplicate_points(uncached, "day", zone=F.col("day"), **key_columns)
    )
    leader_assignments = (
        RadiusGrid(radius_m)
        .neighbours(proximity.select_cluster_leaders(points, radius_m), points)
        .groupBy(*(f"target.{name}" for name in key_columns))
        .agg(
            F.min("seeker.number").alias("leader_number"),
            chord_to_arc_m(F.min_by(cubes.chord_distance(), "seeker.number")).alias(
                "distance_m"
            ),
        )
    )
    with_leader = lookup_join(uncached, leader_assignments, list(key_columns), "inner")
    return with_leader.select("number", "leader_number", "distance_m")


def estimate_neighbour_density(
    entries: DataFrame, radius_m: float = 10_000
) -> DataFrame:
    """Estimate each sighting's neighbour count within ``radius_m``, with a 10% distance tolerance."""
    with_counts = add_neighbour_counts(
        _select_sightings(entries), radius_m, tolerance_m=radius_m / 10
    )
    return with_counts.selectExpr("number", "neighbours AS approx_neighbors")
