"""Exact nearest-neighbour search, distance clustering and leader selection without a cross join.

The operators take a materialized DataFrame with a ``point`` struct built by :func:`make_point`.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.sphere import chord_to_arc_m, to_cartesian, arc_to_chord_m
from sightline.operators import cubes
from sightline.operators.graph import connected_components
from sightline.operators.skew import lookup_join
from sightline.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

POSITION_COLUMNS = ["latitude", "longitude"]

# Distances equal to the nearest millimetre are ties, so pad the search radius by this margin.
_TIE_MARGIN_M = 0.002
_MIN_SEARCH_CUBE_M = 16


def make_point(number: Column, zone: Column | None = None, **payload: Column) -> Column:
    """Build the ``point`` struct from a row's coordinates and any extra ``payload`` fields."""
    zone = F.lit(0) if zone is None else zone
    fields = {
        "number": number,
        "zone": zone.cast("bigint"),
        **to_cartesian(),
        **payload,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "point"
    )


def deduplicate_points(rows: DataFrame, *keys: str, **fields: Column) -> DataFrame:
    """Return one ``point`` per position and ``keys``.

    Each point has its rows' minimum ``number`` and their count as ``weight``. Any number of rows
    sharing a default position therefore becomes a single point downstream.
    """
    return rows.groupBy(*POSITION_COLUMNS, *keys).agg(
        make_point(F.min("number"), weight=F.count("*"), **fields)
    )


def _z_order(resolution_m: float) -> Column:
    """Compute a Z-order key from 21 bits per axis, interleaved by parsing binary as octal."""
    axis_bits = (
        f"bin(pmod(floor((point.{axis} + {2**23}) / {resolution_m}d), {2**21}))"
        for axis in "xyz"
    )
    return F.expr(
        " + ".join(
            f"bigint(conv({bits}, 8, 10)) * {2**i}" for i, bits in enumerate(axis_bits)
        )
    )


def _build_knn_queries(
    points_df: DataFrame, seeks: Column, offers: Column, within_m: float
) -> DataFrame:
    """Return each query point (``seeker``) with its search radius (``reach``) and cube ``size``.

    The radius is an upper bound on the nearest-neighbour distance: the distance to the closer of
    the previous and next candidates on a Z-order curve. Any candidate gives a valid bound, so the
    curve can be range-partitioned at arbitrary boundaries.
    """
    sort_keys = ["zone", "coarse", "fine"]
    partitioned_df = points_df.select(
        "point",
        "point.zone",
        seeks.alias("seeks"),
        F.when(offers, F.struct("point.x", "point.y", "point.z")).alias("offer"),
        _z_order(8).alias("coarse"),
        _z_order(8 / 2**21).alias("fine"),
    ).repartitionByRange(*sort_keys)
    window = Window.partitionBy("range", "zone").orderBy("coarse", "fine")
    adjacent_cols = {
        fn: F.expr(f"{fn}(offer) IGNORE NULLS").over(window) for fn in ("lag", "lead")
    }
    upper_bounds = (cubes.chord_distance("point", name) for name in adjacent_cols)
    search_radius = (
        F.least(*upper_bounds, F.lit(arc_to_chord_m(within_m))) + _TIE_MARGIN_M
    )
    min_cube_size = F.greatest(search_radius * 2.001, F.lit(_MIN_SEARCH_CUBE_M))
    cube_size = F.pow(
        cubes.SPLIT_FACTOR, F.ceil(F.log(float(cubes.SPLIT_FACTOR), min_cube_size))
    )
    return (
        partitioned_df.withColumn("range", F.spark_partition_id())
        .withColumns(adjacent_cols)
        .where("seeks")
        .select(
            F.col("point").alias("seeker"),
            search_radius.alias("reach"),
            cube_size.alias("size"),
        )
    )


def nearest(
    points_df: DataFrame, seeks: Column, offers: Column, within_m: float = math.inf
) -> DataFrame:
    """Return each query point's nearest neighbour as ``(seeker, target, distance_m)``.

    ``seeks`` selects the query points and ``offers`` the candidates; a point never matches itself.
    Distances equal to the nearest millimetre are ties, broken by the smallest number. Each query
    point uses its own cube size, so the search adapts to the local density.
    """
    queries_df, metrics = materialize_with_metrics(
        _build_knn_queries(points_df, seeks, offers, within_m),
        sizes=F.collect_set("size"),
    )

    def prune_subcubes(subcubes_df: DataFrame) -> DataFrame:
        upper_bound = F.when(
            F.expr("seeker.number != target.number"),
            cubes.chord_distance() + _TIE_MARGIN_M,
        )
        min_bound = F.min(upper_bound).over(Window.partitionBy("seeker.number"))
        bounded_df = subcubes_df.withColumn("reach", F.least("reach", min_bound))
        return bounded_df.where(cubes.subcube_in_range())

    targets_df = points_df.where(offers).selectExpr("point AS target")
    best_match = F.expr(
        "min((floor(distance_m * 1000 + 0.5d), target, distance_m)) AS best"
    )
    return (
        cubes.adaptive_spatial_join(
            cubes.build_probes(queries_df), targets_df, metrics["sizes"], prune_subcubes
        )
        .withColumn("distance_m", chord_to_arc_m(cubes.chord_distance()))
        .where(
            F.expr("seeker.number != target.number") & (F.col("distance_m") <= within_m)
        )
        .groupBy("seeker")
        .agg(best_match)
        .select("seeker", "best.target", "best.distance_m")
    )


class RadiusGrid:
    """A fixed-radius search grid in which any two points in a *cell* are within the radius."""

    def __init__(self, within_m: float, cells_per_cube: int = 8):
        self.reach = arc_to_chord_m(within_m)
        self.cell_size = 0.999 * self.reach / math.sqrt(3)
        self.cube_size = self.cell_size * cells_per_cube

    def cell(self) -> Column:
        """Return the point's cell key, unhashed because a collision would group distant points."""
        indexes = (
            f"floor(point.{axis} / {self.cell_size}d) AS {axis}" for axis in "xyz"
        )
        return F.expr(f"struct(point.zone, {', '.join(indexes)})")

    def probes(self, points_df: DataFrame) -> DataFrame:
        return cubes.build_probes(
            points_df.selectExpr(
                "point AS seeker",
                f"{self.reach}d AS reach",
                f"{self.cube_size}d AS size",
            )
        )

    def neighbours(self, queries_df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Return the ``(seeker, target)`` pairs within the radius.

        ``queries_df`` must be sparse, with only a few points per cell.
        """
        targets_df = points_df.selectExpr("point AS target")
        return cubes.spatial_join(
            self.probes(queries_df), targets_df, [self.cube_size], few_probes=True
        )


def _assign_cells(
    points_df: DataFrame, grid: RadiusGrid, within_zones: int
) -> DataFrame:
    """Add ``node``, the smallest number in a point's cell, and move ``point`` to ``original``.

    The new ``point`` has a bucketed zone, sized so that the exact zones in a bucket differ by at
    most ``within_zones``.
    """
    bucketed_point = F.expr(
        "struct(point.zone AS exact_zone, point.x, point.y, point.z,"
        f" floor(point.zone / {within_zones + 1}) AS zone)"
    )
    bucketed_df = points_df.withColumns(
        {"original": F.col("point"), "point": bucketed_point}
    )
    bucketed_df = bucketed_df.withColumn("_cell", grid.cell())
    nodes_df = bucketed_df.groupBy("_cell").agg(F.min("original.number").alias("node"))
    point_with_cell = F.col("point").withField("cell", F.col("node"))
    return (
        lookup_join(bucketed_df, nodes_df, ["_cell"])
        .withColumn("point", point_with_cell)
        .drop("_cell")
    )


def _build_cell_edges(
    members_df: DataFrame, grid: RadiusGrid, within_zones: int
) -> DataFrame:
    """Return an edge ``(a, b)`` for each pair of cells with linked points, with duplicates."""
    queries_df = members_df.select("point")
    if within_zones:
        previous_zone_point = F.col("point").withField("zone", F.expr("point.zone - 1"))
        queries_df = queries_df.union(queries_df.select(previous_zone_point))
    # A subcube's maximum target has its highest zone, so if that one is too low, all of them are.
    in_zone_range = F.expr(f"seeker.exact_zone - target.exact_zone <= {within_zones}")
    edge_cols = {"a": F.col("seeker.cell"), "b": F.col("target.cell")}
    edge_dfs = []

    def prune_linked_cells(subcubes_df: DataFrame) -> DataFrame:
        # A subcube larger than a cell gets a null cell ID, so the anti join never prunes it.
        is_single_cell = F.col("part_size") <= grid.cell_size
        candidate_cols = edge_cols | {"b": F.when(is_single_cell, edge_cols["b"])}
        candidates_df = subcubes_df.where(in_zone_range).withColumns(candidate_cols)
        edges_df = candidates_df.where(
            is_single_cell & (cubes.chord_distance() <= grid.reach)
        ).select("a", "b")
        edge_dfs.append(materialize(edges_df.distinct()))
        return lookup_join(candidates_df, edge_dfs[-1], ["a", "b"], "anti")

    targets_df = members_df.selectExpr("point AS target")
    pairs_df = cubes.adaptive_spatial_join(
        grid.probes(queries_df), targets_df, [grid.cube_size], prune_linked_cells
    )
    edge_dfs.append(
        pairs_df.where(in_zone_range).withColumns(edge_cols).select("a", "b")
    )
    return reduce(DataFrame.union, edge_dfs)


def cluster_by_distance(
    points_df: DataFrame, within_m: float, within_zones: int = 0
) -> DataFrame:
    """Add the cluster ID ``chain``, the smallest number in each point's connected component.

    Points are linked if they are at most ``within_m`` apart and their zones differ by at most
    ``within_zones``. Points in the same cell are always linked, so only cells need connecting, and
    the search between two cells stops once an edge is found.
    """
    grid = RadiusGrid(within_m, cells_per_cube=cubes.SPLIT_FACTOR**2)
    members_df = materialize(_assign_cells(points_df, grid, within_zones))
    components_df = connected_components(
        _build_cell_edges(members_df, grid, within_zones)
    )
    return (
        lookup_join(members_df, components_df, ["node"])
        .withColumn("point", F.col("original"))
        .select(*points_df.columns, F.coalesce("component", "node").alias("chain"))
    )


def select_cluster_leaders(points_df: DataFrame, within_m: float) -> DataFrame:
    """Return the leaders: points with no lower-numbered leader within ``within_m`` in their zone.

    In each iteration, every point with the smallest number in its neighbourhood becomes a leader,
    and its neighbours are eliminated. Few iterations are needed unless numbers correlate with
    location (Blelloch, Fineman and Shun, "Greedy sequential maximal independent set and matching
    are parallel on average", 2012).
    """
    grid = RadiusGrid(within_m)
    points_df = points_df.select("point")
    leader_dfs = []
    while True:
        candidates_df = points_df.groupBy(grid.cell()).agg(
            F.min("point").alias("point")
        )
        local_minima_df = (
            grid.neighbours(candidates_df.select("point"), points_df)
            .groupBy(F.col("seeker").alias("point"))
            .agg(F.min("target.number").alias("smallest"))
            .where("point.number = smallest")
        )
        leader_dfs.append(materialize(local_minima_df.select("point")))
        covered_df = grid.neighbours(leader_dfs[-1], points_df).select("target.number")
        remaining_df = points_df.join(
            covered_df, F.expr("point.number = number"), "anti"
        )
        points_df, remaining_count = materialize_with_count(remaining_df)
        if not remaining_count:
            return reduce(DataFrame.union, leader_dfs)
