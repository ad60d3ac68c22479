"""Spatial distance joins on a 3D grid of cubes.

A point is a struct of ``x``, ``y``, ``z`` and a ``zone``, such as a day; only points in the same
zone can match. A *probe* is a query point (``seeker``) with its search radius (``reach``),
replicated for each cube that the radius overlaps. It is joined to the ``target`` points in that cube.

A cube with many probes and many targets would produce a large Cartesian product, so it is
subdivided, and probes that cannot gain a useful match from a subcube are pruned. The cost therefore
scales with the number of points rather than the number of pairs.
"""

from collections.abc import Callable, Collection, Iterable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.skew import get_hot_key_threshold, salted_join, lookup_join
from sightline.sources.scratch import materialize, materialize_with_metrics

MAX_CUBE_ROWS_SETTING = "spark.sightline.cubeCrowd"

SPLIT_FACTOR = 4
_SPLITS_PER_PASS = 8
_MIN_CUBE_SIZE_M = 0.001


def _cube_id_sql(coordinates: Iterable[str], zone: str, size: str | float) -> str:
    size = f"double({size})"
    return f"xxhash64({zone}, {size}, {', '.join(f'floor(({c}) / {size})' for c in coordinates)})"


def cube_id(point: str, size: str | float) -> Column:
    """Return the id of the cube with edge length ``size`` that contains the point."""
    return F.expr(
        _cube_id_sql((f"{point}.{axis}" for axis in "xyz"), f"{point}.zone", size)
    )


def chord_distance(point: str = "seeker", other: str = "target") -> Column:
    """Return the Euclidean distance between two points."""
    deltas = (f"({point}.{axis} - {other}.{axis})" for axis in "xyz")
    return F.expr(f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})")


def cubes_in_range(point: str, radius: str | float, size: str | float) -> Column:
    """Return the ids of the cubes within ``radius`` of a point. Requires ``size >= 2 * radius``."""
    corners = product(
        *([f"{point}.{axis} {sign} {radius}" for sign in "-+"] for axis in "xyz")
    )
    cube_ids = ", ".join(
        _cube_id_sql(corner, f"{point}.zone", size) for corner in corners
    )
    return F.expr(f"array_distinct(array({cube_ids}))")


def build_probes(query_points: DataFrame) -> DataFrame:
    """Explode rows of ``seeker``, ``reach`` and ``size`` into one row per overlapping ``cube``."""
    return query_points.withColumn(
        "cube", F.explode(cubes_in_range("seeker", "reach", "size"))
    )


def _assign_cubes(targets: DataFrame, sizes: Iterable[float]) -> DataFrame:
    targets_per_size = targets.withColumn(
        "_size", F.explode(F.lit(sorted(sizes)).cast("array<double>"))
    )
    return targets_per_size.withColumn("cube", cube_id("target", "_size"))


def spatial_join(
    probes: DataFrame, targets: DataFrame, sizes: Collection[float], few_probes: bool
) -> DataFrame:
    """Return ``(seeker, target)`` pairs within ``reach``. One side must be small in each cube.

    Each cube size would add another shuffle of the targets. To avoid this, probes are counted per
    size and broadcast for the sizes that only a few isolated points need.
    """
    rare_sizes = set()
    if len(sizes) > 1:
        probe_counts = dict(probes.groupBy("size").count().collect())
        rare_sizes = {
            size
            for size in sizes
            if probe_counts.get(size, 0) < get_hot_key_threshold(probes) / 10
        }
    is_rare = F.col("size").isin(rare_sizes)
    shuffled_targets = _assign_cubes(targets, set(sizes) - rare_sizes)
    pairs = salted_join(
        shuffled_targets, probes.where(~is_rare), ["cube"], right_repeats=not few_probes
    )
    if rare_sizes:
        pairs = pairs.union(
            _assign_cubes(targets, rare_sizes).join(
                F.broadcast(probes.where(is_rare)), "cube"
            )
        )
    return pairs.where(chord_distance() <= F.col("reach")).select("seeker", "target")


def _parts(targets: DataFrame, max_cube_rows: int) -> DataFrame:
    """Return each cube's non-empty subcubes, with the bounding box and maximum of their targets.

    A subcube with more than ``max_cube_rows`` targets shrinks directly to the smallest cube that
    still contains its bounding box.
    """
    bbox_aggs = (
        f"{bound}(target.{axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in "xyz"
    )
    contains_bbox = " AND ".join(
        f"floor(min_{a} / size) = floor(max_{a} / size)" for a in "xyz"
    )
    split_depths = f"sequence(1, if(targets > {max_cube_rows}, {_SPLITS_PER_PASS}, 1))"
    candidate_sizes = (
        f"transform({split_depths}, splits -> _size / pow({SPLIT_FACTOR}, splits))"
    )
    return (
        targets.groupBy(
            "cube", "_size", cube_id("target", f"_size / {SPLIT_FACTOR}").alias("part")
        )
        .agg(
            F.max("target").alias("target"),
            F.count("*").alias("targets"),
            *map(F.expr, bbox_aggs),
        )
        .withColumn(
            "part_size",
            F.expr(f"array_min(filter({candidate_sizes}, size -> {contains_bbox}))"),
        )
        .withColumn("part", cube_id("target", "part_size"))
    )


def subcube_in_range() -> Column:
    """Check whether the bounding box of a subcube's targets is within the probe's search radius."""
    gaps = (f"greatest(min_{a} - seeker.{a}, seeker.{a} - max_{a}, 0)" for a in "xyz")
    return F.expr(f"sqrt({' + '.join(f'{gap} * {gap}' for gap in gaps)}) <= reach")


def adaptive_spatial_join(
    probes: DataFrame,
    targets: DataFrame,
    sizes: Iterable[float],
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run :func:`spatial_join` at any density by splitting dense cubes until one side is small.

    ``prune`` receives each probe of a dense cube joined to every subcube within its search radius,
    where ``target`` is an actual point in that subcube. It returns the rows to keep searching.
    """
    max_cube_rows = int(probes.sparkSession.conf.get(MAX_CUBE_ROWS_SETTING, "128"))

    def find_dense_cubes(df: DataFrame) -> tuple[DataFrame, int]:
        counts = df.groupBy("cube").count().where(F.col("count") > max_cube_rows)
        dense_counts, metrics = materialize_with_metrics(counts, most=F.max("count"))
        return dense_counts, metrics["most"] or 0

    finalized_probes = []
    all_sizes = set(sizes)
    few_probes = True
    while True:
        dense_cubes, max_count = find_dense_cubes(probes)
        few_probes &= max_count < get_hot_key_threshold(probes)
        if max_count:
            splittable = _assign_cubes(
                targets, (size for size in sizes if size > _MIN_CUBE_SIZE_M)
            )
            dense_cubes, max_count = find_dense_cubes(
                lookup_join(splittable, dense_cubes, ["cube"], "semi")
            )
        if not max_count:
            all_probes = reduce(DataFrame.unionByName, finalized_probes, probes)
            return spatial_join(all_probes, targets, all_sizes, few_probes)
        finalized_probes.append(lookup_join(probes, dense_cubes, ["cube"], "anti"))
        subcubes = materialize(
            _parts(
                lookup_join(splittable, dense_cubes, ["cube"], "semi"), max_cube_rows
            )
        )
        candidates = salted_join(probes, subcubes, ["cube"], right_repeats=False)
        next_probes = prune(candidates.where(subcube_in_range())).selectExpr(
            "seeker", "reach", "part_size AS size", "part AS cube"
        )
        probes, metrics = materialize_with_metrics(
            next_probes, sizes=F.collect_set("size")
        )
        sizes = metrics["sizes"]
        all_sizes.update(sizes)
