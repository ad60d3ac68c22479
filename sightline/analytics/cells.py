"""Index and aggregate sightings on the H3 grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import hexgrid
from sightline.functions.json_values import evaluate_once
from sightline.operators.kml import CELL_RESOLUTION


def _explode_by_resolution(
    resolutions: Sequence[int], cells: Sequence[Column]
) -> Column:
    by_resolution = F.map_from_arrays(F.lit(list(resolutions)), F.array(*cells))
    return F.explode(by_resolution).alias("resolution", "cell")


def index_points(entries: DataFrame, resolutions: Sequence[int]) -> DataFrame:
    """Return the H3 cell containing each entry at each resolution.

    Near a cell boundary, this may differ from the ancestor of the entry's ``hexid``.
    """
    cells = [
        hexgrid.point_to_cell("latitude", "longitude", resolution)
        for resolution in resolutions
    ]
    return entries.select("number", _explode_by_resolution(resolutions, cells))


def summarize_cells(entries: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the centre and sighting count of every cell in the entries or the cache."""
    cell_occurrences = entries.selectExpr("hexid", "1 AS seen").union(
        cache.selectExpr("hexid", "0")
    )
    center = hexgrid.cell_center(F.col("hexid"))
    return (
        cell_occurrences.where("hexid IS NOT NULL")
        .groupBy("hexid")
        .agg(F.sum("seen").alias("sightings"))
        .select(
            "hexid",
            center["latitude"].alias("center_latitude"),
            center["longitude"].alias("center_longitude"),
            "sightings",
        )
    )


def density_pyramid(entries: DataFrame, resolutions: Sequence[int]) -> DataFrame:
    """Roll up sighting counts along the H3 hierarchy, excluding entries without a valid cell."""
    ancestors = [
        hexgrid.cell_ancestor(F.col("index"), resolution) for resolution in resolutions
    ]
    return (
        entries.groupBy("hexid")
        .agg(
            F.count("*").alias("sightings"),
            F.expr("count_if(classification = 'Class A') AS class_a"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
        .withColumn("index", evaluate_once(hexgrid.parse_cell(F.col("hexid"))))
        .where(hexgrid.cell_resolution(F.col("index")) == CELL_RESOLUTION)
        .select("*", _explode_by_resolution(resolutions, ancestors))
        .groupBy("resolution", "cell")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.sum("class_a").alias("class_a"),
            F.count("*").alias("fine_cells"),
            F.to_date(F.min("first")).alias("first_day"),
            F.to_date(F.max("last")).alias("last_day"),
        )
    )
