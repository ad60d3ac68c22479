"""Approximate neighbour counts using prefix sums over latitude bands instead of a self-join."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.sphere import EARTH_RADIUS_M
from sightline.operators.skew import lookup_join

_TILE_KEYS = ["tile_row", "tile_column"]
# Half a tile's diagonal and half a band's height add up to less than the tolerance.
_TILES_PER_TOLERANCE, _TILES_PER_BAND = 5, 8
_BANDS_PER_STRIPE = 8


def add_neighbour_counts(
    df: DataFrame, radius_m: float, tolerance_m: float
) -> DataFrame:
    """Add ``neighbours``, the count of other rows within ``radius_m``, to within ``tolerance_m``.

    Query points are snapped to the centre of their tile, and candidate neighbours to the centre
    line of their band. The search circle intersects each line in one interval, whose count is the
    difference of two prefix sums. Each task processes one stripe of bands plus the surrounding
    tiles. Rows are aggregated by tile first, so task size is bounded by the grid, not the data.
    """
    num_columns = math.ceil(
        2 * math.pi * EARTH_RADIUS_M * _TILES_PER_TOLERANCE / tolerance_m
    )
    tile_rad = 2 * math.pi / num_columns
    radius_rad = radius_m / EARTH_RADIUS_M
    max_offset = math.ceil(radius_rad / (tile_rad * _TILES_PER_BAND))

    def get_center_latitude(index: np.ndarray, height: float) -> np.ndarray:
        return np.clip((index + 0.5) * height, -np.pi / 2, np.pi / 2)

    def count_stripe_neighbours(tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by([("band", "ascending"), ("tile_column", "ascending")])
        flat_indices = (
            tiles["band"].to_numpy() * num_columns + tiles["tile_column"].to_numpy()
        )
        prefix_sums = np.append(0, tiles["count"].to_numpy().cumsum())

        def count_before(band: np.ndarray, column: np.ndarray | int) -> np.ndarray:
            return prefix_sums[flat_indices.searchsorted(band * num_columns + column)]

        query_tiles = tiles.filter(pc.field("stripe") == pc.field("home"))
        lat = get_center_latitude(query_tiles["tile_row"].to_numpy(), tile_rad)
        counts = np.full(len(query_tiles), -1)
        for band in (
            query_tiles["band"].to_numpy() + offset
            for offset in range(-max_offset, max_offset + 1)
        ):
            band_lat = get_center_latitude(band, tile_rad * _TILES_PER_BAND)
            cosine = (np.cos(radius_rad) - np.sin(lat) * np.sin(band_lat)) / (
                np.cos(lat) * np.cos(band_lat)
            )
            half_width = (np.arccos(cosine.clip(-1, 1)) / tile_rad).astype(np.int64)
            width = np.select(
                [cosine > 1, cosine > -1], [0, 2 * half_width + 1], num_columns
            )
            west = (query_tiles["tile_column"].to_numpy() - half_width) % num_columns
            wraps, east = np.divmod(west + width, num_columns)
            counts += count_before(band, east) - count_before(band, west)
            counts += wraps * (count_before(band, num_columns) - count_before(band, 0))
        return query_tiles.select(_TILE_KEYS).append_column("neighbours", [counts])

    def get_stripe(band_offset: int) -> Column:
        return F.floor((F.col("band") + band_offset) / _BANDS_PER_STRIPE)

    tiled_df = df.withColumns(
        {
            "tile_row": F.floor(F.radians("latitude") / tile_rad),
            "tile_column": F.pmod(
                F.floor(F.radians("longitude") / tile_rad), num_columns
            ),
        }
    )
    counts_df = (
        tiled_df.groupBy(*_TILE_KEYS)
        .count()
        .withColumn("band", F.floor(F.col("tile_row") / _TILES_PER_BAND))
        .withColumn("home", get_stripe(0))
        .withColumn(
            "stripe",
            F.explode(F.sequence(get_stripe(-max_offset), get_stripe(max_offset))),
        )
        .groupBy("stripe")
        .applyInArrow(
            count_stripe_neighbours, "tile_row long, tile_column long, neighbours long"
        )
    )
    return lookup_join(tiled_df, counts_df, _TILE_KEYS).select(
        *df.columns, "neighbours"
    )
