import pytest
from pyspark.sql import functions as F

from sightline.functions import hexgrid
from sightline.functions.sphere import distance_m
from sightline.queries import maps, weather, weather_sql
from sightline.sources.tables import load
from tests.support import CELL, entry, read_rows, collect_tuples, run_sql, write_table

LATITUDE, LONGITUDE = "latitude", "longitude"


@pytest.mark.parametrize(
    "point, resolution, cell, center",
    [
        ((37.3615593, -122.0553238), 5, "85283473fffffff", (37.345793, -121.976376)),
        ((37.3615593, -122.0553238), 7, "87283472bffffff", (37.351718, -122.050326)),
        ((37.7752702, -122.4183073), 9, "8928308280fffff", (37.776702, -122.418459)),
        ((40.689167, -74.044444), 10, CELL, (40.689422, -74.044431)),
    ],
)
def test_cells_match_documented_h3_examples(spark, point, resolution, cell, center):
    cell_col = hexgrid.point_to_cell(*map(F.lit, point), resolution)
    [(actual_cell, actual_center)] = collect_tuples(
        spark.range(1).select(cell_col, hexgrid.cell_center(F.lit(cell)))
    )
    assert actual_cell == cell
    assert tuple(actual_center.values()) == pytest.approx(center, abs=1e-6)


def test_computed_cells_match_stored_cells(spark, data_root):
    entries_df = load(spark, data_root / "sf0.1", "geocoded_history")
    is_mismatch = ~hexgrid.point_to_cell(LATITUDE, LONGITUDE, 10).eqNullSafe(
        F.col("hexid")
    )
    assert entries_df.where(is_mismatch).count() == 0


@pytest.mark.parametrize("resolution", [0, 1, 2, 3, 10, 15])
def test_cell_centers_are_near_their_points_and_round_trip_globally(spark, resolution):
    points_df = spark.range(60_000).selectExpr(
        "degrees(asin((id + 0.5d) / 30000 - 1)) AS latitude",
        "pmod(id * 137.50776405d, 360) - 180 AS longitude",
    )
    center_cols = F.col("center.latitude"), F.col("center.longitude")
    cell_count, round_trip_count, max_distance_m = (
        points_df.withColumn(
            "cell", hexgrid.point_to_cell(LATITUDE, LONGITUDE, resolution)
        )
        .withColumn("center", hexgrid.cell_center(F.col("cell")))
        .withColumn("again", hexgrid.point_to_cell(*center_cols, resolution))
        .agg(
            F.count_distinct("cell"),
            F.expr("count_if(cell = again)"),
            F.max(distance_m(LATITUDE, LONGITUDE, *center_cols)),
        )
        .first()
    )
    assert round_trip_count == 60_000
    assert max_distance_m < 1_420_000 / 7 ** (resolution / 2)
    if resolution <= 2:
        assert cell_count == 2 + 120 * 7**resolution


def test_invalid_cells_have_null_center(spark):
    valid = [CELL, CELL.upper(), f"0{CELL}", "8009fffffffffff", "81083ffffffffff"]
    invalid = {
        "no hexadecimal": "8a2a1072b59fffg",
        "too short": CELL[:-1],
        "padded": f"{CELL}\n",
        "empty": "",
        "null": None,
        "an edge, not a cell": f"1{CELL}",
        "no such base cell": "80f5fffffffffff",
        "digit beyond the resolution": "8a2a1072b59fffe",
        "digit missing": "8b2a1072b59ffff",
        "the child that a pentagon lacks": "81087ffffffffff",
    }
    cells_df = spark.createDataFrame(
        [(cell,) for cell in [*valid, *invalid.values()]], "cell string"
    )
    centers = dict(
        collect_tuples(cells_df.select("cell", hexgrid.cell_center(F.col("cell"))))
    )
    assert [cell for cell, center in centers.items() if center] == valid


def test_invalid_coordinates_have_null_cell(spark, tmp_path):
    rows = [
        entry(1, 37.3615593, -122.0553238),
        entry(2, 90.5, 0.0),
        entry(3, 0.0, float("nan")),
    ]
    write_table(tmp_path, "geocoded_history", rows)
    cells = {
        (n, resolution): cell
        for n, resolution, cell in collect_tuples(maps.h3_index_points(spark, tmp_path))
    }
    assert len(cells) == 12
    assert (cells[1, 5], cells[1, 7]) == ("85283473fffffff", "87283472bffffff")
    assert {number for (number, _), cell in cells.items() if cell} == {1}


def test_cell_centers_cover_entries_and_weather_cache(spark, tables):
    entry_cells = [row["hexid"] for row in read_rows(tables, "geocoded_history")]
    cached_cells = {row["hexid"] for row in read_rows(tables, "weather_cache")} - {None}
    centers_df = maps.h3_cell_centers(spark, tables)
    round_trip_cell = hexgrid.point_to_cell(
        F.col("center_latitude"), F.col("center_longitude"), 10
    )
    expected = sorted(
        (cell, cell, entry_cells.count(cell)) for cell in {*entry_cells, *cached_cells}
    )
    assert (
        sorted(collect_tuples(centers_df.select("hexid", round_trip_cell, "sightings")))
        == expected
    )


def test_request_plan_uses_cell_centers_of_first_missing_keys(spark, tables):
    _, missing_keys = run_sql(tables, weather_sql.MISSING_KEYS)
    centers = {
        cell: rest
        for cell, *rest in collect_tuples(maps.h3_cell_centers(spark, tables))
    }
    url_template = (
        "https://weather.example/timeline/{0[0]:.6f},{0[1]:.6f}/{1}?include=days"
    )
    expected = [
        (
            call_number,
            cell,
            time,
            url_template.format(centers[cell], time.isoformat()),
            len(missing_keys) >= 901,
        )
        for call_number, (cell, time, _) in enumerate(sorted(missing_keys)[:901], 1)
    ]
    assert (
        sorted(collect_tuples(weather.weather_request_plan(spark, tables))) == expected
    )
