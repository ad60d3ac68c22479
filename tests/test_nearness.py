"""Check the spatial operators against a brute-force pairwise reference on edge-case locations."""

import json
import random
from datetime import timedelta

import numpy as np
import pytest

from sightline.analytics import nearness
from tests.support import (
    DAY,
    NOON,
    assert_same_rows,
    entry,
    read_rows,
    collect_tuples,
    table,
)


def edge_case_entries() -> list[dict]:
    rng = random.Random(7)

    def sample_around(latitude, longitude, std_degrees, count):
        return [
            (
                min(90, latitude + rng.gauss(0, std_degrees)),
                (longitude + rng.gauss(0, std_degrees) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    positions = [
        *[(44.4, -114.8)] * 120,
        *sample_around(44.4, -114.8, 0.01, 80),
        *sample_around(44.4, -114.8, 0.15, 80),
        *sample_around(10, 20, 0.00001, 30),
        *sample_around(10.0046, 20, 0.0001, 30),
        *sample_around(10.045, 20, 0.0002, 30),
        *sample_around(0, 180, 0.004, 25),
        *[(89.999, longitude) for longitude in range(-180, 180, 40)],
        *[(-30 + step * 0.002, 25) for step in range(40)],
        *[(-50, 25 + step * 0.06) for step in range(12)],
        *[(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(15)],
        *[
            (5, 5),
            (5, 5),
            (5, 5 + 1e-9),
            (0, 0),
            (0, 0.001),
            (0, -0.001),
            (-90, 0),
            (-90, 77),
        ],
        *[(91, 0), (0, -181), (float("nan"), 0)],
    ]
    numbers = rng.sample(range(-5, 5000), len(positions))
    day_offsets = [0] * 12 + [1, 7, 8, 9, 15, 16, 24, -20000, None]
    return [
        entry(
            number,
            float(latitude),
            float(longitude),
            hexid=f"cell {number}",
            timestamp=(
                None
                if day is None
                else NOON + timedelta(day, hours=rng.randint(-12, 11))
            ),
        )
        for number, (latitude, longitude) in zip(numbers, positions)
        for day in [rng.choice(day_offsets)]
    ]


class PairwiseDistances:
    """Sightings sorted by number, with their pairwise distances in metres and in days."""

    def __init__(self, entries: list[dict], dated: bool = False):
        self.rows = [
            row
            for row in sorted(entries, key=lambda row: row["number"])
            if abs(row["latitude"]) <= 90 and abs(row["longitude"]) <= 180
            if row["timestamp"] or not dated
        ]
        self.numbers = [row["number"] for row in self.rows]
        lat, lon = (
            np.radians([row[c] for row in self.rows]) for c in ("latitude", "longitude")
        )
        haversine = (
            np.sin((lat[:, None] - lat) / 2) ** 2
            + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
        )
        self.metres = 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
        days = np.array(
            [
                r["timestamp"].toordinal() if r["timestamp"] else np.nan
                for r in self.rows
            ]
        )
        self.days = np.abs(days[:, None] - days)

    def nearest(self, index: int, eligible) -> int | None:
        distances = np.where(eligible, np.round(self.metres[index], 3), np.inf)
        distances[index] = np.inf
        return int(distances.argmin()) if np.isfinite(distances.min()) else None

    def groups(self, adjacency) -> list[int]:
        component_ids = [None] * len(self.rows)
        for start in range(len(component_ids)):
            stack = [start]
            while stack:
                if component_ids[node := stack.pop()] is None:
                    component_ids[node] = self.numbers[start]
                    stack.extend(np.flatnonzero(adjacency[node]))
        return component_ids


@pytest.fixture(params=["given", "awkward", "awkward and large", "single", "none"])
def entries(request):
    if request.param == "given":
        return read_rows(request.getfixturevalue("given_tables"), "geocoded_history")
    if request.param.endswith("large"):
        request.getfixturevalue("as_if_large")
    return {"single": [entry(1)], "none": []}.get(request.param, edge_case_entries())


@pytest.fixture
def history(spark, entries):
    return table(spark, "geocoded_history", entries)


@pytest.fixture
def temperatures(entries):
    """Map the cache key of every third sighting to a temperature, skipping undated ones."""
    dated_rows = (row for row in entries[::3] if row["timestamp"])
    return {
        (row["hexid"], row["timestamp"]): float(row["number"]) for row in dated_rows
    }


@pytest.fixture
def cache(spark, temperatures):
    rows = (
        {
            "hexid": hexid,
            "timestamp": time,
            "date_pulled": DAY,
            "data": json.dumps({"days": [day]}),
        }
        for (hexid, time), temperature in temperatures.items()
        for day in [{"temp": temperature}]
    )
    return table(spark, "weather_cache", rows)


def test_nearest_neighbours_match_brute_force(history, entries):
    pairs, expected = PairwiseDistances(entries), []
    for i, number in enumerate(pairs.numbers):
        neighbour = pairs.nearest(i, True)
        if neighbour is None:
            expected.append((number, None, None, None))
            continue
        days = (
            None
            if np.isnan(pairs.days[i, neighbour])
            else int(pairs.days[i, neighbour])
        )
        expected.append(
            (number, pairs.numbers[neighbour], pairs.metres[i, neighbour], days)
        )
    assert_same_rows(nearness.find_nearest_neighbours(history), expected)


def test_imputed_temperatures_match_brute_force(history, entries, cache, temperatures):
    pairs = PairwiseDistances(entries, dated=True)
    expected = []
    cached_temps = [
        temperatures.get((row["hexid"], row["timestamp"])) for row in pairs.rows
    ]
    has_temp = np.array([value is not None for value in cached_temps], bool)
    for i in np.flatnonzero(~has_temp):
        donor = pairs.nearest(
            i, has_temp & (pairs.days[i] == 0) & (pairs.metres[i] <= 50_000)
        )
        if donor is None:
            expected.append((pairs.numbers[i], None, None, None))
        else:
            imputed = pairs.numbers[donor], pairs.metres[i, donor], cached_temps[donor]
            expected.append((pairs.numbers[i], *imputed))
    assert_same_rows(nearness.impute_temperatures(history, cache), expected)


def test_hotspots_match_brute_force(history, entries):
    pairs = PairwiseDistances(entries)
    near = pairs.metres <= 500
    core = near.sum(axis=1) >= 5
    components = pairs.groups(near & core & core[:, None])
    hotspot_ids = [
        min((components[j] for j in np.flatnonzero(row & core)), default=None)
        for row in near
    ]
    expected = [
        (
            (number, "noise", None, None)
            if hotspot is None
            else (
                number,
                "core" if is_core else "border",
                hotspot,
                hotspot_ids.count(hotspot),
            )
        )
        for number, is_core, hotspot in zip(pairs.numbers, core, hotspot_ids)
    ]
    assert_same_rows(nearness.find_hotspots(history), expected)


def test_spatiotemporal_clusters_match_brute_force(history, entries):
    pairs = PairwiseDistances(entries, dated=True)
    dates = {}
    cluster_ids = pairs.groups((pairs.metres <= 5000) & (pairs.days <= 7))
    for row, cluster in zip(pairs.rows, cluster_ids):
        dates.setdefault(cluster, []).append(row["timestamp"].date())
    expected = [
        (number, cluster, len(dates[cluster]), min(dates[cluster]), max(dates[cluster]))
        for number, cluster in zip(pairs.numbers, cluster_ids)
    ]
    assert_same_rows(nearness.find_spatiotemporal_clusters(history), expected)


def test_shared_lookups_match_brute_force(history, entries, cache, temperatures):
    uncached = [
        row for row in entries if (row["hexid"], row["timestamp"]) not in temperatures
    ]
    pairs = PairwiseDistances(uncached, dated=True)
    expected = []
    near = (pairs.metres <= 10_000) & (pairs.days == 0)
    is_leader = np.zeros(len(pairs.rows), bool)
    for i, number in enumerate(pairs.numbers):
        is_leader[i] = not (near[i] & is_leader).any()
        leader = (near[i] & is_leader).argmax()
        expected.append((number, pairs.numbers[leader], pairs.metres[i, leader]))
    assert_same_rows(nearness.find_shared_lookups(history, cache), expected)


def test_neighbour_density_is_within_tolerance(history, entries):
    pairs = PairwiseDistances(entries)
    estimates = sorted(collect_tuples(nearness.estimate_neighbour_density(history)))
    assert [number for number, _ in estimates] == pairs.numbers
    for (_, estimate), metres in zip(estimates, pairs.metres):
        assert (metres <= 9000).sum() - 1 <= estimate <= (metres <= 11_000).sum() - 1
