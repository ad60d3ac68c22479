"""Test the analytics on small synthetic inputs against hand-computed results."""

import json
import math
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from sightline.analytics import (
    cells,
    conditions,
    dates,
    places,
    revisions,
    search,
    sites,
)
from sightline.operators.lookups import find_unused_keys
from tests.support import (
    CELL,
    DAY,
    NOON,
    assert_same_rows,
    entry,
    report,
    collect_tuples,
    table,
)

# Length of one degree of great-circle arc, assuming an Earth radius of 6,371.0088 km.
KM_PER_DEGREE = 111.195


def june_datetime(day: int) -> datetime:
    return datetime(2023, 6, day)


def make_cache_row(hexid: str, timestamp: datetime = NOON, **measures) -> dict:
    data = json.dumps({"days": [measures]}) if measures else None
    return {"hexid": hexid, "timestamp": timestamp, "date_pulled": DAY, "data": data}


@pytest.fixture
def history(spark):
    return partial(table, spark, "report_history")


@pytest.fixture
def scraped(history):
    return lambda rows: history(rows).selectExpr("*", "0 AS line_id")


@pytest.fixture
def entries(spark):
    return partial(table, spark, "geocoded_history")


@pytest.fixture
def cache(spark):
    return partial(table, spark, "weather_cache")


def test_change_feed(history, scraped):
    new_rows = [
        report(2, observed="late", pulled_datetime=datetime(2023, 5, 1)),
        report(3, pulled_datetime=june_datetime(2)),
        report(4, state=None, observed="more"),
        report(5),
    ]
    assert_same_rows(
        revisions.build_change_feed(
            history(map(report, [1, 2, 3, 4, None])), scraped(new_rows)
        ),
        [
            *[(1, "kept", None, 0), (2, "stale", None, 0), (3, "confirmed", None, 0)],
            *[(4, "updated", "observed,state", 1), (5, "inserted", None, 0)],
        ],
    )


def test_version_timeline(history, scraped):
    texts = enumerate("aaba", start=1)
    scrapes = [
        report(1, observed=text, pulled_datetime=june_datetime(day))
        for day, text in texts
    ]
    assert_same_rows(
        revisions.build_version_timeline(
            history(scrapes[:2]), scraped(scrapes[1:])
        ).drop("report_class"),
        [
            (1, 1, june_datetime(1), june_datetime(3), 2, "a"),
            (1, 2, june_datetime(3), june_datetime(4), 1, "b"),
            (1, 3, june_datetime(4), None, 1, "a"),
        ],
    )


def test_page_events(spark):
    responses = zip([404, 200, 500, 200, 200, 410, 404, 200], "-a-ab--b")
    fetches = (
        {
            "fetch_id": n,
            "url": "u",
            "fetched_at": june_datetime(n + 1),
            "status": status,
            "html": html,
        }
        for n, (status, html) in enumerate(responses)
    )
    assert_same_rows(
        sites.detect_page_events(table(spark, "site_pages", fetches)).select(
            "fetch_id", "event"
        ),
        [(1, "appeared"), (4, "changed"), (5, "vanished"), (7, "returned")],
    )


def test_moved_entries(entries, cache):
    new_rows = [
        entry(1, 46.0, hexid="north"),
        entry(2, timestamp=NOON - timedelta(days=3)),
        entry(3, title="renamed"),
        entry(4, 0.0, extraction_date=DAY - timedelta(days=1)),
        entry(5),
    ]
    existing_df = entries(map(entry, range(1, 5)))
    moved_df = revisions.find_moved_entries(
        existing_df, entries(new_rows), cache([make_cache_row("north")])
    )
    assert sorted(collect_tuples(moved_df)) == [
        (1, pytest.approx(KM_PER_DEGREE * 1000, abs=1), True, 0, False),
        (2, 0, False, -3, True),
    ]


def test_density_pyramid(entries):
    sibling = entry(
        3, hexid="8a2a1072b597fff", classification=None, timestamp=june_datetime(1)
    )
    rows = [entry(1), entry(2), sibling, entry(4, hexid="none")]
    assert collect_tuples(cells.density_pyramid(entries(rows), [7])) == [
        (7, "872a1072bffffff", 3, 2, 2, NOON.date(), date(2023, 6, 1))
    ]


def test_source_reconciliation(history, entries):
    reports_df = history([report(1, year="about 1998"), report(2)])
    assert_same_rows(
        places.reconcile_sources(reports_df, entries([entry(1), entry(3)])),
        [
            (1, "both", "Class B", "Class A", True, 3),
            (2, "reports", "Class B", None, None, None),
            (3, "map", None, "Class A", None, None),
        ],
    )


def test_free_text_date_parsing(history):
    cases = {
        ("about 1998", "Oct.", "14th"): (1998, 10, date(1998, 10, 14), "day"),
        ("1998", "october", "10/15/1998"): (1998, 10, date(1998, 10, 15), "day"),
        ("1999", "February", "29"): (1999, 2, None, "month"),
        ("1970-1971", "late fall", "3"): (1970, None, None, "year"),
        ("'98", "May", "3"): (None, 5, None, "none"),
    }
    reports_df = history(
        report(1, year=year, month=month, date=day) for year, month, day in cases
    )
    assert_same_rows(
        dates.parse_sighting_dates(reports_df).drop("report_number"), cases.values()
    )


def test_counts_by_place(history):
    reports = [
        *[report(1), report(1), report(2, report_class="Class A")],
        *[report(3, county="Oak", report_class="odd"), report(4, state="South")],
    ]
    assert_same_rows(
        places.count_by_place(history(reports)),
        [
            ("all", None, None, 4, 1, 2, 0, 1, 1),
            ("state", "North", None, 3, 1, 1, 0, 1, 1),
            ("state", "South", None, 1, 0, 1, 0, 0, 2),
            ("county", "North", "Pine", 2, 1, 1, 0, 0, 1),
            ("county", "North", "Oak", 1, 0, 0, 0, 1, 2),
            ("county", "South", "Pine", 1, 0, 1, 0, 0, 1),
        ],
    )


def test_yearly_trend(history, entries):
    years = [2000, 2000, 2002, 2005]
    entry_rows = [
        entry(n, timestamp=NOON.replace(year)) for n, year in enumerate(years)
    ]
    assert_same_rows(
        places.compute_yearly_trend(
            history(map(report, range(4))), entries(entry_rows)
        ).drop("state"),
        [
            *[(2000, 2, None, 2.0, 2), (2001, 0, -2, 1.0, 2), (2002, 1, 1, 1.0, 3)],
            *[(2003, 0, -1, 0.75, 3), (2004, 0, 0, 0.6, 3), (2005, 1, 1, 0.4, 4)],
        ],
    )


def test_outlier_detection_and_repair(history, entries):
    latitude, longitude = 40.689167, -74.044444
    outlier_rows = [entry(4, latitude + 1, longitude), entry(5, -latitude, longitude)]
    points_df = entries(
        [entry(n, latitude, longitude) for n in range(4)] + outlier_rows
    )
    outliers_df = places.find_county_outliers(history(map(report, range(6))), points_df)
    assert sorted(collect_tuples(outliers_df.drop("state", "county"))) == [
        (4, latitude, longitude, pytest.approx(KM_PER_DEGREE, abs=0.001)),
        (5, latitude, longitude, pytest.approx(2 * latitude * KM_PER_DEGREE, abs=0.1)),
    ]
    expected_repairs = [(5, "latitude_sign", latitude, longitude, CELL, 0.0)]
    assert_same_rows(
        places.repair_flipped_coordinates(outliers_df, points_df), expected_repairs
    )


def test_imputed_positions(history, entries):
    towns = ["Elm", " ELM", "Ash", "elm", "Fir"]
    reports = [report(n, nearest_town=town) for n, town in enumerate(towns)]
    reports.append(report(5, county="Oak"))
    geocoded_rows = [entry(0, 10.0, 1.0), entry(1, 12.0, 2.0), entry(2, 50.0, 9.0)]
    assert_same_rows(
        places.impute_positions(history(reports), entries(geocoded_rows)),
        [
            (3, "town", 2, 11.0, 1.5),
            (4, "county", 3, 12.0, 2.0),
            (5, "none", 0, None, None),
        ],
    )


def test_weather_coverage(entries, cache):
    sightings = [entry(n, hexid=cell) for n, cell in enumerate("aabcc")]
    sightings.append(entry(9, timestamp=None))
    assert_same_rows(
        conditions.cache_coverage_by_year(
            entries(sightings),
            cache([make_cache_row("a", temp=1), make_cache_row("b")]),
        ),
        [(2001, 5, 2, 1, 2, 1, 0.4), (None, 1, 0, 0, 1, 0, 0.0)],
    )


def test_moon_phases(entries, cache):
    phases = {"a": 0.03, "b": 0.97, "c": 0.5, "d": 0.0625, "e": 1.5}
    sightings_df = entries(entry(n, hexid=cell) for n, cell in enumerate(phases))
    cache_df = cache(
        make_cache_row(cell, moonphase=phase) for cell, phase in phases.items()
    )
    result_df = conditions.count_by_moon_phase(sightings_df, cache_df)
    counts = [2, 1, 0, 0, 1, 0, 0, 0]
    assert_same_rows(
        result_df, [("Class A", n, count, count / 4) for n, count in enumerate(counts)]
    )


def test_seasonal_weather(history, entries, cache):
    cache_rows = [
        make_cache_row(
            "a", temp=40, humidity=80, cloudcover=10, tempmin=30, tempmax=50, precip=0.2
        ),
        make_cache_row("b", temp=70, cloudcover=40, tempmin=55, tempmax=85, precip=0),
    ]
    sightings_df = entries(entry(n, hexid=cell) for n, cell in enumerate("aabc"))
    assert_same_rows(
        conditions.summarize_seasonal_weather(
            history(map(report, range(4))), sightings_df, cache(cache_rows)
        ),
        [("North", "Fall", 3, 50.0, 80.0, 20.0, 30.0, 85.0, 2 / 3)],
    )


def test_search_bm25_scores(history):
    texts = ["Howl, howl!", "a howl at night", "three wet tracks"]
    reports_df = history(report(n, observed=text) for n, text in enumerate(texts))
    # The term appears in 2 of 3 reports, which are 2 and 4 tokens long (the average length is 3).
    idf = math.log(1 + 1.5 / 2.5)
    assert_same_rows(
        search.search_reports(reports_df, ["howl"]),
        [("howl", 1, 0, idf * 4.4 / 2.9), ("howl", 2, 1, idf * 2.2 / 2.5)],
    )


def test_unused_cache_keys(entries, cache):
    after_noon = NOON + timedelta(seconds=1)
    sightings_df = entries(entry(n, hexid=cell) for n, cell in enumerate("abb"))
    cache_df = cache(
        [
            make_cache_row("a"),
            make_cache_row("b", after_noon),
            make_cache_row("c"),
            make_cache_row("c"),
        ]
    )
    assert_same_rows(
        find_unused_keys(sightings_df, cache_df), [("b", after_noon, 2), ("c", NOON, 0)]
    )
