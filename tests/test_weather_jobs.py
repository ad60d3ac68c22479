"""Tests for weather cache updates and API quota usage. The API key is a dummy value."""

from datetime import UTC, date, datetime, timedelta

import pytest

from sightline.operators.lookups import build_request_plan
from sightline.plans.weather import WeatherCacheUpdater, repair_cache
from sightline.schemas import WEATHER_CACHE
from sightline.sources.csv_files import read_csv
from sightline.sources.data_folder import DataFolder
from sightline.sources.weather_service import LiveWeather
from tests.fake_network import FakeNetwork
from tests.support import (
    CELL,
    DAY,
    NOON,
    assert_same_rows,
    entry,
    collect_tuples,
    table,
    write_table,
)

API_KEY = "made-up-key"
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))


def noon_on_day(day: int) -> datetime:
    return NOON.replace(day=day)


@pytest.fixture
def network(tmp_path):
    return FakeNetwork(
        tmp_path, {"07-01T": (404, "none"), "07-02T": None}, default=(200, "{}")
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    days = [1, 2, 3, 3, 4, 5]
    entries = [entry(n, timestamp=noon_on_day(day)) for n, day in enumerate(days)]
    write_table(
        tmp_path / "seed", "geocoded_history", [*entries, entry(9, timestamp=None)]
    )
    return DataFolder(spark, tmp_path / "data", tmp_path / "seed")


@pytest.fixture
def start_filler(warehouse, network):
    service = LiveWeather(
        "https://weather.example/timeline", API_KEY, network.transport
    )
    return lambda: WeatherCacheUpdater(warehouse, service, limit=2)


def get_requested_days(network) -> list[int]:
    return sorted(int(url.partition("2001-07-")[2][:2]) for url in network.urls)


def test_refresh_respects_budget_and_retries_only_calls_without_response(
    start_filler, network
):
    first_run = start_filler().refresh(MONDAY)
    assert (first_run.calls, first_run.budget_reached, get_requested_days(network)) == (
        3,
        True,
        [1, 2, 3],
    )
    assert_same_rows(
        first_run.cache,
        [(CELL, noon_on_day(1), MONDAY, None), (CELL, noon_on_day(3), MONDAY, "{}")],
    )
    assert min(network.urls) == (
        "https://weather.example/timeline/40.689422,-74.044431/2001-07-01T12:00:00"
        f"?include=days&key={API_KEY}"
    )
    start_filler().refresh(TUESDAY)
    last_run = start_filler().refresh(WEDNESDAY)
    assert (last_run.calls, last_run.budget_reached, last_run.cache.count()) == (
        1,
        False,
        4,
    )
    assert get_requested_days(network) == [1, 2, 2, 2, 3, 4, 5]
    assert API_KEY not in str(collect_tuples(start_filler().call_log.read()))


@pytest.mark.parametrize(
    "restart, asked", [(MONDAY, [1, 2, 3]), (TUESDAY, [1, 2, 2, 3, 4, 5])]
)
def test_refresh_interrupted_before_publish_does_not_repeat_completed_calls(
    start_filler, warehouse, network, restart, asked
):
    start_filler().collect_answers(MONDAY)
    assert warehouse.current("weather_cache").count() == 0
    cache = start_filler().refresh(restart).cache
    assert get_requested_days(network) == asked
    assert (CELL, noon_on_day(3), MONDAY, "{}") in collect_tuples(cache)


def test_retryable_statuses_are_not_cached_as_failures(warehouse, network):
    service = LiveWeather(
        "https://weather.example", API_KEY, network.transport, retry_statuses=[404]
    )
    cache = WeatherCacheUpdater(warehouse, service, limit=2).refresh(MONDAY).cache
    assert collect_tuples(cache, "timestamp") == [(noon_on_day(3),)]


def test_refresh_makes_no_calls_when_all_keys_are_cached(
    start_filler, network, tmp_path
):
    cached_rows = (
        {"hexid": CELL, "timestamp": noon_on_day(day), "date_pulled": DAY}
        for day in range(1, 6)
    )
    write_table(tmp_path / "seed", "weather_cache", cached_rows)
    assert start_filler().refresh(MONDAY).calls == 0
    assert network.urls == []


def test_live_backfill_does_not_use_quota_of_future_days(start_filler, network):
    start_filler().backfill(datetime.now(UTC).date() + timedelta(days=2))
    assert network.urls == []


@pytest.mark.parametrize("days_ago, refreshed", [(30, False), (0, False), (0, True)])
def test_live_backfill_respects_daily_budget_without_skipping_keys(
    start_filler, network, monkeypatch, days_ago, refreshed
):
    start_date = MONDAY - timedelta(days_ago)
    monkeypatch.setattr(LiveWeather, "today", lambda _: MONDAY)
    if refreshed:
        start_filler().refresh(MONDAY)
    for _ in range(2):
        calls = start_filler().backfill(start_date).orderBy("timestamp")
        assert get_requested_days(network) == [1, 2, 3]
        assert start_filler().call_log.read().count() == 3
        assert collect_tuples(calls, "date_pulled", "outcome") == [
            *[(MONDAY, "failed"), (MONDAY, "unreachable"), (MONDAY, "stored")],
            *[(TUESDAY, "scheduled")] * 2,
        ]
    monkeypatch.setattr(LiveWeather, "today", lambda _: WEDNESDAY)
    assert start_filler().backfill(start_date).where("outcome = 'stored'").count() == 3
    assert get_requested_days(network) == [1, 2, 3, 4, 5]


def test_subsequent_refreshes_write_only_new_responses(
    spark, start_filler, warehouse, tmp_path
):
    def list_part_files():
        return {
            file
            for file in tmp_path.rglob("part-*")
            if "weather_calls" not in str(file)
        }

    start_filler().refresh(MONDAY)
    cached_rows = collect_tuples(start_filler().refresh(TUESDAY).cache)
    assert (
        warehouse.versions("weather_cache").numbers() == [0] and len(cached_rows) == 4
    )
    assert_same_rows(
        read_csv(spark, warehouse.csv_path("weather_cache"), WEATHER_CACHE), cached_rows
    )
    files_before = list_part_files()
    assert_same_rows(start_filler().refresh(WEDNESDAY).cache, cached_rows)
    assert list_part_files() == files_before


def test_request_urls_use_plain_decimals_and_skip_invalid_cells(spark):
    entries = table(
        spark,
        "geocoded_history",
        [entry(1, hexid="8f754e64992d6d8"), entry(2, hexid="x")],
    )
    plan = build_request_plan(entries, table(spark, "weather_cache", []), limit=1)
    url = "https://weather.example/timeline/0.000002,0.000002/2001-07-04T12:00:00?include=days"
    assert collect_tuples(plan, "call_no", "url", "budget_reached") == [
        (1, url, True),
        (2, None, True),
    ]


def test_repair_cache_replaces_recovered_rows_evicts_retryable_rows_and_keeps_others(
    spark, tmp_path
):
    def make_row(hexid, **columns):
        return {
            "hexid": hexid,
            "timestamp": NOON,
            "date_pulled": DAY,
            "called_at": NOON,
        } | columns

    failed_hexids = ["healed", "healed", "gap", "retry", None]
    write_table(
        tmp_path,
        "weather_cache",
        [*map(make_row, failed_hexids), *[make_row("fine", data="old")] * 2],
    )
    responses = [
        make_row(hexid, response_id=n, status=status, body=f"body {n}")
        for n, (hexid, status) in enumerate(
            [
                ("healed", 500),
                ("healed", 200),
                ("healed", 200),
                ("gap", 400),
                ("fine", 200),
            ]
        )
    ]
    warehouse = DataFolder(spark, tmp_path / "data", tmp_path)
    repair_cache(warehouse, table(spark, "weather_responses", responses))
    assert_same_rows(
        warehouse.current("weather_cache").select("hexid", "data"),
        [
            ("healed", "body 1"),
            ("gap", None),
            (None, None),
            ("fine", "old"),
            ("fine", "old"),
        ],
    )
