"""Test live crawling against fake sites via a stub transport. No network requests are made."""

import io
import json
import socket
from itertools import pairwise
from unittest.mock import Mock

import pytest

from sightline.operators.crawl import crawl, fetch_politely, build_visit_log
from sightline.plans.refresh import run_refresh
from sightline.plans.reports import scrape_sites
from sightline.sources.http import http_get
from sightline.sources.web import LiveWebClient
from tests.fake_network import FakeNetwork
from tests.support import DAY, assert_same_rows, collect_tuples


def listing_response(*hrefs):
    cells = "".join(f"<tr><td class=cs><a href='{href}'>x</a>" for href in hrefs)
    return 200, f"<table class=countytbl>{cells}</table>"


def county_response(*hrefs):
    return 200, "".join(
        f"<span class=reportcaption><a href='{h}'>x</a></span>" for h in hrefs
    )


def report_response(number):
    fields = (
        "<p><span class=field>MOON:</span> full<p><span class=field>URL:</span> none"
    )
    return 200, f"<span class=reportheader>Report # {number}</span>{fields}"


SITE = {
    "a.example/robots.txt": (200, "User-agent: *\nDisallow: /private"),
    "a.example/index.html": listing_response("s1", "s2", "s1#top"),
    "a.example/s1": listing_response("c1", "c2", "index.html"),
    "a.example/s2": listing_response("c1", "c3"),
    "a.example/c1": county_response(
        "r1", "private/r9", "down", "//b.example/r2", "//c.example/r4"
    ),
    "a.example/c2": county_response("r1", "r3", "s1"),
    "a.example/down": None,
    "c.example/robots.txt": (503, "busy"),
    **{f"example/r{number}": report_response(number) for number in (1, 2, 3, 4)},
}


@pytest.fixture
def network(tmp_path):
    return FakeNetwork(tmp_path, SITE)


@pytest.fixture
def start(spark):
    return spark.createDataFrame([("http://a.example/index.html",)] * 2, "url string")


def test_each_allowed_url_is_requested_once_across_multiple_actions(network, start):
    log_df = build_visit_log(crawl(LiveWebClient(network.transport, delay_ms=0), start))
    assert log_df.count() == 12
    assert_same_rows(
        log_df.where("outcome != 'ok'").select("url", "level", "outcome"),
        [
            *[
                ("http://a.example/c3", 2, "failed"),
                ("http://a.example/down", 3, "failed"),
            ],
            ("http://a.example/private/r9", 3, "forbidden"),
            ("http://c.example/r4", 3, "forbidden"),
        ],
    )
    allowed_urls = [
        url for (url,) in collect_tuples(log_df.where("outcome != 'forbidden'"), "url")
    ]
    robots_urls = [f"http://{host}.example/robots.txt" for host in "abc"]
    assert sorted(network.urls) == sorted(allowed_urls + robots_urls)


def test_scrape_in_test_mode_overwrites_output_and_keeps_unknown_labels(
    network, start, tmp_path
):
    output_dir = tmp_path / "landed"
    output_dir.mkdir()
    (output_dir / "part-old").write_text('{"report_number": "99"}\n')
    scraped_df = scrape_sites(
        LiveWebClient(network.transport, delay_ms=0), start, output_dir, test_mode=True
    )
    assert sorted(collect_tuples(scraped_df, "report_number")) == [(1,), (3,)]
    lines = [
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    actual = {
        (record["moon"], record["label:url"]) for record in map(json.loads, lines)
    }
    assert actual == {("full", "none")}


def test_crawl_follows_redirects_and_respects_robots_txt(spark, tmp_path):
    redirects = {
        "old.example/robots.txt": (301, "http://a.example/robots.txt"),
        "old.example/start": (301, "/hop"),
        "old.example/hop": (308, "http://a.example/index.html"),
        "a.example/r3": (302, "private/r3"),
        "a.example/down": (302, "down"),
    }
    network = FakeNetwork(tmp_path, SITE | redirects)
    start_urls = [("http://old.example/start",), ("http://old.example/private",)]
    client = LiveWebClient(network.transport, delay_ms=0)
    scraped_df = scrape_sites(
        client, spark.createDataFrame(start_urls, "url string"), tmp_path / "landed"
    )
    assert sorted(collect_tuples(scraped_df, "report_number")) == [(1,), (2,)]
    assert not any("private" in url for url in network.urls)
    assert network.urls.count("http://a.example/down") == 6


@pytest.mark.parametrize("site, finished", [({}, []), (SITE, ["reports.done"])])
def test_refresh_fails_on_unreadable_live_source(
    spark, start, tmp_path, site, finished
):
    with pytest.raises(OSError, match="download" if site else "start pages"):
        run_refresh(
            spark,
            tmp_path / "data",
            DAY,
            web=LiveWebClient(FakeNetwork(tmp_path, site).transport, delay_ms=0),
            start_urls=start,
            archives_path="http://a.example/map.kmz",
            download=FakeNetwork(tmp_path, {}, default=(200, b"busy")).transport,
            weather_service=None,
        )
    assert [marker.name for marker in tmp_path.glob("data/runs/*/*.done")] == finished


def test_requests_are_rate_limited_per_host(spark, network):
    rows = [
        (f"http://{h}.example/r{n}", f"{h}.example") for h in "ab" for n in (1, 2, 3)
    ]
    urls_df = spark.createDataFrame(rows, "url string, host string")
    fetched_df = fetch_politely(LiveWebClient(network.transport), urls_df)
    actual = sorted(collect_tuples(fetched_df, "earliest_ms", "status"))
    assert actual == sorted([(0, 200), (250, 200), (500, 200)] * 2)
    for host in ("a.example", "b.example"):
        request_times = [time for url, time in network.requests if host in url]
        assert len(request_times) == 4
        assert all(
            later - earlier >= 0.25 for earlier, later in pairwise(request_times)
        )


@pytest.mark.parametrize(
    "reply, answer",
    [
        (
            b"200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\ncaf\xe9",
            (200, "café"),
        ),
        (b"404 Not Found\r\n\r\ngone", (404, "gone")),
        (b"302 Found\r\nLocation: /private\r\n\r\n", (302, "/private")),
    ],
)
def test_http_get_makes_one_request_and_returns_any_status(monkeypatch, reply, answer):
    connection = Mock(makefile=Mock(return_value=io.BytesIO(b"HTTP/1.0 " + reply)))
    monkeypatch.setattr(socket, "create_connection", Mock(return_value=connection))
    monkeypatch.setenv("no_proxy", "*")
    assert http_get("http://a.example/é x?id=1") == answer
    [send_call] = connection.sendall.call_args_list
    assert send_call.args[0].startswith(b"GET /%C3%A9%20x?id=1 HTTP/1.1")


def test_http_get_rejects_file_urls():
    with pytest.raises(OSError, match="only http"):
        http_get("file:///etc/hostname")
