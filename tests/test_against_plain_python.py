"""Compare the page and map parsing queries against row-by-row Python reference implementations."""

from datetime import date
from urllib.parse import urlsplit

import pytest

from sightline.queries import (
    maps,
    pages,
    reports,
    streams,
    warehouse,
    warehouse_sql,
    weather_sql,
)
from sightline.schemas import (
    MAP_ENTRIES,
    REPORT_CONTENT_COLUMNS,
    REPORTS,
    WEATHER_CACHE,
)
from tests import plain_maps, plain_sites
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    run_sql,
    write_table,
)


@pytest.fixture
def fetches(tables):
    return read_rows(tables, "site_pages")


@pytest.fixture
def robots(tables):
    return read_rows(tables, "robots_files")


def values(rows):
    return [tuple(row.values()) for row in rows]


def reference_upsert(existing, new, key, order_by, columns):
    def sort_key(row):
        return [
            (row.get(name) is not None, row.get(name)) for name in (*order_by, *columns)
        ]

    candidates = sorted(
        [*existing, *(row | {"is_new": True} for row in new)], key=sort_key
    )
    latest_by_key = {row[key]: row for row in candidates}
    return [{name: row[name] for name in columns} for row in latest_by_key.values()]


def reference_ingest_reports(existing, fetches, robots):
    order_by = ("pulled_datetime", "is_new", "url")
    return reference_upsert(
        existing,
        plain_sites.scrape_records(fetches, robots),
        "report_number",
        order_by,
        REPORTS.names,
    )


def reference_ingest_entries(spark, existing, tables):
    new = plain_maps.parse_entries(
        spark, plain_maps.extract_documents(read_rows(tables, "map_archives"))
    )
    return reference_upsert(
        existing, new, "number", ("extraction_date", "is_new"), MAP_ENTRIES.names
    )


def get_latest_links(fetches):
    return {
        url: {target for target, _ in plain_sites.parse_page(fetch).links(url)}
        for url, fetch in plain_sites.latest_by_url(fetches).items()
    }


def test_extract_links(spark, tables, fetches):
    expected = [
        (fetch["fetch_id"], pos, *link)
        for fetch in fetches
        for pos, link in enumerate(plain_sites.parse_page(fetch).links(fetch["url"]))
    ]
    assert_same_rows(pages.extract_links(spark, tables), expected)


def test_extract_labeled_fields(spark, tables, fetches):
    expected = [
        (fetch["fetch_id"], *field)
        for fetch in fetches
        for field in plain_sites.parse_page(fetch).fields().items()
    ]
    assert_same_rows(pages.extract_labeled_fields(spark, tables), expected)


def test_parse_report_pages_batch_and_streaming(spark, tables, fetches):
    records = [
        (fetch, record)
        for fetch in fetches
        if (record := plain_sites.parse_report_record(fetch))
    ]
    expected = [(fetch["fetch_id"], *record.values()) for fetch, record in records]
    assert_same_rows(pages.parse_report_pages(spark, tables), expected)
    contents = {
        (fetch["url"], *map(record.get, REPORT_CONTENT_COLUMNS))
        for fetch, record in records
    }
    assert_same_rows(streams.stream_scrape_pages(spark, tables), contents)


def test_crawl_levels(spark, tables, fetches, robots):
    expected = [
        (url, level, outcome, fetch and fetch["fetch_id"])
        for url, (level, outcome, fetch) in plain_sites.simulate_crawl(
            fetches, robots
        ).items()
    ]
    assert_same_rows(pages.crawl_levels(spark, tables), expected)


@pytest.mark.parametrize("query", [pages.scrape_site, pages.scrape_test_run])
def test_scraping(spark, tables, fetches, robots, query):
    expected = plain_sites.scrape_records(
        fetches, robots, test_mode=query is pages.scrape_test_run
    )
    assert expected
    assert_same_rows(query(spark, tables), values(expected))


def test_polite_fetch(spark, tables, fetches, robots):
    expected, delay_by_host = [], {}
    for url, fetch in sorted(plain_sites.latest_by_url(fetches).items()):
        host = fetch["host"]
        if plain_sites.is_allowed(url, robots):
            delay_by_host[host] = delay_by_host.get(host, -250) + 250
            expected.append(
                (url, host, True, delay_by_host[host], fetch["status"], fetch["html"])
            )
        else:
            expected.append((url, host, False, None, None, None))
    assert_same_rows(pages.polite_fetch(spark, tables), expected)


def test_dead_link_audit(spark, tables, fetches):
    latest = plain_sites.latest_by_url(fetches)
    links = get_latest_links(fetches)
    hosts = {fetch["host"] for fetch in fetches}
    expected = []
    for target in set().union(*links.values()):
        status = latest.get(target, {}).get("status")
        if status != 200 and urlsplit(target).hostname in hosts:
            problem = "gone" if status in (404, 410) else "error"
            sources = [url for url in links if target in links[url]]
            problem = problem if target in latest else "never_fetched"
            expected.append((target, problem, status, len(sources), min(sources)))
    assert_same_rows(pages.dead_link_audit(spark, tables), expected)


def test_site_reachability(spark, tables, fetches):
    links = get_latest_links(fetches)
    visited = {url: (0, None) for url in links if url.endswith("/index.html")}
    for depth in range(len(links)):
        for url in sorted(url for url in visited if visited[url][0] == depth):
            for target in links.get(url, ()):
                visited.setdefault(target, (depth + 1, url))
    expected = [(url, *visited.get(url, (None, None))) for url in links]
    assert_same_rows(pages.site_reachability(spark, tables), expected)


def test_ingest_reports(spark, tables, fetches, robots):
    expected = reference_ingest_reports(
        read_rows(tables, "report_history"), fetches, robots
    )
    assert_same_rows(reports.ingest_reports(spark, tables), values(expected))


def test_archive_member_scan(spark, tables):
    expected = []
    for archive in read_rows(tables, "map_archives"):
        members = plain_maps.read_zip_members(archive["content"])
        if members is None:
            expected.append((archive["archive_id"], 0, None, None, None, False))
        for pos, (name, content) in enumerate(members or ()):
            text = content.decode() if name.endswith(".kml") else None
            expected.append(
                (archive["archive_id"], pos, name, len(content), text, True)
            )
    assert_same_rows(maps.archive_member_scan(spark, tables), expected)


def test_kml_placemark_scan(spark, tables):
    expected = []
    for document in read_rows(tables, "map_documents"):
        for pos, placemark in enumerate(
            plain_maps.parse_placemarks(document["kml"]) or ()
        ):
            title, classification, timestamp, *raw_coords = (
                next(iter(placemark[tag]), None)
                for tag in ("b", "a", "when", "latitude", "longitude")
            )
            texts = (
                title and title.strip(),
                classification,
                timestamp and timestamp.strip(),
            )
            number = plain_maps.number_in(title)
            coords = map(plain_maps.decimal, raw_coords)
            expected.append((document["document_id"], pos, number, *texts, *coords))
    assert_same_rows(maps.kml_placemark_scan(spark, tables), expected)


def test_document_validation_and_geocoding(spark, tables):
    documents = read_rows(tables, "map_documents")
    expected = [
        (document["document_id"], *(list(map(len, field_lists)) or [None] * 5), status)
        for document in documents
        for status, field_lists in [plain_maps.validate(document["kml"])]
    ]
    assert_same_rows(maps.check_map_documents(spark, tables), expected)
    entries = plain_maps.parse_entries(spark, documents)
    assert_same_rows(maps.geocode_placemarks(spark, tables), values(entries))


def test_recovers_entries_from_invalid_documents(spark, given_tables):
    expected = [
        (document["document_id"], pos, number, latitude)
        for document in read_rows(given_tables, "map_documents")
        if plain_maps.validate(document["kml"])[0] != "ok"
        for pos, placemark in enumerate(
            plain_maps.parse_placemarks(document["kml"]) or ()
        )
        if all(placemark[tag] for tag in ("b", "a", "when", "latitude", "longitude"))
        if (number := plain_maps.number_in(placemark["b"][0])) is not None
        if (latitude := plain_maps.decimal(placemark["latitude"][0])) is not None
    ]
    recovered_df = maps.salvage_map_entries(spark, given_tables)
    assert expected
    assert_same_rows(
        recovered_df.select("document_id", "pos", "number", "latitude"), expected
    )


@pytest.mark.parametrize(
    "query", [maps.ingest_map_archives, streams.stream_map_archives]
)
def test_ingest_map_archives(spark, tables, query):
    expected = reference_ingest_entries(
        spark, read_rows(tables, "geocoded_history"), tables
    )
    assert_same_rows(query(spark, tables), values(expected))


@pytest.mark.parametrize("query", [warehouse.full_run, warehouse.first_run])
def test_end_to_end_refresh(spark, tables, fetches, robots, tmp_path, query):
    def read_existing(name):
        return read_rows(tables, name) if query is warehouse.full_run else []

    history = reference_ingest_reports(read_existing("report_history"), fetches, robots)
    write_table(tmp_path, "report_history", history)
    entries = reference_ingest_entries(spark, read_existing("geocoded_history"), tables)
    write_table(tmp_path, "geocoded_history", entries)
    write_table(tmp_path, "weather_responses", read_rows(tables, "weather_responses"))
    write_table(tmp_path, "weather_cache", read_existing("weather_cache"))
    _, cache = run_sql(tmp_path, weather_sql.REFRESHED_CACHE)
    assert any(row[2] == date(2024, 3, 1) for row in cache)
    write_table(
        tmp_path,
        "weather_cache",
        (dict(zip(WEATHER_CACHE.names, row)) for row in cache),
    )
    assert_matches_sql(query(spark, tables), tmp_path, warehouse_sql.SIGHTINGS)
