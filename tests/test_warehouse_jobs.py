"""Tests for builds with quality checks, quarantine, incremental updates and resumable refreshes."""

import json
from datetime import date

import pytest

from sightline.cli import main
from sightline.operators import skew
from sightline.operators.checks import NotNull, load_checks
from sightline.operators.enrich import build_weighted_sightings
from sightline.operators.quality import run_checks
from sightline.operators.weather import DAY_KEYS
from sightline.plans.refresh import run_refresh
from sightline.plans.warehouse import (
    build_with_checks,
    publish_screened,
    publish_sightings,
    update_sightings,
)
from sightline.queries.inputs import RUN_DATE, load_recorded_weather, load_recorded_web
from sightline.queries.warehouse import full_run
from sightline.schemas import SIGHTINGS, WEATHER_KEY
from sightline.sources.csv_files import read_csv, write_csv
from sightline.sources.data_folder import DataFolder
from sightline.sources.tables import load, table_path
from tests.support import (
    CELL,
    DAY,
    SPARK_JOB_ERRORS,
    NOON,
    assert_same_rows,
    entry,
    report,
    collect_tuples,
    table,
    write_table,
)


def make_cache_row(hexid=CELL, **measures):
    data = json.dumps({"days": [dict.fromkeys(DAY_KEYS.values(), 1) | measures]})
    return {"hexid": hexid, "timestamp": NOON, "date_pulled": DAY, "data": data}


@pytest.fixture
def warehouse(spark, tmp_path):
    return DataFolder(spark, tmp_path / "data")


def write_source_tables(warehouse, **tables):
    for name, rows in tables.items():
        write_csv(table(warehouse.spark, name, rows), warehouse.csv_path(name))


def read_published_rows(warehouse):
    enriched_df = read_csv(
        warehouse.spark, warehouse.csv_path("reports_enriched"), SIGHTINGS
    )
    return sorted(
        collect_tuples(enriched_df, "number", "date", "classification", "humidity")
    )


def test_failed_check_blocks_only_downstream_tables(spark, warehouse):
    reports = [report(1, date="4th"), report(2, date="late fall")]
    write_source_tables(
        warehouse,
        report_history=reports,
        geocoded_history=[entry(1), entry(3, timestamp=NOON.replace(second=1))],
        weather_cache=[make_cache_row()],
    )
    expected_rows = [
        (1, "2001-07-04", "Class B", 1),
        (2, "late fall", "Class B", None),
        (3, "2001-07-04", "Class A", None),
    ]
    assert build_with_checks(spark, warehouse.path).passed
    assert read_published_rows(warehouse) == expected_rows
    assert (
        spark.sql("SELECT * FROM reports_enriched JOIN weather USING (hexid)").count()
        == 2
    )

    write_source_tables(warehouse, weather_cache=[make_cache_row(humidity=101)])
    build = build_with_checks(spark, warehouse.path)
    assert not build.passed
    assert set(collect_tuples(build.checks.where("blocked"), "table_name")) == {
        ("reports_enriched",)
    }
    assert collect_tuples(warehouse.current("weather"), "humidity") == [(101,)]
    assert read_published_rows(warehouse) == expected_rows


def test_uses_corrected_csv_source_and_ignores_stale_csv(spark, warehouse):
    warehouse.publish(
        "report_history", table(spark, "report_history", [report(1, season="?")])
    )
    assert not build_with_checks(spark, warehouse.path).passed
    write_source_tables(warehouse, report_history=[report(1), report(2)])
    assert build_with_checks(spark, warehouse.path).passed
    assert len(read_published_rows(warehouse)) == 2

    warehouse.store("report_history", table(spark, "report_history", [report(3)]))
    assert collect_tuples(warehouse.current("report_history"), "report_number") == [
        (3,)
    ]


def test_strict_build_fails_on_non_numeric_measure(spark, warehouse):
    write_source_tables(warehouse, weather_cache=[make_cache_row(uvindex="high")])
    with pytest.raises(SPARK_JOB_ERRORS, match="non_numeric_measure"):
        main(["build", warehouse.path, "--strict"])
    assert warehouse.versions("weather").numbers() == []


def test_checks_avoid_row_explosion_on_many_to_many_join(spark, tmp_path):
    write_table(tmp_path, "geocoded_history", map(entry, range(100_000)))
    write_table(
        tmp_path, "weather_cache", [make_cache_row() | {"data": "{}"}] * 100_000
    )
    checks = build_with_checks(spark, tmp_path / "data", seed_folder=tmp_path).checks
    enriched_checks = checks.where("table_name = 'reports_enriched'")
    assert dict(collect_tuples(enriched_checks, "check_name", "failures")) == {
        "not_null": 0,
        "unique": 100_000,
    }


@pytest.fixture
def searched_keys(monkeypatch):
    """Record the key columns of every hot-key detection call, each of which costs a scan."""
    recorded_keys = []
    original_hot_keys = skew.hot_keys

    def spy_hot_keys(df, keys):
        recorded_keys.append(list(keys))
        return original_hot_keys(df, keys)

    monkeypatch.setattr(skew, "hot_keys", spy_hot_keys)
    return recorded_keys


def test_refresh_scans_for_hot_keys_once_per_weather_join_side_and_skips_merged_reports(
    spark, rough_tables, as_if_large, searched_keys
):
    full_run(spark, rough_tables)
    assert searched_keys.count(WEATHER_KEY) == 2
    assert ["number"] not in searched_keys


def test_weighted_sightings_skip_weather_scan_when_keys_are_unique(spark, tmp_path):
    write_table(tmp_path, "weather", [{"hexid": CELL, "timestamp": NOON}])
    reports = table(spark, "report_history", [report(1)])
    entries = table(spark, "geocoded_history", [entry(2)])
    weather = load(spark, tmp_path, "weather")
    weighted_df = build_weighted_sightings(
        reports, entries, weather, ["number"], weather_repeats=False
    )
    assert weighted_df.inputFiles() == []
    assert_same_rows(weighted_df, [(1, 1), (2, 1)])


@pytest.mark.parametrize("more_checks", [[], [NotNull("humidity")]])
def test_keyed_and_unkeyed_sources_produce_same_checks_and_rows(
    spark, tmp_path, more_checks
):
    suite = load_checks()
    suite["reports_enriched"] += more_checks
    sources = {
        "report_history": [report(1), report(2, observed=""), report(None)],
        "geocoded_history": [entry(1), entry(1), entry(3, hexid=None), entry(None)],
        "weather_cache": [
            make_cache_row(),
            make_cache_row(None),
            make_cache_row("failed") | {"data": None},
        ],
    }

    def run_build(keyed):
        warehouse = DataFolder(spark, tmp_path / str(keyed))
        for name, rows in sources.items():
            warehouse.publish(
                name, table(spark, name, rows), keyed and name != "geocoded_history"
            )
        return build_with_checks(spark, warehouse.path, suite)

    keyed_build = run_build(True)
    unkeyed_build = run_build(False)
    assert_same_rows(keyed_build.checks, collect_tuples(unkeyed_build.checks))
    assert_same_rows(keyed_build.sightings, collect_tuples(unkeyed_build.sightings))


def test_duplicates_added_to_keyed_source_fail_enriched_unique_check(spark, warehouse):
    warehouse.publish(
        "weather_cache", table(spark, "weather_cache", [make_cache_row()]), keyed=True
    )
    write_source_tables(
        warehouse,
        geocoded_history=[entry(1)],
        weather_cache=[make_cache_row(), make_cache_row()],
    )
    enriched_checks = build_with_checks(spark, warehouse.path).checks.where(
        "table_name = 'reports_enriched'"
    )
    assert dict(collect_tuples(enriched_checks, "check_name", "failures")) == {
        "not_null": 0,
        "unique": 1,
    }


def test_empty_tables_pass_every_check(spark, warehouse):
    build = build_with_checks(spark, warehouse.path)
    assert build.passed
    assert (
        collect_tuples(build.checks, "failures", "passed", "blocked")
        == [(0, True, False)] * 47
    )


def test_runs_checks_loaded_from_toml_file(spark, tmp_path):
    (tmp_path / "checks.toml").write_text("""
        [t]
        unique = ["nothing"]
        unique_combination = [["nothing", "one"]]
        accepted_values = { most = [1, 2], nothing = [1] }
        accepted_range = { id = { max = 17 } }
        not_null_proportion = { most = 0.95, fewer = 0.95 }
        """)
    df = spark.range(20).selectExpr(
        "id",
        "1 AS one",
        "int(NULL) AS nothing",
        "nullif(id, 0) AS most",
        "nullif(id % 10, 0) AS fewer",
    )
    results = run_checks({"t": df}, load_checks(tmp_path / "checks.toml"))
    assert_same_rows(
        results.select("check_name", "column_name", "failures"),
        [
            *[("unique", "nothing", 0), ("unique_combination", "nothing,one", 1)],
            *[("accepted_values", "most", 17), ("accepted_values", "nothing", 0)],
            *[("not_null_proportion", "most", 0), ("not_null_proportion", "fewer", 1)],
            ("accepted_range", "id", 2),
        ],
    )


def test_every_row_is_either_published_or_quarantined(warehouse):
    write_source_tables(
        warehouse,
        report_history=[
            *map(report, (1, 1, 2, None)),
            report(1, season="", state=None, pulled_datetime=NOON.replace(2024)),
        ],
        geocoded_history=[
            entry(1),
            entry(2, classification="Class D"),
            entry(3, hexid="other"),
        ],
        weather_cache=[
            make_cache_row(),
            make_cache_row() | {"date_pulled": date(2024, 2, 1)},
            make_cache_row("other", uvindex=11),
        ],
    )
    publish_screened(warehouse)
    assert read_published_rows(warehouse) == [
        (1, "2001-07-04", "Class B", 1),
        (2, None, "Class B", None),
        (3, "2001-07-04", "Class A", None),
    ]
    assert_same_rows(
        warehouse.quarantine("rows").current().select("table_name", "reasons"),
        [
            ("report_history", "superseded"),
            ("report_history", "not_null:state,accepted_values:season"),
            ("report_history", "not_null:report_number"),
            ("geocoded_history", "accepted_values:classification"),
            ("weather_cache", "superseded"),
            ("weather", "accepted_range:uv_index"),
        ],
    )


def test_incremental_update_is_idempotent(spark, rough_tables, tmp_path):
    warehouse = DataFolder(spark, tmp_path, rough_tables)
    batches = [
        load(spark, rough_tables, name)
        for name in ("scraped_lines", "geocoded_batches")
    ]
    changes = collect_tuples(update_sightings(warehouse, *batches).drop("change"))
    updated_rows = collect_tuples(warehouse.current("reports_enriched"))
    assert changes and set(changes) < set(updated_rows)
    assert update_sightings(warehouse, *batches).count() == 0
    assert_same_rows(warehouse.current("reports_enriched"), updated_rows)


def test_updates_deduplicate_by_number_without_rewriting_table(spark, warehouse):
    write_source_tables(
        warehouse, report_history=[report(1), report(1, observed="again"), report(2)]
    )
    assert publish_sightings(warehouse).count() == 3
    for latitude in (10.0, 20.0):
        batch_df = table(spark, "geocoded_batches", [entry(1, latitude)])
        changes = update_sightings(
            warehouse, table(spark, "scraped_lines", []), batch_df
        )
        assert collect_tuples(changes, "change", "number") == [("update", 1)]
        enriched_df = warehouse.current("reports_enriched").select(
            "number", "observed", "latitude"
        )
        assert_same_rows(enriched_df, [(1, "again", latitude), (2, None, None)])
        assert warehouse.versions("reports_enriched").numbers() == [0, 1]


def test_large_update_scans_sources_for_hot_keys_only_when_prefiltering(
    spark, warehouse, as_if_large, searched_keys
):
    write_source_tables(
        warehouse,
        report_history=[report(1)] * 20,
        weather_cache=[make_cache_row()] * 20,
    )
    batch_df = table(spark, "geocoded_batches", map(entry, range(10)))
    changes = update_sightings(warehouse, table(spark, "scraped_lines", []), batch_df)
    assert_same_rows(
        changes.select("number", "humidity"), [(n, 1.0) for n in range(10)]
    )
    # Only the batch's own entries are scanned for hot keys.
    assert searched_keys == [WEATHER_KEY]

    assert update_sightings(
        warehouse, table(spark, "scraped_lines", []), batch_df
    ).isEmpty()
    assert searched_keys[1:] == [["report_number"], WEATHER_KEY, WEATHER_KEY]


def test_update_handles_null_keys_and_duplicate_rows(spark, warehouse, any_size):
    write_source_tables(
        warehouse,
        report_history=[
            *map(report, (None, None, 1, 1, 2, 3, 50)),
            report(2, observed=""),
        ],
        geocoded_history=[entry(1), entry(3), entry(51)],
        weather_cache=[
            *(make_cache_row(), make_cache_row(), make_cache_row(None, humidity=2)),
            make_cache_row("failed") | {"data": None},
            make_cache_row("failed") | {"date_pulled": date(2024, 2, 1)},
        ],
    )
    # Synthetic JSON lines; the last one is intentionally truncated.
    json_lines = [
        '{"report_number": 4}',
        '{"report_number": 4}',
        '{"observed": "x"}',
        '{"report_n',
    ]
    lines_df = table(
        spark,
        "scraped_lines",
        ({"line_id": n, "line": line} for n, line in enumerate(json_lines)),
    )
    batch_rows = [
        entry(1),
        entry(1),
        entry(2, hexid=None),
        entry(3, hexid="failed"),
        entry(None),
    ]
    batch_rows += map(entry, range(10, 20))
    changes = update_sightings(
        warehouse, lines_df, table(spark, "geocoded_batches", batch_rows)
    )
    assert_same_rows(
        changes.select("change", "number", "observed", "humidity"),
        [
            *[
                ("update", 2, "", None),
                ("update", 3, None, None),
                ("insert", 4, None, None),
            ],
            *[("insert", number, None, 1.0) for number in (None, *range(10, 20))],
        ],
    )


class FailingService:
    """Stub web client or weather service that raises ConnectionError whenever it is used."""

    def __getattr__(self, name):
        raise ConnectionError(name)


def test_interrupted_refresh_resumes_after_completed_stages(
    spark, rough_tables, warehouse
):
    web = load_recorded_web(spark, rough_tables)
    archives = table_path(rough_tables, "map_archives")

    def refresh_with(web_client, archives_path, service):
        return run_refresh(
            spark,
            warehouse.path,
            RUN_DATE,
            web=web_client,
            start_urls=web.index_urls(),
            archives_path=archives_path,
            weather_service=service,
            seed_folder=rough_tables,
        )

    with pytest.raises(ConnectionError):
        refresh_with(web, archives, FailingService())
    assert warehouse.versions("check_results").numbers() == []
    expected_rows = collect_tuples(full_run(spark, rough_tables))
    for service in (load_recorded_weather(spark, rough_tables), FailingService()):
        build = refresh_with(FailingService(), "/absent", service)
        assert (build.checks.count(), build.passed) == (47, False)
        assert_same_rows(build.sightings, expected_rows)
    assert warehouse.versions("report_history").numbers() == [0]
