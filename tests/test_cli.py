import pytest

from sightline.cli import API_KEY_ENV_VAR, main
from sightline.sources.data_folder import DataFolder
from sightline.sources.tables import table_path


def test_individual_stages_build_warehouse(spark, data_root, tmp_path):
    tables_dir = str(data_root / "sf0.001")
    data_dir = str(tmp_path / "data")
    history_csv = str(tmp_path / "old.csv")
    scraped_dir = str(tmp_path / "scraped")
    for argv in (
        [
            "migrate",
            table_path(tables_dir, "legacy_records"),
            history_csv,
            "--run-time",
            "2024-03-01",
        ],
        ["scrape", scraped_dir, "--replay-sites", tables_dir, "--test-mode"],
        ["merge-reports", scraped_dir, data_dir, "--history", history_csv],
        ["extract-entries", table_path(tables_dir, "map_documents"), data_dir],
        ["merge-entries", f"{data_dir}/published/map_entries.csv", data_dir],
        ["ingest-archives", table_path(tables_dir, "map_archives"), data_dir],
        ["fill-weather", data_dir, "--replay-weather", tables_dir, "--limit", "9"],
    ):
        assert main(argv) == 0
    exit_code = main(["build", data_dir])
    warehouse = DataFolder(spark, data_dir)
    assert exit_code == int(
        warehouse.current("check_results").where("NOT passed").count() > 0
    )
    assert warehouse.quarantine("scraped_lines").read().count() == 0
    assert 0 < warehouse.current("weather_cache").count() <= 10


def test_refresh_exits_with_1_when_checks_fail(spark, rough_tables, tmp_path):
    replay_args = ["--replay-sites", rough_tables, "--replay-weather", rough_tables]
    archives_path = table_path(rough_tables, "map_archives")
    assert (
        main(
            [
                "refresh",
                archives_path,
                str(tmp_path),
                "--seed",
                rough_tables,
                *replay_args,
            ]
        )
        == 1
    )


def test_build_screened_publishes_from_tables_loaded_by_streaming_jobs(
    spark, rough_tables, tmp_path
):
    for job, table_name in (
        ("follow-report-lines", "scraped_lines"),
        ("follow-archives", "map_archives"),
    ):
        assert main([job, table_path(rough_tables, table_name), str(tmp_path)]) == 0
    assert main(["build-screened", str(tmp_path)]) == 0
    enriched_df = DataFolder(spark, tmp_path).current("reports_enriched")
    assert min(enriched_df.selectExpr("count(observed)", "count(hexid)").first()) > 0


def test_live_weather_requires_api_key(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_ENV_VAR):
        main(
            ["fill-weather", str(tmp_path), "--weather-url", "https://weather.example"]
        )
