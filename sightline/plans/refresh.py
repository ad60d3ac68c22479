"""End-to-end warehouse refresh, from scraping the sites to building the wide table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sightline.operators.checks import CheckSuite
from sightline.operators.lookups import DEFAULT_LIMIT
from sightline.plans.maps import ingest_archives
from sightline.plans.reports import ingest_sites
from sightline.plans.warehouse import BuildResult, build_with_checks, load_last_build
from sightline.plans.weather import WeatherCacheUpdater
from sightline.sources.data_folder import DataFolder
from sightline.sources.folders import Folder
from sightline.sources.http import Transport, http_download
from sightline.sources.weather_service import WeatherService
from sightline.sources.web import Web

_log = logging.getLogger(__name__)


def run_refresh(
    spark: SparkSession,
    data_folder: str,
    run_date: date,
    test_mode: bool = False,
    *,
    web: Web,
    start_urls: DataFrame,
    archives_path: str,
    weather_service: WeatherService,
    limit: int = DEFAULT_LIMIT,
    suite: CheckSuite | None = None,
    seed_folder: str | None = None,
    strict: bool = False,
    download: Transport = http_download,
) -> BuildResult:
    """Ingest reports and map archives, update the weather cache, then run the checks and build.

    A failed stage aborts the run. Each completed stage writes a marker under ``runs/<date>``, so
    rerunning the same date skips completed stages. An empty data folder triggers an initial load.
    """
    warehouse = DataFolder(spark, data_folder, seed_folder)
    stages = {
        "reports": lambda: ingest_sites(warehouse, web, start_urls, test_mode),
        "maps": lambda: ingest_archives(warehouse, archives_path, download),
        "weather": lambda: WeatherCacheUpdater(
            warehouse, weather_service, limit
        ).refresh(run_date),
        "build": lambda: build_with_checks(
            spark, data_folder, suite, seed_folder, strict
        ),
    }
    marker_folder = Folder(
        spark, f"{warehouse.path}/runs/{run_date}{'-test' if test_mode else ''}"
    )
    results = {}
    for name, run_stage in stages.items():
        if marker_folder.has(f"{name}.done"):
            _log.info("stage %s of %s is already done", name, run_date)
            continue
        _log.info("running stage %s of %s", name, run_date)
        results[name] = run_stage()
        marker_folder.mark(f"{name}.done")
    return results.get("build") or load_last_build(warehouse)
