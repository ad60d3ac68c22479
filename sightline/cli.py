"""The command line: ``python -m sightline <job> --help``."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from sightline.operators.checks import load_checks
from sightline.operators.lookups import DEFAULT_LIMIT
from sightline.plans import maps, reports, warehouse, weather
from sightline.plans.refresh import run_refresh
from sightline.queries.inputs import load_recorded_weather, load_recorded_web
from sightline.session import build_session
from sightline.sources.data_folder import DataFolder
from sightline.sources.scratch import scratch_scope
from sightline.sources.weather_service import LiveWeather, WeatherService
from sightline.sources.web import LiveWebClient, Web
from sightline.streaming import feeds, matching, monitors, upserts
from sightline.streaming.runner import Streams

API_KEY_ENV_VAR = "SIGHTLINE_WEATHER_KEY"

_OUTPUT_ARGS = ("data_folder", "output_folder", "output")

# Each streaming job, and the folders that it follows.
_STREAM_FOLDER_ARGS = {
    upserts.follow_report_lines: ["lines"],
    upserts.follow_archives: ["archives"],
    upserts.follow_weather_calls: ["responses"],
    feeds.feed_page_records: ["fetches"],
    feeds.feed_weather_requests: ["entries"],
    feeds.feed_sightings: ["entries"],
    matching.feed_matches: ["lines", "entries"],
    monitors.watch_scrape_quality: ["lines"],
    monitors.watch_crawl_sessions: ["fetches"],
    monitors.watch_quota: ["responses"],
}


def _get_crawl_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Web, DataFrame]:
    if args.replay_sites:
        web = load_recorded_web(spark, args.replay_sites)
        return web, web.index_urls()
    return LiveWebClient(), spark.createDataFrame(
        [(url,) for url in args.start_url], "url string"
    )


def _service(spark: SparkSession, args: argparse.Namespace) -> WeatherService:
    if args.replay_weather:
        return load_recorded_weather(spark, args.replay_weather)
    if not os.environ.get(API_KEY_ENV_VAR):
        raise SystemExit(f"set {API_KEY_ENV_VAR} to the key of the weather service")
    return LiveWeather(args.weather_url, os.environ[API_KEY_ENV_VAR])


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run every stage, from the sites to the wide table. Exits with 1 if a check fails."""
    web, start_urls = _get_crawl_inputs(spark, args)
    build = run_refresh(
        spark,
        args.data_folder,
        args.date,
        args.test_mode,
        web=web,
        start_urls=start_urls,
        archives_path=args.archives,
        weather_service=_service(spark, args),
        limit=args.limit,
        suite=load_checks(args.checks),
        seed_folder=args.seed,
        strict=args.strict,
    )
    return 0 if build.passed else 1


def _scrape(spark: SparkSession, args: argparse.Namespace) -> None:
    """Crawl the sites and write their reports as JSON lines."""
    reports.scrape_sites(
        *_get_crawl_inputs(spark, args), args.output_folder, args.test_mode
    )


def _merge_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge JSON lines into the report history."""
    reports.merge_report_lines(spark, args.history, args.batch, args.data_folder)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert an old JSON dump to a CSV report history."""
    reports.migrate_dump(spark, args.dump, args.output, args.run_time, args.arrays)


def _extract_entries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of KML documents into map entries."""
    maps.extract_entries(spark, args.documents, args.data_folder, args.by_placemark)


def _merge_entries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge extracted entries into the map history."""
    maps.merge_entries(spark, args.history, args.batch, args.data_folder)


def _ingest_archives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unpack KMZ archives and merge their entries into the map history."""
    maps.ingest_archives(DataFolder(spark, args.data_folder), args.archives)


def _fill_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Spend one day's budget on the weather that the cache lacks."""
    paths = args.cache, args.entries, args.data_folder
    weather.refresh_cache(spark, *paths, _service(spark, args), args.date, args.limit)


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the sources and publish the derived tables. Exits with 1 if a check fails."""
    suite = load_checks(args.checks)
    build = warehouse.build_with_checks(
        spark, args.data_folder, suite, args.seed, args.strict
    )
    return 0 if build.passed else 1


def _build_screened(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the rows that fail their checks, and publish the wide table from the rest."""
    folder = DataFolder(spark, args.data_folder, args.seed)
    warehouse.publish_screened(folder, load_checks(args.checks))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    streams = Streams(DataFolder(spark, args.data_folder), every=args.every)
    args.stream(
        streams, *(getattr(args, folder) for folder in _STREAM_FOLDER_ARGS[args.stream])
    )


def _site_options(job: argparse.ArgumentParser) -> None:
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--start-url", action="append", help="an index page; may be repeated"
    )
    source.add_argument(
        "--replay-sites", metavar="FOLDER", help="answer from recorded fetches"
    )
    job.add_argument(
        "--test-mode", action="store_true", help="enter one state per index page"
    )


def _weather_options(job: argparse.ArgumentParser) -> None:
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--weather-url", help=f"the service; its key is read from {API_KEY_ENV_VAR}"
    )
    source.add_argument(
        "--replay-weather", metavar="FOLDER", help="answer from recorded calls"
    )
    job.add_argument(
        "--limit", type=int, default=DEFAULT_LIMIT, help="calls a day, less one"
    )
    job.add_argument(
        "--date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )


def _build_options(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--checks", metavar="TOML", help="checks to run in place of the default ones"
    )
    job.add_argument(
        "--seed", metavar="FOLDER", help="tables to start from in a new data folder"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sightline")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        name: str, run: Callable, *paths: str, summary: str = ""
    ) -> argparse.ArgumentParser:
        summary = summary or run.__doc__
        job = jobs.add_parser(name, help=summary, description=summary)
        job.set_defaults(run=run)
        for path in paths:
            job.add_argument(path)
        return job

    refresh = add("refresh", _refresh, "archives", "data_folder")
    for options in (_site_options, _weather_options, _build_options):
        options(refresh)
    _site_options(add("scrape", _scrape, "output_folder"))
    for name, run in (
        ("merge-reports", _merge_reports),
        ("merge-entries", _merge_entries),
    ):
        merge = add(name, run, "batch", "data_folder")
        merge.add_argument(
            "--history", help="a history to use in place of the data folder's"
        )
    migrate = add("migrate", _migrate, "dump", "output")
    migrate.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now(UTC)
    )
    migrate.add_argument(
        "--arrays", action="store_true", help="each file is one JSON array"
    )
    extract = add("extract-entries", _extract_entries, "documents", "data_folder")
    extract.add_argument(
        "--by-placemark", action="store_true", help="split very large files"
    )
    add("ingest-archives", _ingest_archives, "archives", "data_folder")
    fill = add("fill-weather", _fill_weather, "data_folder")
    _weather_options(fill)
    fill.add_argument("--cache", help="a cache to use in place of the data folder's")
    fill.add_argument(
        "--entries", help="map entries to use in place of the data folder's"
    )
    build = add("build", _build, "data_folder")
    _build_options(build)
    for job in (refresh, build):
        job.add_argument(
            "--strict", action="store_true", help="fail on unreadable weather"
        )
    _build_options(add("build-screened", _build_screened, "data_folder"))
    for stream, folders in _STREAM_FOLDER_ARGS.items():
        name, summary = (
            stream.__name__.replace("_", "-"),
            stream.__doc__.splitlines()[0],
        )
        job = add(name, _stream, *folders, "data_folder", summary=summary)
        job.add_argument(
            "--every", help="keep running, with a batch every so often: '1 minute'"
        )
        job.set_defaults(stream=stream)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sightline").setLevel(logging.INFO)
    spark = build_session()
    if not spark.conf.get("spark.checkpoint.dir", None):
        output = next(vars(args)[name] for name in _OUTPUT_ARGS if name in args)
        spark.sparkContext.setCheckpointDir(f"{output.rstrip('/')}.scratch")
    with scratch_scope(spark):
        return args.run(spark, args) or 0
