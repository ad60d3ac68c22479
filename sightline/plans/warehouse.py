"""Jobs that run data quality checks on the source tables and build the derived tables."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import enrich, screening
from sightline.operators.checks import CheckSuite, get_checked_columns, load_checks
from sightline.operators.merge import MAP_RULE, REPORT_RULE, WEATHER_RULE
from sightline.operators.quality import run_checks
from sightline.operators.records import get_accepted_lines
from sightline.operators.skew import deduplicate_for_keys
from sightline.operators.weather import (
    get_invalid_payloads,
    standing_answers,
    fail_on_invalid_payload,
    parse_weather,
    parse_weather_with_errors,
)
from sightline.plans.parallel import run_concurrently
from sightline.schemas import SOURCE_TABLES
from sightline.sources.data_folder import DataFolder
from sightline.sources.scratch import materialize, materialize_with_metrics

_log = logging.getLogger(__name__)

_UPSTREAM_TABLES = {
    "weather": {"weather_cache"},
    "reports_enriched": {*SOURCE_TABLES, "weather"},
}


@dataclass(frozen=True)
class BuildResult:
    """The stored check results and the wide table, which is included even if it was not published."""

    checks: DataFrame
    sightings: DataFrame
    passed: bool


def build_weather(warehouse: DataFolder, strict: bool = False) -> DataFrame:
    """Store and register the ``weather`` table, and quarantine a copy of invalid payloads.

    If ``strict`` is set, an invalid payload fails the job and leaves the stored table unchanged.
    """
    parsed = parse_weather_with_errors(warehouse.expose("weather_cache"))
    stored = warehouse.store(
        "weather", fail_on_invalid_payload(parsed) if strict else parsed
    )
    warehouse.quarantine("weather_payloads").publish(get_invalid_payloads(stored))
    return warehouse.expose("weather")


def publish_sightings(warehouse: DataFolder) -> DataFrame:
    """Store ``weather`` and publish ``reports_enriched`` from the sources without running checks."""
    warehouse.store("weather", parse_weather(warehouse.current("weather_cache")))
    tables = map(warehouse.expose, ("report_history", "geocoded_history", "weather"))
    return warehouse.publish("reports_enriched", enrich.build_sightings(*tables))


def build_with_checks(
    spark: SparkSession,
    data_folder: str,
    suite: CheckSuite | None = None,
    seed_folder: str | None = None,
    strict: bool = False,
) -> BuildResult:
    """Check the sources, build and check both derived tables, and publish the unblocked ones.

    A failed check blocks all downstream tables. A blocked table is still computed and checked,
    but its published version is left unchanged. If ``strict`` is set, an invalid weather payload
    fails the job before anything is stored.
    """
    warehouse = DataFolder(spark, data_folder, seed_folder)
    suite = suite or load_checks()
    sources = {name: warehouse.expose(name) for name in SOURCE_TABLES}
    reports, entries, cache = sources.values()
    weather = materialize(parse_weather(cache, strict))
    checked_columns = get_checked_columns(suite.get("reports_enriched", ()))
    allow_report_dups = not warehouse.is_keyed("report_history")
    allow_weather_dups = not warehouse.is_keyed("weather_cache")
    weighted_sightings = enrich.build_weighted_sightings(
        reports,
        entries,
        weather,
        checked_columns,
        allow_report_dups,
        allow_weather_dups,
    )
    results, metrics = materialize_with_metrics(
        run_checks(
            sources | {"weather": weather, "reports_enriched": weighted_sightings},
            suite,
        ),
        failed=F.expr("collect_set(if(passed, NULL, table_name))"),
    )
    failed = set(metrics["failed"])
    blocked = [name for name, upstream in _UPSTREAM_TABLES.items() if upstream & failed]
    flagged_results = results.withColumn("blocked", F.col("table_name").isin(blocked))
    checks = warehouse.store("check_results", flagged_results)
    if failed:
        _log.warning(
            "build failed: checks failed on %s; blocked: %s", sorted(failed), blocked
        )

    def publish_unless_blocked(name: str, df: DataFrame) -> DataFrame:
        if name in blocked:
            return df
        warehouse.publish(name, df)
        return warehouse.expose(name)

    weather = publish_unless_blocked("weather", weather)
    sightings = enrich.build_sightings(
        reports, entries, weather, reports_repeat=allow_report_dups
    )
    return BuildResult(
        checks, publish_unless_blocked("reports_enriched", sightings), passed=not failed
    )


def load_last_build(warehouse: DataFolder) -> BuildResult:
    """Return the latest stored check results and the wide table built from the current sources."""
    checks = warehouse.current("check_results")
    reports, entries, cache = map(warehouse.current, SOURCE_TABLES)
    sightings = enrich.build_sightings(reports, entries, parse_weather(cache))
    return BuildResult(checks, sightings, passed=checks.where("NOT passed").isEmpty())


def publish_screened(
    warehouse: DataFolder, suite: CheckSuite | None = None
) -> DataFrame:
    """Publish the wide table from the rows that pass their checks, and quarantine all others."""
    suite = suite or load_checks()
    merge_rules = {"report_history": REPORT_RULE, "weather_cache": WEATHER_RULE}

    def validate(name: str, df: DataFrame) -> DataFrame:
        return materialize(
            screening.flag_invalid_rows(df, suite.get(name, ()), merge_rules.get(name))
        )

    actions = (
        partial(validate, name, warehouse.current(name)) for name in SOURCE_TABLES
    )
    validated = dict(zip(SOURCE_TABLES, run_concurrently(warehouse.spark, *actions)))
    validated["weather"] = validate(
        "weather", parse_weather(screening.kept(validated["weather_cache"]))
    )
    quarantine_dfs = (
        screening.build_quarantine_rows(df, name) for name, df in validated.items()
    )
    warehouse.quarantine("rows").publish(reduce(DataFrame.union, quarantine_dfs))
    reports, entries, _, weather = map(screening.kept, validated.values())
    sightings = enrich.build_sightings(reports, entries, weather, unique_keys=True)
    return warehouse.publish("reports_enriched", sightings, keyed=True)


def update_sightings(
    warehouse: DataFolder, lines: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Upsert and return the wide table rows changed by new report lines and map entries.

    Only report numbers in the new input are merged, joined and compared again, and the weather
    service is not called. The target table must have one row per report number, so it is rebuilt
    first unless it is known to be deduplicated. The source tables are updated by their own merge
    jobs, which must already have processed all earlier batches.
    """
    history, entries, cache = map(warehouse.current, SOURCE_TABLES)
    join_condition = F.col("number") == F.col("report_number")
    # Only a run that rebuilds the target table needs enough memory to deduplicate entire sources.
    is_incremental = warehouse.is_keyed("reports_enriched")

    def load_or_build_target() -> DataFrame:
        if is_incremental:
            return warehouse.current("reports_enriched")
        reports = REPORT_RULE.reduce(history.where("report_number IS NOT NULL"))
        weather = parse_weather(standing_answers(cache))
        sightings = enrich.build_sightings(reports, entries, weather, unique_keys=True)
        return warehouse.publish("reports_enriched", sightings, keyed=True)

    def build_updates() -> tuple[DataFrame, DataFrame]:
        new_reports = materialize(
            get_accepted_lines(lines).where("report_number IS NOT NULL")
        )
        report_numbers = new_reports.select("report_number").union(
            new_entries.select("number")
        )
        batch_keys = materialize(report_numbers.distinct())
        merge_reports = partial(REPORT_RULE.merge, new=new_reports, arrival="line_id")
        reports = deduplicate_for_keys(
            history, batch_keys, merge_reports, filter_first=is_incremental
        )
        existing_entries = entries.join(batch_keys, join_condition, "semi")
        merged_entries = materialize(MAP_RULE.merge(existing_entries, new_entries))
        weather = enrich.get_weather_for_entries(
            cache, merged_entries, filter_first=is_incremental
        )
        return batch_keys, enrich.build_sightings(
            reports, merged_entries, weather, unique_keys=True
        )

    target, (batch_keys, updates) = run_concurrently(
        warehouse.spark, load_or_build_target, build_updates
    )
    affected = target.join(batch_keys, join_condition, "semi")
    changes = warehouse.publish(
        "sighting_changes", enrich.get_changed_rows(affected, updates)
    )
    if not changes.isEmpty():
        warehouse.amend("reports_enriched", changes.drop("change"))
    return changes
