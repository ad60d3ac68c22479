"""Queries that run the configured data quality checks and return summaries or violating rows."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import quality
from sightline.operators.checks import (
    AcceptedValues,
    KeyCheck,
    load_checks,
    filter_checks_by_type,
)
from sightline.operators.weather import parse_weather
from sightline.plans.parallel import run_concurrently
from sightline.schemas import SOURCE_TABLES, WEATHER_KEY
from sightline.sources.tables import load


def _load_sources(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return {name: load(spark, sf_dir, name) for name in SOURCE_TABLES}


def _load_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_weather(load(spark, sf_dir, "weather_cache"))


def source_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all checks on the three source tables."""
    return quality.run_checks(_load_sources(spark, sf_dir), load_checks())


def weather_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all range and completeness checks on the parsed weather data."""
    return quality.run_checks({"weather": _load_weather(spark, sf_dir)}, load_checks())


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored reports with a null in a required column so they can be repaired."""
    history = load(spark, sf_dir, "report_history")
    return quality.find_null_violations(history, load_checks()["report_history"])


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate keys in the source tables, distinguishing exact duplicates from conflicts."""
    suite = load_checks()
    tables = _load_sources(spark, sf_dir)

    def find_duplicates(name: str, check: KeyCheck) -> DataFrame:
        return quality.find_duplicate_keys(tables[name], check).select(
            F.lit(name).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.col(check.columns[0]).cast("string").alias("key_value"),
            F.expr("timestamp" if "timestamp" in check.columns else "NULL").alias(
                "key_timestamp"
            ),
            "row_count",
            "distinct_rows",
        )

    tasks = (
        partial(find_duplicates, name, check)
        for name in tables
        for check in filter_checks_by_type(suite[name], KeyCheck)
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def check_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each season and class that is not an accepted value."""
    suite = load_checks()
    violation_dfs = (
        quality.find_unaccepted_values(df, suite[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in _load_sources(spark, sf_dir).items()
        if filter_checks_by_type(suite[name], AcceptedValues)
    )
    return reduce(DataFrame.union, violation_dfs)


def check_accepted_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weather measurements that fall outside their accepted range."""
    return quality.find_range_violations(
        _load_weather(spark, sf_dir), load_checks()["weather"], WEATHER_KEY
    )


def check_not_null_proportion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the non-null proportion of each required weather column, overall and by decade."""
    decade = F.expr("coalesce(floor(year(timestamp) / 10) * 10 || 's', 'undated')")
    return quality.compute_completeness(
        _load_weather(spark, sf_dir), load_checks()["weather"], decade
    )
