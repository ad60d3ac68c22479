"""Run data quality checks and return a failure summary or the violating rows and values."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    CheckSuite,
    KeyCheck,
    NotNull,
    NotNullProportion,
    RowCheck,
    Unique,
    UniqueCombination,
    filter_checks_by_type,
)
from sightline.operators.skew import lookup_join
from sightline.sources.scratch import materialize


def _values_for_failed_checks(
    checks: Sequence[RowCheck], values: Iterable[Column | str]
) -> Column:
    """Given one value per check, return an array of the values whose check the row fails."""
    failed_values = [
        F.when(check.violated(), value) for check, value in zip(checks, values)
    ]
    return F.array_compact(F.array(*failed_values))


def _check_group_key(check: Check) -> Column:
    """Return the string key that groups rows for the check, or null for rows it ignores."""
    match check:
        case NotNull() | AcceptedRange():
            return F.when(check.violated(), "")
        case AcceptedValues():
            return F.when(check.violated(), F.col(check.column).cast("string"))
        case NotNullProportion():
            return F.expr(f"nvl2(`{check.column}`, 'filled', '')")
        case Unique():
            return F.expr(f"string(`{check.column}`)")
        case UniqueCombination():
            casts_sql = ", ".join(f"string(`{name}`)" for name in check.columns)
            return F.expr(f"to_json(array({casts_sql}))")


_FAILURE_COUNT_SQL = f"""coalesce(CASE check_name
    WHEN '{NotNull.name}' THEN row_count
    WHEN '{AcceptedRange.name}' THEN row_count
    WHEN '{AcceptedValues.name}' THEN distinct_values
    WHEN '{NotNullProportion.name}' THEN bigint(filled_rows / row_count < at_least)
    ELSE repeated_values
END, 0) AS failures"""

_CHECK_METADATA_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "place": pa.int32(),
        "column_name": pa.string(),
        "check_name": pa.string(),
        "at_least": pa.float64(),
    }
)


def run_checks(tables: Mapping[str, DataFrame], suite: CheckSuite) -> DataFrame:
    """Return one row per check on the tables, with its ``failures`` and whether it ``passed``.

    Each table is scanned once, reading only the checked columns, and all checks share one
    pre-aggregated shuffle. If a table has a ``copies`` column, it is used as the row weight.
    """
    check_metadata, group_key_dfs = [], []
    for name, df in tables.items():
        checks = suite.get(name, ())
        for index, check in enumerate(checks):
            values = (
                name,
                index,
                check.column,
                check.name,
                getattr(check, "at_least", None),
            )
            check_metadata.append(dict(zip(_CHECK_METADATA_SCHEMA.names, values)))
        group_keys = F.posexplode(F.array(*map(_check_group_key, checks))).alias(
            "place", "value"
        )
        row_weight = (
            F.col("copies") if "copies" in df.columns else F.lit(1).alias("copies")
        )
        group_key_dfs.append(
            df.select(F.lit(name).alias("table_name"), group_keys, row_weight)
        )
    counts_df = (
        reduce(DataFrame.union, group_key_dfs)
        .where("value IS NOT NULL")
        .groupBy("table_name", "place", "value")
        .agg(F.sum("copies").alias("count"))
        .groupBy("table_name", "place")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(value = 'filled', count, 0)) AS filled_rows"),
            F.count("*").alias("distinct_values"),
            F.expr("count_if(count > 1) AS repeated_values"),
        )
    )
    return (
        counts_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(check_metadata, _CHECK_METADATA_SCHEMA)
        )
        .join(counts_df, ["table_name", "place"], "left")
        .selectExpr("table_name", "column_name", "check_name", _FAILURE_COUNT_SQL)
        .withColumn("passed", F.expr("failures = 0"))
    )


def failed_row_checks(checks: Sequence[Check]) -> Column:
    """Return the failed row-level checks as comma-separated ``check:column``, or null if none."""
    checks = filter_checks_by_type(checks, RowCheck)
    names = (
        F.when(check.violated(), f"{check.name}:{check.column}") for check in checks
    )
    return F.nullif(F.concat_ws(",", *names), F.lit(""))


def fails_any_check(checks: Sequence[RowCheck]) -> Column:
    """Return a predicate for rows failing any check that can be pushed down to the Parquet scan."""
    return reduce(
        lambda a, b: a | b, (check.violated() for check in checks), F.lit(False)
    )


def find_null_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per required column that is null, identified by ``column_name``."""
    checks = filter_checks_by_type(checks, NotNull)
    null_columns = _values_for_failed_checks(checks, (check.column for check in checks))
    return df.where(fails_any_check(checks)).select(
        F.explode(null_columns).alias("column_name"), "*"
    )


def find_unaccepted_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each unaccepted ``value`` and its ``row_count`` per ``column_name``."""
    checks = filter_checks_by_type(checks, AcceptedValues)
    values = (
        F.struct(
            F.lit(check.column).alias("column_name"), F.col(check.column).alias("value")
        )
        for check in checks
    )
    return (
        df.where(fails_any_check(checks))
        .select(F.inline(_values_for_failed_checks(checks, values)))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def find_range_violations(
    df: DataFrame, checks: Sequence[Check], keys: Sequence[str]
) -> DataFrame:
    """Return each ``value`` that is ``below`` or ``above`` its bounds, with its row's ``keys``."""
    checks = filter_checks_by_type(checks, AcceptedRange)
    values = (
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("value"),
            F.when(F.col(check.column) < check.min, "below")
            .otherwise("above")
            .alias("side"),
        )
        for check in checks
    )
    return df.select(*keys, F.inline(_values_for_failed_checks(checks, values)))


def find_duplicate_keys(df: DataFrame, check: KeyCheck) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and ``distinct_rows`` (1 if rows are equal).

    Keys are counted first so that full rows are shuffled only for duplicate keys.
    """
    keyed_df = df.where(F.isnotnull(check.column)) if isinstance(check, Unique) else df
    keyed_df = keyed_df.withColumn("_key", F.struct(*check.columns))
    duplicates_df = materialize(
        keyed_df.groupBy("_key").count().where("count > 1").select("_key")
    )
    return (
        lookup_join(keyed_df, duplicates_df, ["_key"], "semi")
        .groupBy(*df.columns)
        .count()
        .groupBy(*check.columns)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def compute_completeness(
    df: DataFrame, checks: Sequence[Check], period: Column
) -> DataFrame:
    """Compute each checked column's non-null ``share`` per ``period`` and for ``all`` rows.

    ``period`` must not be null.
    """
    checks = filter_checks_by_type(checks, NotNullProportion)
    periods_df = df.withColumn("period", F.explode(F.array(period, F.lit("all"))))
    return (
        periods_df.groupBy("period")
        .agg(
            F.count("*").alias("row_count"),
            F.lit([check.column for check in checks]).alias("column_name"),
            F.array(*(check.share() for check in checks)).alias("share"),
            F.lit([float(check.at_least) for check in checks]).alias("at_least"),
        )
        .selectExpr(
            "period", "row_count", "inline(arrays_zip(column_name, share, at_least))"
        )
        .selectExpr(
            "column_name",
            "period",
            "row_count",
            "share",
            "at_least",
            "share >= at_least AS passed",
        )
    )
