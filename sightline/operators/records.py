"""Parse the scraper's JSON lines and the legacy JSON dump into typed report rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from sightline.functions.json_values import (
    evaluate_once,
    parse_json_object,
    parse_json_integer,
)
from sightline.functions.times import parse_iso_time, parse_iso_seconds
from sightline.operators.skew import repartition_if_small
from sightline.schemas import REPORT_CONTENT_COLUMNS, REPORTS, external_name
from sightline.sources.scratch import materialize

LINE_KEYS = {name: external_name(name) for name in REPORTS.names}
DUMP_KEYS = {name: name.upper() for name in REPORT_CONTENT_COLUMNS} | {
    "a_and_g_references": "A_&_G_References"
}


def _with_record(
    df: DataFrame, json_col: str, json_keys: Mapping[str, str]
) -> DataFrame:
    """Parse ``json_col`` into a ``record`` struct keyed by column name; add ``report_number``."""

    def build_schema(field_names) -> StructType:
        types = [
            VariantType() if column == "report_number" else StringType()
            for column in json_keys
        ]
        return StructType(list(map(StructField, field_names, types)))

    record = parse_json_object(json_col, build_schema(json_keys.values())).cast(
        build_schema(json_keys)
    )
    parsed_df = repartition_if_small(df).withColumn("record", evaluate_once(record))
    return parsed_df.withColumn(
        "report_number", parse_json_integer(F.col("record.report_number"))
    )


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    reject_reason_sql = """CASE
        WHEN record IS NULL THEN 'malformed'
        WHEN report_number IS NULL AND string(record.report_number) IS NOT NULL THEN 'bad_number'
        WHEN pulled_datetime IS NULL AND record.pulled_datetime IS NOT NULL THEN 'bad_time'
    END"""
    return (
        _with_record(lines_df, "line", LINE_KEYS)
        .withColumn(
            "pulled_datetime", parse_iso_seconds(F.col("record.pulled_datetime"))
        )
        .withColumn("reject_reason", F.expr(reject_reason_sql))
    )


def _column_path(column: str) -> str:
    return (
        column if column in ("report_number", "pulled_datetime") else f"record.{column}"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with ``reject_reason`` and the report columns, which are null if rejected.

    The reason is ``malformed`` if the line is not a single JSON object, ``bad_number`` if its
    number is not a 64-bit integer or digit string, and ``bad_time`` if its timestamp does not match
    ``yyyy-MM-ddTHH:mm:ss``. Missing keys yield null and unknown keys are dropped.
    """
    report_exprs = [
        f"if(reject_reason IS NULL, {_column_path(name)}, NULL) AS {name}"
        for name in LINE_KEYS
    ]
    return _validate_lines(lines_df).selectExpr(
        *lines_df.drop("line").columns, "reject_reason", *report_exprs
    )


def get_accepted_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rows of :func:`parse_lines` that pass validation."""
    accepted_df = _validate_lines(lines_df).where("reject_reason IS NULL")
    return accepted_df.selectExpr(
        *lines_df.drop("line").columns, *map(_column_path, LINE_KEYS)
    )


def _split_by_validity(
    validated_df: DataFrame, source_df: DataFrame, json_col: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize once and return ``(accepted, rejected)``; only rejects keep ``json_col``."""
    other_cols = source_df.drop(json_col).columns
    raw_json_sql = f"nvl2(reject_reason, {json_col}, NULL) AS {json_col}"
    materialized_df = materialize(
        validated_df.selectExpr(
            *other_cols, raw_json_sql, "reject_reason", *map(_column_path, LINE_KEYS)
        )
    )
    return (
        materialized_df.where("reject_reason IS NULL").select(*other_cols, *LINE_KEYS),
        materialized_df.where("reject_reason IS NOT NULL").select(
            *source_df.columns, "reject_reason"
        ),
    )


def split_valid_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once and return :func:`get_accepted_lines` and the raw rejected rows with a reason."""
    return _split_by_validity(_validate_lines(lines_df), lines_df, "line")


def migrate_records(
    dump_df: DataFrame, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the dump's records as reports timestamped with ``run_time``, and its malformed rows.

    All-null records are dropped; an empty string is not null. Records are not deduplicated.
    """
    first_non_null_sql = (
        f"coalesce({', '.join(f'string(record.{name})' for name in DUMP_KEYS)})"
    )
    validated_df = (
        _with_record(dump_df, "payload", DUMP_KEYS)
        .where(f"record IS NULL OR {first_non_null_sql} IS NOT NULL")
        .withColumn("pulled_datetime", parse_iso_time(F.lit(run_time.isoformat())))
        .withColumn("reject_reason", F.when(F.isnull("record"), "malformed"))
    )
    migrated_df, malformed_df = _split_by_validity(validated_df, dump_df, "payload")
    return migrated_df.select(*REPORTS.names), malformed_df
