"""Schema inference and drift detection for raw JSON records, including undeclared fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, VariantType

from sightline.functions.json_values import evaluate_once, parse_json_object
from sightline.operators.records import LINE_KEYS
from sightline.sources.scratch import materialize

# If an object has duplicate keys, keep the last value.
_UNIQUE_ENTRIES_SQL = """if(
    size(array_distinct(map_keys(object))) = size(object),
    map_entries(object),
    filter(map_entries(object), (entry, at) ->
        NOT array_contains(slice(map_keys(object), at + 2, size(object)), entry.key)))"""


def _with_json_entries(
    records: DataFrame, json_column: str, value_type: DataType
) -> DataFrame:
    """Keep rows where ``json_column`` is a single JSON object and add its top-level ``entries``."""
    parsed = evaluate_once(
        parse_json_object(json_column, MapType(StringType(), value_type))
    )
    objects = records.withColumn("object", parsed).where("object IS NOT NULL")
    return objects.withColumn("entries", F.expr(_UNIQUE_ENTRIES_SQL))


def infer_field_types(records: DataFrame, json_column: str) -> DataFrame:
    """Infer a common type for each top-level key and count its occurrences and null values."""
    value_type_sql = """CASE substring(schema_of_variant(value), 1, 4)
        WHEN 'VOID' THEN NULL
        WHEN 'BIGI' THEN 'bigint'
        WHEN 'DECI' THEN 'double'
        WHEN 'DOUB' THEN 'double'
        WHEN 'BOOL' THEN 'boolean'
        WHEN 'ARRA' THEN 'array'
        WHEN 'OBJE' THEN 'struct'
        ELSE 'string'
    END AS kind"""
    common_type_sql = """CASE
        WHEN size(kinds) = 1 THEN kinds[0]
        WHEN sort_array(kinds) = array('bigint', 'double') THEN 'double'
        ELSE 'string'
    END AS inferred_type"""
    return (
        _with_json_entries(records, json_column, VariantType())
        .select(F.inline("entries"))
        .groupBy("key", F.expr(value_type_sql))
        .count()
        .groupBy("key")
        .agg(
            F.collect_set("kind").alias("kinds"),
            F.sum("count").alias("present"),
            F.expr("sum(if(kind IS NULL, count, 0)) AS null_values"),
        )
        .selectExpr("key AS field_name", common_type_sql, "present", "null_values")
    )


def compute_field_drift(lines: DataFrame) -> DataFrame:
    """Compute the fill count and fill rate per batch date for every key seen in any batch."""
    # Append a null-key sentinel entry to each record so one pass counts both fields and records.
    counts = materialize(
        _with_json_entries(lines, "line", StringType())
        .selectExpr(
            "batch_date",
            "inline(array_append(entries, (NULL AS key, 'record' AS value)))",
        )
        .groupBy("batch_date", "key")
        .agg(F.expr("count_if(value != '') AS filled"))
    )
    # The collected arrays and maps stay small: one element per calendar day.
    daily_totals = counts.where("key IS NULL").agg(
        F.expr("collect_list((batch_date, filled AS records))")
    )
    filled_count = F.expr("coalesce(filled_by_day[batch_date], 0)")
    return (
        counts.where("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr(
                "map_from_entries(collect_list((batch_date, filled))) AS filled_by_day"
            ),
            F.min("batch_date").alias("first_seen"),
        )
        .withColumn("days", daily_totals.scalar())
        .select("*", F.inline("days"))
        .select(
            "batch_date",
            F.col("key").alias("field_name"),
            filled_count.alias("filled"),
            (filled_count / F.col("records")).alias("share"),
            "first_seen",
            F.col("key").isin(*LINE_KEYS.values()).alias("declared"),
        )
    )
