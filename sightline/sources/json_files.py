"""Read and write the scraper's JSON Lines files, and read the legacy JSON dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sightline.functions.times import to_utc_ntz
from sightline.schemas import TABLES, external_name
from sightline.sources.folders import resolve_readable_path, replace_folder
from sightline.sources.tables import is_parquet, read_table


def write_lines(lines_df: DataFrame, path: str) -> str:
    """Write a single column of JSON strings, one per line, overwriting the folder ``path``."""
    return replace_folder(lines_df.sparkSession, path, lines_df.write.text)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read trusted JSON Lines with the given schema, failing on any malformed line.

    Values are read as strings and then cast, because Spark would drop a quoted number.
    """
    string_schema = StructType(
        [StructField(external_name(name), StringType()) for name in schema.names]
    )
    cast_exprs = [
        f"CAST(`{external_name(field.name)}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.read.json(str(path), schema=string_schema, mode="FAILFAST").selectExpr(
        *cast_exprs
    )


def add_line_metadata(text_df: DataFrame) -> DataFrame:
    """Map text source rows to ``(block, batch_date, line)``, dated by file modification time."""
    return text_df.select(
        F.format_string(
            "%s %015d", "_metadata.file_path", "_metadata.file_block_start"
        ).alias("block"),
        F.to_date(to_utc_ntz(F.col("_metadata.file_modification_time"))).alias(
            "batch_date"
        ),
        F.col("value").alias("line"),
    )


def with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add a ``line_id``, if missing, that sorts by file path and then by position in the file."""
    if "line_id" in lines_df.columns:
        return lines_df
    line_id = F.format_string("%s %019d", "block", F.monotonically_increasing_id())
    return lines_df.withColumn("block", line_id).withColumnRenamed("block", "line_id")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw ``(line_id, batch_date, line)`` rows from JSON Lines files or a Parquet table."""
    if is_parquet(path):
        return read_table(spark, path, TABLES["scraped_lines"])
    return with_line_ids(
        add_line_metadata(spark.read.text(resolve_readable_path(spark, path)))
    )


def read_dump(spark: SparkSession, path: str, arrays: bool = False) -> DataFrame:
    """Read raw ``(record_id, payload)`` rows from JSON dump files or a Parquet table.

    Each file holds one record per line or, with ``arrays``, one JSON array of records. In that
    mode, a file that is not an array yields a single payload, which is later treated as malformed.
    """
    if is_parquet(path):
        return read_table(spark, path, TABLES["legacy_records"])
    if not arrays:
        return read_lines(spark, path).selectExpr(
            "line_id AS record_id", "line AS payload"
        )
    records = F.coalesce(F.from_json("value", "array<string>"), F.array("value"))
    return (
        spark.read.text(str(path), wholetext=True)
        .select("_metadata.file_path", F.posexplode(records).alias("pos", "payload"))
        .select(
            F.format_string("%s %d", "file_path", "pos").alias("record_id"), "payload"
        )
    )
