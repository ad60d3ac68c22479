"""Read and write RFC 4180 CSV with headers, preserving any text and null vs. empty strings."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from sightline.functions.times import parse_iso_time
from sightline.schemas import external_name
from sightline.sources.folders import resolve_readable_path, replace_folder

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
_ROWS_PER_FILE = 250_000

_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def write_csv(df: DataFrame, path: str, append: bool = False) -> str:
    """Overwrite or append to ``path``, writing nulls as empty fields, empty strings as ``""``."""
    writer = df.toDF(*map(external_name, df.columns)).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    )
    if append:
        writer.csv(str(path), mode="append")
        return str(path)
    return replace_folder(df.sparkSession, path, writer.csv)


def _parse_timestamp_strict(name: str) -> Column:
    return F.coalesce(parse_iso_time(F.col(name)), F.col(name).cast("timestamp_ntz"))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or folder, inferring the schema if ``schema`` is not given.

    The read fails if the header does not match the schema or a value has the wrong type.
    Timestamps with an offset are converted to UTC.
    """
    return read_csv_with_reader(spark.read, resolve_readable_path(spark, path), schema)


def read_csv_with_reader(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType | None
) -> DataFrame:
    """Read CSV like :func:`read_csv`, using the given batch or streaming reader."""
    # Spark reads a quoted empty string as null unless nullValue is a sentinel that never occurs.
    reader = reader.options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
    if schema is None:
        return reader.csv(str(path), inferSchema=True)
    timestamp_cols = [
        field.name for field in schema if field.dataType == TimestampNTZType()
    ]
    file_schema = StructType(
        [
            StructField(
                external_name(field.name),
                StringType() if field.name in timestamp_cols else field.dataType,
            )
            for field in schema
        ]
    )
    raw_df = reader.csv(
        str(path), schema=file_schema, enforceSchema=False, mode="FAILFAST"
    )
    return raw_df.toDF(*schema.names).withColumns(
        {name: _parse_timestamp_strict(name) for name in timestamp_cols}
    )
