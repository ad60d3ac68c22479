"""Read tables with a declared schema: Parquet if the path ends in ``.parquet``, otherwise CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sightline.schemas import TABLES
from sightline.sources.csv_files import read_csv


def is_parquet(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table or a CSV table with a header row."""
    if is_parquet(path):
        return spark.read.schema(schema).parquet(str(path))
    return read_csv(spark, path, schema)


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the declared table ``name`` from a folder of Parquet tables."""
    return read_table(spark, table_path(folder, name), TABLES[name])
