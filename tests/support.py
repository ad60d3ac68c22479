"""Helpers to build small tables and to compare results."""

import math
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sightline.schemas import TABLES

NOON = datetime(2001, 7, 4, 12)
DAY = date(2024, 1, 5)
CELL = "8a2a1072b59ffff"

SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def write_table(folder, name: str, rows: Iterable[dict]) -> str:
    path = Path(folder) / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), path)
    return str(path)


def read_rows(folder, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def entry(
    number: int, latitude: float = 45.0, longitude: float = -120.0, **columns
) -> dict:
    """Build a map entry row whose defaults pass all data quality checks."""
    return {
        "number": number,
        "title": f"Report {number}: tracks",
        "classification": "Class A",
        "timestamp": NOON,
        "latitude": latitude,
        "longitude": longitude,
        "hexid": CELL,
        "extraction_date": DAY,
    } | columns


def report(number: int | None, **columns) -> dict:
    """Build a stored report row whose defaults pass all data quality checks."""
    return {
        "report_number": number,
        "season": "Fall",
        "state": "North",
        "county": "Pine",
        "report_class": "Class B",
        "pulled_datetime": datetime(2023, 6, 1),
    } | columns


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    data = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in data.columns)))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(folder, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in TABLES:
                conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, folder, sql: str) -> None:
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns
    assert_same_rows(df, expected)
