"""The single entry point for parsing in Python what Spark cannot: malformed HTML, KML and zip."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from sightline.operators.skew import repartition_if_small
from sightline.session import limit_arrow_batches

# Documents are large and expand when parsed, so limit how many are held as Python objects at once.
_ROWS_AT_A_TIME, _BYTES_AT_A_TIME = 128, 128 << 10


def _split_batch(batch: pa.RecordBatch, input_col: str) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk fits the row and byte limits or has one row."""
    num_rows = batch.num_rows
    if num_rows > _ROWS_AT_A_TIME or (
        num_rows > 1 and batch[input_col].nbytes > _BYTES_AT_A_TIME
    ):
        yield from _split_batch(batch[: num_rows // 2], input_col)
        yield from _split_batch(batch[num_rows // 2 :], input_col)
    elif num_rows:
        yield batch


def parse_column(
    df: DataFrame,
    input_col: str,
    parser: Callable[[Any], Any],
    output_col: str,
    output_type: str,
) -> DataFrame:
    """Replace ``input_col`` with ``output_col`` by applying ``parser`` to each non-null value.

    Unlike a UDF, this runs once per row regardless of downstream filters. It also blocks column
    pruning and predicate pushdown, so select and filter first.
    """
    limit_arrow_batches(df.sparkSession)
    spark_type = DataType.fromDDL(output_type)
    arrow_type = to_arrow_type(spark_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, input_col):
                parsed = [
                    None if raw is None else parser(raw)
                    for raw in chunk[input_col].to_pylist()
                ]
                passthrough = chunk.drop_columns(input_col)
                yield pa.record_batch(
                    [*passthrough.columns, pa.array(parsed, arrow_type)],
                    [*passthrough.column_names, output_col],
                )

    schema = StructType([field for field in df.schema if field.name != input_col])
    return repartition_if_small(df).mapInArrow(
        parse_batches, schema.add(output_col, spark_type)
    )
