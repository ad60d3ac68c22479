"""Arrow UDF helpers that process texts in Python in chunks of bounded size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sightline.llm.columns import text_or_empty

ChunkProcessor = Callable[[list[bytes]], list]


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, which, unlike a string, can reach Python even if malformed."""
    return text_or_empty().cast("binary")


def decode(text: bytes) -> str:
    return text.decode(errors="replace")


def iter_chunk_slices(
    texts: pa.Array, max_rows: int = 256, max_bytes: int = 1 << 20
) -> Iterator[slice]:
    """Yield consecutive slices, ending each with the text that reaches the row or byte limit."""
    start = chunk_bytes = 0
    for end, size in enumerate(pc.binary_length(texts).to_pylist(), start=1):
        chunk_bytes += size
        if chunk_bytes >= max_bytes or end - start == max_rows or end == len(texts):
            yield slice(start, end)
            start, chunk_bytes = end, 0


def map_texts(make_processor: Callable[[], ChunkProcessor], result_type: str) -> Column:
    """Map each ``text`` to a value with a processor created once per task and called per chunk.

    Only the text is serialized to Python; the other columns stay in the JVM.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def read_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = make_processor()
        for texts in batches:
            results = [
                pa.array(process(texts[chunk].to_pylist()), arrow_type)
                for chunk in iter_chunk_slices(texts)
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()

    return read_texts(text_bytes())
