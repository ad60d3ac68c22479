import weakref

import pyarrow as pa

from sightline.operators.parsing import parse_column
from tests.support import collect_tuples

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(spark, count, size):
    return spark.range(0, count, 1, 1).selectExpr("id", f"repeat('x', {size}) AS body")


def test_limits_arrow_batch_size(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    pages_df = documents(spark.newSession(), 3000, 5000)
    parsed_df = parse_column(pages_df, "body", str.upper, "text", "string")
    row_counts, sizes = zip(
        *collect_tuples(parsed_df.mapInArrow(measure_batches, "rows long, size long"))
    )
    assert sum(row_counts) == 3000
    assert max(sizes) < 5 << 20


def test_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "16m")
    parse_column(documents(session, 1, 1), "body", len, "size", "int")
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "16m"


def test_limits_large_documents_held_in_memory(spark):
    class WeakReferenceableList(list):
        pass

    result_refs = []

    def count_live_results(body):
        result = WeakReferenceableList(
            [len(body), sum(ref() is not None for ref in result_refs)]
        )
        result_refs.append(weakref.ref(result))
        return result

    large_df = documents(spark, 40, 100_000).selectExpr(
        "id", "if(id = 7, NULL, body) AS body"
    )
    parsed = dict(
        collect_tuples(
            parse_column(large_df, "body", count_live_results, "held", "array<int>")
        )
    )
    assert parsed.pop(7) is None
    assert [size for size, _ in parsed.values()] == [100_000] * 39
    assert max(live_count for _, live_count in parsed.values()) < 4
