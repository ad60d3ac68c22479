from itertools import accumulate

from pyspark.sql import functions as F

from sightline.llm.columns import annotate, prefix_scan
from sightline.llm.tasks import decode, map_texts
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_tuples


def test_prefix_scan_matches_itertools_accumulate(spark):
    arrays = [
        [(n * 7) % 11 for n in range(size)] for size in (0, 1, 2, 3, 4, 9, 10, 1000)
    ]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<long>")
    operators = (lambda a, b: a + b, lambda a, b: F.greatest(a, b))
    scan_cols = (prefix_scan(F.col("values"), op) for op in operators)
    expected = [
        (list(accumulate(values)), list(accumulate(values, max))) for values in arrays
    ]
    assert collect_tuples(df.select(*scan_cols)) == expected


def test_annotate_replaces_conflicting_columns_and_preserves_others(spark):
    docs = with_conflicting_columns(documents(spark, ["abc"]).select("text"), "SIZE")
    annotated_df = annotate(docs, F.struct(F.length("text").alias("size")))
    assert annotated_df.columns == [name for name in docs.columns if name != "SIZE"] + [
        "size"
    ]
    assert tuple(annotated_df.first()) == ("abc", *["extra"] * 7, 3)


def test_udf_handles_invalid_utf8_and_is_evaluated_once_when_filtered(spark, capsys):
    # The bytes are intentionally invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    result_col = map_texts(
        lambda: lambda texts: [(decode(text),) for text in texts], "seen string"
    )
    filtered_df = annotate(docs, result_col).where("seen != ''")
    filtered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert collect_tuples(filtered_df, "seen") == [("a�b",)]
