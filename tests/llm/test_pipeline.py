"""Tests for the corpus pipeline and for all corpus queries on empty tables. All PII is synthetic."""

import pytest

import corpus_pipeline
from sightline.llm import queries
from sightline.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples

BENCHMARK_ITEM = generate_text("item", 30)


def write_tables(spark, data_dir, rows, items):
    tables = {
        "documents": documents(spark, rows),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (n, generate_text(n, 120), "en", "ab"[n % 2], 0) for n in range(20)
    ] + edge_case_rows(5000)
    rows += [
        (20, "12 34", "en", "a", 0),
        (21, generate_text(3, 120) + " more", "en", "a", 0),
        (22, f"{generate_text(22, 50)} {BENCHMARK_ITEM}", "en", "a", 0),
        (23, f"{generate_text(23, 50)} m@example.org", None, "a", 0),
    ]
    data_dir = write_tables(spark, tmp_path, rows, [(1, BENCHMARK_ITEM)])
    dropped_ids_by_stage = {
        "language_id": [None, 9000, 9002, 9003, 9006, 20],
        "near_duplicates": [9001, 21],
        "decontamination": [22],
        "pii": [],
    }
    docs = documents(spark, rows)
    remaining_ids = [row[0] for row in rows]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(
            stage(spark, with_conflicting_columns(docs, "rejected", "spans"), data_dir)
        )
        for doc_id in dropped_ids_by_stage[name]:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == documents(spark, []).dtypes
        assert_same_rows(docs.select("doc_id"), [(doc_id,) for doc_id in remaining_ids])
    (redacted,) = collect_dicts(docs.where("doc_id = 23"))
    assert redacted["text"] == f"{generate_text(23, 50)} [EMAIL]"
    assert (redacted["lang"], redacted["n_chars"]) == ("en", len(redacted["text"]))

    mixed_rows = collect_tuples(
        corpus_pipeline.STAGES[-1][1](
            spark, with_conflicting_columns(docs, "copy"), data_dir
        )
    )
    assert {copy for *_, copy in mixed_rows} == {1, 2}
    assert_same_rows(corpus_pipeline.run(spark, data_dir), mixed_rows)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty corpus"), [], [])


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.benchmark_contamination,
        queries.jaccard_classes,
        queries.token_counts,
        queries.personal_data,
        queries.license_labels,
        queries.language_predictions,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
