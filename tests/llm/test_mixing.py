import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.llm.mixing import (
    cyclic_weights,
    expand_copies,
    mix_sources,
    named_weights,
)
from sightline.llm.queries import MIX_CONFIG, source_mix
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_dicts, read_rows, collect_tuples


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        scale = (budget - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 2.0 * sizes[s] for s in weights if weights[s] * scale > 2 * sizes[s]
        }
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            s: w for s, w in weights.items() if s not in capped
        }


def assert_matches_mixing_plan(result, rows):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    expected = [
        (n, len(split_words(text)), sizes[s], targets[s]) for n, text, _, s, _ in rows
    ]
    actual = [
        (row["doc_id"], row["size"], row["source_size"], row["target"])
        for row in result
    ]
    assert_same_rows(actual, expected)
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in result)
    return targets


def test_query_meets_targets_and_is_deterministic(spark, given_tables, configure):
    result = collect_dicts(source_mix(spark, given_tables))
    rows = [tuple(row.values()) for row in read_rows(given_tables, "documents")]
    for source, target in assert_matches_mixing_plan(result, rows).items():
        source_rows = [row for row in result if row["source"] == source]
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=0.02
        )
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(
        source_mix(spark, given_tables), [tuple(row.values()) for row in result]
    )


def test_handles_edge_case_rows_and_sources(spark, as_if_large):
    sources = ["Z", "a", "é", "￿", "😀", "", "b", "c"]
    rows = edge_case_rows(500) + [
        (n, "w " * n, None, sources[n % 8], 0) for n in range(64)
    ]
    rows.append((99, None, None, "wordless", 0))
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, rows), "size", "target", "rates"),
        **MIX_CONFIG
    )
    result = collect_dicts(
        mixed_df.select("doc_id", "size", "source_size", "target", "taken", "copies")
    )
    assert_matches_mixing_plan(result, rows)
    assert all(row["copies"] == 0 for row in result if not row["size"])
    expected = [(row["doc_id"], n + 1) for row in result for n in range(row["copies"])]
    assert_same_rows(expand_copies(mixed_df).select("doc_id", "copy"), expected)


def test_exponentially_tilted_rates_preserve_long_document_share(spark):
    rng = random.Random(0)
    long_doc_share = {"chat": 0.01, "books": 0.3, "unlisted": 0.1}
    rows = [
        (n, source, 200 if rng.random() < share else 5)
        for source, share in long_doc_share.items()
        for n in range(4000)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens int")
    weights = named_weights({"chat": 2, "books": 1})
    mixed_rows = collect_dicts(
        mix_sources(docs, weights, max_copies=50, size=F.col("tokens"))
    )

    rates = {(row["source"], row["size"]): row["rate"] for row in mixed_rows}
    assert rates["unlisted", 5] == rates["unlisted", 200] == 0
    rate_ratios = [
        rates[source, 200] / rates[source, 5] for source in ("chat", "books")
    ]
    assert rate_ratios[0] == pytest.approx(rate_ratios[1]) and rate_ratios[0] > 5
    sampled_tokens = defaultdict(int)
    corpus_tokens = defaultdict(int)
    for row in mixed_rows:
        for group in (row["source"], row["size"]):
            sampled_tokens[group] += row["taken"]
            corpus_tokens[group] += row["size"]
    assert sampled_tokens["chat"] == pytest.approx(
        2 * sampled_tokens["books"], rel=0.002
    )
    assert sampled_tokens[200] == pytest.approx(corpus_tokens[200], rel=0.06)


def test_budget_above_cap_assigns_max_copies_to_every_document(spark):
    docs = documents(spark, [(n, "w " * (n + 1), None, "ab"[n % 2]) for n in range(20)])
    mixed_df = mix_sources(docs, cyclic_weights(1, 5), share=10, max_copies=3)
    assert np.unique(collect_tuples(mixed_df, "copies")).tolist() == [3]
