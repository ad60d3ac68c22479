import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from sightline.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from sightline.llm.parity import SimilarityRule, folded_sketch
from sightline.llm.queries import jaccard_classes
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, read_rows, collect_tuples


def reference_shingles(text, width):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(texts, rule):
    shingle_sets = [reference_shingles(text, rule.width) for text in texts]
    inverted_index = defaultdict(list)
    for n, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(n)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    similarities = {
        (a, b): Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: jaccard
        for pair, jaccard in similarities.items()
        if jaccard >= rule.threshold
    }


def reference_classes(texts, rule):
    component_ids = np.arange(len(texts))
    for pair in reference_similar_pairs(texts, rule):
        min_id, max_id = sorted(component_ids[list(pair)])
        component_ids[component_ids == max_id] = min_id
    return [
        (n, len(reference_shingles(text, rule.width)), component_ids[n])
        for n, text in enumerate(texts)
    ]


def generate_near_duplicates():
    """Generate groups of edited copies above and below the threshold, some sharing boilerplate."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate([1, 2, 3, 6, 9, 12, 20, 30, 45, 70, 150, 400]):
        versions = [generate_text(seed, length).split()]
        for n in range(120 if length == 70 else 12):
            words = list(rng.choice(versions[: 1 + n // 3]))
            for _ in range(rng.randint(1, 1 + length // 50)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 1)] = [f"e{n}"] * rng.randint(0, 1)
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(f'own {n}', n % 9)}"
        for n in range(40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1])
def test_similar_sets_always_share_required_band_keys(threshold):
    rule = SimilarityRule(threshold=threshold)
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 300), *range(1, 30)] * 3:
        shingles = rng.integers(2**64, size=union_size, dtype=np.uint64)
        diff_size = int(union_size * (1 - rule.threshold))
        offset = rng.integers(diff_size + 1)
        left, right = shingles[offset:], shingles[: union_size - diff_size + offset]
        assert (
            np.bitwise_count(folded_sketch(left, 2) ^ folded_sketch(right, 2)).sum()
            <= diff_size
        )
        assert diff_size <= rule.max_difference(len(left), len(right))
        assert any(
            len(np.intersect1d(left_keys, right_keys))
            >= max(left_required, right_required)
            for _, left_keys, left_required in rule.band_keys(left)
            for _, right_keys, right_required in rule.band_keys(right)
        )


@pytest.mark.parametrize(
    "rule", [SimilarityRule(3, 0.9), SimilarityRule(5, 0.8)], ids=str
)
def test_clusters_match_brute_force_when_groups_span_many_tiles(spark, rule):
    texts = generate_near_duplicates()
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), rule, tile_shingles=600
    )
    actual_df = clusters_df.select("doc_id", "n_shingles", "component_id")
    assert_same_rows(actual_df, reference_classes(texts, rule))


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    texts = [
        f"{generate_text(1, 40)} a{n} {generate_text(2, 30)} b{n} {generate_text(3, 30)}"
        for n in range(3000)
    ]
    texts += [f"{text} more" for text in texts[:10]]
    rule = SimilarityRule(3, 0.9)
    verified_count = spark.sparkContext.accumulator(0)
    original_links = SimilarityRule.links

    def links_spy(self, sets, classes):
        verified_count.add(len(sets))
        return original_links(self, sets, classes)

    monkeypatch.setattr(SimilarityRule, "links", links_spy)
    clusters_df = cluster_near_duplicates(documents(spark, texts), rule)
    duplicates_df = clusters_df.where("doc_id != component_id").select(
        "doc_id", "component_id"
    )
    assert_same_rows(duplicates_df, [(3000 + n, n) for n in range(10)])
    assert len(texts) < verified_count.value < 3 * len(texts)


def test_similar_pairs_match_brute_force(spark):
    texts = sorted(set(generate_near_duplicates()))
    rule = SimilarityRule(3, 0.8)
    expected = [
        (*pair, float(jaccard))
        for pair, jaccard in reference_similar_pairs(texts, rule).items()
    ]
    assert any(jaccard == 0.8 for *_, jaccard in expected)
    assert_same_rows(
        find_similar_pairs(documents(spark, texts), rule, tile_shingles=1500), expected
    )


def test_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates()
    rule = SimilarityRule(3, 0.8)
    rows = [*enumerate(texts + texts[:30]), *edge_case_rows()]
    link_counts = Counter(
        node
        for pair in reference_similar_pairs([row[1] for row in rows], rule)
        for node in pair
    )
    counts_df = count_links(
        with_conflicting_columns(documents(spark, rows), "n_links", "links"), rule, 1500
    )
    expected = [(row[0], link_counts[n]) for n, row in enumerate(rows)]
    assert_same_rows(counts_df.select("doc_id", "n_links"), expected)
    assert count_links(documents(spark, [])).collect() == []


def test_clustering_counts_each_link_once_across_groups_and_tiles(spark):
    # Synthetic data: enough near-duplicates to span many tiles, plus some exact duplicates.
    texts = generate_near_duplicates() + [
        f"{generate_text('flood', 50)} tail{n}" for n in range(150)
    ]
    texts, rule = [*texts, *texts[::7], "", "", None], SimilarityRule(3, 0.8)
    link_counts = Counter(
        node for pair in reference_similar_pairs(texts, rule) for node in pair
    )
    docs = with_conflicting_columns(documents(spark, texts), "n_links", "links")
    clusters_df = cluster_near_duplicates(
        docs, rule, tile_shingles=1500, with_links=True
    )
    expected = [(*row, link_counts[row[0]]) for row in reference_classes(texts, rule)]
    assert_same_rows(
        clusters_df.select("doc_id", "n_shingles", "component_id", "n_links"), expected
    )


def test_clustering_handles_edge_case_rows(spark, as_if_large):
    long_duplicate = generate_text("long", 60_000).upper() + " more"
    rows = [*edge_case_rows(), (5, generate_text("no id", 60)), (6, long_duplicate)]
    rows += [(7, "É a"), (8, "é A"), (9, "É  A")]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "component_id", "digest")
    )
    clustered = [
        (None, 5),
        (5, 5),
        (9001, 9001),
        (9001, 9001),
        (9004, 6),
        (6, 6),
        (7, 7),
        (9, 7),
    ]
    singleton_ids = [None, 9000, 9001, 9002, 9003, 9005, 9006, 8]
    expected = [(*pair, 2) for pair in clustered] + [
        (doc_id, doc_id, 1) for doc_id in singleton_ids
    ]
    assert_same_rows(
        clusters_df.select("doc_id", "component_id", "component_size"), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (None, text + " a"),
        (3, text + " b"),
        (3, text + " c"),
        (4, text),
        (4, text),
    ]
    rows += [(None, other_text), (None, other_text), (1, ""), (1, ""), (2, None)]
    docs = with_conflicting_columns(documents(spark, rows), "place")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id"), [(3,), (None,), (1,), (1,), (2,)]
    )


def test_query_matches_brute_force(spark, given_tables):
    docs = sorted(read_rows(given_tables, "documents"), key=lambda doc: doc["doc_id"])
    texts = [doc["text"] for doc in docs]
    rule = SimilarityRule(3, 0.9)
    link_counts = Counter(
        node for pair in reference_similar_pairs(texts, rule) for node in pair
    )
    expected = [
        (docs[n]["doc_id"], n_shingles, docs[root]["doc_id"], link_counts[n])
        for n, n_shingles, root in reference_classes(texts, rule)
    ]
    assert link_counts
    assert_same_rows(
        jaccard_classes(spark, given_tables).drop("component_size"), expected
    )
