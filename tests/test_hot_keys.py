"""Test that skew handling spreads hot keys across tasks without changing results."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from sightline.operators.graph import breadth_first_search, connected_components
from sightline.operators.ordered import exact_medians, with_window_columns
from sightline.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    has_hot_keys,
    hot_keys,
    salted_join,
    lookup_join,
)
from tests.support import assert_same_rows, collect_tuples


def make_keyed_df(spark, value_col, key_counts):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    random.Random(0).shuffle(keys)
    return spark.createDataFrame(
        [(key, n % 3) for n, key in enumerate(keys)], f"k int, {value_col} int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "full", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    left_df = make_keyed_df(spark, "a", {1: 60, 2: 30, 3: 2, 4: 1, 6: 20, None: 25})
    right_df = make_keyed_df(spark, "b", {1: 2, 3: 40, 5: 1, 6: 15, 7: 30, None: 40})
    assert_same_rows(
        salted_join(left_df, right_df, ["k"], how),
        collect_tuples(left_df.join(right_df, "k", how)),
    )


def test_duplicate_rows_of_a_hot_key_are_spread_across_partitions(spark, as_if_large):
    joined_df = lookup_join(
        make_keyed_df(spark, "a", {1: 300, 2: 5}),
        make_keyed_df(spark, "b", {1: 1}),
        ["k"],
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(F.count("b"))
    assert max(count for _, count in collect_tuples(partition_counts_df)) < 200


def test_only_frequent_keys_are_hot(spark, as_if_large):
    hot_keys_df = hot_keys(make_keyed_df(spark, "a", {1: 30, 2: 7, None: 9}), ["k"])
    assert_same_rows(hot_keys_df.select("rows"), [(9.0,), (30.0,)])


def test_many_hot_keys_are_all_split_across_partitions(spark, as_if_large):
    df = spark.range(600 * 60).selectExpr("id % 600 AS k", "id")
    joined_df = lookup_join(
        df, spark.range(600).selectExpr("id AS k", "-id AS v"), ["k"]
    )
    partitions_per_key_df = (
        joined_df.select("k", "v", F.spark_partition_id())
        .distinct()
        .groupBy("k", "v")
        .count()
    )
    assert partitions_per_key_df.where("count > 1 AND v = -k").count() == 600


def test_detects_hot_key_in_highly_compressed_file(spark, tmp_path):
    for name, row_count in {"hot keys": 2_000_000, "calm": 2_000}.items():
        spark.range(row_count, numPartitions=1).selectExpr("7 AS k").write.parquet(
            str(tmp_path / name)
        )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "hot keys").iterdir()) < 100_000
    )
    assert has_hot_keys(spark.read.parquet(str(tmp_path / "hot keys")), ["k"])
    assert not has_hot_keys(spark.read.parquet(str(tmp_path / "calm")), ["k"])


@pytest.mark.parametrize("keys", [["k"], []])
def test_split_window_matches_plain_window(spark, as_if_large, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 1, 1, 1, None, None, 2, n]),
            n,
            n if rng.random() < 0.03 else None,
        )
        for n in range(400)
    ]
    df = spark.createDataFrame(rows, "k int, at int, rare int")
    plain_df, split_df = (
        with_window_columns(
            df,
            keys,
            [F.desc("at")],
            split=split,
            totals={"total": F.col("at")},
            previous={"before": "rare"},
            following={"after": "rare"},
        )
        for split in (False, True)
    )
    assert split_df.columns == plain_df.columns
    assert_same_rows(split_df, collect_tuples(plain_df))


def test_exact_medians(spark, any_size):
    rng = random.Random(2)
    groups = {
        key: [rng.choice([1.5, rng.uniform(0, 3)]) for _ in range(size)]
        for key, size in enumerate([1, 2, 3, 4, 200, 201])
    }
    rows = [(key, value, -value) for key in groups for value in groups[key]]
    expected = [
        (key, len(values), statistics.median(values), -statistics.median(values))
        for key, values in groups.items()
    ]
    df = spark.createDataFrame(rows, "k int, a double, b double")
    assert_same_rows(exact_medians(df, ["k"], ["a", "b"]), expected)


def test_connected_components_of_chain_star_and_pair(spark, any_size):
    chain = random.Random(3).sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2050, n) for n in range(2000, 2200)),
        (1, -2),
        (-2, 1),
    ]
    expected = [
        *((n, 1000) for n in chain),
        *((n, 2000) for n in range(2000, 2200)),
        (1, -2),
        (-2, -2),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_bfs_picks_smallest_parent_and_handles_cycles(spark, any_size):
    chain_edges = [(f"n{n:02}", f"n{n + 1:02}") for n in range(12)]
    edges = [
        ("r", "b"),
        ("s", "a"),
        ("b", "n00"),
        ("a", "n00"),
        ("n12", "r"),
        ("x", "a"),
        *chain_edges,
    ]
    visited_df = breadth_first_search(
        spark.createDataFrame([("r",), ("s",)], "url string"),
        spark.createDataFrame(edges + edges[:3], "source string, target string"),
    )
    top_levels = [
        ("r", 0, None),
        ("s", 0, None),
        ("a", 1, "s"),
        ("b", 1, "r"),
        ("n00", 2, "a"),
    ]
    assert_same_rows(
        visited_df,
        top_levels
        + [(node, n + 3, parent) for n, (parent, node) in enumerate(chain_edges)],
    )


def test_bfs_finds_shortest_paths_in_deep_graph(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: "1000"})
    rng = random.Random(4)
    node_name = "page {:04}".format
    adjacency = {n: {n - 1, n + 1, n + rng.randint(-4, 4)} for n in range(1500)}
    adjacency[40].add(1400)
    adjacency[1390].add(700)
    visited, frontier = {0: (0, None)}, [0]
    while frontier:
        level, frontier = sorted(frontier), []
        for source in level:
            for target in adjacency.get(source, set()) - visited.keys():
                visited[target] = visited[source][0] + 1, node_name(source)
                frontier.append(target)
    edges = [
        (node_name(source), node_name(target))
        for source in adjacency
        for target in adjacency[source]
    ]
    actual_df = breadth_first_search(
        spark.createDataFrame([(node_name(0),)], "url string"),
        spark.createDataFrame(edges, "source string, target string"),
    )
    assert_same_rows(
        actual_df,
        [
            (node_name(node), *depth_and_parent)
            for node, depth_and_parent in visited.items()
        ],
    )
