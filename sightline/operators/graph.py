"""Connected components and shortest paths over edge tables.

Each iteration is materialized to truncate lineage, so losing an executor costs only one iteration.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.skew import salted_join, lookup_join
from sightline.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# About a million edges, at Spark's default batch size.
_BATCHES_PER_CHUNK = 100
_MIN_EDGES_PER_TASK = 1000
_PRUNE_INTERVAL = 4
_MAX_PATHS = 1_000_000


def _find_local_roots(edges: pa.Table) -> pa.Table:
    """Map each node to its ``root``, the lowest-ranked node of its component within ``edges``."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices.to_numpy()] = np.concatenate(
        [edges["rank_a"], edges["rank_b"]]
    )
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    a, b = np.argsort(rank_order)[endpoints.indices.to_numpy()].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "root": nodes.take(root)})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        yield from _find_local_roots(pa.Table.from_batches(chunk)).to_batches()


def _relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, labels.toDF("component", "label"), ["component"])
    return joined_df.select("node", F.coalesce("label", "component").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the undirected edges ``(a, b)``, ignoring self-loops.

    Each component is labelled with its smallest node. In each iteration, every task contracts its
    partition into local roots, and roots that share a node form the next iteration's edges, until
    no edges remain. Roots are chosen by hash, which shrinks even a long chain spread across
    partitions by a constant factor. Edges are range partitioned by their lower-ranked endpoint
    first, so a star stays in one partition unless it is large enough to be split.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked_endpoints = ", ".join(
        f"(xxhash64({endpoint}) AS rank, {endpoint} AS node)" for endpoint in "ab"
    )
    min_root = F.expr("min((xxhash64(root), root))").over(Window.partitionBy("node"))[
        "root"
    ]
    edges, num_edges = materialize_with_count(edges.where("a != b").distinct())
    label_mappings: list[DataFrame] = []
    while num_edges or not label_mappings:
        num_partitions = min(num_edges // _MIN_EDGES_PER_TASK + 1, max_partitions)
        roots_df, metrics = materialize_with_metrics(
            edges.selectExpr(
                f"least({ranked_endpoints}) AS a", f"greatest({ranked_endpoints}) AS b"
            )
            .selectExpr(
                "a.node AS a", "b.node AS b", "a.rank AS rank_a", "b.rank AS rank_b"
            )
            .repartitionByRange(num_partitions, "rank_a", "rank_b")
            .mapInArrow(_contract_partition, f"node {node_type}, root {node_type}")
            .withColumn("component", min_root)
            .distinct()
            .coalesce(num_partitions),
            edges=F.expr("count_if(root != component)"),
        )
        label_mappings.append(roots_df.where("root = component").drop("root"))
        edges = roots_df.where("root != component").selectExpr(
            "root AS a", "component AS b"
        )
        num_edges = metrics["edges"]
    labels = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        labels = materialize(_relabel(mapping_df, labels))
    return _relabel(labels, labels.groupBy("component").agg(F.min("node")))


def _keep_shortest_paths(paths: DataFrame, *keys: str) -> DataFrame:
    shortest_df = paths.groupBy(*keys).agg(F.expr("min((length, parent)) AS way"))
    return shortest_df.select(*keys, "way.*")


def _double_paths(paths: DataFrame) -> DataFrame | None:
    """Return shortest paths of up to twice the length, or None if the self-join is empty or too large."""
    endpoints = paths.selectExpr("stack(2, source, 1, target, 0) AS (node, leaves)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("sum(leaves) AS exits"), F.expr("count(*) AS uses")
    )
    join_size, num_paths = degrees.selectExpr(
        "sum(1d * exits * (uses - exits))", "sum(exits)"
    ).first()
    if not join_size or join_size > max(num_paths, _MAX_PATHS):
        return None
    prefixes_df = paths.selectExpr("source", "target AS via", "length AS so_far")
    extended_df = salted_join(
        prefixes_df, paths.withColumnRenamed("source", "via"), ["via"]
    )
    extended_df = extended_df.selectExpr(
        "source", "target", "so_far + length", "parent"
    )
    return materialize(
        _keep_shortest_paths(paths.union(extended_df), "source", "target")
    )


def breadth_first_search(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, depth, parent)`` for every node reachable from the distinct ``roots``.

    Edges are ``(source, target)`` and nodes are strings. The parent is the smallest predecessor one
    hop closer to a root. Each iteration joins only the frontier to the edges. Every few iterations,
    edges into visited nodes are pruned and the rest are joined into longer paths (path doubling),
    so long chains take only a few iterations over a small table.
    """
    paths = edges.selectExpr("source", "target", "1 AS length", "source AS parent")
    new_nodes = roots.toDF("target").selectExpr(
        "target", "0 AS length", "string(NULL) AS parent"
    )
    depth = 0
    stride = 1
    recent_dfs = []
    pruned_dfs = []
    while True:
        is_frontier = F.col("length") == depth
        new_nodes, metrics = materialize_with_metrics(
            new_nodes, frontier=F.count_if(is_frontier)
        )
        recent_dfs.append(new_nodes)
        visited = reduce(DataFrame.union, recent_dfs)
        if not metrics["frontier"]:
            return reduce(DataFrame.union, pruned_dfs, visited).toDF(
                "node", "depth", "parent"
            )
        if len(recent_dfs) == _PRUNE_INTERVAL:
            recent_dfs = []
            pruned_dfs = [*pruned_dfs, visited]
            remaining_paths = lookup_join(
                paths, visited.select("target"), ["target"], "anti"
            )
            paths = materialize(remaining_paths.select(*paths.columns))
            if (doubled_paths := _double_paths(paths)) is not None:
                paths, stride = doubled_paths, 2 * stride
        frontier = new_nodes.where(is_frontier).selectExpr("target AS source")
        outgoing_paths = lookup_join(paths, frontier, ["source"], "semi")
        new_nodes = _keep_shortest_paths(
            outgoing_paths.withColumn("length", F.col("length") + depth), "target"
        )
        new_nodes = new_nodes.join(visited.select("target"), "target", "anti")
        depth = depth + stride
