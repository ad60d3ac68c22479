"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

Two texts are linked if their similarity reaches the threshold.

1. Identical texts are treated as one, identified by their digest.
2. Within a size band, linked texts differ in fewer blocks than their sketches have, so they share
   some (the pigeonhole principle). Joining only on each text's rarest blocks preserves that
   guarantee and excludes the blocks dominated by boilerplate.
3. Texts that share a block are assigned to the group of the most typical one among them, the hub.
4. Groups are split into tiles of bounded size. Within a tile, sketches are compared by Hamming
   distance and close pairs are verified on their shingles. Candidate pairs are never materialized
   as rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from sightline.llm.columns import annotate_with_lookup
from sightline.llm.parity import SimilarityRule, build_overlap_counter
from sightline.llm.tasks import iter_chunk_slices, text_bytes
from sightline.operators.graph import connected_components
from sightline.operators.skew import lookup_join
from sightline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Maximum number of shingles on one side of a tile.
SHINGLES_PER_TILE = 2_000_000
# Up to this many texts, verifying in a single task is cheaper than splitting the group.
_MIN_TEXTS_PER_SIDE = 500

_PROFILE_TYPE = pa.struct(
    {"digest": pa.binary(), "size": pa.int64(), "needed": pa.int64()}
)
_KEY_ROW_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "sketch": pa.int64(),
        "salt": pa.int32(),
        "profile": _PROFILE_TYPE,
    }
)
_LINK_SCHEMA = "a binary, b binary, similarity double"
_LINK_COUNT_SCHEMA = "a binary, b binary, links long"
_TILE_COMPONENT_SCHEMA = "hub binary, digest binary, size long, leader binary, first_size long, added array<long>"


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_bytes(), 256)), 1, 16)


def _generate_key_rows(
    texts_by_digest: dict[bytes, bytes], rule: SimilarityRule
) -> Iterator[pa.RecordBatch]:
    """Yield a row per key of each ``sketch`` (a text in one band), plus one with its ``profile``.

    Two rows prove that a key is shared, so its further rows in the chunk are salted to avoid skew.
    """
    profiles, sketch_ids, keys = [], [], []
    for digest, text in texts_by_digest.items():
        shingles = rule.shingles(text)
        for band, band_keys, min_shared_keys in rule.band_keys(shingles):
            profiles.append((digest, len(shingles), min_shared_keys))
            sketch_ids.append(xxh3_64_intdigest(digest, band))
            keys.append(band_keys)
    if not profiles:
        return
    sketch_ids = np.array(sketch_ids, np.uint64).view(np.int64)
    key_sketch_ids = np.repeat(sketch_ids, list(map(len, keys)))
    keys = np.concatenate(keys).view(np.int64)
    order = np.argsort(keys, kind="stable")
    rows_to_salt = order[2:][keys[order[2:]] == keys[order[:-2]]]
    salts = np.zeros(len(keys), np.int32)
    salts[rows_to_salt] = key_sketch_ids[rows_to_salt] % 4096 + 1
    yield pa.record_batch(
        [keys, key_sketch_ids, salts, pa.nulls(len(keys), _PROFILE_TYPE)],
        schema=_KEY_ROW_SCHEMA,
    )
    profile_salts = np.ones(len(sketch_ids), np.int32)
    yield pa.record_batch(
        [sketch_ids, sketch_ids, profile_salts, pa.array(profiles, _PROFILE_TYPE)],
        schema=_KEY_ROW_SCHEMA,
    )


def _find_shared_keys(
    texts: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(key, sketch)`` rows for keys shared by multiple texts, and all profiles."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                batch["text"], max_rows=4096, max_bytes=4 << 20
            ):
                columns = (
                    batch[name][chunk].to_pylist() for name in ("digest", "text")
                )
                yield from _generate_key_rows(dict(zip(*columns)), rule)

    key_window = Window.partitionBy("key", "salt")
    rows = materialize(
        texts.mapInArrow(sketch_batches, from_arrow_schema(_KEY_ROW_SCHEMA))
        .withColumn(
            "shared",
            F.min("sketch").over(key_window) != F.max("sketch").over(key_window),
        )
        .where("shared OR salt != 0")
        .select("key", "sketch", "profile.*")
        .distinct()
    )
    keys = rows.where("digest IS NULL").select("key", "sketch")
    return keys, rows.where("digest IS NOT NULL").drop("key")


def _build_candidate_groups(keys: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``(hub, digest, size)`` rows such that any two linked texts share a hub.

    The rarest key shared by two linked sketches ranks behind at least ``needed - 1`` more frequent
    keys in both, so each sketch's ``needed - 1`` most frequent keys can be dropped.
    """
    sketch_window = Window.partitionBy("sketch")
    rare_keys = materialize(
        lookup_join(keys, keys.groupBy("key").count(), ["key"], "inner")
        .withColumn(
            "rank", F.row_number().over(sketch_window.orderBy(F.desc("count"), "key"))
        )
        .withColumn("typicality", F.sum("count").over(sketch_window))
        .join(profiles, "sketch")
        .where("rank >= needed")
        .select("key", "digest", "size", "typicality")
    )
    hubs = (
        rare_keys.groupBy("key")
        .agg(
            F.expr("max((typicality, digest)).digest AS hub"),
            F.count("*").alias("sharers"),
        )
        .where("sharers > 1")
    )
    members = lookup_join(rare_keys, hubs, ["key"], "inner")
    return materialize(members.select("hub", "digest", "size").distinct())


def _find_tile_components(rule: SimilarityRule, tile: pa.Table) -> pa.Table:
    """Label each text with the ``leader`` of its connected component within the tile.

    ``settled`` texts (already connected to the hub) sort first. If the group spans multiple tiles
    and the first text is the hub, ``added`` holds each other text's shingles that the hub lacks.
    """
    tile = tile.sort_by([("settled", "descending"), ("digest", "ascending")])
    shingle_sets = [rule.shingles(text) for text in tile["text"].to_pylist()]
    components = np.where(tile["settled"].to_numpy(), 0, np.arange(len(shingle_sets)))
    for i, j, _ in rule.links(shingle_sets, components):
        target, source = sorted(components[[i, j]])
        components[components == source] = target
    added = [None] * len(shingle_sets)
    if tile["columns"][0].as_py() > 1 and tile["digest"][0] == tile["hub"][0]:
        added[1:] = (
            np.setdiff1d(shingles, shingle_sets[0], True).view(np.int64)
            for shingles in shingle_sets[1:]
        )
    return (
        tile.select(["hub", "digest", "size"])
        .append_column("leader", tile["digest"].take(components))
        .append_column("first_size", pa.repeat(len(shingle_sets[0]), len(shingle_sets)))
        .append_column("added", pa.array(added, pa.list_(pa.int64())))
    )


def _find_tile_links(rule: SimilarityRule, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("digest")
    shingle_sets = [rule.shingles(text) for text in tile["text"].to_pylist()]
    a, b, similarity = (
        np.array(list(rule.links(shingle_sets, np.arange(len(shingle_sets)))))
        .reshape(-1, 3)
        .T
    )
    endpoints = (tile["digest"].take(indices.astype(int)) for indices in (a, b))
    return pa.table([*endpoints, similarity], ["a", "b", "similarity"])


def _count_tile_links(rule: SimilarityRule, tile: pa.Table) -> pa.Table:
    """Return each text ``a``, its component leader ``b`` in the tile, and its linked row count.

    A tile with two partitions only compares pairs across them. A text's ``hubs`` list ends with the
    tile's hub, so a pair with more than one hub in common is counted in an earlier group.
    """
    tile = tile.sort_by([("part", "ascending"), ("digest", "ascending")])
    shingle_sets = [rule.shingles(text) for text in tile["text"].to_pylist()]
    count_common_hubs = build_overlap_counter(
        [np.array(hubs) for hubs in tile["hubs"].to_pylist()]
    )
    row_counts, (left_partition, right_partition) = (
        tile["rows"].to_numpy(),
        tile["tile"][0].as_py(),
    )
    split_index = (
        None
        if left_partition == right_partition
        else np.count_nonzero(tile["part"].to_numpy() == left_partition)
    )
    components = np.arange(len(shingle_sets))
    link_counts = np.zeros(len(shingle_sets), np.int64)
    for i, neighbours in rule.partners(shingle_sets, split_index):
        if (components[neighbours] != components[i]).any():
            to_merge = components[np.append(neighbours, i)]
            components[np.isin(components, to_merge)] = to_merge.min()
        new_neighbours = neighbours[count_common_hubs(i, neighbours) == 1]
        link_counts[i] += row_counts[new_neighbours].sum()
        link_counts[new_neighbours] += row_counts[i]
    return pa.table(
        [tile["digest"], tile["digest"].take(components), link_counts],
        ["a", "b", "links"],
    )


def _prune_candidates(tile_components: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Keep unsettled members that may still link (``seeks``) and their candidates (``offers``).

    A member differs from the hub in ``own`` shingles that are unique to it, plus some remainder.
    Two members therefore differ in at least the sum of their unique shingles plus the difference
    between their remainders. This bound prunes large groups of templated texts without any pairwise
    comparison.
    """
    unique_counts = (
        tile_components.select("hub", "digest", F.explode("added").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(F.count("*").alias("holders"), F.min("digest").alias("digest"))
        .where("holders = 1")
        .groupBy("hub", "digest")
        .agg(F.count("*").alias("own"))
    )
    numerator, denominator = rule.threshold.as_integer_ratio()
    slack = F.col("size") * (denominator - numerator) - F.col("own") * (
        denominator + numerator
    )
    remainder = F.expr("first_size - size + 2 * size(added) - own") * (
        denominator + numerator
    )
    bounds = materialize(
        tile_components.join(unique_counts, ["hub", "digest"], "left")
        .fillna({"own": 0})
        .withColumns(
            {
                "settled": F.expr("leader = hub"),
                "low": slack - remainder,
                "high": slack + remainder,
            }
        )
        .select("hub", "digest", "size", "settled", "low", "high")
    )
    max_bounds_sql = "(max(low) FILTER (WHERE {0}) AS low, max(high) FILTER (WHERE {0}) AS high) AS {1}"
    max_bounds = bounds.groupBy("hub").agg(
        F.expr(max_bounds_sql.format("true", "anyone")),
        F.expr(max_bounds_sql.format("NOT settled", "unsettled")),
    )
    may_link_sql = "low + {0}.high >= 0 AND high + {0}.low >= 0".format
    role_exprs = (
        f"NOT settled AND {may_link_sql('anyone')} AS seeks",
        f"{may_link_sql('unsettled')} AS offers",
    )
    candidates = lookup_join(bounds, max_bounds, ["hub"]).selectExpr(
        *bounds.columns, *role_exprs
    )
    return candidates.where("seeks OR offers")


class _SimilarityJoin:
    """Materializes the candidate groups of a similarity join and verifies them tile by tile."""

    def __init__(self, docs: DataFrame, rule: SimilarityRule, tile_shingles: int):
        texts = docs.select(_text_digest().alias("digest"), text_bytes().alias("text"))
        keys, self.profiles = _find_shared_keys(texts, rule)
        self._members = _build_candidate_groups(keys, self.profiles)
        candidate_texts = lookup_join(
            texts, self._members.select("digest").distinct(), ["digest"], "semi"
        )
        self._texts = materialize(candidate_texts.dropDuplicates(["digest"]))
        self._rule = rule
        self._tile_shingles = tile_shingles

    def _parts(self, size: Column) -> Column:
        """Return the number of partitions for a group's members with a non-null ``size``."""
        # Use larger tiles for very large groups to limit how often each text is replicated.
        texts_per_side = F.greatest(F.lit(_MIN_TEXTS_PER_SIDE), F.sqrt(F.count(size)))
        return F.ceil(
            F.greatest(
                F.count(size) / texts_per_side, F.sum(size) / self._tile_shingles
            )
        )

    def _verified(
        self, assignments: DataFrame, verify_fn: Callable, schema: str
    ) -> DataFrame:
        """Join tile assignments to their texts and apply ``verify_fn`` to each group's tiles."""
        rule = self._rule

        def verify_tile(tile: pa.Table) -> pa.Table:
            return verify_fn(rule, tile)

        tiles = assignments.join(self._texts, "digest").groupBy("hub", "tile")
        return tiles.applyInArrow(verify_tile, schema)

    def _per_tile(
        self, members: DataFrame, verify_fn: Callable, schema: str
    ) -> DataFrame:
        """Apply ``verify_fn`` to tiles that pair each ``seeks`` member with all ``offers`` members."""

        def count_partitions(role_col: str) -> Column:
            return self._parts(F.when(F.col(role_col), F.col("size")))

        grids = (
            members.groupBy("hub")
            .agg(
                count_partitions("seeks").alias("rows"),
                count_partitions("offers").alias("columns"),
            )
            .where("rows > 0 AND columns > 0")
        )
        row_tiles = "transform(sequence(0, columns - 1), n -> array(pmod(xxhash64(digest), rows), n))"
        column_tiles = "transform(sequence(0, rows - 1), n -> array(n, pmod(xxhash64(digest), columns)))"
        tiles = f"explode(array_union(if(seeks, {row_tiles}, array()), if(offers, {column_tiles}, array())))"
        assignments = lookup_join(members, grids, ["hub"], "inner").selectExpr(
            "hub", "digest", "size", "settled", "columns", f"{tiles} AS tile"
        )
        return self._verified(assignments, verify_fn, schema)

    def spanning_edges(self) -> DataFrame:
        """Return edges ``(a, b)`` with the same connected components as the full similarity graph.

        Each partition of a group is first verified on its own, together with the hub. Texts that
        connect to the hub are settled and need no comparison with each other, so a large group of
        near-duplicates takes linear time. Unsettled texts are then compared with their candidates
        in the other partitions.
        """
        hub_role_exprs = (
            "digest = hub AS settled",
            "digest = hub AS seeks",
            "true AS offers",
        )
        tile_components, metrics = materialize_with_metrics(
            self._per_tile(
                self._members.selectExpr("*", *hub_role_exprs),
                _find_tile_components,
                _TILE_COMPONENT_SCHEMA,
            ),
            unsettled=F.expr("count_if(added IS NOT NULL AND leader != hub)"),
        )
        if metrics["unsettled"]:
            candidates = _prune_candidates(
                tile_components.where("added IS NOT NULL"), self._rule
            )
            tile_components = tile_components.union(
                self._per_tile(
                    materialize(candidates),
                    _find_tile_components,
                    _TILE_COMPONENT_SCHEMA,
                )
            )
        return tile_components.selectExpr("digest AS a", "leader AS b")

    def counted_edges(self, duplicate_counts: DataFrame) -> DataFrame:
        """Return spanning edges ``(a, b)`` whose ``links`` sum to the row count linked to ``a``.

        Each pair of group members is compared in exactly one tile. Links are verified and counted
        there without being materialized as rows.
        """
        grids = self._members.groupBy("hub").agg(
            self._parts(F.col("size")).alias("parts")
        )
        cumulative_window = Window.partitionBy("digest").orderBy("hub")
        tiles = "explode(transform(sequence(0, parts - 1), n -> sort_array(array(part, n))))"
        assignments = (
            lookup_join(self._members, grids, ["hub"], "inner")
            .withColumn("hubs", F.collect_list("hub").over(cumulative_window))
            .withColumn("part", F.pmod(F.xxhash64("digest"), "parts"))
            .join(duplicate_counts, "digest")
            .selectExpr("hub", "digest", "hubs", "rows", "part", f"{tiles} AS tile")
        )
        return self._verified(assignments, _count_tile_links, _LINK_COUNT_SCHEMA)

    def every_link(self) -> DataFrame:
        """Return ``(a, b, similarity)`` for every pair of linked texts."""
        role_exprs = ("false AS settled", "true AS seeks", "true AS offers")
        return self._per_tile(
            self._members.selectExpr("*", *role_exprs), _find_tile_links, _LINK_SCHEMA
        ).distinct()


def _count_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the smallest id and the row count for each distinct text."""
    min_id = F.min(F.col("doc_id").cast("long")).alias("first_id")
    return docs.groupBy(_text_digest().alias("digest")).agg(
        min_id, F.count("*").alias("rows")
    )


def _with_link_counts(
    duplicate_counts: DataFrame, counted_edges: DataFrame
) -> DataFrame:
    """Add ``links``, each text's per-row degree: its exact duplicates plus rows of linked texts."""
    link_counts = counted_edges.groupBy(F.col("a").alias("digest")).agg(
        F.sum("links").alias("links")
    )
    total_links = F.expr("nvl(links, 0) + rows - 1")
    return duplicate_counts.join(link_counts, "digest", "left").withColumn(
        "links", total_links
    )


def _compute_components(
    docs: DataFrame, rule: SimilarityRule, tile_shingles: int, with_links: bool = False
) -> DataFrame:
    """Return the cluster's smallest id and row count for each distinct text that has words.

    ``is_first`` marks the text with that id.
    """
    similarity_join = _SimilarityJoin(docs, rule, tile_shingles)
    duplicate_counts = _count_exact_duplicates(docs)
    if with_links:
        duplicate_counts = materialize(duplicate_counts)
        edges = materialize(similarity_join.counted_edges(duplicate_counts))
        duplicate_counts = _with_link_counts(duplicate_counts, edges)
    else:
        edges = similarity_join.spanning_edges()
    components = connected_components(edges.select("a", "b")).toDF(
        "digest", "component"
    )
    texts = materialize(
        similarity_join.profiles.groupBy("digest")
        .agg(F.max("size").alias("size"))
        .join(duplicate_counts, "digest")
        .join(components, "digest", "left")
        .withColumn("component", F.coalesce("component", "digest"))
    )
    cluster_stats = texts.groupBy("component").agg(
        F.expr("min((first_id IS NULL, first_id, digest)) AS first"),
        F.expr("sum(rows) AS class_rows"),
    )
    return lookup_join(texts, cluster_stats, ["component"]).selectExpr(
        "digest AS key",
        "size",
        "first.first_id",
        "class_rows",
        "digest = first.digest AS is_first",
        *(["links"] if with_links else []),
    )


def cluster_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    tile_shingles: int = SHINGLES_PER_TILE,
    *,
    with_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` (the cluster's row count).

    Text is split on ASCII whitespace and A to Z are lowercased. ``component_id`` is the smallest
    ``doc_id`` in the connected component. No link is missed, and shingles are compared by 64-bit
    hashes. The threshold is inclusive. ``with_links`` also adds ``n_links`` (see
    :func:`count_links`) from the same join, which then has to verify every link.

    Null texts and texts without words have no links. All rows are preserved and clustered by their
    own text, even with duplicate or null ids; a cluster with only null ids has a null
    ``component_id``. Empty input returns no rows. Existing columns with the output names are
    overwritten.
    """
    clusters = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _compute_components(docs, rule, tile_shingles, with_links),
    )
    links_sql = ", nvl(links, 0) AS n_links" if with_links else ""
    result = F.expr(
        "(nvl(size, 0) AS n_shingles, nvl(first_id, bigint(row.doc_id)) AS component_id,"
        f" nvl(class_rows, 1) AS component_size{links_sql})"
    )
    return annotate_with_lookup(docs, _text_digest(), clusters, result)


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per cluster (see :func:`cluster_near_duplicates`).

    Null ids sort last and the other columns break ties; identical rows are also reduced to one. All
    rows without words are kept. Empty input returns no rows. The columns are unchanged.
    """
    duplicate_clusters = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _compute_components(docs, rule, tile_shingles).where("class_rows > 1"),
    )
    keyed_rows = docs.select(_text_digest().alias("key"), F.struct("*").alias("row"))
    sort_keys = (
        F.asc_nulls_last("row.doc_id"),
        F.xxhash64(F.col("row").cast("string")),
    )
    representatives = (
        lookup_join(keyed_rows, duplicate_clusters.where("is_first"), ["key"], "semi")
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("key").orderBy(*sort_keys))
        )
        .where("place = 1")
    )
    return (
        lookup_join(keyed_rows, duplicate_clusters, ["key"], "anti")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return ``(doc_id, other_id, similarity)`` once for each linked pair of distinct texts.

    Exact duplicates are represented by their smallest id; texts with only null ids are excluded.
    Unlike clustering, the output grows quadratically with the size of a near-duplicate group.
    """

    def compute_pairs() -> DataFrame:
        links = materialize(_SimilarityJoin(docs, rule, tile_shingles).every_link())
        id_lookup = materialize(
            _count_exact_duplicates(docs).select("digest", "first_id").dropna()
        )
        for endpoint in "ab":
            links = lookup_join(
                links, id_lookup.toDF(endpoint, f"{endpoint}_id"), [endpoint], "inner"
            )
        return links.selectExpr(
            "least(a_id, b_id) AS doc_id",
            "greatest(a_id, b_id) AS other_id",
            "similarity",
        )

    return materialize_with_cleanup(docs.sparkSession, compute_pairs)


def count_links(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Add ``n_links``, the number of other rows directly linked, including exact duplicates.

    Exact duplicates are counted without being paired. As in :func:`find_similar_pairs`, every link
    between distinct texts is verified, which takes quadratic time in a near-duplicate group, but
    the links are not stored.

    All rows are preserved, even with duplicate or null ids, and texts without words have no links.
    Empty input returns no rows. An existing ``n_links`` column is overwritten.
    """

    def compute_degrees() -> DataFrame:
        similarity_join = _SimilarityJoin(docs, rule, tile_shingles)
        duplicate_counts = materialize(
            _count_exact_duplicates(docs)
            .join(similarity_join.profiles, "digest", "semi")
            .drop("first_id")
        )
        return _with_link_counts(
            duplicate_counts, similarity_join.counted_edges(duplicate_counts)
        ).selectExpr("digest AS key", "links")

    degrees = materialize_with_cleanup(docs.sparkSession, compute_degrees)
    return annotate_with_lookup(
        docs, _text_digest(), degrees, F.expr("struct(nvl(links, 0) AS n_links)")
    )
