"""Detect benchmark contamination: items that appear in documents verbatim or lightly edited.

Each item is indexed by enough of its rarest shingles (anchors) that the remaining ones cannot reach
the threshold alone (a weighted prefix filter). Any matching passage therefore contains an anchor,
and the passages around each anchor are verified by their exact weighted containment of the item's
shingles. Documents are never shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.columns import (
    annotate_with_lookup,
    find_all,
    neighbours,
    text_or_empty,
)
from sightline.operators.skew import lookup_join
from sightline.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_cleanup,
)

# Filter tolerance, so floating-point error cannot drop a passage exactly at the threshold.
_EPSILON = 1e-9


def _shingle_hashes() -> Column:
    """Hash each word bigram, ignoring case and punctuation."""
    words = find_all(F.lower(text_or_empty()), r"[\p{L}\p{M}\p{N}]+")
    return neighbours(words, lambda a, b: F.xxhash64(a, b)).alias("shingles")


def _row_key() -> Column:
    """Build a composite key that distinguishes rows with duplicate or null ids by text hash."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text"))


def _compute_shingle_weights(items: DataFrame, item_count: int) -> DataFrame:
    """Return each item's distinct shingles, weighted by inverse item frequency.

    ``width`` is the passage length: the item's length plus a margin for inserted words.
    """
    item_shingles = items.selectExpr(
        "item",
        "item_id",
        "size(shingles) + 2 * (int(size(shingles) / 4) + 2) AS width",
        "explode(array_distinct(shingles)) AS shingle",
    )
    weights = item_shingles.groupBy("shingle").agg(
        F.log1p(item_count / F.count("*")).alias("weight")
    )
    return item_shingles.join(weights, "shingle")


def _with_pruning_bounds(
    weighted_shingles: DataFrame, min_similarity: float
) -> DataFrame:
    """Flag each item's anchors and the smallest shingle set (``fewest``) reaching the threshold."""
    item_window = Window.partitionBy("item")
    by_weight_desc = item_window.orderBy(F.desc("weight"), "shingle")
    preceding_share = (F.sum("weight").over(by_weight_desc) - F.col("weight")) / F.sum(
        "weight"
    ).over(item_window)
    threshold = min_similarity - _EPSILON
    return weighted_shingles.withColumns(
        {
            "anchor": 1 - preceding_share >= threshold,
            "fewest": preceding_share < threshold,
        }
    )


def _find_candidate_regions(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return text regions, at offset ``begin``, covering all passages that may reach the threshold.

    A region is a block of ``width`` shingles containing an anchor, plus the two adjacent blocks. No
    lambda follows the explode, so the plan stays in codegen and avoids copying text per shingle.
    """
    anchors = index.where("anchor").select("shingle", "item")
    items = index.groupBy("item", "width").agg(
        F.collect_list("shingle").alias("own"), F.count_if("fewest").alias("needed")
    )
    return (
        docs.select(_row_key().alias("key"), _shingle_hashes())
        # A non-outer explode would add a filter that tokenizes each text a second time.
        .selectExpr("*", "posexplode_outer(shingles) AS (place, shingle)")
        .join(F.broadcast(anchors), "shingle")
        .join(F.broadcast(items), "item")
        .withColumn("begin", F.expr("greatest(place - place % width - width, 0)"))
        .withColumn("region", F.expr("slice(shingles, begin + 1, 3 * width)"))
        .where("size(array_intersect(region, own)) >= needed")
        .select("key", "item", "begin", "region")
        .distinct()
    )


def _group_shingles_by_weight(index: DataFrame) -> DataFrame:
    """Group each item's distinct shingles into ``tiers`` of equal weight."""
    return (
        index.groupBy("item", "item_id", "width", "weight")
        .agg(F.collect_list("shingle").alias("shingles"))
        .groupBy("item", "item_id", "width")
        .agg(F.expr("sort_array(collect_list((weight, shingles))) AS tiers"))
    )


def _score_best_passage() -> Column:
    """Return the ``similarity`` and ``earliness`` (negated offset) of a region's best passage.

    Only passages starting at one of the item's shingles are scored, since advancing a passage to
    its first matching shingle never lowers its score.
    """

    def total_weight_sql(shingles_sql: str) -> str:
        return f"aggregate(tiers, 0d, (sum, tier) -> sum + tier.weight * size({shingles_sql}))"

    matched_weight = total_weight_sql(
        "array_intersect(tier.shingles, slice(region, n + 1, width))"
    )
    passage_score = f"({matched_weight} / {total_weight_sql('tier.shingles')} AS similarity, -begin - n AS earliness)"
    in_item = "exists(tiers, tier -> array_contains(tier.shingles, shingle))"
    return F.expr(
        f"array_max(transform(region, (shingle, n) -> if({in_item}, {passage_score}, NULL)))"
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float, max_index_rows: int
) -> DataFrame:
    items, item_count = materialize_with_count(
        benchmark.select("item_id", _shingle_hashes())
        .where("size(shingles) > 0")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "shingles"))
    )
    index, index_row_count = materialize_with_count(
        _with_pruning_bounds(
            _compute_shingle_weights(items, item_count), min_similarity
        )
    )
    docs_to_scan = docs if item_count else docs.limit(0)
    num_shards = max(1, math.ceil(index_row_count / max_index_rows))

    def search_shard(shard: int) -> DataFrame:
        return materialize(
            _find_candidate_regions(
                docs_to_scan, index.where(F.pmod("item", num_shards) == shard)
            )
        )

    candidates = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    return (
        lookup_join(candidates, _group_shingles_by_weight(index), ["item"], "inner")
        .groupBy("key", "item_id")
        .agg(F.max(_score_best_passage()).alias("best"))
        .where(F.col("best.similarity") >= min_similarity)
        .selectExpr(
            "key",
            "key.doc_id",
            "item_id",
            "-best.earliness AS start",
            "best.similarity",
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.7,
    *,
    max_index_rows: int = 2_000_000,
) -> DataFrame:
    """Return ``(key, doc_id, item_id, start, similarity)`` for each item found in a document.

    ``similarity`` is the weighted fraction of the item's two-word shingles in the best passage, and
    ``start`` is the word offset of that passage (the earliest on ties). Shingles shared by more
    items weigh less. A passage is about 1.5 times as long as its item. No passage that reaches
    ``min_similarity`` is missed, and shingles are compared by 64-bit hashes. The shingle index is
    broadcast in shards of about ``max_index_rows`` rows, each costing one scan of the documents.

    Texts and items that are null or shorter than two words never match. Rows with the same
    ``doc_id`` and text share a ``key`` and are reported once; ids may be null. Empty input returns
    no rows. Other columns are ignored.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _match_benchmark_items(docs, benchmark, min_similarity, max_index_rows),
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the highest ``similarity`` (0 without a match).

    ``matches`` is the output of :func:`find_contamination`. All rows are preserved, including
    duplicates. Empty input returns no rows. Existing columns with the output names are overwritten.
    """
    match_stats = matches.groupBy("key").agg(
        F.count("*").alias("items"), F.max("similarity").alias("best")
    )
    result = F.expr(
        "(items IS NOT NULL AS contaminated, nvl(items, 0) AS n_items, nvl(best, 0d) AS similarity)"
    )
    return annotate_with_lookup(docs, _row_key(), match_stats, result)
