"""Skew-aware joins and scans that stay parallel when one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
never splits a full outer join. Most joins here follow a deduplication on the same key, so hot keys
are detected by sampling the key columns and then salted. Without hot keys, a plain join is used.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.sources.scratch import materialize_with_count
from sightline.sources.sizes import (
    estimate_input_bytes,
    estimate_input_rows,
    is_auto_broadcast,
)

HOT_KEY_ROWS_SETTING = "spark.sightline.hotKeyRows"

_SAMPLED_ROWS_PER_HOT_KEY = 200
# Salts are hash-partitioned, so several small buckets per task balance better than one large one.
_SALTS_PER_TASK = 4
# Each broadcast row holds only three small values.
_MAX_BROADCAST_HOT_KEYS = 1_000_000
# Spark's minimum scan split is 4 MB, but parsing benefits from parallelism at much smaller sizes.
_SCAN_SPLIT_BYTES = 4 << 20
_PARSING_TASK_BYTES = 128 << 10


def get_hot_key_threshold(frame: DataFrame) -> int:
    """Return the row count at which a key is considered too large for a single task."""
    return int(frame.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, "100000"))


def _is_below_skew_threshold(frame: DataFrame) -> bool:
    """Return whether the estimated input row count is below the hot key threshold."""
    return estimate_input_rows(frame) < get_hot_key_threshold(frame)


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition before expensive parsing if the input has too few splits to use all cores."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(frame)
    if not 2 * _PARSING_TASK_BYTES <= input_bytes < cores * _SCAN_SPLIT_BYTES:
        return frame
    return frame.repartition(min(cores, input_bytes // _PARSING_TASK_BYTES))


def hot_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's ``xxhash64`` as ``key`` and its estimated row count as ``rows``."""
    threshold = get_hot_key_threshold(frame)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample = frame.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    counts = sample.groupBy("key").agg((F.count("*") / fraction).alias("rows"))
    return counts.where(F.col("rows") >= threshold)


def has_hot_keys(frame: DataFrame, keys: Sequence[str]) -> bool:
    return not _is_below_skew_threshold(frame) and not hot_keys(frame, keys).isEmpty()


def _build_salting_plan(
    sides: dict[str, DataFrame], keys: Sequence[str]
) -> DataFrame | None:
    """For each hot key, choose the side to split (the one with more rows) and the salt count."""
    hot_key_dfs = [
        hot_keys(df, keys).withColumn("side", F.lit(name))
        for name, df in sides.items()
        if not _is_below_skew_threshold(df)
    ]
    if not hot_key_dfs:
        return None
    num_partitions = int(
        hot_key_dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tasks_expr = f"least(ceil(max(rows) / {get_hot_key_threshold(hot_key_dfs[0])}), {num_partitions})"
    salting_plan, hot_key_count = materialize_with_count(
        reduce(DataFrame.union, hot_key_dfs)
        .groupBy(F.col("key").alias("_hot_key"))
        .agg(
            F.expr("max((rows, side)).side AS _split"),
            F.expr(f"int({_SALTS_PER_TASK} * {tasks_expr}) AS _salts"),
        )
    )
    if not hot_key_count:
        return None
    return (
        F.broadcast(salting_plan)
        if hot_key_count <= _MAX_BROADCAST_HOT_KEYS
        else salting_plan
    )


def _add_salt(
    df: DataFrame, name: str, keys: Sequence[str], salting_plan: DataFrame
) -> DataFrame:
    """Salt hot keys that are split on this side, and replicate those split on the other side.

    The salt is a hash of the row's narrow columns and its input partition ID. Unlike a random salt,
    it is deterministic across task retries, yet separates identical rows in different partitions.
    """
    wide_types = ("string", "binary", "map")
    narrow_cols = [
        column for column, dtype in df.dtypes if not any(t in dtype for t in wide_types)
    ]
    hashed_salt = F.pmod(F.hash("_partition", *narrow_cols), F.col("_salts"))
    keys_not_null = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    first_salt = F.when(F.col("_split") == name, hashed_salt).otherwise(0)
    num_replicas = F.when(
        (F.col("_split") != name) & keys_not_null, F.col("_salts")
    ).otherwise(1)
    return (
        df.withColumn("_partition", F.spark_partition_id())
        .join(salting_plan, F.xxhash64(*keys) == F.col("_hot_key"), "left")
        .withColumn(
            "_salt", F.explode(F.sequence(first_salt, first_salt + num_replicas - 1))
        )
        .withColumn(f"_{name}_copy", num_replicas > 1)
        .drop("_partition", *salting_plan.columns)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    right_repeats: bool = True,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``full``, ``semi`` or ``anti`` equi-join, salting all hot keys.

    Hot key detection recomputes a side's join keys, so pass scans or materialized tables, and
    set ``right_repeats=False`` if the right side has few rows per key.
    """
    keys = list(keys)
    is_semi_or_anti = how in ("semi", "anti")
    sampled_sides = {"left": left} | (
        {"right": right} if right_repeats and not is_semi_or_anti else {}
    )
    salting_plan = _build_salting_plan(sampled_sides, keys)
    if salting_plan is None:
        return left.join(right, keys, how)

    joined = _add_salt(left, "left", keys, salting_plan).join(
        _add_salt(right, "right", keys, salting_plan), [*keys, "_salt"], how
    )
    if not is_semi_or_anti:
        # Drop unmatched replicas: their key has matches under other salts.
        joined = joined.where(
            "(_left_copy IS NOT TRUE OR _right_copy IS NOT NULL)"
            " AND (_right_copy IS NOT TRUE OR _left_copy IS NOT NULL)"
        )
    return joined.drop("_salt", "_left_copy", "_right_copy")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that has at most one row per key.

    The lookup table is broadcast if its source input is small in both rows and bytes; otherwise
    hot keys are salted.
    """
    if estimate_input_bytes(lookup) < _SCAN_SPLIT_BYTES and _is_below_skew_threshold(
        lookup
    ):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, right_repeats=False)


def deduplicate_for_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    filter_first: bool = False,
) -> DataFrame:
    """Apply ``deduplicate`` to the ``rows`` whose key is in ``keys_df``, a table of distinct keys.

    If the keys can be broadcast, rows are filtered before the shuffle. Otherwise all rows are
    shuffled anyway, so they are deduplicated first: the join reuses that shuffle and needs no hot
    key detection. This sorts each input split in full; ``filter_first`` avoids that memory cost at
    the expense of an extra scan.
    """
    is_small = estimate_input_bytes(
        keys_df
    ) < _SCAN_SPLIT_BYTES and _is_below_skew_threshold(keys_df)
    if filter_first or is_small or is_auto_broadcast(keys_df):
        return deduplicate(lookup_join(rows, keys_df, keys_df.columns, "semi"))
    # Use an inner join because the optimizer would push a semi join below the deduplication.
    return deduplicate(rows).join(keys_df, keys_df.columns)
