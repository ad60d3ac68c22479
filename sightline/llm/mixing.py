"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's token target, this module picks those that minimize
KL divergence from the corpus distribution, subject to a cap on copies per document. Additional soft
constraints preserve the token share of each size band, so that upsampling a source of short texts
does not underrepresent long ones. The solution is an exponential tilt, ``rate = min(cap,
exp(source multiplier + band multiplier))``, with the Lagrange multipliers found by Newton's method
on the convex dual.

Per-source data stays in DataFrames; only aggregates by size band are collected to the driver.
"""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.columns import (
    WORD_PATTERN,
    annotate,
    annotate_with_lookup,
    let,
    text_or_empty,
)
from sightline.operators.ordered import with_position
from sightline.operators.skew import get_hot_key_threshold, lookup_join
from sightline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_NUM_SIZE_BANDS = 12
# Ridge penalty: a band's relative deviation from its target is this fraction of its multiplier.
_BAND_TOLERANCE = 0.1
_NEWTON_STEPS, _TOLERANCE = 40, 1e-3
_NUM_ROUNDING_BUCKETS = 1024


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Return a function that looks up weights by source, using ``default`` if unlisted or null."""
    weight_map = F.create_map(
        *(F.lit(item) for pair in weights.items() for item in pair)
    )
    weight = F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default))
    return lambda sources_df: sources_df.withColumn("weight", weight.cast("double"))


def cyclic_weights(*cycle: float) -> WeightFunction:
    """Return a function that assigns weights round-robin in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        is_large = sources_df.count() >= get_hot_key_threshold(sources_df)
        ranked_df = with_position(
            sources_df, [], [F.asc_nulls_last("source")], split=is_large
        )
        index = ((F.col("position") - 1) % len(cycle)).cast("int")
        return ranked_df.withColumn(
            "weight", F.lit(list(map(float, cycle)))[index]
        ).drop("position")

    return assign_weights


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))


def _size_band(size: Column) -> Column:
    """Return the size band index. Band boundaries grow 4x, and the last band is unbounded."""
    return F.least((F.length(F.bin(size)) / 2).cast("int"), F.lit(_NUM_SIZE_BANDS - 1))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _with_targets(sources_df: DataFrame, budget: float, cap: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over ``cap`` times a source's size."""
    max_tokens = cap * F.col("source_size")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_uncapped = weight * scale < max_tokens
        uncapped_weight, capped_tokens = sources_df.select(
            F.sum(F.when(is_uncapped, weight)),
            F.sum(F.when(~is_uncapped, max_tokens).otherwise(0)),
        ).first()
        if not uncapped_weight or (budget - capped_tokens) / uncapped_weight <= scale:
            return sources_df.withColumn("target", F.least(weight * scale, max_tokens))
        scale = (budget - capped_tokens) / uncapped_weight


def _with_rates(sources_df: DataFrame, multipliers: np.ndarray, cap: int) -> DataFrame:
    """Add per-band sampling ``rates``, solving for the multiplier that meets each source's target.

    A source's sampled token count is concave and piecewise linear in the exponential of its
    multiplier, so Newton's method converges from zero in at most one step per band.
    """
    tilts = F.lit(np.exp(multipliers).tolist())

    def capped_rate(scale: Column, tilt: Column) -> Column:
        return F.least(scale * tilt, F.lit(float(cap)))

    def newton_step(scale: Column, _: Column) -> Column:
        sampled = F.zip_with(
            "tokens", tilts, lambda tokens, tilt: tokens * capped_rate(scale, tilt)
        )
        slopes = F.zip_with(
            "tokens",
            tilts,
            lambda tokens, tilt: tokens * tilt * (scale * tilt < cap).cast("int"),
        )
        return scale + F.zeroifnull(
            F.try_divide(F.col("target") - _array_sum(sampled), _array_sum(slopes))
        )

    source_scale = F.aggregate(tilts, F.lit(0.0), newton_step)
    rates = let(
        source_scale,
        lambda scale: F.transform(tilts, lambda t: F.round(capped_rate(scale, t), 9)),
    )
    return annotate(sources_df, F.struct(rates.alias("rates")))


def _band_derivatives(rates_df: DataFrame, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled tokens per band and the dual's Hessian with source multipliers eliminated."""
    sampled = F.zip_with("tokens", "rates", lambda tokens, rate: tokens * rate)
    uncapped = F.zip_with(
        sampled, "rates", lambda tokens, rate: tokens * (rate < cap).cast("int")
    )

    def schur_complement(band_tokens: Column, total: Column) -> Column:
        def build_row(tokens: Column, i: Column) -> Column:
            shares = F.transform(band_tokens, lambda x: F.try_divide(x, total))
            return F.transform(
                shares, lambda share, j: tokens * ((i == j).cast("int") - share)
            )

        return F.flatten(F.transform(band_tokens, build_row))

    hessian = let(
        uncapped,
        lambda tokens: let(
            _array_sum(tokens), lambda total: schur_complement(tokens, total)
        ),
    )
    terms_df = rates_df.select(F.posexplode(F.concat(sampled, hessian))).fillna(0.0)
    sums = np.array(
        [value for _, value in sorted(terms_df.groupBy("pos").sum("col").collect())]
    )
    return sums[:_NUM_SIZE_BANDS], sums[_NUM_SIZE_BANDS:].reshape(
        _NUM_SIZE_BANDS, _NUM_SIZE_BANDS
    )


def _balance_bands(
    sources_df: DataFrame, band_targets: np.ndarray, cap: int
) -> DataFrame:
    """Solve for the band multipliers with damped Newton steps and add the resulting ``rates``.

    Each step runs one aggregation over the sources. Every iterate meets the source targets exactly.
    """
    ridge = _BAND_TOLERANCE * np.maximum(band_targets, 1)
    multipliers = np.zeros(_NUM_SIZE_BANDS)
    step = np.zeros(_NUM_SIZE_BANDS)
    best_residual = np.inf
    for _ in range(_NEWTON_STEPS if band_targets.any() else 0):
        candidate = (multipliers - step).round(6)
        sampled, hessian = _band_derivatives(
            _with_rates(sources_df, candidate, cap), cap
        )
        gradient = sampled - band_targets + ridge * candidate
        residual = np.linalg.norm(gradient / np.maximum(band_targets, 1))
        if residual >= best_residual:
            step /= 2
            continue
        multipliers, best_residual = candidate, residual
        if residual < _TOLERANCE:
            break
        step = np.linalg.solve(hessian + np.diag(ridge), gradient)
        step /= max(1.0, np.abs(step).max() / 4)
    return _with_rates(sources_df, multipliers, cap)


def _rate_and_bucket(doc_id: Column, size: Column, seed: int) -> tuple[Column, Column]:
    """Return a document's sampling rate and rounding bucket (null if the rate is an integer).

    Uses Pareto order sampling: a document falls in the lower half of the buckets with probability
    equal to the fractional part of its rate.
    """
    rate = F.when(size > 0, F.col("rates")[_size_band(size)]).otherwise(0.0)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), doc_id, size), 1 << 40) + 0.5) / (1 << 40)
    down_weight = uniform * (1 - rate % 1)
    up_weight = (1 - uniform) * (rate % 1)
    return rate, F.when(
        up_weight > 0,
        (_NUM_ROUNDING_BUCKETS * down_weight / (down_weight + up_weight)).cast("int"),
    )


def _select_round_up_buckets(
    sizes_df: DataFrame, rates_df: DataFrame, seed: int
) -> DataFrame:
    """Select the buckets (``lots``) to round up per source to cover the rates' fractional parts.

    Buckets are selected greedily in order. A bucket that overshoots the target is skipped, unless
    selecting all later buckets instead would end further from the target.
    """
    rate, bucket = _rate_and_bucket(F.col("doc_id"), F.col("size"), seed)
    selected_buckets_sql = """aggregate(
        queue,
        (owed AS owed, queued AS queued, CAST(array() AS array<int>) AS lots),
        (s, next) -> if(
            next.tokens <= s.owed OR s.queued < 2 * s.owed,
            (s.owed - next.tokens AS owed, s.queued - next.tokens AS queued,
                array_append(s.lots, next.lot) AS lots),
            (s.owed AS owed, s.queued - next.tokens AS queued, s.lots AS lots)),
        s -> s.lots) AS lots"""
    return (
        lookup_join(sizes_df, rates_df.select("key", "rates"), ["key"])
        .groupBy("key", bucket.alias("lot"))
        .agg(
            F.sum("size").alias("tokens"),
            F.sum((F.col("size") * (rate % 1)).cast("decimal(18, 6)")).alias("owed"),
        )
        .where("lot IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr("sort_array(collect_list((lot, tokens))) AS queue"),
            F.expr("double(sum(owed)) AS owed"),
            F.expr("sum(tokens) AS queued"),
        )
        .selectExpr("key", selected_buckets_sql)
    )


def _build_sampling_plan(
    sizes_df: DataFrame, weights: WeightFunction, share: float, cap: int, seed: int
) -> DataFrame:
    sizes_df = materialize(sizes_df)
    size_by_band = (
        F.when(_size_band(F.col("size")) == n, F.col("size")).otherwise(0)
        for n in range(_NUM_SIZE_BANDS)
    )
    sources_df, band_metrics = materialize_with_metrics(
        sizes_df.groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            F.array(*map(F.sum, size_by_band)).alias("tokens"),
        )
        .withColumn("source", F.col("key")[0]),
        **{
            f"band {n}": F.zeroifnull(F.sum(F.col("tokens")[n]))
            for n in range(_NUM_SIZE_BANDS)
        },
    )
    band_tokens = np.array(
        [band_metrics[f"band {n}"] for n in range(_NUM_SIZE_BANDS)], float
    )
    targets_df, metrics = materialize_with_metrics(
        _with_targets(weights(sources_df), share * float(band_tokens.sum()), cap),
        mix=F.zeroifnull(F.sum("target")),
    )
    rates_df = materialize(
        _balance_bands(
            targets_df, band_tokens * metrics["mix"] / max(band_tokens.sum(), 1), cap
        )
    )
    plan_df = rates_df.join(
        _select_round_up_buckets(sizes_df, rates_df, seed), "key", "left"
    )
    return plan_df.select("key", "source_size", "target", "rates", "lots")


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken``, ``rate`` and integer ``copies``.

    The token budget is ``share`` times the corpus's token count, subject to at most ``max_copies``
    per document. ``size`` gives each document's token count and defaults to the word count of
    ``text``. Rounding is balanced within each ``source``, so its sampled tokens (``taken``) stay
    close to its ``target``. Rounding depends only on ``seed``, ``doc_id`` and size, so reruns are
    deterministic.

    A null source is treated as a separate source. Documents without tokens get zero copies.
    Duplicate rows are each counted and get the same number of copies. Empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.
    """
    size = F.zeroifnull(word_count() if size is None else size).cast("long")
    sized_docs = annotate(docs, F.struct(size.alias("size")))
    # Wrap the source in an array to make the join null-safe.
    join_key = F.array(F.col("source").cast("string"))
    sizes_df = sized_docs.select(
        join_key.alias("key"), F.col("doc_id").cast("long"), "size"
    )
    plan_df = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _build_sampling_plan(sizes_df, weights, share, max_copies, seed),
    )
    rate, bucket = _rate_and_bucket(
        F.col("row.doc_id").cast("long"), F.col("row.size"), seed
    )
    copies = F.floor(rate) + F.zeroifnull(F.array_contains("lots", bucket).cast("int"))
    result = F.struct(
        "source_size",
        "target",
        (copies * F.col("row.size")).alias("taken"),
        rate.alias("rate"),
        copies.alias("copies"),
    )
    return annotate_with_lookup(sized_docs, join_key, plan_df, result)


def expand_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered from 1 in the ``copy`` column."""
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return mixed_df.where("copies > 0").withColumn("copy", copy_number)
