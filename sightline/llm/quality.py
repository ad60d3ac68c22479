"""Quality filtering based on text statistics and a likelihood ratio over hashed n-grams.

The ratio compares a multinomial model of trusted texts with one of the raw corpus (Xie et al.,
"Data selection for language models via importance resampling", 2023). All text processing runs in
the JVM.
"""

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.columns import (
    WORD_PATTERN,
    annotate,
    find_all,
    let,
    neighbours,
    total,
    text_or_empty,
)

# Matches words and runs of punctuation. Case is preserved, since all-caps text signals low quality.
# Java checks an explicit character list with one table lookup, which is about twice as fast as a
# union of named character classes.
_TOKEN_PATTERN = (
    rf"[^{re.escape(string.whitespace + string.punctuation)}]++|\p{{Punct}}++"
)
# Log ratios are stored as fixed-point integers (thousandths) so that their sums are exact.
_LOG_RATIO_SCALE = 1000


@dataclass(frozen=True)
class QualityModel:
    """Stores log(trusted probability / raw probability) for each hash bucket, in thousandths."""

    log_ratios: list[int]


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Return the hash bucket of each unigram and bigram in the text."""

    def to_buckets(hashes: Column) -> Column:
        unigrams = F.transform(hashes, lambda x: F.pmod(x, buckets))
        return F.concat(
            unigrams, neighbours(hashes, lambda a, b: F.pmod(F.hash(a, b), buckets))
        )

    return let(
        F.transform(find_all(text, _TOKEN_PATTERN), lambda token: F.hash(token)),
        to_buckets,
    )


def fit_quality_model(
    corpus_df: DataFrame,
    trusted_df: DataFrame,
    buckets: int = 1 << 15,
    smoothing: float = 5.0,
) -> QualityModel:
    """Count the n-grams in ``text`` for both DataFrames and compute each bucket's log ratio.

    Raw counts are scaled to the trusted total before ``smoothing`` is added to both, so a bucket
    with few observations has a ratio near 1. If either DataFrame has no tokens, every ratio is 1.
    """
    texts_df = corpus_df.selectExpr("text", "false AS trusted").union(
        trusted_df.selectExpr("text", "true")
    )
    counts = (
        texts_df.select(
            "trusted", ngram_buckets(text_or_empty(), buckets).alias("buckets")
        )
        .select("trusted", F.explode_outer("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count_if("trusted"), F.count_if(~F.col("trusted")))
        .dropna()
        .collect()
    )
    trusted_total = sum(row[1] for row in counts)
    raw_total = sum(row[2] for row in counts)
    log_ratios = [0] * buckets
    for bucket, trusted_count, raw_count in counts if raw_total else ():
        expected_count = raw_count * trusted_total / raw_total
        ratio = (trusted_count + smoothing) / (expected_count + smoothing)
        log_ratios[bucket] = round(_LOG_RATIO_SCALE * math.log(ratio))
    return QualityModel(log_ratios)


def log_likelihood_ratio(text: Column, model: QualityModel) -> Column:
    """Return the mean log ratio of the text's n-grams, or 0 if it has none."""
    # A single string literal takes one Py4J call, and the optimizer constant-folds it into an array.
    log_ratios = F.split(F.lit(",".join(map(str, model.log_ratios))), ",").cast(
        "array<long>"
    )

    def mean_log_ratio(buckets: Column) -> Column:
        return (
            total(buckets, lambda i: log_ratios[i])
            / F.greatest(F.size(buckets), F.lit(1))
            / _LOG_RATIO_SCALE
        )

    return let(ngram_buckets(text, len(model.log_ratios)), mean_log_ratio)


def _filter_duplicate_keys(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort by that key first."""

    def keep_adjacent_duplicates(sorted_values: Column, keys: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda _, i: (keys[i] == F.get(keys, i - 1))
            | (keys[i] == F.get(keys, i + 1)),
        )

    return let(
        F.sort_array(values),
        lambda items: let(
            F.transform(items, key_fn),
            lambda keys: keep_adjacent_duplicates(items, keys),
        ),
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words that belong to a trigram occurring more than once.

    Candidates are found by sorting longs that pack each trigram's hash and start index. Only those
    candidates are compared as strings, to rule out hash collisions.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(start)).alias("run"), start.alias("start")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda start: F.shiftleft(F.hash(*trigram_at(start)).cast("long"), 32) + start,
    )
    candidates = F.transform(
        _filter_duplicate_keys(packed_hashes, lambda x: F.shiftright(x, 32)),
        unpack_trigram,
    )
    starts = _filter_duplicate_keys(candidates, lambda x: x["run"])["start"]
    repeated_positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + 2))
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(repeated_positions))
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Compute ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(find_all(text, WORD_PATTERN), compute_stats)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_ratio: float = 0.8,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the :func:`text_statistics` of ``text``, ``log_ratio``, ``base_failed`` and ``kept``.

    A text fails the base rules if it is too short or too repetitive. Otherwise it is kept if the
    geometric mean of its n-grams' likelihood ratios (trusted text vs. corpus) is at least
    ``min_ratio``. A text exactly at a threshold passes.

    Each row, including duplicates, is scored independently and without truncation. Null and empty
    texts get 0 for every metric. Empty input returns no rows. Existing columns with the same names
    as the output columns are overwritten.
    """
    stats_df = annotate(docs, text_statistics(text_or_empty()))
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )

    def build_output(log_ratio: Column) -> Column:
        is_kept = (~base_failed & (log_ratio >= math.log(min_ratio))).alias("kept")
        return F.struct(
            base_failed.alias("base_failed"), is_kept, log_ratio.alias("log_ratio")
        )

    return annotate(
        stats_df, let(log_likelihood_ratio(text_or_empty(), model), build_output)
    )
