import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sightline.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    ngram_buckets,
)
from sightline.llm.queries import quality_verdicts
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, read_rows, collect_tuples

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_statistics(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "#<", "😀", " ", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    boundary_text = " ".join(["a"] * 25 + [f"w{n}" for n in range(25)])
    rows = edge_case_rows() + list(
        enumerate([*texts, "a a a", "a a a a", "ab " * 50_000, boundary_text])
    )
    docs = with_conflicting_columns(documents(spark, rows), "n_words", "kept")
    actual = collect_tuples(
        score_quality(docs, QualityModel([0])), *BASE_COLUMNS, "kept"
    )
    expected = [reference_statistics(*row) for row in rows]
    assert_same_rows(actual, [(*row, not row[-1]) for row in expected])


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    trusted_texts = [generate_text(n, 200) for n in range(20)]
    noisy_texts = [generate_text(-n, 200).replace(" ", " | ") for n in range(1, 6)]
    docs = documents(spark, trusted_texts + noisy_texts)
    buckets = dict(
        collect_tuples(docs.select("text", ngram_buckets(F.col("text"), 512)))
    )
    trusted_counts = Counter(n for text in trusted_texts for n in buckets[text])
    raw_counts = Counter(
        n for text in trusted_texts + noisy_texts for n in buckets[text]
    )
    scale = trusted_counts.total() / raw_counts.total()

    model = fit_quality_model(docs, documents(spark, trusted_texts), buckets=512)
    for text, log_ratio, kept in collect_tuples(
        score_quality(docs, model), "text", "log_ratio", "kept"
    ):
        log_ratios = [
            math.log((trusted_counts[n] + 5) / (raw_counts[n] * scale + 5))
            for n in buckets[text]
        ]
        assert len(log_ratios) == 2 * len(text.split()) - 1
        assert log_ratio == pytest.approx(sum(log_ratios) / len(log_ratios), abs=5e-4)
        assert kept == (text in trusted_texts)


def test_tokens_split_only_on_ascii_whitespace_and_punctuation(spark):
    separators = [*map(chr, range(256)), "\N{EM DASH}", "😀"]
    docs = documents(spark, [f"a{separator}b" for separator in separators])
    token_counts = [
        1 + (c in string.whitespace) + 2 * (c in string.punctuation) for c in separators
    ]
    counts_df = docs.select("doc_id", F.size(ngram_buckets(F.col("text"), 64)))
    assert_same_rows(
        counts_df, [(n, 2 * count - 1) for n, count in enumerate(token_counts)]
    )


def test_log_ratios_are_zero_without_trusted_text(spark):
    model = fit_quality_model(
        documents(spark, edge_case_rows(100)), documents(spark, []), buckets=64
    )
    assert model.log_ratios == [0] * 64


def test_query_agrees_with_labels(spark, given_tables):
    result = collect_tuples(
        quality_verdicts(spark, given_tables), *BASE_COLUMNS, "kept"
    )
    docs = read_rows(given_tables, "documents")
    assert_same_rows(
        [row[:-1] for row in result], [reference_statistics(*d.values()) for d in docs]
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(given_tables, "labels")
    }
    is_correct = [
        kept == labels[n]
        for n, *_, failed, kept in result
        if n in labels and not failed
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)
