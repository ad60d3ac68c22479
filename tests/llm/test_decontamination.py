import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from sightline.llm.decontamination import find_contamination, flag_contaminated
from sightline.llm.queries import benchmark_contamination
from sightline.llm.simhash import (
    FINGERPRINT_BITS,
    WINDOW_SIZES,
    MultiIndex,
    simhash_fingerprint,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, collect_tuples


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


def reference_contamination(rows, items, min_similarity):
    """Return (start, similarity) for each matching document-item pair by scanning every passage."""
    shingles_by_item = {n: list(pairwise(text.split())) for n, text in items}
    item_freq = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in set(shingles)
    )

    def idf_weight(shingles):
        return math.fsum(
            math.log1p(len(items) / item_freq[shingle]) for shingle in shingles
        )

    matches = {}
    for doc_id, text in rows:
        bigrams = list(pairwise(text.split()))
        for item_id, item_shingles in shingles_by_item.items():
            shingle_set, width = set(item_shingles), len(item_shingles) + 2 * (
                len(item_shingles) // 4 + 2
            )
            scores = [
                idf_weight(shingle_set.intersection(bigrams[n : n + width]))
                for n in range(len(bigrams))
            ]
            if (max_score := max(scores, default=0)) / idf_weight(
                shingle_set
            ) >= min_similarity:
                start = next(
                    n
                    for n, bigram in enumerate(bigrams)
                    if bigram in shingle_set and scores[n] == max_score
                )
                matches[doc_id, item_id] = start, pytest.approx(
                    max_score / idf_weight(shingle_set)
                )
    return matches


def test_fingerprint_is_bitwise_majority_and_fits_jit_limit(spark, capsys):
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(70)] + [-1] * 60
    cases = [(start, size) for size in WINDOW_SIZES for start in (0, 5, 70, 130 - size)]
    fingerprints_df = spark.createDataFrame(
        [(hashes, *case) for case in cases], "shingles array<long>, start int, size int"
    ).select(simhash_fingerprint().alias("fingerprint"))

    def bitwise_majority(values):
        return sum(
            1 << b
            for b in range(FINGERPRINT_BITS)
            if 2 * sum(x >> b & 1 for x in values) > len(values)
        )

    assert collect_tuples(fingerprints_df) == [
        (bitwise_majority(hashes[start : start + size]),) for start, size in cases
    ]
    fingerprints_df.explain("codegen")
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        0
        < int(re.search(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)[1])
        < 5000
    )


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_multi_index_returns_exactly_the_fingerprints_within_hamming_radius(
    spark, radius
):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(FINGERPRINT_BITS) for _ in range(20)]
    queries = [
        fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(FINGERPRINT_BITS), n_flips))
        for fingerprint in indexed
        for n_flips in [radius, radius + 1] * 20
    ]
    index, (queries_df, indexed_df) = MultiIndex(radius), (
        spark.createDataFrame(
            [(7, fingerprint) for fingerprint in fingerprints],
            "size int, fingerprint long",
        )
        for fingerprints in (queries, indexed)
    )
    actual = set(
        collect_tuples(
            index.search(queries_df, index.entries(indexed_df)),
            "fingerprint",
            "indexed",
        )
    )
    assert actual == {
        (a, b) for a in queries for b in indexed if (a ^ b).bit_count() <= radius
    }


def test_detects_items_of_any_length_at_any_offset(spark):
    items = {
        n: " ".join(f"i{n}w{w}" for w in range(n)) for n in [*range(2, 80), 150, 1000]
    }
    rows = [
        (
            n * 100 + offset,
            f"{generate_text(offset, offset)} {text.upper().replace(' ', ', ')}",
        )
        for n, text in items.items()
        for offset in range(16)
    ]
    tables = documents(spark, rows), make_benchmark_df(spark, items.items())
    matches_df = find_contamination(*tables, max_index_rows=70_000)
    expected = [(doc_id, doc_id // 100, 1.0) for doc_id, _ in rows]
    assert_same_rows(matches_df.select("doc_id", "item_id", "similarity"), expected)


def test_detects_edited_copies_and_ignores_shared_templates(spark):
    template = "which of the following answers is the best one for this question"
    items = [(n, generate_text(f"item {n}", 45)) for n in range(100)]
    items += [
        (100 + n, f"{template} {generate_text(f'question {n}', 5)}") for n in range(50)
    ]
    rows = [
        (-1, f"{template} {generate_text(0, 5)}"),
        (-2, " ".join(sorted(items[0][1].split()))),
    ]
    edited_words = {n: text.split() for n, text in items[:100]}
    for n, words in edited_words.items():
        words[5 + n % 35] = "changed"
        rows.append(
            (n, f"{generate_text(n, n)} {' '.join(words)} {generate_text(-n, 30)}")
        )
    matches_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    actual = collect_tuples(matches_df, "doc_id", "item_id", "similarity")
    assert len(actual) >= 90 and all(doc_id == item_id for doc_id, item_id, _ in actual)

    shingles_by_item = {n: set(pairwise(text.split())) for n, text in items}
    item_freq = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in shingles
    )

    def idf_weight(shingles):
        return sum(math.log1p(len(items) / item_freq[shingle]) for shingle in shingles)

    for n, _, similarity in actual:
        shared_shingles = shingles_by_item[n] & set(pairwise(edited_words[n]))
        assert similarity == pytest.approx(
            idf_weight(shared_shingles) / idf_weight(shingles_by_item[n])
        )


@pytest.mark.parametrize(
    "min_similarity, max_index_rows", [(0.45, 5000), (0.7, 5000), (0.9, 500)]
)
def test_edited_copy_detection_matches_brute_force(
    spark, min_similarity, max_index_rows
):
    # The benchmark items and their corrupted copies are synthetic.
    rng, rows = random.Random(0), []
    items = [
        (
            n,
            f"{generate_text('opening', n % 7)} {generate_text(f'item {n}', 3 + 3 * n)}",
        )
        for n in range(25)
    ]
    for n in range(400):
        words = items[n % 25][1].split()
        for _ in range(1 + n // 25 % 8):
            pos = rng.randint(0, len(words))
            n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1), (0, 6)])
            words[pos : pos + n_deleted] = ["changed"] * n_inserted
        prefix, suffix = (
            generate_text(f"{side} {n}", rng.choice([0, n % 130])) for side in "ab"
        )
        rows.append((n, f"{prefix} {' '.join(words)} {suffix}"))
    tables = documents(spark, rows), make_benchmark_df(spark, items)
    matches_df = find_contamination(
        *tables, min_similarity, max_index_rows=max_index_rows
    )
    actual = collect_tuples(matches_df, "doc_id", "item_id", "start", "similarity")
    expected = reference_contamination(rows, items, min_similarity)
    assert len(actual) == len(expected) > 0
    assert {row[:2]: row[2:] for row in actual} == expected


def test_match_at_threshold_requires_shingles_within_one_passage(spark):
    # Synthetic data: a match needs any 7 of the item's 10 shingles within an 18-shingle passage.
    words = [f"w{n}" for n in range(11)]
    matching = [words[n : n + 8] for n in range(4)] + [
        words[:4] + ["gap"] * 10 + words[6:]
    ]
    non_matching = [words[:7], words[:4] + ["gap"] * 11 + words[6:]]
    texts = [
        " ".join(["lead"] * offset + variant)
        for variant in matching + non_matching
        for offset in range(40)
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, [(1, " ".join(words))])
    )
    expected = [(n, n % 40) for n in range(40 * len(matching))]
    assert_same_rows(matches_df.select("doc_id", "start"), expected)


def test_handles_edge_case_documents_and_items(spark, any_size):
    item = generate_text("item", 20)
    rows = edge_case_rows() + [(None, item), (9001, item), (9001, item)]
    rows.append((7, f"{generate_text(1, 60_000)} {item}"))
    docs = with_conflicting_columns(
        documents(spark, rows), "contaminated", "shingles", "size"
    )
    items_df = make_benchmark_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "th")]
    )
    flagged_df = flag_contaminated(
        docs, find_contamination(docs, items_df.withColumn("size", F.lit(0)))
    )
    expected = [
        (n, has_item, 2 * has_item)
        for n, text, *_ in rows
        for has_item in [item in (text or "")]
    ]
    assert_same_rows(flagged_df.select("doc_id", "contaminated", "n_items"), expected)


def test_query_flags_documents_containing_benchmark_items(spark, given_tables):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = [normalize(item["text"]) for item in read_rows(given_tables, "benchmark")]
    expected = [
        (doc["doc_id"], any(map(normalize(doc["text"]).__contains__, items)))
        for doc in read_rows(given_tables, "documents")
    ]
    result = benchmark_contamination(spark, given_tables)
    assert_same_rows(result.select("doc_id", "contaminated"), expected)
