"""Full-text keyword search over report narratives."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.json_values import evaluate_once
from sightline.functions.text import words
from sightline.operators.merge import get_latest_reports
from sightline.sources.scratch import materialize_with_metrics

# BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75


def _tokenize_query(query: str) -> list[str]:
    return "".join(char if char.isalpha() else " " for char in query).lower().split()


def search_reports(
    history: DataFrame, queries: Sequence[str], top_k: int = 20
) -> DataFrame:
    """Return the ``top_k`` reports for each query, ranked by BM25.

    A single pass computes each narrative's length and query term frequencies and collects the
    corpus statistics, which avoids shuffling an exploded token table.
    """
    vocabulary = sorted({term for query in queries for term in _tokenize_query(query)})
    term_columns = {term: f"term_{index}" for index, term in enumerate(vocabulary)}
    term_counts = (
        get_latest_reports(history, "observed")
        .select("number", evaluate_once(words("observed")).alias("words"))
        .where("size(words) > 0")
        .withColumn(
            "found",
            evaluate_once(F.filter("words", lambda word: word.isin(vocabulary))),
        )
        .selectExpr(
            "number AS report_number",
            "size(words) AS length",
            *(
                f"size(found) - size(array_remove(found, '{t}')) AS {term_columns[t]}"
                for t in term_columns
            ),
        )
    )
    term_counts, corpus_stats = materialize_with_metrics(
        term_counts,
        reports=F.count("*"),
        mean_length=F.expr("coalesce(avg(length), 1)"),
        **{name: F.expr(f"count_if({name} > 0)") for name in term_columns.values()},
    )

    def bm25_score(query: str) -> Column:
        length_norm = (
            f"{_K1}d * ({1 - _B}d + {_B}d * length / {corpus_stats['mean_length']}d)"
        )
        term_scores = ["0d"]
        for name in map(term_columns.get, _tokenize_query(query)):
            idf = math.log(
                1
                + (corpus_stats["reports"] - corpus_stats[name] + 0.5)
                / (corpus_stats[name] + 0.5)
            )
            term_scores.append(
                f"{idf}d * {_K1 + 1}d * {name} / ({name} + {length_norm})"
            )
        return F.expr(" + ".join(term_scores))

    scores = (
        F.struct(F.lit(query).alias("search"), bm25_score(query).alias("score"))
        for query in queries
    )
    rank_window = Window.partitionBy("search").orderBy(
        F.round("score", 9).desc(), "report_number"
    )
    return (
        term_counts.select("report_number", F.inline(F.array(*scores)))
        .where("score > 0")
        .select(
            "search",
            F.row_number().over(rank_window).alias("hit_rank"),
            "report_number",
            "score",
        )
        .where(F.col("hit_rank") <= top_k)
    )
