"""All abusive sentences in these tests are synthetic."""

import random
import zlib

import pytest

from sightline.llm.abuse_grammar import CASCADE, SYMBOLS, build_clause_grammar
from sightline.llm.queries import toxicity_scores
from sightline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_tuples


def test_composed_grammar_matches_sequential_transducers():
    grammar = build_clause_grammar()
    rng = random.Random(0)
    for _ in range(2000):
        clause = symbols = rng.choices(SYMBOLS, k=rng.randrange(9))
        total_weight = 0.0
        for transducer in CASCADE:
            state, outputs = transducer.start, []
            for symbol in symbols:
                state, output, weight = transducer.step(state, symbol)
                outputs.append(output)
                total_weight += weight
            symbols = outputs
            total_weight = total_weight + transducer.final(state)
        assert grammar.weigh(clause) == pytest.approx(total_weight)


def test_scores_clauses_rather_than_individual_words(spark):
    cases = {
        "You are a complete idiot.": True,
        "You are not an idiot.": False,
        "No, not today, idiot, you loser": True,
        "They said you are an idiot.": False,
        "They said hello. You are an idiot.": True,
        "I will kill you.": True,
        "I won’t kill you.": False,
        "I will kill the process for you.": False,
        "You are kind.": False,
    }
    scored_df = score_toxicity(documents(spark, cases), ToxicityModel())
    result = {
        text: rest
        for text, *rest in collect_tuples(scored_df, "text", "score", "clauses")
    }
    assert {text: score >= 0.7 for text, (score, _) in result.items()} == cases
    _, clauses = result["They said hello. You are an idiot."]
    assert clauses == [{"start": 16, "end": 33, "weight": 5.5}]


def test_fit_learns_insults_without_overfitting_to_duplicated_text(spark):
    def generate_toxic_text(seed):
        return " zorblat ".join(
            generate_text(f"{seed} {part}", 20) for part in range(4)
        )

    duplicated_text = generate_toxic_text("copied") + " quixotic"
    rows = [
        (
            n,
            (
                generate_toxic_text(n)
                if n < 10
                else duplicated_text if n < 60 else generate_text(n, 80)
            ),
        )
        for n in range(200)
    ]
    labels = [(n, int(n < 60)) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (9000, 1),
        (9001, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + edge_case_rows()), "label", "toxic", "score"
    )
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert model.words.keys() - ToxicityModel().words.keys() == {"zorblat"}

    result = collect_tuples(score_toxicity(docs, model), "doc_id", "score")
    assert len(result) == len(rows + edge_case_rows()) and all(
        0 <= score <= 1 for _, score in result
    )
    assert {doc_id for doc_id, score in result if score >= 0.7} == set(range(60))


def test_short_stem_matches_unseen_inflections_but_not_similar_benign_words(spark):
    def generate_text_with(seed, *injected_words):
        return " ".join(
            f"{generate_text(f'{seed} {word}', 20)} {word}" for word in injected_words
        )

    rows = [
        (n, generate_text_with(n, f"qux{n}a", f"qux{chr(97 + n)}", "zorblat"))
        for n in range(20)
    ]
    rows += [
        (n, generate_text_with(n, "zorro", "zorbing", "and")) for n in range(20, 200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 20)) for n, _ in rows], "doc_id long, toxic int"
    )
    model = fit_toxicity(documents(spark, rows), labels_df)
    unseen_texts = [
        generate_text_with(-1, "quxyz", "quxwv", "quxxy"),
        generate_text_with(-2, "zorro", "zorbing", "zorbit"),
    ]
    scores = dict(
        collect_tuples(
            score_toxicity(documents(spark, unseen_texts), model), "doc_id", "score"
        )
    )
    assert scores[0] >= 0.7 > scores[1]


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    result = collect_tuples(
        toxicity_scores(spark, data_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, _ in result
    )
    outcomes = [
        (labels[n], predicted)
        for n, held_out, predicted in result
        if held_out and n in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 50 * outcomes.count(
        (0, 1)
    ) and true_positives > 9 * outcomes.count((1, 0))
