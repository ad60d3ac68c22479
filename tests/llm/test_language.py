import zlib
from collections import Counter

import numpy as np

from sightline.llm.language import (
    fit_languages,
    identify_languages,
    profiles,
    trigram_vectors,
)
from sightline.llm.queries import language_predictions
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_tuples


def embed_trigram(trigram):
    first, second, third = map(ord, trigram)
    return trigram_vectors(np.array([first << 42 | second << 21 | third]), 2048)[
        0
    ].astype(int)


def test_profile_is_weighted_sum_of_trigram_vectors():
    texts = [
        generate_text(1, 3000, "de") + " " + generate_text(2, 3000, "ru"),
        "",
        "Ab, ab 12 c",
    ]
    for text, profile in zip(texts, profiles(texts, 2048)):
        words = [
            f" {word} "
            for word in text.lower().replace(",", "").split()
            if word.isalpha()
        ]
        counts = Counter(
            word[n : n + 3] for word in words for n in range(len(word) - 2)
        )
        expected = sum(
            round(4 * count**0.5) * embed_trigram(trigram)
            for trigram, count in counts.items()
        )
        assert (profile == expected).all()


def test_trigram_vectors_are_sensitive_to_letter_order():
    assert all(
        abs(embed_trigram("abc") @ embed_trigram(other)) < 200
        for other in ("cba", "bca", "abd", "aab")
    )


def test_handles_edge_case_rows_unseen_scripts_and_ties(spark):
    examples = [
        (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(5)
    ]
    relabeled_examples = [(n, text, "zz") for n, text, lang in examples if lang == "ru"]
    model = fit_languages(
        documents(spark, examples + relabeled_examples + edge_case_rows())
    )
    assert model.languages == ["de", "en", "ru", "zz"]

    rows = [*edge_case_rows(), (1, generate_text(9, 9, "ru")), (2, "12 + 3")]
    rows.append((3, "καλημέρα σε όλους τους φίλους"))
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score"), model
    )
    result = collect_tuples(predictions_df, "doc_id", "lang_pred", "score", "rejected")
    assert len(result) == len(rows) and all(
        0 <= score <= 1 for _, _, score, _ in result
    )
    by_id = {doc_id: (lang, rejected) for doc_id, lang, _, rejected in result}
    assert {by_id[n] for n in (9000, 9002, 9003, 2)} == {("und", True)}
    assert by_id[9004] == ("en", False) and by_id[1] == ("ru", False) and by_id[3][1]


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = documents(spark, ["word", "1"])
    predictions_df = identify_languages(docs, fit_languages(docs))
    assert collect_tuples(predictions_df, "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]


def test_held_out_accuracy_without_label_leakage(spark, given_tables, tmp_path):
    docs = read_rows(given_tables, "documents")
    held_out_labels = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 4 == 2
    }
    rows = [
        (d["doc_id"], d["text"], "xx" if d["doc_id"] in held_out_labels else d["lang"])
        for d in docs
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = language_predictions(spark, str(tmp_path)).where("held_out")
    predicted = dict(collect_tuples(result, "doc_id", "lang_pred"))
    assert predicted.keys() == held_out_labels.keys() and "xx" not in predicted.values()
    assert (
        np.mean([predicted[doc_id] == lang for doc_id, lang in held_out_labels.items()])
        > 0.98
    )
