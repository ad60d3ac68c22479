import random
import re

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from sightline.llm.queries import TOKENIZER_FILE, token_counts
from sightline.llm.tokens import (
    count_tokens,
    load_byte_level_tokenizer,
    build_pre_tokenizer_pattern,
    get_single_token_vocab,
)
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, read_rows, collect_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return load_byte_level_tokenizer(TOKENIZER_FILE)


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_random_texts(count):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x1c\x85\xa0 '",
        "  ",
        "'s",
        "'LL",
        "'re",
        "the",
        "42",
        "é",
        "!?",
        "²",
    ]
    fragments += [chr(rng.randrange(0x3000)) for _ in range(20)]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def test_pattern_matches_pre_tokenizer_splits(tokenizer):
    split = re.compile(build_pre_tokenizer_pattern(tokenizer)).findall
    for text in [*generate_random_texts(3000), "".join(map(chr, range(0x3000)))]:
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(text)
        assert split(text) == [text[start:end] for _, (start, end) in pre_tokens]


def test_counts_match_tokenizer_on_edge_case_and_random_texts(spark, tokenizer):
    special_texts = [
        "<|endoftext|>",
        "a <|endoftext|> b<|endoftext|><|endoftext|",
        "� ��",
    ]
    rows = edge_case_rows() + list(
        enumerate(generate_random_texts(600) + special_texts)
    )
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), tokenizer
    )
    expected = [(row[0], reference_token_count(tokenizer, row[1])) for row in rows]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)


def test_single_token_vocab_excludes_entries_unreachable_by_merges(spark):
    vocabulary = {
        entry: n for n, entry in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tiny_tokenizer = Tokenizer(
        models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tiny_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert get_single_token_vocab(tiny_tokenizer) == set(vocabulary) - {"abc"}
    counts_df = count_tokens(documents(spark, ["abc", "ab"]), tiny_tokenizer)
    assert collect_tuples(counts_df, "n_tokens", "n_whole_tokens") == [(2, 0), (1, 1)]


def test_rejects_tokenizer_that_alters_text():
    with pytest.raises(ValueError, match="byte-level"):
        load_byte_level_tokenizer("word_bpe_49k.json")


def test_query_matches_tokenizer_counts(spark, given_tables, tokenizer):
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 1024)
        for doc in read_rows(given_tables, "documents")
        for count in [reference_token_count(tokenizer, doc["text"])]
    ]
    assert_same_rows(token_counts(spark, given_tables).drop("n_whole_tokens"), expected)
