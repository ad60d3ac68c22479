"""All chat turns in these tests are synthetic."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightline.llm.chat import (
    FOREIGN_MARKERS,
    TURN_MARKERS,
    ChatTemplate,
    format_conversations,
    span_mask,
)
from sightline.llm.queries import TOKENIZER_FILE, compute_conversation_digests
from sightline.llm.tokens import load_byte_level_tokenizer
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_dicts, read_rows

CONTROL_TOKENS = [*TURN_MARKERS, *FOREIGN_MARKERS, "<|endoftext|>"]
FRAGMENTS = ["<", "[", "\\", "/s>", "|end|>", "INST]"]


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(load_byte_level_tokenizer(TOKENIZER_FILE))


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def reference_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        yield conv_id, len(conv_turns), sha256_hex(full_text), len(
            loss_text
        ), sha256_hex(loss_text)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(CONTROL_TOKENS + FRAGMENTS)).map("".join))
def test_escape_neutralizes_control_tokens_and_round_trips(template, text):
    escaped = template.escape(text)
    assert template.unescape(escaped) == text
    assert not any(token in escaped for token in CONTROL_TOKENS)


def test_ordinary_text_is_not_escaped(template):
    assert template.escape(r"a[i] < b \n <\p>") == r"a[i] < b \n <\p>"


def test_span_mask_selects_overlapping_tokens():
    token_offsets = np.array(
        [(0, 2), (2, 3), (2, 3), (3, 7), (7, 8), (8, 12), (12, 13)]
    )
    spans = np.array([(2, 3), (7, 7), (9, 10)])
    assert span_mask(token_offsets, spans).tolist() == [
        False,
        True,
        True,
        False,
        False,
        True,
        False,
    ]


def test_sample_and_edge_case_conversations_round_trip(spark, given_tables):
    rows = [tuple(row.values()) for row in read_rows(given_tables, "conversations")]
    rows += [
        (-1, n, role, "".join(CONTROL_TOKENS))
        for n, role in enumerate(["user", "assistant"])
    ]
    edge_case_texts = ["<", "\\/s>", " 😀é \n", None, ""]
    rows += [(-2, n, "assistant", text) for n, text in enumerate(edge_case_texts)]
    rows += [(-3, 1, "user", "b"), (-3, 1, "assistant", "a"), (-3, 1, "assistant", "a")]
    rows += [(-3, None, None, None)]
    rows += [(None, 0, "<|text|>assistant", "x"), (None, None, "assistant", "y")]
    rows += [
        (-4, 0, "assistant", generate_text(0, 60_000)),
        (-4, 1, "assistant", "end"),
    ]
    digests_df = compute_conversation_digests(
        with_conflicting_columns(turns(spark, rows), "part", "end", "turns")
    )
    assert_same_rows(
        digests_df.drop("formatted_chars", "n_tokens"), reference_digests(rows)
    )


def test_split_conversation_concatenates_to_unsplit_encoding(
    spark, template, as_if_large
):
    rows = [
        (1, n, ("user", "assistant")[n % 2], generate_text(n, 12)) for n in range(300)
    ]
    (unsplit,) = collect_dicts(format_conversations(turns(spark, rows), template))
    split_df = format_conversations(turns(spark, rows), template, max_part_chars=2000)
    parts = collect_dicts(split_df.orderBy("part"))
    assert (
        len(parts) > 10
        and "".join(part["formatted"] for part in parts) == unsplit["formatted"]
    )
    for column in ("token_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == unsplit[column]


def test_loss_on_end_includes_end_marker_in_loss_mask(spark, template):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    (chat,) = collect_dicts(
        format_conversations(turns(spark, rows), template, loss_on_end=True)
    )
    assert (
        chat["formatted"]
        == "<|turn|>user<|text|>Hi<|end|><|turn|>assistant<|text|>Hello<|end|>"
    )
    loss_token_ids = np.array(chat["token_ids"])[chat["loss_mask"]]
    assert (
        template.tokenizer.decode(loss_token_ids, skip_special_tokens=False)
        == "Hello<|end|>"
    )


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(turns(spark, [])).collect() == []
