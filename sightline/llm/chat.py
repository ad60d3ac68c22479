"""Format and tokenize conversations, with a loss mask aligned by character offsets."""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from sightline.operators.ordered import with_window_columns
from sightline.operators.parsing import parse_column
from sightline.operators.skew import has_hot_keys

TURN_MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
# Control strings from other common chat templates, also escaped to prevent token injection.
FOREIGN_MARKERS = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_DECODED_PART_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "part", *_COUNT_COLUMNS), pa.int64())
    | dict.fromkeys(("turns", "loss"), pa.binary())
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


class ChatTemplate:
    """Renders each turn as ``<|turn|>role<|text|>text<|end|>``.

    The markers are added as special tokens to a copy of the tokenizer, so no token crosses a text
    boundary. A control string inside a role or text is escaped by inserting a backslash after its
    first character, even if backslashes are already there. Nothing else is modified, and the
    escaping is reversible.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        markers: tuple[str, str, str] = TURN_MARKERS,
        reserved: Iterable[str] = FOREIGN_MARKERS,
    ):
        self.markers = markers
        self.tokenizer = Tokenizer.from_str(tokenizer.to_str())
        self.tokenizer.add_special_tokens(list(markers))
        special_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        control_strings = sorted({*special_tokens, *reserved})
        first_chars = {control[0] for control in control_strings} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or first_chars.intersection(c[1:])
            for c in control_strings
        ):
            raise ValueError("control strings must not overlap or hold backslashes")
        lookarounds = "|".join(
            rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in control_strings
        )
        first_char_pattern = f"([{re.escape(''.join(sorted(first_chars)))}])"
        self._unescaped = re.compile(rf"{first_char_pattern}(?:{lookarounds})")
        self._escaped = re.compile(rf"{first_char_pattern}(?:{lookarounds})\\")
        self._turn = re.compile("(.*?)".join(map(re.escape, markers)), re.DOTALL)

    def escape(self, text: str) -> str:
        return self._unescaped.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Return the formatted conversation and the start and end offsets of each turn's text."""
        turn_marker, text_marker, end_marker = self.markers
        segments = [
            segment
            for role, text in turns
            for segment in (
                turn_marker + self.escape(role) + text_marker,
                self.escape(text),
                end_marker,
            )
        ]
        return (
            "".join(segments),
            np.cumsum(list(map(len, segments))).reshape(-1, 3)[:, :2],
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        return [
            tuple(map(self.unescape, turn)) for turn in self._turn.findall(formatted)
        ]


def span_mask(token_spans: Sequence, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Both inputs are sorted offset pairs."""
    mask = np.zeros(len(token_spans), bool)
    end_idx = 0
    for start, end in spans.tolist():
        start_idx = bisect_right(token_spans, start, key=itemgetter(1))
        end_idx = bisect_left(token_spans, end, end_idx, key=itemgetter(0))
        mask[start_idx:end_idx] = True
    return mask


def _parts(turns_df: DataFrame, turn_overhead: int, max_part_chars: int) -> DataFrame:
    text_exprs = (
        f"make_valid_utf8(nvl(string({name}), '')) AS {name}"
        for name in ("role", "text")
    )
    cleaned_df = turns_df.selectExpr("bigint(conv_id) AS conv_id", "turn", *text_exprs)
    turn_length = F.length("role") + F.length("text") + turn_overhead
    offsets_df = with_window_columns(
        cleaned_df,
        ["conv_id"],
        [F.asc_nulls_last("turn"), "role", "text"],
        split=has_hot_keys(cleaned_df, ["conv_id"]),
        totals={"end": turn_length},
    )
    part = F.floor((F.col("end") - turn_length) / max_part_chars).alias("part")
    sorted_turns = F.expr("sort_array(collect_list((end, role, text))) AS turns")
    return offsets_df.groupBy("conv_id", part).agg(sorted_turns)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    loss_roles: Collection[str] = ("assistant",),
    loss_on_end: bool = False,
    max_part_chars: int = 1 << 18,
) -> DataFrame:
    """Render and tokenize conversations from ``(conv_id, turn, role, text)`` rows.

    Returns ``(conv_id, part, formatted, token_ids, loss_mask)``. Each conversation is rendered in
    full and encoded once. The loss mask covers the text of turns from ``loss_roles``, plus their
    end markers if ``loss_on_end`` is set. A conversation longer than ``max_part_chars`` is split
    into multiple rows at turn boundaries; concatenating them in ``part`` order gives exactly the
    encoding of the full conversation.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept.
    Null roles and texts are treated as empty strings, and rows with a null ``conv_id`` form a
    single conversation. Empty input returns no rows. Other columns are ignored.
    """
    span_extension = np.array([0, len(template.markers[-1]) if loss_on_end else 0])

    def encode(turns: list[dict]) -> tuple:
        formatted, spans = template.render(
            (turn["role"], turn["text"]) for turn in turns
        )
        encoding = template.tokenizer.encode(formatted, add_special_tokens=False)
        loss_spans = (
            spans[[turn["role"] in loss_roles for turn in turns]] + span_extension
        )
        return (
            formatted,
            np.array(encoding.ids, np.int32),
            span_mask(encoding.offsets, loss_spans),
        )

    parts_df = _parts(turns_df, len("".join(template.markers)), max_part_chars)
    result_schema = "formatted string, token_ids array<int>, loss_mask array<boolean>"
    return parse_column(parts_df, "turns", encode, "chat", result_schema).select(
        "conv_id", "part", "chat.*"
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        counts = dict.fromkeys(_COUNT_COLUMNS, 0)
        for part in parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name])
        hex_digests = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        return {"conv_id": conv_id, **counts, **hex_digests}

    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    digests = (
        compute_digest(*conversation)
        for conversation in groupby(rows, lambda r: r["conv_id"])
    )
    for chunk in batched(digests, 4096):
        yield pa.RecordBatch.from_pylist(list(chunk), _DIGEST_SCHEMA)


def audit_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode :func:`format_conversations` output into per-conversation counts and SHA-256 digests.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_sha256`` hashes the decoded, unescaped tokens selected by the loss mask. Parts are hashed
    incrementally, so a full conversation never has to be held in memory.
    """

    def decode_part(part: pa.StructScalar) -> dict:
        text = part["formatted"].as_py()
        token_ids = part["token_ids"].values.to_numpy()
        mask = part["loss_mask"].values.to_numpy(zero_copy_only=False)
        loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        loss_ids = (token_ids[start:end].tolist() for start, end in loss_spans.tolist())
        decoded = (
            template.tokenizer.decode(ids, skip_special_tokens=False)
            for ids in loss_ids
        )
        turns = template.parse(text)
        loss_text = "".join(map(template.unescape, decoded))
        return {
            "conv_id": part["conv_id"].as_py(),
            "part": part["part"].as_py(),
            "turns": "".join(
                f"{role}\n{content}\n" for role, content in turns
            ).encode(),
            "loss": loss_text.encode(),
            **dict(zip(_COUNT_COLUMNS, map(len, (turns, loss_text, text, token_ids)))),
        }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            decode_part(part) for batch in batches for part in batch.to_struct_array()
        )
        for chunk in batched(parts, 128):
            yield pa.RecordBatch.from_pylist(list(chunk), _DECODED_PART_SCHEMA)

    return (
        formatted_df.select("conv_id", "part", "formatted", "token_ids", "loss_mask")
        .mapInArrow(decode_batches, from_arrow_schema(_DECODED_PART_SCHEMA))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_conversations, from_arrow_schema(_DIGEST_SCHEMA))
    )
