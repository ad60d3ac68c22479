"""Exact byte-level BPE token counts, with a fast path that skips merges for single-token words."""

import json
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import filterfalse
from pathlib import Path

from pyspark.sql import DataFrame
from tokenizers import Tokenizer, decoders, pre_tokenizers

from sightline.llm.columns import annotate
from sightline.llm.tasks import ChunkProcessor, decode, map_texts

# Code points below this limit cover the alphabetic scripts and their punctuation.
_PROBED_CODE_POINTS = 0x3000


def load_byte_level_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load a byte-level BPE tokenizer with truncation, padding and post-processing disabled.

    ``directory`` defaults to ``$TOKENIZER_DIR``. Raises ``ValueError`` if the tokenizer modifies
    the text or does not use plain byte-level BPE splitting.
    """
    tokenizer = Tokenizer.from_file(
        str(Path(directory or os.environ["TOKENIZER_DIR"], name))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    spec = json.loads(tokenizer.to_str())
    pre_tokenizer_spec = spec["pre_tokenizer"] or {}
    if (
        spec["model"]["type"] != "BPE"
        or spec["model"]["dropout"]
        or spec["normalizer"]
        or pre_tokenizer_spec.get("type") != "ByteLevel"
        or pre_tokenizer_spec["add_prefix_space"]
        or not pre_tokenizer_spec["use_regex"]
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    ):
        raise ValueError(f"{name} is no plain byte-level BPE tokenizer")
    return tokenizer


def get_single_token_vocab(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that BPE encodes as exactly one token.

    Vocabulary membership is not enough: lower-rank merges can split a string differently.
    Entries that contain a partial character are excluded and go through the regular merges.
    """
    decode_tokens = decoders.ByteLevel().decode
    tokenize = tokenizer.model.tokenize
    single_tokens = (
        decode_tokens([entry])
        for entry in tokenizer.get_vocab(False)
        if len(tokenize(entry)) == 1
    )
    return frozenset(
        text for text in single_tokens if "\N{REPLACEMENT CHARACTER}" not in text
    )


def build_pre_tokenizer_pattern(tokenizer: Tokenizer) -> str:
    """Build a regex that reproduces the pre-tokenizer's splits for the probed code points.

    Characters are classified by probing the tokenizer, as its Unicode tables may differ from
    Python's.
    """
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_classes = defaultdict(str)
    for character in map(chr, range(_PROBED_CODE_POINTS)):
        class_key = next(
            (probe for probe in "a1!" if len(pre_tokenize(probe + character)) == 1), " "
        )
        char_classes[class_key] += re.escape(character)
    letter, digit, other, space = (char_classes[probe] for probe in "a1! ")
    return (
        f"'(?:s|t|re|ve|m|ll|d)| ?(?:[{letter}]+|[{digit}]+|[{other}]+)"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, cache_size: int = 1 << 18
) -> DataFrame:
    """Add ``n_tokens`` for ``text`` and ``n_whole_tokens``, the number that needed no BPE merges.

    Counts match ``tokenizer.encode(text, add_special_tokens=False)``, so a special token in the
    text counts as one. Each task keeps an LRU cache of the counts for ``cache_size`` merged words.

    Rows are processed independently, without truncation or deduplication. Null and empty texts have
    zero tokens. Empty input yields no rows. Existing columns with the output names are overwritten.
    """
    spec = tokenizer.to_str()
    single_tokens = get_single_token_vocab(tokenizer)
    pattern = build_pre_tokenizer_pattern(tokenizer)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    special_token_re = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )
    unprobed_char_re = re.compile(f"[^\\x00-{chr(_PROBED_CODE_POINTS - 1)}]")

    def make_processor() -> ChunkProcessor:
        task_tokenizer = Tokenizer.from_str(spec)
        tokenize = task_tokenizer.model.tokenize
        native_split = task_tokenizer.pre_tokenizer.pre_tokenize_str
        regex_split = re.compile(pattern).findall
        byte_encoder = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

        @lru_cache(cache_size)
        def count_bpe_tokens(piece: str) -> int:
            return len(tokenize(byte_encoder.pre_tokenize_str(piece)[0][0]))

        def pre_tokenize(text: str) -> list[str]:
            if text.isascii() or not unprobed_char_re.search(text):
                return regex_split(text)
            return [text[start:end] for _, (start, end) in native_split(text)]

        def count_text_tokens(text: str) -> tuple[int, int]:
            segments = special_token_re.split(text)
            n_whole, n_merged = len(segments) - 1, 0
            for pieces in map(pre_tokenize, segments):
                to_merge = list(filterfalse(single_tokens.__contains__, pieces))
                n_whole += len(pieces) - len(to_merge)
                n_merged += sum(map(count_bpe_tokens, to_merge))
            return n_whole + n_merged, n_whole

        return lambda texts: [count_text_tokens(decode(text)) for text in texts]

    return annotate(
        docs, map_texts(make_processor, "n_tokens long, n_whole_tokens long")
    )
