"""Language identification with hyperdimensional vectors.

Each letter has a random vector of +1 and -1. A trigram binds its three letter vectors, each rotated
by its position, by multiplication; a text or language bundles its trigrams by addition (Joshi,
Halseth and Kanerva, "Language geometry using random indexing", 2016). Trigrams are weighted by the
square root of their count, so repeated passages and duplicate documents do not dominate.
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.columns import annotate
from sightline.llm.tasks import decode, map_texts, iter_chunk_slices, text_bytes

UNDETERMINED_LANGUAGE = "und"

_SPACE, _CODE_POINT_BITS = ord(" "), 21
_TRIGRAM_BATCH_SIZE = 1024
_MAX_LANGUAGES = 2000


@dataclass(frozen=True)
class LanguageModel:
    """One unit-length prototype vector per language, aligned with the sorted ``languages``."""

    languages: list[str]
    prototypes: np.ndarray


def _extract_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return bit-packed trigrams of lowercase letters and word boundaries, and their text indices."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.full(code_points.max() + 1, _SPACE)
    for code_point in pa.array(code_points).unique().to_pylist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = code_point
    letters = char_map[code_points]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
    )
    packed = (
        letters[:-2] << _CODE_POINT_BITS | letters[1:-1]
    ) << _CODE_POINT_BITS | letters[2:]
    in_word = letters[1:-1] != _SPACE
    return packed[in_word], text_indices[1:-1][in_word]


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a +1/-1 vector per packed trigram. Letter vectors depend only on the code point."""
    shifts = np.array([2, 1, 0]) * _CODE_POINT_BITS
    code_points = trigrams[:, None] >> shifts & (1 << _CODE_POINT_BITS) - 1
    alphabet, letter_indices = np.unique(code_points, return_inverse=True)
    digests = (
        hashlib.shake_128(chr(code_point).encode()).digest(dimensions // 8)
        for code_point in alphabet
    )
    sign_bits = np.frombuffer(b"".join(digests), np.uint8).reshape(len(alphabet), -1)
    first, second, third = (
        np.roll(sign_bits, i, axis=1)[letter_indices[:, i]] for i in range(3)
    )
    # A set bit encodes -1, so the element-wise product is a bitwise XOR.
    return 1 - 2 * np.unpackbits(first ^ second ^ third, axis=1).view(np.int8)


def _counts_to_weights(counts: np.ndarray) -> np.ndarray:
    """Return square-root weights, rounded to whole numbers so that sums are order-independent."""
    return np.rint(4 * np.sqrt(counts))


def profiles(texts: list[str], dimensions: int) -> np.ndarray:
    """Return the bundle (weighted sum) of each text's trigram vectors."""
    packed, text_indices = _extract_trigrams(texts)
    encoded = pa.array(packed).dictionary_encode()
    trigrams = encoded.dictionary.to_numpy()
    flat_indices = (
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + text_indices
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    bundles = np.zeros((len(texts), dimensions))
    for offset in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        chunk = trigrams[offset : offset + _TRIGRAM_BATCH_SIZE]
        start, end = np.searchsorted(
            flat_indices, np.array([offset, offset + len(chunk)]) * len(texts)
        )
        weights = np.zeros((len(chunk), len(texts)), np.float32)
        weights.ravel()[flat_indices[start:end] - offset * len(texts)] = (
            _counts_to_weights(counts[start:end])
        )
        bundles += weights.T @ trigram_vectors(chunk, dimensions).astype(np.float32)
    return bundles


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices_by_lang = defaultdict(list)
        for i, lang in enumerate(batch["lang"].to_pylist()):
            indices_by_lang[lang].append(i)
        for lang, indices in indices_by_lang.items():
            texts = batch["text"].take(indices)
            for chunk in iter_chunk_slices(texts):
                packed, _ = _extract_trigrams(
                    [decode(text) for text in texts[chunk].to_pylist()]
                )
                trigrams, counts = pa.array(packed).value_counts().flatten()
                langs = pa.repeat(lang, len(trigrams))
                yield pa.record_batch(
                    {"lang": langs, "trigram": trigrams, "count": counts}
                )


def _bundle_counts(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bundles = defaultdict(lambda: np.zeros(dimensions))
    for batch in batches:
        for offset in range(0, batch.num_rows, _TRIGRAM_BATCH_SIZE):
            chunk = batch.slice(offset, _TRIGRAM_BATCH_SIZE)
            vectors = trigram_vectors(chunk["trigram"].to_numpy(), dimensions)
            weights = _counts_to_weights(chunk["count"].to_numpy())
            langs = chunk["lang"].dictionary_encode()
            for lang_index, lang in enumerate(langs.dictionary.to_pylist()):
                lang_mask = langs.indices.to_numpy() == lang_index
                bundles[lang] += weights[lang_mask] @ vectors[lang_mask]
    for lang, bundle in bundles.items():
        yield pa.record_batch({"lang": [lang], "bundle": [bundle]})


def fit_languages(examples: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit a prototype vector for each ``lang`` from the trigram counts of its ``text`` values.

    Rows with a null language are skipped, and duplicate rows are all counted. ``dimensions`` must
    be a multiple of 8; closely related languages need more dimensions.
    """
    labelled = examples.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    ).dropna()
    bundles = (
        labelled.mapInArrow(_count_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            partial(_bundle_counts, dimensions), "lang string, bundle array<double>"
        )
        .select("lang", F.posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"])
        .orderBy("lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(bundles) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, so it holds no language codes"
        )
    vectors = np.array([vector for _, vector in bundles]).reshape(-1, dimensions)
    return LanguageModel([lang for lang, _ in bundles], _l2_normalize(vectors))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.08
) -> DataFrame:
    """Add ``lang_pred`` (the nearest prototype to ``text``), its cosine ``score`` and ``rejected``.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected. Texts scoring
    below ``min_score`` are also rejected but keep their prediction; the default is just above the
    chance score for an unseen script. Ties resolve to the first language. A model with no languages
    labels every text ``und`` and rejects only those without letters.

    Each row is classified independently on its full text, including duplicates. Empty input returns
    no rows. Existing columns with the output names are overwritten.
    """
    languages = model.languages
    prototypes = model.prototypes

    def classify(text: str, similarities: np.ndarray) -> tuple[str, float, bool]:
        has_letter = any(map(str.isalpha, text))
        if not has_letter or not languages:
            return UNDETERMINED_LANGUAGE, 0.0, not has_letter
        score = min(max(round(float(similarities.max()), 9), 0.0), 1.0)
        return languages[similarities.argmax()], score, score < min_score

    def classify_chunk(chunk: list[bytes]) -> list[tuple]:
        texts = [decode(text) for text in chunk]
        return list(
            map(
                classify,
                texts,
                _l2_normalize(profiles(texts, prototypes.shape[1])) @ prototypes.T,
            )
        )

    result = map_texts(
        lambda: classify_chunk, "lang_pred string, score double, rejected boolean"
    )
    return annotate(docs, result)
