"""Parity sketches of shingle sets, and distance bounds derived from a Jaccard threshold.

Each shingle flips one bit of the sketch, selected by its hash. Shared shingles cancel out, so the
Hamming distance between two sketches is at most the size of the sets' symmetric difference.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_MIN_BAND_SIZE = 8
_SPARE_BLOCKS = 8


def _xor_into(num_words: int, shingles: np.ndarray, masks: np.ndarray) -> np.ndarray:
    sketch = np.zeros(num_words, np.uint64)
    np.bitwise_xor.at(sketch, (shingles % np.uint64(num_words)).astype(np.intp), masks)
    return sketch


def folded_sketch(shingles: np.ndarray, num_words: int) -> np.ndarray:
    """Return the parity sketch folded into ``num_words`` 64-bit words."""
    return _xor_into(num_words, shingles, np.uint64(1) << (shingles >> np.uint64(58)))


def block_signatures(shingles: np.ndarray, num_blocks: int) -> np.ndarray:
    """Partition the shingle hashes into ``num_blocks`` blocks and return the XOR of each block.

    Equal blocks have equal signatures. Unlike a folded 64-bit word, which has only a few bits set,
    a signature is unlikely to collide even across billions of texts.
    """
    return _xor_into(num_blocks, shingles, shingles)


def build_overlap_counter(
    sets: list[np.ndarray],
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that computes the intersection sizes of one set with many others.

    The function takes indexes into ``sets``, all of which must be non-empty.
    """
    sizes = np.array(list(map(len, sets)))
    vocabulary, element_ids = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(element_ids, sizes.cumsum()[:-1])
    in_query = np.zeros(len(vocabulary), bool)

    def count_overlaps(query: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return np.zeros(0, np.int64)
        in_query[encoded_sets[query]] = True
        matches = in_query[
            np.concatenate([encoded_sets[i] for i in candidates.tolist()])
        ]
        in_query[encoded_sets[query]] = False
        return np.add.reduceat(
            matches, sizes[candidates].cumsum() - sizes[candidates], dtype=np.int64
        )

    return count_overlaps


@dataclass(frozen=True)
class SimilarityRule:
    """Matches texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    width: int = 5
    threshold: float | Fraction = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Text under ``width`` words is one shingle."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.width, len(words))
        hashes = word_hashes[: len(words) - width + 1].copy()
        for offset in range(1, width):
            hashes *= np.uint64(_ODD_MULTIPLIER)
            hashes ^= hashes >> np.uint64(29)
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def max_difference(self, size, other_size):
        """Return the largest symmetric difference at which sets of these sizes still match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def blocks(self, band: int) -> int:
        """Return a block count safely above ``max_difference`` for sets of up to ``band`` shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            self.max_difference(band, band) * denominator // numerator + _SPARE_BLOCKS
        )

    def band_keys(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield each size band of a set, its join keys, and how many keys any match must share.

        A band is identified by its maximum set size, and two sets are joined in the band of the
        larger one. Empty blocks produce no key. If a set has so few keys that a match might share
        none of them, it also gets a fallback key common to all such sets in the band.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        size = len(shingles)
        growth_factor = max(1.5, denominator / numerator)
        max_match_size = size * denominator // numerator
        prev_band = 0
        band = _MIN_BAND_SIZE
        while prev_band < max_match_size:
            if size <= band:
                signatures = block_signatures(shingles, self.blocks(band))
                keys = signatures[signatures != 0]
                min_shared_keys = len(keys) - self.max_difference(
                    size, min(band, max_match_size)
                )
                if min_shared_keys < 1:
                    keys = np.append(keys, np.uint64(0))
                yield band, keys ^ np.uint64(band * _ODD_MULTIPLIER % 2**64), max(
                    min_shared_keys, 1
                )
            prev_band = band
            band = math.ceil(band * growth_factor)

    def links(
        self, sets: list[np.ndarray], cluster_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the indexes and exact Jaccard similarity of matching sets in different clusters.

        Pairs are prefiltered by sketch distance before being intersected. The caller may merge
        clusters by updating ``cluster_ids`` during iteration, which skips their remaining pairs.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        num_words = self.blocks(int(sizes.max()))
        sketches = np.array([folded_sketch(shingles, num_words) for shingles in sets])
        for i in range(len(sets) - 1):
            candidates = i + 1 + np.flatnonzero(cluster_ids[i + 1 :] != cluster_ids[i])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            for j in candidates[
                distances <= self.max_difference(sizes[i], sizes[candidates])
            ]:
                if cluster_ids[j] != cluster_ids[i]:
                    overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    jaccard = Fraction(overlap, len(sets[i]) + len(sets[j]) - overlap)
                    if jaccard >= self.threshold:
                        yield i, int(j), float(jaccard)

    def partners(
        self, sets: list[np.ndarray], split_index: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each set that matches later sets, with the indexes of those matches.

        If ``split_index`` is given, only compare ``sets[:split_index]`` to ``sets[split_index:]``.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        count_overlaps = build_overlap_counter(sets)
        num_words = self.blocks(int(sizes.max()))
        sketches = np.array([folded_sketch(shingles, num_words) for shingles in sets])
        for i in range(len(sets) - 1 if split_index is None else split_index):
            start = i + 1 if split_index is None else split_index
            max_diffs = self.max_difference(sizes[i], sizes)
            distances = np.bitwise_count(sketches[start:] ^ sketches[i]).sum(axis=1)
            candidates = start + np.flatnonzero(distances <= max_diffs[start:])
            matches = candidates[
                sizes[i] + sizes[candidates] - 2 * count_overlaps(i, candidates)
                <= max_diffs[candidates]
            ]
            if len(matches):
                yield i, matches
