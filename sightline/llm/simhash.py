"""Sliding-window SimHash fingerprints and multi-index hashing, implemented as SQL expressions.

The expressions avoid lambdas so that windows are fingerprinted and looked up inside generated code
and are never materialized as table rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 60
# Sizes are odd so that the per-bit majority vote cannot tie.
WINDOW_SIZES = (1, 3, 7, 11, 15, 19, 23, 31, 39, 47, 59)

_EACH_NIBBLE = int("1" * (FINGERPRINT_BITS // 4), 16)
_EACH_BYTE = int("01" * 8, 16)
_NIBBLE_CAPACITY = 15


def simhash_fingerprint() -> Column:
    """Compute the bitwise majority of ``size`` hashes in the ``shingles`` array from ``start``.

    Bits are counted in parallel (SWAR): first in the nibbles of a long, for up to 15 hashes, then
    in its bytes. A bias is added so that bit 6 of each byte is set when the count is a majority.
    """
    offsets = range(max(WINDOW_SIZES))
    hashes = [
        f"coalesce(if({n} < size, shingles[start + {n}], 0L), 0L)" for n in offsets
    ]
    groups = [hashes[n : n + _NIBBLE_CAPACITY] for n in offsets[::_NIBBLE_CAPACITY]]
    bias = f"(63 - shiftright(coalesce(size, 0), 1)) * {_EACH_BYTE}L"

    def build_majority_sql(bit: int) -> str:
        nibble_index, shift = divmod(bit, 4)
        nibble_counts = (
            " + ".join(
                f"(shiftright({hash_sql}, {shift}) & {_EACH_NIBBLE}L)"
                for hash_sql in group
            )
            for group in groups
        )
        byte_counts = (
            f"(shiftright({n}, {4 * nibble_index}) & {15 * _EACH_BYTE}L)"
            for n in nibble_counts
        )
        return f"shiftleft(shiftright({' + '.join(byte_counts)} + {bias}, 6) & {_EACH_BYTE}L, {bit})"

    return F.expr(" | ".join(map(build_majority_sql, range(8))))


class MultiIndex:
    """Finds all fingerprints within a Hamming ``radius`` (Norouzi, Punjani and Fleet, 2012).

    Each fingerprint is split into more than ``radius / 2`` blocks, so any two within the radius
    have a block that differs by at most one bit. The index stores each block along with all of its
    single-bit flips.
    """

    def __init__(self, radius: int):
        if not 0 <= radius < FINGERPRINT_BITS:
            raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1}")
        n_blocks = radius // 2 + 1
        blocks = [
            range(
                n * FINGERPRINT_BITS // n_blocks, (n + 1) * FINGERPRINT_BITS // n_blocks
            )
            for n in range(n_blocks)
        ]
        self._radius = radius
        self._flips = {
            sum(1 << bit for bit in b): [0, *(1 << bit for bit in b)] for b in blocks
        }
        self.rows_per_window = FINGERPRINT_BITS + n_blocks

    def entries(self, windows: DataFrame) -> DataFrame:
        """Build the index rows for windows with ``size`` and ``fingerprint`` columns."""
        variants = (
            f"({mask}L, {flip}L)"
            for mask, flips in self._flips.items()
            for flip in flips
        )
        return (
            windows.selectExpr(
                "*", f"inline(array({', '.join(variants)})) AS (mask, flip)"
            )
            .selectExpr(
                "*",
                "xxhash64(size, mask, (fingerprint ^ flip) & mask) AS indexed_block",
            )
            .withColumnRenamed("fingerprint", "indexed")
            .drop("size", "mask", "flip")
        )

    def search(self, windows: DataFrame, entries: DataFrame) -> DataFrame:
        """Join windows to same-size indexed windows within the radius, once per matching block."""
        masks = ", ".join(f"{mask}L" for mask in self._flips)
        join_condition = F.expr(
            "xxhash64(size, mask, fingerprint & mask) = indexed_block"
            f" AND bit_count(fingerprint ^ indexed) <= {self._radius}"
        )
        return windows.selectExpr("*", f"explode(array({masks})) AS mask").join(
            entries, join_condition
        )
