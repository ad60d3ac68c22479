"""Strict text parsing and cleaning functions that do not raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
_WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def strip(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` leaves tabs, newlines and no-break spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def strip_and_join(fragments: Column) -> Column:
    """Strip each fragment and join them with a space, keeping fragments that become empty."""
    return F.array_join(F.transform(fragments, lambda fragment: strip(fragment)), " ")


def normalize_label(label: Column) -> Column:
    """Turn a page label such as ``NEAREST TOWN:`` into the key ``nearest_town``."""
    return F.lower(F.translate(label, " :", "_"))


def extract_group(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null (not empty) if none matches."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def extract_first_match(texts: Column | str, pattern: str) -> Column:
    """Apply :func:`extract_group` to the first array element that matches ``pattern``."""
    matches = F.transform(
        texts, lambda text: F.regexp_extract_all(text, F.lit(pattern))
    )
    return F.get(F.flatten(matches), 0)


def replace_null_literal(text: Column | str) -> Column:
    """Replace the literal string ``null`` with null."""
    return F.nullif(text, F.lit("null"))


def parse_decimal(text: Column | str, number_type: str = "double") -> Column:
    """Parse a decimal number, or return null. A plain cast would also accept ``NaN`` or ``1d``."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_DECIMAL_PATTERN), text).cast(number_type)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, defined as maximal runs of Unicode letters."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), lambda word: F.lower(word)
    )


def hash_columns(*columns: str) -> Column:
    """Return a SHA-256 hash of the columns, used to compare wide rows without shuffling them."""
    values_sql = ", ".join(f"CAST(`{name}` AS string)" for name in columns)
    return F.expr(f"unhex(sha2(to_json(array({values_sql})), 256))")
