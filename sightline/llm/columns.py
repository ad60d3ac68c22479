"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.skew import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once.

    The optimizer may inline a named column into a lambda, where it is re-evaluated per element.
    Binding the value to a lambda variable prevents this, as those cannot be inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Sum an integer-valued ``term`` over the elements of an array."""
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, value: acc + term(value)
    )


def neighbours(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Apply ``combine`` to each pair of adjacent array elements."""

    def combine_pairs(items: Column) -> Column:
        num_pairs = F.greatest(F.size(items) - 1, F.lit(0))
        return F.zip_with(
            F.slice(items, 1, num_pairs), F.slice(items, 2, num_pairs), combine
        )

    return let(values, combine_pairs)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array from 0. ``combine`` must be associative.

    The array is processed in blocks of about sqrt(n) elements to avoid quadratic work.
    """

    def fold(items: Column, initial: Column) -> Column:
        return F.aggregate(items, initial, combine)

    def split_into_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, block_size)
        return F.transform(
            block_starts, lambda start: F.slice(items, start, block_size)
        )

    def scan_block(block: Column, initial: Column) -> Column:
        return F.transform(block, lambda _, i: fold(F.slice(block, 1, i + 1), initial))

    def scan_blocks(blocks: Column) -> Column:
        zero = F.lit(0).cast("long")
        block_totals = F.transform(blocks, lambda block: fold(block, zero))
        block_prefixes = let(
            block_totals,
            lambda t: F.transform(t, lambda _, i: fold(F.slice(t, 1, i), zero)),
        )
        return F.flatten(F.zip_with(blocks, block_prefixes, scan_block))

    return let(let(values, split_into_blocks), scan_blocks)


def _append_struct_fields(
    df: DataFrame, input_selector: str, result: Column
) -> DataFrame:
    expanded_df = df.select(input_selector, F.inline_outer(F.array(result)))
    names = expanded_df.columns
    num_input_cols = len(df.select(input_selector).columns)
    added_names = {name.lower() for name in names[num_input_cols:]}
    output_indices = [
        i
        for i, name in enumerate(names)
        if i >= num_input_cols or name.lower() not in added_names
    ]
    positional_df = expanded_df.toDF(*(f"c{i}" for i in range(len(names))))
    return positional_df.select(
        *(F.col(f"c{i}").alias(names[i]) for i in output_indices)
    )


def annotate(df: DataFrame, result: Column) -> DataFrame:
    """Append the fields of the struct ``result``, replacing input columns with the same names.

    The struct is expanded by a generator, so it is evaluated once regardless of downstream filters.
    Columns are selected by position, so input names may be duplicated or contain any character.
    """
    return _append_struct_fields(df, "*", result)


def annotate_with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, result: Column
) -> DataFrame:
    """Left join to ``lookup_df``, which must be unique on ``key``, then apply :func:`annotate`.

    ``result`` can reference lookup columns directly and input columns as fields of ``row``.
    """
    keyed_df = df.select(key.alias("key"), F.struct("*").alias("row"))
    return _append_struct_fields(
        lookup_join(keyed_df, lookup_df, ["key"]), "row.*", result
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
