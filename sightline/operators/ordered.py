"""Running totals, lag/lead values and medians that scale to skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sightline.operators.skew import has_hot_keys
from sightline.sources.scratch import materialize


def _lag_lead_columns(
    window: WindowSpec, previous: Mapping[str, str], following: Mapping[str, str]
) -> dict[str, Column]:
    return {
        name: F.expr(f"{offset_fn}(`{column}`) IGNORE NULLS").over(window)
        for offset_fn, columns in (("lag", previous), ("lead", following))
        for name, column in columns.items()
    }


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    split: bool,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``keys`` and ordered by ``order_by``.

    ``totals`` defines running sums that include the current row. ``previous`` and ``following``
    define the nearest non-null value of a column before and after the current row.

    A regular window processes each group in a single task. With ``split``, the rows are evenly
    range-partitioned instead, the window is evaluated per partition, and values are then carried
    across partition boundaries.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}

    def apply_window(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            name: F.sum(value).over(running_window) for name, value in totals.items()
        }
        return input_df.withColumns(
            sums | _lag_lead_columns(window, previous, following)
        )

    if not split:
        return apply_window(df, Window.partitionBy(*keys).orderBy(*order_by))

    # Range boundaries are sampled, so materialize the result before two plans depend on them.
    # Including the input partition ID allows a boundary to fall between identical rows.
    partitioned_df = materialize(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_range")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    ).withColumn("_piece", F.struct("_range", *keys))

    def non_null_id(column: str) -> Column:
        return F.when(F.isnotnull(column), F.col("_row"))

    partial_aggs_df = partitioned_df.groupBy("_piece").agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            F.max_by(column, non_null_id(column)).alias(name)
            for name, column in previous.items()
        ),
        *(
            F.min_by(column, non_null_id(column)).alias(name)
            for name, column in following.items()
        ),
    )
    group_window = Window.partitionBy(*(f"_piece.{key}" for key in keys))
    ordered_window = group_window.orderBy("_piece._range")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {
        name: F.sum(name).over(preceding_window) for name in totals
    } | _lag_lead_columns(
        ordered_window,
        {name: name for name in previous},
        {name: name for name in following},
    )
    # Only a partition's first and last groups can span a boundary: at most two rows per partition.
    carry_df = partial_aggs_df.select(
        "_piece",
        F.struct(*(value.alias(name) for name, value in carry_cols.items())).alias(
            "_carried"
        ),
        F.count("*").over(group_window).alias("_pieces"),
    ).where("_pieces > 1")
    merged_cols = {
        name: F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0)) for name in totals
    } | {name: F.coalesce(name, f"_carried.{name}") for name in (*previous, *following)}
    return (
        apply_window(
            partitioned_df, Window.partitionBy("_range", *keys).orderBy("_row")
        )
        .join(F.broadcast(carry_df), "_piece", "left")
        .withColumns(merged_cols)
        .drop("_range", "_row", "_piece", "_pieces", "_carried")
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *, split: bool
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return with_window_columns(
        df, keys, order_by, split=split, totals={"position": F.lit(1)}
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` and the exact median of each column per group.

    Keys and values must not be null. The built-in median holds all of a group's values in one
    task's memory; this ranks them instead and averages the middle one or two.
    """
    values_df = df.unpivot(list(keys), list(columns), "column", "value")
    ranked_df = with_position(
        values_df, [*keys, "column"], ["value"], split=has_hot_keys(df, keys)
    )
    median_positions_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "position",
            F.expr("explode(array((row_count + 1) DIV 2, row_count DIV 2 + 1))"),
        )
    )
    return (
        ranked_df.join(median_positions_df, [*keys, "position"])
        .groupBy(*keys, "row_count")
        .agg(
            *(
                F.avg(F.when(F.col("column") == c, F.col("value"))).alias(c)
                for c in columns
            )
        )
    )
