"""Single-pass approximate aggregations that shuffle compact sketches instead of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.weather import extract_day_measures
from sightline.schemas import WEATHER_KEY

# Standard errors are 0.8% (HLL) and 0.4% (theta); both are nearly exact at low cardinality.
_HLL_BITS = 14
_THETA_BITS = 16
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact row count, null count and max length, and approximate cardinality."""

    def build_profile_sql(name: str, dtype: str) -> str:
        # Hash first, because the sketch supports few input types and ignores empty strings.
        hash_sql = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        max_length_sql = f"max(length(`{name}`))" if dtype == "string" else "int(NULL)"
        return f"""('{name}' AS column_name,
            count(*) AS row_count,
            count_if(`{name}` IS NULL) AS null_count,
            hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_HLL_BITS})) AS approx_distinct,
            {max_length_sql} AS max_length)"""

    profiles_sql = ", ".join(build_profile_sql(*column) for column in df.dtypes)
    return df.selectExpr(f"array({profiles_sql}) AS profiles").select(
        F.inline("profiles")
    )


def compute_monthly_quantiles(cache: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each weather measure per calendar month."""
    quantiles = F.percentile_approx("value", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        extract_day_measures(cache, *measures)
        .withColumn("month_no", F.month("timestamp"))
        .unpivot("month_no", list(measures), "measure", "value")
        .where("value IS NOT NULL")
        .groupBy("month_no", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p05", "p50", "p95"))
            ),
        )
    )


def estimate_lookup_demand(entries: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct weather keys by extraction date.

    A theta sketch depends only on the set of keys, so duplicate rows never affect the estimates.
    """
    # The unpartitioned window is safe because its input has one row per calendar day.
    cumulative_sketch = F.theta_union_agg("keys", _THETA_BITS).over(
        Window.orderBy("extraction_date")
    )
    return (
        entries.where("timestamp IS NOT NULL AND extraction_date IS NOT NULL")
        .groupBy("extraction_date")
        .agg(
            F.count("*").alias("entries"),
            F.theta_sketch_agg(F.xxhash64(*WEATHER_KEY), _THETA_BITS).alias("keys"),
        )
        .select(
            "extraction_date",
            "entries",
            F.theta_sketch_estimate("keys").alias("approx_keys"),
            F.theta_sketch_estimate(cumulative_sketch).alias("approx_keys_to_date"),
        )
    )


def find_frequent_cells(entries: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy-hitter cells with an approximate top-k sketch.

    Returns every cell with at least ``min_share`` of the entries, and none with less than half that.
    """
    # The sketch overcounts by less than 3 / max_items_tracked of all rows, under min_share / 5.
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    return (
        entries.selectExpr(
            f"approx_top_k(hexid, {top_k}, {max_items_tracked}) AS cells",
            "count(*) AS total_entries",
        )
        .selectExpr("inline(cells) AS (hexid, approx_entries)", "total_entries")
        .where(F.col("approx_entries") >= 0.75 * min_share * F.col("total_entries"))
    )
