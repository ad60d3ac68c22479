"""Forecast monthly sighting counts per state, one year ahead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.analytics.places import get_state_sightings
from sightline.learning.evaluation import root_mean_square, save_predictions_and_metrics
from sightline.sources.data_folder import DataFolder

# Damping factor applied to the mean annual change over the last two years.
_TREND_DAMPING = 0.8
# Smoothing weights: above this many sightings, the observed share outweighs its broader prior.
_TRUST_LAST_YEAR = 5000
_TRUST_STATE_SEASONS = 1000


def _build_monthly_history(
    sightings_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Aggregate ``actual`` and historical counts by ``target`` year, state and month."""
    period_filters = {
        "actual": "year = target",
        "year_before": "year = target - 1",
        "three_years_before": "year = target - 3",
        "ever_before": "year < target",
        "established": f"year < {first_year}",
    }
    monthly_counts_sql = ", ".join(
        f"count_if(month(timestamp) = {month})" for month in range(1, 13)
    )
    return (
        sightings_df.groupBy("state", F.year("timestamp").alias("year"))
        .agg(F.expr(f"array({monthly_counts_sql}) AS by_month"))
        .selectExpr("state", "year", "posexplode(by_month) AS (month, count)")
        .withColumn("target", F.expr(f"explode(sequence({first_year}, {last_year}))"))
        .groupBy("target", "state", "month")
        .agg(
            *(
                F.expr(f"sum(if({predicate}, count, 0)) AS {name}")
                for name, predicate in period_filters.items()
            ),
            F.expr("max(if(year < target, count, 0)) AS peak"),
        )
        # Cap outliers so that one spike (e.g. from a default date) cannot permanently skew seasonality.
        .withColumn(
            "ever_before", F.expr("least(ever_before, (ever_before - peak) * 1.2d + 5)")
        )
    )


def _forecast_count() -> Column:
    """Forecast a count as annual total * state share * the state's monthly share."""

    def window_sum(column: str, *partition_cols: str) -> Column:
        return F.sum(column).over(Window.partitionBy("target", *partition_cols))

    last_year_total = window_sum("year_before")
    state_history_total = window_sum("ever_before", "state")
    trend = (last_year_total - window_sum("three_years_before")) / 2
    year_total = F.greatest(
        last_year_total + trend * _TREND_DAMPING, last_year_total / 2
    )

    prior_state_share = state_history_total / F.greatest(
        window_sum("ever_before"), F.lit(1)
    )
    state_share = (
        window_sum("year_before", "state") + prior_state_share * _TRUST_LAST_YEAR
    ) / (last_year_total + _TRUST_LAST_YEAR)
    prior_month_share = (window_sum("ever_before", "month") + 1) / (
        window_sum("ever_before") + 12
    )
    month_share = (F.col("ever_before") + prior_month_share * _TRUST_STATE_SEASONS) / (
        state_history_total + _TRUST_STATE_SEASONS
    )
    return year_total * state_share * month_share


def forecast_months(
    warehouse: DataFolder,
    first_year: int = 2014,
    last_year: int = 2024,
    min_sightings: int = 30,
) -> DataFrame:
    """Return actual and forecast sighting counts per state and month.

    Only states with at least ``min_sightings`` before ``first_year`` are included. Each year is
    forecast from earlier years only, so the years before ``last_year`` serve as a backtest.
    """
    sightings_df = get_state_sightings(
        *map(warehouse.current, ("report_history", "geocoded_history"))
    )
    forecasts_df = (
        _build_monthly_history(sightings_df, first_year, last_year)
        # Only twelve rows per state and year remain; repartition so all windows share one shuffle.
        .repartition("target")
        .withColumn("forecast", _forecast_count())
        .withColumn(
            "history", F.sum("established").over(Window.partitionBy("target", "state"))
        )
        .where(F.col("history") >= min_sightings)
        .withColumn("month_start", F.expr("make_date(target, month + 1, 1)"))
        .select("state", "month_start", "actual", "forecast", "year_before")
    )
    backtest_actual_sql = f"if(year(month_start) < {last_year}, actual, NULL)"
    return save_predictions_and_metrics(
        warehouse,
        "sighting_forecasts",
        forecasts_df,
        error=root_mean_square(f"{backtest_actual_sql} - forecast"),
        error_of_repeating=root_mean_square(f"{backtest_actual_sql} - year_before"),
    ).drop("year_before")
