"""Build the wide sightings table by joining reports, map entries and daily weather."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.skew import (
    has_hot_keys,
    salted_join,
    lookup_join,
    deduplicate_for_keys,
)
from sightline.operators.weather import standing_answers, parse_weather
from sightline.schemas import SIGHTINGS, WEATHER_KEY

# Prefer the map's exact date to the witness's free text. The report page is the source of truth
# for the classification.
_COALESCE_EXPRS = {
    "date": "coalesce(string(to_date(timestamp)), date) AS date",
    "classification": "coalesce(report_class, classification) AS classification",
}


def _rename_join_key(reports: DataFrame) -> DataFrame:
    return reports.withColumnRenamed("report_number", "number")


def _select_sighting_columns(joined_df: DataFrame) -> DataFrame:
    return joined_df.selectExpr(
        *(_COALESCE_EXPRS.get(name, name) for name in SIGHTINGS.names)
    )


def _join_reports_and_entries(
    reports: DataFrame,
    entries_df: DataFrame,
    reports_repeat: bool,
    located_repeat: bool,
) -> DataFrame:
    """Full outer join on ``number``, checking for skew only if a side can have duplicate keys."""
    if reports_repeat or located_repeat:
        return salted_join(
            _rename_join_key(reports), entries_df, ["number"], "full", located_repeat
        )
    return _rename_join_key(reports).join(entries_df, "number", "full")


def build_sightings(
    reports: DataFrame,
    entries: DataFrame,
    weather: DataFrame,
    unique_keys: bool = False,
    reports_repeat: bool = True,
) -> DataFrame:
    """Full outer join reports and map entries on ``number``, and add weather.

    Nothing is deduplicated. Set ``unique_keys`` to skip hot key detection if each input has one row
    per key, or set ``reports_repeat=False`` to skip it for the reports only. Weather is joined
    first so that the long text columns are shuffled only once, and reports without a position do
    not cause skew on a null weather key.
    """
    if unique_keys:
        enriched_df = lookup_join(entries, weather, WEATHER_KEY)
        return _select_sighting_columns(
            _rename_join_key(reports).join(enriched_df, "number", "full")
        )
    # Entry numbers are unique, so only duplicate weather keys can duplicate them in the join.
    is_skewed = has_hot_keys(weather, WEATHER_KEY)
    enriched_df = salted_join(entries, weather, WEATHER_KEY, "left", is_skewed)
    return _select_sighting_columns(
        _join_reports_and_entries(reports, enriched_df, reports_repeat, is_skewed)
    )


def build_weighted_sightings(
    reports: DataFrame,
    entries: DataFrame,
    weather: DataFrame,
    columns: Collection[str],
    reports_repeat: bool = True,
    weather_repeats: bool = True,
) -> DataFrame:
    """Return the given ``columns`` of :func:`build_sightings`, with a ``copies`` weight per row.

    Weather is pre-aggregated on these columns to avoid a many-to-many join explosion when a key is
    duplicated in both the entries and the weather. Set ``reports_repeat`` or ``weather_repeats`` to
    False for an input with one row per key. Weather with unique keys cannot change the row count,
    so it is read only if one of its measures is requested.
    """
    measures = [
        name for name in weather.columns if name in columns and name not in WEATHER_KEY
    ]
    if measures or weather_repeats:
        counts_df = weather.groupBy(*WEATHER_KEY, *measures).count()
        enriched_df = salted_join(
            entries, counts_df, WEATHER_KEY, "left", right_repeats=bool(measures)
        )
    else:
        enriched_df = entries.withColumn("count", F.lit(1).cast("bigint"))
    joined_df = _join_reports_and_entries(
        reports, enriched_df, reports_repeat, located_repeat=False
    )
    select_exprs = (_COALESCE_EXPRS.get(name, name) for name in columns)
    return joined_df.selectExpr(*select_exprs, "coalesce(count, 1) AS copies")


def get_weather_for_entries(
    cache: DataFrame, entries: DataFrame, filter_first: bool = False
) -> DataFrame:
    """Return deduplicated weather for the keys in ``entries``, parsing only those payloads."""
    keys_df = entries.select(*WEATHER_KEY).distinct()
    return parse_weather(
        deduplicate_for_keys(cache, keys_df, standing_answers, filter_first)
    )


def enrich_entries(
    entries: DataFrame, reports: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one sighting per entry; ``reports`` and ``weather`` must have unique keys."""
    enriched_df = lookup_join(entries, weather, WEATHER_KEY)
    return _select_sighting_columns(
        lookup_join(enriched_df, _rename_join_key(reports), ["number"])
    )


def get_changed_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return new or changed incoming rows, with ``change`` set to ``insert`` or ``update``."""
    row_struct = F.struct(*SIGHTINGS.names)
    return (
        incoming_df.join(
            existing_df.select("number", row_struct.alias("before")), "number", "left"
        )
        .where(~row_struct.eqNullSafe(F.col("before")))
        .selectExpr(
            "if(before IS NULL, 'insert', 'update') AS change", *SIGHTINGS.names
        )
    )
