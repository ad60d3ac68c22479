"""Change tracking for merges, including the history of superseded versions."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.sphere import distance_m, is_valid_position
from sightline.operators.lookups import get_cached_keys
from sightline.operators.merge import MAP_RULE, REPORT_RULE, first_per_key
from sightline.operators.ordered import with_window_columns
from sightline.operators.skew import has_hot_keys, lookup_join
from sightline.schemas import REPORT_CONTENT_COLUMNS, REPORTS, WEATHER_KEY
from sightline.sources.versions import VersionStore

_HAS_REPORT_NUMBER = "report_number IS NOT NULL"


def build_change_feed(history: DataFrame, scraped: DataFrame) -> DataFrame:
    """Classify how merging the accepted scraped records would change each report.

    The change type is ``inserted``, ``kept`` (no incoming record), ``stale`` (the stored row is
    newer), ``confirmed`` (same content) or ``updated``. Updates also list the changed columns and
    count the values overwritten with null.
    """

    def deduplicate(df: DataFrame, alias: str, *tie_breakers: str) -> DataFrame:
        order = REPORT_RULE.order(*tie_breakers)
        latest = first_per_key(df.where(_HAS_REPORT_NUMBER), REPORT_RULE.keys, order)
        return latest.select("report_number", F.struct(*REPORTS.names).alias(alias))

    diff_exprs = (
        f"if(old.{c} <=> new.{c}, NULL, '{c}')" for c in sorted(REPORT_CONTENT_COLUMNS)
    )
    nulled_exprs = (
        f"int(old.{c} IS NOT NULL AND new.{c} IS NULL)" for c in REPORT_CONTENT_COLUMNS
    )
    change_type_sql = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'kept'
        WHEN struct(new.pulled_datetime) < struct(old.pulled_datetime) THEN 'stale'
        WHEN differing = '' THEN 'confirmed'
        ELSE 'updated'
    END"""
    return (
        deduplicate(history, "old")
        .join(deduplicate(scraped, "new", "line_id"), "report_number", "full")
        .withColumn("differing", F.expr(f"concat_ws(',', {', '.join(diff_exprs)})"))
        .withColumn("change", F.expr(change_type_sql))
        .selectExpr(
            "report_number",
            "change",
            "if(change = 'updated', differing, NULL) AS changed_columns",
            f"if(change = 'updated', {' + '.join(nulled_exprs)}, 0) AS erased",
        )
    )


def build_version_timeline(history: DataFrame, scraped: DataFrame) -> DataFrame:
    """Build an SCD Type 2 report history, collapsing consecutive scrapes with identical content."""
    candidates = (
        REPORT_RULE.as_stored(history)
        .unionByName(REPORT_RULE.as_new(scraped, "line_id"))
        .where(f"{_HAS_REPORT_NUMBER} AND pulled_datetime IS NOT NULL")
    )
    keys = ["report_number"]
    order = ["pulled_datetime"]
    is_skewed = has_hot_keys(candidates, keys)
    scrapes = first_per_key(
        candidates, keys + order, REPORT_RULE.order("is_new", "arrival")
    ).select(*keys, *order, F.struct(*REPORT_CONTENT_COLUMNS).alias("content"))
    with_lag_lead = with_window_columns(
        scrapes,
        keys,
        order,
        split=is_skewed,
        previous={"content_before": "content"},
        following={"next_scrape": "pulled_datetime"},
    )
    version_start_sql = "int(content IS DISTINCT FROM content_before) AS starts"
    flagged = with_lag_lead.selectExpr(
        *keys,
        *order,
        "next_scrape",
        "content.report_class",
        "content.observed",
        version_start_sql,
    )
    return (
        with_window_columns(
            flagged, keys, order, split=is_skewed, totals={"version": F.col("starts")}
        )
        .groupBy(*keys, F.col("version").cast("int"))
        .agg(
            F.min("pulled_datetime").alias("valid_from"),
            F.max_by("next_scrape", "pulled_datetime").alias("valid_to"),
            F.count("*").alias("scrapes"),
            F.any_value("report_class").alias("report_class"),
            F.any_value("observed").alias("observed"),
        )
    )


def find_moved_entries(
    history: DataFrame, batches: DataFrame, cache: DataFrame
) -> DataFrame:
    """Return position and date deltas for stored entries that merging ``batches`` would shift."""
    position = ("latitude", "longitude")
    old_position = ("old.latitude", "old.longitude")
    stored = history.select(
        "number", F.struct(*history.drop("title").columns).alias("old")
    )
    moved = (
        MAP_RULE.reduce(batches)
        .join(stored, "number")
        .where("struct(extraction_date) >= struct(old.extraction_date)")
        .where(
            "(latitude, longitude, timestamp) != (old.latitude, old.longitude, old.timestamp)"
        )
    )
    has_valid_positions = is_valid_position(*position) & is_valid_position(
        *old_position
    )
    return lookup_join(
        moved, get_cached_keys(cache).withColumn("cached", F.lit(True)), WEATHER_KEY
    ).select(
        "number",
        F.when(has_valid_positions, distance_m(*position, *old_position)).alias(
            "moved_m"
        ),
        F.expr("hexid IS DISTINCT FROM old.hexid AS cell_changed"),
        F.expr("date_diff(to_date(timestamp), to_date(old.timestamp)) AS shifted_days"),
        F.expr("timestamp IS NOT NULL AND cached IS NULL AS needs_lookup"),
    )


def describe_versions(store: VersionStore, key: str) -> DataFrame:
    """Count total, inserted and changed rows per published version. ``key`` must be unique."""
    versions = store.numbers()
    snapshots = (store.read([version]) for version in versions)
    all_rows = reduce(
        DataFrame.union,
        (
            snapshot.select(
                key, F.lit(index).alias("place"), F.struct("*").alias("content")
            )
            for index, snapshot in enumerate(snapshots)
        ),
    )
    previous_row = F.lag(F.struct("place", "content")).over(
        Window.partitionBy(key).orderBy("place")
    )
    summary_exprs = (
        f"""({version} AS version,
            count_if(place = {index}) AS row_count,
            count_if(place = {index} AND before IS NULL) AS inserted,
            count_if(place = {index} AND before != content) AS changed,
            {version == versions[-1]} AS is_current)"""
        for index, version in enumerate(versions)
    )
    return (
        all_rows.withColumn("earlier", previous_row)
        .withColumn(
            "before", F.expr("if(earlier.place = place - 1, earlier.content, NULL)")
        )
        .selectExpr(f"array({', '.join(summary_exprs)}) AS summaries")
        .select(F.inline("summaries"))
    )
