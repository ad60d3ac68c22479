"""Plan weather API calls and apply their responses to the cache."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.hexgrid import cell_center
from sightline.functions.times import format_iso_time
from sightline.operators.ordered import with_position
from sightline.operators.skew import lookup_join
from sightline.operators.weather import standing_answers
from sightline.schemas import WEATHER_CACHE, WEATHER_KEY
from sightline.sources.scratch import materialize

DEFAULT_LIMIT = 900
DEFAULT_SERVICE_URL = "https://weather.example/timeline"


def get_call_budget(limit: int) -> int:
    """Return the maximum calls per run. A run stops after the first call that exceeds ``limit``."""
    return limit + 1


def get_cached_keys(cache: DataFrame) -> DataFrame:
    """Return the distinct non-null cached keys, including those of cached failures."""
    return cache.select(*WEATHER_KEY).dropna().distinct()


def find_missing_keys(entries: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the uncached non-null keys of ``entries``, with their ``waiting_reports`` count."""
    grouped_entries = entries.dropna(subset=WEATHER_KEY).groupBy(*WEATHER_KEY)
    return grouped_entries.agg(F.count("*").alias("waiting_reports")).join(
        get_cached_keys(cache), WEATHER_KEY, "anti"
    )


def find_unused_keys(entries: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the cached keys that no entry references, with their ``near_misses`` count.

    Near misses are uncached entries whose key differs only in the time of day. They suggest a
    shifted timestamp, which would cause a redundant API call.
    """
    all_keys_df = entries.selectExpr(
        *WEATHER_KEY, "1 AS entries", "false AS cached"
    ).union(cache.selectExpr(*WEATHER_KEY, "0", "true"))
    unmatched_df = materialize(
        all_keys_df.dropna()
        .groupBy(*WEATHER_KEY)
        .agg(F.sum("entries").alias("entries"), F.bool_or("cached").alias("cached"))
        .where("entries = 0 OR NOT cached")
        .withColumn("day", F.to_date("timestamp"))
    )
    near_misses_df = unmatched_df.groupBy("hexid", "day").agg(
        F.sum("entries").alias("near_misses")
    )
    unused_df = lookup_join(
        unmatched_df.where("cached"), near_misses_df, ["hexid", "day"]
    )
    return unused_df.select(*WEATHER_KEY, "near_misses")


def select_next_calls(
    entries: DataFrame, cache: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the first missing keys in key order, up to one run's call budget."""
    missing_df = find_missing_keys(entries, cache).select(*WEATHER_KEY)
    return missing_df.orderBy(*WEATHER_KEY).limit(get_call_budget(limit))


def build_request_url(base_url: str = DEFAULT_SERVICE_URL) -> Column:
    """Build the request URL from a key's cell centre and timestamp. Null for an invalid cell."""
    center = cell_center(F.col("hexid"))
    latitude, longitude = (
        center[axis].cast("decimal(9,6)").cast("string")
        for axis in ("latitude", "longitude")
    )
    time = F.substring_index(format_iso_time(F.col("timestamp")), ".", 1)
    location_url = F.concat(F.lit(f"{base_url}/"), latitude, F.lit(","), longitude)
    return F.concat(location_url, F.lit("/"), time, F.lit("?include=days"))


def build_request_plan(
    entries: DataFrame, cache: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the next run's numbered requests, flagging whether they exhaust its call budget."""
    # Unpartitioned windows are safe here because the budget bounds the row count.
    ordered_window = Window.orderBy(*WEATHER_KEY)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = select_next_calls(entries, cache, limit).withColumns(
        {
            "call_no": F.row_number().over(ordered_window),
            "budget_reached": F.count("*").over(unbounded_window)
            == get_call_budget(limit),
        }
    )
    # Applying the cell centre UDF directly after the limit would turn its top-k into a full sort.
    return numbered_df.select(
        "call_no", *WEATHER_KEY, build_request_url().alias("url"), "budget_reached"
    )


def schedule_lookups(
    missing_df: DataFrame, start_date: date, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Assign missing keys to daily runs within the call budget, dated by ``date_pulled``."""
    ranked_df = with_position(
        missing_df.select(*WEATHER_KEY), [], WEATHER_KEY, split=True
    )
    day_offset = F.expr(f"int((position - 1) DIV {get_call_budget(limit)})")
    return ranked_df.select(
        *WEATHER_KEY, F.date_add(F.lit(start_date), day_offset).alias("date_pulled")
    )


def with_outcome(calls: DataFrame) -> DataFrame:
    """Replace ``status`` and ``body`` with the call's ``outcome`` and the ``data`` to cache.

    A ``failed`` call is cached with null data so that it is not retried. An ``unreachable``
    outcome is not specific to the key, so the key stays uncached.
    """
    outcome_expr = """CASE
        WHEN status < 400 THEN 'stored' WHEN status >= 400 THEN 'failed' ELSE 'unreachable'
    END AS outcome"""
    outcomes_df = calls.selectExpr(
        "*", outcome_expr, "if(status < 400, body, NULL) AS data"
    )
    return outcomes_df.drop("status", "body")


def filter_cacheable(calls: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_outcome` to the rows that should be cached."""
    return calls.where("outcome != 'unreachable'")


def responses_to_cache_rows(responses: DataFrame) -> DataFrame:
    """Convert a response log to new cache rows, each with its ``response_id``."""
    outcomes_df = with_outcome(responses).withColumn(
        "date_pulled", F.to_date("called_at")
    )
    return filter_cacheable(outcomes_df).select(*WEATHER_CACHE.names, "response_id")


def get_payload_states(cache: DataFrame) -> DataFrame:
    """Return :func:`standing_answers` with ``data`` replaced by a not-null flag."""
    return standing_answers(cache.withColumn("data", F.isnotnull("data")))


def review_failures(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each cached failure using the response log.

    The outcome is ``healed`` if a successful response exists (the earliest is used), ``no_data``
    if the service ever rejected the request itself (400 or 404), and ``retry`` otherwise.
    """
    is_success = F.expr("status < 400 AND body IS NOT NULL")
    attempts_df = responses.groupBy(*WEATHER_KEY).agg(
        F.count("*").alias("calls"),
        F.min(F.when(is_success, F.struct("called_at", "response_id", "body"))).alias(
            "answer"
        ),
        F.expr("bool_or(status IN (400, 404))").alias("refused"),
    )
    failures_df = get_payload_states(cache).where("NOT data")
    return failures_df.join(attempts_df, WEATHER_KEY, "left").selectExpr(
        *WEATHER_KEY,
        "CASE WHEN answer IS NOT NULL THEN 'healed' WHEN refused THEN 'no_data' ELSE 'retry' END"
        " AS outcome",
        "coalesce(calls, 0) AS calls",
        "coalesce(to_date(answer.called_at), date_pulled) AS date_pulled",
        "answer.body AS data",
    )


def apply_review(cache: DataFrame, review: DataFrame) -> DataFrame:
    """Return the cache with ``healed`` keys replaced, ``retry`` keys evicted and the rest unchanged."""
    evicted_keys_df = review.where("outcome != 'no_data'").select(*WEATHER_KEY)
    recovered_df = review.where("outcome = 'healed'").select(*WEATHER_CACHE.names)
    return lookup_join(cache, evicted_keys_df, WEATHER_KEY, "anti").unionByName(
        recovered_df
    )
