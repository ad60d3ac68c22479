"""Streaming jobs that maintain small tables of monitoring metrics.

Each is a streaming aggregation with map-side partial aggregation. Its state is the output table
itself: one row per day, window or session, regardless of input volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.checks import (
    AcceptedValues,
    CheckSuite,
    NotNull,
    load_checks,
    filter_checks_by_type,
)
from sightline.operators.quality import fails_any_check
from sightline.operators.records import parse_lines
from sightline.streaming.runner import Streams

DAILY_QUOTA = 1000

# Without this, all the fetches of a busy host would be shuffled to one task.
_LOCAL_SESSION_MERGE_CONFIG = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def _maintain_aggregate(
    streams: Streams, name: str, aggregate_df: DataFrame, settings: dict | None = None
) -> DataFrame:
    versions = streams.warehouse.versions(name, aggregate_df.schema)
    writer = aggregate_df.writeStream.outputMode("complete")
    streams.run(
        name,
        writer.foreachBatch(lambda batch_df, _: versions.publish(batch_df)),
        settings,
    )
    return versions.current()


def watch_scrape_quality(
    streams: Streams, lines_path: str, suite: CheckSuite | None = None
) -> DataFrame:
    """Count lines per day that are rejected, have missing or invalid values, or are clean."""
    checks = (suite or load_checks())["report_history"]
    is_accepted = F.isnull("reject_reason")
    has_missing_value = fails_any_check(filter_checks_by_type(checks, NotNull))
    has_invalid_value = F.coalesce(
        fails_any_check(filter_checks_by_type(checks, AcceptedValues)), F.lit(False)
    )
    counts = (
        parse_lines(streams.lines(lines_path))
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("line_count"),
            F.count("reject_reason").alias("rejected"),
            F.count_if(is_accepted & has_missing_value).alias("missing_required"),
            F.count_if(is_accepted & has_invalid_value).alias("bad_value"),
            F.count_if(is_accepted & ~has_missing_value & ~has_invalid_value).alias(
                "clean"
            ),
        )
    )
    return _maintain_aggregate(streams, "scrape_quality", counts)


def watch_crawl_sessions(
    streams: Streams, fetches_path: str, gap: str = "10 minutes"
) -> DataFrame:
    """Sessionize fetches by host, ending a session after more than ``gap`` of inactivity."""
    sessions = (
        streams.table(fetches_path, "site_pages")
        .groupBy("host", F.session_window("fetched_at", gap))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("fetches"),
            F.expr("count_if(status IS NULL OR status >= 400) AS failed"),
            F.expr("count_if(status = 429) AS throttled"),
        )
        .drop("session_window")
    )
    return _maintain_aggregate(
        streams, "crawl_sessions", sessions, _LOCAL_SESSION_MERGE_CONFIG
    )


def watch_quota(
    streams: Streams, responses_path: str, quota: int = DAILY_QUOTA
) -> DataFrame:
    """Track weather API calls against the quota in 24-hour windows that slide every six hours."""
    usage = (
        streams.table(responses_path, "weather_responses")
        .groupBy(
            F.window("called_at", "24 hours", "6 hours")["start"].alias("period_start")
        )
        .agg(
            F.count("*").alias("calls"),
            F.expr("count_if(status < 400) AS succeeded"),
            F.expr("count_if(status = 429) AS refused"),
            F.expr("count_if(status IS NULL) AS unanswered"),
            (F.count("*") > quota).alias("over_quota"),
        )
    )
    return _maintain_aggregate(streams, "quota_usage", usage)
