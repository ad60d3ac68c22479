"""Stream-stream join of scraped reports and map entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.records import get_accepted_lines
from sightline.operators.skew import salted_join
from sightline.plans.parallel import run_concurrently
from sightline.schemas import REPORTS
from sightline.sources.json_files import with_line_ids
from sightline.sources.scratch import materialize_with_metrics
from sightline.sources.tables import empty_table
from sightline.sources.versions import VersionStore
from sightline.sources.weekly_log import WeekPartitionedLog, epoch_week
from sightline.streaming.runner import Streams

_JOB_NAME = "report_matches"
_LINE_COLUMNS = ["line_id", "number", "batch_date", "state", "county"]
_ENTRY_COLUMNS = ["number", "extraction_date", "hexid"]


def _weeks_in_window(date_col: Column | str, within_days: int) -> Column:
    return F.sequence(
        epoch_week(F.date_sub(date_col, within_days)),
        epoch_week(F.date_add(date_col, within_days)),
    )


def _join_within_window(
    lines: DataFrame, entries: DataFrame, within_days: int
) -> DataFrame:
    lines_by_week = lines.withColumn("week", epoch_week(F.col("batch_date")))
    entries_by_week = entries.withColumn(
        "week", F.explode(_weeks_in_window("extraction_date", within_days))
    )
    return (
        salted_join(lines_by_week, entries_by_week, ["number", "week"])
        .where(F.abs(F.date_diff("batch_date", "extraction_date")) <= within_days)
        .select(
            "line_id",
            "number",
            "batch_date",
            "extraction_date",
            "hexid",
            "state",
            "county",
        )
    )


def feed_matches(
    streams: Streams, lines_path: str, entries_path: str, within_days: int = 7
) -> DataFrame:
    """Join lines to distinct entries by report number and append matches up to ``within_days`` apart.

    Either side can arrive arbitrarily late, so a stateful join could never evict rows. Both sides
    are logged as Parquet instead, and each batch reads only the week partitions in its join window.
    """
    spark = streams.warehouse.spark
    lines = get_accepted_lines(streams.lines(lines_path)).withColumnRenamed(
        "report_number", "number"
    )
    entries = streams.table(entries_path, "geocoded_batches").select(*_ENTRY_COLUMNS)
    combined = lines.unionByName(entries, allowMissingColumns=True).where(
        "number IS NOT NULL"
    )
    combined = combined.drop(
        *(name for name in REPORTS.names if name not in _LINE_COLUMNS)
    )

    # The type of line_id depends on the source, so derive the log schemas from an empty DataFrame.
    empty_df = with_line_ids(empty_table(spark, combined.schema))
    empty_lines = empty_df.select(*_LINE_COLUMNS)
    empty_entries = empty_df.select(*_ENTRY_COLUMNS)
    line_log = WeekPartitionedLog(
        spark, streams.folder(_JOB_NAME, "lines"), empty_lines.schema
    )
    entry_log = WeekPartitionedLog(
        spark, streams.folder(_JOB_NAME, "entries"), empty_entries.schema
    )
    match_store = VersionStore(
        spark,
        streams.folder(_JOB_NAME, "pairs"),
        _join_within_window(empty_lines, empty_entries, 0).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_weeks = _weeks_in_window(
            F.coalesce("batch_date", "extraction_date"), within_days
        )
        batch_df, metrics = materialize_with_metrics(
            with_line_ids(batch_df),
            weeks=F.array_distinct(F.flatten(F.collect_set(window_weeks))),
        )
        old_lines = line_log.read(metrics["weeks"], before=batch_id)
        old_entries = entry_log.read(metrics["weeks"], before=batch_id)
        new_lines = batch_df.where("batch_date IS NOT NULL").select(*_LINE_COLUMNS)
        new_entries = (
            batch_df.select(*_ENTRY_COLUMNS)
            .dropna()
            .distinct()
            .join(old_entries, _ENTRY_COLUMNS, "anti")
        )
        matches = _join_within_window(
            new_lines, new_entries.union(old_entries), within_days
        ).union(_join_within_window(old_lines, new_entries, within_days))
        run_concurrently(
            spark,
            lambda: line_log.publish_once(new_lines, batch_id, "batch_date"),
            lambda: entry_log.publish_once(new_entries, batch_id, "extraction_date"),
            lambda: match_store.publish_once(matches, batch_id),
        )

    streams.each_batch(_JOB_NAME, combined, process_batch)
    return match_store.read()
