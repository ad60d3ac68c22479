"""Streaming jobs that append to stored feeds with exactly-once semantics."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from sightline.functions.text import hash_columns
from sightline.operators import pages
from sightline.operators.enrich import enrich_entries
from sightline.operators.key_index import KeyIndex
from sightline.operators.lookups import get_cached_keys
from sightline.operators.merge import REPORT_RULE
from sightline.operators.weather import standing_answers, parse_weather
from sightline.plans.parallel import run_concurrently
from sightline.schemas import (
    REPORT_CONTENT_COLUMNS,
    SIGHTINGS,
    WEATHER_KEY,
    external_name,
)
from sightline.sources.json_files import read_json_lines
from sightline.sources.scratch import materialize, scratch_scope
from sightline.sources.tables import read_table
from sightline.sources.versions import VersionStore
from sightline.streaming.runner import Streams

# Deduplication state never expires, so store it on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row to arrive for each key.

    Streaming deduplication shuffles every row, so duplicates are first dropped within each task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [pa.arange(0, len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def feed_page_records(streams: Streams, fetches_path: str) -> DataFrame:
    """Parse incoming fetches and append reports as JSON lines, deduplicated by URL and content."""
    fetches = pages.filter_successful_fetches(
        streams.table(fetches_path, "site_pages"), "url", "fetched_at"
    )
    reports = pages.select_report_columns(pages.extract_page_records(fetches)).select(
        "url", *REPORT_CONTENT_COLUMNS
    )
    new_reports = _deduplicate_stream(
        reports.withColumn("seen", hash_columns(*reports.columns)), ["seen"]
    )
    output_path = streams.folder("page_records", "records.jsonl")
    output_df = new_reports.drop("seen").toDF(*map(external_name, reports.columns))
    writer = output_df.writeStream.format("json").option("path", output_path)
    streams.run("page_records", writer, _ROCKSDB_STATE_CONFIG)
    return read_json_lines(streams.warehouse.spark, output_path, reports.schema)


def feed_weather_requests(streams: Streams, entries_path: str) -> DataFrame:
    """Enqueue each incoming weather key once, skipping keys already cached when the run starts."""
    keys = streams.table(entries_path, "geocoded_batches").select(*WEATHER_KEY).dropna()
    cached_keys = get_cached_keys(streams.warehouse.current("weather_cache"))
    uncached_keys = _deduplicate_stream(keys, WEATHER_KEY).join(
        cached_keys, WEATHER_KEY, "anti"
    )
    queue_path = streams.folder("weather_requests", "queue.parquet")
    writer = uncached_keys.writeStream.format("parquet").option("path", queue_path)
    streams.run("weather_requests", writer, _ROCKSDB_STATE_CONFIG)
    return read_table(streams.warehouse.spark, queue_path, keys.schema)


def feed_sightings(streams: Streams, entries_path: str) -> DataFrame:
    """Enrich each incoming map entry with its stored report and weather, and append it to the feed.

    Both lookup tables are deduplicated and indexed from a snapshot taken when the run starts.
    """
    warehouse = streams.warehouse
    feed = VersionStore(warehouse.spark, streams.folder("sightings", "feed"), SIGHTINGS)
    history = warehouse.current("report_history")
    cache = warehouse.current("weather_cache")
    report_columns = [
        name for name in history.columns if name in (*SIGHTINGS.names, "report_class")
    ]
    current_reports = REPORT_RULE.reduce(history).selectExpr(
        "report_number AS number", *report_columns
    )

    with scratch_scope(warehouse.spark):
        indexes = run_concurrently(
            warehouse.spark,
            lambda: KeyIndex(current_reports, ["number"]),
            lambda: KeyIndex(parse_weather(standing_answers(cache)), WEATHER_KEY),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            entries = materialize(batch_df)
            reports, weather = (index.rows_for(entries) for index in indexes)
            feed.publish_once(enrich_entries(entries, reports, weather), batch_id)

        streams.each_batch(
            "sightings", streams.table(entries_path, "geocoded_batches"), process_batch
        )
    return feed.read()
