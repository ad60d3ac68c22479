"""Streaming upserts into the three source tables, using the same merge rules as the batch jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from sightline.operators import kml, records
from sightline.operators.large_archives import validate_large_archives
from sightline.operators.lookups import responses_to_cache_rows
from sightline.operators.merge import MAP_RULE, REPORT_RULE, WEATHER_RULE, MergeRule
from sightline.plans.parallel import run_concurrently
from sightline.schemas import TABLES
from sightline.sources.folders import Folder
from sightline.sources.json_files import with_line_ids
from sightline.sources.versions import VersionStore
from sightline.streaming.runner import Streams


class UpsertTable:
    """A merge-on-read table: a base warehouse table plus change batches awaiting compaction.

    Each batch writes only its own deduplicated rows, so its cost is independent of table size. The
    table is compacted every ``fold_after`` batches and at the end of a run. Rows keep their source
    metadata, so ties are broken the same way regardless of which row arrives first.
    """

    def __init__(
        self, streams: Streams, name: str, rule: MergeRule, fold_after: int = 64
    ):
        self._warehouse = streams.warehouse
        self._name = name
        self._rule = rule
        self._fold_after = fold_after
        self._marked = (
            StructType(list(TABLES[name]))
            .add("is_new", BooleanType())
            .add("arrival", StringType())
        )
        self._folder = Folder(self._warehouse.spark, streams.folder(name, "changes"))
        self._changes = VersionStore(
            self._warehouse.spark, self._folder.path, self._marked
        )

    def _unfolded(self) -> list[int]:
        compacted_ids = [
            int(name.partition(".")[0]) for name in self._folder.names("*.folded")
        ]
        return [
            batch_id
            for batch_id in self._changes.numbers()
            if batch_id > max(compacted_ids, default=-1)
        ]

    def _settled(self, batch_ids: list[int]) -> DataFrame:
        version = self._warehouse.stored_version(self._name)
        if version is not None:
            stored_df = self._warehouse.stored(self._name, version, self._marked)
            base_df = stored_df.fillna({"is_new": False})
        else:
            base_df = self._rule.as_stored(self._warehouse.current(self._name))
        return self._rule.settle(base_df.unionByName(self._changes.read(batch_ids)))

    def upsert(self, df: DataFrame, batch_id: int, arrival: str | None = None) -> None:
        """Upsert the rows of a batch. Replaying a batch has no effect."""
        changes_df = self._rule.as_new(df, arrival)
        if changes_df.schema["arrival"].dataType != StringType():
            # Encode numbers as order-preserving strings, since line IDs from files are strings.
            sortable_arrival = F.expr("lpad(hex(arrival ^ (1L << 63)), 16, '0')")
            changes_df = changes_df.withColumn("arrival", sortable_arrival)
        self._changes.publish_once(self._rule.settle(changes_df), batch_id)
        if len(self._unfolded()) >= self._fold_after:
            self.fold()

    def read(self) -> DataFrame:
        """Return the table with all pending change batches applied."""
        return self._settled(self._unfolded()).drop("is_new", "arrival")

    def fold(self) -> DataFrame:
        """Compact pending change batches into the table and return its current version."""
        batch_ids = self._unfolded()
        if batch_ids or self._warehouse.stored_version(self._name) is None:
            self._warehouse.store(self._name, self._settled(batch_ids))
        if batch_ids:
            self._folder.mark(f"{batch_ids[-1]}.folded")
        return self._warehouse.current(self._name)


def follow_report_lines(streams: Streams, lines_path: str) -> DataFrame:
    """Upsert incoming JSON lines into the report history and quarantine invalid lines."""
    table = UpsertTable(streams, "report_history", REPORT_RULE)
    quarantine = streams.warehouse.quarantine("streamed_lines")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = records.split_valid_lines(with_line_ids(batch_df))
        run_concurrently(
            batch_df.sparkSession,
            lambda: quarantine.publish_once(rejected, batch_id),
            lambda: table.upsert(accepted, batch_id, arrival="line_id"),
        )

    streams.each_batch("report_history", streams.lines(lines_path), process_batch)
    return table.fold()


def follow_archives(streams: Streams, archives_path: str) -> DataFrame:
    """Upsert entries from incoming archives into the map history and quarantine invalid documents."""
    table = UpsertTable(streams, "geocoded_history", MAP_RULE)
    quarantine = streams.warehouse.quarantine("streamed_archives")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_large_archives(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: quarantine.publish_once(
                kml.get_rejected_documents(validated), batch_id
            ),
            lambda: table.upsert(kml.extract_map_entries(validated), batch_id),
        )

    streams.each_batch(
        "geocoded_history", streams.archives(archives_path), process_batch
    )
    return table.fold()


def follow_weather_calls(streams: Streams, responses_path: str) -> DataFrame:
    """Upsert weather responses into the cache, keeping the earliest even if it arrives last."""
    table = UpsertTable(streams, "weather_cache", WEATHER_RULE)
    cache_rows = responses_to_cache_rows(
        streams.table(responses_path, "weather_responses")
    )
    streams.each_batch(
        "weather_cache",
        cache_rows,
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id, "response_id"),
    )
    return table.fold()
