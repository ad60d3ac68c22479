"""Storage layout of the warehouse."""

import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline.schemas import SOURCE_TABLES, TABLES
from sightline.sources.csv_files import write_csv
from sightline.sources.folders import Folder, resolve_readable_path
from sightline.sources.tables import empty_table, read_table, table_path
from sightline.sources.versions import VersionStore

# Temp view names are session-wide, and jobs for several warehouses may use them concurrently.
_TEMP_VIEW_LOCK = threading.Lock()

# Amendments are upserted by key into these tables. For other tables they only append new keys.
_UPSERT_KEYS = {"reports_enriched": ["number"]}
_COMPACTION_THRESHOLD = 64


class DataFolder:
    """The root folder of a warehouse.

    ==========================  ====================================================
    ``tables/<name>``           every published version of a table, in Parquet
    ``amendments/<name>``       incremental batches applied on top of a version
    ``sources/<name>.csv``      CSV export of a source table's current version
    ``published/<name>.csv``    CSV export of a derived table's current version
    ``quarantine/<name>``       rejected rows with reject reasons, one batch per run
    ==========================  ====================================================

    A table with no version yet falls back to its CSV export, then to ``seed_folder`` (as
    ``<name>.parquet`` or ``<name>.csv``), and is otherwise empty. If a source table's CSV was
    modified externally after the latest version was written, the CSV takes precedence.
    """

    def __init__(self, spark: SparkSession, path: str, seed_folder: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._seed_folder = seed_folder

    def versions(self, name: str, schema: StructType | None = None) -> VersionStore:
        return VersionStore(
            self.spark, f"{self.path}/tables/{name}", schema or TABLES.get(name)
        )

    def quarantine(self, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.path}/quarantine/{name}")

    def csv_path(self, name: str) -> str:
        return f"{self.path}/{'sources' if name in SOURCE_TABLES else 'published'}/{name}.csv"

    def _csv_marker(self, name: str) -> str | None:
        """Return the path of the marker file that flags the current source CSV as already seen."""
        csv_folder = Folder(self.spark, self.csv_path(name))
        return (
            f"tables/{name}/{csv_folder.signature()}.csv-seen"
            if csv_folder.exists()
            else None
        )

    def _note_csv(self, name: str) -> None:
        if name in SOURCE_TABLES and (marker := self._csv_marker(name)):
            Folder(self.spark, self.path).mark(marker)

    def stored_version(self, name: str) -> int | None:
        """Return the latest version number, or None if there is none or an edited CSV overrides it."""
        latest_version = max(self.versions(name).numbers(), default=None)
        if (
            latest_version is not None
            and name in SOURCE_TABLES
            and (marker := self._csv_marker(name))
        ):
            return latest_version if Folder(self.spark, self.path).has(marker) else None
        return latest_version

    def _amendments(self, name: str, version: int | None) -> Folder:
        return Folder(self.spark, f"{self.path}/amendments/{name}/{version}")

    def stored(
        self, name: str, version: int, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table version with its amendments applied."""
        base_df = self.versions(name, schema).read([version])
        log_schema = StructType(list(base_df.schema)).add("batch", "integer")
        amendment_log = VersionStore(
            self.spark, self._amendments(name, version).path, log_schema
        )
        if not amendment_log.numbers():
            return base_df
        changes_df = amendment_log.read()
        if keys := _UPSERT_KEYS.get(name):
            latest_batch = F.max("batch").over(Window.partitionBy(*keys))
            changes_df = changes_df.withColumn("latest", latest_batch).where(
                "batch = latest"
            )
            base_df = base_df.join(changes_df.select(*keys), keys, "anti").select(
                *base_df.columns
            )
        return base_df.union(changes_df.select(*base_df.columns))

    def current(self, name: str, path: str | None = None) -> DataFrame:
        """Read the current table. A table at ``path``, if one exists, takes precedence."""
        if path and self.has_table_at(path):
            return read_table(self.spark, path, TABLES[name])
        if (version := self.stored_version(name)) is not None:
            return self.stored(name, version)
        if name not in TABLES:
            raise FileNotFoundError(f"{self.path} has no table {name}")
        fallbacks = [self.csv_path(name)]
        if self._seed_folder:
            fallbacks += [
                table_path(self._seed_folder, name),
                f"{self._seed_folder}/{name}.csv",
            ]
        for fallback in filter(self.has_table_at, fallbacks):
            return read_table(self.spark, fallback, TABLES[name])
        return empty_table(self.spark, TABLES[name])

    def has_table_at(self, path: str) -> bool:
        return Folder(self.spark, resolve_readable_path(self.spark, path)).exists()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's current version and return it read back from storage."""
        stored_df = self.versions(name).publish(df)
        self._note_csv(name)
        return stored_df

    def publish(self, name: str, df: DataFrame, keyed: bool = False) -> DataFrame:
        """Write the table with :meth:`store`, then refresh its CSV export.

        ``keyed`` declares that ``df`` has one row per key, which allows the version to be amended.
        """
        stored_df = self.store(name, df)
        write_csv(stored_df, self.csv_path(name))
        self._note_csv(name)
        if keyed:
            self._amendments(name, self.stored_version(name)).mark("keyed")
        return stored_df

    def is_keyed(self, name: str) -> bool:
        return self._amendments(name, self.stored_version(name)).has("keyed")

    def amend(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Apply a materialized batch to a keyed table, writing only the batch, and return the table.

        A source table's CSV is appended to first, so it takes precedence if the job is interrupted.
        A derived table's CSV is refreshed only when the table is republished, which also happens
        on compaction every 64 batches.
        """
        version = self.stored_version(name)
        amendment_log = VersionStore(self.spark, self._amendments(name, version).path)
        batch_id = len(amendment_log.numbers())
        if name in SOURCE_TABLES:
            write_csv(batch_df, self.csv_path(name), append=True)
        amendment_log.publish(batch_df.withColumn("batch", F.lit(batch_id)))
        self._note_csv(name)
        amended_df = self.stored(name, version)
        return (
            amended_df
            if batch_id + 1 < _COMPACTION_THRESHOLD
            else self.publish(name, amended_df, keyed=True)
        )

    def expose(self, name: str) -> DataFrame:
        """Register the current table as a temp view with the same name and return the view."""
        df = self.current(name)
        with _TEMP_VIEW_LOCK:
            df.createOrReplaceTempView(name)
            return self.spark.table(name)
