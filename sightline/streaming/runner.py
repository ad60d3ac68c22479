"""File stream sources, triggers and query execution for the streaming jobs.

No job here sets a watermark: input may be months late, and none of it may be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from sightline.schemas import TABLES
from sightline.session import session_settings
from sightline.sources.csv_files import read_csv_with_reader
from sightline.sources.data_folder import DataFolder
from sightline.sources.json_files import add_line_metadata
from sightline.sources.map_files import to_archive_records
from sightline.sources.scratch import scratch_scope
from sightline.sources.tables import is_parquet

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _get_state_partition_count(spark: SparkSession) -> str:
    """Return the configured shuffle partition count, or a default based on the number of cores.

    The default scales with cores because every micro-batch commits every state partition.
    """
    return spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or str(
        max(spark.sparkContext.defaultParallelism, 8)
    )


@dataclass(frozen=True)
class Streams:
    """Runs streaming jobs against a warehouse, keeping each job's state in ``streams/<job>``.

    By default a job processes all available input and stops; the next run resumes from its
    checkpoint. If ``every`` is set to a trigger interval, such as ``"1 minute"``, it keeps running.
    """

    warehouse: DataFolder
    files_per_batch: int = 4000
    every: str | None = None

    def folder(self, job_name: str, subpath: str) -> str:
        return f"{self.warehouse.path}/streams/{job_name}/{subpath}"

    def _reader(self) -> DataStreamReader:
        return self.warehouse.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            # By default, Spark ignores files more than a week older than the newest one.
            maxFileAge="36500d",
        )

    def table(self, path: str, name: str) -> DataFrame:
        """Stream the Parquet or CSV files of the declared table ``name``."""
        if not is_parquet(path):
            return read_csv_with_reader(self._reader(), path, TABLES[name])
        # Use a glob so the path can also be a single file, which the file source otherwise rejects.
        parent, separator, basename = str(path).rstrip("/").rpartition("/")
        return (
            self._reader()
            .schema(TABLES[name])
            .parquet(f"{parent}{separator}{{{basename}}}")
        )

    def lines(self, path: str) -> DataFrame:
        """Stream the scraper's JSON-lines files, or a Parquet table of their lines."""
        if is_parquet(path):
            return self.table(path, "scraped_lines")
        return add_line_metadata(self._reader().text(str(path)))

    def archives(self, path: str) -> DataFrame:
        """Stream archive files, or a Parquet table of archives."""
        if is_parquet(path):
            return self.table(path, "map_archives")
        return to_archive_records(
            self._reader().load(str(path), "binaryFile", _BINARY_FILE_SCHEMA)
        )

    def run(
        self, job_name: str, writer: DataStreamWriter, settings: dict | None = None
    ) -> None:
        """Run a query from its checkpoint, applying session ``settings`` to that query only."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = self.folder(job_name, "checkpoint")
        spark = self.warehouse.spark
        with session_settings(
            spark,
            {
                _SHUFFLE_PARTITIONS_KEY: _get_state_partition_count(spark),
                **(settings or {}),
            },
        ):
            query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
        query.awaitTermination()

    def each_batch(
        self,
        job_name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID; a restart may replay the last."""

        def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        self.run(job_name, df.writeStream.foreachBatch(process_batch_in_scope))
