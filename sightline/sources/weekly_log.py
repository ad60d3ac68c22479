"""An append-only log of numbered batches, partitioned by week."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline.sources.folders import Folder
from sightline.sources.tables import empty_table


def epoch_week(date_col: Column) -> Column:
    return F.floor(F.unix_date(date_col) / 7)


class WeekPartitionedLog:
    """Partitions each batch by week and keeps a per-week index of the batches with rows in it.

    Neither writes nor reads list the whole log, so their cost does not grow with its history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def publish_once(self, df: DataFrame, batch_id: int, date_col: str) -> None:
        """Append a batch, partitioned by the week of ``date_col``, unless already committed."""
        if self._folder.names(f"batches/{batch_id}/*.published"):
            return
        attempt_id = uuid.uuid4().hex[:12]
        batch_path = f"batches/{batch_id}/{attempt_id}"
        with_week = df.withColumn("week", epoch_week(F.col(date_col)))
        with_week.write.parquet(self._folder / batch_path, partitionBy="week")
        for partition in self._folder.names(f"{batch_path}/week=*"):
            self._folder.mark(f"{partition}/{batch_id}-{attempt_id}")
        self._folder.mark(f"{batch_path}.published")

    def read(self, weeks: Iterable[int], before: int) -> DataFrame:
        """Read the given weeks from committed batches with an ID less than ``before``."""
        paths = []
        for week in weeks:
            for index_entry in self._folder.names(f"week={week}/*"):
                batch_id, attempt_id = index_entry.split("-")
                batch_path = f"batches/{batch_id}/{attempt_id}"
                if int(batch_id) < before and self._folder.has(
                    f"{batch_path}.published"
                ):
                    paths.append(self._folder / f"{batch_path}/week={week}")
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)
