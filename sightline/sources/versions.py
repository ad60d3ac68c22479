"""Versioned Parquet folders with atomic commits."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sightline.sources.folders import Folder
from sightline.sources.tables import empty_table

_COMMIT_MARKER = ".published"


class VersionStore:
    """Stores the versions of a table, or the batches of a log, under one folder.

    Each version is written to its own ``<version>-<attempt>`` subfolder and becomes visible only
    once its commit marker exists, so readers never see a partial write. Assumes a single writer.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def _paths(self) -> dict[int, str]:
        names = [
            name.removesuffix(_COMMIT_MARKER)
            for name in self._folder.names(f"*{_COMMIT_MARKER}")
        ]
        return {int(name.partition("-")[0]): self._folder / name for name in names}

    def _scan(self, paths: list[str]) -> DataFrame:
        if self._schema is None:
            if not paths:
                raise FileNotFoundError(
                    f"nothing is published under {self._folder.path}"
                )
            return self._spark.read.parquet(*paths)
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(self._paths())

    def draft(self, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as the next (or given) version without committing; return its folder name."""
        if version is None:
            version = max(self._paths(), default=-1) + 1
        name = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(self._folder / name)
        return name

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write and commit ``df``, then return it as read back from storage."""
        name = self.draft(df, version)
        self._folder.mark(name + _COMMIT_MARKER)
        return self._spark.read.schema(df.schema).parquet(self._folder / name)

    def publish_once(self, df: DataFrame, version: int) -> None:
        """Publish ``df`` as ``version`` unless already committed, so replays are idempotent."""
        if not self._folder.names(f"{version:08d}-*{_COMMIT_MARKER}"):
            self.publish(df, version)

    def current(self) -> DataFrame:
        """Read the latest committed version."""
        paths = self._paths()
        return self._scan([paths[max(paths)]] if paths else [])

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the union of the given versions, or of all committed versions by default."""
        paths = self._paths()
        return self._scan(
            [paths[version] for version in (paths if versions is None else versions)]
        )
