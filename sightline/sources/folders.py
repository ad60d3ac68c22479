"""Folder operations on any Hadoop-compatible file system."""

import hashlib
import uuid
from collections.abc import Callable
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_file_system(spark: SparkSession, path: str) -> JavaObject:
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


class Folder:
    """A folder on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = partial(hadoop_path, spark)
        self._files = get_file_system(spark, self.path)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._files.exists(self._to_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._to_path(self / pattern))
        return sorted(status.getPath().getName() for status in statuses or ())

    def signature(self) -> str:
        """Hash the names, sizes and mtimes of non-hidden files. The path may be a single file."""
        files = (
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
            for status in self._files.listStatus(self._to_path(self.path))
        )
        visible_files = sorted(
            file for file in files if not file[0].startswith(("_", "."))
        )
        return hashlib.sha256(repr(visible_files).encode()).hexdigest()[:24]

    def mark(self, name: str) -> None:
        """Create an empty marker file. Unlike a folder rename, this is atomic on object stores."""
        self._files.create(self._to_path(self / name), True).close()

    def _rename(self, source: str, target: str) -> None:
        if not self._files.rename(
            self._to_path(self / source), self._to_path(self / target)
        ):
            raise OSError(f"could not rename {self / source} to {self / target}")

    def replace(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a staging folder, then rename that folder to replace ``name``.

        This lets a query read the folder it overwrites, and a failed write leaves the old data
        intact. The old data is kept as a hidden backup, ``_replaced-<name>-<id>``.
        """
        attempt_id = f"{name}-{uuid.uuid4().hex[:12]}"
        write_fn(self / f"_writing-{attempt_id}")
        if self.has(name):
            self._rename(name, f"_replaced-{attempt_id}")
        self._rename(f"_writing-{attempt_id}", name)
        return self / name


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Replace the folder at the full path ``path`` using :meth:`Folder.replace`."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    return Folder(spark, parent or ".").replace(name, write_fn)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its backup if a replacement was interrupted between its two renames."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    folder = Folder(spark, parent or ".")
    if not folder.has(name):
        for backup_name in folder.names(f"_replaced-{name}-*"):
            if folder.has(backup_name.replace("_replaced-", "_writing-", 1)):
                return folder / backup_name
    return str(path)
