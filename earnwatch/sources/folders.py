"""Folder operations on any Hadoop-compatible file system, and the shared temporary data folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder path on a Hadoop-compatible file system. The folder does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.getName()

    def parent(self) -> Folder:
        """Return the parent folder."""
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def path_within(self, ancestor: Folder) -> str:
        """Return this folder's path relative to ``ancestor``."""
        own_path, ancestor_path = (
            PurePosixPath(unquote(urlsplit(f.uri()).path)) for f in (self, ancestor)
        )
        return str(own_path.relative_to(ancestor_path))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def visible_names(self) -> list[str]:
        """Return the child names that Spark reads, excluding markers and other hidden entries."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the total size of all files under the folder, in bytes."""
        return self._files.getContentSummary(self._location).getLength()

    def move_to(self, target: Folder) -> None:
        """Move this folder or file to ``target``, which must not exist."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._files.createNewFile((self / name)._location)


class WorkFolder(Folder):
    """A uniquely named temporary folder for this run. No other folder type supports deletion."""

    def __init__(self, parent: Folder) -> None:
        name = f"earnwatch-work-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path.rstrip('/')}/{name}")

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion on application exit. It must already exist."""
        self._files.deleteOnExit(self._location)


def shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where all executors share one disk.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="earnwatch-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)
