"""File utilities for any storage accessible to the cluster, built on the Hadoop FileSystem API."""

import time
import uuid
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class Location:
    """A file or directory on shared storage. Use ``/`` to build a child location."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _handle(self):
        return self._hadoop("Path")(self.path)

    @cached_property
    def _storage(self):
        fs = self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Use the raw local file system, since a checksum sidecar file cannot be replaced atomically with its data.
        return fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs

    @property
    def is_local(self) -> bool:
        """Whether the path is on a local file system rather than HDFS or an object store."""
        return self._storage.getUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._storage.exists(self._handle)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._storage.isDirectory(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(
            entry.getPath().getName()
            for entry in self._storage.listStatus(self._handle)
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether a glob pattern matches anything in the directory."""
        return bool(self._storage.globStatus((self / pattern)._handle))

    def holds(self, uri: str) -> bool:
        """Return whether a file URI, as returned by ``DataFrame.inputFiles``, is under this directory."""
        return unquote(urlsplit(uri).path).startswith(
            self._storage.makeQualified(self._handle).toUri().getPath() + "/"
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._storage.getContentSummary(self._handle).getLength()

    def date_in_order(self) -> None:
        """Set the modification times in a newly written directory so that they increase in file name order."""
        names = self.names()
        for mtime_ms, name in enumerate(names, time.time_ns() // 10**6 - len(names)):
            self._storage.setTimes((self / name)._handle, mtime_ms, -1)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._storage.mkdirs(self._handle)

    def move_to(self, target: "Location") -> None:
        """Move to ``target`` with a single rename. The target must not exist."""
        self._storage.mkdirs(target._handle.getParent())
        if target.exists() or not self._storage.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def claim(self, target: "Location") -> bool:
        """Try to rename the directory to ``target``. If another process wins the race, restore it and return False."""
        parent, _, name = self.path.rpartition("/")
        hidden_dir = Location(self.spark, f"{parent}/_{name}")
        self.move_to(hidden_dir)
        # If the target exists, Hadoop moves the source inside it. The underscore prefix hides it from readers there.
        self._storage.rename(hidden_dir._handle, target._handle)
        for leftover_dir in (hidden_dir, target / f"_{name}"):
            if leftover_dir.exists():
                leftover_dir.move_to(self)
                return False
        return True

    def remove(self) -> None:
        """Recursively delete the directory. Only use on directories that the caller wrote in the current run."""
        self._storage.delete(self._handle, True)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._storage.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file atomically, so that readers never see a partial write."""
        temp_path = self._hadoop("Path")(
            self._handle.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        # A plain rename overwrites on local file systems; HDFS and object stores need the OVERWRITE option.
        if not self.is_folder() and self._storage.rename(temp_path, self._handle):
            return
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop("FileUtil").rename(self._storage, temp_path, self._handle, options)
