"""Directory listing and small text file I/O on any file system available to the Spark session."""

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's configuration and credentials.

    PySpark has no public file API, so this is the only place that calls into the JVM.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(path)
        )

    def read_text(self, file_path: str) -> str:
        stream = self._system.open(self._path(file_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, file_path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._path(f"{file_path}.{uuid4().hex}.draft")
        target_path = self._path(file_path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(file_path)

    def canonical(self, location: str) -> str:
        """Return ``location`` as an absolute URI, resolving symbolic links on the local file system."""
        path = self._system.makeQualified(self._path(location))
        if path.toUri().getScheme() == "file":
            return f"file:{os.path.realpath(path.toUri().getPath())}"
        return path.toString()

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named folder under ``parent``, without creating it."""
        location = f"{parent}/{prefix}-{uuid4().hex}"
        return OwnFolder(location, self._system, self._path(location))


class OwnFolder:
    """A uniquely named folder owned by the current run. The library never deletes any other folder."""

    def __init__(self, location: str, file_system, path):
        self.location = location
        self.name = location.rsplit("/", 1)[1]
        self._system = file_system
        self._path = path

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
