"""Folder operations on any file system that Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Schema of Spark's binaryFile data source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class Folder:
    """A thin Hadoop FileSystem wrapper for operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self.spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.resolve(name))

    def resolve(self, path: str) -> str:
        """Resolve ``path`` against this folder. A path with a URI scheme is returned unchanged."""
        return path if ":/" in path else f"{self.path}/{path}"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def create_until_exit(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion on application exit."""
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._location.suffix(f"/.draft-{uuid.uuid4().hex}")
        target_path = self._location.suffix(f"/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            error_type = FileExistsError if self._files.exists(target_path) else OSError
            raise error_type(f"cannot create {self.path}/{name}")
