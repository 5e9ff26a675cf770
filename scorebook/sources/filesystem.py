"""Lightweight metadata operations on any Hadoop file system configured in Spark."""

import os
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved the same way as by Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return a folder's sorted entry names, excluding hidden ones that Spark's readers skip."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, destination: "Location") -> None:
        """Move with a single rename. The destination must not exist."""
        if destination.exists():
            raise FileExistsError(f"{destination} already exists")
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"could not move {self} to {destination}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a text file. The file must not already exist.

        On HDFS and on file systems with hard links, one of two concurrent writers will fail.
        """
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if not temp_file._link_as(self):
                temp_file.move_to(self)
        finally:
            temp_file.delete()

    def delete(self) -> None:
        """Recursively delete a file or folder created by this application."""
        self._fs.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Like `delete`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)

    def _link_as(self, destination: "Location") -> bool:
        """Create a hard link, or return False if unsupported. Unlike rename, never overwrites."""
        if self._fs.getUri().getScheme() != "file":
            return False
        try:
            os.link(
                *(
                    location.qualified().removeprefix("file:")
                    for location in (self, destination)
                )
            )
        except FileExistsError:
            raise
        except OSError:
            return False
        return True
