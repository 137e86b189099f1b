"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path, for use by Python code in a task."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe="/:@")))


class Folder:
    """A path on the file system identified by its URI scheme: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._here = self._location(self.path)
        self._files = self._here.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using the cluster's default scheme and host if the path omits them."""
        return self._files.makeQualified(self._here).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._location(self._here, name))

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._here):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._here)
        ]

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._here).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._here).getLength()

    def modified_at(self) -> int:
        """Return the modification time of the file or folder, in epoch milliseconds."""
        if not self._files.exists(self._here):
            raise FileNotFoundError(f"{self.path} does not exist")
        return self._files.getFileStatus(self._here).getModificationTime()

    def read_note(self, name: str) -> str | None:
        """Read a small text file from the folder, or return ``None`` if it does not exist."""
        file_path = self._location(self._here, name)
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically write a small text file to the folder."""
        temp_path = self._location(self._here, f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._location(self._here, name)):
            raise OSError(f"Could not write {self.path}/{name}")

    def make_temporary(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion when the application exits."""
        if self._files.exists(self._here):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._here)
        self._files.deleteOnExit(self._here)
