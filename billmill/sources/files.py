"""Helpers for small control files on any file system that Spark can read."""

import uuid

import pyarrow.fs
from pyspark.sql import SparkSession


def get_executor_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a :meth:`Folder.uri`, since tasks cannot access Hadoop classes."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Folder:
    """A folder accessed through the session's Hadoop configuration. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the folder's fully qualified path, as Spark prints it."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def exists(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._fs.exists(self._at(name))

    def is_empty(self, name: str) -> bool:
        """Return whether ``name`` is missing or is an empty subfolder."""
        return not (
            self.exists(name) and self._fs.listStatusIterator(self._at(name)).hasNext()
        )

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it is missing."""
        if not self.exists(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subfolder))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder without overwriting an existing target."""
        target = self._at(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._at(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
