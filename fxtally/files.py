"""File utilities built on the Hadoop FileSystem API, using Spark's Hadoop configuration."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._root).toString()

    def move_to(self, path: str) -> None:
        """Rename the folder. The destination must not exist."""
        target = self._hadoop_path(path)
        if self._system.exists(target) or not self._system.rename(self._root, target):
            raise OSError(f"could not move {self.path} to {path}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._root)
        ]

    def depth(self) -> int:
        """Return the folder's depth below the file system root."""
        return self._system.makeQualified(self._root).depth()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _root(self):
        return self._hadoop_path(self.path)

    @cached_property
    def _system(self):
        return self._root.getFileSystem(self._spark._jsc.hadoopConfiguration())


class UniqueFolder(Folder):
    """A new folder with a random name. It is private to its creator, which can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._root, True)
