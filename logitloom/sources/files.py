"""Manage small metadata files on any Hadoop-compatible file system available to the Spark session."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size_bytes(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry to another directory on the same file system. Fail if the destination exists."""
        target.create()
        if target.has(new_name) or not self._system.rename(
            self._child(name), target._child(new_name)
        ):
            raise OSError(
                f"cannot move {self._child(name)} to {target._child(new_name)}"
            )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fail if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"another writer has already added {self._child(name)}"
            )

    def _child(self, name: str):
        return self._path_type(self._path, name)
