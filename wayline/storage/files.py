"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage Spark can write to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._locate(str(path))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _locate(self, path: str) -> None:
        self.path = path.rstrip("/")
        self._path = self._to_path(self.path)

    def __truediv__(self, name: str) -> Folder:
        return _Subfolder(self, name)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries such as `_SUCCESS`."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a text file atomically. Return False if it already exists."""
        target_path = self._to_path(self._path, name)
        temp_path = self._to_path(self._path, f"_{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        return False

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create a subdirectory whose name is unique across runs."""
        return OwnedFolder(self, f"{prefix}{uuid.uuid4().hex}")


class _Subfolder(Folder):
    """A subdirectory that reuses its parent's FileSystem instance."""

    def __init__(self, parent: Folder, name: str):
        self.spark = parent.spark
        self._to_path = parent._to_path
        self._fs = parent._fs
        self.name = name
        self._locate(f"{parent.path}/{name}")


class OwnedFolder(_Subfolder):
    """A directory created by this run. These are the only directories the library can delete."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent, name)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def remove(self) -> bool:
        """Delete the directory recursively. Return False if it does not exist."""
        return self._fs.delete(self._path, True)

    def remove_inside(self, *parts: str) -> bool:
        """Delete a subdirectory recursively. Return False if it does not exist."""
        if not parts or any(
            not part or part.startswith(".") or "/" in part for part in parts
        ):
            raise ValueError(f"not a path inside the folder: {parts}")
        return self._fs.delete(self._to_path(f"{self.path}/{'/'.join(parts)}"), True)
