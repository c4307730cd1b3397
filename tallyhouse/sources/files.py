"""File operations for output tables, using the Hadoop file system that Spark resolves for a path."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """Hadoop file system wrapper for directory listings and small text files. Deletion is deliberately unsupported."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def names(self, directory: str, prefix: str) -> list[str]:
        """Return the entry names that start with the prefix, or an empty list if the directory is missing."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return [name for name in names if name.startswith(prefix)]

    def make_folder(self, path: str) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
