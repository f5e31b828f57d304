"""Small-file I/O and folder listings using the Hadoop file system that Spark resolves for a path."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory and default file system."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._files.exists(self._locate(name))

    def subfolders(self, name: str = "") -> list[str]:
        """List the immediate subfolders of ``name``, or of this folder by default."""
        entries = (
            self._files.listStatus(self._locate(name)) if self.exists(name) else []
        )
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on folders the caller created in this run."""
        if not self._files.delete(self._locate(name), True) and self.exists(name):
            raise OSError(f"{self.path}/{name} could not be removed")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
