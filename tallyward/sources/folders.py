"""Directory listing and small metadata files on any file system that Spark is configured for."""

import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._io = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(root)

    @property
    def location(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._root.toString()

    @property
    def uri(self) -> str:
        """The PyArrow-compatible URI that tasks use to access the directory."""
        return quote(re.sub(r"\As3[an]:", "s3:", self.location), safe=":/@")

    @property
    def plain_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self._root.toUri().getPath()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file or directory tree, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._child(name)).getLength()
            if self.has(name)
            else 0
        )

    def names_in(self, name: str) -> list[str]:
        """Return the sorted non-hidden names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def add_note(self, name: str, text: str) -> None:
        """Atomically create a small metadata file. Raises `FileExistsError` instead of overwriting."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run"
            )

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
