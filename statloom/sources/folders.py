"""List files and manage small marker files on any file system that Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_task_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.uri` to a PyArrow file system and path for use in a Python task."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._child(".").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return getattr(self._jvm, "org.apache.hadoop.fs.Path")(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority, so it resolves identically on every node."""
        return self._fs.makeQualified(self._child(".")).toString().rstrip("/")

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted names of non-hidden entries in `subfolder`, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(subfolder))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a subdirectory."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def rename(self, src: str, dst: str) -> None:
        """Rename a file. Raise `FileExistsError` if the destination exists or the rename fails."""
        if self.exists(dst) or not self._fs.rename(self._child(src), self._child(dst)):
            raise FileExistsError(f"Cannot create {self.path}/{dst}")

    def first_line(self, name: str) -> bytes:
        """Read the first line of a file, without the line terminator."""
        io = self._jvm.java.io
        stream = self._fs.open(self._child(name))
        with closing(
            io.BufferedReader(io.InputStreamReader(stream, "ISO-8859-1"))
        ) as reader:
            return (reader.readLine() or "").encode("latin-1")

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(content)
        self.rename(temp_name, name)
