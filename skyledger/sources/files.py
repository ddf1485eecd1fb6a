"""Minimal file operations for committing tables on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. This class never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(root).toString().rstrip("/")

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._path_class(self.path)).getLength()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names of non-hidden entries in ``subfolder``, or an empty list if it doesn't exist."""
        if not self.exists(subfolder):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._child(subfolder))
        )
        # Concatenate the paths in the JVM to avoid one Py4J call per element.
        listing = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\n")
        names = (line.rsplit("/", 1)[-1] for line in listing.split("\n"))
        return sorted(
            name for name in names if name and not name.startswith((".", "_"))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Write a new file atomically, or raise ``FileExistsError`` if it already exists."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, temp_name: str, name: str) -> None:
        """Move a completed file or directory to its final name, or raise ``FileExistsError`` if the target exists."""
        if self.exists(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")
