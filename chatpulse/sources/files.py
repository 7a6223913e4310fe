"""Directory operations on any Hadoop-compatible file system (HDFS, object store, local)."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match `path` literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def is_local(self) -> bool:
        """Whether the directory is on the local file system."""
        return self._fs.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._fs.mkdirs(self._root)

    def names(self, relative_path: str = ".") -> list[str]:
        """Return the sorted entry names in `relative_path`, or an empty list if it is missing."""
        if not self.holds(relative_path):
            return []
        entries = self._fs.listStatus(self._child(relative_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at `relative_path`."""
        return self._fs.exists(self._child(relative_path))

    def write_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        stream = self._fs.create(self._child(f"{relative_path}.writing"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{relative_path}.writing", relative_path)

    def read_text(self, relative_path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.holds(relative_path):
            return None
        stream = self._fs.open(self._child(relative_path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def size_bytes(self) -> int:
        """Return the total size of all files under the directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename one relative path to another."""
        if not self._fs.rename(self._child(source), self._child(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only pass entries they wrote in this run."""
        self._fs.delete(self._child(name), True)

    def _child(self, relative_path: str):
        return self._hadoop_path(self._root, relative_path)
