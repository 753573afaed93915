"""Directory operations on any Hadoop file system that Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(str(path))
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    @property
    def qualified(self) -> str:
        """The fully qualified URI, including the scheme, which is the same on every node."""
        return self._files.makeQualified(self._root).toString()

    @property
    def exists(self) -> bool:
        return self._files.isDirectory(self._root)

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        if not (self.exists and self._files.exists(self._child(subdir))):
            return []
        entries = self._files.listStatus(self._child(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob ``pattern``."""
        depth = pattern.count("/") + 1
        paths = (entry.getPath().toString() for entry in self._glob(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def holds(self, pattern: str) -> bool:
        """Return whether the directory exists and contains a match for the glob ``pattern``."""
        return bool(self._glob(pattern))

    def _glob(self, pattern: str):
        return self.exists and self._files.globStatus(self._child(pattern)) or []

    def make_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit. Fails if it exists."""
        if self._files.exists(self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def remove(self, name: str) -> None:
        """Delete a subdirectory or file that this application created."""
        self._files.cancelDeleteOnExit(self._child(name))
        self._files.delete(self._child(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename a subdirectory or file without overwriting. A missing source is a no-op."""
        source = self._child(name)
        target = self._child(new_name)
        if not self._files.exists(source):
            return
        self._files.mkdirs(target.getParent())
        moved = not self._files.exists(target) and self._files.rename(source, target)
        if not moved and self._files.exists(source):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def size(self, name: str) -> int:
        return self._files.getFileStatus(self._child(name)).getLen()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        target = self._child(name)
        temp_path = self._hadoop_path(target.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")
