"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def size(self, name: str = ".") -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name, in sort order, that matches a glob pattern, or None if there is no match."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Raises ``FileExistsError`` if the target exists."""
        target = self._at(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name} already exists")
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def new_temporary(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        return TemporaryFolder(f"{self.path}/{name}", self._files, self._at(name))


class TemporaryFolder:
    """A temporary folder created and owned by this run. The library never deletes anything else."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._files = fs
        self._hadoop_path = hadoop_path
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._hadoop_path)
        self._files.delete(self._hadoop_path, True)
