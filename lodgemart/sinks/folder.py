"""Minimal file operations for publishing to any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file without overwriting an existing one.

        Concurrent writes to the same name are safe only on file systems such as HDFS, where rename
        fails if the destination exists. Object stores do not provide this guarantee.
        """
        temp_path = self._child(f"_{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)


class OwnedFolder(Folder):
    """A uniquely named folder created by this run. The library never deletes other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = prefix + uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)

    def remove_part(self, name: str) -> None:
        """Delete a subfolder, then delete this folder if no non-hidden entries remain."""
        self._files.delete(self._child(name), True)
        if not self.names():
            self.remove()

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._location)
