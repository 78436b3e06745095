"""Basic file operations for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._handle)

    def matches_anything(self) -> bool:
        """Return whether this path, as a glob, matches at least one file or directory."""
        return bool(self._files.globStatus(self._handle))

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries in this directory that match a glob."""
        matches = self._files.globStatus((self / pattern)._handle) or []
        return sorted(match.getPath().getName() for match in matches)

    def size(self) -> int:
        """Return the total size in bytes of all files and directories matching this path or glob."""
        matches = self._files.globStatus(self._handle) or []
        return sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        self._files.mkdirs(target._handle.getParent())
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if the file exists."""
        temp_file = Location(self._spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
