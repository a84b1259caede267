"""Path utilities for any file system Spark supports. No delete operations are provided."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, for use with other libraries."""
        return self._path.toUri().toASCIIString()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, for use with Spark's readers."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(self))

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted directory entry names, or an empty list if the path does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file."""
        with closing(self._files.create(self._path)) as stream:
            stream.write(bytearray(text.encode()))

    def rename(self, target: "Folder") -> None:
        """Move the file or directory to `target`, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")
