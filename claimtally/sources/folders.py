"""Path utilities for any file system Spark is configured to use: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession

# Codec for the library's stored Parquet tables. It compresses IDs and amounts much better than Spark's default.
COMPRESSION = "zstd"

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


@dataclass(frozen=True)
class Folder:
    """A file system path and the SparkSession used to access it."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _locate(self):
        path = getattr(self.spark._jvm, _HADOOP_PATH)(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._locate()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def children(self) -> list["Folder"]:
        """List the subfolders, sorted by name."""
        file_system, path = self._locate()
        names = [
            status.getPath().getName()
            for status in file_system.listStatus(path)
            if status.isDirectory()
        ]
        return [self / name for name in sorted(names)]

    def children_with(self, file_name: str) -> list["Folder"]:
        """List the subfolders that contain ``file_name``, sorted by name."""
        file_system, pattern = (self / "*" / file_name)._locate()
        names = [
            status.getPath().getParent().getName()
            for status in file_system.globStatus(pattern) or ()
        ]
        return [self / name for name in sorted(names)]

    def read_text(self, file_name: str) -> str:
        file_system, path = (self / file_name)._locate()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, file_name: str, text: str) -> None:
        self.write_bytes(file_name, text.encode())

    def write_bytes(self, file_name: str, content: bytes) -> None:
        """Create a small file by writing and renaming a temporary file, so readers never see a partial write."""
        file_system, temp_path = (self / f"_draft-{uuid4().hex}")._locate()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not file_system.rename(temp_path, (self / file_name)._locate()[1]):
            raise OSError(f"could not create {file_name} in {self.path}")

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        file_system, path = child._locate()
        if not file_system.mkdirs(path):
            raise OSError(f"could not create a folder in {self.path}")
        file_system.deleteOnExit(path)
        return child

    @contextmanager
    def short_lived_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a :meth:`temporary_child` and delete it when the context exits."""
        child = self.temporary_child(prefix)
        try:
            yield child
        finally:
            file_system, path = child._locate()
            file_system.delete(path, True)
