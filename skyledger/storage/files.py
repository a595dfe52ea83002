"""File operations through the Hadoop FileSystem API, supporting any path that Spark can read."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder on the local disk, HDFS or an object store."""

    def __init__(
        self, spark: SparkSession, path: str, same_fs_as: "Location | None" = None
    ):
        """Pass a location on the same file system as ``same_fs_as`` to reuse its handle and skip the lookup."""
        self.path = path
        self._spark = spark
        self._path_class = (
            same_fs_as._path_class
            if same_fs_as
            else getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        )
        self._handle = self._path_class(path)
        self._system = (
            same_fs_as._system
            if same_fs_as
            else self._handle.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}", self)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Spark readers."""
        return self._system.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._system.create(self._handle, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        self._system.mkdirs(target._handle.getParent())
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Location):
    """A uniquely named folder created by this process. It is the only kind of location that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._handle)
