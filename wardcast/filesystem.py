"""Hadoop FileSystem wrappers for directory operations that the DataFrame API does not provide."""

from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A path on HDFS, an object store or a local disk. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def location(self) -> str:
        """Return the fully qualified URI, which is the same for equivalent forms of the path."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        statuses = self._fs.listStatus(self._hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def is_complete(self) -> bool:
        """Return whether the folder contains the ``_SUCCESS`` marker, which is written last."""
        return (self / _SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        self._fs.createNewFile((self / _SUCCESS_MARKER)._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of the files under this folder."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Folder):
    """A folder created on construction and deleted on application exit, unless removed earlier.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)
