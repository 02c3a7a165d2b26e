"""Directory operations on any file system that Spark can write to (HDFS, object stores, local)."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. Reads only names and sizes, never file contents."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match ``pattern``."""
        matches = self._files.globStatus(self._new_path(self._path, pattern)) or []
        return [match.getPath().toString() for match in matches]

    def move_to(self, target: str) -> None:
        if not self._files.rename(self._path, self._new_path(target)):
            raise OSError(f"could not move {self.path} to {target}")


class ManagedFolder(Folder):
    """A directory created by the current run. The library never deletes any other kind.

    It is deleted on application exit unless ``lasting`` is true.
    """

    def __init__(self, spark: SparkSession, path: str, lasting: bool = False):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create()
        if not lasting:
            self._files.deleteOnExit(self._path)

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its fully qualified path."""
        stream = self._files.create(self._new_path(self._path, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.absolute()}/{name}"

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
