"""Small-file access on any storage that Spark supports, through the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. Paths are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(location)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(root).toString()

    def url(self, path: str) -> str:
        return f"{self.location}/{path}"

    def scratch_url(self, prefix: str) -> str:
        """Return a URL inside a new temporary subdirectory that is deleted on application exit."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._path(name))
        self._files.deleteOnExit(self._path(name))
        return self.url(f"{name}/rows")

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """List the entries of a subdirectory, excluding hidden files and job markers."""
        if not self.exists(path):
            return []
        statuses = self._files.listStatus(self._path(path))
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        path_seq = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
        names = (
            line.rpartition("/")[2] for line in path_seq.mkString("\n").splitlines()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> bool:
        """Create a file atomically. Return False if the path already exists.

        Concurrent creation of the same path is safe only if renames never overwrite, as on HDFS.
        """
        target_path = self._path(path)
        temp_path = self._path_class(target_path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def _path(self, path: str):
        return self._path_class(self.url(path))
