"""Directory operations on any Hadoop-compatible file system."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on local disk, HDFS or an object store, accessed with Spark's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, for readers other than Spark."""
        fs, hadoop_path = self._resolve()
        return fs.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        fs, hadoop_path = self._resolve()
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        fs, hadoop_path = self._resolve()
        return fs.getContentSummary(hadoop_path).getLength()

    def create_file(self, name: str, content: bytes) -> str:
        """Write a new small file and return its fully qualified URI."""
        fs, hadoop_path = (self / name)._resolve()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return (self / name).address()

    def _resolve(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )
