"""Read and write small metadata files on Spark's configured file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self.root = self._path_class(self.path)
        self.filesystem = self.root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._path_class(self.root, name)

    def exists(self, name: str) -> bool:
        return self.filesystem.exists(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self.filesystem.getContentSummary(self._resolve(name)).getLength()

    def make_folder(self, name: str) -> None:
        self.filesystem.mkdirs(self._resolve(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename atomically, raising `FileExistsError` if the destination exists."""
        if self.exists(new_name) or not self.filesystem.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise FileExistsError(f"cannot create {self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self.filesystem.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        staging_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self.filesystem.create(self._resolve(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(staging_name, name)
