"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    @property
    def depth(self) -> int:
        """The number of segments in the directory's absolute path."""
        return self._path.depth()

    def exists(self, name: str = ".") -> bool:
        """Return whether `name` exists in the directory. By default, check the directory itself."""
        return self._fs.exists(self._path_class(self._path, name))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the directory."""
        return [self._relative(status) for status in self._glob(pattern)]

    def files_under(self, base_dir: str, name_pattern: str) -> set[str]:
        """Recursively list files under `base_dir` whose name, or an intermediate directory's name, matches a glob."""
        paths = set()
        while self._glob(f"{base_dir}/*"):
            for status in self._glob(f"{base_dir}/{name_pattern}"):
                files = self._fs.listFiles(status.getPath(), True)
                while files.hasNext():
                    paths.add(self._relative(files.next()))
            base_dir += "/*"
        return paths

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus(self._path_class(self._path, pattern)) or ()

    def _relative(self, status: JavaObject) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make(self) -> None:
        self._fs.mkdirs(self._path)

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path_class(self._path, f"_draft_{uuid.uuid4().hex}")
        target_path = self._path_class(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.location}/{name}")


class TempFolder(Folder):
    """A uniquely named directory that this run owns and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
