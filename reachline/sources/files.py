"""File utilities for any file system that Spark is configured to access."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from reachline.session import FILES_PER_BATCH


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader limited to the configured number of files per micro-batch."""
    max_files = FILES_PER_BATCH.get(spark)
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


class Folder:
    """A folder on a Hadoop file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The folder's normalized, fully qualified URI."""
        return self._system.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base name of every path that matches a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def last_number(
        self, get_file_name: Callable[[int], str], last_known: int = 0
    ) -> int:
        """Find the highest file number without listing. Numbers must be contiguous from 1."""
        number, step = last_known, 1
        while step:
            if self.has(get_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def read(self, name: str) -> str:
        with closing(self._system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a new file that becomes visible only once it is fully written."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if self.has(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"another writer created {self._path(name)}")

    def remove(self, name: str) -> None:
        self._system.delete(self._path(name), True)

    def _path(self, name: str):
        return self._new_path(self._root, name)
