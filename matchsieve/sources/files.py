"""Access to marker and metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that the DataFrame reader and writer lack."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists at `path`."""
        return self._system(path).exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system(directory).listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system(path).makeQualified(self._path(path)).toUri().getPath()

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or directory at `path`."""
        return self._system(path).getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system(path).open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        fs = self._system(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not fs.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set the modification time of a file."""
        self._system(path).setTimes(self._path(path), epoch_millis, -1)

    def move_own_folder(self, source: str, target: str) -> None:
        """Rename a directory that the caller has just written. `target` must not exist yet."""
        fs = self._system(source)
        fs.mkdirs(self._path(target).getParent())
        if not fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not create {target}")

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a path that the caller created in this run under a unique name."""
        self._system(path).delete(self._path(path), True)

    def _system(self, path: str):
        return self._path(path).getFileSystem(self._settings)
