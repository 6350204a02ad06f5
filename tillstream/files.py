"""Basic file operations for any file system that Spark can write to."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `path`, such as HDFS or a shared mount."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        return [status.getPath().toString() for status in statuses or ()]

    def first_file(self, path: str) -> str | None:
        """Return any non-empty file at or under `path` that Spark would read, or None."""
        entries = (
            self._system.listStatusIterator(self._path(path))
            if self.exists(path)
            else None
        )
        while entries and entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(("_", ".")):
                entry_path = entry.getPath().toString()
                if entry.isFile() and entry.getLen():
                    return entry_path
                if entry.isDirectory() and (nested_file := self.first_file(entry_path)):
                    return nested_file
        return None

    def usage(self, path: str) -> tuple[int, int]:
        """Return the total size in bytes and the number of files at or under `path`."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getLength(), summary.getFileCount()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._system.setTimes(self._path(path), epoch_millis, -1)

    def read_text(self, path: str) -> str:
        return self.read_start(path, 2**31 - 1).decode()

    def read_start(self, path: str, max_bytes: int) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a directory. Fails if `target` already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")
