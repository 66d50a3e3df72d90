"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_mounted(self) -> bool:
        """Whether this is a local or network drive, as opposed to HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and host, for consistent use across nodes."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under `directory` that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._path(f"{directory}/{pattern}")) or []
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def walk(self, root: str, subdir: str = "") -> Iterator[str]:
        """Recursively yield the files Spark would read under `root/subdir`, relative to `root`."""
        if not self.exists(f"{root}/{subdir}"):
            return
        for entry in self._fs.listStatus(self._path(f"{root}/{subdir}")):
            if not (name := entry.getPath().getName()).startswith(("_", ".")):
                path = f"{subdir}/{name}" if subdir else name
                yield from self.walk(root, path) if entry.isDirectory() else [path]

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory; fails if the target exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot move {source} to {target}")

    def move_once(self, source: str, target: str) -> None:
        """Idempotently move `source` to `target`, creating the parent directory if needed."""
        if self.exists(source) and not self.exists(target):
            if not self.exists(parent_dir := target.rpartition("/")[0]):
                self.make_folder(parent_dir)
            try:
                self.move(source, target)
            except (FileExistsError, Py4JJavaError):
                if self.exists(source) and not self.exists(target):
                    raise

    def copy_time(self, source: str, target: str) -> None:
        """Copy the modification time from `source` to `target`, if the file system supports it."""
        mtime = self._fs.getFileStatus(self._path(source)).getModificationTime()
        self._fs.setTimes(self._path(target), mtime, -1)

    def delete(self, directory: str) -> None:
        """Recursively delete a directory. Use only on one that the caller created and populated."""
        self._fs.delete(self._path(directory), True)

    def read_text(self, path: str) -> str | None:
        """Return the file's contents, or None if it does not exist."""
        try:
            stream = self._fs.open(self._path(path))
        except Py4JJavaError:
            if self.exists(path):
                raise
            return None
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file; fails if the file exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
