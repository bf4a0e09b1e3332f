"""File system utilities for any Hadoop-compatible storage that Spark can read."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``location``. It only deletes paths that it generated."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    def exists(self, pattern: str) -> bool:
        """Return whether a path, or any match of a glob pattern, exists."""
        return self.last_match(pattern) is not None

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def subfolders(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's immediate subdirectories."""
        path = self._path(directory)
        entries = self._fs.listStatus(path) if self._fs.exists(path) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, including its file system scheme."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def create_file(self, path: str, content: bytes) -> None:
        """Create a small file atomically. The path must not already exist."""
        directory, _, name = path.rpartition("/")
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        try:
            self.move(temp_path, path)
        except FileExistsError:
            self._fs.delete(self._path(temp_path), False)
            raise

    def create_folder(self, directory: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self._fs.exists(self._path(target)):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Generate a unique directory path under ``parent`` and track it for cleanup."""
        directory = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._own_folders.add(directory)
        return directory

    def remove_own_folders(self) -> None:
        """Delete the directories tracked by ``new_folder``."""
        while self._own_folders:
            self._fs.delete(self._path(self._own_folders.pop()), True)

    def remove_own_folders_at_exit(self) -> None:
        """Mark the directories tracked by ``new_folder`` for deletion when the application exits."""
        for directory in self._own_folders:
            self.create_folder(directory)
            self._fs.deleteOnExit(self._path(directory))
