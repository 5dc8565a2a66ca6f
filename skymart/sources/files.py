"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. All file names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path(self.path))

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def parent_and_name(self) -> tuple["Folder", str]:
        """Return the parent directory and this directory's base name."""
        path = self._file_system.makeQualified(self._hadoop_path(self.path))
        return Folder(self._spark, path.getParent().toString()), path.getName()

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self.path)
        ).getLength()

    def depth(self) -> int:
        """Return the directory's depth relative to the file system root."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).depth()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``, which may include subdirectories."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        target = self._child(new_name)
        if self._file_system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._file_system.rename(self._child(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
