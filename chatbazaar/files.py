"""Helpers for folders and small control files on any file system Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a Hadoop path, such as `hdfs://...` or `file:/...`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry name matches a glob pattern."""
        return len(self._fs.globStatus(self._at(pattern)) or ()) > 0

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self.has("") and self._fs.getFileStatus(self._at("")).isDirectory()

    def qualified_path(self) -> str:
        """Return the fully qualified path."""
        return self._fs.makeQualified(self._at("")).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.has(""):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(""))
        )

    def size(self, name: str = "") -> int:
        """Return the size in bytes of an entry, or of the whole folder by default."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        return self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> bool:
        """Create a file atomically by renaming a temp file. Return False if it already exists."""
        if self.has(name):
            return False
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return self._fs.rename(temp_path, self._at(name))

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._at("")
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)


class RunFolder(Folder):
    """The working folder of a named run, kept after the process exits so the run can resume.

    A marker file is written on creation and non-empty folders without one are rejected, so a run
    only ever deletes its own output.
    """

    _MARK = "_run"

    def __init__(self, spark: SparkSession, parent: str, run_id: str):
        if not run_id.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a run id holds only letters, digits, '-' and '_', not {run_id!r}"
            )
        super().__init__(spark, f"{parent}/run-{run_id}")
        if not self.has(self._MARK):
            if any(not name.startswith(".draft-") for name in self.names()):
                raise FileExistsError(
                    f"{self.path} exists and was not made by run {run_id}"
                )
            self.create_text(self._MARK, run_id)

    def clear_stage(self, stage: str) -> None:
        """Delete the output of one stage of this run."""
        if not stage.isidentifier():
            raise ValueError(f"not a stage name: {stage!r}")
        self._fs.delete(self._at(stage), True)
