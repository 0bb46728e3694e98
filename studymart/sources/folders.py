"""Folder listing and marker file I/O on any file system that Spark supports."""

import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A location such as ``s3a://bucket/marts``, ``hdfs:///marts`` or a plain path. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.is_folder():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file by writing to a temporary path and renaming it, so readers never see a partial write."""
        temp_path = (self / f"{name}.pending-{unique_suffix()}")._location
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, (self / name)._location):
            raise OSError(f"Could not create {name} in {self.path}")

    def rename(self, target: "Folder") -> None:
        """Move the folder to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"Could not rename {self.path} to {target.path}")


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs in one process may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="studymart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return a job's output folder: ``path`` if given, otherwise a new subfolder of the shared folder."""
    return (
        Folder(spark, path)
        if path
        else shared_folder(spark) / f"studymart-{unique_suffix()}"
    )
