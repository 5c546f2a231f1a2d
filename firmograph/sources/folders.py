"""Path utilities for Hadoop-compatible file systems and publishing of staged outputs."""

import os
import uuid
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession

Folder = str | os.PathLike


def unique_name() -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class Location(os.PathLike):
    """A file or folder, accessed through the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: Folder):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    __fspath__ = __str__

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def children(self) -> list["Location"]:
        """List this folder's entries sorted by name, skipping hidden ones as Spark does."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def glob(self, pattern: str) -> list["Location"]:
        """List the files and folders under this folder that match a glob pattern."""
        matches = self.file_system.globStatus((self / pattern).hadoop_path) or []
        return [Location(self.spark, entry.getPath().toString()) for entry in matches]

    def files(self) -> list[str]:
        """Recursively list the relative paths of the files in this folder that Spark would read."""
        paths = []
        for entry in self.file_system.listStatus(self.hadoop_path):
            if not (name := entry.getPath().getName()).startswith(("_", ".")):
                is_folder = entry.isDirectory()
                paths += (
                    [f"{name}/{f}" for f in (self / name).files()]
                    if is_folder
                    else [name]
                )
        return sorted(paths)

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file; it must not exist yet."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder; the target must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"cannot move {self} to {target}")


class StagedOutput:
    """An output that is written to a staging area and then published one folder at a time.

    Readers never see a partially written folder, and a rerun replaces only the folders it
    rewrites. Nothing is deleted: replaced folders are kept under ``_replaced`` for rollback.
    """

    def __init__(self, spark: SparkSession, root: Folder):
        self.root = Location(spark, root)
        self._run = unique_name()
        self.draft = self.root / "_drafts" / self._run

    def publish(self, name: str, staged_path: Location | None = None) -> Location:
        """Move the staging folder, or just ``staged_path`` if given, to ``root/name``."""
        self.withdraw(name)
        (staged_path or self.draft).move_to(self.root / name)
        return self.root / name

    def withdraw(self, name: str) -> None:
        """Unpublish ``root/name``, if it exists, by moving it under ``_replaced``."""
        if (self.root / name).exists():
            (self.root / name).move_to(self.root / "_replaced" / self._run / name)

    def publish_each(self) -> None:
        """Publish each staged subfolder under its own name."""
        for folder in self.draft.children():
            self.publish(folder.name, folder)
