"""Utilities for small files and shared folders on any Hadoop-compatible file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors see: `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="highseason-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/highseason-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A Hadoop file system folder whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of how the path was specified."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def modified_at(self) -> datetime:
        mtime_ms = self._files.getFileStatus(
            self._hadoop_path(self.path)
        ).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, UTC)

    def has_folder(self, name: str) -> bool:
        return self._files.isDirectory(self._entry(name))

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name, in sort order, that matches a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        self._files.mkdirs(self._entry(new_name).getParent())
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"another run has written {self / new_name}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _entry(self, name: str):
        return self._hadoop_path(self / name)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a temporary subfolder of the shared folder and delete it when the block exits."""
    folder = Folder(spark, new_work_folder_path(spark))
    folder.make_folder(".")
    try:
        yield folder
    finally:
        folder._files.delete(folder._entry("."), True)
