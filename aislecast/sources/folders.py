"""Directory utilities for the cluster's shared file system, using Hadoop to support any scheme."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

Paths = str | Sequence[str]


def as_path_list(paths: Paths) -> list[str]:
    """Normalize a path or sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data, from ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="aislecast-")
        fs, path = _locate(spark, Path(folder).as_uri())
        fs.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique subfolder of the shared folder that is deleted on application exit."""
    folder = f"{get_shared_folder(spark)}/aislecast-{uuid.uuid4().hex}"
    fs, path = _locate(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, path = _locate(spark, folder)
        fs.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _locate(spark, location)
    return fs.exists(path)


def file_size(spark: SparkSession, location: str) -> int:
    """Return the file size in bytes, or 0 if ``location`` is a folder or does not exist."""
    fs, path = _locate(spark, location)
    return fs.getFileStatus(path).getLen() if fs.isFile(path) else 0


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    fs, path = _locate(spark, location)
    fs.createNewFile(path)


def list_visible_children(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark readers treat as hidden."""
    fs, path = _locate(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


class StagingFolder:
    """A hidden staging folder that is published to ``destination`` with a single rename.

    An interrupted run leaves only the staging folder, so the destination is never partly written.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self._spark = spark
        self.destination = destination.rstrip("/")
        parent, separator, _ = self.destination.rpartition("/")
        self.folder = f"{parent}{separator}_draft-{uuid.uuid4().hex}"

    def publish(self) -> None:
        """Rename the staging folder to the destination. Fails if the destination exists."""
        fs, staging_path = _locate(self._spark, self.folder)
        _, destination_path = _locate(self._spark, self.destination)
        fs.mkdirs(staging_path)
        if fs.exists(destination_path):
            raise FileExistsError(self.destination)
        if not fs.rename(staging_path, destination_path):
            raise OSError(f"could not rename {self.folder} to {self.destination}")
        self.folder = self.destination

    def discard(self, name: str) -> None:
        """Delete a staged subfolder that is no longer needed."""
        fs, path = _locate(self._spark, f"{self.folder}/{name}")
        fs.delete(path, True)


@contextmanager
def publishing(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield a staging folder and publish it to ``destination`` if the block succeeds."""
    staging = StagingFolder(spark, destination)
    yield staging.folder
    staging.publish()


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
