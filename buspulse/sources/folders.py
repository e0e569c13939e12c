"""Path utilities for any Hadoop-compatible file system, and work folders that survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Location:
    """A file or folder accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def modified_ms(self) -> int:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        return list(self._statuses(pattern))

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob pattern, keyed by relative path."""
        return {
            name: status.getLen() for name, status in self._statuses(pattern).items()
        }

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not exist yet."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist yet."""
        file_system, path = self._resolve()
        _, destination = target._resolve()
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(path, destination):
            raise OSError(f"cannot move {self} to {target}")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        folder = OwnFolder(self.spark, f"{self.path}/{prefix}-{uuid4().hex}")
        file_system, path = folder._resolve()
        file_system.mkdirs(path)
        return folder

    @contextmanager
    def scratch(self) -> Iterator["Location"]:
        """Yield a hidden temporary subfolder that is deleted when the ``with`` block exits."""
        folder = self.new_subfolder("_scratch")
        try:
            yield folder
        finally:
            folder.remove()

    def _statuses(self, pattern: str) -> dict:
        file_system, path = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        statuses = file_system.globStatus(path) or ()
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status
            for status in statuses
        }

    def _resolve(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Location):
    """A folder created by this process. This is the only location type that supports deletion."""

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)


def create_work_folder(spark: SparkSession) -> Location:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a local session may leave the setting out, since no other machine needs to see its files.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="buspulse-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    folder = Location(spark, checkpoint_dir).new_subfolder("buspulse")
    folder.remove_at_exit()
    return folder


def resolve_output_folder(spark: SparkSession, path: str | None) -> Location:
    """Return ``path`` as a ``Location``, or a new work folder if no path is given."""
    return Location(spark, path) if path else create_work_folder(spark)


def materialize(rows: DataFrame, below: Location | None = None) -> DataFrame:
    """Write ``rows`` to a work folder, or to a new subfolder of ``below``, and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    path = (
        (
            below.new_subfolder("step")
            if below
            else create_work_folder(rows.sparkSession)
        )
        / "rows"
    ).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def validate_locations(source: Location | None, *targets: Location) -> None:
    """Raise an error if the source is missing, a target is a file, or any of the locations overlap."""
    if source is not None and not source.exists():
        raise FileNotFoundError(f"the input {source} does not exist")
    for target in targets:
        if target.is_file():
            raise NotADirectoryError(f"{target} is a file, but a folder is needed")
    uris = sorted(
        location.uri() + "/" for location in (source, *targets) if location is not None
    )
    for uri, next_uri in zip(uris, uris[1:]):
        if next_uri.startswith(uri):
            raise ValueError(f"the locations {uri} and {next_uri} must not overlap")
