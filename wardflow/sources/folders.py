"""Hadoop file system helpers and scratch space in shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.session import is_local_mode

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class StoragePath:
    """A Hadoop path wrapper for the file operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def last_match(self) -> StoragePath | None:
        """Treat the path as a glob and return its last match by name."""
        matches = self._files.globStatus(self._path)
        if not matches:
            return None
        return StoragePath(self._spark, matches[len(matches) - 1].getPath().toString())

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Write the file atomically. An existing file is never overwritten."""
        temp_path = self.hidden_sibling()
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(str(self))

    def hidden_sibling(self) -> StoragePath:
        """Return a unique sibling path, prefixed with an underscore so that Spark readers ignore it."""
        return StoragePath(
            self._spark, f"{self._path.getParent().toString()}/_{uuid.uuid4().hex}"
        )

    def rename(self, path: str) -> None:
        target = StoragePath(self._spark, path)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"{target} was written by another job in the meantime"
            )

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._files.delete(self._path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wardflow-"))
    return configured_dir or sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/wardflow/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint_to_shared_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_and_reopen(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet to a new directory and read it back."""
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchDir:
    """A temporary directory for intermediate tables in shared storage.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics, supports column
    pruning, and can be deleted as soon as a loop no longer needs it. When used as a context manager,
    the directory is deleted on exit; otherwise it is deleted when the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = generate_temp_path(spark, "scratch")
        self._location = StoragePath(spark, self.folder)
        self._location._files.mkdirs(self._location._path)
        self._location._files.deleteOnExit(self._location._path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def save(self, df: DataFrame) -> DataFrame:
        return write_and_reopen(self.spark, df, f"{self.folder}/{uuid.uuid4().hex}")

    def read_all(self, schema: StructType) -> DataFrame:
        """Read all tables saved so far as a single DataFrame."""
        return self.spark.read.schema(schema).parquet(
            self.folder, recursiveFileLookup=True
        )

    def discard(self) -> None:
        """Delete the saved tables, invalidating any DataFrames that read them."""
        self._location.remove()
        self._location._files.cancelDeleteOnExit(self._location._path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a table in shared storage that is kept until the application ends."""
    return ScratchDir(df.sparkSession).save(df)
