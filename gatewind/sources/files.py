"""Directory and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Nothing in this library depends on _SUCCESS files, so skip writing them.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# A task that exceeds this many open partition writers falls back to sorting its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "24"}

# These object stores rename a directory by copying its files one by one.
_NON_ATOMIC_RENAME_SCHEMES = (
    "s3",
    "s3a",
    "s3n",
    "gs",
    "oss",
    "cos",
    "cosn",
    "wasb",
    "wasbs",
    "swift",
)


class Location:
    """A path accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._system.makeQualified(self._path).depth()

    @property
    def qualified(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this directory."""
        statuses = self._system.globStatus((self / pattern)._path) or ()
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def create_empty(self) -> None:
        """Create the directory, raising if it already exists and isn't empty."""
        self._system.mkdirs(self._path)
        if self.children():
            raise FileExistsError(f"{self.path} isn't empty")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        self.write_bytes(content.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create the file; it must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, content: str) -> None:
        """Create the file atomically, so readers never see a partial write."""
        with ScratchDir(
            self.spark, f"{self._path.getParent().toString()}/_drafts"
        ) as staging_dir:
            (staging_dir / "draft").write_text(content)
            (staging_dir / "draft").move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not exist yet."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"{self.path} can't become {target.path}")

    def require_atomic_rename(self) -> None:
        if self._system.getUri().getScheme() in _NON_ATOMIC_RENAME_SCHEMES:
            raise ValueError(
                f"{self.path} is in a store that can't rename a folder in one step"
            )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which is shared by all executors."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gatewind-"))
    return sc.getCheckpointDir()


class ScratchDir(Location):
    """A new, uniquely named temporary directory, by default under the checkpoint directory.

    Scratch directories are the only thing this library ever deletes. When used as a context
    manager, the directory is removed on exit.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.name = uuid4().hex
        super().__init__(spark, f"{parent or get_checkpoint_dir(spark)}/{self.name}")
        self._system.mkdirs(self._path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        self._system.delete(self._path, True)

    def discard_at_exit(self) -> ScratchDir:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
        return self

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write the rows to this directory as Parquet and read them back."""
        path = f"{self.path}/{uuid4().hex}"
        rows.write.options(**WRITE_OPTIONS).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def create_scratch_path(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return ScratchDir(spark).discard_at_exit().path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and truncate their lineage by writing them to the checkpoint directory.

    Unlike caching, this survives executor loss. Unlike `checkpoint()`, it gives downstream queries
    column pruning and accurate size statistics.
    """
    return ScratchDir(rows.sparkSession).discard_at_exit().materialize(rows)


def write_partitioned(
    spark: SparkSession, rows: DataFrame, path: str, *partition_cols: str
) -> None:
    """Write Parquet partitioned by `partition_cols`, with no guaranteed row order.

    By default every task first sorts its rows by the partition columns, which spills on large
    inputs. Concurrent output writers avoid that sort. The setting is session-wide and could change
    the row order of other writes, so this write runs in a clone of the caller's session.
    """
    cloned_session = _clone_session(
        spark, frozenset((_CONCURRENT_WRITER_SETTINGS | spark.conf.getAll).items())
    )
    view_name = f"unwritten_{uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        view_df = cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        view_df.write.options(**WRITE_OPTIONS).partitionBy(*partition_cols).parquet(
            path
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@lru_cache(maxsize=4)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings - set(session.conf.getAll.items()):
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session
