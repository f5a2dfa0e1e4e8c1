"""Directory metadata operations for any Hadoop-compatible file system."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.workspace import (
    new_workspace,
    session_settings,
    materialize_parquet_at,
    workspaces_inside,
)


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing to a few tasks per core. With one task per directory, scheduling overhead dominates."""
    num_tasks = max(32, 4 * spark.sparkContext.defaultParallelism)
    return session_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def parallel_writes(spark: SparkSession) -> AbstractContextManager:
    """Limit AQE partition coalescing so small writes use all cores, since per-file overhead dominates their cost."""
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or []

    def exists(self) -> bool:
        return self._system.isDirectory(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def holds(self, pattern: str) -> bool:
        return len(self._matches(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        return [status.getPath().getName() for status in self._matches(pattern)]

    def touch(self, name: str) -> None:
        self._system.create(self._child(name)).close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self._path}")

    def address(self) -> str:
        """Return the fully qualified URI with a trailing slash."""
        return str(self._system.makeQualified(self._path)).rstrip("/") + "/"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    path = new_workspace(spark, label)
    folder = Folder(spark, path)
    folder.create()
    try:
        yield path
    finally:
        folder._system.delete(folder._path, True)


@contextmanager
def temporary_workspaces(spark: SparkSession) -> Iterator[None]:
    """Delete workspaces created in this context on exit. Results must be written elsewhere before then."""
    with scratch_folder(spark, "step") as temp_dir, workspaces_inside(temp_dir):
        yield


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` as Parquet and delete its intermediate tables."""
    path = new_workspace(spark, label)
    with temporary_workspaces(spark):
        return materialize_parquet_at(compute(), path)


def validate_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any paths are equal or nested, so overwriting a target cannot delete a source."""
    uris = [Folder(spark, path).address() for path in paths]
    for parent, child in permutations(uris, 2):
        if child.startswith(parent):
            raise ValueError(f"{parent} and {child} must be separate folders")
