"""Shared storage for intermediate results, and temporary session settings."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_parent_folder: ContextVar[str | None] = ContextVar("parent_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tickloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{_parent_folder.get() or shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def workspaces_inside(workspace: str) -> Iterator[None]:
    """Temporarily use ``workspace`` as the parent directory of this thread's new workspaces."""
    token = _parent_folder.set(workspace)
    try:
        yield
    finally:
        _parent_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, prefix: str = "table") -> DataFrame:
    """Like :func:`materialize`, but use Parquet for compression, column pruning and planner size statistics."""
    return materialize_parquet_at(rows, new_workspace(rows.sparkSession, prefix))


def materialize_parquet_at(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    # By default, caching prevents adaptive query execution from coalescing small shuffle partitions.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
