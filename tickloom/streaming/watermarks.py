"""Helpers for starting watermarked stateful queries with off-heap state and data loss detection."""

import math
import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.workspace import session_settings

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark retains progress for the last 100 batches. Fewer than that can run in this interval, so none are missed.
_POLL_SECONDS = 5.0


class TicksDroppedError(RuntimeError):
    """Raised when on-time ticks are read after the results they belong to have already been written."""

    def __init__(self, batch_no: int):
        super().__init__(
            f"batch {batch_no} has timely ticks behind the watermark, so earlier results lack them; "
            "run the job anew, with a new checkpoint and target and a greater read_skew"
        )


class FailOnDataLossQuery(StreamingQuery):
    """A query that, while awaited, stops and raises :class:`TicksDroppedError` if its watermark drops a row."""

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        deadline = time.monotonic() + (math.inf if timeout is None else timeout)
        terminated = False
        while not terminated and (remaining := deadline - time.monotonic()) > 0.001:
            terminated = super().awaitTermination(min(remaining, _POLL_SECONDS))
            self._require_no_loss()
        return None if timeout is None else terminated

    def processAllAvailable(self) -> None:
        super().processAllAvailable()
        self._require_no_loss()

    def _require_no_loss(self) -> None:
        for progress in self.recentProgress:
            if any(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                self.stop()
                raise TicksDroppedError(progress.batchId)


def start_stateful_query(
    spark: SparkSession, start_query: Callable[[], StreamingQuery]
) -> StreamingQuery:
    """Call ``start_query`` with RocksDB as the state store, unless the session or checkpoint specifies another."""
    with session_settings(spark, _ROCKSDB_STATE_STORE_CONF):
        return FailOnDataLossQuery(start_query()._jsq)
