"""Incrementally updated aggregate tables that apply each batch exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.stream_sinks import BatchId, start_foreach_batch
from tickloom.sources.upsert import upsert


@dataclass(frozen=True)
class AggregateTable:
    """A table with one row per grouping key, partitioned by the first key column.

    ``totals`` maps each column to its aggregate function. ``finish`` adds derived columns for downstream readers.
    """

    path: str
    keys: Sequence[str]
    totals: Mapping[str, Callable[[str], Column]]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def add(self, batch_df: DataFrame, batch_id: BatchId | str) -> list:
        """Merge a batch into the table exactly once and return the affected partition values."""
        updates_df = self._combine(batch_df)

        def merge_aggregates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return self.finish(
                self._combine(existing_df.select(*new_df.columns).union(new_df))
            )

        schema = self.finish(updates_df).schema
        return upsert(
            updates_df, self.path, schema, self.keys[0], merge_aggregates, str(batch_id)
        )

    def follow(
        self, df: DataFrame, checkpoint: str, every: str | None
    ) -> StreamingQuery:
        return start_foreach_batch(df, self.add, [self.path], checkpoint, every)

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self.totals.items())
        )
