"""Global row numbering without moving all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tickloom.plans.workspace import materialize


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Add ``rank_column``, a 1-based global row number in ``order_by`` order.

    Rows are numbered within each range partition of a distributed sort. Only the partition offsets, one row per
    shuffle partition, are computed in a single task and broadcast.
    """
    # Break ties by source partition ID, so that many rows with the same sort key can span several range partitions.
    ordered = (
        df.withColumn("origin", spark_partition_id())
        .orderBy(*order_by, "origin")
        .drop("origin")
    )
    numbered = materialize(
        ordered.withColumns(
            {"range_no": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    preceding_row_count = F.sum("range_rows").over(Window.orderBy("range_no")) - col(
        "range_rows"
    )
    offsets = (
        numbered.groupBy("range_no")
        .agg(count("*").alias("range_rows"), F.min("serial").alias("first_serial"))
        .select(
            "range_no",
            (preceding_row_count - col("first_serial") + 1).alias("range_offset"),
        )
    )
    return numbered.join(broadcast(offsets), "range_no").select(
        *df.columns, (col("serial") + col("range_offset")).alias(rank_column)
    )
