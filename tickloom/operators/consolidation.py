"""Merges two feeds into complete bars: the CSV feed has no volume, and the JSON feed has no reliable open."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tickloom.functions.checks import is_finite, has_valid_key, is_volume
from tickloom.operators.revisions import BAR_KEY
from tickloom.plans.barrier import with_pushdown_barrier


def consolidate_bars(csv_bars: DataFrame, json_bars: DataFrame) -> DataFrame:
    """Return one row per symbol and timestamp that has a valid bar in either feed.

    Each feed is deduplicated to its latest valid bar by the required ``delivered`` column. High, low and close all come
    from the feed that landed later, with CSV winning ties. The CSV open is kept only if it lies in that range. A single
    aggregation does all this, which avoids a join and removes duplicates before the shuffle.
    """
    close = col("close")
    is_valid = (
        has_valid_key()
        & (col("low") > 0)
        & close.between(col("low"), col("high"))
        & is_finite("high")
    )
    candidates = [
        bars.filter(is_valid).select(
            *BAR_KEY, struct("delivered", "high", "low", close, feed_col).alias(feed)
        )
        for feed, bars, feed_col in (
            ("csv", with_pushdown_barrier(csv_bars), "open"),
            ("json", json_bars, "volume"),
        )
    ]
    latest = (
        DataFrame.unionByName(*candidates, allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(F.max("csv").alias("csv"), F.max("json").alias("json"))
    )

    csv, json = col("csv"), col("json")
    use_csv = coalesce(
        csv["delivered"]["landed_at"] >= json["delivered"]["landed_at"], json.isNull()
    )
    high, low, close = (
        when(use_csv, csv[price]).otherwise(json[price])
        for price in ("high", "low", "close")
    )
    return latest.select(
        *BAR_KEY,
        when(csv["open"].between(low, high), csv["open"]).alias("open"),
        high.alias("high"),
        low.alias("low"),
        close.alias("close"),
        when(is_volume(json["volume"]), json["volume"]).alias("volume"),
        when(use_csv, "csv").otherwise("json").alias("price_feed"),
        (csv.isNotNull().cast("int") + json.isNotNull().cast("int")).alias(
            "feed_count"
        ),
    )
