"""Bar versioning. Bar storage is append-only, so reruns and corrections leave multiple rows per bar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    min_by,
    row_number,
    struct,
    when,
)

from tickloom.functions.checks import is_finite, has_valid_key
from tickloom.operators.raw_bars import DELIVERY_ORDER
from tickloom.operators.stamps import with_trade_date
from tickloom.plans.crowding import detect_hot_keys
from tickloom.schemas import PRICES

BAR_KEY = ("symbol", "event_timestamp")

# Ties between versions within one load are broken by the highest value of these columns, in order.
_TIE_BREAKERS = ("close", "high", "low", "open", "volume")


def _max_per_bar(
    bars: DataFrame, columns: Sequence[str], key: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Keep each bar's maximum ``columns`` struct. Unlike a ranking window, this deduplicates before the shuffle."""
    return (
        bars.filter(has_valid_key())
        .groupBy(*key)
        .agg(F.max(struct(*columns)).alias("version"), count("*").alias("stored_rows"))
        .select(*key, "version.*", "stored_rows")
    )


def current_bars(
    bars: DataFrame,
    value_columns: Sequence[str] = _TIE_BREAKERS,
    key: Sequence[str] = BAR_KEY,
) -> DataFrame:
    """Return the most recently loaded version of each bar, with its pre-deduplication row count in ``stored_rows``.

    ``key`` may include an extra column derived from symbol and timestamp, such as the date, to avoid reshuffling
    bars that are already partitioned by it.
    """
    return _max_per_bar(bars, ("ingestion_timestamp", *value_columns), key)


def last_delivered_bars(csv_bars: DataFrame) -> DataFrame:
    """Return the latest prices delivered by the CSV feed for each bar."""
    return _max_per_bar(csv_bars, (*DELIVERY_ORDER, *PRICES)).select(*BAR_KEY, *PRICES)


def apply_corrections(stored_bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert ``corrections`` into ``stored_bars``, overwriting prices even when the new value is null.

    Both inputs must have one row per bar. Other stored columns are preserved; ``action`` is inserted, updated or kept.
    """
    old_prices = col("old_prices")
    new_prices = col("new_prices")
    joined = (
        stored_bars.withColumn("old_prices", struct(*PRICES))
        .drop(*PRICES)
        .join(
            corrections.select(*BAR_KEY, struct(*PRICES).alias("new_prices")),
            list(BAR_KEY),
            "full",
        )
    )
    action = (
        when(old_prices.isNull(), "inserted")
        .when(new_prices != old_prices, "updated")
        .otherwise("kept")
    )
    prices = {price: coalesce(new_prices, old_prices)[price] for price in PRICES}
    return joined.withColumns({**prices, "action": action}).select(
        *stored_bars.columns, "action"
    )


def revision_history(bars: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each bar's close, with validity interval ``[valid_from, valid_to)``.

    Each load contributes its maximum close for a bar, and starts a new version only if that close has changed.

    Every row is assigned its load's maximum close, so change detection also deduplicates each load in one shuffle.
    Only hot keys (bars with too many rows for one task) are pre-aggregated to one row per load.
    """
    keyed = bars.filter(has_valid_key()).select(
        *BAR_KEY, col("ingestion_timestamp").alias("valid_from"), "close"
    )
    is_hot_key = detect_hot_keys(keyed, BAR_KEY)
    valid_closes = keyed.filter(is_finite("close"))
    pre_aggregated = (
        valid_closes.filter(is_hot_key)
        .groupBy(*BAR_KEY, "valid_from")
        .agg(F.max("close").alias("close"))
    )
    history_window = Window.partitionBy(*BAR_KEY).orderBy("valid_from")
    same_load_window = history_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        valid_closes.filter(~is_hot_key)
        .unionByName(pre_aggregated)
        .withColumn("close", F.max("close").over(same_load_window))
        .withColumn("previous_close", lag("close").over(history_window))
        .filter(~col("close").eqNullSafe(col("previous_close")))
        .select(
            *BAR_KEY,
            row_number().over(history_window).alias("version_no"),
            "close",
            "valid_from",
            lead("valid_from").over(history_window).alias("valid_to"),
        )
    )


def restated_closes(bars: DataFrame) -> DataFrame:
    """Return symbol-days with bars from multiple loads, with the mean close after the first load and after all."""
    load_time = col("ingestion_timestamp")
    bar_count = col("bars")
    close_sum = col("close_sum")
    return (
        with_trade_date(bars.filter(has_valid_key() & is_finite("close")))
        .groupBy("symbol", "date", load_time)
        .agg(count("*").alias("bars"), F.sum("close").alias("close_sum"))
        .groupBy("symbol", "date")
        .agg(
            F.min(load_time).alias("first_load"),
            F.max(load_time).alias("last_load"),
            min_by(bar_count, load_time).alias("first_count"),
            min_by(close_sum / bar_count, load_time).alias("first_close"),
            F.sum(bar_count).alias("final_count"),
            (F.sum(close_sum) / F.sum(bar_count)).alias("final_close"),
        )
        .filter(col("first_load") < col("last_load"))
    )


def audit_loads(bars: DataFrame) -> DataFrame:
    """Count each load's rows by outcome. A load with no new or corrected bars is a rerun.

    A bar is new, corrected or repeated relative to the previous load that contained it. Duplicates within a load
    count as surplus and rows without a valid key as keyless, so the five counts add up to ``row_count``.
    """
    load_time = col("ingestion_timestamp")
    row_count = col("rows")
    version = col("version")
    previous = col("before")
    return (
        bars.groupBy(*BAR_KEY, load_time)
        .agg(F.max(struct(*_TIE_BREAKERS)).alias("version"), count("*").alias("rows"))
        .withColumn(
            "before", lag(version).over(Window.partitionBy(*BAR_KEY).orderBy(load_time))
        )
        .groupBy(load_time)
        .agg(
            F.sum(row_count).alias("row_count"),
            count_if(has_valid_key() & previous.isNull()).alias("new_bars"),
            count_if(has_valid_key() & (version != previous)).alias("corrected_bars"),
            count_if(has_valid_key() & (version == previous)).alias("repeated_bars"),
            F.sum(when(has_valid_key(), row_count - 1).otherwise(0)).alias(
                "surplus_rows"
            ),
            F.sum(when(has_valid_key(), 0).otherwise(row_count)).alias("keyless_rows"),
        )
    )
