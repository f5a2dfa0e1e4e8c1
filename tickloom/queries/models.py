"""Queries that fit models to the bar history."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.models import anomalies, forecasts
from tickloom.models.autoregression import fit_autoregression
from tickloom.models.factors import principal_factors
from tickloom.models.garch import fit_garch
from tickloom.models.segments import segment_symbols
from tickloom.operators.daily import (
    daily_closes,
    daily_ranges,
    daily_returns,
    with_daily_return,
)
from tickloom.plans.workspace import materialize, new_workspace
from tickloom.sources.archive import load

TRAINING_CUTOFF = datetime.date(2024, 3, 1)


def _load_returns(spark: SparkSession, archive: str) -> DataFrame:
    return daily_returns(daily_closes(load(spark, archive, "bar_history")))


def _backtest(
    examples: DataFrame, cutoff: datetime.date, train: Callable, score: Callable
) -> DataFrame:
    """Train and save a model on data before ``cutoff``, then score the labelled examples from ``cutoff`` onwards."""
    model_path = new_workspace(examples.sparkSession, "model")
    examples = materialize(examples.filter(col("next_date").isNotNull()))
    train(examples, cutoff, model_path)
    return score(examples.filter(col("date") >= lit(cutoff)), model_path)


def next_day_direction_model(
    spark: SparkSession, archive: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a classifier to predict whether the next daily close rises, and score the holdout period."""
    examples = forecasts.build_direction_examples(_load_returns(spark, archive))
    return _backtest(
        examples, cutoff, forecasts.train_direction_model, forecasts.score_direction
    )


def daily_range_forecast(
    spark: SparkSession, archive: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model to forecast the next day's trading range, and score the holdout period."""
    examples = forecasts.build_range_examples(
        daily_ranges(load(spark, archive, "bar_history"))
    )
    return _backtest(
        examples, cutoff, forecasts.train_range_model, forecasts.score_range
    )


def return_autoregression(spark: SparkSession, archive: str) -> DataFrame:
    """Fit an AR(3) model to each symbol's returns and forecast the next close."""
    return fit_autoregression(_load_returns(spark, archive))


def garch_volatility_fit(spark: SparkSession, archive: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's returns and forecast the next day's variance."""
    return fit_garch(_load_returns(spark, archive))


def symbol_segments(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster symbols into four segments by drift, risk and price level."""
    return segment_symbols(
        with_daily_return(daily_closes(load(spark, archive, "bar_history")))
    )


def return_factors(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the top three principal components of daily returns and each symbol's factor loadings."""
    return principal_factors(_load_returns(spark, archive))


def bar_anomaly_model(spark: SparkSession, archive: str) -> DataFrame:
    """Fit and save a baseline model of each symbol's bars, then rank all historical bars by anomaly score."""
    bars = load(spark, archive, "bar_history")
    model_path = new_workspace(spark, "model")
    anomalies.fit_bar_model(bars).write.parquet(model_path)
    return anomalies.rank_suspicious_bars(bars, spark.read.parquet(model_path))
