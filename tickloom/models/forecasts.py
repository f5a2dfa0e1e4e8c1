"""Next-day forecasts from one Spark ML model shared by all symbols.

An example's features use no data after its ``date``, and its label becomes available on ``next_date``. Models are
trained only on labels available before a cutoff, so days from the cutoff onwards form a leakage-free test set.
"""

import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    sqrt,
    tanh,
)

from tickloom.functions.checks import TOLERANCE
from tickloom.operators.daily import rolling_window, symbol_date_window


def build_direction_examples(returns: DataFrame) -> DataFrame:
    """Build daily features: an up-day flag, the last two returns, and the recent fraction of flat days.

    Returns are scaled by the symbol's typical absolute return and bounded with tanh, so that low- and high-volatility
    symbols can share a model and a bad print cannot dominate it. ``went_up`` is null on a symbol's last day.
    """
    daily_return = col("daily_return")
    monthly_window = rolling_window(20)
    mean_abs_return = avg(least(F.abs(daily_return), lit(0.1))).over(monthly_window)

    def scale_return(value: Column) -> Column:
        return tanh(value / (2 * mean_abs_return + TOLERANCE))

    features = array(
        (daily_return > TOLERANCE).cast("double"),
        scale_return(daily_return),
        scale_return(lag(daily_return, 1, 0.0).over(symbol_date_window())),
        avg((F.abs(daily_return) <= TOLERANCE).cast("double")).over(monthly_window),
    )
    return returns.select(
        "symbol",
        "date",
        features.alias("inputs"),
        lead("date").over(symbol_date_window()).alias("next_date"),
        (lead(daily_return).over(symbol_date_window()) > TOLERANCE).alias("went_up"),
    )


def train_direction_model(
    examples: DataFrame, cutoff: datetime.date, path: str
) -> None:
    """Fit a logistic regression and save it to ``path``. With no training data, the model always predicts 0.5."""
    estimator = LogisticRegression(regParam=0.01, tol=1e-4)
    _train(
        examples, col("went_up").cast("double"), cutoff, estimator, "0.5D AS p_up", path
    )


def score_direction(examples: DataFrame, path: str) -> DataFrame:
    """Use the saved model to predict ``p_up``, the probability that the next close is higher."""
    scored = PipelineModel.load(path).transform(_with_feature_vector(examples))
    p_up = (
        col("p_up")
        if "p_up" in scored.columns
        else vector_to_array(col("probability"))[1]
    )
    return scored.select("symbol", "date", "went_up", p_up.alias("p_up"))


def build_range_examples(ranges: DataFrame) -> DataFrame:
    """Build daily features from the log range and its trailing weekly and monthly means.

    This is Corsi's heterogeneous autoregression (HAR), on square roots because ranges are skewed. ``next_range`` is
    null on a symbol's last day.
    """
    sqrt_hl = sqrt("day_range")
    return ranges.withColumn(
        "day_range", log(col("daily_high") / col("daily_low"))
    ).select(
        "symbol",
        "date",
        "day_range",
        array(
            sqrt_hl,
            avg(sqrt_hl).over(rolling_window(5)),
            avg(sqrt_hl).over(rolling_window(22)),
        ).alias("inputs"),
        lead("date").over(symbol_date_window()).alias("next_date"),
        lead("day_range").over(symbol_date_window()).alias("next_range"),
    )


def train_range_model(examples: DataFrame, cutoff: datetime.date, path: str) -> None:
    """Fit a linear regression and save it to ``path``. With no training data, the model predicts the weekly mean."""
    estimator = LinearRegression(regParam=1e-4, solver="normal")
    _train(
        examples, sqrt("next_range"), cutoff, estimator, "inputs[1] AS prediction", path
    )


def score_range(examples: DataFrame, path: str) -> DataFrame:
    """Use the saved model to forecast the next day's log range as ``predicted_range``."""
    scored = PipelineModel.load(path).transform(_with_feature_vector(examples))
    predicted = F.pow(greatest("prediction", lit(0.0)), 2)
    return scored.select(
        "symbol", "date", "day_range", "next_range", predicted.alias("predicted_range")
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("inputs")))


def _train(
    examples: DataFrame,
    label: Column,
    cutoff: datetime.date,
    estimator: Estimator,
    fallback_expr: str,
    path: str,
) -> None:
    train_df = _with_feature_vector(
        examples.filter(col("next_date") < lit(cutoff))
    ).withColumn("label", label)
    stage = (
        SQLTransformer(statement=f"SELECT *, {fallback_expr} FROM __THIS__")
        if train_df.isEmpty()
        else estimator
    )
    Pipeline(stages=[stage]).fit(train_df).save(path)
