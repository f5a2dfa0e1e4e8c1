"""Anomaly detection that ranks stored bars by their deviation from the symbol's normal behaviour.

The features are price change, range and activity (log volume). Each symbol's model holds a robust centre and scale
per feature, plus their pairwise correlations. The score is the Mahalanobis distance, which also detects bars whose
values are individually plausible but jointly unusual, such as a wide range on thin volume.
"""

import math
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.checks import has_valid_key, is_price, is_volume
from tickloom.plans.barrier import with_columns_barrier
from tickloom.plans.lookup import join_lookup
from tickloom.plans.ranking import with_global_rank
from tickloom.plans.workspace import materialize
from tickloom.schemas import PRICES

# Minimum scale per feature. Without it, any move in an otherwise constant symbol would have an infinite z-score.
_MIN_SCALE = {"change": 1e-4, "range": 2e-3, "activity": 0.05}
FEATURES = tuple(_MIN_SCALE)

# Quantiles of a normal distribution at -1, 0 and +1 standard deviations.
_ONE_SIGMA_QUANTILES = [0.1587, 0.5, 0.8413]

# Values with a larger absolute z-score are excluded from the correlation estimates.
_INLIER_LIMIT = 4

# Shrinkage prior, as a pseudo-count of uncorrelated bars. It stabilises correlations for symbols with little data.
_PRIOR_BARS = 20

# Minimum fraction of a feature's variance left unexplained by the other features.
_MIN_RESIDUAL = 0.05


def fit_bar_model(bars: DataFrame) -> DataFrame:
    """Return one row per symbol: ``<feature>_centre``, ``<feature>_scale`` and ``<feature>_<feature>`` correlations.

    Both passes support partial aggregation, so a skewed symbol is distributed across all tasks.
    """
    marginal_aggs = []
    for name, min_scale in _MIN_SCALE.items():
        lower, median, upper = (
            percentile_approx(name, _ONE_SIGMA_QUANTILES, 200)[i] for i in range(3)
        )
        scale = greatest((upper - lower) / 2, lit(min_scale))
        marginal_aggs += [median.alias(f"{name}_centre"), scale.alias(f"{name}_scale")]
    marginals = materialize(_with_features(bars).groupBy("symbol").agg(*marginal_aggs))

    correlations = (
        _correlation(col(f"z_{first}"), col(f"z_{second}")).alias(f"{first}_{second}")
        for first, second in combinations(FEATURES, 2)
    )
    z_scores = _with_z_scores(bars, marginals)
    return marginals.join(z_scores.groupBy("symbol").agg(*correlations), "symbol")


def rank_suspicious_bars(
    bars: DataFrame, model: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return every bar that has a symbol and timestamp, with its ``anomaly_score`` and 1-based ``suspicion_rank``.

    Invalid bars score infinity, and ``reason`` names the failed check. For other bars that score above
    ``threshold``, ``reason`` names the feature with the largest absolute z-score. Symbols not in the model rank last.
    """
    bars = _with_z_scores(bars, model).withColumn("defect", _invalid_reason())
    score = when(col("defect").isNotNull(), math.inf).otherwise(_mahalanobis_distance())
    max_z = greatest(
        *(
            struct(F.abs(f"z_{name}"), lit(f"unusual_{name}").alias("name"))
            for name in FEATURES
        )
    )
    scored = bars.withColumn("anomaly_score", score).select(
        "symbol",
        "event_timestamp",
        "ingestion_timestamp",
        *PRICES,
        "volume",
        "anomaly_score",
        coalesce("defect", when(col("anomaly_score") > threshold, max_z["name"])).alias(
            "reason"
        ),
    )
    order = [desc("anomaly_score"), "symbol", "event_timestamp", "ingestion_timestamp"]
    return with_global_rank(scored, order, "suspicion_rank")


def _has_valid_prices() -> Column:
    return reduce(and_, (col(price).isNotNull() & is_price(price) for price in PRICES))


def _invalid_reason() -> Column:
    return (
        when(~_has_valid_prices(), "invalid_price")
        .when(col("high") < col("low"), "high_below_low")
        .when(~is_volume("volume"), "invalid_volume")
    )


def _with_features(bars: DataFrame) -> DataFrame:
    """Add the feature columns, transformed to be roughly normal. A feature is null if its inputs are invalid."""
    has_valid_range = _has_valid_prices() & (col("high") >= col("low"))
    return with_columns_barrier(
        bars.filter(has_valid_key()),
        change=when(_has_valid_prices(), log(col("close") / col("open"))),
        range=when(has_valid_range, sqrt(log(col("high") / col("low")))),
        activity=when(is_volume("volume"), log1p("volume")),
    )


def _with_z_scores(bars: DataFrame, model: DataFrame) -> DataFrame:
    return _with_features(
        join_lookup(bars, model, "symbol", spread_by="event_timestamp")
    ).withColumns(
        {
            f"z_{name}": (col(name) - col(f"{name}_centre")) / col(f"{name}_scale")
            for name in FEATURES
        }
    )


def _correlation(x: Column, y: Column) -> Column:
    """Estimate the correlation of two z-scores about zero, with shrinkage, over bars where both are inliers."""
    is_inlier = (F.abs(x) <= _INLIER_LIMIT) & (F.abs(y) <= _INLIER_LIMIT)
    xx, yy, xy = (
        zeroifnull(F.sum(when(is_inlier, product))) for product in (x * x, y * y, x * y)
    )
    return xy / sqrt((xx + _PRIOR_BARS) * (yy + _PRIOR_BARS))


def _mahalanobis_distance() -> Column:
    """Compute the distance from sequential residuals: change, range given change, and activity (if any) given both."""
    x, y, z = (col(f"z_{name}") for name in FEATURES)
    xy, xz, yz = (
        col(f"{first}_{second}") for first, second in combinations(FEATURES, 2)
    )
    y_residual = y - xy * x
    y_variance = greatest(1 - xy * xy, lit(_MIN_RESIDUAL))
    slope = (yz - xy * xz) / y_variance
    z_residual = z - xz * x - slope * y_residual
    z_variance = greatest(1 - xz * xz - slope * slope * y_variance, lit(_MIN_RESIDUAL))
    return sqrt(
        x * x
        + y_residual * y_residual / y_variance
        + zeroifnull(z_residual * z_residual / z_variance)
    )
