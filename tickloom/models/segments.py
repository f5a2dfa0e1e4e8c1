"""k-means clustering of symbols by mean return, volatility and price level."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    stddev_pop,
    stddev_samp,
    struct,
)

from tickloom.plans.ranking import with_global_rank
from tickloom.plans.workspace import materialize

FEATURES = ("mean_return", "volatility", "log_price")

# A feature with a lower standard deviation across symbols is constant up to floating-point noise.
_MIN_STDDEV = 1e-12


def segment_symbols(
    daily: DataFrame,
    num_segments: int = 4,
    min_returns: int = 30,
    convergence_tol: float = 0.005,
) -> DataFrame:
    """Return the features and ``segment`` of each symbol in ``daily`` (closes with returns); 0 is the least volatile.

    Clusters are initialised from volatility quantiles, the conventional segmentation, and every iteration improves on
    it; Spark ML's k-means does not support custom initialisation. Iteration stops when the fraction of symbols that
    would be reassigned is at most ``convergence_tol``. Each iteration is one aggregation and collects only centroids.
    """
    profiles = (
        daily.groupBy("symbol")
        .agg(
            avg("daily_return").alias("mean_return"),
            stddev_samp("daily_return").alias("volatility"),
            log(avg("daily_close")).alias("log_price"),
            count("daily_return").alias("returns"),
        )
        .filter(col("returns") >= min_returns)
    )
    profiles = materialize(with_global_rank(profiles, ["volatility", "symbol"], "rank"))
    num_symbols, *stddevs = profiles.agg(count("*"), *map(stddev_pop, FEATURES)).first()
    if num_symbols == 0:
        return profiles.select("symbol", *FEATURES, lit(0).alias("segment"))

    scaled_features = [
        col(feature) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, stddev in zip(FEATURES, stddevs)
    ]
    segment = floor((col("rank") - 1) * num_segments / num_symbols).cast("int")
    centroids, _ = _compute_centroids(profiles, scaled_features, segment, segment)
    while True:
        reseeded = _reseed_empty_segments(
            profiles, scaled_features, centroids, num_segments
        )
        next_segment = _nearest_centroid(scaled_features, reseeded)["segment"]
        next_centroids, num_reassigned = _compute_centroids(
            profiles, scaled_features, next_segment, segment
        )
        if (
            len(reseeded) == len(centroids)
            and num_reassigned <= convergence_tol * num_symbols
        ):
            break
        segment, centroids = next_segment, next_centroids

    ids_by_volatility = sorted(
        centroids,
        key=lambda segment_id: centroids[segment_id][FEATURES.index("volatility")],
    )
    renumbered = array_position(lit(ids_by_volatility), segment).cast("int") - 1
    return profiles.select("symbol", *FEATURES, renumbered.alias("segment"))


def _compute_centroids(
    profiles: DataFrame,
    features: list[Column],
    segment: Column,
    previous_segment: Column,
) -> tuple[dict[int, np.ndarray], int]:
    """Return the centroid of each non-empty segment and the number of reassigned symbols."""
    rows = (
        profiles.groupBy(segment.alias("segment"))
        .agg(
            array(*map(avg, features)).alias("centre"),
            count_if(segment != previous_segment).alias("movers"),
        )
        .collect()
    )
    return {row.segment: np.array(row.centre) for row in rows}, sum(
        row.movers for row in rows
    )


def _nearest_centroid(
    features: list[Column], centroids: dict[int, np.ndarray]
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment``."""
    candidates = []
    for segment_id, centroid in centroids.items():
        squared_distance = sum(
            (value - float(mean)) ** 2 for value, mean in zip(features, centroid)
        )
        # Centroids that differ only by noise must tie, or identical symbols would oscillate and never converge.
        distance = greatest(squared_distance, lit(_MIN_STDDEV))
        candidates.append(
            struct(distance.alias("distance"), lit(segment_id).alias("segment"))
        )
    return array_min(array(*candidates))


def _reseed_empty_segments(
    profiles: DataFrame,
    features: list[Column],
    centroids: dict[int, np.ndarray],
    num_segments: int,
) -> dict[int, np.ndarray]:
    """Reseed each empty segment at the symbol farthest from its nearest centroid, unless all distances are noise."""
    centroids = dict(centroids)
    for segment_id in sorted(set(range(num_segments)) - set(centroids)):
        distance = _nearest_centroid(features, centroids)["distance"]
        max_distance, farthest_point = profiles.agg(
            F.max(struct(distance, array(*features)))
        ).first()[0]
        if max_distance <= _MIN_STDDEV:
            break
        centroids[segment_id] = np.array(farthest_point)
    return centroids
