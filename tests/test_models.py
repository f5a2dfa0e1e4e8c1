"""Tests comparing models with NumPy reference implementations, and forecasts with baselines on holdout data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, posexplode

from tests.building import at, write_archive
from tests.comparing import assert_rows, run_sql
from tickloom import schemas
from tickloom.models import anomalies, forecasts
from tickloom.models.factors import principal_factors
from tickloom.models.garch import fit_garch
from tickloom.models.segments import FEATURES, segment_symbols
from tickloom.operators.daily import (
    daily_closes,
    daily_ranges,
    daily_returns,
    with_daily_return,
)
from tickloom.queries import models, sql
from tickloom.sources.archive import load

CUTOFF = pd.Timestamp(models.TRAINING_CUTOFF)


def query_daily_table(archive: str, table: str = "returns") -> pd.DataFrame:
    return run_sql(
        archive, f"WITH {sql.CLOSES} FROM {table} ORDER BY symbol, date"
    ).df()


def with_next_day_outcome(daily_pdf: pd.DataFrame, column: str) -> pd.DataFrame:
    next_day_pdf = daily_pdf.groupby("symbol")[["date", column]].shift(-1)
    return daily_pdf.assign(
        next_date=next_day_pdf["date"], outcome=next_day_pdf[column]
    ).dropna(subset="next_date")


def test_direction_model_is_no_worse_than_previous_direction_baseline(spark, archive):
    daily_pdf = with_next_day_outcome(query_daily_table(archive), "daily_return")
    daily_pdf = daily_pdf.assign(
        rose=daily_pdf.daily_return > 1e-9, went_up=daily_pdf.outcome > 1e-9
    )
    train_pdf = daily_pdf[daily_pdf.next_date < CUTOFF]
    test_pdf = daily_pdf[daily_pdf.date >= CUTOFF]
    baseline = test_pdf.rose.map(train_pdf.groupby("rose").went_up.mean())

    predictions = models.next_day_direction_model(spark, archive).collect()
    assert_rows(
        [row[:3] for row in predictions],
        zip(test_pdf.symbol, test_pdf.date.dt.date, test_pdf.went_up),
    )
    assert all(0 <= row.p_up <= 1 for row in predictions)
    assert (
        np.mean([(row.p_up - row.went_up) ** 2 for row in predictions])
        <= ((baseline - test_pdf.went_up) ** 2).mean()
    )


def test_range_model_beats_persistence_baseline(spark, any_archive):
    ranges_sql = f"""WITH {sql.BARS} SELECT symbol, date, ln(max(high) / min(low)) AS day_range
        FROM bars WHERE low > 0 AND isfinite(high) AND high >= low GROUP BY ALL ORDER BY ALL"""
    daily_pdf = with_next_day_outcome(
        run_sql(any_archive, ranges_sql).df(), "day_range"
    )
    test_pdf = daily_pdf[daily_pdf.date >= CUTOFF]

    predictions = models.daily_range_forecast(spark, any_archive).collect()
    assert_rows(
        [row[:4] for row in predictions],
        zip(
            test_pdf.symbol, test_pdf.date.dt.date, test_pdf.day_range, test_pdf.outcome
        ),
    )
    assert all(0 <= row.predicted_range < math.inf for row in predictions)
    mae = np.mean([abs(row.predicted_range - row.next_range) for row in predictions])
    assert mae <= 0.9 * (test_pdf.day_range - test_pdf.outcome).abs().mean()


def test_features_have_no_lookahead_bias(spark, awkward_archive):
    bars_df = load(spark, awkward_archive, "bar_history")
    early_df = bars_df.where(col("event_timestamp") < at("2024-02-10"))
    for build_examples in (
        lambda df: forecasts.build_direction_examples(daily_returns(daily_closes(df))),
        lambda df: forecasts.build_range_examples(daily_ranges(df)),
    ):
        before_df, after_df = (
            build_examples(df).select("symbol", "date", posexplode("inputs"))
            for df in (early_df, bars_df)
        )
        assert_rows(after_df.where(col("date") < date(2024, 2, 10)), before_df)


def test_forecasts_handle_empty_training_set(spark, awkward_archive):
    cutoff = date(1960, 1, 1)
    assert {
        row.p_up
        for row in models.next_day_direction_model(
            spark, awkward_archive, cutoff
        ).collect()
    } == {0.5}
    predictions = models.daily_range_forecast(spark, awkward_archive, cutoff).collect()
    assert predictions and all(row.predicted_range >= 0 for row in predictions)


def test_forecasts_handle_constant_prices(spark, tmp_path):
    days = [at("2024-02-01") + timedelta(offset) for offset in range(40)]
    flat_archive = write_archive(
        tmp_path, bar_history=[("A", day, 5.0, 5.0, 5.0, 5.0, 0.0, day) for day in days]
    )
    assert {
        row.p_up
        for row in models.next_day_direction_model(spark, flat_archive).collect()
    } == {0.0}
    assert {
        row.predicted_range
        for row in models.daily_range_forecast(spark, flat_archive).collect()
    } == {0.0}


def test_autoregression_matches_least_squares(spark, any_archive):
    expected = []
    for symbol, daily_pdf in query_daily_table(any_archive).groupby("symbol"):
        returns = daily_pdf.daily_return.to_numpy()
        if len(returns) >= 33:
            design_matrix = np.column_stack(
                [np.ones(len(returns) - 3), returns[2:-1], returns[1:-2], returns[:-3]]
            )
            coefs = np.linalg.lstsq(
                np.vstack([design_matrix, 0.01 * np.eye(4)[1:]]),
                np.r_[returns[3:], 0, 0, 0],
            )[0]
            forecast = daily_pdf.daily_close.iloc[-1] * (
                1 + coefs @ np.r_[1, returns[:-4:-1]]
            )
            expected.append((symbol, len(design_matrix), *coefs, forecast))
    assert_rows(models.return_autoregression(spark, any_archive), expected)


def compute_reference_garch(returns: np.ndarray, omega, alpha, beta):
    variance = np.mean(returns**2)
    log_likelihood = 0.0
    for daily_return in returns:
        log_likelihood -= (np.log(variance) + daily_return**2 / variance) / 2
        variance = omega + alpha * daily_return**2 + beta * variance
    return log_likelihood, variance


def test_garch_matches_reference_and_is_no_worse_than_grid_search(spark, any_archive):
    series = {
        symbol: pdf.daily_return.to_numpy()
        for symbol, pdf in query_daily_table(any_archive).groupby("symbol")
    }
    fits = models.garch_volatility_fit(spark, any_archive).collect()
    eligible = [
        symbol
        for symbol, returns in series.items()
        if len(returns) >= 60 and np.mean(returns**2) > 1e-12
    ]
    assert sorted(fit.symbol for fit in fits) == sorted(eligible)
    alphas, betas = (
        np.array([(a, b) for a in range(20) for b in range(20 - a)]).T * 0.05
    )
    for fit in fits:
        returns = series[fit.symbol]
        assert fit.return_count == len(returns)
        assert (
            fit.omega > 0 and min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        )
        expected = compute_reference_garch(returns, fit.omega, fit.alpha, fit.beta)
        assert (fit.log_likelihood, fit.next_variance) == pytest.approx(
            expected, rel=1e-9
        )
        grid_log_likelihoods, _ = compute_reference_garch(
            returns, np.mean(returns**2) * (1 - alphas - betas), alphas, betas
        )
        assert fit.log_likelihood >= grid_log_likelihoods.max() - 1e-6


def test_garch_recovers_known_parameters(spark):
    variance, rows = 1e-4, []
    for day, shock in enumerate(np.random.default_rng(4).standard_normal(4000)):
        daily_return = float(shock) * math.sqrt(variance)
        rows.append(("A", date(2000, 1, 1) + timedelta(day), daily_return))
        variance = 5e-6 + 0.12 * daily_return**2 + 0.83 * variance
    fit = fit_garch(
        spark.createDataFrame(rows, "symbol string, date date, daily_return double")
    ).first()
    assert (fit.alpha, fit.beta) == pytest.approx((0.12, 0.83), abs=0.04)


def assert_well_segmented(symbols_pdf: pd.DataFrame, num_segments: int) -> None:
    points = symbols_pdf[list(FEATURES)]
    points = (points / points.std()).loc[:, points.std() > 1e-12]

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(symbols_pdf.segment).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    volatility_quartiles = (
        (symbols_pdf.volatility.rank(method="first") - 1) * 4 // len(symbols_pdf)
    )
    assert list(centroids.index) == list(range(num_segments))
    assert (nearest_centroid == symbols_pdf.segment).mean() >= 0.98
    assert (
        compute_inertia(symbols_pdf.segment)
        <= compute_inertia(volatility_quartiles) + 1e-12
    )


def test_segmentation_converges_and_is_no_worse_than_volatility_quartiles(
    spark, any_archive
):
    features_sql = f"""WITH {sql.CLOSES} SELECT symbol, avg(daily_return), stddev_samp(daily_return), ln(avg(daily_close))
        FROM closes GROUP BY symbol HAVING count(daily_return) >= 30"""
    segments_df = models.symbol_segments(spark, any_archive)
    assert_rows(
        segments_df.drop("segment"), run_sql(any_archive, features_sql).fetchall()
    )
    assert_well_segmented(segments_df.toPandas(), 4)


@pytest.mark.parametrize(
    "prices, segments", [([1] * 20 + [2, 3, 4], 4), ([1, 1, 1, 7, 7, 7], 2), ([5], 1)]
)
def test_segmentation_handles_mostly_identical_features(spark, prices, segments):
    rows = [
        (f"S{i:02d}", date(2024, 1, 1) + timedelta(day), float(price))
        for i, price in enumerate(prices)
        for day in range(31)
    ]
    closes_df = spark.createDataFrame(
        rows, "symbol string, date date, daily_close double"
    )
    assert_well_segmented(
        segment_symbols(with_daily_return(closes_df)).toPandas(), segments
    )


def compute_reference_pca(returns_pdf: pd.DataFrame) -> list[tuple]:
    matrix = returns_pdf.pivot(index="date", columns="symbol", values="daily_return")
    matrix = matrix.loc[:, (matrix.count() >= 60) & (matrix.std() >= 1e-9)]
    _, singular_values, vectors = np.linalg.svd(
        ((matrix - matrix.mean()) / matrix.std()).fillna(0), full_matrices=False
    )
    return [
        (
            symbol,
            component,
            loading * np.sign(max(vector, key=abs)),
            singular_value**2 / (singular_values**2).sum(),
        )
        for component, (singular_value, vector) in enumerate(
            zip(singular_values[:3], vectors), 1
        )
        for symbol, loading in zip(matrix.columns, vector)
    ]


def test_factors_match_numpy_svd(spark, any_archive):
    returns_df = daily_returns(daily_closes(load(spark, any_archive, "bar_history")))
    assert_rows(
        principal_factors(returns_df),
        compute_reference_pca(query_daily_table(any_archive)),
    )


def test_factors_match_numpy_svd_for_long_history_without_dominant_component(spark):
    noise = np.random.default_rng(3).standard_normal((12, 700))
    rows = [
        (f"S{i}", date(2020, 1, 1) + timedelta(day), float(value))
        for (i, day), value in np.ndenumerate(noise)
    ]
    returns_df = spark.createDataFrame(
        rows, "symbol string, date date, daily_return double"
    )
    assert_rows(
        principal_factors(returns_df),
        compute_reference_pca(pd.DataFrame(rows, columns=returns_df.columns)),
    )


def test_perfectly_correlated_symbols_have_single_factor(spark):
    rows = [
        (symbol, date(2024, 1, 1) + timedelta(day), math.sin(day))
        for symbol in "ABCD"
        for day in range(60)
    ]
    factors_df = principal_factors(
        spark.createDataFrame(rows, "symbol string, date date, daily_return double")
    )
    assert_rows(factors_df, [(symbol, 1, 0.5, 1.0) for symbol in "ABCD"])


def test_injected_anomalies_rank_first(spark):
    """Check that synthetic anomalies rank above normal bars, whose range and volume are positively correlated."""
    rng = np.random.default_rng(6)

    def make_bar(
        symbol: str,
        minute: int,
        range_shock: float,
        volume_shock: float | None,
        close: float | None,
    ) -> tuple:
        high = 100 * math.exp((0.1 + 0.02 * range_shock) ** 2)
        volume = None if volume_shock is None else math.exp(10 + volume_shock)
        return (
            symbol,
            at("2024-01-02") + timedelta(minutes=minute),
            100.0,
            high,
            100.0,
            close,
            volume,
            at("2024-02-01"),
        )

    rows = [
        make_bar(
            symbol,
            minute,
            range_shock,
            range_shock + noise / 5 if symbol == "A" else None,
            100 + change / 10,
        )
        for symbol in ("A", "NO_VOLUME")
        for minute, (range_shock, noise, change) in enumerate(
            rng.standard_normal((600, 3)).tolist()
        )
    ]
    injected = [
        (make_bar("A", -1, 0, 0, None), "invalid_price"),
        (make_bar("NO_VOLUME", -2, 0, None, 1000.0), "unusual_change"),
        (make_bar("A", -3, 1.5, -2, 100.0), "unusual_activity"),
    ]
    bars_df = spark.createDataFrame(
        rows + [row for row, _ in injected], schemas.STORED_BARS_SCHEMA
    )
    ranked = (
        anomalies.rank_suspicious_bars(bars_df, anomalies.fit_bar_model(bars_df))
        .orderBy("suspicion_rank")
        .collect()
    )
    assert [row.suspicion_rank for row in ranked] == list(range(1, 1204))
    assert [(row.event_timestamp, row.reason) for row in ranked[:3]] == [
        (row[1], reason) for row, reason in injected
    ]
    assert sum(row.reason is not None for row in ranked) <= 6


def test_flags_archived_closes_far_above_bar_high(spark, archive):
    ranked_pdf = models.bar_anomaly_model(spark, archive).toPandas()
    outliers_pdf = ranked_pdf[
        (ranked_pdf.close > 5 * ranked_pdf.high) & (ranked_pdf.high > 0)
    ]
    assert len(outliers_pdf) > 0 and outliers_pdf.reason.notna().all()
    assert outliers_pdf.suspicion_rank.max() < 0.02 * len(ranked_pdf)
    assert ranked_pdf.reason.notna().mean() < 0.05
