import random
from datetime import date, timedelta
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_matches_sql, assert_rows
from tickloom.analytics.correlation import linked_clusters, linked_pairs
from tickloom.operators.daily import daily_closes
from tickloom.plans.components import connected_components
from tickloom.queries.catalog import get_sql
from tickloom.sources.archive import load

CLOSES_SCHEMA = "symbol string, date date, daily_close double"


def make_closes_df(spark, **returns: list[float]):
    """Build daily closes from each symbol's returns, with all series ending on the same date."""
    rows = [
        (symbol, date(2024, 6, 1) + timedelta(days=day - len(daily_returns)), close)
        for symbol, daily_returns in returns.items()
        for day, close in enumerate(
            accumulate(
                daily_returns, lambda close, ret: close * (1 + ret), initial=100.0
            )
        )
    ]
    return spark.createDataFrame(rows, CLOSES_SCHEMA)


@pytest.mark.parametrize(
    "name, operator",
    [("correlated_pairs", linked_pairs), ("correlation_clusters", linked_clusters)],
)
def test_small_block_size_matches_reference_sql(spark, any_archive, name, operator):
    result = operator(
        daily_closes(load(spark, any_archive, "bar_history")), block_symbols=5
    )
    assert not result.isEmpty()
    assert_matches_sql(result, any_archive, get_sql(name))


def test_correlation_uses_only_overlapping_days(spark):
    rng = random.Random(2)
    shared_returns = [rng.gauss(0, 0.01) for _ in range(60)]
    closes = make_closes_df(
        spark,
        NEW=shared_returns,
        SHORT=shared_returns[1:],
        SPIKED=[1e9, *shared_returns],
        FAINT=[0.5] * 70 + [ret * 1e-6 for ret in shared_returns],
        STILL=[rng.gauss(0, 0.01) for _ in range(69)] + [0.0] * 61,
    )
    pairs = {
        (row.symbol_a, row.symbol_b): row for row in linked_pairs(closes).collect()
    }
    assert set(pairs) == {("FAINT", "NEW"), ("FAINT", "SPIKED"), ("NEW", "SPIKED")}
    assert pairs["FAINT", "NEW"].common_days == 60
    assert all(row.correlation == pytest.approx(1, abs=1e-9) for row in pairs.values())


@pytest.mark.parametrize("block_symbols", [3, 1000])
def test_finds_all_pairs_in_series_with_gaps_spikes_and_level_shifts(
    spark, block_symbols
):
    rng = np.random.default_rng(7)
    days = pd.date_range("2024-01-01", periods=150).date
    market_returns = rng.normal(0, 0.01, 150)
    series = {}
    for i in range(90):
        returns = market_returns + rng.normal(0, rng.uniform(0.002, 0.01), 150)
        returns[: rng.integers(40)] += rng.choice([0, 0.05, -0.05])
        returns[rng.integers(150)] += rng.choice([0, 0, 5])
        closes = pd.Series(100 * np.cumprod(1 + returns), days).iloc[
            rng.choice([0, 0, 45]) : rng.choice([110, 150])
        ]
        series[f"S{i:02d}"] = closes[rng.random(len(closes)) > 0.01]
    corr_matrix = pd.DataFrame(
        {symbol: closes.pct_change() for symbol, closes in series.items()}
    ).corr(min_periods=60)
    expected = [
        (a, b, corr)
        for (a, b), corr in corr_matrix.stack().items()
        if a < b and corr >= 0.7
    ]

    rows = [
        (symbol, day, close)
        for symbol, closes in series.items()
        for day, close in closes.items()
    ]
    pairs = linked_pairs(
        spark.createDataFrame(rows, CLOSES_SCHEMA), block_symbols=block_symbols
    )
    assert len(expected) > 500
    assert_rows(pairs.drop("common_days"), expected)


def test_long_chain_and_large_star_graphs_converge_to_min_node(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (2000, leaf) for leaf in range(1000, 2000)
    ]
    roots = connected_components(spark.createDataFrame(edges, "node int, root int"))
    assert_rows(
        roots,
        [(node, 0) for node in range(1, 200)]
        + [(node, 1000) for node in range(1001, 2001)],
    )
