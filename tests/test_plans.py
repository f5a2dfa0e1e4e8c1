"""Physical plan tests that catch performance regressions which run times on small inputs would not reveal."""

import re
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds

from tickloom.operators.asof import attach_latest_bar, build_time_range_filter
from tickloom.operators.quotes import POLL_ORDER, first_ticks
from tickloom.operators.trailing import trailing_average
from tickloom.plans.workspace import (
    CHECKPOINT_DIR_KEY,
    new_workspace,
    session_settings,
    shared_root,
)
from tickloom.queries.catalog import QUERIES
from tickloom.sources.archive import load


@pytest.fixture
def plan(spark, tiny_archive, capsys):
    def explain_query(query: str | DataFrame) -> str:
        (
            QUERIES[query](spark, tiny_archive) if isinstance(query, str) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count(operator: str, plan_text: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


def test_daily_closes_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("daily_average_bands")
    assert (
        "ReadSchema: struct<symbol:string,event_timestamp:timestamp,close:double>"
        in plan_text
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(close,0.0\)", plan_text)


def test_filters_on_decoded_ticks_do_not_reparse_json(plan):
    assert plan("moving_average").count("from_json") == 1


def test_rankings_apply_group_limit_before_shuffle(spark, tiny_archive, plan):
    first_ticks_df = first_ticks(
        load(spark, tiny_archive, "quote_responses"), 5, POLL_ORDER, per=["symbol"]
    )
    assert (
        count("WindowGroupLimit", plan(first_ticks_df))
        == count("WindowGroupLimit", plan("top_movers"))
        == 2
    )


def test_first_ticks_applies_large_limit_before_shuffle(spark, tiny_archive, plan):
    quotes_df = load(spark, tiny_archive, "quote_responses")
    global_limit_plan = plan(first_ticks(quotes_df, 5000, POLL_ORDER))
    assert (
        count("TakeOrderedAndProject", global_limit_plan),
        count("Exchange", global_limit_plan),
    ) == (1, 0)
    assert (
        count(
            "WindowGroupLimit",
            plan(first_ticks(quotes_df, 5000, POLL_ORDER, per=["symbol"])),
        )
        == 2
    )


def test_time_range_filter_is_pushed_to_bar_scan_despite_outlier_timestamps(
    spark, tiny_archive, plan
):
    outliers_df = spark.range(3000).select(
        timestamp_seconds(col("id") * 200_000).alias("event_timestamp")
    )
    ticks_df = (
        load(spark, tiny_archive, "tick_history")
        .select("event_timestamp")
        .union(outliers_df)
    )
    bars_df = load(spark, tiny_archive, "bar_history")
    filtered_df = bars_df.filter(build_time_range_filter(ticks_df, "24 hours"))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(event_timestamp,2024-03",
            plan(filtered_df),
        )
    assert 0 < filtered_df.count() < bars_df.count() / 5


@pytest.mark.parametrize("slice_rows, scans, shuffles", [(2000, 1, 1), (20, 2, 3)])
def test_trailing_average_scan_and_shuffle_counts_with_slicing(
    spark, archive, plan, slice_rows, scans, shuffles
):
    plan_text = plan(
        trailing_average(load(spark, archive, "tick_history"), slice_rows=slice_rows)
    )
    assert (count("Scan parquet", plan_text), count("Exchange", plan_text)) == (
        scans,
        shuffles,
    )
    assert count("SortMergeJoin", plan_text) == 0


def test_asof_join_scan_and_shuffle_counts_with_slicing(spark, tiny_archive, plan):
    ticks_df, bars_df = (
        load(spark, tiny_archive, table) for table in ("tick_history", "bar_history")
    )
    plan_text = plan(attach_latest_bar(ticks_df, bars_df, slice_rows=50))
    assert (count("Scan parquet", plan_text), count("Exchange", plan_text)) == (1, 3)


@pytest.mark.parametrize(
    "name, shuffles",
    {
        "malformed_messages": 0,
        "daily_bars": 1,
        "chart_points": 1,
        "trailing_average_per_tick": 1,
        "frequent_price_levels_approx": 1,
        "bar_revision_history": 1,
        "crossover_backtest": 2,
        "max_drawdown": 2,
        "relative_strength_index": 2,
        "return_autoregression": 2,
        "bar_feed_reconciliation": 2,
        "publish_delivery_audit": 2,
        "period_candles": 2,
        "split_adjusted_closes": 2,
    }.items(),
)
def test_query_has_expected_shuffle_count(plan, name, shuffles):
    assert count("Exchange", plan(name)) == shuffles


def make_mock_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_workspace_uses_configured_checkpoint_dir():
    assert new_workspace(
        make_mock_session("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/job-")


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert Path(shared_root(make_mock_session("local[2]", None))).parent == tmp_path


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        shared_root(make_mock_session("yarn", None))


def test_session_settings_preserve_existing_config_and_revert_on_exit(spark):
    existing_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionNum"
    with session_settings(spark, {existing_key: "3", unset_key: "5"}):
        assert (spark.conf.get(existing_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(existing_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
