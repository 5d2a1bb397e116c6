"""Test the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re
from datetime import date

import pytest

from indexloom.analytics.issuers import issuer_groups
from indexloom.operators.calendar import filter_date_window
from indexloom.operators.membership import composition_changes
from indexloom.operators.skew import join_skewed
from indexloom.plans import analytics, index, loading, quality
from indexloom.schemas import MARKET_DATA
from tests.support import (
    day,
    create_dataframe,
    get_physical_plan,
    record_writes,
    sample_dir,
    session_settings,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def data_dir() -> str:
    return sample_dir("sf0.001")


def test_index_series_applies_per_date_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(index.index_series(spark, data_dir))
    assert "row_number(), 100, Partial" in plan
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {"trade_date"}
    assert "Python" not in plan and "Arrow" not in plan


def test_daily_composition_prunes_price_column(spark, data_dir):
    assert "price" not in get_physical_plan(
        index.daily_composition(spark, data_dir), "formatted"
    )


def test_date_window_filter_prunes_stored_panel_partitions(spark, warehouse):
    warehouse.market_data.upsert(
        create_dataframe(
            spark, MARKET_DATA, [("A", day(number), 1.0, 1.0) for number in (1, 50)]
        )
    )
    plan = get_physical_plan(
        filter_date_window(warehouse.market_data.read(), day(50)), "formatted"
    )
    assert re.search(r"PartitionFilters: .*trade_date >= 2024-01-20", plan)


def test_payloads_are_parsed_once(spark, data_dir):
    assert (
        get_physical_plan(loading.universe_restrict(spark, data_dir)).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.ticker_performance,
        analytics.rolling_volatility,
        analytics.market_breadth,
    ],
)
def test_stock_metrics_shuffle_the_panel_once(spark, data_dir, query):
    assert (
        get_physical_plan(query(spark, data_dir)).count("hashpartitioning(ticker") == 1
    )


@pytest.mark.parametrize("query", [loading.implied_shares, loading.daily_market_cap])
def test_unbounded_tables_have_no_broadcast_hint(spark, data_dir, query):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        assert "Broadcast" not in get_physical_plan(query(spark, data_dir))


def test_large_issuer_group_uses_aqe_skew_join(spark):
    listings = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(id) AS symbol", "IF(id % 3 = 0, -1, id) AS registry_id"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | low_skew_thresholds):
        groups = issuer_groups(listings)
        assert max(groups.toArrow()["group_size"].to_pylist()) == 20_000
        assert "skew=true" in get_physical_plan(groups)


def test_composition_changes_job_count_does_not_grow_with_date_count(spark):
    def count_jobs(num_dates: int) -> int:
        members = spark.range(num_dates * 5).selectExpr(
            "DATE '2020-01-01' + int(id DIV 5) AS trade_date",
            "string(id % 7) AS ticker",
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"changes-{num_dates}")
        assert len(composition_changes(members).collect()) == num_dates - 1
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"changes-{num_dates}")
        )

    assert 0 < count_jobs(600) <= count_jobs(3)


def test_quote_validation_scans_quotes_once(spark, data_dir, monkeypatch):
    writes = record_writes(monkeypatch)
    quality.quote_validation(spark, data_dir)
    (plan,) = [
        plan for plan, files in writes if any("daily_quotes" in name for name in files)
    ]
    assert plan.count("FileScan") == 1


def test_skewed_join_spreads_hot_key_when_broadcast_is_disabled(spark):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(3).selectExpr("id AS key", "id + 10 AS value")
    with session_settings(
        spark, NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_skewed(skewed_df, lookup_df, ["key"], "id", "left").selectExpr(
            "*", "spark_partition_id() AS task"
        )
        result = joined_df.toPandas()
    assert sorted(result.id) == list(range(9000))
    assert result.value.value_counts().to_dict() == {10: 4500, 11: 1}
    assert result.task.value_counts().max() < 2000
