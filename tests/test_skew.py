"""Test the code paths that handle skewed keys against reference results."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from indexloom.analytics.issuers import issuer_groups
from indexloom.operators.medians import compute_daily_medians
from indexloom.operators.quotes import clean_quotes
from indexloom.plans.catalog import build_reference_sql
from indexloom.quality.quotes import quote_revisions
from indexloom.schemas import DAILY_QUOTES
from indexloom.sources.landed import read_landed
from tests.support import (
    assert_tables_equal,
    day,
    create_dataframe,
    collect_sorted_rows,
    run_sql,
    session_settings,
)


@pytest.mark.parametrize("crowded_rows", [1, 30])
@pytest.mark.parametrize("operator", [clean_quotes, quote_revisions])
def test_results_match_reference_sql_when_hot_keys_span_partitions(
    spark, odd_dir, operator, crowded_rows
):
    quotes = read_landed(spark, odd_dir, DAILY_QUOTES)
    small_partition_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "100",
    }
    with session_settings(spark, small_partition_settings):
        result = operator(quotes, crowded_rows).toArrow()
    assert_tables_equal(
        result, run_sql(odd_dir, build_reference_sql(operator.__name__))
    )


@pytest.mark.parametrize("sort_limit", [1, 100, 100_000])
def test_medians_are_exact_regardless_of_pass_count(spark, sort_limit):
    rng = random.Random(sort_limit)
    groups = [
        [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 9, 10, 33, 34, 101, 5000, 20_001)
    ]
    groups += [
        [0.0] * 3000 + [rng.random() for _ in range(3000)],
        [7.0] * 500,
        rng.choices([1.0, 2.0], k=400),
    ]
    groups += [
        [1 + 0.5**power for power in range(60)],
        [-math.inf, -1e308, 3.0, 1e308, math.inf],
    ]
    rows = [
        (day(number), value)
        for number, values in enumerate(groups)
        for value in [*values, None]
    ]
    medians = compute_daily_medians(
        create_dataframe(spark, "trade_date DATE, x DOUBLE", rows).repartition(7),
        "x",
        "median",
        sort_limit,
    )
    assert collect_sorted_rows(medians) == [
        (day(number), statistics.median(values)) for number, values in enumerate(groups)
    ]


def test_median_handles_passes_that_resolve_no_dates(spark):
    df = create_dataframe(
        spark,
        "trade_date DATE, x DOUBLE",
        [(day(1), 1 + 0.5**power) for power in range(41)],
    )
    assert collect_sorted_rows(
        compute_daily_medians(df, "x", "median", sort_limit=1)
    ) == [(day(1), 1 + 0.5**20)]


def test_issuer_groups_handle_long_chain_and_hot_registry_id(spark):
    rng = random.Random(5)
    ids = rng.sample(range(10_000), 301)
    chain_rows = [
        (f"CHAIN{n:03}", ids[n + step]) for n in range(300) for step in (0, 1)
    ]
    hot_key_rows = [
        (f"CROWD{n:03}", registry_id)
        for n in range(400)
        for registry_id in (-1, 20_000 + n)
    ]
    incomplete_rows = [
        ("ALONE", None),
        ("alone", None),
        ("CHAIN000", None),
        ("", -1),
        ("", ids[0]),
        (None, -1),
        (None, ids[0]),
    ]
    groups = collect_sorted_rows(
        issuer_groups(
            create_dataframe(
                spark,
                "symbol STRING, registry_id BIGINT",
                (chain_rows + hot_key_rows + incomplete_rows) * 2,
            )
        )
    )
    assert groups == [
        ("ALONE", "ALONE", 1),
        *((f"CHAIN{n:03}", "CHAIN000", 300) for n in range(300)),
        *((f"CROWD{n:03}", "CROWD000", 400) for n in range(400)),
        ("alone", "alone", 1),
    ]
