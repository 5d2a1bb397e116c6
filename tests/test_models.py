"""Test similarity searches against brute-force results and trained models against held-out data."""

from __future__ import annotations

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from indexloom.models.clusters import CLUSTER_FEATURES, ticker_clusters
from indexloom.models.factors import return_factors
from indexloom.models.peers import member_peers, compute_pairwise_correlations
from indexloom.models.removal_risk import predict_removal_risk
from indexloom.models.sectors import impute_sectors
from indexloom.models.twins import choose_lsh_params, twin_listings
from indexloom.models.volatility import volatility_forecast
from indexloom.plans.catalog import build_reference_sql
from indexloom.plans.inputs import read_panel
from indexloom.schemas import COMPANY_SNAPSHOTS, MARKET_DATA
from indexloom.sources.landed import read_landed
from tests.support import (
    assert_tables_equal,
    day,
    create_dataframe,
    utc_timestamp,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture(params=["sample", "odd"])
def panel(request, spark, odd_dir):
    return read_panel(spark, odd_dir if request.param == "odd" else sample_dir("sf0.1"))


def pivot_by_date(panel, column: str) -> pd.DataFrame:
    return (
        panel.toArrow()
        .to_pandas()
        .pivot(index="trade_date", columns="ticker", values=column)
        .sort_index()
    )


def compute_expected_returns(panel, min_observations: int = 0) -> pd.DataFrame:
    prices = pivot_by_date(panel, "price")
    prices = prices.where(prices > 0)
    returns = prices / prices.shift() - 1
    return returns.loc[:, returns.count() >= min_observations]


def compute_expected_similar_pairs(panel) -> dict[tuple, float]:
    vectors = compute_expected_returns(panel, 60).clip(-0.1, 0.1).fillna(0)
    vectors = vectors.loc[:, (vectors != 0).any()]
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=0)).to_numpy()
    cosines = np.triu(unit_vectors.T @ unit_vectors, 1)
    return {
        tuple(sorted(vectors.columns[pair])): cosines[tuple(pair)]
        for pair in np.argwhere(cosines >= 0.98)
    }


def assert_finds_similar_pairs(result, expected: dict, recall: float) -> None:
    actual = collect_sorted_rows(result)
    assert (
        len({row[:2] for row in actual}) == len(actual) >= int(recall * len(expected))
    )
    assert [row[2] for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual], abs=1e-12
    )


def test_similar_listings_have_high_recall_and_no_false_positives(panel):
    assert_finds_similar_pairs(
        twin_listings(panel), compute_expected_similar_pairs(panel), recall=0.98
    )


def test_finds_similar_listings_near_threshold_in_skewed_lsh_bucket(spark):
    rng = np.random.default_rng(3)
    base_returns = rng.normal(0, 0.02, 80)
    returns = [
        *(base_returns + rng.normal(0, 0.0029, (50, 80))),
        *[base_returns] * 10,
        *rng.normal(0, 0.02, (120, 80)),
    ]
    returns += returns[:3] + returns[-1:]
    rows = [
        (f"T{ticker}", day(number), float(price), 1.0)
        for ticker, series in enumerate([*returns, np.zeros(80)])
        for number, price in enumerate(100 * np.cumprod(1 + series))
    ]
    panel = create_dataframe(spark, MARKET_DATA, rows)
    expected = compute_expected_similar_pairs(panel)
    assert sum(cosine < 0.983 for cosine in expected.values()) > 200
    assert_finds_similar_pairs(twin_listings(panel, tile_size=7), expected, recall=0.98)


def test_lsh_bits_per_band_grow_with_ticker_count_and_preserve_recall():
    small = choose_lsh_params(2_000, 0.98)
    large = choose_lsh_params(10**10, 0.98)
    assert small.bits < large.bits
    for bands, bits, _ in (small, large):
        assert (1 - (1 - np.arccos(0.98) / np.pi) ** bits) ** bands <= 0.001


def test_multi_pass_peer_search_matches_reference_sql(spark, odd_dir):
    peers = member_peers(read_panel(spark, odd_dir), members_per_pass=40)
    assert_tables_equal(
        peers.toArrow(), run_sql(odd_dir, build_reference_sql("member_peers"))
    )


def test_correlation_is_nan_for_series_constant_on_shared_dates():
    member_returns = np.array([[0.01, 0.03, 0.02, np.nan]])
    near_constant = [0.5 + 1e-9, 0.5 + 3e-9, 0.5 + 2e-9, 0.0]
    candidate_returns = np.array(
        [[0.1, 0.1, 0.1, 0.7], [0.0, 0.0, 0.0, 0.7], near_constant, [1, 2, np.nan, 3]]
    )
    shared_days, correlations = compute_pairwise_correlations(
        member_returns, candidate_returns, min_days=3
    )
    assert shared_days.tolist() == [[3, 3, 3, 2]]
    np.testing.assert_allclose(correlations, [[np.nan, np.nan, 1, np.nan]], atol=1e-9)


@pytest.mark.parametrize("one_pass_dates", [1000, 10])
def test_factor_loadings_match_full_svd(panel, one_pass_dates):
    matrix = compute_expected_returns(panel, 60).clip(-0.2, 0.2).fillna(0).T
    _, singular_values, factors = np.linalg.svd(matrix, full_matrices=False)
    result = return_factors(panel, one_pass_dates=one_pass_dates).toPandas()
    assert len(result) == 3 * len(matrix)
    for factor_no, rows in result.groupby("factor_no"):
        factor = factors[factor_no - 1] * np.sign(max(factors[factor_no - 1], key=abs))
        np.testing.assert_allclose(
            rows.loading, matrix.loc[rows.ticker] @ factor, atol=1e-9
        )
        np.testing.assert_allclose(
            rows.explained_share,
            singular_values[factor_no - 1] ** 2 / (singular_values**2).sum(),
            atol=1e-9,
        )


def test_clustering_converges_with_low_within_cluster_variance(panel):
    result = ticker_clusters(panel).toPandas().set_index("ticker").sort_index()
    returns = compute_expected_returns(panel, 20).clip(-0.2, 0.2)
    caps = pivot_by_date(panel, "market_cap")
    log_caps = np.log(caps.where(caps > 0).mean())
    features = (
        pd.concat([returns.mean(), returns.std(ddof=0), log_caps], axis=1)
        .dropna()
        .sort_index()
    )
    assert list(result.index) == list(features.index)
    np.testing.assert_allclose(result[list(CLUSTER_FEATURES)], features, atol=1e-10)

    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(result.cluster_id).mean()
    distances = pd.DataFrame(
        {
            cluster: ((points - centroid) ** 2).sum(axis=1)
            for cluster, centroid in centroids.iterrows()
        }
    )
    assert set(centroids.index) == set(range(8))
    assert (
        (points - centroids.loc[result.cluster_id].to_numpy()) ** 2
    ).sum().sum() <= 0.5 * (points**2).sum().sum()
    assert (distances.idxmin(axis=1) == result.cluster_id).mean() >= 0.98


@pytest.mark.parametrize("tickers", ["A", "ABC"])
def test_identical_tickers_share_a_cluster(spark, tickers):
    panel = create_dataframe(
        spark,
        MARKET_DATA,
        [(ticker, day(number), 5.0, 7.0) for ticker in tickers for number in range(25)],
    )
    clusters = collect_sorted_rows(ticker_clusters(panel), "cluster_id")
    assert len(clusters) == len(tickers) and len(set(clusters)) == 1


def test_removal_risk_has_correct_labels_and_valid_probabilities(spark, odd_dir):
    members = (
        run_sql(odd_dir, build_reference_sql("daily_composition"))
        .to_pandas()
        .groupby("trade_date")
        .ticker.apply(set)
    )

    def compute_removal_label(ticker: str, future_members: pd.Series) -> bool | None:
        return (
            any(ticker not in daily_members for daily_members in future_members)
            if len(future_members) == 5
            else None
        )

    expected = [
        (trade_date, ticker, compute_removal_label(ticker, members.iloc[n + 1 : n + 6]))
        for n, trade_date in enumerate(members.index)
        for ticker in sorted(members[trade_date])
        if trade_date >= MAY
    ]
    result = collect_sorted_rows(predict_removal_risk(read_panel(spark, odd_dir), MAY))
    assert [row[:3] for row in result] == expected
    assert all(0 <= row[3] <= 1 for row in result)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_removal_risk_has_high_auc_on_held_out_data(spark, scale):
    panel = read_panel(spark, sample_dir(scale))
    has_cap = pivot_by_date(panel, "market_cap") > 0
    has_cap_through_horizon = (
        sum(has_cap.shift(-n, fill_value=False).astype(int) for n in range(1, 6)) == 5
    ).stack()
    result = (
        predict_removal_risk(panel, MAY).toPandas().set_index(["trade_date", "ticker"])
    )
    result = result[has_cap_through_horizon.loc[result.index]]
    is_removed = result.leaves.astype(bool)
    auc = (result.risk.rank()[is_removed].mean() - (is_removed.sum() + 1) / 2) / (
        ~is_removed
    ).sum()
    assert is_removed.sum() >= 20 and auc >= 0.9


def test_removal_risk_has_no_lookahead_bias(spark):
    panel = read_panel(spark, sample_dir("sf0.01"))
    with_future, without_future = (
        collect_sorted_rows(
            predict_removal_risk(df, MAY).where(F.col("trade_date") == MAY),
            "ticker",
            "risk",
        )
        for df in (panel, panel.where(F.col("trade_date") <= MAY))
    )
    assert dict(with_future) == pytest.approx(dict(without_future), abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_volatility_forecast_beats_naive_baselines_without_lookahead_bias(spark, scale):
    panel = read_panel(spark, sample_dir(scale))
    returns = compute_expected_returns(panel)
    returns_by_month = returns.groupby(
        [trade_date.month for trade_date in returns.index]
    )
    volatility = (
        returns_by_month.std(ddof=0)
        .where(returns_by_month.count() >= 10)
        .T.dropna(subset=5)
    )
    result = (
        volatility_forecast(panel, JUNE).toPandas().set_index("ticker").sort_index()
    )
    assert list(result.index) == list(volatility.index)
    np.testing.assert_allclose(
        result[["previous_volatility", "actual_volatility"]],
        volatility[[5, 6]],
        atol=1e-10,
    )

    def mean_absolute_error(forecast) -> float:
        return (result.actual_volatility - forecast).abs().mean()

    assert mean_absolute_error(result.predicted_volatility) < mean_absolute_error(
        result.previous_volatility.median()
    )
    assert mean_absolute_error(result.predicted_volatility) < mean_absolute_error(
        result.previous_volatility
    )
    without_future = volatility_forecast(panel.where(F.col("trade_date") < JUNE), JUNE)
    assert dict(
        collect_sorted_rows(without_future, "ticker", "predicted_volatility")
    ) == pytest.approx(dict(result.predicted_volatility))


def test_volatility_forecast_is_finite_for_edge_cases_and_constant_prices(
    spark, odd_dir
):
    constant_price_rows = [
        (f"T{ticker}", day(number), 5.0, 1.0)
        for ticker in range(9)
        for number in range(1, 152)
    ]
    for panel in (
        read_panel(spark, odd_dir),
        create_dataframe(spark, MARKET_DATA, constant_price_rows),
    ):
        forecasts = volatility_forecast(panel, JUNE).toPandas().predicted_volatility
        assert len(forecasts) and forecasts.between(0, 1).all()


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", 0.2), ("sf0.1", 0.45)])
def test_sector_imputation_beats_majority_class_baseline_on_held_out_data(
    spark, scale, margin
):
    result = impute_sectors(
        read_landed(spark, sample_dir(scale), COMPANY_SNAPSHOTS)
    ).toPandas()
    train = result[result.fold == "train"]
    test = result[result.fold == "test"]
    assert result.ticker.is_unique and set(result.predicted_sector) <= set(
        train.known_sector
    )
    baseline = (test.known_sector == train.known_sector.mode()[0]).mean()
    assert (test.known_sector == test.predicted_sector).mean() >= baseline + margin


def test_sector_imputation_uses_full_casefolded_text_and_only_training_labels(spark):
    # The descriptions are synthetic.
    descriptions = [
        (1, "OIL", "Energy", "drills wells"),
        (2, "BANK", "Roads", "an outdated text"),
        (3, "BANK", "Finance", "lends on the Straße"),
        (4, "BANK", "Roads", ""),
        (5, "HELD", "Secret", "DRILLS"),
        (6, "LONG", "", "filler " * 20_000 + "STRASSE"),
        (7, "SIGNS", None, "?!"),
    ]
    snapshots = create_dataframe(
        spark,
        COMPANY_SNAPSHOTS,
        [
            (
                fetch_id,
                ticker,
                day(1),
                utc_timestamp(1),
                json.dumps({"sector": sector, "longBusinessSummary": text}),
            )
            for fetch_id, ticker, sector, text in descriptions * 2
        ],
    )
    *result, punctuation_row = collect_sorted_rows(impute_sectors(snapshots))
    assert result == [
        ("BANK", "train", "Finance", "Finance"),
        ("HELD", "test", "Secret", "Energy"),
        ("LONG", "unlabelled", None, "Finance"),
        ("OIL", "train", "Energy", "Energy"),
    ]
    assert punctuation_row[3] in ("Energy", "Finance")
    assert collect_sorted_rows(impute_sectors(snapshots.where("fetch_id = 5"))) == [
        ("HELD", "test", "Secret", None)
    ]


@pytest.mark.parametrize(
    "sizes", [[15] * 120, [5] * 501, [4960, 40]], ids=["120", "501", "rare"]
)
def test_sector_imputation_handles_many_classes_and_class_imbalance(spark, sizes):
    # The descriptions are synthetic.
    sectors = [f"S{sector}" for sector, size in enumerate(sizes) for _ in range(size)]
    texts = [
        f"Firm{n} is a company that sells {sector}ware and {sector}kits"
        for n, sector in enumerate(sectors)
    ]
    snapshots = [
        (
            number,
            f"T{number}",
            day(1),
            utc_timestamp(1),
            json.dumps({"sector": sector, "longBusinessSummary": texts[number]}),
        )
        for number, sector in enumerate(sectors)
    ]
    result = impute_sectors(
        create_dataframe(spark, COMPANY_SNAPSHOTS, snapshots)
    ).toPandas()
    assert (
        len(result) == len(sectors)
        and (result.known_sector == result.predicted_sector).all()
    )


def test_volatility_model_fits_single_training_example(spark):
    price_ratio_by_month = {4: 1.01, 5: 1.05}
    panel = [
        ("A", day(number), price_ratio_by_month[day(number).month] ** (number % 2), 1.0)
        for number in range(92, 153)
    ]
    ((_, may_volatility, _, forecast),) = collect_sorted_rows(
        volatility_forecast(create_dataframe(spark, MARKET_DATA, panel), JUNE)
    )
    assert forecast == pytest.approx(may_volatility)
