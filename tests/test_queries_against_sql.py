"""Test the catalog queries against their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from indexloom.plans.catalog import discover_queries, build_reference_sql
from tests.odd_market import write_tables
from tests.support import run_sql, sample_dir

QUERIES = discover_queries()

# These queries have no unique correct result; test_models and test_sketches verify their guarantees instead.
QUERIES_WITHOUT_SQL = {
    "approx_cap_breakpoints",
    "approx_ticker_coverage",
    "heavy_quote_tickers",
    "removal_risk_model",
    "return_factors",
    "sector_imputation",
    "ticker_clusters",
    "twin_listings",
    "volatility_forecast",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, odd_dir, tmp_path_factory) -> str:
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty_market"))
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because planning dominates on small tables."""

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "report_index_performance",
        "report_daily_composition",
        "report_composition_changes",
    ],
)
def test_report_row_order_matches_reference_sql(spark, odd_dir, name):
    assert (
        QUERIES[name](spark, odd_dir).toArrow().to_pylist()
        == run_sql(odd_dir, build_reference_sql(name)).to_pylist()
    )
