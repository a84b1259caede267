"""Estimates match the exact results within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from namesieve.plans.reports import estimates
from tests.support import select, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write enough distinct keys and prices to exceed every sketch's capacity and force sampling."""
    rng = random.Random(10)
    rows = [
        {
            "strain": f"Lot {i if i % 3 else int(rng.paretovariate(0.7))}",
            "price_cents": rng.randint(1, 10**6),
            "loaded_at": datetime(2025, rng.randint(1, 4), 1),
        }
        for i in range(150_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), retail=rows, master_strain_list=["7"]
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_key_counts(spark, data_dir):
    query = """SELECT date_trunc('month', loaded_at)::DATE, list(strain) FROM listings
        WHERE strain IS NOT NULL AND loaded_at IS NOT NULL GROUP BY ALL"""
    monthly_estimates = sorted(estimates.approx_key_counts(spark, data_dir).collect())
    cumulative_keys = set()
    for row, (month, keys) in zip(
        monthly_estimates, sorted(select(data_dir, query)), strict=True
    ):
        cumulative_keys.update(keys)
        assert (row.load_month, row.n_rows) == (month, len(keys))
        assert row.est_keys == pytest.approx(len(set(keys)), rel=0.03)
        assert row.est_keys_to_date == pytest.approx(len(cumulative_keys), rel=0.03)


def test_frequent_keys(spark, data_dir):
    query = (
        "SELECT strain, count(*) FROM source_rows WHERE strain IS NOT NULL GROUP BY ALL"
    )
    exact = dict(select(data_dir, query))
    total = sum(exact.values())
    estimated = dict(estimates.approx_frequent_keys(spark, data_dir).collect())
    assert estimated.keys() >= {
        key for key, count in exact.items() if count >= total / 500
    }
    for key, estimate in estimated.items():
        assert exact[key] >= total / 1000
        assert abs(estimate - exact[key]) <= total / 1000


def test_match_rate(spark, data_dir):
    query = """SELECT source, count(strain), avg((strain NOT IN (FROM unmatched))::INT)
            FILTER (strain IS NOT NULL)
        FROM sources
        LEFT JOIN (SELECT DISTINCT source, strain FROM source_rows JOIN pending USING (strain))
            USING (source)
        GROUP BY ALL"""
    estimated = sorted(estimates.approx_match_rate(spark, data_dir).collect())
    exact = sorted(select(data_dir, query))
    for row, (source, n_pending, rate) in zip(estimated, exact, strict=True):
        assert tuple(row) == (source, n_pending, pytest.approx(rate, abs=0.01))


def test_term_prices(spark, data_dir):
    query = """SELECT master_strain, category, list(price_cents ORDER BY price_cents)
        FROM listings JOIN matches USING (strain) WHERE price_cents > 0 GROUP BY ALL"""
    exact = {
        (term, category): prices for term, category, prices in select(data_dir, query)
    }
    estimated = estimates.approx_term_prices(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for term, category, n_prices, *quartiles in estimated:
        prices = exact[term, category]
        assert n_prices == len(prices)
        for quantile, price in zip((0.25, 0.5, 0.75), quartiles):
            assert price in prices
            assert bisect_left(prices, price) / n_prices <= quantile + 0.005
            assert bisect_right(prices, price) / n_prices >= quantile - 0.005
