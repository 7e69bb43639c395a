import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pytest

from orderlens import jobs
from orderlens.plans import estimates, sales
from orderlens.sources.tables import read_orders
from tests.oracle import duck

FOLDERS = ["sf_small", "sf_odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(
        duck(data_dir)
        .sql(
            "SELECT date_trunc('month', order_date)::DATE, count(DISTINCT customer_id) FROM shop_orders "
            "WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    got = {r.month: r.buyers_estimate for r in jobs.approx_distinct_buyers_monthly(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_distinct_buyers_large_month_and_repeats(spark):
    # Made-up orders: 20 000 distinct buyers in one month, each row repeated,
    # and a month whose only rows lack a customer.
    ids = spark.range(20_000).selectExpr("id AS customer_id", "DATE'2024-03-05' AS order_date")
    rows = ids.unionByName(ids).unionByName(
        spark.createDataFrame([(None, dt.date(2024, 4, 1))], "customer_id long, order_date date")
    )
    got = estimates.approx_distinct_buyers_monthly(rows).collect()
    assert [r.month for r in got] == [dt.date(2024, 3, 1)]
    assert abs(got[0].buyers_estimate - 20_000) <= 0.05 * 20_000


def _lower_quantile(values, q):
    rank = min(max(math.ceil(q * len(values)), 1), len(values))
    return values[rank - 1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_one_percent_of_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    totals = {}
    for category, total in duck(data_dir).sql(
        "SELECT product_category, total_amount FROM shop_orders WHERE total_amount IS NOT NULL"
    ).fetchall():
        totals.setdefault(category, []).append(total)
    got = {r.product_category: r for r in jobs.approx_order_value_quantiles(spark, data_dir).collect()}
    assert set(got) == set(totals)
    for category, values in totals.items():
        values.sort()
        row = got[category]
        assert row.orders == len(values)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            assert _lower_quantile(values, q - 0.01) <= value <= _lower_quantile(values, q + 0.01), (category, q)


def _exact_products(data_dir):
    rows = duck(data_dir).sql("SELECT product_category, product_name FROM shop_orders").fetchall()
    return Counter(rows), len(rows)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("share", [0.01, 0.002])
def test_top_products_bounds(spark, request, folder, share):
    data_dir = request.getfixturevalue(folder)
    counts, n = _exact_products(data_dir)
    got = {(r.product_category, r.product_name): r.rows_estimate
           for r in jobs.approx_top_products(spark, data_dir, share).collect()}
    for product, count in counts.items():
        if count >= share * n:
            assert product in got
        if count < 0.9 * share * n:
            assert product not in got
    for product, estimate in got.items():
        assert abs(estimate - counts[product]) <= 0.001 * n


def test_top_products_threshold_is_inclusive_and_null_is_a_product(spark):
    rows = [("A", "a")] * 10 + [(None, None)] * 10 + [("B", "b")] * 9 + [("C", "c")] * 71
    df = spark.createDataFrame(rows, "product_category string, product_name string")
    got = {(r.product_category, r.product_name): r.rows_estimate for r in estimates.approx_top_products(df, 0.1).collect()}
    assert got == {("A", "a"): 10, (None, None): 10, ("C", "c"): 71}


def test_sampled_kpis_are_reproducible_and_whole_at_fraction_one(spark, sf_odd):
    orders = read_orders(spark, sf_odd)
    first = estimates.sampled_executive_kpis(orders, 0.3, seed=5).collect()
    assert first == estimates.sampled_executive_kpis(orders, 0.3, seed=5).collect()
    whole = estimates.sampled_executive_kpis(orders, 1.0, seed=5).first()
    exact = sales.executive_kpis(orders).first()
    assert whole.total_orders == exact.total_orders
    assert whole.purchasing_customers == exact.purchasing_customers
    assert Decimal(str(round(whole.net_revenue, 2))) == exact.net_revenue
    assert abs(whole.average_order_value - float(exact.average_order_value)) <= 0.005
    assert abs(whole.return_rate_pct - float(exact.return_rate_pct)) <= 0.005
    assert abs(whole.cancellation_rate_pct - float(exact.cancellation_rate_pct)) <= 0.005


def test_sampled_kpis_scale_totals(spark):
    # Made-up table: 200 000 orders of 2.00, every tenth one returned.
    orders = spark.range(200_000).selectExpr(
        "id AS order_id", "id % 5000 AS customer_id", "CAST(2.00 AS DECIMAL(12,2)) AS total_amount",
        "CASE WHEN id % 10 = 0 THEN 'Returned' ELSE 'Delivered' END AS order_status",
    )
    row = estimates.sampled_executive_kpis(orders, 0.05, seed=3).first()
    assert abs(row.total_orders - 200_000) <= 0.05 * 200_000
    assert abs(row.net_revenue - 400_000) <= 0.05 * 400_000
    assert row.average_order_value == pytest.approx(2.0)
    assert abs(row.return_rate_pct - 10.0) <= 1.0
    assert row.cancellation_rate_pct == 0.0
    assert row.purchasing_customers <= 5000


def test_sampled_kpis_reject_bad_fraction(spark, sf_small):
    with pytest.raises(ValueError):
        jobs.sampled_executive_kpis(spark, sf_small, fraction=0.0)
