import datetime as dt
from decimal import Decimal

import pytest

from orderlens import jobs
from orderlens.operators.ranking import GlobalOrder, SortItem
from orderlens.plans import customers
from orderlens.sources.tables import read_customers, read_orders
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (jobs.customer_metrics, customers.CUSTOMER_METRICS_SQL),
    (jobs.retention_by_segment, customers.RETENTION_BY_SEGMENT_SQL),
    (jobs.rfm_segments, customers.RFM_SEGMENTS_SQL),
    (jobs.category_affinity, customers.CATEGORY_AFFINITY_SQL),
    (jobs.category_pair_lift, customers.CATEGORY_PAIR_LIFT_SQL),
    (jobs.customer_revenue_curve, customers.CUSTOMER_REVENUE_CURVE_SQL),
    (jobs.pareto_share, customers.PARETO_SHARE_SQL),
    (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    (jobs.repeat_purchase_intervals, customers.REPEAT_PURCHASE_INTERVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("rows_per_bucket", [13, 250])
def test_many_bucket_rankings_equal_single_window(spark, sf_odd, rows_per_bucket):
    c, o = read_customers(spark, sf_odd), read_orders(spark, sf_odd)
    assert_matches_sql(customers.rfm_segments(c, o, rows_per_bucket=rows_per_bucket), customers.RFM_SEGMENTS_SQL, sf_odd)
    assert_matches_sql(
        customers.customer_revenue_curve(o, rows_per_bucket=rows_per_bucket),
        customers.CUSTOMER_REVENUE_CURVE_SQL,
        sf_odd,
    )


ORDER_DDL = (
    "order_id long, customer_id long, order_date date, product_category string, total_amount decimal(12,2)"
)


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_DDL)


def test_hot_tie_spanning_buckets_shares_one_running_total(spark):
    # 300 buyers with equal revenue around a few distinct ones, split over many buckets.
    rows = [(i, i, dt.date(2024, 1, 1), "X", Decimal("10.00")) for i in range(1, 301)]
    rows += [(1000, 1000, dt.date(2024, 1, 1), "X", Decimal("50.00")), (1001, 1001, None, "X", Decimal("1.00"))]
    curve = customers.customer_revenue_curve(_orders(spark, rows), rows_per_bucket=7)
    got = {r.customer_id: r for r in curve.collect()}
    assert got[1000].cumulative_revenue == Decimal("50.00")
    assert {got[i].cumulative_revenue for i in range(1, 301)} == {Decimal("3050.00")}
    assert got[1001].cumulative_revenue == Decimal("3051.00")
    assert sorted(r.customer_rank for r in got.values()) == list(range(1, 303))
    assert [got[i].customer_rank for i in (1000, 1, 2, 300, 1001)] == [1, 2, 3, 301, 302]


@pytest.mark.parametrize(
    "revenues,expected",
    [
        (["50", "30", "15", "5"], Decimal("50.000000")),
        (["20", "20", "20", "20", "20"], Decimal("20.000000")),
        (["799999.96", "200000.04"], Decimal("100.000000")),
    ],
)
def test_pareto_hand_worked(spark, revenues, expected):
    rows = [(i, i, dt.date(2024, 1, 1), "X", Decimal(v)) for i, v in enumerate(revenues, 1)]
    got = customers.pareto_share(_orders(spark, rows)).collect()[0][0]
    assert got == expected


def test_pareto_empty_is_null(spark):
    assert customers.pareto_share(_orders(spark, [])).collect()[0][0] is None


CUSTOMER_DDL = "customer_id long, loyalty_tier string, acquisition_channel string, preferred_device string"


def test_rfm_five_segments_and_null_spend(spark):
    as_of = dt.date(2026, 1, 1)
    people = spark.createDataFrame([(i, "Gold", "Email", "Mobile") for i in range(1, 9)], CUSTOMER_DDL)
    plan = {1: (1, 7, 700), 2: (2, 2, 100), 3: (3, 6, 600), 4: (4, 1, 50), 5: (50, 5, 500), 6: (60, 4, 400),
            7: (70, 3, 300)}
    rows, oid = [], 0
    for cid, (recency, n, spend) in plan.items():
        for k in range(n):
            oid += 1
            day = as_of - dt.timedelta(days=recency + k)
            rows.append((oid, cid, day, "X", Decimal(spend) / n if k else Decimal(spend) - Decimal(spend) / n * (n - 1)))
    result = customers.rfm_segments(people, _orders(spark, rows), as_of).collect()
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score, r.rfm_segment) for r in result}
    assert got == {
        1: (4, 4, 4, "Champions"),
        2: (4, 2, 1, "Loyal"),
        3: (3, 4, 3, "Champions"),
        4: (3, 1, 1, "Developing"),
        5: (2, 3, 3, "At Risk"),
        6: (2, 3, 2, "At Risk"),
        7: (1, 2, 2, "Developing"),
        8: (1, 1, 4, "Inactive"),
    }


def test_customer_360_one_row_per_customer(spark, sf_odd):
    result = jobs.customer_360(spark, sf_odd)
    ids = [r.customer_id for r in result.select("customer_id").collect()]
    assert len(ids) == len(set(ids)) == read_customers(spark, sf_odd).select("customer_id").distinct().count()
    metrics = {r.customer_id: r for r in result.collect()}
    top = rows_of(
        read_orders(spark, sf_odd).distinct().where("customer_id = 1 AND product_category IS NOT NULL")
        .groupBy("product_category").sum("total_amount").orderBy("sum(total_amount)", ascending=False).limit(1)
    )
    assert metrics[1].top_category == top[0][0]


def test_global_order_has_no_range_limit(spark):
    values = spark.range(3000).selectExpr("id", "cast(id * 7919 % 1000 as long) AS v").repartition(5)
    ranking = GlobalOrder(values, [SortItem("v", descending=True), SortItem("id")], rows_per_bucket=5)
    assert ranking.ordered.select("_bucket").distinct().count() > 500
    want = sorted((-(i * 7919 % 1000), i) for i in range(3000))
    got = sorted(ranking.row_number("rank").collect(), key=lambda r: r["rank"])
    assert [(-r["v"], r["id"]) for r in got] == want and [r["rank"] for r in got] == list(range(1, 3001))
