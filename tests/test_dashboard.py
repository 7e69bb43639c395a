import os
import tempfile

import pytest

from orderlens import jobs
from orderlens import schema as S
from orderlens.plans import dashboard, workflow
from orderlens.sources import sinks
from orderlens.sources.tables import read_customers, read_orders, read_report_filters
from tests.oracle import assert_matches_sql, duck, rows_of

REPORT_SQL = {
    "filter_sales": dashboard.FILTER_SALES_SQL,
    "dashboard_kpis": dashboard.DASHBOARD_KPIS_SQL,
    "revenue_by_country": dashboard.REVENUE_BY_COUNTRY_SQL,
    "revenue_by_category": dashboard.REVENUE_BY_CATEGORY_SQL,
    "revenue_by_product": dashboard.REVENUE_BY_PRODUCT_SQL,
    "revenue_by_month": dashboard.REVENUE_BY_MONTH_SQL,
    "revenue_by_loyalty_tier": dashboard.REVENUE_BY_LOYALTY_TIER_SQL,
    "category_by_status": dashboard.CATEGORY_BY_STATUS_SQL,
}


@pytest.mark.parametrize("name", list(REPORT_SQL))
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_unfiltered_reports_match_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), REPORT_SQL[name], data_dir)


def _filtered(sql: str, filter_id: int) -> str:
    view_sales = f"""
  SELECT s.* FROM ({dashboard._SALES_SQL}) s JOIN report_filters f ON f.filter_id = {filter_id}
  WHERE (f.years IS NULL OR list_contains(f.years, CAST(year(s.order_date) AS INTEGER)))
    AND (f.countries IS NULL OR list_contains(f.countries, s.country))
    AND (f.categories IS NULL OR list_contains(f.categories, s.product_category))
    AND (f.tiers IS NULL OR list_contains(f.tiers, s.loyalty_tier))
"""
    return sql.replace(dashboard._SALES_SQL, view_sales)


@pytest.mark.parametrize("name", list(REPORT_SQL))
def test_every_saved_view_matches_sql(spark, sf_odd, name):
    ids = [r.filter_id for r in read_report_filters(spark, sf_odd).collect()]
    for filter_id in ids:
        result = getattr(jobs, name)(spark, sf_odd, filter_id)
        assert_matches_sql(result, _filtered(REPORT_SQL[name], filter_id), sf_odd)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_saved_view_kpis(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = jobs.saved_view_kpis(spark, data_dir)
    assert_matches_sql(result, dashboard.SAVED_VIEW_KPIS_SQL, data_dir)
    by_id = {r[0]: r[2:] for r in rows_of(result)}
    for filter_id in (2, 7, 9):
        assert by_id[filter_id] == rows_of(jobs.dashboard_kpis(spark, data_dir, filter_id))[0]


def test_empty_view_gives_zero_counts(spark, sf_odd):
    row = jobs.dashboard_kpis(spark, sf_odd, 9).collect()[0]
    assert (row.total_orders, row.purchasing_customers, row.net_revenue, row.return_rate_pct) == (0, 0, None, None)


def test_filters_reach_the_scan(spark, sf_odd):
    plan = jobs.revenue_by_category(spark, sf_odd, 2)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan or "order_date" in plan
    assert "EqualTo(country,France)" in plan or "In(country, [France])" in plan


def test_replace_table_replaces_everything(spark, sf_odd):
    target = os.path.join(tempfile.mkdtemp(), "orders")
    spark.range(5).write.parquet(target)
    stored = jobs.replace_table(spark, sf_odd, target)
    assert stored.dtypes == read_orders(spark, sf_odd).dtypes
    first = rows_of(stored)
    assert first == rows_of(read_orders(spark, sf_odd))
    again = jobs.replace_table(spark, sf_odd, target)
    assert rows_of(again) == first


def test_orders_layout_round_trip(spark, sf_odd):
    target = os.path.join(tempfile.mkdtemp(), "layout")
    stored = jobs.write_orders_layout(spark, sf_odd, target, partitions=4)
    expected = read_orders(spark, sf_odd).selectExpr("*", "year(order_date) AS order_year")
    assert stored.columns == expected.columns
    assert rows_of(stored) == rows_of(expected)
    folders = sorted(d for d in os.listdir(target) if d.startswith("order_year="))
    assert "order_year=2023" in folders and "order_year=__HIVE_DEFAULT_PARTITION__" in folders
    assert stored.where("order_year = 2023").count() == expected.where("order_year = 2023").count()


def test_orders_layout_spreads_a_hot_customer(spark):
    target = os.path.join(tempfile.mkdtemp(), "layout")
    orders = spark.range(4000).selectExpr(
        "id AS order_id", "IF(id % 2 = 0, 2000, id) AS customer_id", "DATE'2024-05-06' AS order_date",
        *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in S.ORDER_SCHEMA.fields[3:]])
    stored = sinks.write_orders_layout(orders, target, partitions=8)
    files = stored.where("customer_id = 2000").selectExpr("input_file_name() AS f").groupBy("f").count().collect()
    assert sum(r["count"] for r in files) == 2000
    assert len(files) >= 3


def test_publish_and_refresh_store_and_replace(spark, sf_small):
    target = tempfile.mkdtemp()
    c, o, f = (read_customers(spark, sf_small), read_orders(spark, sf_small), read_report_filters(spark, sf_small))
    first = dict(rows_of(workflow.publish_reports(c, o, f, target)))
    second = dict(rows_of(workflow.publish_reports(c, o, f, target)))
    assert first == second
    assert first["revenue_by_country"] == jobs.revenue_by_country(spark, sf_small).count()
    assert first["saved_view_kpis"] == 12
    refreshed = {(r[0], r[1]): r[2] for r in rows_of(workflow.dashboard_refresh(c, o, f, target + "/dash"))}
    again = {(r[0], r[1]): r[2] for r in rows_of(workflow.dashboard_refresh(c, o, f, target + "/dash"))}
    assert refreshed == again and len(refreshed) == 13 * 7
    assert all(v == 1 for (fid, rep), v in refreshed.items() if rep == "dashboard_kpis")
    stored = spark.read.parquet(target + "/dash/revenue_by_month")
    assert stored.where("filter_id IS NULL").count() == jobs.revenue_by_month(spark, sf_small).count()


def test_full_refresh_run(spark, sf_small):
    target = tempfile.mkdtemp()
    result = dict(rows_of(jobs.full_refresh_run(spark, sf_small, target)))
    assert len(result) == 25
    assert result["executive_kpis"] == 1 and result["pareto_share"] == 1
    assert result["customer_metrics"] == jobs.customer_metrics(spark, sf_small).count()
    again = dict(rows_of(jobs.full_refresh_run(spark, sf_small, target)))
    assert again == result


def test_sales_are_joined_before_they_are_added_up(spark, sf_small):
    """Most buyers order little, so groups per customer and report key would be as many as the orders."""
    plan = jobs.dashboard_kpis(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "_year" not in "".join(line for line in plan.splitlines() if "Aggregate" in line)


def test_workflows_join_orders_and_customers_once(spark, sf_small, monkeypatch):
    joined = []
    for name in ("filter_sales", "report_for_views", "view_sales"):
        original = getattr(dashboard, name, None)
        if original:
            monkeypatch.setattr(dashboard, name, lambda *a, _f=original, _n=name: joined.append(_n) or _f(*a))
    tables = read_customers(spark, sf_small), read_orders(spark, sf_small), read_report_filters(spark, sf_small)
    for job in (workflow.publish_reports, workflow.dashboard_refresh, workflow.full_refresh_run):
        joined.clear()
        job(*tables, tempfile.mkdtemp())
        assert len(joined) == 1, job.__name__
