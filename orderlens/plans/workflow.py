"""End-to-end workflows: refresh the stored tables, compute every report and
publish the results as plain Parquet tables any reporting tool can read."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schema as S
from orderlens.plans import customers as cust
from orderlens.plans import dashboard, quality, sales
from orderlens.sources.sinks import replace_table, write_report
from orderlens.storage import store_columns


REPORT_WRITERS = 4


def write_reports(reports: dict[str, DataFrame], folder: str, writers: int = REPORT_WRITERS) -> dict[str, int]:
    """Write each report to ``folder/<name>`` and return the rows stored per
    report. The reports are independent jobs, each small next to the
    cluster, so they are submitted from ``writers`` threads at once and share
    the executors instead of queueing one after another."""
    with ThreadPoolExecutor(max_workers=writers) as pool:
        pending = {name: pool.submit(write_report, df, f"{folder}/{name}") for name, df in reports.items()}
        return {name: job.result() for name, job in pending.items()}


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "report string, row_count bigint")


def write_dashboard(customers: DataFrame, orders: DataFrame, target: str) -> tuple[dict[str, int], DataFrame]:
    """Write ``filter_sales`` without a filter to ``target`` and return its row
    count with the stored table, which the other unfiltered reports read instead
    of joining orders and customers again."""
    counts = write_reports({"filter_sales": dashboard.filter_sales(customers, orders)}, target)
    return counts, customers.sparkSession.read.parquet(f"{target}/filter_sales")


def unfiltered_reports(sales: DataFrame) -> dict[str, DataFrame]:
    view = [dashboard.View()]
    return {name: dashboard.report_from_sales(sales, view, name).drop("filter_id") for name in dashboard.REPORTS}


def publish_reports(customers: DataFrame, orders: DataFrame, filters: DataFrame, target: str) -> DataFrame:
    """Write each dashboard dataset to ``target/<report>``, replacing earlier
    copies; one row per report with the number of rows written."""
    counts, sales = write_dashboard(customers, orders, target)
    reports = unfiltered_reports(sales)
    reports["saved_view_kpis"] = dashboard.named_view_kpis(sales, dashboard.read_views(filters))
    return _counts_frame(customers.sparkSession, counts | write_reports(reports, target))


def dashboard_refresh(customers: DataFrame, orders: DataFrame, filters: DataFrame, target: str) -> DataFrame:
    """Recompute every dashboard report for every saved view and for no filter
    (filter_id null), store each report's rows tagged with filter_id under
    ``target/<report>`` (replacing earlier runs), and count the stored rows
    per (filter_id, report)."""
    spark = customers.sparkSession
    views = [dashboard.View()] + dashboard.read_views(filters)
    every = dashboard.view_frame(spark, views).select("filter_id")
    sales = store_columns(dashboard.view_sales(customers, orders, views), "view_sales")
    write_reports({name: dashboard.report_from_sales(sales, views, name) for name in dashboard.REPORTS}, target)
    results = []
    for name in dashboard.REPORTS:
        stored = spark.read.parquet(f"{target}/{name}").groupBy("filter_id").agg(F.count(F.lit(1)).alias("_n"))
        results.append(
            every.join(stored, every["filter_id"].eqNullSafe(stored["filter_id"]), "left").select(
                every["filter_id"], F.lit(name).alias("report"), F.coalesce(stored["_n"], F.lit(0)).alias("row_count")
            )
        )
    out = results[0]
    for df in results[1:]:
        out = out.unionByName(df)
    return out


def analyses(customers: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    return {
        "row_counts": quality.row_counts(customers, orders),
        "quality_profile": quality.quality_profile(orders),
        "financial_consistency": quality.financial_consistency(orders),
        "executive_kpis": sales.executive_kpis(orders),
        "monthly_revenue_trend": sales.monthly_revenue_trend(orders),
        "product_performance": sales.product_performance(orders),
        "category_yoy_growth": sales.category_yoy_growth(orders),
        "customer_metrics": cust.customer_metrics(customers, orders),
        "retention_by_segment": cust.retention_by_segment(customers, orders),
        "rfm_segments": cust.rfm_segments(customers, orders),
        "order_experience": sales.order_experience(orders),
        "discount_bands": sales.discount_bands(orders),
        "coupon_performance": sales.coupon_performance(orders),
        "seasonal_demand": sales.seasonal_demand(customers, orders),
        "category_affinity": cust.category_affinity(orders),
        "customer_revenue_curve": cust.customer_revenue_curve(orders),
        "pareto_share": cust.pareto_share(orders),
    }


def full_refresh_run(customers: DataFrame, orders: DataFrame, filters: DataFrame, target: str) -> DataFrame:
    """Replace the stored customer and order tables under ``target/tables``,
    compute every report from the stored copies and publish each under
    ``target/reports/<report>``, overwriting earlier results."""
    stored_customers = replace_table(customers, f"{target}/tables/{S.CUSTOMERS}")
    stored_orders = replace_table(orders, f"{target}/tables/{S.ORDERS}")
    counts, sales = write_dashboard(stored_customers, stored_orders, f"{target}/reports")
    counts |= write_reports(analyses(stored_customers, stored_orders) | unfiltered_reports(sales), f"{target}/reports")
    return _counts_frame(customers.sparkSession, counts)
