"""Runnable jobs: each reads the shop's tables from a folder and returns the
result DataFrame of one report, lazily.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``; optional keyword arguments carry the report's parameters
with their documented defaults. Jobs that store tables or run streams keep
their files under the session's checkpoint folder (see ``orderlens.storage``).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from orderlens import schema as S
from orderlens.plans import (
    cleaning,
    customers,
    dashboard,
    drivers,
    estimates,
    feed,
    identity,
    loads,
    migration,
    models,
    profile,
    quality,
    recommendations,
    rolling,
    sales,
    segments,
    star,
    workflow,
)
from orderlens.sources import sinks
from orderlens.sources.tables import (
    read_csv_records,
    read_customers,
    read_orders,
    read_report_filters,
    read_status_events,
)
from orderlens.storage import fresh_workspace, workspace


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.executive_kpis(read_orders(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_revenue_trend(read_orders(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_performance(read_orders(spark, data_dir))


def category_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_yoy_growth(read_orders(spark, data_dir))


def order_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_experience(read_orders(spark, data_dir))


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.discount_bands(read_orders(spark, data_dir))


def coupon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.coupon_performance(read_orders(spark, data_dir))


def seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seasonal_demand(read_customers(spark, data_dir), read_orders(spark, data_dir))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_metrics(read_customers(spark, data_dir), read_orders(spark, data_dir))


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.retention_by_segment(read_customers(spark, data_dir), read_orders(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str, as_of: dt.date = customers.RFM_AS_OF) -> DataFrame:
    return customers.rfm_segments(read_customers(spark, data_dir), read_orders(spark, data_dir), as_of)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.category_affinity(read_orders(spark, data_dir))


def category_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.category_pair_lift(read_orders(spark, data_dir))


def customer_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_revenue_curve(read_orders(spark, data_dir))


def pareto_share(spark: SparkSession, data_dir: str, threshold: Decimal = Decimal("0.80")) -> DataFrame:
    return customers.pareto_share(read_orders(spark, data_dir), threshold)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(read_orders(spark, data_dir))


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_purchase_intervals(read_orders(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_360(read_customers(spark, data_dir), read_orders(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_counts(read_customers(spark, data_dir), read_orders(spark, data_dir))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_profile(read_orders(spark, data_dir))


def financial_consistency(spark: SparkSession, data_dir: str,
                          tolerance: Decimal = quality.DEFAULT_TOLERANCE) -> DataFrame:
    return quality.financial_consistency(read_orders(spark, data_dir), tolerance)


def inconsistent_orders(spark: SparkSession, data_dir: str,
                        tolerance: Decimal = quality.DEFAULT_TOLERANCE) -> DataFrame:
    return quality.inconsistent_orders(read_orders(spark, data_dir), tolerance)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(read_customers(spark, data_dir), read_orders(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_primary_key(read_customers(spark, data_dir), read_orders(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_key(read_customers(spark, data_dir), read_orders(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_domains(read_customers(spark, data_dir), read_orders(spark, data_dir))


def duplicate_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_orders_report(read_orders(spark, data_dir))


def deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.deduplicate_orders(read_orders(spark, data_dir))


def customer_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_duplicate_candidates(read_customers(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.customer_identity_clusters(read_customers(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(read_orders(spark, data_dir))


def _view(spark: SparkSession, data_dir: str, filter_id: int | None) -> dashboard.View:
    return dashboard.find_view(read_report_filters(spark, data_dir), filter_id)


def filter_sales(spark: SparkSession, data_dir: str, filter_id: int | None = None) -> DataFrame:
    view = _view(spark, data_dir, filter_id)
    return dashboard.filter_sales(read_customers(spark, data_dir), read_orders(spark, data_dir), view)


def _report(spark: SparkSession, data_dir: str, name: str, filter_id: int | None) -> DataFrame:
    view = _view(spark, data_dir, filter_id)
    return dashboard.report(read_customers(spark, data_dir), read_orders(spark, data_dir), view, name)


def dashboard_kpis(spark: SparkSession, data_dir: str, filter_id: int | None = None) -> DataFrame:
    return _report(spark, data_dir, "dashboard_kpis", filter_id)


def revenue_by_country(spark: SparkSession, data_dir: str, filter_id: int | None = None) -> DataFrame:
    return _report(spark, data_dir, "revenue_by_country", filter_id)


def revenue_by_category(spark: SparkSession, data_dir: str, filter_id: int | None = None) -> DataFrame:
    return _report(spark, data_dir, "revenue_by_category", filter_id)


def revenue_by_product(spark: SparkSession, data_dir: str, filter_id: int | None = None) -> DataFrame:
    return _report(spark, data_dir, "revenue_by_product", filter_id)


def revenue_by_month(spark: SparkSession, data_dir: str, filter_id: int | None = None) -> DataFrame:
    return _report(spark, data_dir, "revenue_by_month", filter_id)


def revenue_by_loyalty_tier(spark: SparkSession, data_dir: str, filter_id: int | None = None) -> DataFrame:
    return _report(spark, data_dir, "revenue_by_loyalty_tier", filter_id)


def category_by_status(spark: SparkSession, data_dir: str, filter_id: int | None = None) -> DataFrame:
    return _report(spark, data_dir, "category_by_status", filter_id)


def saved_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.saved_view_kpis(
        read_customers(spark, data_dir), read_orders(spark, data_dir), read_report_filters(spark, data_dir)
    )


def publish_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or workspace(spark, "published_reports")
    return workflow.publish_reports(
        read_customers(spark, data_dir), read_orders(spark, data_dir), read_report_filters(spark, data_dir), target
    )


def dashboard_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or workspace(spark, "dashboard")
    return workflow.dashboard_refresh(
        read_customers(spark, data_dir), read_orders(spark, data_dir), read_report_filters(spark, data_dir), target
    )


def full_refresh_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or workspace(spark, "full_refresh")
    return workflow.full_refresh_run(
        read_customers(spark, data_dir), read_orders(spark, data_dir), read_report_filters(spark, data_dir), target
    )


def replace_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or workspace(spark, f"tables/{S.ORDERS}")
    return sinks.replace_table(read_orders(spark, data_dir), target)


def write_orders_layout(spark: SparkSession, data_dir: str, target: str | None = None,
                        partitions: int | None = None) -> DataFrame:
    target = target or workspace(spark, "orders_layout")
    return sinks.write_orders_layout(read_orders(spark, data_dir), target, partitions)


def order_fulfillment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.order_fulfillment_times(read_status_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    return feed.late_event_report(read_status_events(spark, data_dir), threshold)


def order_status_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = feed.AS_OF_DEFAULT) -> DataFrame:
    return feed.order_status_as_of(read_status_events(spark, data_dir), as_of)


def status_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.status_mismatch_report(read_orders(spark, data_dir), read_status_events(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.status_transition_counts(read_status_events(spark, data_dir))


def sla_breach_orders(spark: SparkSession, data_dir: str, limit: dt.timedelta = dt.timedelta(days=7),
                      as_of: dt.datetime | None = None) -> DataFrame:
    return feed.sla_breach_orders(read_status_events(spark, data_dir), limit, as_of)


def order_event_sessions(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    return feed.order_event_sessions(read_status_events(spark, data_dir), gap)


def order_status_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the feed's winning statuses into a stored copy of the order table
    (``target/shop_orders``), store the events of unknown orders
    (``target/unknown_order_events``) and return the per-order winners."""
    target = target or workspace(spark, "status_upsert")
    orders, events = read_orders(spark, data_dir), read_status_events(spark, data_dir)
    sinks.replace_table(feed.apply_status_feed(orders, events), f"{target}/{S.ORDERS}")
    sinks.replace_table(feed.unknown_order_events(orders, events), f"{target}/unknown_order_events")
    return feed.order_status_upsert(orders, events)


def load_customer_exports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed customer rows; the records left out are stored with their reasons
    in ``target/dropped_records``."""
    target = target or fresh_workspace(spark, "customer_exports")
    records = read_csv_records(spark, data_dir)
    sinks.replace_table(loads.dropped_records(records, loads.CUSTOMER_FILES), f"{target}/dropped_records")
    return loads.load_customer_exports(records)


def load_order_exports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed order rows; the records left out are stored with their reasons in
    ``target/dropped_records``."""
    target = target or fresh_workspace(spark, "order_exports")
    records = read_csv_records(spark, data_dir)
    sinks.replace_table(loads.dropped_records(records, loads.ORDER_FILES), f"{target}/dropped_records")
    return loads.load_order_exports(records)


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.check_types(read_csv_records(spark, data_dir))


def validated_file_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_workspace(spark, "validated_load")
    return loads.validated_file_load(read_csv_records(spark, data_dir), target)


def quarantine_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or workspace(spark, "quarantine_load")
    return loads.quarantine_load(read_csv_records(spark, data_dir), target)


def incremental_order_load(spark: SparkSession, data_dir: str, target: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    target = target or fresh_workspace(spark, "incremental_orders")
    return loads.incremental_order_load(read_csv_records(spark, data_dir), target, max_files)


def customer_export_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_workspace(spark, "customer_upsert")
    return loads.customer_export_upsert(read_csv_records(spark, data_dir), target)


def customer_tier_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_workspace(spark, "tier_history")
    return loads.customer_tier_history(read_csv_records(spark, data_dir), target)


def approx_distinct_buyers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_buyers_monthly(read_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_order_value_quantiles(read_orders(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return estimates.approx_top_products(read_orders(spark, data_dir), share)


def sampled_executive_kpis(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return estimates.sampled_executive_kpis(read_orders(spark, data_dir), fraction, seed)


def return_risk_model(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Train the return model on finished orders, keep it (``target/model``)
    with its per-category calibration on the training rows
    (``target/calibration``), and score the open orders with the stored model."""
    target = target or fresh_workspace(spark, "return_risk")
    orders = read_orders(spark, data_dir)
    models.train_return_model(orders).write().overwrite().save(f"{target}/model")
    model = PipelineModel.load(f"{target}/model")
    sinks.replace_table(models.return_calibration(model, orders), f"{target}/calibration")
    return models.return_risk_scores(model, orders)


def churn_prediction(spark: SparkSession, data_dir: str, horizon_days: int = models.CHURN_HORIZON_DAYS,
                     target: str | None = None) -> DataFrame:
    """Score every buyer and keep how well the model did on held-out customers
    (``target/quality``, one row)."""
    target = target or fresh_workspace(spark, "churn")
    scores, quality = models.churn_prediction(
        read_customers(spark, data_dir), read_orders(spark, data_dir), horizon_days
    )
    sinks.replace_table(spark.createDataFrame([quality], models.CHURN_QUALITY_SCHEMA), f"{target}/quality")
    return scores


def customer_kmeans_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return models.customer_kmeans_segments(read_customers(spark, data_dir), read_orders(spark, data_dir), k)


def revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    return models.revenue_forecast(read_orders(spark, data_dir), horizon)


def sales_star_schema(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the tables of the star schema in ``target`` and return the facts.
    Give the same ``target`` again to keep the products' keys."""
    target = target or fresh_workspace(spark, "star_schema")
    return star.sales_star_schema(read_customers(spark, data_dir), read_orders(spark, data_dir), target)


def rolling_kpis(spark: SparkSession, data_dir: str, days: int = 30, target: str | None = None) -> DataFrame:
    """Store the daily parts in ``target`` and return the trailing figures of every day."""
    target = target or fresh_workspace(spark, "daily_parts")
    rolling.store_daily_parts(read_orders(spark, data_dir), target)
    return rolling.rolling_kpis(spark, target, days)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.open_order_backlog(read_status_events(spark, data_dir))


def product_growth_drivers(spark: SparkSession, data_dir: str, as_of: dt.date = drivers.AS_OF) -> DataFrame:
    return drivers.product_growth_drivers(read_orders(spark, data_dir), as_of)


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.promotion_uplift(read_orders(spark, data_dir))


def repeat_purchase_drivers(spark: SparkSession, data_dir: str, as_of: dt.date = drivers.AS_OF,
                            window_days: int = drivers.REPEAT_WINDOW_DAYS) -> DataFrame:
    return drivers.repeat_purchase_drivers(read_orders(spark, data_dir), as_of, window_days)


def payment_method_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.payment_method_performance(read_orders(spark, data_dir))


def delivery_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.delivery_by_country(read_customers(spark, data_dir), read_orders(spark, data_dir))


def device_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.device_channel_revenue(read_customers(spark, data_dir), read_orders(spark, data_dir))


def signup_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.signup_cohort_value(read_customers(spark, data_dir), read_orders(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 10, target: str | None = None) -> DataFrame:
    """Recommend ``k`` products to every buyer and keep how often such
    recommendations were right on held-back purchases (``target/quality``)."""
    target = target or fresh_workspace(spark, "recommendations")
    orders = read_orders(spark, data_dir)
    sinks.replace_table(recommendations.held_back_hit_rates(orders, k), f"{target}/quality")
    return recommendations.product_recommendations(orders, k)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(read_customers(spark, data_dir), read_orders(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str, as_of: dt.date = customers.RFM_AS_OF) -> DataFrame:
    return migration.rfm_segment_migration(read_orders(spark, data_dir), as_of)
