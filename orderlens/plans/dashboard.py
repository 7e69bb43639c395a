"""Dashboard datasets under saved views.

A saved view restricts order year, customer country, product category and
loyalty tier. A null list keeps everything, an empty list keeps nothing, and
a null value or null list element never matches; text matches exactly.

The saved-view table is small and does not grow with the data, so views are
read to the driver and compiled into literal predicates. Order-side
predicates (year as date ranges, category) and customer-side ones (country,
tier) reach their Parquet scans. Reports other than the row listing join only
the columns they read, and add up sales after that by their few report keys.
Workflows that compute several reports join once, store the sales and compute
every report from them.

Reports over several views at once tag every sale with the ids of the views it
satisfies and group by view id: one pass over the data for all views, with no
join between data and views.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schema as S
from orderlens.functions.exact import mean, percent, round_money, sql_percent, sql_rounded_ratio



@dataclass(frozen=True)
class View:
    """A saved dashboard view. ``filter_id`` None is the unfiltered view."""

    filter_id: int | None = None
    filter_name: str | None = None
    years: tuple | None = None
    countries: tuple | None = None
    categories: tuple | None = None
    tiers: tuple | None = None


def _tuple(values):
    return None if values is None else tuple(values)


def read_views(filters: DataFrame) -> list[View]:
    """All saved views. The table holds a fixed, small number of rows."""
    rows = filters.select("filter_id", "filter_name", "years", "countries", "categories", "tiers").collect()
    return [
        View(r.filter_id, r.filter_name, _tuple(r.years), _tuple(r.countries), _tuple(r.categories), _tuple(r.tiers))
        for r in sorted(rows, key=lambda r: r.filter_id)
    ]


def find_view(filters: DataFrame, filter_id: int | None) -> View:
    if filter_id is None:
        return View()
    rows = filters.where(F.col("filter_id") == F.lit(filter_id)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"no single saved view with filter_id {filter_id}")
    r = rows[0]
    return View(r.filter_id, r.filter_name, _tuple(r.years), _tuple(r.countries), _tuple(r.categories), _tuple(r.tiers))


def _member(c: Column, allowed: tuple | None) -> Column:
    if allowed is None:
        return F.lit(True)
    values = [v for v in allowed if v is not None]
    if not values:
        return F.lit(False)
    return c.isNotNull() & c.isin(*values)


def _year_ranges(date: Column, years: tuple | None) -> Column:
    """Years as half-open date ranges, which Parquet min/max statistics can prune."""
    if years is None:
        return F.lit(True)
    found = F.lit(False)
    for y in sorted({y for y in years if y is not None}):
        found = found | ((date >= F.lit(dt.date(y, 1, 1))) & (date < F.lit(dt.date(y + 1, 1, 1))))
    return found


def order_predicate(view: View) -> Column:
    return _year_ranges(F.col("order_date"), view.years) & _member(F.col("product_category"), view.categories)


def customer_predicate(view: View) -> Column:
    return _member(F.col("country"), view.countries) & _member(F.col("loyalty_tier"), view.tiers)


def _row_predicate(view: View) -> Column:
    """The view's test on a row holding year, category, country
    and tier."""
    return (
        _member(F.col("_year"), view.years)
        & _member(F.col("product_category"), view.categories)
        & _member(F.col("country"), view.countries)
        & _member(F.col("loyalty_tier"), view.tiers)
    )


def filter_sales(customers: DataFrame, orders: DataFrame, view: View = View()) -> DataFrame:
    """Order rows under the view, each paired with every customer row of its
    non-null customer_id, with the customer's country and loyalty tier."""
    people = customers.where(customer_predicate(view)).select("customer_id", "country", "loyalty_tier")
    chosen = orders.where(F.col("customer_id").isNotNull() & order_predicate(view))
    return chosen.join(people, "customer_id").select(*S.ORDER_COLUMNS, "country", "loyalty_tier")


def _any_of(predicates: list[Column]) -> Column:
    out = F.lit(False)
    for p in predicates:
        out = out | p
    return out


REPORT_ORDER_KEYS = {
    "dashboard_kpis": [],
    "revenue_by_country": [],
    "revenue_by_category": ["product_category"],
    "revenue_by_product": ["product_category", "product_name"],
    "revenue_by_month": ["month"],
    "revenue_by_loyalty_tier": [],
    "category_by_status": ["product_category", "order_status"],
}
REPORT_CUSTOMER_KEYS = {
    "revenue_by_country": ["country"],
    "revenue_by_loyalty_tier": ["loyalty_tier"],
}
REPORTS = list(REPORT_ORDER_KEYS)


#: What the reports read of an order and its customer.
SALES_COLUMNS = ["customer_id", "order_date", "product_category", "product_name", "order_status", "total_amount",
                 "country", "loyalty_tier"]


def view_sales(customers: DataFrame, orders: DataFrame, views: list[View]) -> DataFrame:
    """The rows of ``filter_sales`` that any of the views may keep, with what the reports read."""
    people = customers.where(_any_of([customer_predicate(v) for v in views])).select(
        "customer_id", "country", "loyalty_tier"
    )
    source = orders.where(F.col("customer_id").isNotNull() & _any_of([order_predicate(v) for v in views]))
    return source.join(people, "customer_id").select(*SALES_COLUMNS)


def _tagged(sales: DataFrame, views: list[View]) -> DataFrame:
    """Each sale's part in the measures, with ``_views``: the ids of the views it meets."""
    total = F.col("total_amount")
    nonzero = F.when(total != 0, total)
    one_if = lambda condition: F.when(condition, 1).otherwise(0)
    marks = F.array_compact(
        F.array(*[F.when(_row_predicate(v), F.struct(F.lit(v.filter_id).cast("bigint").alias("id"))) for v in views])
    )
    return sales.withColumn("_year", F.year("order_date")).select(
        "customer_id", "product_category", "product_name", "order_status", "country", "loyalty_tier",
        F.trunc("order_date", "month").alias("month"),
        F.lit(1).alias("_orders"),
        total.alias("_revenue"),
        nonzero.alias("_nz_sum"),
        one_if(nonzero.isNotNull()).alias("_nz_n"),
        one_if(F.col("order_status") == S.RETURNED).alias("_returned"),
        one_if(F.col("order_status") == S.CANCELLED).alias("_cancelled"),
        marks.alias("_views"),
    )


def _per_view(tagged: DataFrame, keys: list[str], measures: list[Column]) -> DataFrame:
    exploded = tagged.select(F.explode("_views").alias("_v"), *tagged.columns).select(
        F.col("_v.id").alias("filter_id"), *tagged.columns
    )
    return exploded.groupBy("filter_id", *keys).agg(*measures)


def _kpi_measures() -> list[Column]:
    return [
        F.sum("_orders").alias("_o"),
        F.count_distinct("customer_id").alias("_buyers"),
        F.sum("_revenue").alias("_rev"),
        F.sum("_nz_sum").alias("_nzs"),
        F.sum("_nz_n").alias("_nzn"),
        F.sum("_returned").alias("_ret"),
        F.sum("_cancelled").alias("_can"),
    ]


def _kpi_columns() -> list[Column]:
    orders = F.coalesce(F.col("_o"), F.lit(0)).cast("bigint")
    return [
        orders.alias("total_orders"),
        F.coalesce(F.col("_buyers"), F.lit(0)).cast("bigint").alias("purchasing_customers"),
        round_money(F.col("_rev")).alias("net_revenue"),
        mean(F.col("_nzs"), F.col("_nzn")).alias("average_order_value"),
        percent(F.col("_ret"), orders).alias("return_rate_pct"),
        percent(F.col("_can"), orders).alias("cancellation_rate_pct"),
    ]


def view_frame(spark, views: list[View]) -> DataFrame:
    return spark.createDataFrame(
        [(v.filter_id, v.filter_name) for v in views], "filter_id bigint, filter_name string"
    )


def report_for_views(customers: DataFrame, orders: DataFrame, views: list[View], report: str) -> DataFrame:
    """One dashboard report for several views at once, with ``filter_id``
    first. ``dashboard_kpis`` has one row for every view, also when nothing
    matches."""
    return report_from_sales(view_sales(customers, orders, views), views, report)


def report_from_sales(sales: DataFrame, views: list[View], report: str) -> DataFrame:
    """``report_for_views`` from sales that are already joined to their customers."""
    keys = REPORT_ORDER_KEYS[report] + REPORT_CUSTOMER_KEYS.get(report, [])
    tagged = _tagged(sales, views)
    if report == "dashboard_kpis":
        sums = _per_view(tagged, [], _kpi_measures())
        every = view_frame(sales.sparkSession, views)
        joined = every.join(sums, every["filter_id"].eqNullSafe(sums["filter_id"]), "left").select(
            every["filter_id"], *[sums[c] for c in sums.columns if c != "filter_id"]
        )
        return joined.select("filter_id", *_kpi_columns())
    if report == "category_by_status":
        grouped = _per_view(tagged, keys, [F.sum("_orders").alias("_o"), F.sum("_revenue").alias("_rev")])
        return grouped.select(
            "filter_id", *keys, F.col("_o").cast("bigint").alias("orders"), round_money(F.col("_rev")).alias("revenue")
        )
    grouped = _per_view(tagged, keys, [F.sum("_revenue").alias("_rev")])
    if report == "revenue_by_loyalty_tier":
        whole = F.sum("_rev").over(Window.partitionBy("filter_id"))
        return grouped.select(
            "filter_id",
            "loyalty_tier",
            round_money(F.col("_rev")).alias("revenue"),
            percent(F.col("_rev"), whole).alias("revenue_share_pct"),
        )
    return grouped.select("filter_id", *keys, round_money(F.col("_rev")).alias("revenue"))


def report(customers: DataFrame, orders: DataFrame, view: View, name: str) -> DataFrame:
    """One dashboard report under one view, without the filter_id column."""
    return report_for_views(customers, orders, [view], name).drop("filter_id")


def dashboard_kpis(customers: DataFrame, orders: DataFrame, view: View = View()) -> DataFrame:
    """The six KPI cards under the view; an empty selection gives counts 0."""
    return report(customers, orders, view, "dashboard_kpis")


def revenue_by_country(customers: DataFrame, orders: DataFrame, view: View = View()) -> DataFrame:
    return report(customers, orders, view, "revenue_by_country")


def revenue_by_category(customers: DataFrame, orders: DataFrame, view: View = View()) -> DataFrame:
    return report(customers, orders, view, "revenue_by_category")


def revenue_by_product(customers: DataFrame, orders: DataFrame, view: View = View()) -> DataFrame:
    return report(customers, orders, view, "revenue_by_product")


def revenue_by_month(customers: DataFrame, orders: DataFrame, view: View = View()) -> DataFrame:
    return report(customers, orders, view, "revenue_by_month").orderBy(F.col("month").asc_nulls_last())


def revenue_by_loyalty_tier(customers: DataFrame, orders: DataFrame, view: View = View()) -> DataFrame:
    return report(customers, orders, view, "revenue_by_loyalty_tier")


def category_by_status(customers: DataFrame, orders: DataFrame, view: View = View()) -> DataFrame:
    return report(customers, orders, view, "category_by_status")


def saved_view_kpis(customers: DataFrame, orders: DataFrame, filters: DataFrame) -> DataFrame:
    """The KPI cards of every saved view, one row per view, in one pass."""
    views = read_views(filters)
    return named_view_kpis(view_sales(customers, orders, views), views)


def named_view_kpis(sales: DataFrame, views: list[View]) -> DataFrame:
    """``saved_view_kpis`` from sales that are already joined to their customers."""
    kpis = report_from_sales(sales, views, "dashboard_kpis")
    names = view_frame(sales.sparkSession, views)
    return names.join(kpis, "filter_id").select("filter_id", "filter_name", *kpis.columns[1:])


# Reference SQL for the unfiltered reports, over shop_orders and shop_customers.
_SALES_SQL = """
  SELECT o.*, c.country, c.loyalty_tier FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
"""

FILTER_SALES_SQL = f"SELECT * FROM ({_SALES_SQL})"

DASHBOARD_KPIS_SQL = f"""
SELECT
  CAST(count(*) AS BIGINT) AS total_orders,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS purchasing_customers,
  CAST(sum(total_amount) AS DECIMAL(38,2)) AS net_revenue,
  {sql_rounded_ratio("sum(total_amount) FILTER (WHERE total_amount <> 0)",
                     "count(total_amount) FILTER (WHERE total_amount <> 0)")} AS average_order_value,
  {sql_percent("count(*) FILTER (WHERE order_status = 'Returned')", "count(*)")} AS return_rate_pct,
  {sql_percent("count(*) FILTER (WHERE order_status = 'Cancelled')", "count(*)")} AS cancellation_rate_pct
FROM ({_SALES_SQL})
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue FROM ({_SALES_SQL}) GROUP BY 1
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT product_category, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue FROM ({_SALES_SQL}) GROUP BY 1
"""

REVENUE_BY_PRODUCT_SQL = f"""
SELECT product_category, product_name, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM ({_SALES_SQL}) GROUP BY 1, 2
"""

REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM ({_SALES_SQL}) GROUP BY 1
"""

REVENUE_BY_LOYALTY_TIER_SQL = f"""
WITH t AS (SELECT loyalty_tier, sum(total_amount) AS revenue FROM ({_SALES_SQL}) GROUP BY 1)
SELECT loyalty_tier, CAST(revenue AS DECIMAL(38,2)) AS revenue,
  {sql_percent("revenue", "sum(revenue) OVER ()")} AS revenue_share_pct
FROM t
"""

CATEGORY_BY_STATUS_SQL = f"""
SELECT product_category, order_status, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM ({_SALES_SQL}) GROUP BY 1, 2
"""

SAVED_VIEW_KPIS_SQL = f"""
WITH s AS ({_SALES_SQL}),
m AS (
  SELECT f.filter_id, s.* FROM report_filters f JOIN s ON
    (f.years IS NULL OR list_contains(f.years, CAST(year(s.order_date) AS INTEGER)))
    AND (f.countries IS NULL OR list_contains(f.countries, s.country))
    AND (f.categories IS NULL OR list_contains(f.categories, s.product_category))
    AND (f.tiers IS NULL OR list_contains(f.tiers, s.loyalty_tier))
), k AS (
  SELECT filter_id, count(*) AS o, count(DISTINCT customer_id) AS b, sum(total_amount) AS r,
    sum(total_amount) FILTER (WHERE total_amount <> 0) AS nzs,
    count(total_amount) FILTER (WHERE total_amount <> 0) AS nzn,
    count(*) FILTER (WHERE order_status = 'Returned') AS ret,
    count(*) FILTER (WHERE order_status = 'Cancelled') AS can
  FROM m GROUP BY 1
)
SELECT f.filter_id, f.filter_name, CAST(coalesce(k.o, 0) AS BIGINT) AS total_orders,
  CAST(coalesce(k.b, 0) AS BIGINT) AS purchasing_customers, CAST(k.r AS DECIMAL(38,2)) AS net_revenue,
  {sql_rounded_ratio("k.nzs", "k.nzn")} AS average_order_value,
  {sql_percent("k.ret", "coalesce(k.o, 0)")} AS return_rate_pct,
  {sql_percent("k.can", "coalesce(k.o, 0)")} AS cancellation_rate_pct
FROM report_filters f LEFT JOIN k ON f.filter_id = k.filter_id
"""
