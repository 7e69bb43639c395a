"""Order-level business analyses: KPIs, trends, products, fulfilment, discounts.

"Revenue" is always the sum of ``total_amount`` over every status: cancelled
and returned orders are not netted out. Status tests are exact text
('CANCELLED' and 'Cancelled ' are not 'Cancelled'). Every figure is rounded
once, from exact sums, by ``orderlens.functions.exact``.

Each analysis is one aggregation over the order table, so Spark reads only
the columns it names and combines partial aggregates before the shuffle;
per-month and per-year windows run over the aggregated rows, whose count is
bounded by the calendar, not by orders.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables
named ``shop_orders`` and ``shop_customers``; the tests compare against them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schema as S
from orderlens.functions.exact import (
    count_where,
    growth,
    mean,
    percent,
    round_money,
    sql_growth,
    sql_percent,
    sql_rounded_ratio,
)
from orderlens.operators.ranking import SortItem, dense_rank
from orderlens.storage import materialize


def _is(status: str) -> Column:
    return F.col("order_status") == F.lit(status)


def executive_kpis(orders: DataFrame) -> DataFrame:
    """Headline figures: orders, distinct buyers, revenue, mean non-zero order
    value, return and cancellation rates (percent of all rows)."""
    nonzero = F.when(F.col("total_amount") != 0, F.col("total_amount"))
    agg = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("purchasing_customers"),
        F.sum(F.col("total_amount")).alias("_revenue"),
        F.sum(nonzero).alias("_nonzero_sum"),
        F.count(nonzero).alias("_nonzero_n"),
        count_where(_is(S.RETURNED)).alias("_returned"),
        count_where(_is(S.CANCELLED)).alias("_cancelled"),
    )
    return agg.select(
        "total_orders",
        "purchasing_customers",
        round_money(F.col("_revenue")).alias("net_revenue"),
        mean(F.col("_nonzero_sum"), F.col("_nonzero_n")).alias("average_order_value"),
        percent(F.col("_returned"), F.col("total_orders")).alias("return_rate_pct"),
        percent(F.col("_cancelled"), F.col("total_orders")).alias("cancellation_rate_pct"),
    )


def _kpi_sql(source: str) -> str:
    return f"""
SELECT
  CAST(count(*) AS BIGINT) AS total_orders,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS purchasing_customers,
  CAST(sum(total_amount) AS DECIMAL(38,2)) AS net_revenue,
  {sql_rounded_ratio("sum(total_amount) FILTER (WHERE total_amount <> 0)",
                     "count(total_amount) FILTER (WHERE total_amount <> 0)")} AS average_order_value,
  {sql_percent("count(*) FILTER (WHERE order_status = 'Returned')", "count(*)")} AS return_rate_pct,
  {sql_percent("count(*) FILTER (WHERE order_status = 'Cancelled')", "count(*)")} AS cancellation_rate_pct
FROM {source}
"""


EXECUTIVE_KPIS_SQL = _kpi_sql("shop_orders")


def monthly_revenue_trend(orders: DataFrame, window: int = 3) -> DataFrame:
    """Revenue and orders per month, growth over the previous row that has
    orders, and the mean of the non-null revenues of a trailing row frame.

    Missing months are not filled; the null month (null order dates) sorts last.
    """
    monthly = orders.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum(F.col("total_amount")).alias("_revenue"), F.count(F.lit(1)).alias("orders")
    )
    ordered = Window.orderBy(F.col("month").asc_nulls_last())
    frame = ordered.rowsBetween(-(window - 1), Window.currentRow)
    previous = F.lag("_revenue").over(ordered)
    return monthly.select(
        "month",
        round_money(F.col("_revenue")).alias("revenue"),
        "orders",
        growth(F.col("_revenue"), previous).alias("mom_growth_pct"),
        mean(F.sum("_revenue").over(frame), F.count("_revenue").over(frame)).alias(
            "revenue_3m_moving_avg"
        ),
    ).orderBy(F.col("month").asc_nulls_last())


MONTHLY_REVENUE_TREND_SQL = f"""
WITH monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         sum(total_amount) AS revenue, count(*) AS orders
  FROM shop_orders GROUP BY 1
), framed AS (
  SELECT *,
    lag(revenue) OVER (ORDER BY month ASC NULLS LAST) AS prev,
    sum(revenue) OVER (ORDER BY month ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
    count(revenue) OVER (ORDER BY month ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3
  FROM monthly
)
SELECT month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(orders AS BIGINT) AS orders,
  {sql_growth("revenue", "prev")} AS mom_growth_pct,
  {sql_rounded_ratio("s3", "c3")} AS revenue_3m_moving_avg
FROM framed ORDER BY month ASC NULLS LAST
"""


def product_performance(orders: DataFrame) -> DataFrame:
    """Sales, discount, shipping and return measures per (category, name), with
    one dense revenue rank across all categories (null revenue first).

    The rank comes from a distributed order of the different revenues, so no
    task ever holds the whole catalogue.
    """
    nonzero = F.when(F.col("total_amount") != 0, F.col("total_amount"))
    per_product = materialize(orders.groupBy("product_category", "product_name").agg(
        F.sum(F.col("total_amount")).alias("_revenue"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum(nonzero).alias("_nz_sum"),
        F.count(nonzero).alias("_nz_n"),
        F.sum("discount_percent").alias("_disc_sum"),
        F.count("discount_percent").alias("_disc_n"),
        F.sum("shipping_cost").alias("_shipping"),
        count_where(_is(S.RETURNED)).alias("returns"),
        F.count(F.lit(1)).alias("orders"),
    ))
    by_revenue = SortItem("_revenue", descending=True, nulls_first=True)
    return dense_rank(per_product, by_revenue, "revenue_rank").select(
        "product_category",
        "product_name",
        F.col("_revenue").cast("decimal(38,2)").alias("revenue"),
        "units_sold",
        mean(F.col("_nz_sum"), F.col("_nz_n"), 6).alias("avg_order_value"),
        mean(F.col("_disc_sum"), F.col("_disc_n"), 6).alias("avg_discount_pct"),
        F.col("_shipping").cast("decimal(38,2)").alias("shipping_cost"),
        "returns",
        "orders",
        percent(F.col("returns"), F.col("orders")).alias("return_rate_pct"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    ).orderBy(F.col("revenue").desc_nulls_first())


PRODUCT_PERFORMANCE_SQL = f"""
WITH p AS (
  SELECT product_category, product_name,
    sum(total_amount) AS revenue,
    CAST(sum(quantity) AS BIGINT) AS units_sold,
    sum(total_amount) FILTER (WHERE total_amount <> 0) AS nz_sum,
    count(total_amount) FILTER (WHERE total_amount <> 0) AS nz_n,
    sum(discount_percent) AS disc_sum, count(discount_percent) AS disc_n,
    sum(shipping_cost) AS shipping,
    count(*) FILTER (WHERE order_status = 'Returned') AS returns,
    count(*) AS orders
  FROM shop_orders GROUP BY 1, 2
)
SELECT product_category, product_name,
  CAST(revenue AS DECIMAL(38,2)) AS revenue, units_sold,
  {sql_rounded_ratio("nz_sum", "nz_n", 6)} AS avg_order_value,
  {sql_rounded_ratio("disc_sum", "disc_n", 6)} AS avg_discount_pct,
  CAST(shipping AS DECIMAL(38,2)) AS shipping_cost,
  CAST(returns AS BIGINT) AS returns, CAST(orders AS BIGINT) AS orders,
  {sql_percent("returns", "orders")} AS return_rate_pct,
  CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank
FROM p ORDER BY revenue DESC NULLS FIRST
"""


def category_yoy_growth(orders: DataFrame) -> DataFrame:
    """Revenue per (year, category) with growth over the same category's
    previous row in year order (absent years skipped, the null year last)."""
    yearly = orders.groupBy(
        F.year("order_date").alias("year"), F.col("product_category")
    ).agg(F.sum(F.col("total_amount")).alias("_revenue"))
    per_category = Window.partitionBy("product_category").orderBy(F.col("year").asc_nulls_last())
    return yearly.select(
        "year",
        "product_category",
        round_money(F.col("_revenue")).alias("revenue"),
        growth(F.col("_revenue"), F.lag("_revenue").over(per_category)).alias("yoy_growth_pct"),
    ).orderBy(F.col("product_category").asc_nulls_last(), F.col("year").asc_nulls_last())


CATEGORY_YOY_GROWTH_SQL = f"""
WITH y AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, product_category, sum(total_amount) AS revenue
  FROM shop_orders GROUP BY 1, 2
), l AS (
  SELECT *, lag(revenue) OVER (PARTITION BY product_category ORDER BY year ASC NULLS LAST) AS prev FROM y
)
SELECT year, product_category, CAST(revenue AS DECIMAL(38,2)) AS revenue,
  {sql_growth("revenue", "prev")} AS yoy_growth_pct
FROM l ORDER BY product_category, year
"""


def order_experience(orders: DataFrame) -> DataFrame:
    """Per (category, shipping method): cancellation, return and delay rates,
    mean delivery days and rating, and revenue at risk (totals of cancelled and
    returned orders; null when there are none)."""
    at_risk = F.when(F.col("order_status").isin(S.CANCELLED, S.RETURNED), F.col("total_amount"))
    grouped = orders.groupBy("product_category", "shipping_method").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(_is(S.CANCELLED)).alias("_cancelled"),
        count_where(_is(S.RETURNED)).alias("_returned"),
        count_where(_is(S.DELAYED)).alias("_delayed"),
        F.sum("delivery_days").alias("_days_sum"),
        F.count("delivery_days").alias("_days_n"),
        F.sum("customer_rating").alias("_rating_sum"),
        F.count("customer_rating").alias("_rating_n"),
        F.sum(at_risk).alias("_at_risk"),
    )
    return grouped.select(
        "product_category",
        "shipping_method",
        "orders",
        percent(F.col("_cancelled"), F.col("orders")).alias("cancellation_rate_pct"),
        percent(F.col("_returned"), F.col("orders")).alias("return_rate_pct"),
        percent(F.col("_delayed"), F.col("orders")).alias("delayed_rate_pct"),
        mean(F.col("_days_sum"), F.col("_days_n")).alias("avg_delivery_days"),
        mean(F.col("_rating_sum"), F.col("_rating_n")).alias("avg_rating"),
        round_money(F.col("_at_risk")).alias("revenue_at_risk"),
    ).orderBy(F.col("revenue_at_risk").desc_nulls_last())


ORDER_EXPERIENCE_SQL = f"""
WITH g AS (
  SELECT product_category, shipping_method, count(*) AS orders,
    count(*) FILTER (WHERE order_status = 'Cancelled') AS c,
    count(*) FILTER (WHERE order_status = 'Returned') AS r,
    count(*) FILTER (WHERE order_status = 'Delayed') AS dl,
    sum(delivery_days) AS ds, count(delivery_days) AS dn,
    sum(customer_rating) AS rs, count(customer_rating) AS rn,
    sum(total_amount) FILTER (WHERE order_status IN ('Cancelled', 'Returned')) AS risk
  FROM shop_orders GROUP BY 1, 2
)
SELECT product_category, shipping_method, CAST(orders AS BIGINT) AS orders,
  {sql_percent("c", "orders")} AS cancellation_rate_pct,
  {sql_percent("r", "orders")} AS return_rate_pct,
  {sql_percent("dl", "orders")} AS delayed_rate_pct,
  {sql_rounded_ratio("ds", "dn")} AS avg_delivery_days,
  {sql_rounded_ratio("rs", "rn")} AS avg_rating,
  CAST(risk AS DECIMAL(38,2)) AS revenue_at_risk
FROM g ORDER BY revenue_at_risk DESC NULLS LAST
"""


def discount_band_labels(edges: tuple = (10, 20)) -> list[str]:
    low, high = edges
    return ["0%", f"1-{low}%", f"{low + 1}-{high}%", f"{high + 1}%+"]


def discount_band(discount: Column, edges: tuple = (10, 20)) -> Column:
    """First match: exactly 0; at most the first edge (negatives included); at
    most the second edge; everything else, null included."""
    low, high = (Decimal(str(e)) for e in edges)
    labels = discount_band_labels(edges)
    return (
        F.when(discount == 0, labels[0])
        .when(discount <= F.lit(low), labels[1])
        .when(discount <= F.lit(high), labels[2])
        .otherwise(labels[3])
    )


def discount_bands(orders: DataFrame, edges: tuple = (10, 20)) -> DataFrame:
    """Basket size, order value, units, revenue and return rate per discount band."""
    grouped = orders.groupBy(discount_band(F.col("discount_percent"), edges).alias("discount_band")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("subtotal").alias("_sub_sum"),
        F.count("subtotal").alias("_sub_n"),
        F.sum(F.col("total_amount")).alias("_tot_sum"),
        F.count(F.col("total_amount")).alias("_tot_n"),
        F.sum("quantity").alias("_qty_sum"),
        F.count("quantity").alias("_qty_n"),
        count_where(_is(S.RETURNED)).alias("_returned"),
    )
    return grouped.select(
        "discount_band",
        "orders",
        mean(F.col("_sub_sum"), F.col("_sub_n")).alias("avg_gross_basket"),
        mean(F.col("_tot_sum"), F.col("_tot_n")).alias("avg_net_order_value"),
        mean(F.col("_qty_sum"), F.col("_qty_n")).alias("avg_units"),
        round_money(F.col("_tot_sum")).alias("net_revenue"),
        percent(F.col("_returned"), F.col("orders")).alias("return_rate_pct"),
    ).orderBy("discount_band")


DISCOUNT_BANDS_SQL = f"""
WITH b AS (
  SELECT CASE WHEN discount_percent = 0 THEN '0%'
              WHEN discount_percent <= 10 THEN '1-10%'
              WHEN discount_percent <= 20 THEN '11-20%'
              ELSE '21%+' END AS discount_band, *
  FROM shop_orders
), g AS (
  SELECT discount_band, count(*) AS orders,
    sum(subtotal) AS ss, count(subtotal) AS sn, sum(total_amount) AS ts, count(total_amount) AS tn,
    sum(quantity) AS qs, count(quantity) AS qn,
    count(*) FILTER (WHERE order_status = 'Returned') AS r
  FROM b GROUP BY 1
)
SELECT discount_band, CAST(orders AS BIGINT) AS orders,
  {sql_rounded_ratio("ss", "sn")} AS avg_gross_basket,
  {sql_rounded_ratio("ts", "tn")} AS avg_net_order_value,
  {sql_rounded_ratio("qs", "qn")} AS avg_units,
  CAST(ts AS DECIMAL(38,2)) AS net_revenue,
  {sql_percent("r", "orders")} AS return_rate_pct
FROM g ORDER BY discount_band
"""

NO_COUPON = "No coupon"


def coupon_performance(orders: DataFrame) -> DataFrame:
    """Per coupon code as written; a null code is labelled 'No coupon' (and so
    merges with a stored 'No coupon')."""
    grouped = orders.groupBy(F.coalesce(F.col("coupon_code"), F.lit(NO_COUPON)).alias("coupon_code")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("discount_percent").alias("_disc_sum"),
        F.count("discount_percent").alias("_disc_n"),
        F.sum(F.col("total_amount")).alias("_tot_sum"),
        F.count(F.col("total_amount")).alias("_tot_n"),
        count_where(_is(S.RETURNED)).alias("_returned"),
    )
    return grouped.select(
        "coupon_code",
        "orders",
        mean(F.col("_disc_sum"), F.col("_disc_n")).alias("avg_discount_pct"),
        mean(F.col("_tot_sum"), F.col("_tot_n")).alias("avg_order_value"),
        round_money(F.col("_tot_sum")).alias("revenue"),
        percent(F.col("_returned"), F.col("orders")).alias("return_rate_pct"),
    ).orderBy(F.col("revenue").desc_nulls_first())


COUPON_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT coalesce(coupon_code, 'No coupon') AS coupon_code, count(*) AS orders,
    sum(discount_percent) AS ds, count(discount_percent) AS dn,
    sum(total_amount) AS ts, count(total_amount) AS tn,
    count(*) FILTER (WHERE order_status = 'Returned') AS r
  FROM shop_orders GROUP BY 1
)
SELECT coupon_code, CAST(orders AS BIGINT) AS orders,
  {sql_rounded_ratio("ds", "dn")} AS avg_discount_pct,
  {sql_rounded_ratio("ts", "tn")} AS avg_order_value,
  CAST(ts AS DECIMAL(38,2)) AS revenue,
  {sql_percent("r", "orders")} AS return_rate_pct
FROM g ORDER BY revenue DESC
"""


def seasonal_demand(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Units and revenue by order year, month, category, loyalty tier, age
    decade and country.

    Orders are first aggregated per (customer, year, month, category), which
    collapses a heavy buyer's rows before the join, then joined to every
    customer row of that id (a repeated customer row counts its orders twice).
    """
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy(
            "customer_id",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            "product_category",
        )
        .agg(F.sum("quantity").alias("_units"), F.sum(F.col("total_amount")).alias("_revenue"))
    )
    people = customers.select(
        "customer_id",
        "loyalty_tier",
        (F.expr("age div 10") * 10).cast("int").alias("age_band_start"),
        "country",
    )
    joined = per_customer.join(people, "customer_id")
    return (
        joined.groupBy("year", "month", "product_category", "loyalty_tier", "age_band_start", "country")
        .agg(
            F.sum("_units").cast("bigint").alias("units"),
            round_money(F.sum("_revenue")).alias("revenue"),
        )
        .orderBy("year", "month", F.col("revenue").desc_nulls_first())
    )


SEASONAL_DEMAND_SQL = """
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
  o.product_category, c.loyalty_tier, CAST((c.age // 10) * 10 AS INTEGER) AS age_band_start, c.country,
  CAST(sum(o.quantity) AS BIGINT) AS units, CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS revenue
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY year, month, revenue DESC
"""


__all__ = [
    "executive_kpis",
    "monthly_revenue_trend",
    "product_performance",
    "category_yoy_growth",
    "order_experience",
    "discount_bands",
    "coupon_performance",
    "seasonal_demand",
]
