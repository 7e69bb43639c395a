"""Sales by payment method, delivery country, device and channel, and signup cohort.

Customer tables hold repeated and differing rows of one customer. Each report
joins distinct customer attributes with orders summed up per customer first, so
that repeats count once and a customer with very many orders is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schema as S
from orderlens.functions.exact import count_where, mean, percent, round_money, rounded_ratio, sql_percent, sql_rounded_ratio


def payment_method_performance(orders: DataFrame) -> DataFrame:
    """Orders, revenue, mean non-zero order value, return and cancellation rates
    per payment method as written."""
    nonzero = F.when(F.col("total_amount") != 0, F.col("total_amount"))
    sums = orders.groupBy("payment_method").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("total"), F.sum(nonzero).alias("nonzero"),
        F.count(nonzero).alias("paid"), count_where(F.col("order_status") == S.RETURNED).alias("returned"),
        count_where(F.col("order_status") == S.CANCELLED).alias("cancelled"))
    return sums.select(
        "payment_method", "orders", round_money(F.col("total")).alias("revenue"),
        mean(F.col("nonzero"), F.col("paid")).alias("average_order_value"),
        percent(F.col("returned"), F.col("orders")).alias("return_rate_pct"),
        percent(F.col("cancelled"), F.col("orders")).alias("cancellation_rate_pct"))


PAYMENT_METHOD_PERFORMANCE_SQL = f"""
SELECT payment_method, CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
  {sql_rounded_ratio("sum(total_amount) FILTER (WHERE total_amount <> 0)",
                     "count(total_amount) FILTER (WHERE total_amount <> 0)")} AS average_order_value,
  {sql_percent("count(*) FILTER (WHERE order_status = 'Returned')", "count(*)")} AS return_rate_pct,
  {sql_percent("count(*) FILTER (WHERE order_status = 'Cancelled')", "count(*)")} AS cancellation_rate_pct
FROM shop_orders GROUP BY 1
"""


def delivery_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean delivery days, share of delayed orders and mean rating per customer
    country and shipping method. An order of a customer recorded with several
    countries counts in each; orders without a known customer count nowhere."""
    homes = customers.where("customer_id is not null").select("customer_id", "country").distinct()
    measures = {
        "orders": F.count("*"), "days": F.sum("delivery_days"), "timed": F.count("delivery_days"),
        "delayed": count_where(F.col("order_status") == "Delayed"), "stars": F.sum("customer_rating"), "rated": F.count("customer_rating")}
    per_customer = orders.groupBy("customer_id", "shipping_method").agg(*(v.alias(k) for k, v in measures.items()))
    sums = homes.join(per_customer, "customer_id").groupBy("country", "shipping_method").agg(*(F.sum(k).alias(k) for k in measures))
    return sums.select(
        "country", "shipping_method", "orders", mean(F.col("days"), F.col("timed")).alias("avg_delivery_days"),
        percent(F.col("delayed"), F.col("orders")).alias("delayed_rate_pct"), mean(F.col("stars"), F.col("rated")).alias("avg_rating"))


DELIVERY_BY_COUNTRY_SQL = f"""
SELECT country, shipping_method, CAST(count(*) AS BIGINT) AS orders,
  {sql_rounded_ratio("sum(delivery_days)", "count(delivery_days)")} AS avg_delivery_days,
  {sql_percent("count(*) FILTER (WHERE order_status = 'Delayed')", "count(*)")} AS delayed_rate_pct,
  {sql_rounded_ratio("sum(customer_rating)", "count(customer_rating)")} AS avg_rating
FROM (SELECT DISTINCT customer_id, country FROM shop_customers) JOIN shop_orders USING (customer_id) GROUP BY 1, 2
"""


def device_channel_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, buyers, orders and revenue per preferred device and acquisition
    channel as written; groups without buyers stay, with zeros."""
    members = customers.where("customer_id is not null").select("customer_id", "preferred_device", "acquisition_channel").distinct()
    bought = orders.groupBy("customer_id").agg(F.count("*").alias("bought"), F.sum("total_amount").alias("spent"))
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return members.join(bought, "customer_id", "left").groupBy("preferred_device", "acquisition_channel").agg(
        F.count("*").alias("customers"), F.count("bought").alias("buyers"), zero("bought").alias("orders"),
        zero("spent").cast("decimal(38,2)").alias("revenue"))


DEVICE_CHANNEL_REVENUE_SQL = """
SELECT preferred_device, acquisition_channel, CAST(count(DISTINCT m.customer_id) AS BIGINT) AS customers,
  CAST(count(DISTINCT o.customer_id) AS BIGINT) AS buyers, CAST(count(o.customer_id) AS BIGINT) AS orders,
  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT customer_id, preferred_device, acquisition_channel FROM shop_customers) m
LEFT JOIN shop_orders o ON o.customer_id = m.customer_id GROUP BY 1, 2
"""


def signup_cohort_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cumulative revenue per customer for every month since signup, per signup
    month and acquisition channel, up to the month of the last order. Orders
    before the signup month don't count; customers without orders do."""
    members = customers.where("customer_id is not null and signup_date is not null").select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month"), "acquisition_channel").distinct()
    months = orders.where("order_date is not null").groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("total_amount").alias("revenue"))
    since = lambda later: F.months_between(later, "cohort_month").cast("int")
    group = ["cohort_month", "acquisition_channel"]
    earned = members.join(months, "customer_id").where("month >= cohort_month").groupBy(
        *group, since("month").alias("months_since")).agg(F.sum("revenue").alias("revenue"))
    last = orders.agg(F.trunc(F.max("order_date"), "month").alias("last"))
    every = members.groupBy(*group).agg(F.count("*").alias("customers")).join(F.broadcast(last), F.col("cohort_month") <= F.col("last"))
    every = every.select(*group, "customers", F.explode(F.sequence(F.lit(0), since("last"))).alias("months_since"))
    found = earned.withColumnsRenamed({"cohort_month": "_month", "acquisition_channel": "_channel", "months_since": "_since"})
    same = ((F.col("cohort_month") == F.col("_month")) & F.col("acquisition_channel").eqNullSafe(F.col("_channel"))
            & (F.col("months_since") == F.col("_since")))
    so_far = Window.partitionBy(*group).orderBy("months_since")
    total = F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("decimal(38,2)")
    return every.join(found, same, "left").withColumn("cumulative_revenue", total).select(
        *group, "months_since", "customers", "cumulative_revenue",
        rounded_ratio(F.col("cumulative_revenue"), F.col("customers")).alias("revenue_per_customer"))


SIGNUP_COHORT_VALUE_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS c, acquisition_channel AS ch
  FROM shop_customers WHERE signup_date IS NOT NULL
), g AS (SELECT c, ch, count(*) AS n FROM m GROUP BY 1, 2
), months AS (
  SELECT g.*, CAST(unnest(generate_series(c, (SELECT date_trunc('month', max(order_date)) FROM shop_orders), INTERVAL 1 MONTH)) AS DATE) AS upto FROM g
), r AS (
  SELECT c, ch, date_trunc('month', order_date) AS month, sum(total_amount) AS r
  FROM m JOIN shop_orders USING (customer_id) WHERE order_date >= c GROUP BY 1, 2, 3
), s AS (
  SELECT months.c, months.ch, n, upto, coalesce(sum(r), 0) AS total
  FROM months LEFT JOIN r ON r.c = months.c AND r.ch IS NOT DISTINCT FROM months.ch AND month <= upto GROUP BY ALL
)
SELECT c AS cohort_month, ch AS acquisition_channel, CAST(date_diff('month', c, upto) AS INTEGER) AS months_since,
  CAST(n AS BIGINT) AS customers, CAST(total AS DECIMAL(38,2)) AS cumulative_revenue,
  {sql_rounded_ratio("total", "n")} AS revenue_per_customer
FROM s
"""
