"""Headline figures of any date range from small stored daily parts.

Most figures of a range are sums over its days. Distinct buyers are not: one who
orders on several days counts once. So the buyers of a day are stored by the day
of their previous order. A range's distinct buyers are those whose previous order
lies before the range, each counted on the first of their days in it. That table
has at most one row per pair of days, however many customers there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens import schema as S
from orderlens.functions.exact import count_where, mean, percent, round_money, sql_percent, sql_rounded_ratio
from orderlens.sources.sinks import replace_table

SUMS = ["total_orders", "revenue", "nonzero_sum", "nonzero_count", "returned", "cancelled"]


def store_daily_parts(orders: DataFrame, target: str) -> None:
    """Write ``target/days`` (sums per order date) and ``target/buyers`` (buyers
    per order date and the date of their previous order, null for their first).
    Orders without a date are left out; null customers are no buyers."""
    dated = orders.where("order_date is not null")
    nonzero = F.when(F.col("total_amount") != 0, F.col("total_amount"))
    status = lambda name: count_where(F.col("order_status") == name)
    replace_table(dated.groupBy(F.col("order_date").alias("day")).agg(
        F.count("*").alias("total_orders"), F.sum("total_amount").alias("revenue"), F.sum(nonzero).alias("nonzero_sum"),
        F.count(nonzero).alias("nonzero_count"), status(S.RETURNED).alias("returned"), status(S.CANCELLED).alias("cancelled"),
    ), f"{target}/days")
    visits = dated.where("customer_id is not null").select("customer_id", F.col("order_date").alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    replace_table(visits.withColumn("previous_day", previous).groupBy("day", "previous_day").agg(F.count("*").alias("buyers")),
                  f"{target}/buyers")


def _figures(sums: dict[str, Column], buyers: Column) -> list[Column]:
    orders = F.coalesce(sums["total_orders"], F.lit(0))
    return [
        orders.cast("bigint").alias("total_orders"), F.coalesce(buyers, F.lit(0)).cast("bigint").alias("purchasing_customers"),
        round_money(sums["revenue"]).alias("net_revenue"),
        mean(sums["nonzero_sum"], sums["nonzero_count"]).alias("average_order_value"),
        percent(sums["returned"], orders).alias("return_rate_pct"), percent(sums["cancelled"], orders).alias("cancellation_rate_pct"),
    ]


def range_kpis(spark: SparkSession, parts: str, first: dt.date, last: dt.date) -> DataFrame:
    """The six headline figures of the orders dated ``first`` to ``last``, from the stored parts."""
    within = F.col("day").between(F.lit(first), F.lit(last))
    days = spark.read.parquet(f"{parts}/days").where(within).agg(*(F.sum(c).alias(c) for c in SUMS))
    new = F.col("previous_day").isNull() | (F.col("previous_day") < F.lit(first))
    buyers = spark.read.parquet(f"{parts}/buyers").where(within & new).agg(F.sum("buyers").alias("buyers"))
    return days.join(buyers, F.lit(True)).select(*_figures({c: F.col(c) for c in SUMS}, F.col("buyers")))


def rolling_kpis(spark: SparkSession, parts: str, days: int = 30) -> DataFrame:
    """The headline figures of the trailing ``days`` days for every calendar day
    between the first and last order, from the stored parts alone."""
    stored = spark.read.parquet(f"{parts}/days")
    buyers = spark.read.parquet(f"{parts}/buyers")
    # A buyer of some day counts in the spans that reach back to it but not to the previous order.
    enters = F.greatest("day", F.date_add("previous_day", days))
    leaves = F.date_add("day", days)
    changes = buyers.select(F.explode(F.array(
        F.struct(enters.alias("day"), F.col("buyers").alias("change")),
        F.struct(leaves.alias("day"), (-F.col("buyers")).alias("change")))).alias("c")).select("c.*")
    changes = changes.groupBy("day").agg(F.sum("change").alias("change"))
    calendar = stored.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low is not null").select(
        F.explode(F.sequence("low", "high")).alias("day"))
    # One row per calendar day from here on.
    so_far = Window.orderBy("day")
    span = so_far.rowsBetween(-(days - 1), Window.currentRow)
    sums = {c: F.sum(c).over(span) for c in SUMS}
    return calendar.join(stored, "day", "left").join(changes, "day", "left").select(
        "day", *_figures(sums, F.sum("change").over(so_far)))


ROLLING_KPIS_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM shop_orders
), spans AS (
  SELECT day, o.* FROM days LEFT JOIN shop_orders o ON order_date BETWEEN day - 29 AND day
)
SELECT day, CAST(count(order_date) AS BIGINT) AS total_orders,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS purchasing_customers,
  CAST(sum(total_amount) AS DECIMAL(38,2)) AS net_revenue,
  {sql_rounded_ratio("sum(total_amount) FILTER (WHERE total_amount <> 0)",
                     "count(total_amount) FILTER (WHERE total_amount <> 0)")} AS average_order_value,
  {sql_percent("count(*) FILTER (WHERE order_status = 'Returned')", "count(order_date)")} AS return_rate_pct,
  {sql_percent("count(*) FILTER (WHERE order_status = 'Cancelled')", "count(order_date)")} AS cancellation_rate_pct
FROM spans GROUP BY day
"""
