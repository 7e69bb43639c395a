"""How customers move between RFM segments from quarter to quarter.

Orders are added up per customer and quarter once. A customer's figures on a
review day are the running totals of these parts, so no review day reads the
orders again. The quartiles of all days come from one global order per score,
with the day as its first term, instead of one window over a day's customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import DEFAULT_ROWS_PER_BUCKET, GlobalOrder, SortItem
from orderlens.plans.customers import RFM_AS_OF, segment_name
from orderlens.storage import materialize


def _quartile(rank: Column, rows: Column) -> Column:
    """Equal-count quartile of a rank from 1; the first ones take what is left over."""
    size, extra = F.floor(rows / 4), rows % 4
    longer = extra * (size + 1)
    return F.when(rank <= longer, F.ceil(rank / (size + 1))).otherwise(extra + F.ceil((rank - longer) / size)).cast("int")


def figures_on_review_days(orders: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """``review_day, customer_id, frequency, monetary, last_day`` of every customer
    with an order before that day. Days are numbers of days since 1970."""
    first_review = F.add_months(F.trunc("order_date", "quarter"), 3)
    parts = (
        orders.where(F.col("customer_id").isNotNull() & (first_review <= F.lit(as_of)))
        .groupBy("customer_id", first_review.alias("since"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spent"), F.max("order_date").alias("last"))
    )
    ordered = Window.partitionBy("customer_id").orderBy("since")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("since").over(ordered), -3), F.trunc(F.lit(as_of), "quarter"))
    totals = parts.select(
        "customer_id", "since", until.alias("until"), F.sum("n").over(so_far).alias("frequency"),
        F.sum("spent").over(so_far).alias("monetary"), F.unix_date(F.max("last").over(so_far)).alias("last_day"))
    days = F.explode(F.sequence("since", "until", F.expr("INTERVAL 3 MONTHS")))
    return totals.select(days.alias("day"), "customer_id", "frequency", "monetary", "last_day").withColumn(
        "review_day", F.unix_date("day")).drop("day")


def rfm_segment_migration(orders: DataFrame, as_of: dt.date = RFM_AS_OF,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Customers per review day, segment on the review day before (null for new
    buyers) and segment on that day. Review days are the first days of quarters
    up to ``as_of``; each scores the customers known by then from their orders
    before that day. Orders without a customer or a date take no part."""
    scored = materialize(figures_on_review_days(orders, as_of))
    per_day = scored.groupBy("review_day").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("review_day").rowsBetween(Window.unboundedPreceding, -1)
    days = F.broadcast(materialize(per_day.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))))
    rows = scored.count()
    terms = {"r": SortItem("last_day"), "f": SortItem("frequency"), "m": SortItem("monetary")}
    for score, term in terms.items():
        order = [SortItem("review_day"), term, SortItem("customer_id")]
        ranked = GlobalOrder(scored, order, rows=rows, rows_per_bucket=rows_per_bucket).row_number("_rank")
        scored = ranked.join(days, "review_day").withColumn(
            score, _quartile(F.col("_rank") - F.col("_before"), F.col("_rows"))).drop("_rank", "_rows", "_before")
    segment = segment_name(F.col("r"), F.col("f"), F.col("m"), F.col("frequency"))
    earlier = F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("review_day"))
    moves = scored.select("review_day", "customer_id", segment.alias("to_segment")).withColumn("from_segment", earlier)
    return moves.groupBy(F.date_from_unix_date("review_day").alias("review_day"), "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"))


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH o AS (SELECT customer_id, order_date, total_amount FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
days AS (
  SELECT CAST(d AS DATE) AS review_day
  FROM (SELECT unnest(generate_series(date_trunc('quarter', min(order_date)), TIMESTAMP '{RFM_AS_OF}', INTERVAL 3 MONTH)) AS d FROM o)
  WHERE d > (SELECT min(order_date) FROM o)
), b AS (
  SELECT review_day, customer_id, count(*) AS n, sum(total_amount) AS spent, max(order_date) AS last_day
  FROM days JOIN o ON order_date < review_day GROUP BY ALL
), s AS (
  SELECT *, ntile(4) OVER (PARTITION BY review_day ORDER BY last_day, customer_id) AS r,
    ntile(4) OVER (PARTITION BY review_day ORDER BY n, customer_id) AS f,
    ntile(4) OVER (PARTITION BY review_day ORDER BY spent NULLS LAST, customer_id) AS m
  FROM b
), named AS (
  SELECT review_day, customer_id, CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Champions' WHEN r >= 3 AND f >= 2 THEN 'Loyal'
    WHEN r <= 2 AND f >= 3 THEN 'At Risk' ELSE 'Developing' END AS segment
  FROM s
)
SELECT t.review_day, p.segment AS from_segment, t.segment AS to_segment, count(*) AS customers
FROM named t LEFT JOIN named p ON p.customer_id = t.customer_id AND p.review_day = t.review_day - INTERVAL 3 MONTH
GROUP BY ALL
"""
