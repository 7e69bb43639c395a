"""Fast estimates for exploratory and very large runs.

Each estimate is one declarative aggregation, so Spark builds a partial
summary per task and merges the summaries after a shuffle of one small row per
group and task, however many orders a group holds:

* distinct buyers per month use HyperLogLog++ (``approx_count_distinct``),
  a fixed-size register array per month, exact to within a fraction of a
  percent at small counts;
* order-value quantiles use Greenwald-Khanna summaries (``percentile_approx``),
  whose size grows with the accuracy, not with the rows, and which return
  values that occur in the data;
* frequent products come from a frequent-items sketch (``approx_top_k``) of
  bounded size, and only the few candidates it finds are then counted;
* sampled KPIs read a Bernoulli sample, reproducible for a given seed and
  input layout.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import schema as S

# Relative standard deviation asked of the HyperLogLog++ sketch: 0.01 gives
# 2^14 registers (about 12 KB per month) and keeps five standard deviations
# within 5% of the exact count.
BUYERS_RSD = 0.01

# Rank accuracy of the quantile summaries: 1 / 10000 of a group's orders.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_buyers_monthly(orders: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    """Estimated distinct buyers per calendar month of ``order_date``.

    Rows without a date or a customer are ignored; repeated rows do not count
    twice, since the sketch only sees each value's hash.
    """
    known = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return known.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_estimate")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``total_amount`` per
    product category (null is its own category), with the exact row count."""
    money = S.ORDER_SCHEMA["total_amount"].dataType.simpleString()
    valued = orders.where(F.col("total_amount").isNotNull())
    agg = valued.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total_amount", list(QUANTILES), accuracy).alias("_q"),
    )
    return agg.select(
        "product_category",
        "orders",
        *[F.col("_q")[i].cast(money).alias(f"p{round(q * 100)}") for i, q in enumerate(QUANTILES)],
    )


def approx_top_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products (category and name as written, null included) that make up at
    least ``share`` of all order rows, repeats counted, with their row counts.

    A frequent-items sketch over hashes of the products finds every candidate in
    memory that depends on ``share`` alone: its estimates never fall below the
    true counts, and it tracks ten times as many items as can reach the share.
    Only the candidates' rows are then counted, and ``rows >= share * N`` is
    compared exactly. ``share`` must be at least 0.0001, which bounds the sketch."""
    if not 0.0001 <= share <= 1:
        raise ValueError("share must be between 0.0001 and 1")
    tracked = math.ceil(10 / share)
    product = F.xxhash64("product_category", "product_name")
    sketch = orders.select(product.alias("_product")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(_product, {tracked}, {tracked})").alias("top")
    ).first()
    threshold = Decimal(str(share)) * sketch.n
    candidates = [item["item"] for item in sketch.top or [] if item["count"] >= threshold]
    per_product = orders.where(product.isin(candidates)).groupBy("product_category", "product_name").agg(
        F.count(F.lit(1)).alias("rows_estimate")
    )
    return per_product.where(F.col("rows_estimate") >= F.lit(threshold))


def sampled_executive_kpis(orders: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Headline KPIs from a Bernoulli sample that keeps each row with
    probability ``fraction``.

    Totals (orders, revenue) are scaled by ``1 / fraction``; the distinct buyer
    count is the sample's own, a lower bound; the mean order value (of non-zero
    totals) and the return and cancellation rates are the sample's. A hash of
    ``seed`` and the row decides, so the same seed and rows give the same
    figures, however the table is split; equal rows share their fate.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    draw = F.pmod(F.xxhash64(F.lit(seed), *orders.columns), F.lit(1 << 40))
    sample = orders.where(draw < int(fraction * (1 << 40)))
    nonzero = F.when(F.col("total_amount") != 0, F.col("total_amount"))
    agg = sample.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("customer_id").alias("purchasing_customers"),
        F.sum("total_amount").cast("double").alias("_revenue"),
        F.avg(nonzero.cast("double")).alias("average_order_value"),
        F.count(F.when(F.col("order_status") == S.RETURNED, 1)).alias("_returned"),
        F.count(F.when(F.col("order_status") == S.CANCELLED, 1)).alias("_cancelled"),
    )
    scale = F.lit(1.0 / fraction)

    def rate(count: str):
        return F.when(F.col("_n") > 0, F.lit(100.0) * F.col(count) / F.col("_n"))

    return agg.select(
        (F.col("_n") * scale).alias("total_orders"),
        "purchasing_customers",
        (F.coalesce(F.col("_revenue"), F.lit(0.0)) * scale).alias("net_revenue"),
        "average_order_value",
        rate("_returned").alias("return_rate_pct"),
        rate("_cancelled").alias("cancellation_rate_pct"),
    )
