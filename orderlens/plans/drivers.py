"""What drives revenue: products behind yearly growth, the effect of coupons, and
the traits of first orders that lead to more."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exact import percent, rounded_ratio, sql_percent, sql_rounded_ratio

AS_OF = dt.date(2026, 1, 1)
REPEAT_WINDOW_DAYS = 180
NO_COUPON = "No coupon"
TRAITS = ["product_category", "sales_channel", "shipping_method", "payment_method", "coupon_code", "order_status"]


def product_growth_drivers(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Each product's revenue change against the year before, for every calendar
    year that ended before ``as_of`` and has orders in it and the year before.

    ``volume_effect`` is the change in units at the former mean price, and
    ``price_effect`` the rest; both are null for products without former units.
    ``growth_points`` is the change in percent of all revenue of the year before.
    Products that appear in only one of the two years count with 0 in the other,
    so a year's changes add up to the change of all revenue."""
    per_year = orders.groupBy(F.year("order_date").alias("year"), "product_category", "product_name").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
    ).where(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)) <= F.lit(as_of))
    # Every figure stands in its own year and, as the former one, in the next.
    figures = lambda year, now, before: F.struct(
        year.alias("year"), now("revenue").alias("revenue"), before("revenue").alias("previous_revenue"),
        now("units").alias("units"), before("units").alias("previous_units"), now("there").alias("is_now"), before("there").alias("is_before"))
    zero = lambda c: F.col(c) * 0
    both = per_year.withColumn("there", F.lit(1)).select("product_category", "product_name", F.explode(F.array(
        figures(F.col("year"), F.col, zero), figures(F.col("year") + 1, zero, F.col))).alias("f")).select("product_category", "product_name", "f.*")
    sums = [F.sum(c).alias(c) for c in ("revenue", "previous_revenue", "units", "previous_units")]
    years = (both.groupBy("year").agg(F.sum("previous_revenue").alias("_all"), F.max("is_now").alias("_now"), F.max("is_before").alias("_before"))
             .where("_now = 1 and _before = 1").select("year", "_all"))
    change = F.col("revenue") - F.col("previous_revenue")
    former, more = F.when(F.col("previous_units") > 0, F.col("previous_units")), F.col("units") - F.col("previous_units")
    money = lambda c: F.col(c).cast("decimal(38,2)").alias(c)
    return both.groupBy("year", "product_category", "product_name").agg(*sums).join(years, "year").select(
        "year", "product_category", "product_name", money("revenue"), money("previous_revenue"),
        change.cast("decimal(38,2)").alias("change"),
        rounded_ratio(more * F.col("previous_revenue"), former).alias("volume_effect"),
        rounded_ratio(change * former - more * F.col("previous_revenue"), former).alias("price_effect"),
        percent(change, F.col("_all"), 4).alias("growth_points"))


PRODUCT_GROWTH_DRIVERS_SQL = f"""
WITH p AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, product_category AS c, product_name AS n,
    coalesce(sum(total_amount), 0) AS r, coalesce(sum(quantity), 0) AS u
  FROM shop_orders WHERE order_date < DATE '2026-01-01' GROUP BY 1, 2, 3
), y AS (SELECT year, sum(r) AS total FROM p GROUP BY 1
), pairs AS (SELECT a.year, b.total FROM y a JOIN y b ON a.year = b.year + 1
), j AS (
  SELECT pairs.year, pairs.total, x.c, x.n,
    coalesce(sum(r) FILTER (WHERE x.year = pairs.year), 0) AS r, coalesce(sum(r) FILTER (WHERE x.year < pairs.year), 0) AS pr,
    coalesce(sum(u) FILTER (WHERE x.year = pairs.year), 0) AS u, coalesce(sum(u) FILTER (WHERE x.year < pairs.year), 0) AS pu
  FROM pairs JOIN p x ON x.year IN (pairs.year, pairs.year - 1) GROUP BY ALL
)
SELECT year, c AS product_category, n AS product_name, CAST(r AS DECIMAL(38,2)) AS revenue,
  CAST(pr AS DECIMAL(38,2)) AS previous_revenue, CAST(r - pr AS DECIMAL(38,2)) AS change,
  CASE WHEN pu > 0 THEN {sql_rounded_ratio("(u - pu) * CAST(pr AS DECIMAL(18,2))", "pu")} END AS volume_effect,
  CASE WHEN pu > 0 THEN {sql_rounded_ratio("CAST(r - pr AS DECIMAL(18,2)) * pu - (u - pu) * CAST(pr AS DECIMAL(18,2))", "pu")} END AS price_effect,
  {sql_percent("(r - pr)", "total", 4)} AS growth_points
FROM j
"""


def promotion_uplift(orders: DataFrame) -> DataFrame:
    """Per coupon, how its orders' mean value compares with that of orders
    without coupon in the same category and calendar month.

    Orders count if they have a date and a total. ``matched_orders`` are those
    with such a counterpart; the means are taken over them alone, and are null
    where there are none."""
    coupon = F.when(F.col("coupon_code") != NO_COUPON, F.col("coupon_code"))
    groups = orders.where("order_date is not null and total_amount is not null").groupBy(
        coupon.alias("coupon_code"), "product_category", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("total"),
        F.sum("discount_percent").alias("discounts"), F.count("discount_percent").alias("discounted"))
    plain = groups.where("coupon_code is null").select(
        F.col("product_category").alias("_category"), F.col("month").alias("_month"),
        (F.col("total").cast("double") / F.col("orders")).alias("baseline"))
    same = F.col("product_category").eqNullSafe(F.col("_category")) & (F.col("month") == F.col("_month"))
    matched = lambda c: F.sum(F.when(F.col("baseline").isNotNull(), c))
    sums = groups.where("coupon_code is not null").join(plain, same, "left").groupBy("coupon_code").agg(
        F.sum("orders").alias("orders"), F.coalesce(matched(F.col("orders")), F.lit(0)).alias("matched_orders"),
        matched(F.col("total")).cast("double").alias("total"), matched(F.col("baseline") * F.col("orders")).alias("expected"),
        matched(F.col("discounts")).cast("double").alias("discounts"), matched(F.col("discounted")).alias("discounted"))
    per_order = lambda c, n="matched_orders": F.col(c) / F.nullif(n, F.lit(0))
    return sums.select(
        "coupon_code", "orders", "matched_orders", per_order("total").alias("avg_order_value"),
        per_order("expected").alias("baseline_value"), per_order("discounts", "discounted").alias("avg_discount_pct"),
        (100 * (F.col("total") - F.col("expected")) / F.nullif("expected", F.lit(0.0))).alias("uplift_pct"))


PROMOTION_UPLIFT_SQL = """
WITH o AS (
  SELECT *, date_trunc('month', order_date) AS m, coupon_code IS NULL OR coupon_code = 'No coupon' AS plain
  FROM shop_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL
), b AS (SELECT product_category AS c, m, avg(CAST(total_amount AS DOUBLE)) AS baseline FROM o WHERE plain GROUP BY 1, 2
), x AS (
  SELECT o.*, baseline FROM o LEFT JOIN b ON o.product_category IS NOT DISTINCT FROM b.c AND o.m = b.m WHERE NOT plain
)
SELECT coupon_code, CAST(count(*) AS BIGINT) AS orders, CAST(count(baseline) AS BIGINT) AS matched_orders,
  avg(CAST(total_amount AS DOUBLE)) FILTER (WHERE baseline IS NOT NULL) AS avg_order_value,
  avg(baseline) AS baseline_value,
  avg(CAST(discount_percent AS DOUBLE)) FILTER (WHERE baseline IS NOT NULL) AS avg_discount_pct,
  100 * (avg(CAST(total_amount AS DOUBLE)) FILTER (WHERE baseline IS NOT NULL) - avg(baseline)) / nullif(avg(baseline), 0) AS uplift_pct
FROM x GROUP BY 1
"""


def repeat_purchase_drivers(orders: DataFrame, as_of: dt.date = AS_OF, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """For each trait of a customer's first ordering day, how many of the
    customers with it order again within ``window_days`` days.

    Orders before ``as_of`` with customer and date count, and customers whose
    first day lies more than ``window_days`` before it. Null is a value like any
    other; a customer whose first orders differ counts under each value."""
    known = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(as_of)))
    # One customer has at most one entry per calendar day.
    customers = known.groupBy("customer_id").agg(F.collect_set("order_date").alias("days")).select(
        "customer_id", F.array_min("days").alias("order_date"), "days").where(
        F.date_diff(F.lit(as_of), "order_date") > window_days)
    again = F.exists("days", lambda d: (d > F.col("order_date")) & (d <= F.date_add("order_date", window_days)))
    first = known.join(customers.select("customer_id", "order_date", again.alias("again")), ["customer_id", "order_date"])
    traits = F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS)))
    each = first.select("customer_id", "again", traits.alias("t")).select("customer_id", "again", "t.*").distinct()
    return each.groupBy("trait", "value").agg(
        F.count("*").alias("customers"), F.count_if("again").alias("repeat_customers")).withColumn(
        "repeat_rate_pct", percent(F.col("repeat_customers"), F.col("customers")))


_TRAIT_ROWS = " UNION ALL ".join(f"SELECT customer_id, again, '{t}' AS trait, {t} AS value FROM f" for t in TRAITS)
REPEAT_PURCHASE_DRIVERS_SQL = f"""
WITH k AS (SELECT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date < DATE '2026-01-01'
), d AS (SELECT customer_id, min(order_date) AS day FROM k GROUP BY 1 HAVING min(order_date) < DATE '2026-01-01' - 180
), f AS (
  SELECT k.*, k.customer_id IN (
    SELECT x.customer_id FROM k x JOIN d USING (customer_id) WHERE x.order_date BETWEEN day + 1 AND day + 180) AS again
  FROM k JOIN d ON k.customer_id = d.customer_id AND order_date = day
)
SELECT trait, value, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(count(DISTINCT customer_id) FILTER (WHERE again) AS BIGINT) AS repeat_customers,
  {sql_percent("count(DISTINCT customer_id) FILTER (WHERE again)", "count(DISTINCT customer_id)")} AS repeat_rate_pct
FROM ({_TRAIT_ROWS}) GROUP BY 1, 2
"""
