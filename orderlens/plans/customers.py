"""Customer-level analyses: lifetime metrics, retention, RFM, baskets, revenue
concentration, cohorts and repeat intervals.

Orders are always aggregated per customer before they meet the customer
table, so a heavy buyer (the guest account holds about a tenth of all orders)
collapses to one row in the map-side partial aggregate instead of skewing the
join. Rankings over all customers use ``orderlens.operators.ranking``, which
keeps every task's share bounded instead of sorting all customers in one.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exact import (
    mean,
    percent,
    round_money,
    rounded_ratio,
    sql_percent,
    sql_rounded_ratio,
)
from orderlens.operators.ranking import DEFAULT_ROWS_PER_BUCKET, GlobalOrder, SortItem, tile_from_rank
from orderlens.storage import materialize

RFM_AS_OF = dt.date(2026, 1, 1)


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("_orders"),
            F.sum("total_amount").alias("_spend"),
            F.count_distinct("product_category").alias("_categories"),
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
        )
    )


def customer_metrics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, loyalty_tier, acquisition_channel,
    preferred_device), non-buyers included. An exactly repeated customer row
    counts its orders again, as a join of every customer row with its orders
    would."""
    per_customer = _orders_per_customer(orders)
    joined = customers.select(
        "customer_id", "loyalty_tier", "acquisition_channel", "preferred_device"
    ).join(per_customer, "customer_id", "left")
    order_count = F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint")
    return joined.groupBy("customer_id", "loyalty_tier", "acquisition_channel", "preferred_device").agg(
        order_count.alias("order_count"),
        F.coalesce(F.sum("_spend"), F.lit(0)).cast("decimal(38,2)").alias("lifetime_value"),
        F.coalesce(F.max("_categories"), F.lit(0)).cast("bigint").alias("category_diversity"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
        F.when(order_count >= 2, 1).otherwise(0).cast("int").alias("repeat_customer"),
    )


_ORDERS_PER_CUSTOMER_SQL = """
  SELECT customer_id, count(order_id) AS n, sum(total_amount) AS s,
         count(DISTINCT product_category) AS cats, min(order_date) AS first_d, max(order_date) AS last_d
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1
"""

CUSTOMER_METRICS_SQL = f"""
WITH o AS ({_ORDERS_PER_CUSTOMER_SQL})
SELECT c.customer_id, c.loyalty_tier, c.acquisition_channel, c.preferred_device,
  CAST(coalesce(sum(o.n), 0) AS BIGINT) AS order_count,
  CAST(coalesce(sum(o.s), 0) AS DECIMAL(38,2)) AS lifetime_value,
  CAST(coalesce(max(o.cats), 0) AS BIGINT) AS category_diversity,
  min(o.first_d) AS first_order_date, max(o.last_d) AS last_order_date,
  CAST(CASE WHEN coalesce(sum(o.n), 0) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS repeat_customer
FROM shop_customers c LEFT JOIN o ON c.customer_id = o.customer_id
GROUP BY 1, 2, 3, 4
"""


def retention_by_segment(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Means of the customer metrics and the repeat rate per loyalty tier and
    acquisition channel."""
    metrics = customer_metrics(customers, orders)
    grouped = metrics.groupBy("loyalty_tier", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("order_count").alias("_orders"),
        F.sum("lifetime_value").alias("_ltv"),
        F.sum("category_diversity").alias("_cats"),
        F.sum("repeat_customer").alias("_repeat"),
    )
    n = F.col("customers")
    return grouped.select(
        "loyalty_tier",
        "acquisition_channel",
        "customers",
        mean(F.col("_orders"), n).alias("avg_orders"),
        mean(F.col("_ltv"), n).alias("avg_ltv"),
        mean(F.col("_cats"), n).alias("avg_category_diversity"),
        percent(F.col("_repeat"), n).alias("repeat_customer_rate_pct"),
    ).orderBy(F.col("repeat_customer_rate_pct").desc_nulls_first(), F.col("avg_ltv").desc_nulls_first())


RETENTION_BY_SEGMENT_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL})
SELECT loyalty_tier, acquisition_channel, CAST(count(*) AS BIGINT) AS customers,
  {sql_rounded_ratio("sum(order_count)", "count(*)")} AS avg_orders,
  {sql_rounded_ratio("sum(lifetime_value)", "count(*)")} AS avg_ltv,
  {sql_rounded_ratio("sum(category_diversity)", "count(*)")} AS avg_category_diversity,
  {sql_percent("sum(repeat_customer)", "count(*)")} AS repeat_customer_rate_pct
FROM m GROUP BY 1, 2
"""


def segment_name(r: Column, f: Column, m: Column, frequency: Column) -> Column:
    return (
        F.when((r >= 3) & (f >= 3) & (m >= 3), "Champions")
        .when((r >= 3) & (f >= 2), "Loyal")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when(frequency == 0, "Inactive")
        .otherwise("Developing")
    )


def rfm_base(customers: DataFrame, orders: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and spend per distinct customer_id. A customer row
    repeated k times repeats its orders k times."""
    copies = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_copies"))
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("total_amount").alias("_spend"),
            F.max("order_date").alias("_last"),
        )
    )
    return copies.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("_last")).cast("int").alias("recency_days"),
        F.coalesce(F.col("_orders") * F.col("_copies"), F.lit(0)).cast("bigint").alias("frequency"),
        (F.col("_spend") * F.col("_copies")).cast("decimal(38,2)").alias("_monetary"),
    )


def rfm_segments(customers: DataFrame, orders: DataFrame, as_of: dt.date = RFM_AS_OF,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Equal-count quartile scores for recency (descending, nulls first),
    frequency and spend (ascending, nulls last), ties by customer_id, and one
    of five segments, first match: Champions, Loyal, At Risk, Inactive,
    Developing."""
    base = materialize(rfm_base(customers, orders, as_of))
    rows = base.count()
    ident = SortItem("customer_id")
    orders_by = {
        "r_score": [SortItem("recency_days", descending=True, nulls_first=True), ident],
        "f_score": [SortItem("frequency"), ident],
        "m_score": [SortItem("_monetary", nulls_first=False), ident],
    }
    scored = base
    for score, order in orders_by.items():
        ranked = GlobalOrder(scored, order, rows=rows, rows_per_bucket=rows_per_bucket).row_number("_rank")
        scored = ranked.withColumn(score, tile_from_rank(F.col("_rank"), rows)).drop("_rank")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        round_money(F.col("_monetary")).alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        segment_name(F.col("r_score"), F.col("f_score"), F.col("m_score"), F.col("frequency")).alias("rfm_segment"),
    ).orderBy(F.col("monetary").desc_nulls_last())


def _rfm_sql(as_of: dt.date = RFM_AS_OF) -> str:
    return f"""
WITH o AS (
  SELECT customer_id, count(*) AS n, sum(total_amount) AS s, max(order_date) AS last_d
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1
), c AS (SELECT customer_id, count(*) AS k FROM shop_customers GROUP BY 1),
b AS (
  SELECT c.customer_id, CAST(DATE '{as_of.isoformat()}' - o.last_d AS INTEGER) AS recency_days,
    CAST(coalesce(o.n * c.k, 0) AS BIGINT) AS frequency, o.s * c.k AS monetary
  FROM c LEFT JOIN o ON c.customer_id = o.customer_id
), s AS (
  SELECT *,
    CAST(ntile(4) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
    CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
    CAST(ntile(4) OVER (ORDER BY monetary ASC NULLS LAST, customer_id) AS INTEGER) AS m_score
  FROM b
)
SELECT customer_id, recency_days, frequency, CAST(round(monetary, 2) AS DECIMAL(38,2)) AS monetary,
  r_score, f_score, m_score,
  CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Champions'
       WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal'
       WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
       WHEN frequency = 0 THEN 'Inactive'
       ELSE 'Developing' END AS rfm_segment
FROM s ORDER BY monetary DESC NULLS LAST
"""


RFM_SEGMENTS_SQL = _rfm_sql()


def customer_baskets(orders: DataFrame) -> DataFrame:
    """Each buyer's basket: the sorted distinct non-null categories over their
    whole history. The set per customer is bounded by the category list."""
    return (
        orders.where(F.col("customer_id").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("product_category")).alias("basket"))
    )


def _basket_pairs(basket: str) -> Column:
    return F.expr(
        f"flatten(transform(sequence(0, size({basket}) - 1), i -> "
        f"transform(slice({basket}, i + 2, size({basket}) - i - 1), "
        f"b -> named_struct('category_a', {basket}[i], 'category_b', b))))"
    )


def _pair_counts(orders: DataFrame) -> DataFrame:
    """Customers per category pair. Identical baskets are counted first, so the
    pairs are expanded once per distinct basket rather than once per buyer."""
    baskets = customer_baskets(orders).groupBy("basket").agg(F.count(F.lit(1)).alias("_buyers"))
    pairs = baskets.where(F.size("basket") >= 2).select(F.explode(_basket_pairs("basket")).alias("p"), "_buyers")
    return pairs.groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b")).agg(
        F.sum("_buyers").cast("bigint").alias("customers_buying_both")
    )


def category_affinity(orders: DataFrame) -> DataFrame:
    """For each unordered category pair (a < b in binary order), the number of
    customers whose basket holds both."""
    return _pair_counts(orders).orderBy(F.col("customers_buying_both").desc(), "category_a", "category_b")


_BASKET_ROWS_SQL = """
  SELECT DISTINCT customer_id, product_category AS c FROM shop_orders
  WHERE customer_id IS NOT NULL AND product_category IS NOT NULL
"""

CATEGORY_AFFINITY_SQL = f"""
WITH b AS ({_BASKET_ROWS_SQL})
SELECT x.c AS category_a, y.c AS category_b, CAST(count(*) AS BIGINT) AS customers_buying_both
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.c < y.c
GROUP BY 1, 2 ORDER BY 3 DESC
"""


def category_pair_lift(orders: DataFrame) -> DataFrame:
    """Support, confidence both ways and lift of each category pair over
    customer baskets. N is the number of non-empty baskets."""
    baskets = customer_baskets(orders).groupBy("basket").agg(F.count(F.lit(1)).alias("_buyers"))
    singles = baskets.select(F.explode("basket").alias("category"), "_buyers").groupBy("category").agg(
        F.sum("_buyers").alias("_n")
    )
    buyers = baskets.agg(F.sum("_buyers")).first()[0] or 0
    pairs = _pair_counts(orders)
    a = singles.select(F.col("category").alias("category_a"), F.col("_n").alias("_na"))
    b = singles.select(F.col("category").alias("category_b"), F.col("_n").alias("_nb"))
    nab = F.col("customers_buying_both").cast("double")
    return (
        pairs.join(F.broadcast(a), "category_a")
        .join(F.broadcast(b), "category_b")
        .select(
            "category_a",
            "category_b",
            F.col("customers_buying_both").alias("pair_customers"),
            (nab / F.lit(float(buyers))).alias("support"),
            (nab / F.col("_na")).alias("confidence_a_to_b"),
            (nab / F.col("_nb")).alias("confidence_b_to_a"),
            (nab * F.lit(float(buyers)) / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"),
        )
    )


CATEGORY_PAIR_LIFT_SQL = f"""
WITH b AS ({_BASKET_ROWS_SQL}),
n AS (SELECT count(DISTINCT customer_id) AS total FROM b),
s AS (SELECT c, count(*) AS k FROM b GROUP BY 1),
p AS (SELECT x.c AS a, y.c AS bb, count(*) AS k FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.c < y.c GROUP BY 1, 2)
SELECT p.a AS category_a, p.bb AS category_b, CAST(p.k AS BIGINT) AS pair_customers,
  CAST(p.k AS DOUBLE) / n.total AS support,
  CAST(p.k AS DOUBLE) / sa.k AS confidence_a_to_b,
  CAST(p.k AS DOUBLE) / sb.k AS confidence_b_to_a,
  CAST(p.k AS DOUBLE) * n.total / (CAST(sa.k AS DOUBLE) * sb.k) AS lift
FROM p JOIN s sa ON sa.c = p.a JOIN s sb ON sb.c = p.bb, n
"""


def customer_revenue_curve(orders: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Buyers ranked by revenue (descending, null first; ties by customer_id,
    the null id last) with running revenue shared by tied buyers, the grand
    total, the rank and the buyer count. Rows with a null customer_id form one
    more buyer row."""
    per_customer = materialize(orders.groupBy("customer_id").agg(F.sum("total_amount").alias("revenue")))
    order = [SortItem("revenue", descending=True, nulls_first=True), SortItem("customer_id")]
    ranking = GlobalOrder(per_customer, order, rows_per_bucket=rows_per_bucket)
    ranked = ranking.running_total("revenue", 1, "customer_rank", "cumulative_revenue", "total_revenue")
    return ranked.select(
        "customer_id",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("cumulative_revenue").cast("decimal(38,2)").alias("cumulative_revenue"),
        F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        "customer_rank",
        F.lit(ranking.rows).cast("bigint").alias("customer_count"),
    )


CUSTOMER_REVENUE_CURVE_SQL = """
WITH r AS (SELECT customer_id, sum(total_amount) AS revenue FROM shop_orders GROUP BY 1)
SELECT customer_id, CAST(revenue AS DECIMAL(38,2)) AS revenue,
  CAST(sum(revenue) OVER (ORDER BY revenue DESC NULLS FIRST
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue,
  CAST(sum(revenue) OVER () AS DECIMAL(38,2)) AS total_revenue,
  CAST(row_number() OVER (ORDER BY revenue DESC NULLS FIRST, customer_id ASC NULLS LAST) AS BIGINT)
    AS customer_rank,
  CAST(count(*) OVER () AS BIGINT) AS customer_count
FROM r
"""


def pareto_share(orders: DataFrame, threshold: Decimal = Decimal("0.80"),
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The least 100 x rank / buyers at which the running revenue reaches
    ``threshold`` x total revenue (compared exactly; reversed when the total is
    negative). Null when nothing qualifies or the total is 0 or null."""
    curve = customer_revenue_curve(orders, rows_per_bucket)
    limit = F.lit(Decimal(str(threshold))) * F.col("total_revenue")
    qualifies = F.when(F.col("total_revenue") > 0, F.col("cumulative_revenue") >= limit).when(
        F.col("total_revenue") < 0, F.col("cumulative_revenue") <= limit
    )
    best = curve.where(qualifies).agg(F.min("customer_rank").alias("_rank"), F.max("customer_count").alias("_n"))
    return best.select(
        rounded_ratio(F.col("_rank") * 100, F.col("_n"), 6).alias("pct_customers_to_reach_80pct_revenue")
    )


PARETO_SHARE_SQL = f"""
WITH c AS ({CUSTOMER_REVENUE_CURVE_SQL})
SELECT {sql_rounded_ratio("min(customer_rank) * 100", "max(customer_count)", 6)}
  AS pct_customers_to_reach_80pct_revenue
FROM c WHERE (total_revenue > 0 AND cumulative_revenue >= 0.80 * total_revenue)
          OR (total_revenue < 0 AND cumulative_revenue <= 0.80 * total_revenue)
"""


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, and how many of
    them order in each later month. One shuffle by customer: each buyer's set
    of active months is bounded by the calendar."""
    months = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc("order_date", "month")).alias("_months"))
        .select("customer_id", F.array_min("_months").alias("cohort_month"), "_months")
    )
    active = months.select("cohort_month", F.explode("_months").alias("_month")).select(
        "cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_since")
    )
    sizes = months.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return (
        counts.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM shop_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), f AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (
  SELECT f.cohort_month,
    CAST((year(a.m) - year(f.cohort_month)) * 12 + month(a.m) - month(f.cohort_month) AS INTEGER) AS months_since,
    count(*) AS active_customers
  FROM a JOIN f USING (customer_id) GROUP BY 1, 2
)
SELECT g.cohort_month, g.months_since, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
  CAST(g.active_customers AS BIGINT) AS active_customers,
  {sql_percent("g.active_customers", "sz.cohort_size")} AS retention_pct
FROM g JOIN sz USING (cohort_month) ORDER BY 1, 2
"""


def repeat_purchase_intervals(orders: DataFrame) -> DataFrame:
    """For each buyer with two or more distinct ordering days: the count, the
    first and last day, and the mean gap in days between consecutive days."""
    days = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_date").alias("order_days"),
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
        )
        .where(F.col("order_days") >= 2)
    )
    return days.select(
        "customer_id",
        "order_days",
        "first_day",
        "last_day",
        rounded_ratio(F.datediff("last_day", "first_day"), F.col("order_days") - 1, 6).alias("mean_gap_days"),
    )


REPEAT_PURCHASE_INTERVALS_SQL = f"""
WITH d AS (
  SELECT customer_id, count(DISTINCT order_date) AS order_days, min(order_date) AS first_day,
         max(order_date) AS last_day
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
)
SELECT customer_id, CAST(order_days AS BIGINT) AS order_days, first_day, last_day,
  {sql_rounded_ratio("last_day - first_day", "order_days - 1", 6)} AS mean_gap_days
FROM d WHERE order_days >= 2
"""


def customer_360(customers: DataFrame, orders: DataFrame,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One profile row per customer: tier and country, order count, lifetime
    value, last order date, favourite category (greatest spend, ties by the
    binary-smallest name) and RFM segment, over de-duplicated inputs."""
    people = customers.distinct()
    sales = orders.distinct()
    profile = people.groupBy("customer_id").agg(
        F.min(F.struct("loyalty_tier", "country")).alias("_p")
    )
    per_customer = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("total_amount").alias("_spend"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    by_category = (
        sales.where(F.col("customer_id").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("customer_id", "product_category")
        .agg(F.sum("total_amount").alias("_cat_spend"))
        .groupBy("customer_id")
        .agg(
            F.min_by(
                "product_category",
                F.struct(F.col("_cat_spend").isNull(), -F.col("_cat_spend"), F.col("product_category")),
            ).alias("top_category")
        )
    )
    segments = rfm_segments(people, sales, rows_per_bucket=rows_per_bucket).select("customer_id", "rfm_segment")
    return (
        profile.join(per_customer, "customer_id", "left")
        .join(by_category, "customer_id", "left")
        .join(segments, "customer_id", "left")
        .select(
            "customer_id",
            F.col("_p.loyalty_tier").alias("loyalty_tier"),
            F.col("_p.country").alias("country"),
            F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(38,2)").alias("lifetime_value"),
            "last_order_date",
            "top_category",
            "rfm_segment",
        )
    )
