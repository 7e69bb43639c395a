"""Data-quality reports and the table constraints, re-aimed as checks.

Parquet tables do not enforce keys, not-null columns or domains, so each
declared rule is a job that lists its violations as rows
(``table_name, rule, column_name, row_key, ...``). Checks over one table are a
single scan: the rules of a row are evaluated together and only violations are
exploded into output rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schema as S
from orderlens.functions.exact import count_where
from orderlens.functions.text import folded

DEFAULT_TOLERANCE = Decimal("0.02")


def row_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of each table, repeats included, as one row. Both scans read no
    column; their union is counted by one aggregate."""
    tagged = customers.select(F.lit(True).alias("_c")).unionByName(orders.select(F.lit(False).alias("_c")))
    return tagged.agg(
        count_where(F.col("_c")).alias("customers_count"),
        count_where(~F.col("_c")).alias("orders_count"),
    )


ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM shop_customers) AS customers_count,
       (SELECT count(*) FROM shop_orders) AS orders_count
"""


def quality_profile(orders: DataFrame) -> DataFrame:
    """Orders with a null payment method, a null rating, a total below zero."""
    return orders.agg(
        count_where(F.col("payment_method").isNull()).alias("missing_payment_method"),
        count_where(F.col("customer_rating").isNull()).alias("missing_rating"),
        count_where(F.col("total_amount") < 0).alias("negative_totals"),
    )


QUALITY_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE payment_method IS NULL) AS missing_payment_method,
       count(*) FILTER (WHERE customer_rating IS NULL) AS missing_rating,
       count(*) FILTER (WHERE total_amount < 0) AS negative_totals
FROM shop_orders
"""


def _expected_amount() -> Column:
    """subtotal x (1 - discount / 100) + shipping + tax, exact (no rounding)."""
    return (
        F.col("subtotal") * (F.lit(100) - F.col("discount_percent")) * F.lit(Decimal("0.01"))
        + F.col("shipping_cost")
        + F.col("tax_amount")
    )


def _inconsistent(tolerance: Decimal) -> Column:
    # Compared in hundredths so no division is involved: |100 x gap| > 100 x tolerance.
    gap_hundredths = (
        F.col("total_amount") * 100
        - F.col("subtotal") * (F.lit(100) - F.col("discount_percent"))
        - (F.col("shipping_cost") + F.col("tax_amount")) * 100
    )
    operands = ["subtotal", "discount_percent", "shipping_cost", "tax_amount", "total_amount", "order_status"]
    present = F.lit(True)
    for name in operands:
        present = present & F.col(name).isNotNull()
    return (
        present
        & (F.col("order_status") != F.lit(S.CANCELLED))
        & (F.abs(gap_hundredths) > F.lit(Decimal(str(tolerance)) * 100))
    )


def financial_consistency(orders: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Non-cancelled orders whose total is off by strictly more than the
    tolerance from discounted subtotal + shipping + tax. Rows with a null
    status or operand are skipped."""
    return orders.agg(count_where(_inconsistent(tolerance)).alias("inconsistent_rows"))


def _inconsistent_sql(tolerance: Decimal = DEFAULT_TOLERANCE) -> str:
    return f"""
  order_status IS NOT NULL AND order_status <> 'Cancelled'
  AND subtotal IS NOT NULL AND discount_percent IS NOT NULL AND shipping_cost IS NOT NULL
  AND tax_amount IS NOT NULL AND total_amount IS NOT NULL
  AND abs(total_amount * 100 - subtotal * (100 - discount_percent) - (shipping_cost + tax_amount) * 100)
      > {Decimal(str(tolerance)) * 100}
"""


FINANCIAL_CONSISTENCY_SQL = f"""
SELECT count(*) FILTER (WHERE {_inconsistent_sql()}) AS inconsistent_rows FROM shop_orders
"""


def inconsistent_orders(orders: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """The rows counted by ``financial_consistency``, with the expected amount
    and the gap, each rounded half away from zero to four places."""
    expected = _expected_amount()
    return orders.where(_inconsistent(tolerance)).select(
        "order_id",
        "total_amount",
        F.round(expected, 4).cast("decimal(20,4)").alias("expected"),
        F.round(F.col("total_amount") - expected, 4).cast("decimal(20,4)").alias("difference"),
    )


INCONSISTENT_ORDERS_SQL = f"""
SELECT order_id, total_amount,
  CAST(round(subtotal * (100 - discount_percent) * 0.01 + shipping_cost + tax_amount, 4) AS DECIMAL(20,4))
    AS expected,
  CAST(round(total_amount - (subtotal * (100 - discount_percent) * 0.01 + shipping_cost + tax_amount), 4)
    AS DECIMAL(20,4)) AS difference
FROM shop_orders WHERE {_inconsistent_sql()}
"""


def _violations(df: DataFrame, table: str, key: str, checks: list[tuple[str, Column, Column]],
                rule: str, with_value: bool) -> DataFrame:
    """One row per (input row, failed check). ``checks`` holds
    (column name, failure condition, offending value as text)."""
    entries = F.array_compact(
        F.array(
            *[
                F.when(failed, F.struct(F.lit(name).alias("column_name"), value.alias("bad_value")))
                for name, failed, value in checks
            ]
        )
    )
    exploded = df.select(F.col(key).alias("row_key"), F.explode(entries).alias("v"))
    columns = [
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.col("v.column_name").alias("column_name"),
        F.col("row_key").cast("bigint").alias("row_key"),
    ]
    if with_value:
        columns.append(F.col("v.bad_value").alias("bad_value"))
    return exploded.select(*columns)


def check_not_null(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every null in a required column; empty text is not null."""

    def checks(names):
        return [(n, F.col(n).isNull(), F.lit(None).cast("string")) for n in names]

    return _violations(customers, S.CUSTOMERS, "customer_id", checks(S.CUSTOMER_REQUIRED), "not_null", False).unionByName(
        _violations(orders, S.ORDERS, "order_id", checks(S.ORDER_REQUIRED), "not_null", False)
    )


def _not_null_sql(table: str, key: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
        f"CAST({key} AS BIGINT) AS row_key FROM {table} WHERE {c} IS NULL"
        for c in columns
    )


CHECK_NOT_NULL_SQL = (
    _not_null_sql(S.CUSTOMERS, "customer_id", S.CUSTOMER_REQUIRED)
    + " UNION ALL "
    + _not_null_sql(S.ORDERS, "order_id", S.ORDER_REQUIRED)
)


def _key_repeats(df: DataFrame, table: str, key: str) -> DataFrame:
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where((F.col("occurrences") > 1) | F.col(key).isNull()).select(
        F.lit(table).alias("table_name"),
        F.lit("primary_key").alias("rule"),
        F.lit(key).alias("column_name"),
        F.col(key).cast("bigint").alias("row_key"),
        F.col("occurrences"),
    )


def check_primary_key(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Key values held by two or more rows, and one row per table for null keys."""
    return _key_repeats(customers, S.CUSTOMERS, "customer_id").unionByName(
        _key_repeats(orders, S.ORDERS, "order_id")
    )


def _pk_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'primary_key' AS rule, '{key}' AS column_name, "
        f"CAST({key} AS BIGINT) AS row_key, CAST(count(*) AS BIGINT) AS occurrences FROM {table} "
        f"GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"
    )


CHECK_PRIMARY_KEY_SQL = _pk_sql(S.CUSTOMERS, "customer_id") + " UNION ALL " + _pk_sql(S.ORDERS, "order_id")


def check_foreign_key(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order rows whose non-null customer_id matches no customer. The anti-join
    is planned by Spark; adaptive execution broadcasts the customer keys when
    they are small and splits a hot customer's partition otherwise."""
    known = customers.select("customer_id").distinct()
    return (
        orders.where(F.col("customer_id").isNotNull())
        .join(known, "customer_id", "left_anti")
        .select(
            F.lit(S.ORDERS).alias("table_name"),
            F.lit("foreign_key").alias("rule"),
            F.lit("customer_id").alias("column_name"),
            F.col("order_id").cast("bigint").alias("row_key"),
            F.col("customer_id").cast("bigint").alias("missing_key"),
        )
    )


CHECK_FOREIGN_KEY_SQL = """
SELECT 'shop_orders' AS table_name, 'foreign_key' AS rule, 'customer_id' AS column_name,
  CAST(order_id AS BIGINT) AS row_key, CAST(customer_id AS BIGINT) AS missing_key
FROM shop_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
"""


def customer_domain_checks() -> list[tuple[str, Column, Column]]:
    age, tier = F.col("age"), F.col("loyalty_tier")
    low, high = S.AGE_RANGE
    return [
        ("age", age.isNotNull() & ~age.between(low, high), age.cast("string")),
        ("loyalty_tier", tier.isNotNull() & ~tier.isin(*S.LOYALTY_TIERS), tier),
    ]


def order_domain_checks() -> list[tuple[str, Column, Column]]:
    qty, rating = F.col("quantity"), F.col("customer_rating")
    low, high = S.RATING_RANGE
    return [
        ("quantity", qty.isNotNull() & (qty <= 0), qty.cast("string")),
        ("customer_rating", rating.isNotNull() & ~rating.between(low, high), rating.cast("string")),
    ]


def check_domains(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Ages outside 18-100, tiers other than exactly Bronze/Silver/Gold,
    quantities not above 0 and ratings outside 1-5; a null passes."""
    return _violations(customers, S.CUSTOMERS, "customer_id", customer_domain_checks(), "domain", True).unionByName(
        _violations(orders, S.ORDERS, "order_id", order_domain_checks(), "domain", True)
    )


CHECK_DOMAINS_SQL = """
SELECT 'shop_customers' AS table_name, 'domain' AS rule, 'age' AS column_name, customer_id AS row_key,
  CAST(age AS VARCHAR) AS bad_value FROM shop_customers WHERE age NOT BETWEEN 18 AND 100
UNION ALL
SELECT 'shop_customers', 'domain', 'loyalty_tier', customer_id, loyalty_tier FROM shop_customers
  WHERE loyalty_tier NOT IN ('Bronze', 'Silver', 'Gold')
UNION ALL
SELECT 'shop_orders', 'domain', 'quantity', order_id, CAST(quantity AS VARCHAR) FROM shop_orders WHERE quantity <= 0
UNION ALL
SELECT 'shop_orders', 'domain', 'customer_rating', order_id, CAST(customer_rating AS VARCHAR) FROM shop_orders
  WHERE customer_rating NOT BETWEEN 1 AND 5
"""


def duplicate_orders_report(orders: DataFrame) -> DataFrame:
    """Order keys held by two or more rows: copies, distinct versions (all 19
    columns, nulls equal), exact or conflict, and the sorted names of the
    columns whose values differ.

    Rows are shuffled once, by order_id; both aggregations then run within
    those partitions.
    """
    cols = S.ORDER_COLUMNS
    versions = (
        orders.where(F.col("order_id").isNotNull())
        .repartition("order_id")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    stats = [F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions")]
    for c in cols[1:]:
        stats += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    per_key = versions.groupBy("order_id").agg(*stats).where(F.col("copies") >= 2)

    def differs(c: str) -> Column:
        n = F.col(f"_n_{c}")
        return (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | ((n > 0) & (n < F.col("versions")))

    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(cols[1:])]))
    return per_key.select(
        "order_id",
        F.col("copies").cast("bigint").alias("copies"),
        "versions",
        F.when(F.col("versions") == 1, "exact").otherwise("conflict").alias("kind"),
        differing.alias("differing_columns"),
    )


def _duplicate_report_sql() -> str:
    cols = S.ORDER_COLUMNS
    stats = ", ".join(f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS d_{c}" for c in cols[1:])
    differing = ", ".join(f"CASE WHEN d_{c} > 1 THEN '{c}' END" for c in sorted(cols[1:]))
    all_cols = ", ".join(cols)
    return f"""
WITH v AS (SELECT {all_cols}, count(*) AS k FROM shop_orders WHERE order_id IS NOT NULL GROUP BY ALL),
g AS (SELECT order_id, sum(k) AS copies, count(*) AS versions, {stats} FROM v GROUP BY order_id HAVING sum(k) >= 2)
SELECT order_id, CAST(copies AS BIGINT) AS copies, CAST(versions AS BIGINT) AS versions,
  CASE WHEN versions = 1 THEN 'exact' ELSE 'conflict' END AS kind,
  list_filter([{differing}], lambda x: x IS NOT NULL) AS differing_columns
FROM g
"""


DUPLICATE_ORDERS_REPORT_SQL = _duplicate_report_sql()


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Exact repeated rows kept once, with ``conflicting`` true when another
    distinct row has the same order_id. One shuffle by order_id serves both
    the de-duplication and the per-key flag."""
    cols = S.ORDER_COLUMNS
    distinct_rows = orders.repartition("order_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    return distinct_rows.select(*cols, (versions > 1).alias("conflicting"))


DEDUPLICATE_ORDERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM shop_orders)
SELECT *, count(*) OVER (PARTITION BY order_id) > 1 AS conflicting FROM d
"""


def customer_duplicate_candidates(customers: DataFrame) -> DataFrame:
    """Normalised (first name, last name, city) shared by two or more distinct
    customer ids: NFKD, combining marks removed, lower case, trimmed, inner
    white space collapsed. Rows with any of the three null are skipped."""
    keys = customers.where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("city").isNotNull()
    ).select(
        "customer_id",
        folded(F.col("first_name")).alias("first_name_norm"),
        folded(F.col("last_name")).alias("last_name_norm"),
        folded(F.col("city")).alias("city_norm"),
    ).distinct()
    return (
        keys.groupBy("first_name_norm", "last_name_norm", "city_norm")
        .agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids"), F.count(F.lit(1)).alias("customers"))
        .where(F.col("customers") >= 2)
    )
