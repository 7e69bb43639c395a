"""A star schema for dashboard tools: order facts with customer, product and
calendar tables.

Products have no key of their own in the orders. They get one from a stored
dictionary that only grows: a product met before keeps its key in every later
run, and new ones take keys above all given so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import schema as S
from orderlens.sources.merge import read_stored
from orderlens.sources.sinks import replace_table

PRODUCT = ["product_category", "product_name"]
MEASURES = [c for c in S.ORDER_COLUMNS if c not in ("order_id", "customer_id", *PRODUCT)]


def extend_products(orders: DataFrame, target: str) -> DataFrame:
    """Add the products of ``orders`` that ``target`` lacks, each with a new
    ``product_key``, and return the whole table. Null is a category or name like
    any other, and texts are compared exactly."""
    products = orders.select(*PRODUCT).distinct()
    known = read_stored(orders.sparkSession, target)
    first = 1
    if known is not None:
        same = [products[c].eqNullSafe(known[c]) for c in PRODUCT]
        first += known.agg(F.coalesce(F.max("product_key"), F.lit(0))).first()[0]
        products = products.join(known, same, "left_anti")
    products.select((F.monotonically_increasing_id() + first).alias("product_key"), *PRODUCT).write.mode("append").parquet(target)
    return orders.sparkSession.read.parquet(target)


def calendar(orders: DataFrame) -> DataFrame:
    """One row per day from the first order date to the last, without gaps."""
    span = orders.agg(F.min("order_date").alias("low"), F.max("order_date").alias("high")).where("low is not null")
    days = span.select(F.explode(F.sequence("low", "high")).alias("day"))
    return days.select("day", F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
                       F.weekofyear("day").alias("iso_week"), F.dayofweek("day").alias("weekday"),
                       F.trunc("day", "month").alias("month_start"))


def sales_star_schema(customers: DataFrame, orders: DataFrame, target: str) -> DataFrame:
    """Store ``customers``, ``products``, ``calendar`` and ``order_facts`` below
    ``target`` and return the facts.

    Exact repeats of an order row are dropped; differing versions of an order all
    stay. Each customer id has one customer row (the least of differing ones) and
    each product one product row, so joins from the facts repeat nothing.
    ``customer_key`` is null where the order names no known customer;
    ``product_key`` never is. A run replaces all but the products, which keep
    their keys."""
    rows = F.struct(*[c for c in customers.columns if c != "customer_id"])
    people = replace_table(
        customers.where("customer_id is not null").groupBy("customer_id").agg(F.min(rows).alias("row"))
        .select(F.col("customer_id").alias("customer_key"), "row.*"), f"{target}/customers")
    unique = orders.select(*S.ORDER_COLUMNS).distinct()
    products = extend_products(orders, f"{target}/products")
    replace_table(calendar(orders), f"{target}/calendar")

    same = [unique[c].eqNullSafe(products[c]) for c in PRODUCT]
    facts = (unique.join(products, same, "left").drop(*(products[c] for c in PRODUCT))
             .join(people.select("customer_key"), F.col("customer_id") == F.col("customer_key"), "left"))
    return replace_table(facts.select("order_id", "customer_key", "product_key", *MEASURES), f"{target}/order_facts")
