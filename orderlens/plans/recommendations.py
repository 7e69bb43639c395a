"""Products to recommend to each buyer, learned from what customers buy together.

Every product starts with its share of all sales. It gains for customers who own
products that are bought together with it clearly more often than chance would
have it. Without such ties the recommendation is the best seller one doesn't own
yet, so it should never do much worse than that; ``held_back_hit_rates`` says how
both do on purchases that were kept from learning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import GlobalOrder, SortItem
from orderlens.storage import materialize, store_columns

PRODUCT = ["product_category", "product_name"]
#: Accounts with more products than this are shared by many people, like a guest
#: checkout. What they hold says nothing about what goes together.
LARGEST_BASKET = 200
#: How far a pair must be above chance, in standard deviations.
CLEARLY = 4.0
#: Closest products that a purchase can speak for.
NEIGHBOURS = 50
#: Purchases by chance added to both sides of a lift, so that rare pairs count less.
CHANCE = 10.0
#: Tables with a row per product go to every task up to this many products.
BROADCAST_PRODUCTS = 50_000
#: Owned products whose candidates one task scores at a time.
OWNED_PER_TASK = 100_000


def complete_rows(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("customer_id").isNotNull() & F.col(PRODUCT[0]).isNotNull() & F.col(PRODUCT[1]).isNotNull())


def per_product(table: DataFrame, products: int) -> DataFrame:
    """``table``, to be joined without moving the other side if the catalogue allows it."""
    return F.broadcast(table) if products <= BROADCAST_PRODUCTS else table


class Baskets:
    """What every customer owns. ``products`` numbers the products of ``rows`` by
    their place among the best sellers; ``owned`` has one row per customer with the
    numbers of their ``basket``."""

    def __init__(self, rows: DataFrame):
        catalogue = rows.groupBy(*PRODUCT).agg(F.count("*").alias("sold")).withColumn("tie", F.xxhash64(*PRODUCT))
        order = GlobalOrder(catalogue, [SortItem("sold", descending=True), SortItem("tie")])
        self.size = order.rows
        self.products = materialize(order.row_number("product"))
        numbered = rows.join(per_product(self.products.select("product", *PRODUCT), self.size), PRODUCT)
        self.owned = store_columns(numbered.groupBy("customer_id").agg(
            F.array_sort(F.collect_set("product")).alias("basket")), "baskets")


def bought_together(baskets: Baskets, largest_basket: int) -> DataFrame:
    """``given, product, lift`` in both directions for pairs bought together
    clearly more often than chance. Equal baskets are counted first."""
    sets = baskets.owned.where(F.size("basket").between(2, largest_basket)).groupBy("basket").agg(F.count("*").alias("n"))
    pairs = sets.select(F.posexplode("basket").alias("i", "a"), "basket", "n").select(
        "a", F.explode(F.slice("basket", F.col("i") + 2, F.size("basket"))).alias("b"), "n")
    # Busy customers own more of everything: chance deals products to baskets of the sizes there are.
    size = F.size("basket")
    dealt = sets.agg((F.sum(F.col("n") * size * (size - 1)) / F.pow(F.sum(F.col("n") * size), F.lit(2))).alias("per_pair"))
    buyers = baskets.owned.select(F.explode("basket").alias("product")).groupBy("product").agg(F.count("*").alias("buyers"))
    of = lambda side: buyers.select(F.col("product").alias(side), F.col("buyers").alias(f"buyers_{side}"))
    counted = pairs.groupBy("a", "b").agg(F.sum("n").alias("together")).join(of("a"), "a").join(of("b"), "b").join(
        F.broadcast(dealt), F.lit(True))
    chance = F.col("buyers_a") * F.col("buyers_b") * F.col("per_pair")
    tied = counted.where(F.col("together") > chance + CLEARLY * F.sqrt(chance)).withColumn(
        "lift", (F.col("together") + CHANCE) / (chance + CHANCE))
    way = lambda given, other: F.struct(F.col(given).alias("given"), F.col(other).alias("product"), "lift")
    both = tied.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("t")).select("t.*")
    closest = F.row_number().over(Window.partitionBy("given").orderBy(F.desc("lift"), "product"))
    return both.withColumn("place", closest).where(F.col("place") <= NEIGHBOURS).drop("place")


def best_new_products(baskets: Baskets, k: int, ties: bool, largest_basket: int) -> DataFrame:
    """``customer_id, product, score, rank``: the best ``k`` products outside each basket.

    Customers are dealt to tasks once. A task then lists, adds up and ranks the
    candidates of its customers, which are many times what they own, without
    sending them anywhere."""
    entry = lambda product, gain, known: F.struct(
        product.alias("product"), gain.alias("gain"), F.lit(known).alias("known"))
    items = baskets.owned.agg(F.sum(F.size("basket"))).first()[0] or 0
    customers = baskets.owned.repartition(max(1, math.ceil(items / OWNED_PER_TASK)), "customer_id")
    each = customers.select("customer_id", F.size("basket").alias("owned"), F.posexplode("basket").alias("place", "given"))
    # Among the first k + n best sellers are at least k that an owner of n products lacks.
    sellers = F.transform(F.sequence(F.lit(1).cast("long"), F.least(F.col("owned") + k, F.lit(baskets.size)).cast("long")),
                          lambda product: entry(product, F.lit(0.0), False))
    listed = [F.array(entry(F.col("given"), F.lit(0.0), True)), F.when(F.col("place") == 0, sellers).otherwise(F.array())]
    if ties:
        close = bought_together(baskets, largest_basket).groupBy("given").agg(
            F.collect_list(entry(F.col("product"), F.col("lift") - 1, False)).alias("close"))
        each = each.join(per_product(materialize(close), baskets.size), "given", "left")
        listed.append(F.coalesce("close", F.array()))
    candidates = each.select("customer_id", "owned", F.explode(F.concat(*listed)).alias("c")).select("customer_id", "owned", "c.*")
    new = candidates.groupBy("customer_id", "owned", "product").agg(
        F.sum("gain").alias("gain"), F.max("known").alias("known")).where(~F.col("known"))
    sold = baskets.products.select("product", "sold").join(
        F.broadcast(baskets.products.agg(F.sum("sold").alias("all_sold"))), F.lit(True))
    scored = new.join(per_product(sold, baskets.size), "product").select(
        "customer_id", "product", (F.col("sold") / F.col("all_sold") * (1 + F.col("gain") / F.col("owned"))).alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def product_recommendations(orders: DataFrame, k: int = 10, ties: bool = True, largest_basket: int = LARGEST_BASKET) -> DataFrame:
    """``customer_id, rank, product_category, product_name, score``: for every
    customer the ``k`` best products they never bought, or all of those if fewer.

    Rows without customer, category or name are left out; names are compared
    exactly. Without ``ties`` the products are simply the best sellers."""
    baskets = Baskets(complete_rows(orders))
    names = per_product(baskets.products.select("product", *PRODUCT), baskets.size)
    return best_new_products(baskets, k, ties, largest_basket).join(names, "product").select(
        "customer_id", "rank", *PRODUCT, "score")


def held_back_hit_rates(orders: DataFrame, k: int = 10) -> DataFrame:
    """One row: of the customers with two or more ordering days, the share who on
    their last day bought one of the ``k`` products recommended from all other
    rows, and the same for the best sellers they hadn't bought. Null without such
    customers."""
    rows = complete_rows(orders)
    last = store_columns(rows.groupBy("customer_id").agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")).where(
        "first_day < last_day").select("customer_id", "last_day"), "last_days")
    dated = rows.select("customer_id", "order_date", *PRODUCT).join(last, "customer_id", "left")
    split = store_columns(dated.select(
        "customer_id", *PRODUCT, F.coalesce(F.col("order_date") == F.col("last_day"), F.lit(False)).alias("held")), "held_back")
    baskets = Baskets(split.where(~F.col("held")))
    # A product that only held-back rows name can't be recommended.
    held = split.where("held").join(per_product(baskets.products.select("product", *PRODUCT), baskets.size), PRODUCT).select(
        "customer_id", "product").distinct()
    customers = last.agg(F.count("*").alias("customers"))

    def hits(ties: bool, name: str) -> DataFrame:
        found = best_new_products(baskets, k, ties, LARGEST_BASKET).join(held, ["customer_id", "product"], "left_semi")
        return found.agg(F.count_distinct("customer_id").alias(name))

    share = lambda c: (F.col(c) / F.nullif("customers", F.lit(0))).alias(c)
    return customers.join(hits(True, "hit_rate"), F.lit(True)).join(hits(False, "best_seller_hit_rate"), F.lit(True)).select(
        "customers", share("hit_rate"), share("best_seller_hit_rate"))
