"""Standardising raw order rows for downstream use.

Raw exports carry spelling variants of the same label ("Cancelled",
"CANCELLED", "Cancelled "), HTML-escaped ampersands, impossible numbers and
repeated orders. ``clean_orders`` resolves them:

* text labels are trimmed, ``&amp;`` is unescaped, and each label is mapped to
  the most frequent spelling among the values equal to it ignoring case
  (ties to the binary-smallest), so "electronics" becomes "Electronics";
* impossible values become null: ratings outside 1-5, discounts outside
  0-100, negative delivery days; rows whose quantity is not above 0 are
  dropped, since they describe no sale;
* exact repeated rows are kept once, and of several versions of one order the
  row with a status, then the latest order date, then the greatest total is
  kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schema as S
from orderlens.storage import materialize

LABEL_COLUMNS = ["product_category", "payment_method", "order_status", "shipping_method", "sales_channel"]
# Label maps up to this many rows (all columns together) are broadcast into
# the order rows; larger ones are joined with a shuffle.
MAX_BROADCAST_LABELS = 200_000


def _tidy(c: Column) -> Column:
    text = F.trim(F.regexp_replace(c, "&amp;", "&"))
    return F.when(text == "", None).otherwise(text)


def canonical_labels(orders: DataFrame, column: str) -> DataFrame:
    """``(_fold, _canonical)``: for each case-folded label, its most frequent
    tidy spelling. One row per distinct label, a small table."""
    return all_canonical_labels(orders, [column]).drop("_column")


def all_canonical_labels(orders: DataFrame, columns: list[str]) -> DataFrame:
    """``(_column, _fold, _canonical)`` for several label columns, counted in
    one pass over the orders (each row contributes one spelling per column)."""
    spellings = F.explode(F.array(*[F.struct(F.lit(c).alias("_column"), _tidy(F.col(c)).alias("_spelling"))
                                    for c in columns]))
    tidy = orders.select(spellings.alias("_s")).select("_s.*").where(F.col("_spelling").isNotNull())
    counts = tidy.groupBy("_column", "_spelling").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("_column", F.lower("_spelling").alias("_fold")).agg(
        F.max_by("_spelling", F.struct("_n", F.lit(0) - F.length("_spelling"), F.col("_spelling"))).alias(
            "_canonical"
        )
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    cleaned = orders.where(F.col("quantity").isNull() | (F.col("quantity") > 0))
    every_label = materialize(all_canonical_labels(orders, LABEL_COLUMNS))
    small = every_label.count() <= MAX_BROADCAST_LABELS
    for column in LABEL_COLUMNS:
        labels = every_label.where(F.col("_column") == column).drop("_column")
        labels = F.broadcast(labels) if small else labels
        cleaned = (
            cleaned.withColumn("_fold", F.lower(_tidy(F.col(column))))
            .join(labels, "_fold", "left")
            .withColumn(column, F.col("_canonical"))
            .drop("_fold", "_canonical")
        )
    cleaned = (
        cleaned.withColumn("product_name", _tidy(F.col("product_name")))
        .withColumn("coupon_code", F.upper(_tidy(F.col("coupon_code"))))
        .withColumn(
            "customer_rating",
            F.when(F.col("customer_rating").between(*S.RATING_RANGE), F.col("customer_rating")),
        )
        .withColumn(
            "discount_percent",
            F.when(F.col("discount_percent").between(0, 100), F.col("discount_percent")),
        )
        .withColumn("delivery_days", F.when(F.col("delivery_days") >= 0, F.col("delivery_days")))
    )
    preference = Window.partitionBy("order_id").orderBy(
        F.col("order_status").isNull(),
        F.col("order_date").desc_nulls_last(),
        F.col("total_amount").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in S.ORDER_COLUMNS],
    )
    return (
        cleaned.select(*S.ORDER_COLUMNS)
        .withColumn("_pick", F.row_number().over(preference))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )
