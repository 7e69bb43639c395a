"""Writing stored tables.

``replace_table`` is a full refresh: the target folder is overwritten as a
whole. A Parquet overwrite is not atomic: validating before writing keeps bad
rows out, but a crash during the write can leave a partial folder, which the
next successful refresh replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens import schema as S


def replace_table(df: DataFrame, target: str) -> DataFrame:
    """Replace everything stored at ``target`` with the rows of ``df``
    (repeats kept, names and types as given) and return the stored table."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def write_orders_layout(orders: DataFrame, target: str, partitions: int | None = None) -> DataFrame:
    """Store orders for access by customer, date, category and status:
    partitioned by order year (so year filters prune folders), each file holding
    a range of customers and sorted by category and status (so Parquet min/max
    statistics skip files and row groups). Every input row is stored once per
    occurrence, with ``order_year`` added.

    The ranges run over year, customer and order id, so the orders of a customer
    who holds much of the table are spread over several tasks and files.
    ``partitions`` defaults to the session's number of shuffle partitions."""
    laid_out = orders.select(*S.ORDER_COLUMNS, F.year("order_date").alias("order_year"))
    ranges = ["order_year", "customer_id", "order_id"]
    ranged = laid_out.repartitionByRange(*([partitions] if partitions else []), *ranges)
    (
        ranged.sortWithinPartitions("order_year", "product_category", "order_status")
        .write.mode("overwrite")
        .partitionBy("order_year")
        .parquet(target)
    )
    return orders.sparkSession.read.schema(laid_out.schema).parquet(target)


def write_report(df: DataFrame, target: str, partition_by: list[str] | None = None) -> int:
    """Write a report as its own Parquet folder, replacing an earlier copy, and
    return the number of rows stored."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target).count()
