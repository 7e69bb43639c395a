"""Streaming upkeep of daily revenue as new order batches land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens import schema as S
from orderlens.sources import merge


def read_order_batches(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.ORDER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per (order_date, product_category), every row
    counted as given; no lateness limit, so a late order updates its day."""
    return orders.groupBy("order_date", "product_category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("revenue"),
    )


def start_daily_revenue(spark: SparkSession, source: str, target: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the stored totals in ``target`` up to date in place: each batch's
    changed (day, category) totals replace their stored rows."""

    def store(batch: DataFrame, batch_id: int) -> None:
        merge.upsert_by_key(batch, target, ["order_date", "product_category"])

    query = daily_revenue(read_order_batches(spark, source, files_per_batch)).writeStream.outputMode("update")
    query = query.option("checkpointLocation", checkpoint).foreachBatch(store)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    return query.start()
