"""Streaming jobs over the order status change feed.

Feed files land in a folder, mostly in the order the feed received them, and a
file may land any time later. Redelivered events are identical rows, so a copy
of an event has the same receiving time. No job that must keep every event uses
a watermark, which would drop the events of a late file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens import schema as S
from orderlens.functions.times import wall_clock
from orderlens.sources import merge
from orderlens.streaming.timefmt import as_instant, as_wall_clock

DEFAULT_LATENESS = dt.timedelta(hours=24)


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed folder as a stream, with an explicit schema."""
    reader = spark.readStream.schema(S.STATUS_EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def read_unique_events(spark: SparkSession, target: str) -> DataFrame:
    """The events that ``start_feed_dedup`` has stored, in all six feed columns."""
    return spark.read.schema(S.STATUS_EVENT_SCHEMA).parquet(target).select(*S.STATUS_EVENT_SCHEMA.names)


def store_new_events(batch: DataFrame, batch_id: int, target: str) -> None:
    """Store the events of a batch that no earlier batch stored.

    Each batch has its own folder and replaces it as a whole, so a repeated
    batch leaves the same table. Copies of an event have the same receiving
    time, so only stored events within the batch's receiving times are compared;
    Parquet statistics skip the others' files."""
    events = batch.dropDuplicates(["event_id"])
    stored = merge.read_stored(batch.sparkSession, target)
    if stored is not None:
        first, last = batch.agg(
            F.min("received_at").cast("string"), F.max("received_at").cast("string")
        ).first()
        within = F.col("received_at").isNull()
        if first is not None:
            within = within | F.col("received_at").between(wall_clock(first), wall_clock(last))
        known = stored.where((F.col("batch") < batch_id) & within).select("event_id")
        events = events.join(known, "event_id", "left_anti").select(*S.STATUS_EVENT_SCHEMA.names)
    events.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def _start(df: DataFrame, checkpoint: str, mode: str, available_now: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if "batch" in sink:
        return writer.foreachBatch(sink["batch"]).start()
    return writer.format("parquet").option("path", sink["path"]).start()


def start_feed_dedup(spark: SparkSession, source: str, target: str, checkpoint: str,
                     available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Write every event of the feed exactly once to the Parquet table
    ``target`` (see ``read_unique_events``), however late its file lands. The
    stored events themselves tell which ones are known, so the stream keeps no
    state, and a restart neither loses nor repeats rows."""

    def store(batch: DataFrame, batch_id: int) -> None:
        store_new_events(batch, batch_id, target)

    return _start(read_feed(spark, source, files_per_batch), checkpoint, "append", available_now, batch=store)


def counted_changes(events: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Events within the lateness limit of their own change time (the limit is
    a per-event rule), with instant-typed change times."""
    limit = int(lateness.total_seconds() * 1_000_000)
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at"))
    return events.where(delay <= F.lit(limit)).withColumn("_changed", as_instant(F.col("changed_at")))


def hourly_status_changes(feed: DataFrame, lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Streaming counts per (hour of change, status): distinct events and
    distinct orders. The watermark on change time trails by ``lateness``, so
    an hour is appended exactly when no counted event can still arrive for it:
    events are read in receiving order and a counted event is received at most
    ``lateness`` after its change."""
    seconds = int(lateness.total_seconds())
    kept = (
        counted_changes(feed, lateness)
        .withWatermark("_changed", f"{seconds} seconds")
        .dropDuplicates(["event_id", "_changed"])
    )
    per_order = kept.groupBy(F.window("_changed", "1 hour").alias("_w"), "status", "order_id").agg(
        F.count(F.lit(1)).alias("_events")
    )
    per_hour = per_order.groupBy(F.window(F.window_time("_w"), "1 hour").alias("_h"), "status").agg(
        F.sum("_events").alias("changes"), F.count(F.lit(1)).alias("orders")
    )
    return per_hour.select(
        as_wall_clock(F.col("_h.start")).alias("hour"),
        "status",
        F.col("changes").cast("bigint").alias("changes"),
        F.col("orders").cast("bigint").alias("orders"),
    )


def hourly_status_changes_batch(events: DataFrame, lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """The same counts over a finished feed, as one batch query; used for the
    hours a running stream has not closed yet."""
    kept = counted_changes(events, lateness).dropDuplicates(["event_id"])
    return kept.groupBy(F.date_trunc("hour", F.col("changed_at")).alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("order_id").alias("orders")
    ).select(F.col("hour").cast("timestamp_ntz").alias("hour"), "status", "changes", "orders")


def start_hourly_status_changes(spark: SparkSession, source: str, target: str, checkpoint: str,
                                lateness: dt.timedelta = DEFAULT_LATENESS, available_now: bool = True,
                                files_per_batch: int | None = None) -> StreamingQuery:
    """Append each closed hour's counts to the Parquet table ``target``."""
    counts = hourly_status_changes(read_feed(spark, source, files_per_batch), lateness)
    return _start(counts, checkpoint, "append", available_now, path=target)


def current_status(feed: DataFrame) -> DataFrame:
    """Running per-order status: the event with the greatest change time (ties:
    greatest event id) among distinct non-null-status events, their number and
    the latest receipt. Late events are never dropped; state is kept per
    order and holds its event ids, which tells redelivered events apart."""
    known = feed.where(F.col("status").isNotNull())
    return known.groupBy("order_id").agg(
        F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "event_id")).alias("_w"),
        F.size(F.collect_set("event_id")).cast("bigint").alias("events"),
        F.max("received_at").alias("last_received_at"),
    ).select(
        "order_id",
        F.col("_w.status").alias("status"),
        F.col("_w.changed_at").alias("changed_at"),
        "events",
        "last_received_at",
    )


def start_order_status_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                              available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the current status of every order in the table ``target``: each
    batch's changed orders (full values from the stream's state) replace
    their stored rows."""

    def store(batch: DataFrame, batch_id: int) -> None:
        merge.upsert_by_key(batch, target, ["order_id"])

    return _start(current_status(read_feed(spark, source, files_per_batch)), checkpoint, "update", available_now,
                  batch=store)
