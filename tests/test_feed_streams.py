import datetime as dt
import tempfile

from orderlens import schema as S
from orderlens.streaming import feed_streams


def _land(spark, folder, rows):
    spark.createDataFrame(rows, S.STATUS_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _event(event_id, order_id, status, day, hour=12):
    at = dt.datetime(2025, 3, day, hour)
    return (event_id, order_id, status, at, at, "carrier")


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_a_repeated_batch_leaves_the_same_events(spark):
    target = f"{tempfile.mkdtemp()}/events"
    first = spark.createDataFrame([_event(1, 10, "Shipped", 8)], S.STATUS_EVENT_SCHEMA)
    second = spark.createDataFrame([_event(1, 10, "Shipped", 8), (2, 10, None, None, None, None)], S.STATUS_EVENT_SCHEMA)
    for batch, batch_id in ((first, 0), (second, 1), (second, 1), (second, 2)):
        feed_streams.store_new_events(batch, batch_id, target)
    stored = feed_streams.read_unique_events(spark, target).collect()
    assert sorted(r.event_id for r in stored) == [1, 2]
