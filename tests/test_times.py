import datetime as dt
import os
import time

from orderlens.functions.times import wall_clock


def test_literals_do_not_depend_on_the_local_time_zone(spark, monkeypatch):
    monkeypatch.setitem(os.environ, "TZ", "Asia/Kolkata")
    time.tzset()
    try:
        shown = spark.range(1).select(wall_clock(dt.datetime(2025, 7, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert shown == "2025-07-01 00:00:00"
