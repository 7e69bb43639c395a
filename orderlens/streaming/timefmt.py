"""Event-time helpers.

The feed's times are wall-clock timestamps without time zone, while
watermarks need instants. Wall-clock values are mapped to instants as if they
were UTC (microseconds since the epoch), which is independent of the session
time zone, and mapped back for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.times import wall_clock

_EPOCH = "1970-01-01 00:00:00"


def as_instant(local: Column) -> Column:
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", wall_clock(_EPOCH), local))


def as_wall_clock(instant: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), wall_clock(_EPOCH))
