"""Literals of times without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(moment: dt.datetime | str) -> Column:
    """``moment`` as written. A Python datetime given to ``F.lit`` would be
    shifted from the zone of the machine that plans the query to the session's."""
    return F.lit(str(moment)).cast("timestamp_ntz")
