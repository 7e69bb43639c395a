"""Analyses of the order status change feed.

The feed redelivers some events: rows with the same event_id are identical
copies. Aggregates that ignore copies (least, greatest, distinct counts,
``max_by``) are used directly; the rest de-duplicate by event_id first.
Statuses match exactly ('delivered' is not 'Delivered'). Times are
timestamps without time zone; durations are computed in whole microseconds
and rounded once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schema as S
from orderlens.functions.times import wall_clock
from orderlens.functions.exact import count_where, percent, rounded_ratio, sql_percent, sql_rounded_ratio
from orderlens.operators.selection import kth_smallest

MICROS_PER_HOUR = 3_600_000_000
AS_OF_DEFAULT = dt.datetime(2025, 7, 1)


def _micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def _hours(start: Column, end: Column) -> Column:
    return rounded_ratio(_micros(start, end), F.lit(MICROS_PER_HOUR))


def _sql_hours(start: str, end: str) -> str:
    return sql_rounded_ratio(f"date_diff('microsecond', {start}, {end})", str(MICROS_PER_HOUR))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (copies of a redelivered event are identical)."""
    return events.dropDuplicates(["event_id"])


def _first_at(status: str) -> Column:
    return F.min(F.when(F.col("status") == F.lit(status), F.col("changed_at")))


def order_fulfillment_times(events: DataFrame) -> DataFrame:
    """Per order: first change, first 'Shipped' and 'Delivered' change, hours
    from the first change to each, and whether any change was 'Cancelled'."""
    per_order = events.groupBy("order_id").agg(
        F.min("changed_at").alias("first_event_at"),
        _first_at(S.SHIPPED).alias("shipped_at"),
        _first_at(S.DELIVERED).alias("delivered_at"),
        F.coalesce(F.max(F.col("status") == F.lit(S.CANCELLED)), F.lit(False)).alias("ended_cancelled"),
    )
    return per_order.select(
        "order_id",
        "first_event_at",
        "shipped_at",
        "delivered_at",
        _hours(F.col("first_event_at"), F.col("shipped_at")).alias("hours_to_ship"),
        _hours(F.col("first_event_at"), F.col("delivered_at")).alias("hours_to_deliver"),
        "ended_cancelled",
    )


ORDER_FULFILLMENT_TIMES_SQL = f"""
WITH p AS (
  SELECT order_id, min(changed_at) AS first_event_at,
    min(changed_at) FILTER (WHERE status = 'Shipped') AS shipped_at,
    min(changed_at) FILTER (WHERE status = 'Delivered') AS delivered_at,
    coalesce(bool_or(status = 'Cancelled'), false) AS ended_cancelled
  FROM order_status_events GROUP BY 1
)
SELECT order_id, first_event_at, shipped_at, delivered_at,
  {_sql_hours("first_event_at", "shipped_at")} AS hours_to_ship,
  {_sql_hours("first_event_at", "delivered_at")} AS hours_to_deliver,
  ended_cancelled
FROM p
"""


def late_event_report(events: DataFrame, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per change day and source: distinct events, those received more than
    ``threshold`` after the change, the greatest delay in whole seconds
    (rounded down) and the late share."""
    limit = int(threshold.total_seconds() * 1_000_000)
    delay = _micros(F.col("changed_at"), F.col("received_at"))
    grouped = distinct_events(events).groupBy(F.to_date("changed_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("events"),
        count_where(delay > F.lit(limit)).alias("late_events"),
        F.max(delay).alias("_max_delay"),
    )
    return grouped.select(
        "day",
        "source",
        "events",
        "late_events",
        F.floor(F.col("_max_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        percent(F.col("late_events"), F.col("events")).alias("late_pct"),
    )


LATE_EVENT_REPORT_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM order_status_events),
g AS (
  SELECT CAST(changed_at AS DATE) AS day, source, count(*) AS events,
    count(*) FILTER (WHERE date_diff('microsecond', changed_at, received_at) > 3600000000) AS late_events,
    max(date_diff('microsecond', changed_at, received_at)) AS md
  FROM e GROUP BY 1, 2
)
SELECT day, source, CAST(events AS BIGINT) AS events, CAST(late_events AS BIGINT) AS late_events,
  CAST(floor(md / 1000000) AS BIGINT) AS max_delay_seconds,
  {sql_percent("late_events", "events")} AS late_pct
FROM g
"""


def _latest(events: DataFrame) -> Column:
    return F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "event_id"))


def order_status_as_of(events: DataFrame, as_of: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Each order's status at ``as_of``: the latest change (by change time,
    then event id) among those changed and received by then, null statuses
    ignored."""
    moment = wall_clock(as_of)
    known = events.where(
        F.col("status").isNotNull() & (F.col("changed_at") <= moment) & (F.col("received_at") <= moment)
    )
    return known.groupBy("order_id").agg(_latest(known).alias("_w")).select(
        "order_id", F.col("_w.status").alias("status"), F.col("_w.changed_at").alias("changed_at")
    )


ORDER_STATUS_AS_OF_SQL = """
SELECT order_id, arg_max(status, (changed_at, event_id)) AS status, max(changed_at) AS changed_at
FROM order_status_events
WHERE status IS NOT NULL AND changed_at <= TIMESTAMP '2025-07-01 00:00:00'
  AND received_at <= TIMESTAMP '2025-07-01 00:00:00'
GROUP BY 1
"""


def feed_status(events: DataFrame) -> DataFrame:
    """``(order_id, status, status_changed_at, events)``: each order's latest
    status (greatest change time, then event id; null statuses ignored) and
    the number of distinct events applied."""
    known = events.where(F.col("status").isNotNull())
    return known.groupBy("order_id").agg(
        _latest(known).alias("_w"), F.count_distinct("event_id").alias("events")
    ).select(
        "order_id",
        F.col("_w.status").alias("status"),
        F.col("_w.changed_at").alias("status_changed_at"),
        "events",
    )


def order_status_upsert(orders: DataFrame, events: DataFrame) -> DataFrame:
    """The winning feed status of every order present in the order table."""
    present = orders.select("order_id").distinct()
    return feed_status(events).join(present, "order_id", "left_semi").select(
        "order_id", F.col("status").alias("order_status"), "status_changed_at", "events"
    )


def apply_status_feed(orders: DataFrame, events: DataFrame) -> DataFrame:
    """The order table with each order's status replaced by its feed status
    where the feed has one; other columns and rows unchanged."""
    winners = feed_status(events).select("order_id", F.col("status").alias("_feed_status"))
    merged = orders.join(winners, "order_id", "left")
    return merged.select(
        *[
            F.coalesce(F.col("_feed_status"), F.col("order_status")).alias("order_status")
            if c == "order_status"
            else F.col(c)
            for c in S.ORDER_COLUMNS
        ]
    )


def unknown_order_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct events whose order is not in the order table."""
    return distinct_events(events).join(orders.select("order_id").distinct(), "order_id", "left_anti")


_FEED_STATUS_SQL = """
  SELECT order_id, arg_max(status, (changed_at, event_id)) AS status, max(changed_at) AS status_changed_at,
    count(DISTINCT event_id) AS events
  FROM order_status_events WHERE status IS NOT NULL GROUP BY 1
"""

ORDER_STATUS_UPSERT_SQL = f"""
SELECT f.order_id, f.status AS order_status, f.status_changed_at, CAST(f.events AS BIGINT) AS events
FROM ({_FEED_STATUS_SQL}) f WHERE f.order_id IN (SELECT order_id FROM shop_orders)
"""


def status_mismatch_report(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct (order_id, stored status) whose stored status is null or not
    exactly the latest feed status."""
    feed = feed_status(events).select("order_id", F.col("status").alias("feed_status"))
    stored = orders.select("order_id", "order_status").distinct()
    return stored.join(feed, "order_id").where(
        F.col("order_status").isNull() | (F.col("order_status") != F.col("feed_status"))
    )


STATUS_MISMATCH_REPORT_SQL = f"""
SELECT DISTINCT o.order_id, o.order_status, f.status AS feed_status
FROM shop_orders o JOIN ({_FEED_STATUS_SQL}) f ON o.order_id = f.order_id
WHERE o.order_status IS NULL OR o.order_status <> f.status
"""


def status_transition_counts(events: DataFrame) -> DataFrame:
    """Consecutive status pairs per order (by change time, then event id,
    null statuses dropped): how many, for how many orders, and the lower
    median of the hours between them (exact, by radix selection)."""
    known = distinct_events(events.where(F.col("status").isNotNull()))
    order = Window.partitionBy("order_id").orderBy("changed_at", "event_id")
    steps = known.select(
        "order_id",
        F.lag("status").over(order).alias("from_status"),
        F.col("status").alias("to_status"),
        _micros(F.lag("changed_at").over(order), F.col("changed_at")).alias("_gap"),
    ).where(F.col("from_status").isNotNull())
    counts = steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )
    pairs = ["from_status", "to_status"]
    ranked = steps.join(counts.select(*pairs, ((F.col("transitions") + 1) / 2).cast("long").alias("_k")), pairs)
    medians = kth_smallest(ranked, pairs, "_gap", "_k")
    return counts.join(medians, pairs).select(
        *pairs,
        "transitions",
        "orders",
        rounded_ratio(F.col("_gap"), F.lit(MICROS_PER_HOUR)).alias("median_hours"),
    )


STATUS_TRANSITION_COUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM order_status_events WHERE status IS NOT NULL),
s AS (
  SELECT order_id, lag(status) OVER w AS from_status, status AS to_status,
    date_diff('microsecond', lag(changed_at) OVER w, changed_at) AS gap
  FROM e WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, event_id)
), g AS (
  SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
    quantile_disc(gap, 0.5) AS med
  FROM s WHERE from_status IS NOT NULL GROUP BY 1, 2
)
SELECT from_status, to_status, CAST(transitions AS BIGINT) AS transitions, CAST(orders AS BIGINT) AS orders,
  {sql_rounded_ratio("med", str(MICROS_PER_HOUR))} AS median_hours
FROM g
"""


def sla_breach_orders(events: DataFrame, limit: dt.timedelta = dt.timedelta(days=7),
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Orders delivered more than ``limit`` after their first change ('late'),
    or undelivered with more than ``limit`` elapsed by ``as_of`` ('open').
    Orders cancelled before delivery (or at all, if never delivered) are
    excluded. ``as_of`` defaults to the greatest change time in the feed."""
    if as_of is None:
        as_of = events.agg(F.max("changed_at")).first()[0]
    limit_micros = int(limit.total_seconds() * 1_000_000)
    per_order = events.groupBy("order_id").agg(
        F.min("changed_at").alias("started_at"),
        _first_at(S.DELIVERED).alias("delivered_at"),
        _first_at(S.CANCELLED).alias("_cancelled_at"),
    )
    cancelled = F.col("_cancelled_at").isNotNull() & (
        F.col("delivered_at").isNull() | (F.col("_cancelled_at") < F.col("delivered_at"))
    )
    moment = wall_clock(as_of) if as_of is not None else F.lit(None).cast("timestamp_ntz")
    end = F.coalesce(F.col("delivered_at"), moment)
    over = _micros(F.col("started_at"), end) - F.lit(limit_micros)
    return per_order.where(~cancelled & (over > 0)).select(
        "order_id",
        "started_at",
        "delivered_at",
        F.when(F.col("delivered_at").isNotNull(), "late").otherwise("open").alias("breach"),
        rounded_ratio(over, F.lit(MICROS_PER_HOUR)).alias("hours_over"),
    )


SLA_BREACH_ORDERS_SQL = f"""
WITH p AS (
  SELECT order_id, min(changed_at) AS started_at,
    min(changed_at) FILTER (WHERE status = 'Delivered') AS delivered_at,
    min(changed_at) FILTER (WHERE status = 'Cancelled') AS cancelled_at
  FROM order_status_events GROUP BY 1
), m AS (SELECT max(changed_at) AS as_of FROM order_status_events),
q AS (
  SELECT p.*, date_diff('microsecond', started_at, coalesce(delivered_at, m.as_of)) - 604800000000 AS over
  FROM p, m
  WHERE NOT (cancelled_at IS NOT NULL AND (delivered_at IS NULL OR cancelled_at < delivered_at))
)
SELECT order_id, started_at, delivered_at,
  CASE WHEN delivered_at IS NOT NULL THEN 'late' ELSE 'open' END AS breach,
  {sql_rounded_ratio("over", str(MICROS_PER_HOUR))} AS hours_over
FROM q WHERE over > 0
"""


def order_event_sessions(events: DataFrame, gap: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    """Each order's changes grouped into bursts: a new session starts when a
    change comes more than ``gap`` after the previous one."""
    gap_micros = int(gap.total_seconds() * 1_000_000)
    order = Window.partitionBy("order_id").orderBy("changed_at")
    starts = events.withColumn(
        "_new",
        F.coalesce(
            (_micros(F.lag("changed_at").over(order), F.col("changed_at")) > F.lit(gap_micros)).cast("int"), F.lit(1)
        ),
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("order_id", "_session").agg(
        F.min("changed_at").alias("session_start"),
        F.max("changed_at").alias("session_end"),
        F.count_distinct("event_id").alias("events"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    ).drop("_session")


ORDER_EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_status_events),
f AS (
  SELECT *, CASE WHEN lag(changed_at) OVER w IS NULL
                   OR date_diff('microsecond', lag(changed_at) OVER w, changed_at) > 172800000000
            THEN 1 ELSE 0 END AS new_session
  FROM e WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, event_id)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY order_id ORDER BY changed_at, event_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM f
)
SELECT order_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
  CAST(count(DISTINCT event_id) AS BIGINT) AS events,
  coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses
FROM s GROUP BY order_id, sid
"""


OPEN_STATUSES = ("Processing", "Shipped", "Delayed")


def open_order_backlog(events: DataFrame) -> DataFrame:
    """How many orders were open at the end of each day, per status, and how long
    they had been waiting since their first change.

    An order has the status of its last change before midnight and is open while
    that is Processing, Shipped or Delayed; it may open again. Instead of looking
    at every order on every day, each stretch of days in one open status adds the
    order on its first day and takes it off on the day after its last; running
    sums over the calendar then give each day's orders."""
    changes = distinct_events(events.where("status is not null")).groupBy(
        "order_id", F.to_date("changed_at").alias("day")).agg(
        F.max(F.struct("changed_at", "event_id", "status"))["status"].alias("status"), F.min("changed_at").alias("first"))
    order = Window.partitionBy("order_id").orderBy("day")
    stretches = changes.select(
        "day", "status", F.lead("day").over(order).alias("until"), F.min("first").over(order).alias("first"),
    ).where(F.col("status").isin(*OPEN_STATUSES))
    # Exact sums of whole microseconds since a fixed moment.
    since = lambda moment: _micros(wall_clock(dt.datetime(2000, 1, 1)), moment).cast("decimal(38,0)")
    start = since(F.col("first"))
    edges = stretches.select("status", F.explode(F.array(
        F.struct("day", F.lit(1).alias("orders"), start.alias("start")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("orders"), (-start).alias("start")))).alias("e")).select("status", "e.*")
    edges = edges.where("day is not null").groupBy("day", "status").agg(F.sum("orders").alias("change"), F.sum("start").alias("starts"))
    days = changes.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low is not null").select(
        F.explode(F.sequence("low", "high")).alias("day"), F.lit(list(OPEN_STATUSES)).alias("s")).select("day", F.explode("s").alias("status"))
    so_far = Window.partitionBy("status").orderBy("day")
    open_now = days.join(edges, ["day", "status"], "left").select(
        "day", "status", F.sum("change").over(so_far).alias("orders"), F.sum("starts").over(so_far).alias("starts"))
    midnight = since(F.date_add("day", 1).cast("timestamp_ntz"))
    waited = (midnight * F.col("orders") - F.col("starts")).cast("double") / F.col("orders") / (24 * MICROS_PER_HOUR)
    return open_now.where("orders > 0").select("day", "status", "orders", waited.alias("mean_days_open"))


OPEN_ORDER_BACKLOG_SQL = """
WITH e AS (SELECT DISTINCT event_id, order_id, status, changed_at FROM order_status_events WHERE status IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(CAST(changed_at AS DATE)), max(CAST(changed_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM e
), latest AS (
  SELECT day, order_id, arg_max(status, (changed_at, event_id)) AS status, min(changed_at) AS first
  FROM days JOIN e ON changed_at < day + 1 GROUP BY 1, 2
)
SELECT day, status, CAST(count(*) AS BIGINT) AS orders,
  avg(CAST(epoch_us(CAST(day + 1 AS TIMESTAMP)) - epoch_us(first) AS DOUBLE)) / 86400000000 AS mean_days_open
FROM latest WHERE status IN ('Processing', 'Shipped', 'Delayed') GROUP BY 1, 2
"""
