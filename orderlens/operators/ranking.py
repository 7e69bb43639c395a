"""Exact global ranking, running totals and quantile tiles without a single task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` makes Spark move every
row into one partition. Customer-level rankings (RFM quartiles, the revenue
curve) would then scale with the customer count on one core. Instead:

1. Every ordering is turned into one struct sort key of null-free, ascending
   fields (a null flag before each value, numeric values negated for a
   descending order), so plain struct comparison gives the wanted order.
2. Rows are dealt to ranges of that key, as many as the table needs, and sorted
   within them. Range boundaries decide balance only, never results: ties are
   broken by the caller's last key (the customer id), so a hot value is split
   across ranges too.
3. A row's place in its range is numbered as the sorted ranges are stored. Row
   counts and sums per range, one small row each, give what comes before it.

Running totals where tied rows share one total (a ``RANGE`` frame) also need
the rows of the same tie group that fall into later ranges. Those rows open
the later ranges, so their sums come from the small per-range table as
well.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.storage import materialize

DEFAULT_ROWS_PER_BUCKET = 500_000
#: Rows are numbered within a range in the lower bits, ranges in those above.
ROW_BITS = 33


@dataclass(frozen=True)
class SortItem:
    """One ordering term over a numeric column."""

    column: str
    descending: bool = False
    nulls_first: bool = False


def sort_key(items: list[SortItem]) -> Column:
    """A struct whose ascending order is the wanted order of ``items``."""
    fields = []
    for i, item in enumerate(items):
        c = F.col(item.column)
        null_rank = 0 if item.nulls_first else 1
        fields.append(F.when(c.isNull(), null_rank).otherwise(1 - null_rank).alias(f"n{i}"))
        value = -c if item.descending else c
        fields.append(F.coalesce(value, F.lit(0)).alias(f"v{i}"))
    return F.struct(*fields)


class GlobalOrder:
    """Row numbers and tie-sharing running totals of ``source`` in one global
    order. The ordered rows are stored once, in the shared checkpoint folder."""

    def __init__(self, source: DataFrame, order: list[SortItem], rows: int | None = None,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET):
        self.order = order
        self.rows = source.count() if rows is None else rows
        parallelism = source.sparkSession.sparkContext.defaultParallelism
        ranges = max(1, math.ceil(self.rows / max(rows_per_bucket, 1)), min(parallelism, math.ceil(self.rows / 1000)))
        ordered = source.withColumn("_key", sort_key(order)).repartitionByRange(ranges, "_key").sortWithinPartitions("_key")
        place = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()))
        self.ordered = place.withColumn("_bucket", F.shiftright("_place", ROW_BITS)).withColumn(
            "_local", F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1).drop("_place")

    def row_number(self, name: str) -> DataFrame:
        """The rows with ``name``: 1..n in the global order."""
        counts = self.ordered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
        return (
            self.ordered.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_key", "_bucket", "_local", "_offset")
        )

    def running_total(self, value: str, tie_terms: int, rank: str, running: str, grand_total: str) -> DataFrame:
        """The rows with a row number ``rank`` and ``running``: the sum of ``value`` over
        every row whose first ``tie_terms`` order terms come before or equal
        this row's (tied rows share one total; null when ``value`` is null),
        and ``grand_total``: the sum over all rows."""
        tie = sort_key(self.order[:tie_terms])
        src = self.ordered.withColumn("_tie", tie)
        stats = src.groupBy("_bucket").agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(value).alias("_sum"),
            F.min("_tie").alias("_min_tie"),
            F.max("_tie").alias("_max_tie"),
        )
        at_min = (
            src.join(F.broadcast(stats.select("_bucket", "_min_tie")), "_bucket")
            .where(F.col("_tie") == F.col("_min_tie"))
            .groupBy("_bucket")
            .agg(F.sum(value).alias("_sum_at_min"))
        )
        small = stats.join(at_min, "_bucket", "left")
        later = small.select(
            F.col("_bucket").alias("_later_bucket"),
            F.col("_min_tie").alias("_later_min"),
            F.col("_sum_at_min").alias("_later_sum"),
        )
        carried = (
            small.select("_bucket", "_max_tie")
            .join(later, (F.col("_later_min") == F.col("_max_tie")) & (F.col("_later_bucket") > F.col("_bucket")))
            .groupBy("_bucket")
            .agg(F.sum("_later_sum").alias("_carry"))
        )
        before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        everything = Window.partitionBy()
        offsets = small.join(carried, "_bucket", "left").select(
            "_bucket",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
            F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_prefix"),
            F.coalesce(F.col("_carry"), F.lit(0)).alias("_carry"),
            F.col("_max_tie"),
            F.sum("_sum").over(everything).alias(grand_total),
        )
        in_bucket = Window.partitionBy("_bucket")
        local_running = F.sum(value).over(
            in_bucket.orderBy("_tie").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            src.withColumn("_local_sum", local_running)
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(rank, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .withColumn(
                running,
                F.when(
                    F.col(value).isNotNull(),
                    F.col("_prefix")
                    + F.col("_local_sum")
                    + F.when(F.col("_tie") == F.col("_max_tie"), F.col("_carry")).otherwise(F.lit(0)),
                ),
            )
            .drop("_key", "_bucket", "_tie", "_local", "_local_sum", "_offset", "_prefix", "_carry", "_max_tie")
        )


def dense_rank(df: DataFrame, by: SortItem, name: str) -> DataFrame:
    """``df`` with ``name``: the rank of the row's value among all different ones, without gaps."""
    values = GlobalOrder(df.select(F.col(by.column).alias("_value")).distinct(), [replace(by, column="_value")])
    ranked = values.row_number(name)
    return df.join(ranked, F.col(by.column).eqNullSafe(F.col("_value"))).drop("_value")


def tile_from_rank(rank: Column, rows: int, tiles: int = 4) -> Column:
    """Equal-count tile 1..tiles of a 1-based rank among ``rows`` rows; the
    first ``rows mod tiles`` tiles take one row more (as SQL ``ntile``)."""
    size, extra = divmod(rows, tiles)
    big = size + 1
    first = (F.floor((rank - 1) / F.lit(big)) + 1).cast("int")
    if size == 0:
        return first
    rest = (F.lit(extra) + F.floor((rank - 1 - F.lit(extra * big)) / F.lit(size)) + 1).cast("int")
    return F.when(rank <= F.lit(extra * big), first).otherwise(rest)
