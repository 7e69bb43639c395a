"""Exact order statistics per group without holding a group in one task.

An exact percentile aggregate buffers every value of a group, so a group
holding a third of all rows would land in one task's memory. Radix selection
finds the k-th smallest value of each group exactly with a few passes of
counting: values are non-negative 64-bit integers, read as four 16-bit
digits from the most significant. Each pass counts the rows that still match
the chosen prefix by their next digit (a partial aggregate, at most 65,536
counts per group), picks the digit where the running count reaches k, and
narrows k. Per-group state is a small table that is broadcast into the next
pass; its size is bounded by the number of groups, which callers keep small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.storage import materialize

DIGIT_BITS = 16
LEVELS = 4


def _digit(value: Column, level: int) -> Column:
    shift = DIGIT_BITS * (LEVELS - 1 - level)
    return F.shiftright(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def _prefix(value: Column, level: int) -> Column:
    """The digits above ``level``: value with its lower bits cleared."""
    shift = DIGIT_BITS * (LEVELS - level)
    if shift >= 64:
        return F.lit(0).cast("long")
    return F.shiftleft(F.shiftright(value, shift), shift)


def kth_smallest(df: DataFrame, keys: list[str], value: str, k: str) -> DataFrame:
    """For each group of ``keys``, the ``k``-th smallest (1-based) of the
    non-negative long column ``value``; ``df`` holds ``k`` on every row, the
    same within a group. Returns ``keys + [value]``."""
    data = materialize(df.select(*keys, F.col(value).cast("long").alias("_v"), F.col(k).cast("long").alias("_k")))
    state = data.groupBy(*keys).agg(F.first("_k").alias("_k")).withColumn("_found", F.lit(0).cast("long"))
    for level in range(LEVELS):
        matching = data.drop("_k").join(F.broadcast(state), keys).where(_prefix(F.col("_v"), level) == F.col("_found"))
        counts = matching.groupBy(*keys, _digit(F.col("_v"), level).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
        counts = counts.join(F.broadcast(state), keys)
        running = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, 0))
        ranked = counts.withColumn("_upto", running).withColumn("_before", F.col("_upto") - F.col("_n"))
        chosen = ranked.where((F.col("_before") < F.col("_k")) & (F.col("_upto") >= F.col("_k")))
        shift = DIGIT_BITS * (LEVELS - 1 - level)
        state = materialize(
            chosen.select(
                *keys,
                (F.col("_k") - F.col("_before")).alias("_k"),
                (F.col("_found") + F.shiftleft(F.col("_d").cast("long"), shift)).alias("_found"),
            )
        )
    return state.select(*keys, F.col("_found").alias(value))
