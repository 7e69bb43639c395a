"""A first look at raw tables: what each column holds.

All columns of a table are turned into rows of (column, value as text) and
counted per value, which Spark combines before the shuffle, so that frequent
values stay cheap. Everything else follows from the counted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StructType

from orderlens.schema import CUSTOMER_SCHEMA, ORDER_SCHEMA

EXACT = "decimal(38,2)"


def _as_text(df: DataFrame, name: str) -> Column:
    value = df[name]
    return (value.cast(EXACT) if isinstance(df.schema[name].dataType, DecimalType) else value).cast("string")


def _profile(df: DataFrame, table: str) -> DataFrame:
    numeric = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, NumericType)]
    values = df.select(F.posexplode(F.array(*(_as_text(df, c) for c in df.columns))).alias("place", "value"))
    counted = values.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    # Numbers sort by value; dates as yyyy-MM-dd and text sort as they are.
    number = F.when(F.col("place").isin(numeric), F.col("value").try_cast(EXACT))
    known, order = F.col("value").isNotNull(), F.struct(number, F.col("value"))
    found = counted.groupBy("place").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~known, F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min_by("value", F.when(known, order)).alias("least"),
        F.max_by("value", F.when(known, order)).alias("greatest"),
        F.min_by("value", F.when(known, F.struct(-F.col("n"), order))).alias("most_frequent"),
        F.max(F.when(known, F.col("n"))).alias("frequency"),
    )
    columns = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "place int, column_name string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return columns.join(found, "place", "left").select(
        F.lit(table).alias("table_name"), "column_name", count("rows"), count("nulls"), count("distinct_values"),
        "least", "greatest", "most_frequent", count("frequency"))


def column_profile(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per column of both tables: rows, nulls, exact number of different
    values, the smallest, greatest and most frequent value as text, and how many
    rows hold that one. Ties go to the smallest value. Empty text is a value; a
    column without values has null for them and a frequency of 0."""
    return _profile(customers, "shop_customers").unionByName(_profile(orders, "shop_orders"))


def _profile_sql(table: str, schema: StructType) -> str:
    def one(name: str, decimal: bool) -> str:
        text = lambda v: f"CAST(CAST({v} AS DECIMAL(38,2)) AS VARCHAR)" if decimal else f"CAST({v} AS VARCHAR)"
        top = f"FROM {table} WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1"
        return f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows,
  count(*) - count({name}) AS nulls, count(DISTINCT {name}) AS distinct_values,
  {text(f"min({name})")} AS least, {text(f"max({name})")} AS greatest,
  (SELECT {text(name)} {top}) AS most_frequent, coalesce((SELECT count(*) {top}), 0) AS frequency
FROM {table}"""

    return "\nUNION ALL\n".join(one(f.name, isinstance(f.dataType, DecimalType)) for f in schema.fields)


COLUMN_PROFILE_SQL = f"{_profile_sql('shop_customers', CUSTOMER_SCHEMA)}\nUNION ALL\n{_profile_sql('shop_orders', ORDER_SCHEMA)}"
