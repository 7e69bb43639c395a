"""Reading the shop's tables from a folder of Parquet files.

Each table is stored as ``<folder>/<name>.parquet`` (a file or a folder of part
files). Reads are lazy: Catalyst prunes the columns a query uses and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.ORDERS)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.CUSTOMERS)


def read_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.STATUS_EVENTS)


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.CSV_RECORDS)


def read_report_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.REPORT_FILTERS)
