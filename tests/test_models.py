import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import jobs

ORDER_DDL = (
    "order_id long, customer_id long, order_date date, product_category string, product_name string, "
    "quantity int, unit_price decimal(10,2), discount_percent decimal(5,2), subtotal decimal(12,2), "
    "shipping_cost decimal(10,2), tax_amount decimal(10,2), total_amount decimal(12,2), payment_method string, "
    "order_status string, shipping_method string, sales_channel string, coupon_code string, "
    "delivery_days int, customer_rating int"
)
CUSTOMER_DDL = "customer_id long, loyalty_tier string, acquisition_channel string, age int"


def _made_up_orders(spark, n_training=6000, n_open=600):
    """Made-up orders: three categories with return shares of 5%, 20% and
    40%, one category with too few rows to matter, a null category, and open
    orders to score."""
    base = spark.range(n_training + n_open).select(
        F.col("id").alias("order_id"),
        (F.col("id") % 97).alias("customer_id"),
        F.lit(dt.date(2024, 5, 1)).alias("order_date"),
        F.when(F.col("id") % 50 == 0, F.lit(None))
        .when(F.col("id") % 49 == 0, F.lit("Rare"))
        .otherwise(F.element_at(F.array(F.lit("A"), F.lit("B"), F.lit("C")), (F.col("id") % 3 + 1).cast("int")))
        .alias("product_category"),
        F.lit("thing").alias("product_name"),
        (F.col("id") % 4 + 1).cast("int").alias("quantity"),
        (F.col("id") % 13 * 3 + 5).cast("decimal(10,2)").alias("unit_price"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") % 5 * 5).cast("decimal(5,2)")
        .alias("discount_percent"),
        (F.col("id") % 11 * 10).cast("decimal(12,2)").alias("subtotal"),
        F.lit(Decimal("4.99")).cast("decimal(10,2)").alias("shipping_cost"),
        F.lit(Decimal("1.50")).cast("decimal(10,2)").alias("tax_amount"),
        F.lit(Decimal("20.00")).cast("decimal(12,2)").alias("total_amount"),
        F.element_at(F.array(F.lit("Card"), F.lit("PayPal")), (F.col("id") % 2 + 1).cast("int")).alias("payment_method"),
        F.element_at(F.array(F.lit("Standard"), F.lit("Express"), F.lit(None)), (F.col("id") % 3 + 1).cast("int"))
        .alias("shipping_method"),
        F.lit("Web").alias("sales_channel"),
        F.when(F.col("id") % 6 == 0, F.lit("SAVE10")).alias("coupon_code"),
        F.lit(3).alias("delivery_days"),
        F.lit(None).cast("int").alias("customer_rating"),
        F.rand(42).alias("_u"),
    )
    share = (
        F.when(F.col("product_category") == "A", 0.05)
        .when(F.col("product_category") == "B", 0.2)
        .when(F.col("product_category") == "C", 0.4)
        .otherwise(0.3)
    )
    status = (
        F.when(F.col("order_id") >= n_training,
               F.element_at(F.array(F.lit("Shipped"), F.lit("Processing"), F.lit("Delayed"), F.lit("Cancelled")),
                            (F.col("order_id") % 4 + 1).cast("int")))
        .when(F.col("_u") < share, F.lit("Returned"))
        .otherwise(F.lit("Delivered"))
    )
    return base.withColumn("order_status", status).drop("_u").select(*[f.split()[0] for f in ORDER_DDL.split(", ")])


@pytest.fixture(scope="module")
def return_orders(spark):
    df = _made_up_orders(spark)
    return spark.createDataFrame(df.collect(), df.schema)


def test_return_job_keeps_model_and_calibration(spark, return_orders, tmp_path):
    data_dir = tmp_path / "tables"
    return_orders.write.parquet(str(data_dir / "shop_orders.parquet"))
    target = str(tmp_path / "out")
    scores = jobs.return_risk_model(spark, str(data_dir), target=target)
    assert scores.columns == ["order_id", "return_probability"]
    assert scores.count() == return_orders.where(F.col("order_status").isin("Shipped", "Processing", "Delayed")).count()
    calibration = spark.read.parquet(f"{target}/calibration")
    assert {r.product_category for r in calibration.collect()} >= {"A", "B", "C"}
    from pyspark.ml import PipelineModel
    assert PipelineModel.load(f"{target}/model").stages


def _weekly(customer_id, start, end, amount, first_id):
    rows, day, i = [], start, first_id
    while day <= end:
        rows.append((i, customer_id, day, amount))
        day += dt.timedelta(days=7)
        i += 1
    return rows


def _history_orders(spark):
    """Made-up history: loyal buyers order weekly all year, lapsed buyers stop
    in June or mid September, one-off buyers order once in spring."""
    rows, next_id = [], 1
    groups = {}
    for cid in range(1, 301):
        if cid <= 100:
            kind, end, amount = "loyal", dt.date(2024, 12, 31), 80
        elif cid <= 200:
            kind, end, amount = "lapsed", dt.date(2024, 6, 30) if cid % 2 else dt.date(2024, 9, 15), 40
        else:
            kind, end, amount = "once", dt.date(2024, 3, 1), 15
        start = dt.date(2024, 1, 1) + dt.timedelta(days=cid % 7)
        made = _weekly(cid, start, end, amount, next_id) if kind != "once" else [(next_id, cid, end, amount)]
        next_id += len(made)
        rows += made
        groups[cid] = kind
    df = spark.createDataFrame(
        [(i, c, d, Decimal(a), "Delivered", "Toys") for i, c, d, a in rows],
        "order_id long, customer_id long, order_date date, total_amount decimal(12,2), "
        "order_status string, product_category string",
    )
    customers = spark.createDataFrame(
        [(c, ["Bronze", "Gold", None][c % 3], "Search", 20 + c % 50) for c in range(1, 306)], CUSTOMER_DDL
    )
    return customers, df, groups


def _monthly_orders(spark, series):
    rows, i = [], 1
    for category, values in series.items():
        for month, value in values:
            rows.append((i, month, category, Decimal(str(value))))
            i += 1
    return spark.createDataFrame(rows, "order_id long, order_date date, product_category string, total_amount decimal(12,2)")


def _month(start, k):
    y, m = divmod(start.month - 1 + k, 12)
    return dt.date(start.year + y, m + 1, 1)


@pytest.mark.parametrize("job", [jobs.churn_prediction, jobs.customer_kmeans_segments, jobs.revenue_forecast])
def test_model_jobs_run_on_odd_tables(spark, sf_odd, job):
    assert job(spark, sf_odd).count() > 0
