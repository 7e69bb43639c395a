"""Reports on segments, drivers, rolling figures and the backlog against SQL, and
worked by hand on a few rows made up here."""

import datetime as dt

import pytest

from orderlens import jobs
from orderlens.plans import drivers, feed, migration, profile, rolling, sales, segments, star
from orderlens.schema import CUSTOMER_SCHEMA, ORDER_SCHEMA
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (jobs.payment_method_performance, segments.PAYMENT_METHOD_PERFORMANCE_SQL),
    (jobs.delivery_by_country, segments.DELIVERY_BY_COUNTRY_SQL),
    (jobs.device_channel_revenue, segments.DEVICE_CHANNEL_REVENUE_SQL),
    (jobs.signup_cohort_value, segments.SIGNUP_COHORT_VALUE_SQL),
    (jobs.product_growth_drivers, drivers.PRODUCT_GROWTH_DRIVERS_SQL),
    (jobs.promotion_uplift, drivers.PROMOTION_UPLIFT_SQL),
    (jobs.repeat_purchase_drivers, drivers.REPEAT_PURCHASE_DRIVERS_SQL),
    (jobs.rolling_kpis, rolling.ROLLING_KPIS_SQL),
    (jobs.open_order_backlog, feed.OPEN_ORDER_BACKLOG_SQL),
    (jobs.column_profile, profile.COLUMN_PROFILE_SQL),
    (jobs.rfm_segment_migration, migration.RFM_SEGMENT_MIGRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_report_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def orders(spark, rows):
    """Order rows with the given columns, all others null."""
    names = ORDER_SCHEMA.fieldNames()
    from_text = spark.createDataFrame([tuple(str(r[n]) if n in r else None for n in names) for r in rows], ", ".join(f"{n} string" for n in names))
    return from_text.select(*(from_text[f.name].cast(f.dataType) for f in ORDER_SCHEMA.fields))


def test_growth_splits_into_volume_and_price(spark):
    rows = [
        dict(order_date="2023-05-01", product_name="pen", quantity=10, total_amount=20), dict(order_date="2023-06-01", product_name="ink", quantity=1, total_amount=80),
        dict(order_date="2024-05-01", product_name="pen", quantity=15, total_amount=45), dict(order_date="2024-05-01", product_name="cap", quantity=2, total_amount=5)]
    got = {r["product_name"]: [float(v) if v is not None else None for v in tuple(r)[3:]] for r in drivers.product_growth_drivers(orders(spark, rows)).collect()}
    assert got == {"pen": [45, 20, 25, 10, 15, 25], "ink": [0, 80, -80, -80, 0, -80], "cap": [5, 0, 5, None, None, 5]}


def test_uplift_compares_with_orders_without_coupon(spark):
    order = lambda amount, coupon=None, month=1, category="A": dict(
        order_date=f"2024-0{month}-03", total_amount=amount, product_category=category, discount_percent=10, **({"coupon_code": coupon} if coupon else {}))
    rows = [order(10), order(30, "No coupon"), order(25, "X"), order(35, "X"), order(99, "X", month=2), order(7, "Y", category="B")]
    got = {r["coupon_code"]: tuple(r)[1:] for r in drivers.promotion_uplift(orders(spark, rows)).collect()}
    assert got == {"X": (3, 2, 30.0, 20.0, 10.0, 50.0), "Y": (1, 0, None, None, None, None)}


def test_backlog_counts_reopened_orders(spark):
    at = lambda day, hour=12: dt.datetime(2024, 1, day, hour)
    rows = [(1, 1, "Processing", at(1)), (2, 1, "Delivered", at(2)), (3, 1, "Processing", at(4)), (3, 1, "Processing", at(4)),
            (4, 2, "Processing", at(1, 6)), (5, 2, "Shipped", at(1, 7)), (6, 2, None, at(3)), (7, 2, "Delivered", at(5))]
    events = spark.createDataFrame(rows, "event_id long, order_id long, status string, changed_at timestamp_ntz")
    got = {(r["day"].day, r["status"]): (r["orders"], r["mean_days_open"]) for r in feed.open_order_backlog(events).collect()}
    assert got == {(1, "Processing"): (1, 0.5), (1, "Shipped"): (1, 0.75), (2, "Shipped"): (1, 1.75), (3, "Shipped"): (1, 2.75),
                   (4, "Shipped"): (1, 3.75), (4, "Processing"): (1, 3.5), (5, "Processing"): (1, 4.5)}


def test_stored_parts_answer_any_range(spark, sf_small, tmp_path):
    every = jobs.read_orders(spark, sf_small)
    rolling.store_daily_parts(every, str(tmp_path))
    for first, last in (("2021-01-01", "2025-12-31"), ("2023-03-03", "2023-11-20"), ("2024-02-02", "2024-02-02"), ("1999-01-01", "1999-02-01")):
        span = every.where(every["order_date"].between(first, last))
        got = rolling.range_kpis(spark, str(tmp_path), dt.date.fromisoformat(first), dt.date.fromisoformat(last))
        assert rows_of(got) == rows_of(sales.executive_kpis(span))


def test_star_schema_keeps_keys_and_facts(spark, sf_odd, tmp_path):
    every, people, target = jobs.read_orders(spark, sf_odd), jobs.read_customers(spark, sf_odd), str(tmp_path)
    star.sales_star_schema(people, every.where("product_category = 'Electronics'"), target)
    keys = {tuple(r)[1:]: r["product_key"] for r in spark.read.parquet(f"{target}/products").collect()}
    facts = star.sales_star_schema(people, every, target)
    products = spark.read.parquet(f"{target}/products")
    later = {tuple(r)[1:]: r["product_key"] for r in products.collect()}
    assert keys.items() < later.items() and len(set(later.values())) == len(later) == products.count()
    assert len(later) == every.select("product_category", "product_name").distinct().count()
    assert facts.count() == every.distinct().count() and facts.where("product_key is null").count() == 0
    calendar, customers = (spark.read.parquet(f"{target}/{t}") for t in ("calendar", "customers"))
    whole = facts.join(products, "product_key").join(customers, "customer_key", "left").join(
        calendar.withColumnRenamed("day", "order_date"), "order_date", "left")
    assert whole.count() == facts.count()
    known = people.select("customer_id").distinct()
    assert facts.where("customer_key is not null").count() == every.distinct().join(known, "customer_id").count()
    back = whole.select("order_id", "product_category", "product_name", "total_amount")
    assert rows_of(back) == rows_of(every.distinct().select(back.columns))
    assert set(CUSTOMER_SCHEMA.fieldNames()) - {"customer_id"} < set(customers.columns)


def test_profile_of_empty_tables_lists_every_column(spark):
    none = profile.column_profile(spark.createDataFrame([], CUSTOMER_SCHEMA), orders(spark, [dict(order_id=10, quantity=9), dict(order_id=9, quantity=9)]))
    rows = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in none.collect()}
    assert len(rows) == len(CUSTOMER_SCHEMA) + len(ORDER_SCHEMA)
    assert rows["shop_customers", "age"] == (0, 0, 0, None, None, None, 0)
    assert rows["shop_orders", "order_id"] == (2, 0, 2, "9", "10", "9", 1) and rows["shop_orders", "coupon_code"] == (2, 2, 0, None, None, None, 0)


def test_moves_add_up_to_the_segments_of_the_quarter_before(spark, sf_small):
    moves = jobs.rfm_segment_migration(spark, sf_small).toPandas()
    days = sorted(moves["review_day"].unique())
    for earlier, day in zip(days, days[1:]):
        left = moves[moves["review_day"] == day].groupby("from_segment")["customers"].sum()
        there = moves[moves["review_day"] == earlier].groupby("to_segment")["customers"].sum()
        assert left.to_dict() == there.to_dict()
