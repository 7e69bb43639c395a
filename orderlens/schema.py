"""Schemas of the customer and order tables, and their declared rules.

Keys are 64-bit. Money columns are exact decimals; the discount is in percent
points (10 means 10%).
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = "shop_customers"
ORDERS = "shop_orders"
STATUS_EVENTS = "order_status_events"
CSV_RECORDS = "csv_records"
REPORT_FILTERS = "report_filters"

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("loyalty_tier", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("preferred_device", T.StringType()),
        T.StructField("marketing_opt_in", T.StringType()),
    ]
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("discount_percent", T.DecimalType(5, 2)),
        T.StructField("subtotal", T.DecimalType(12, 2)),
        T.StructField("shipping_cost", T.DecimalType(10, 2)),
        T.StructField("tax_amount", T.DecimalType(10, 2)),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("shipping_method", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("coupon_code", T.StringType()),
        T.StructField("delivery_days", T.IntegerType()),
        T.StructField("customer_rating", T.IntegerType()),
    ]
)

STATUS_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]
ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]

# Maximum text length of each declared varchar column.
CUSTOMER_TEXT_LENGTHS = {
    "first_name": 50,
    "last_name": 50,
    "gender": 20,
    "loyalty_tier": 20,
    "city": 80,
    "state": 100,
    "country": 80,
    "acquisition_channel": 40,
    "preferred_device": 20,
    "marketing_opt_in": 3,
}
ORDER_TEXT_LENGTHS = {
    "product_category": 50,
    "product_name": 100,
    "payment_method": 30,
    "order_status": 20,
    "shipping_method": 20,
    "sales_channel": 20,
    "coupon_code": 30,
}

# Columns declared NOT NULL.
CUSTOMER_REQUIRED = ["customer_id", "first_name", "last_name", "signup_date"]
ORDER_REQUIRED = [
    "order_id",
    "customer_id",
    "order_date",
    "product_category",
    "product_name",
    "quantity",
    "unit_price",
    "subtotal",
    "shipping_cost",
    "tax_amount",
    "total_amount",
]

# Domain rules: inclusive ranges and allowed values. A null passes every rule.
AGE_RANGE = (18, 100)
LOYALTY_TIERS = ("Bronze", "Silver", "Gold")
RATING_RANGE = (1, 5)

# Order statuses the analyses recognise, matched exactly (case and spaces matter).
CANCELLED = "Cancelled"
RETURNED = "Returned"
DELAYED = "Delayed"
DELIVERED = "Delivered"
SHIPPED = "Shipped"
PROCESSING = "Processing"


def schema_for(table: str) -> T.StructType:
    return {CUSTOMERS: CUSTOMER_SCHEMA, ORDERS: ORDER_SCHEMA, STATUS_EVENTS: STATUS_EVENT_SCHEMA}[table]
