"""Declared schemas of the retail tables.

Jobs read with these schemas instead of inferring them, so a landing file with
a missing or extra column still yields the same typed table: columns match by
name and an absent column reads as null.
"""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORE_SALES = _schema(
    ("line_id", LongType()), ("date", DateType()), ("store_id", StringType()),
    ("product_id", StringType()), ("category", StringType()), ("quantity_sold", LongType()),
    ("unit_price", LongType()), ("discount_percent", DoubleType()), ("revenue", DoubleType()),
    ("cost", DoubleType()), ("profit", DoubleType()), ("source_file", StringType()),
    ("loaded_at", TimestampNTZType()),
)

CUSTOMER_TRAFFIC = _schema(
    ("reading_id", LongType()), ("date", DateType()), ("store_id", StringType()),
    ("customer_traffic", LongType()), ("weather_impact", DoubleType()),
    ("is_holiday", BooleanType()), ("loaded_at", TimestampNTZType()),
)

PROMOTIONS = _schema(
    ("date", DateType()), ("product_id", StringType()), ("promotion_type", StringType()),
    ("discount_percent", DoubleType()),
)

PROMOTION_RULES = _schema(
    ("rule_id", LongType()), ("name", StringType()), ("kind", StringType()),
    ("month", IntegerType()), ("day", IntegerType()), ("nth", IntegerType()),
    ("weekday", IntegerType()), ("offset_days", IntegerType()), ("duration_days", IntegerType()),
    ("discount", DoubleType()),
)

STORE_EVENTS = _schema(
    ("event_id", LongType()), ("store_id", StringType()), ("date", TimestampNTZType()),
    ("duration_days", IntegerType()), ("event_type", StringType()), ("impact", DoubleType()),
)

INVENTORY = _schema(
    ("snapshot_id", LongType()), ("date", DateType()), ("store_id", StringType()),
    ("product_id", StringType()), ("inventory_level", LongType()), ("reorder_point", LongType()),
)

STORES = _schema(
    ("store_id", StringType()), ("location", StringType()), ("size", StringType()),
    ("base_traffic", LongType()), ("opened_on", DateType()),
)

PRODUCTS = _schema(
    ("product_id", StringType()), ("category", StringType()), ("name", StringType()),
    ("price", LongType()), ("margin", DoubleType()), ("seasonality", StringType()),
)

TABLE_SCHEMAS = {
    "store_sales": STORE_SALES,
    "customer_traffic": CUSTOMER_TRAFFIC,
    "promotions": PROMOTIONS,
    "promotion_rules": PROMOTION_RULES,
    "store_events": STORE_EVENTS,
    "inventory": INVENTORY,
    "stores": STORES,
    "products": PRODUCTS,
}
