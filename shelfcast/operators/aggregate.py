"""Product-day and store-day roll-ups of the point-of-sale feed.

Plan shape: sales lines are aggregated with map-side partial aggregation before
any shuffle, so a store or product holding a large share of the lines never
lands whole in one task.  Side tables (promotions, footfall) are reduced to one
row per join key before they are joined, so attaching them never fans rows out.
Join strategy is left to Catalyst and AQE: a side is broadcast only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold``, otherwise it is
a sort-merge join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_DAY_KEYS = ["date", "category", "store_id", "product_id"]
STORE_DAY_KEYS = ["date", "store_id"]


def _sum0(column: str, cast: str | None = None):
    total = F.sum(column)
    if cast:
        total = total.cast(cast)
    zero = F.lit(0).cast(cast) if cast else F.lit(0.0)
    return F.coalesce(total, zero)


def non_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose grouping keys are all present (group-bys never form a null group)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def promotion_summary(promotions: DataFrame, keys=("date", "product_id")) -> DataFrame:
    """One row per promoted (date, product): ``has_promotion`` 1 and the largest discount."""
    keys = list(keys)
    return (non_null_keys(promotions, keys)
            .groupBy(*keys)
            .agg(F.max("discount_percent").alias("max_discount"))
            .withColumn("has_promotion", F.lit(1)))


def traffic_summary(traffic: DataFrame) -> DataFrame:
    """Footfall per store-day: summed count (0 when none) and OR of the holiday flags."""
    return (non_null_keys(traffic, STORE_DAY_KEYS)
            .groupBy(*STORE_DAY_KEYS)
            .agg(_sum0("customer_traffic", "bigint").alias("customer_count"),
                 F.bool_or("is_holiday").alias("is_holiday")))


def product_day_totals(sales: DataFrame) -> DataFrame:
    """Sales lines summed per (date, category, store, product); every line counts."""
    return (non_null_keys(sales, PRODUCT_DAY_KEYS)
            .groupBy(*PRODUCT_DAY_KEYS)
            .agg(_sum0("quantity_sold", "bigint").alias("quantity_sold"),
                 _sum0("revenue").alias("sales"),
                 _sum0("cost").alias("cost"),
                 _sum0("profit").alias("profit"),
                 F.avg("discount_percent").alias("discount_percent"),
                 F.avg("unit_price").alias("unit_price")))


def attach_promotion_flag(rows: DataFrame, promotions: DataFrame) -> DataFrame:
    """Left join of the promotion flag on (date, product_id); row count never changes."""
    flags = promotion_summary(promotions).select("date", "product_id", "has_promotion")
    return (rows.join(flags, ["date", "product_id"], "left")
            .withColumn("has_promotion", F.coalesce(F.col("has_promotion"), F.lit(0)).cast("int")))


def attach_footfall(rows: DataFrame, traffic: DataFrame) -> DataFrame:
    """Left join of store-day footfall; a store-day without readings gets 0 and a null holiday flag."""
    return (rows.join(traffic_summary(traffic), STORE_DAY_KEYS, "left")
            .withColumn("customer_count", F.coalesce(F.col("customer_count"), F.lit(0).cast("bigint"))))


def product_day_sales(sales: DataFrame, promotions: DataFrame, traffic: DataFrame) -> DataFrame:
    """Product-day table: summed lines with promotion flag and store-day footfall attached."""
    rows = attach_promotion_flag(product_day_totals(sales), promotions)
    rows = attach_footfall(rows, traffic)
    return rows.select(*PRODUCT_DAY_KEYS, "quantity_sold", "sales", "cost", "profit", "discount_percent",
                       "unit_price", "has_promotion", "customer_count", "is_holiday")


def store_day_from_product_rows(rows: DataFrame, traffic: DataFrame) -> DataFrame:
    """Roll product rows (with ``has_promotion``) up to store-days, then attach footfall.

    Footfall is constant within a store-day, so it is joined after the roll-up,
    on one row per store-day instead of one per product row.
    """
    days = (rows.groupBy(*STORE_DAY_KEYS)
            .agg(F.sum("sales").alias("sales"),
                 F.sum("quantity_sold").cast("bigint").alias("quantity_sold"),
                 F.sum("profit").alias("profit"),
                 F.avg("has_promotion").alias("has_promotion")))
    days = attach_footfall(days, traffic)
    return days.select("date", "store_id", "sales", "quantity_sold", "profit", "customer_count",
                       "is_holiday", "has_promotion")


def store_day_table(sales: DataFrame, promotions: DataFrame, traffic: DataFrame) -> DataFrame:
    """Modelling table: per store and day, sales, units, profit, footfall, holiday flag and promotion share."""
    rows = attach_promotion_flag(product_day_totals(sales), promotions)
    return store_day_from_product_rows(rows, traffic)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, most frequent first (ties by value)."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .orderBy(F.col("count").desc(), F.col(column).asc()))


def daily_totals(df: DataFrame, measure: str, name: str, date_col: str = "date") -> DataFrame:
    """Sum of ``measure`` per date (0 when all null)."""
    return (df.where(F.col(date_col).isNotNull()).groupBy(date_col)
            .agg(_sum0(measure, "bigint").alias(name)))
