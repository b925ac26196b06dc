"""Business reports over the retail tables: clean lines, weekly roll-up, promotion lift and stock risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.aggregate import PRODUCT_DAY_KEYS, non_null_keys
from shelfcast.operators.retail import with_days_of_supply

#: A week's value below this is no base for a relative change.
LEAST_BASE = 0.005


def clean_sales_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales line once, under its product's category.

    Lines of one ``line_id`` are copies.  A line whose product is null or unknown keeps its own
    category without outer spaces.
    """
    known = products.select("product_id", F.col("category").alias("product_category"))
    lines = sales.dropDuplicates(["line_id"]).join(known, "product_id", "left")
    return lines.withColumn("category", F.coalesce("product_category", F.trim("category"))).select(*sales.columns)


def weekly_store_rollup(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Sales, units and footfall per store and week (from Monday), each with its change from the week before.

    Lines need a date, category, store and product, as in the store-day table.  The change is null
    where the store has no row for the week before or had next to nothing then.
    """
    measures = ["sales", "units", "footfall"]
    week = F.trunc("date", "week").alias("week_start")
    lines = non_null_keys(sales, PRODUCT_DAY_KEYS).select("store_id", week, F.col("revenue").alias("sales"), F.col("quantity_sold").alias("units"))
    readings = non_null_keys(traffic, ["date", "store_id"]).select("store_id", week, F.col("customer_traffic").alias("footfall"))
    weeks = lines.unionByName(readings, allowMissingColumns=True).groupBy("store_id", "week_start").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures))
    series = Window.partitionBy("store_id").orderBy("week_start")
    follows = F.lag("week_start").over(series) == F.date_sub("week_start", 7)

    def change(measure: str):
        before = F.lag(measure).over(series)
        return F.when(follows & (before >= LEAST_BASE), (F.col(measure) - before) / before).alias(f"{measure}_change")

    return weeks.select("store_id", "week_start", *measures, *(change(c) for c in measures))


def promotion_lift(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Mean daily units of each product on the days of a promotion type against its free days of the same weekdays.

    Every day between the first and last sale counts, with 0 units where nothing was sold.  A day
    is free if the product has no promotion of any type.  Promoted days whose weekday has no free
    day are left out.
    """
    day = ["product_id", "date"]
    weekday = F.weekday("date").alias("weekday")
    calendar = sales.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("date"))
    units = non_null_keys(sales, day).groupBy(*day).agg(F.coalesce(F.sum("quantity_sold"), F.lit(0)).alias("units"))

    typed = non_null_keys(promotions, day).select(*day, F.lower(F.trim("promotion_type")).alias("promotion_type")).distinct()
    promoted = typed.join(calendar, "date", "left_semi").join(units, day, "left").select(*day, weekday, "promotion_type", F.coalesce("units", F.lit(0)).alias("units"))

    busy = promoted.dropDuplicates(day).groupBy("product_id", "weekday").agg(F.count("*").alias("busy_days"), F.sum("units").alias("busy_units"))
    sold = units.groupBy("product_id", weekday).agg(F.sum("units").alias("all_units"))
    days = calendar.groupBy(weekday).agg(F.count("*").alias("all_days"))
    free = (busy.join(sold, ["product_id", "weekday"], "left").join(days, "weekday").where("all_days > busy_days")
            .select("product_id", "weekday", ((F.coalesce("all_units", F.lit(0)) - F.col("busy_units")) / (F.col("all_days") - F.col("busy_days"))).alias("baseline")))

    lift = promoted.join(free, ["product_id", "weekday"]).groupBy("product_id", "promotion_type").agg(
        F.count("*").alias("promoted_days"), F.avg("units").alias("promoted_units"), F.avg("baseline").alias("baseline_units"))
    return lift.withColumn("lift", F.when(F.col("baseline_units") > 0, F.col("promoted_units") / F.col("baseline_units")))


def stockout_risk(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Every stock count with its days of supply, at risk when the level is at or under the reorder point; null if either is null."""
    at_risk = (F.col("inventory_level") <= F.col("reorder_point")).alias("at_risk")
    return with_days_of_supply(inventory, sales).select("snapshot_id", "date", "store_id", "product_id", "inventory_level", "reorder_point", at_risk, "days_of_supply")
