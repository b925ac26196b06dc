"""Retail business rules as DataFrame operators.

Lookups that a single-machine script would do in a loop become equi-joins on
the lookup key, and "first match" becomes an explicit priority resolved with a
``min`` over a struct, so the result never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_of_week_factor, is_us_holiday, seasonality_factor
from shelfcast.operators.aggregate import non_null_keys

# Sales-per-footfall multiplier by store size.
SIZE_FACTORS = {"large": 1.0, "medium": 0.7, "small": 0.5}


def line_economics(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and profit of each line with positive quantity, from list price, margin and discount."""
    dims = products.select("product_id", "price", "margin")
    q = F.col("quantity_sold")
    d = F.coalesce(F.col("discount_percent"), F.lit(0.0))
    gross = q * F.col("price")
    revenue = gross * (1 - d)
    cost = gross * (1 - F.col("margin"))
    return (sales.where(q > 0)
            .join(dims, "product_id", "left")
            .select("line_id", revenue.cast("double").alias("revenue"), cost.cast("double").alias("cost"),
                    (revenue - cost).cast("double").alias("profit")))


def units_per_product_day(sales: DataFrame) -> DataFrame:
    """Units sold per (date, store_id, product_id); every line counts, 0 when all quantities are null."""
    keys = ["date", "store_id", "product_id"]
    return (non_null_keys(sales, keys).groupBy(*keys)
            .agg(F.coalesce(F.sum("quantity_sold"), F.lit(0)).cast("bigint").alias("units")))


def with_days_of_supply(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Adds ``units`` sold on the day of each stock count and ``days_of_supply``, the level over those units or at least one."""
    joined = inventory.join(units_per_product_day(sales), ["date", "store_id", "product_id"], "left")
    units = F.coalesce(F.col("units"), F.lit(0).cast("bigint"))
    cover = (F.col("inventory_level") / F.greatest(F.lit(1), units)).cast("double")
    return joined.withColumns({"units": units, "days_of_supply": cover})


def days_of_supply(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Inventory level over the units sold that day, dividing by at least one."""
    return with_days_of_supply(inventory, sales).select("snapshot_id", "units", "days_of_supply")


def first_promotion(keys: DataFrame, promotions: DataFrame, rules: DataFrame) -> DataFrame:
    """Discount of the first matching promotion per (date, product_id) of ``keys``, 0 when none.

    Priority: a promotion whose type names a rule comes first, smaller rule_id
    first; promotions matching no rule come after; remaining ties go to the
    larger discount.  Rules are a small fixed table and are broadcast.
    """
    rule_ids = rules.select(F.col("name").alias("promotion_type"), "rule_id")
    ranked = (promotions.where(F.col("discount_percent").isNotNull())
              .join(F.broadcast(rule_ids), "promotion_type", "left")
              .groupBy("date", "product_id")
              .agg(F.min(F.struct(F.col("rule_id").isNull().alias("no_rule"), F.col("rule_id"),
                                  (-F.col("discount_percent")).alias("neg_discount"))).alias("best")))
    chosen = ranked.select("date", "product_id", (-F.col("best.neg_discount")).alias("promo_discount"))
    out = keys.join(chosen, ["date", "product_id"], "left")
    discount = F.coalesce(F.col("promo_discount"), F.lit(0.0))
    return out.withColumns({"promo_discount": discount, "uplift": 1 + 3 * discount})


def promotion_uplift(sales: DataFrame, promotions: DataFrame, rules: DataFrame) -> DataFrame:
    """Demand uplift of each product-day of the sales feed."""
    keys = non_null_keys(sales, ["date", "product_id"]).select("date", "product_id").distinct()
    return first_promotion(keys, promotions, rules).select("date", "product_id", "promo_discount", "uplift")


def store_event_days(events: DataFrame, end: str = "2023-12-31") -> DataFrame:
    """One row per day an event covers, start day included, clipped at ``end``.

    Exact repeats share an event_id and count once.
    """
    last = F.to_date(F.lit(end))
    start = F.to_date(F.col("date"))
    stop = F.least(F.date_add(start, F.col("duration_days") - 1), last)
    return (events.dropDuplicates(["event_id"])
            .where((start <= last) & (F.col("duration_days") >= 1))
            .select("event_id", F.explode(F.sequence(start, stop)).alias("date"), "store_id", "event_type",
                    "impact"))


def event_impact_per_store_day(event_days: DataFrame) -> DataFrame:
    """Smallest non-null impact per (date, store_id): a closure outranks a renovation."""
    return (event_days.where(F.col("impact").isNotNull())
            .groupBy("date", "store_id").agg(F.min("impact").alias("impact")))


def store_event_impact(traffic: DataFrame, events: DataFrame, end: str = "2023-12-31") -> DataFrame:
    """Footfall factor per store-day of the traffic table: one plus the first covering event's impact."""
    keys = non_null_keys(traffic, ["date", "store_id"]).select("date", "store_id").distinct()
    impacts = event_impact_per_store_day(store_event_days(events, end))
    return (keys.join(impacts, ["date", "store_id"], "left")
            .select("date", "store_id",
                    F.coalesce(1 + F.col("impact"), F.lit(1.0)).alias("event_factor")))


def _nth_weekday(year: Column, month: Column, weekday: Column, nth: Column) -> Column:
    first = F.make_date(year, month, F.lit(1))
    shift = F.pmod(weekday - F.weekday(first), F.lit(7))
    return F.date_add(first, shift + 7 * (nth - 1))


def promotion_calendar(rules: DataFrame, start: str = "2022-01-01", end: str = "2023-12-31") -> DataFrame:
    """Expand yearly promotion rules into dated promotion days over [start, end].

    Fixed rules start on (year, month, day) and skip years where that date does
    not exist; nth-weekday rules start on the nth weekday (Monday 0) of the
    month.  Both add ``offset_days``.  A rule starting outside the range is
    skipped; a started one is clipped at ``end``.
    """
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    years = F.explode(F.sequence(F.year(lo), F.year(hi))).alias("year")
    expanded = rules.select("*", years)
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    fixed = F.date_add(first, F.col("day") - 1)
    fixed = F.when(F.month(fixed) == F.col("month"), fixed)
    nth = _nth_weekday(F.col("year"), F.col("month"), F.col("weekday"), F.col("nth"))
    nth = F.when(F.month(nth) == F.col("month"), nth)
    base = F.when(F.col("kind") == "fixed", fixed).when(F.col("kind") == "nth_weekday", nth)
    starts = expanded.withColumn("start", F.date_add(base, F.coalesce(F.col("offset_days"), F.lit(0))))
    starts = starts.where(F.col("start").between(lo, hi) & (F.col("duration_days") >= 1))
    stop = F.least(F.date_add(F.col("start"), F.col("duration_days") - 1), hi)
    return starts.select("rule_id", F.explode(F.sequence(F.col("start"), stop)).alias("date"), "name", "discount")


def planning_grid(inventory: DataFrame, stores: DataFrame, products: DataFrame,
                  start: str = "2023-01-01", end: str = "2023-03-31") -> DataFrame:
    """Every day of [start, end] for every (store, product) of the assortment, with attributes.

    The assortment is the distinct (store_id, product_id) pairs of the stock
    counts; days are generated per pair with ``explode(sequence(...))``.
    """
    assortment = inventory.select("store_id", "product_id").distinct()
    days = F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    grid = assortment.select(days, "store_id", "product_id")
    grid = grid.join(stores.select("store_id", "size", "base_traffic"), "store_id", "left")
    grid = grid.join(products.select("product_id", "category", "price", "margin", "seasonality"),
                     "product_id", "left")
    return grid.select("date", "store_id", "product_id", "size", "base_traffic", "category", "price", "margin",
                       "seasonality")


def weather_per_store_day(traffic: DataFrame) -> DataFrame:
    """Mean non-null weather index of each store-day's readings."""
    return (non_null_keys(traffic, ["date", "store_id"]).groupBy("date", "store_id")
            .agg(F.avg("weather_impact").alias("weather")))


def _propagating_greatest_zero(x: Column) -> Column:
    return F.when(x.isNotNull(), F.greatest(F.lit(0.0), x))


def baseline_demand(grid: DataFrame, traffic: DataFrame, event_days: DataFrame, promotions: DataFrame,
                    rules: DataFrame) -> DataFrame:
    """Rule-based footfall and unit estimate for every planning-grid row.

    traffic = int(base_traffic * weekday factor * holiday factor * weather * event factor);
    units = max(0, traffic * 0.001 * size factor / (1 + price/100) * seasonality * uplift).
    """
    weather = weather_per_store_day(traffic)
    impacts = event_impact_per_store_day(event_days)
    promo_keys = grid.select("date", "product_id").distinct()
    uplift = first_promotion(promo_keys, promotions, rules).select("date", "product_id", "uplift")
    g = (grid.join(weather, ["date", "store_id"], "left")
         .join(impacts, ["date", "store_id"], "left")
         .join(uplift, ["date", "product_id"], "left"))
    w = F.least(F.greatest(F.coalesce(F.col("weather"), F.lit(1.0)), F.lit(0.5)), F.lit(1.2))
    h = F.when(is_us_holiday(F.col("date")), F.lit(1.3)).otherwise(F.lit(1.0))
    e = F.coalesce(1 + F.col("impact"), F.lit(1.0))
    traffic_est = (F.col("base_traffic") * day_of_week_factor("date") * h * w * e).cast("bigint")
    size = F.col("size")
    z = F.when(size == "large", F.lit(SIZE_FACTORS["large"])).when(size == "medium", F.lit(SIZE_FACTORS["medium"])) \
        .when(size == "small", F.lit(SIZE_FACTORS["small"]))
    s = seasonality_factor(F.col("seasonality"), F.col("date"))
    u = F.coalesce(F.col("uplift"), F.lit(1.0))
    raw = F.col("traffic") * 0.001 * z / (1 + F.col("price") / 100) * s * u
    return (g.withColumn("traffic", traffic_est)
            .withColumn("units", _propagating_greatest_zero(raw))
            .select("date", "store_id", "product_id", "traffic", "units",
                    F.col("units").cast("bigint").alias("units_int")))


def seasonality_index(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Seasonal demand index of each sales line from its product's seasonality type and the line's date."""
    dims = products.select("product_id", "seasonality", F.lit(True).alias("_known"))
    joined = sales.select("line_id", "date", "product_id").join(dims, "product_id", "left")
    factor = F.when(F.col("_known"), seasonality_factor(F.col("seasonality"), F.col("date")))
    return joined.select("line_id", factor.cast("double").alias("seasonality_factor"))
