"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import aggregate
from shelfcast.sources.tables import read_table

# Store-day rows before this date form the training period of the checks that
# compare a training period with recent data.
TRAINING_CUTOFF = "2023-07-01"


def store_day(spark: SparkSession, root: str) -> DataFrame:
    """The store-day modelling table, built lazily from the raw tables."""
    return aggregate.store_day_table(read_table(spark, root, "store_sales"),
                                     read_table(spark, root, "promotions"),
                                     read_table(spark, root, "customer_traffic"))


def product_day(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.product_day_sales(read_table(spark, root, "store_sales"),
                                       read_table(spark, root, "promotions"),
                                       read_table(spark, root, "customer_traffic"))
