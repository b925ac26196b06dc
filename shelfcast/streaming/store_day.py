"""Keep the store-day table current while sales lines and footfall readings land as files.

Each micro-batch is reduced to partial sums per product-day (sales) and per
store-day (footfall) and appended to a partials log partitioned by
``date`` and ``batch_id``.  The log is written with dynamic partition
overwrite, so a micro-batch replayed after a failure overwrites its own
partitions instead of adding to them: together with the file source's
checkpoint this gives exactly-once results with no streaming state to grow
and no late row ever dropped.  After each batch, only the dates it touched are
recomputed from the log and their partitions of the store-day table are
replaced in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType, StructField,
                               StructType)

from shelfcast.operators import aggregate
from shelfcast.sources.schemas import CUSTOMER_TRAFFIC, STORE_SALES
from shelfcast.sources.tables import nan_to_null

PARTIAL_KEYS = ["kind", "date", "store_id", "category", "product_id"]

PARTIALS_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("store_id", StringType()), StructField("category", StringType()),
    StructField("product_id", StringType()), StructField("quantity_sold", LongType()),
    StructField("revenue", DoubleType()), StructField("profit", DoubleType()),
    StructField("customer_traffic", LongType()), StructField("is_holiday", BooleanType()),
    StructField("date", DateType()), StructField("batch_id", LongType()),
])

STORE_DAY_SCHEMA = StructType([
    StructField("date", DateType()), StructField("store_id", StringType()), StructField("sales", DoubleType()),
    StructField("quantity_sold", LongType()), StructField("profit", DoubleType()),
    StructField("customer_count", LongType()), StructField("is_holiday", BooleanType()),
    StructField("has_promotion", DoubleType()),
])


def landing_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of a landing folder with a declared schema; partition folders add no columns."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    return nan_to_null(df.select(*[F.col(f.name) for f in schema.fields]))


def unified_facts(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Sales lines and footfall readings in one shape, tagged by kind."""
    s = aggregate.non_null_keys(sales, aggregate.PRODUCT_DAY_KEYS).select(
        F.lit("sales").alias("kind"), "date", "store_id", "category", "product_id", "quantity_sold", "revenue",
        "profit", F.lit(None).cast("bigint").alias("customer_traffic"),
        F.lit(None).cast("boolean").alias("is_holiday"))
    t = aggregate.non_null_keys(traffic, aggregate.STORE_DAY_KEYS).select(
        F.lit("traffic").alias("kind"), "date", "store_id", F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("product_id"), F.lit(None).cast("bigint").alias("quantity_sold"),
        F.lit(None).cast("double").alias("revenue"), F.lit(None).cast("double").alias("profit"),
        "customer_traffic", "is_holiday")
    return s.unionByName(t)


def partial_sums(facts: DataFrame) -> DataFrame:
    """Per kind and key: sums of the measures (null when all null) and OR of the holiday flags."""
    return facts.groupBy(*PARTIAL_KEYS).agg(
        F.sum("quantity_sold").alias("quantity_sold"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"), F.sum("customer_traffic").alias("customer_traffic"),
        F.max("is_holiday").alias("is_holiday"))


def store_days_from_partials(partials: DataFrame, promotions: DataFrame) -> DataFrame:
    """Store-day rows from the partials log, with the same rules as the batch store-day table."""
    sales = partials.where(F.col("kind") == "sales").groupBy(*aggregate.PRODUCT_DAY_KEYS).agg(
        F.coalesce(F.sum("quantity_sold"), F.lit(0)).cast("bigint").alias("quantity_sold"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"))
    rows = aggregate.attach_promotion_flag(sales, promotions)
    readings = partials.where(F.col("kind") == "traffic").select(
        "date", "store_id", F.col("customer_traffic"), F.col("is_holiday"))
    return aggregate.store_day_from_product_rows(rows, readings)


class StoreDayStream:
    """The streaming job: ``start()`` returns the running query; ``table()`` reads the current store-day table."""

    def __init__(self, spark: SparkSession, sales_dir: str, traffic_dir: str, promotions: DataFrame, table_dir: str,
                 checkpoint_dir: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.sales_dir = sales_dir
        self.traffic_dir = traffic_dir
        self.promotions = promotions
        self.partials_dir = f"{table_dir.rstrip('/')}/_partials"
        self.table_dir = f"{table_dir.rstrip('/')}/store_day"
        self.checkpoint_dir = checkpoint_dir
        self.max_files = max_files_per_trigger

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        # each day is written by one task or few, else every task would add a file to every day
        partial = partial_sums(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance", "date").persist()
        try:
            dates = [r["date"] for r in partial.select("date").distinct().collect()]
            if not dates:
                return
            (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date", "batch_id").parquet(self.partials_dir))
            log = self.spark.read.schema(PARTIALS_SCHEMA).parquet(self.partials_dir)
            touched = log.where(F.col("date").isin(dates))
            days = store_days_from_partials(touched, self.promotions)
            (days.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date").parquet(self.table_dir))
        finally:
            partial.unpersist()

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        facts = unified_facts(landing_stream(self.spark, self.sales_dir, STORE_SALES, self.max_files),
                              landing_stream(self.spark, self.traffic_dir, CUSTOMER_TRAFFIC, self.max_files))
        writer = (facts.writeStream.foreachBatch(self._merge)
                  .option("checkpointLocation", self.checkpoint_dir))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def table(self) -> DataFrame:
        """The current store-day table."""
        df = self.spark.read.schema(STORE_DAY_SCHEMA).parquet(self.table_dir)
        return df.select(*STORE_DAY_SCHEMA.fieldNames())
