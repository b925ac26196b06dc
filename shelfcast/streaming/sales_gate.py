"""Validate sales landing files as they arrive, keeping a per-file report, without stopping the stream.

Each micro-batch is reduced to per-file partial counts, written to a partials
log partitioned by ``batch_id`` with dynamic partition overwrite (a replayed
batch overwrites its own partition).  After each batch the report - one row
per landing file, so bounded by the number of files, not lines - is rebuilt
from the log and replaces the report table.  A failing
file is reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfcast.plans.validation_jobs import absent_columns, finish_gate_report
from shelfcast.sources import writers
from shelfcast.sources.schemas import STORE_SALES
from shelfcast.streaming.store_day import landing_stream

FILE_PARTIALS_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("rows", LongType()),
    StructField("negative_quantity", LongType()), StructField("negative_revenue", LongType()),
    StructField("batch_id", LongType()),
])


def file_partials(lines: DataFrame) -> DataFrame:
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("quantity_sold") < 0).cast("bigint").alias("negative_quantity"),
        F.count_if(F.col("revenue") < 0).cast("bigint").alias("negative_revenue"))


class SalesGateStream:
    """The streaming gate: ``start()`` returns the running query; ``report()`` reads the current report."""

    def __init__(self, spark: SparkSession, sales_dir: str, report_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.sales_dir = sales_dir
        self.partials_dir = f"{report_dir.rstrip('/')}/_partials"
        self.report_dir = f"{report_dir.rstrip('/')}/report"
        self.checkpoint_dir = checkpoint_dir
        self.max_files = max_files_per_trigger
        self.missing: list[str] | None = None

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        partial = file_partials(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.partials_dir))
        log = self.spark.read.schema(FILE_PARTIALS_SCHEMA).parquet(self.partials_dir)
        files = log.groupBy("source_file").agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                                 ("rows", "negative_quantity", "negative_revenue")])
        if self.missing is None:
            self.missing = absent_columns(self.spark, self.sales_dir)
        writers.replace_table(finish_gate_report(files, self.missing).coalesce(1), self.report_dir)

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        lines = landing_stream(self.spark, self.sales_dir, STORE_SALES, self.max_files)
        writer = lines.writeStream.foreachBatch(self._merge).option("checkpointLocation", self.checkpoint_dir)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def report(self) -> DataFrame:
        """The newest per-file report."""
        return writers.current_table(self.spark, self.report_dir)
