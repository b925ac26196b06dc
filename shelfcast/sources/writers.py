"""Writers for the layouts the jobs produce.

* Daily layout: ``year=YYYY/month=MM/day=DD`` by business date, with dynamic
  partition overwrite, so a rerun replaces exactly the days it writes and the
  commit protocol moves a day's files into place only when the job commits.
* Weekly snapshots: ``year=/week=`` by ISO week-numbering year and ISO week.
* Whole tables and models: every run writes a folder of its own below the
  table's path, and a small pointer file names the one that counts.  The
  pointer is replaced in one step, so a stop at any point leaves the old or
  the new content readable with ``current_table``.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_PARTITIONS = ["year", "month", "day"]
WEEK_PARTITIONS = ["year", "week"]
POINTER = "current"
#: Folders that this process has published below each path, oldest first.
_PUBLISHED: dict[str, list[str]] = defaultdict(list)


def daily_layout(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the partition columns of the daily layout (month and day as two digits)."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d).cast("string"),
                           "month": F.lpad(F.month(d).cast("string"), 2, "0"),
                           "day": F.lpad(F.dayofmonth(d).cast("string"), 2, "0")})


def write_daily(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Write rows under the folder of their own date, replacing only the days present in ``df``.

    Rows are clustered by date with a rebalance, so each task writes few days
    and adaptive execution splits a large day over several tasks (and merges
    small ones) instead of sending a whole day to one task.
    """
    laid = daily_layout(df.where(F.col(date_col).isNotNull()), date_col)
    (laid.hint("rebalance", date_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*DAY_PARTITIONS).parquet(path))


def weekly_layout(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns({"year": F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
                           "week": F.lpad(F.weekofyear(d).cast("string"), 2, "0")})


def write_weekly_snapshot(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Keep Sunday rows and write them under ``year=/week=`` of their ISO week; rewritten weeks are replaced."""
    sundays = df.where(F.weekday(F.col(date_col)) == 6)
    laid = weekly_layout(sundays, date_col)
    (laid.hint("rebalance", date_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*WEEK_PARTITIONS).parquet(path))


def _point(spark: SparkSession, path: str, version: str) -> None:
    """Makes ``version`` the current one; the pointer file always names one version or the other."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    new, pointer = hadoop.Path(f"{path}/{POINTER}.{version}"), hadoop.Path(f"{path}/{POINTER}")
    settings = spark._jsc.hadoopConfiguration()
    file = new.getFileSystem(settings).create(new)
    file.writeBytes(version)
    file.close()
    replacing = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(replacing, 1)
    options[0] = replacing.OVERWRITE
    hadoop.FileContext.getFileContext(pointer.toUri(), settings).rename(new.makeQualified(pointer.getFileSystem(settings).getUri(), None), pointer, options)


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Has ``write`` fill a new folder below ``path`` and makes it the current one; returns the folder.

    The version before stays for those who still read it.  Older ones are removed if this process
    made them; those of other runs are left to whoever keeps the storage.
    """
    path, version = path.rstrip("/"), uuid.uuid4().hex
    write(f"{path}/{version}")
    _point(spark, path, version)
    made = _PUBLISHED[path]
    made.append(f"{path}/{version}")
    while len(made) > 2:
        old = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
        old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
    return made[-1]


def current_folder(spark: SparkSession, path: str) -> str | None:
    """Folder that was last published at ``path``; none if there is none."""
    path = path.rstrip("/")
    pointer = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{POINTER}")
    if not pointer.getFileSystem(spark._jsc.hadoopConfiguration()).exists(pointer):
        return None
    return f"{path}/{spark.read.text(f'{path}/{POINTER}').first()[0]}"


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``replace_table`` last wrote at ``path``."""
    folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no table was written at {path}")
    return spark.read.parquet(folder)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replaces the table at ``path`` whole and returns what reading it back gives; ``df`` may read the table that it replaces."""
    return df.sparkSession.read.parquet(publish(df.sparkSession, path, df.write.parquet))
