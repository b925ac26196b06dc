"""Typed reads of the retail tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, LongType, StructField, StructType

from shelfcast.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data-set folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def clean_double(column: str | Column) -> Column:
    """The column with NaN turned into null (Spark orders NaN above every number)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(~F.isnan(c), c)


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the floating columns of ``df`` (or the given ones)."""
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    targets = [c for c in (columns or floating) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: clean_double(c) for c in targets})


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None,
               path: str | list[str] | None = None, nanosecond_dates: bool = False) -> DataFrame:
    """Read a table with its declared schema, NaN turned into null.

    Files are combined by column name; a column absent from a file reads as
    null.  Partition folders (``year=/month=/day=``) never add columns: only
    the declared columns are kept, so a partitioned landing folder and a
    single file read the same.  ``nanosecond_dates`` reads files whose dates
    were stored as nanosecond timestamps, as pandas writes them; this needs
    the session setting ``spark.sql.legacy.parquet.nanosAsLong``, which is
    switched on.
    """
    schema = schema or TABLE_SCHEMAS[name]
    stored = schema
    if nanosecond_dates:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        stored = StructType([StructField(f.name, LongType() if isinstance(f.dataType, DateType) else f.dataType) for f in schema.fields])
    df = spark.read.schema(stored).load(path or table_path(root, name), format="parquet")
    if nanosecond_dates:
        days = {f.name: F.date_from_unix_date(F.floor(F.col(f.name) / (86_400 * 10**9)).cast("int")) for f in schema.fields if isinstance(f.dataType, DateType)}
        df = df.withColumns(days)
    df = df.select(*[F.col(f.name) for f in schema.fields])
    return nan_to_null(df)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union all of ``frames`` aligned by column name; a column absent from a frame is null there."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def first_days(df: DataFrame, n: int, date_col: str = "date") -> DataFrame:
    """Rows of the ``n`` earliest distinct dates present (all rows when fewer dates exist).

    The distinct dates are bounded by the calendar; the chosen ``n`` dates are
    a small table broadcast into a semi join, so rows are never reordered or
    collected.
    """
    chosen = (df.where(F.col(date_col).isNotNull()).select(date_col).distinct()
              .orderBy(date_col).limit(n))
    return df.join(F.broadcast(chosen), date_col, "left_semi").select(*df.columns)

