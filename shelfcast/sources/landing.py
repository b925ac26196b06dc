"""Loading a folder of landing files into one typed table, with a report on every file.

The rows and columns of a file come from its Parquet footer, read by the tasks, so files that are
turned away are never scanned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import reliable_checkpoint
from shelfcast.sources.schemas import TABLE_SCHEMAS
from shelfcast.sources.tables import read_table
from shelfcast.sources.writers import replace_table


def _footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq
    from pyarrow import fs

    for files in batches:
        rows, columns = [], []
        for path in files["path"]:
            store, name = fs.FileSystem.from_uri(path)
            if not store.get_file_info(name).size:
                rows.append(0)
                columns.append(None)
                continue
            with store.open_input_file(name) as file:
                footer = pq.read_metadata(file)
            rows.append(footer.num_rows)
            columns.append(footer.schema.to_arrow_schema().names)
        yield pd.DataFrame({"path": files["path"], "rows": rows, "columns": columns})


def file_report(spark: SparkSession, folder: str, required: Sequence[str]) -> DataFrame:
    """Every Parquet file below ``folder``, a full path or address: ``path``, ``source_file`` (its path from there), ``rows``, ``missing_columns``, ``status``.

    A file without rows is ``empty``, one that lacks a ``required`` column ``rejected``, any other
    ``loaded``.  A file of zero bytes has no schema that could lack a column.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    # the rows of this read would leave out files of zero bytes; one slash after the scheme, as in file:/a, is written as three
    paths = [(re.sub("^([a-z0-9]+):/(?!/)", r"\1:///", path),) for path in listed.inputFiles()]
    files = spark.createDataFrame(paths, "path string").repartition(spark.sparkContext.defaultParallelism)
    found = files.mapInPandas(_footers, "path string, rows long, columns array<string>")
    wanted = F.array(*(F.lit(c) for c in required))
    missing = F.when(F.col("columns").isNull(), F.array().cast("array<string>")).otherwise(F.array_except(wanted, "columns"))
    status = F.when(F.col("rows") == 0, "empty").when(F.size("missing_columns") > 0, "rejected").otherwise("loaded")
    decoded, above = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), re.sub("^[a-z0-9]+:/*", "/", folder).rstrip("/") + "/"
    inner = F.substring(decoded, F.instr(decoded, F.lit(above)) + len(above), F.length(decoded))
    return found.select("path", inner.alias("source_file"), "rows", missing.alias("missing_columns")).withColumn("status", status)


def ingest_folder(spark: SparkSession, folder: str, name: str, table_path: str, report_path: str, required: Sequence[str]) -> DataFrame:
    """Replace the table at ``table_path`` by the lines of all files of ``folder`` that pass, and return the written report.

    ``name`` is the declared table whose schema the lines get; dates may be nanosecond timestamps.
    Loading a folder again leaves the same table.  The driver holds the names of the files, as it
    does for any read.
    """
    report = reliable_checkpoint(file_report(spark, folder, required))
    paths = [unquote(r["path"]) for r in report.where("status = 'loaded'").select("path").toLocalIterator()]
    if paths:
        lines = read_table(spark, folder, name, path=paths, nanosecond_dates=True)
    else:
        lines = spark.createDataFrame([], TABLE_SCHEMAS[name])
    replace_table(lines, table_path)
    return replace_table(report.drop("path"), report_path)
