"""Exact search for the highest inner products, with vectors grouped by length.

Vectors lie in buckets of similar length, longest first.  A query's best products within the first
bucket bound what its final ones must reach, so buckets whose vectors are too short for it are
never searched.  For each other bucket that bound becomes a least cosine.  Where it is high, vectors
are ruled out by single coordinates; where it is low, by their length.  What is left is
multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import reliable_checkpoint

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
#: Room for rounding in bounds.
SLACK = 1e-9


def highest(scores: np.ndarray, ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row that reach its ``least``; smaller ids first among equals."""
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def near_coordinates(query: np.ndarray, units: np.ndarray, cosine: float, focus: int) -> np.ndarray:
    """Which unit vectors (columns of ``units``) may have that cosine with a unit vector, judged by its ``focus`` largest coordinates."""
    possible = np.ones(units.shape[1], bool)
    for f in np.argsort(-np.abs(query))[:focus]:
        angle, turn = np.arccos(np.clip(query[f], -1, 1)), np.arccos(min(cosine, 1.0))
        low, high = np.cos(min(angle + turn, np.pi)), np.cos(max(angle - turn, 0.0))
        possible &= (units[f] >= low - SLACK) & (units[f] <= high + SLACK)
    return possible


def _vectors(table: pa.Table) -> np.ndarray:
    return np.asarray(table.column("vector").combine_chunks().flatten(), np.int64).reshape(len(table), -1)


def _search(k: int, coordinate_cosine: float, focus: int = 6, some: int = 256):
    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(asked) or not len(rows):
            return FOUND.empty_table()
        rows = rows.sort_by([("length", "descending")])
        queries, vectors = _vectors(asked), _vectors(rows)
        keys, ids, lengths = asked.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy(), rows.column("length").to_numpy()
        own, least = asked.column("length").to_numpy(), asked.column("least").to_numpy().astype(np.float64)
        if own.max() * lengths[0] < 2.0**52:
            # products of whole numbers this small are exact in double precision
            queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
            least = np.where(np.isnan(least), -np.inf, least)
        else:
            least = np.full(len(asked), -np.inf)
        bound = np.where(least > 0, least, 0) * (1 - SLACK)
        long_enough = np.searchsorted(-lengths, -bound / np.where(own > 0, own, 1), "right")
        cosine = bound / np.where(own > 0, own * max(lengths[0], 1), 1)
        by_coordinate = (bound > 0) & (cosine >= coordinate_cosine)
        out = []

        def keep(asks, columns, scores):
            row, column = highest(scores, ids[columns], least[asks], k)
            out.append((keys[asks][row], ids[columns][column], scores[row, column].astype(np.int64)))

        units = (vectors / np.where(lengths > 0, lengths, 1)[:, None]).T.copy() if by_coordinate.any() else None
        for ask in np.flatnonzero(by_coordinate):
            some_rows = np.flatnonzero(near_coordinates(queries[ask] / own[ask], units[:, :long_enough[ask]], cosine[ask], focus))
            keep(np.array([ask]), some_rows, (vectors[some_rows] @ queries[ask])[None, :])
        others = np.flatnonzero(~by_coordinate)
        others = others[np.argsort(long_enough[others])]
        for start in range(0, len(others), some):
            asks = others[start:start + some]
            some_rows = np.arange(long_enough[asks].max())
            keep(asks, some_rows, queries[asks] @ vectors[some_rows].T)
        return pa.table([np.concatenate(c) for c in zip(*out)], FOUND)
    return run


def _one_of_each_id(vectors: DataFrame) -> DataFrame:
    rows = vectors.where("vec_id is not null and vector is not null and size(vector) > 0 and forall(vector, x -> x is not null)").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return rows.withColumns({"dims": F.size("vector"), "length": F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, bucket_rows: int = 8192, group_rows: int = 4096, coordinate_cosine: float = 0.6) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``vector`` (an array of whole numbers whose products fit 64
    bits).  Equal scores rank by smaller id, and a query never finds its own id.  Null and empty vectors,
    those with null components and rows without id take no part; of rows with equal ids the
    smallest vector counts; vectors of different sizes don't meet.  Of equal vectors only the first
    ``k`` + 1 ids can be among the best, so no others are searched.  Groups of about ``group_rows`` queries
    meet buckets of about ``bucket_rows`` vectors; nothing but row counts reaches the driver.
    """
    vectors, queries = (t.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")) for t in (vectors, queries))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = _one_of_each_id(vectors).withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    buckets, groups = max(1, -(-vectors.count() // bucket_rows)), max(1, -(-queries.count() // group_rows))
    # a written table, so that a bucket keeps its rows when a task runs again
    ranged = reliable_checkpoint(rows.repartitionByRange(buckets, F.desc("length"), "vec_id").withColumn("bucket", F.spark_partition_id()))
    longest = ranged.groupBy("dims", "bucket").agg(F.max("length").alias("longest"))
    asked = reliable_checkpoint(_one_of_each_id(queries).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")))
    spread = ranged.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    keys, found = ["dims", "bucket", "part"], "query_id long, vec_id long, score long"

    def search(asks: DataFrame, among: DataFrame) -> DataFrame:
        return asks.groupBy(*keys).cogroup(among.groupBy(*keys)).applyInArrow(_search(k + 1, coordinate_cosine), found)

    first = longest.groupBy("dims").agg(F.min("bucket").alias("bucket"))
    start = reliable_checkpoint(search(asked.withColumn("least", F.lit(None).cast("double")).join(first, "dims"), spread.join(first, ["dims", "bucket"])))
    least = start.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") > k, F.min("score")).cast("double").alias("least"))
    later = longest.join(first.withColumnRenamed("bucket", "first"), "dims").where("bucket > first").select("dims", "bucket", "longest")
    everywhere = asked.join(least, "vec_id", "left").withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    open_buckets = everywhere.join(later, ["dims", "bucket"]).where(F.col("least").isNull() | (F.col("length") * F.col("longest") * (1 + SLACK) >= F.col("least")))
    rest = search(open_buckets.drop("longest"), spread.join(later.select("dims", "bucket"), ["dims", "bucket"]))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return start.unionByName(rest).where("query_id != vec_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
