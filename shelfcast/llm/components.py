"""Connected components of a link table, as alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import reliable_checkpoint


def _nearest(pairs: DataFrame) -> DataFrame:
    """Distinct pairs, each with the smallest neighbour ``m`` of its ``u``; one shuffle by ``u`` serves every step."""
    pairs = pairs.repartition("u").distinct()
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u")


def _pairs(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Several pairs of columns of each row as rows ``u``, ``v``, in one pass over ``rows``."""
    return rows.select(F.inline(F.array(*(F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in pairs))))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest id reachable from each linked id: ``node``, ``component``.

    Links are undirected; repeats, self links and nulls are ignored, and ids without a link to
    another one are left out.  Each round costs a few shuffles of the links, and the number of
    rounds grows with the logarithm of the longest chain.  Nothing but a count and a checksum
    reaches the driver.
    """
    edges = links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v")).where("u > v").distinct()
    edges, seen = reliable_checkpoint(edges), None
    while True:
        large = _nearest(_pairs(edges, ("u", "v"), ("v", "u"))).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        small = _pairs(_nearest(large), ("u", "m"), ("v", "m"))
        edges = reliable_checkpoint(small.where("u > v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
