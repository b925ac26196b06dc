"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of a ring, and a row belongs to the first point clockwise of its own
place.  No shard may take more than its share: rows that find it full go on clockwise to the next
point whose shard has room.  Loads are therefore balanced exactly, and a change of the number of
shards moves few rows between old shards.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Stretch:
    """Rows ``first`` up to ``first + rows`` of one place of the ring, and the shard and slot that the first of them gets."""

    place: int
    first: int
    rows: int
    shard: int
    slot: int


def ring_owners(shards: int, nodes: int, places: int) -> list[int]:
    """The shard that owns each place of the ring: that of the next virtual node clockwise."""
    at = {}
    for shard in range(shards):
        for node in range(nodes):
            place = int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % places
            at.setdefault(place, shard)
    owners, owner = [0] * places, at[min(at)]
    for place in reversed(range(places)):
        owner = owners[place] = at.get(place, owner)
    return owners


def fill(counts: dict[int, int], owners: list[int], shards: int) -> list[Stretch]:
    """Sends the rows of each place to its owner or, where that is full, on clockwise."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken, out = [0] * shards, []
    for place in sorted(counts):
        first, left, at = 0, counts[place], place
        while left:
            shard = owners[at]
            if take := min(left, room[shard] - taken[shard]):
                out.append(Stretch(place, first, take, shard, taken[shard]))
                taken[shard] += take
                first, left = first + take, left - take
            at = (at + 1) % len(owners)
    return out


def ring_shards(rows: DataFrame, key: list[Column], shards: int, nodes: int = 128, places: int = 4096) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2 and so on within the shard).

    The row counts of any two shards differ by one at most.  ``key`` places a row on the ring; rows
    of equal keys are put in order by all their columns, and equal rows are interchangeable.  Only
    the row count of each of the ring's ``places`` reaches the driver.  Null keys have a place like
    any other; an empty table gives an empty table; columns named ``shard`` and ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    spread = rows.select(F.struct(*rows.columns).alias("row"), F.xxhash64(*key).alias("hash")).withColumn("place", F.pmod(F.xxhash64("hash", F.lit("place")), F.lit(places)).cast("int"))
    counts = {r["place"]: r["count"] for r in spread.groupBy("place").count().collect()}
    plan = [(s.place, s.first, s.first + s.rows, s.shard, s.slot) for s in fill(counts, ring_owners(shards, nodes, places), shards)]
    # at most one stretch for each place and one more for each shard that fills up within a place
    table = rows.sparkSession.createDataFrame(plan, "place int, first long, end long, shard int, slot long")
    ranked = spread.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy("hash", "row")) - 1)
    placed = ranked.join(F.broadcast(table), "place").where("rank >= first and rank < end")
    return placed.select("row.*", "shard", (F.col("slot") + F.col("rank") - F.col("first")).cast("long").alias("slot"))
