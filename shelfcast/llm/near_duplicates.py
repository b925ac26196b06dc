"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Signatures are BagMinHash: every shingle throws points in time at the signature's components,
through one Poisson process per doubling of its count, and each component keeps its earliest
point.  Two texts agree in a component with the probability of their weighted Jaccard similarity.
Texts that agree in a whole band are candidates; the overlap of their shingle counts decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words as W
from shelfcast.llm.components import components
from shelfcast.session import reliable_checkpoint

_STEP = np.uint64(0x9E3779B97F4A7C15)


def counted_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts: hash, text number, count."""
    hashes, owner = W.shingles(W.words_of(column, W.PLAIN), size)
    order, groups = W.grouped(hashes ^ W.mix(owner.astype(np.uint64) + _STEP))
    first = order[groups]
    return hashes[first], owner[first], np.diff(np.append(groups, len(order)))


def signatures(hashes: np.ndarray, owner: np.ndarray, counts: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash signature of each text, ``texts`` rows of ``size`` numbers; a row of infinities where a text has no shingle."""
    earliest = np.full(texts * size, np.inf)
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(hashes)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    # level 0 spans counts (0, 1], level k spans (2 ** (k - 1), 2 ** k]
    width = np.where(level == 0, 1.0, 2.0 ** (level - 1))
    below = np.where(level == 0, 0.0, width)
    count, own = counts[item], owner[item]
    state = W.mix(hashes[item] + level.astype(np.uint64) * _STEP)
    time = np.zeros(len(item))
    while len(state):
        state = state + _STEP
        random = W.mix(state)
        time = time - np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / (width * size)
        random = W.mix(random ^ _STEP)
        place = own * size + (random % np.uint64(size)).astype(np.int64)
        inside = below + width * ((random >> np.uint64(32)) * 2.0 ** -32) < count
        np.minimum.at(earliest, place[inside], time[inside])
        going = time < earliest.reshape(texts, size).max(1)[own]
        state, time, own, width, below, count = (x[going] for x in (state, time, own, width, below, count))
    return earliest.reshape(texts, size)


def _bands(shingle: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            found = signatures(*counted_shingles(part.column("text"), shingle), len(part), bands * rows)
            full = np.flatnonzero(np.isfinite(found[:, 0]))
            parts = W.mix(found[full].view(np.uint64)).reshape(len(full), bands, rows)
            keys = np.tile(np.arange(bands, dtype=np.uint64), (len(full), 1))
            for i in range(rows):
                keys = W.mix(keys * _STEP + parts[:, :, i])
            nodes = np.asarray(part.column("node"))[full]
            # the remainder by the number of bands names the band
            keys = (keys >> np.uint64(2)) // np.uint64(bands) * np.uint64(bands) + np.arange(bands, dtype=np.uint64)
            yield pa.record_batch([pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(nodes, bands))], ["bucket", "node"])
    return run


def linked_texts(column: pa.Array, shingle: int, similarity: float) -> list[tuple[int, int]]:
    """Links that join each text to all texts reachable over pairs of at least ``similarity``.

    Every text reached is compared with all that are not reached yet, so no pair that could join
    two sets is left out, while texts already joined are not compared again.
    """
    hashes, owner, counts = counted_shingles(column, shingle)
    order = np.argsort(owner, kind="stable")
    owner, counts = owner[order], counts[order].astype(float)
    place = np.unique(hashes[order], return_inverse=True)[1]
    starts = np.searchsorted(owner, np.arange(len(column) + 1))
    totals = np.bincount(owner, counts, len(column))
    mine, links, open_ = np.zeros(len(place) + 1), [], totals > 0
    left = open_[owner]
    held = owner[left], place[left], counts[left]
    while open_.any():
        reached = [int(np.argmax(open_))]
        open_[reached[0]] = False
        while reached and open_.any():
            i = reached.pop()
            own = slice(starts[i], starts[i + 1])
            mine[place[own]] = counts[own]
            shared = np.bincount(held[0], np.minimum(mine[held[1]], held[2]), len(column))
            mine[place[own]] = 0
            near = np.flatnonzero(open_ & (shared >= similarity * (totals + totals[i] - shared) - 1e-9))
            if len(near):
                links += [(i, j) for j in near.tolist()]
                reached += near.tolist()
                open_[near] = False
                left = open_[held[0]]
                held = tuple(x[left] for x in held)
    return links


def _tiled(members: DataFrame, tile: int) -> DataFrame:
    """Deals the members of each bucket into tiles of about ``tile``, each bucket in its own way."""
    tiles = F.ceil(F.col("n") / tile)
    return members.select("node", F.xxhash64("bucket", F.pmod(F.xxhash64("node", "bucket"), tiles)).alias("cell"))


def _undecided(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members, with their class, of the buckets that hold more than one class."""
    classed = members.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = classed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return classed.join(mixed.select("bucket"), "bucket", "left_semi")


def _crossed(members: DataFrame, tile: int) -> DataFrame:
    """Cells in which all members of a bucket meet that are not both of its largest class.

    The largest class and the others are cut into parts of about ``tile``.  A part of the others
    meets every part, one of the largest class meets only those of the others, so the work grows
    with the bucket times the few members that no class has taken in.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("top"), F.sum("size").alias("all"))
    tops, others = F.ceil(F.col("top.size") / tile), F.ceil((F.col("all") - F.col("top.size")) / tile)
    hashed, of_top = F.xxhash64("node"), F.col("component") == F.col("top.component")
    rows = members.join(largest, "bucket").withColumn("part", F.when(of_top, others + F.pmod(hashed, tops)).otherwise(F.pmod(hashed, others)))
    met = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(of_top, others).otherwise(others + tops) - 1)))
    return met.select("node", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))


def _links(cells: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links among the texts of each cell (``cell``, ``node``)."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table.column("node").to_numpy()
        pairs = np.array(linked_texts(table.column("text").chunk(0), shingle, similarity), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    return cells.join(texts, "node").select("cell", "node", "text").groupBy("cell").applyInArrow(compare, "a long, b long")


def _stars(classes: DataFrame) -> DataFrame:
    """Links of each member of a class to its smallest id."""
    return classes.select(F.col("node").alias("a"), F.col("component").alias("b"))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8,
                    shingle: int = 5, bands: int = 24, rows: int = 5, tile: int = 1000) -> DataFrame:
    """Classes of near-duplicate documents: ``doc_id``, ``component_id``, ``kept``.

    Documents are linked when the weighted Jaccard similarity of their ``shingle``-word shingles,
    case and punctuation aside, is at least ``similarity``.  A class holds all documents reachable
    over links, ``component_id`` is its smallest id, and the document with that id is kept.  Equal
    texts share one class and are compared once.  Null and blank texts are alone in their class,
    texts under ``shingle`` words are one shingle, and rows that repeat an id count as one document.
    Two texts of similarity 0.8 share one of 24 bands of 5 with probability 0.9999.

    A bucket of many texts is first compared in tiles of about ``tile``, which joins groups of
    copies at a cost that grows with their size.  Only texts that this leaves outside the bucket's
    largest class then meet all the others, so no link is lost.
    """
    node = F.when(F.col(text).rlike(r"\S"), F.xxhash64(text))
    named = documents.select(F.col(doc_id).alias("doc_id"), node.alias("node"), F.col(text).alias("text"))
    found = named.where("node is not null")
    banded = reliable_checkpoint(found.select("node", "text").mapInArrow(_bands(shingle, bands, rows), "bucket long, node long").distinct())
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    banded = reliable_checkpoint(banded.join(shared, "bucket"))
    texts = found.groupBy("node").agg(F.any_value("text").alias("text")).join(banded.select("node").distinct(), "node", "left_semi")
    texts = reliable_checkpoint(texts)
    # a sixth of the bands joins most copies; of the other buckets, only those with members of several classes are left to compare
    first = F.col("bucket") % bands < max(1, bands // 6)
    links = reliable_checkpoint(_links(_tiled(banded.where(first), tile), texts, shingle, similarity))
    classes = components(links, "a", "b")
    rest = _undecided(banded.where(~first), classes)
    # classes found so far stand for their links, so that joining them takes fewer rounds
    classes = components(_links(_tiled(rest, tile), texts, shingle, similarity).unionByName(_stars(classes)), "a", "b")
    crowded = reliable_checkpoint(_undecided(banded.where(F.col("n") > tile), classes))
    if not crowded.isEmpty():
        classes = components(_links(_crossed(crowded, tile), texts, shingle, similarity).unionByName(_stars(classes)), "a", "b")
    labelled = named.select("doc_id", "node").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    out = labelled.join(least, "component", "left").select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
