"""Near-duplicate embeddings by cosine, found through a pigeonhole over subspaces.

Vectors are scaled to length 1 and rotated, and their coordinates are split into blocks.  If two
vectors are close, then in at least one block their squared distance is within that block's share
of the allowed distance.  Each block is searched for pairs within its share, and the pairs of all
blocks are then measured exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.session import reliable_checkpoint


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A fixed random rotation, which spreads every direction over all coordinates."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def close_pairs(left: np.ndarray, right: np.ndarray, cosine: float, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (unit vectors in double precision) whose cosine is at least ``cosine``."""
    turn = rotation(left.shape[1])
    a, b = (left @ turn).astype(np.float32), (right @ turn).astype(np.float32)
    near = np.zeros((len(a), len(b)), bool)
    for dims in np.array_split(np.arange(left.shape[1]), blocks):
        x, y = a[:, dims], b[:, dims]
        # squared distance within the share: |x|^2 / 2 + |y|^2 / 2 - x.y <= share / 2, with room for single precision
        half = np.float32((1 - cosine) * len(dims) / left.shape[1] + 1e-5)
        near |= x @ y.T >= ((x * x).sum(1) / 2 - half)[:, None] + (y * y).sum(1) / 2
    i, j = np.nonzero(near)
    exact = np.einsum("ij,ij->i", left[i], right[j]) >= cosine
    return i[exact], j[exact]


def _compare(cosine: float, blocks: int, rows: int = 512):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, weights, own = (table.column(c).to_numpy() for c in ("rep", "copies", "own"))
        column = table.column("embedding").chunk(0)
        vectors = np.asarray(column.flatten(), np.float64).reshape(len(table), -1)
        vectors = vectors / np.sqrt((vectors * vectors).sum(1))[:, None]
        one = int(table.column("low")[0].as_py() == table.column("high")[0].as_py())
        left = np.flatnonzero(own == table.column("low")[0].as_py())
        right = left if one else np.flatnonzero(own != table.column("low")[0].as_py())
        counts, root, edges = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for start in range(0, len(left), rows):
            some = left[start:start + rows]
            i, j = close_pairs(vectors[some], vectors[right], cosine, blocks)
            i, j = some[i], right[j]
            i, j = (x[i != j] for x in (i, j))
            np.add.at(counts, i, weights[j])
            if not one:
                np.add.at(counts, j, weights[i])
            # of all links, a spanning forest is enough for the components
            for x, y in zip(i.tolist(), j.tolist()):
                while root[x] != x:
                    root[x] = x = root[root[x]]
                while root[y] != y:
                    root[y] = y = root[root[y]]
                if x != y:
                    root[max(x, y)] = min(x, y)
                    edges.append((x, y))
        pairs = np.array(edges, np.int64).reshape(-1, 2)
        some = np.flatnonzero(counts)
        return pa.table({"a": np.concatenate((ids[some], ids[pairs[:, 0]])), "b": np.concatenate((ids[some], ids[pairs[:, 1]])), "n": np.concatenate((counts[some], np.zeros(len(pairs), np.int64)))})
    return run


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.95,
                 blocks: int = 4, tile: int = 4000) -> DataFrame:
    """Links of each vector by cosine: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors of cosine ``cosine`` or more, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the vector of that id.  Equal vectors are
    compared once and counted as often as they occur.  The others meet in pairs of tiles of about
    ``tile`` vectors, which give back counts and a spanning forest, never all pairs.  Null, empty and
    zero vectors and those with null or non-finite components link with nothing; vectors of
    different lengths do not link.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("embedding", F.when(usable, F.transform("embedding", lambda x: x + F.lit(0.0))))
    groups = reliable_checkpoint(rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    tiles = max(1, -(-groups.count() // tile))
    spread = groups.withColumn("own", F.pmod(F.xxhash64("rep"), F.lit(tiles)).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    paired = spread.select("rep", "copies", "embedding", "own", F.size("embedding").alias("dims"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    links = reliable_checkpoint(paired.groupBy("dims", "low", "high").applyInArrow(_compare(cosine, blocks), "a long, b long, n long"))
    classes = components(links, "a", "b").withColumnRenamed("node", "rep")
    counts = links.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    known = groups.join(counts, "rep", "left").join(classes, "rep", "left").select("embedding", F.coalesce("n", F.lit(0)).alias("n"), "copies", F.coalesce("component", "rep").alias("component"))
    out = rows.join(known, "embedding", "left").select("vec_id", F.coalesce(F.col("n") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
