"""Toxicity scores from logistic regression over hashed word n-grams, trained by FTRL-proximal.

Features of a text are its words, pairs of neighbours and pairs with one word between them,
hashed to ``2 ** BITS`` places; each counts once per text.  FTRL-proximal keeps a learning rate
per coordinate, and its L1 term leaves most weights at exactly zero, so the model is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words as W

BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights and their places; at most ``2 ** BITS`` of each."""

    places: np.ndarray
    weights: np.ndarray
    bias: float


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature places of each text, text after text, and where each text's places start."""
    words = W.words_of(column, W.PLAIN)
    h, owner = words.hashes, words.owner().astype(np.uint64)
    found = [(h, owner)]
    for gap, salt in ((1, 0x5851F42D4C957F2D), (2, 0x14057B7EF767814F)):
        near = owner[gap:] == owner[:-gap]
        found.append((W.mix(h[:-gap] + np.uint64(salt) ^ W.mix(h[gap:]))[near], owner[gap:][near]))
    keys = W.distinct(np.concatenate([o << np.uint64(BITS) | x >> np.uint64(64 - BITS) for x, o in found]))
    owner = keys >> np.uint64(BITS)
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), np.searchsorted(owner, np.arange(len(column) + 1, dtype=np.uint64))


def _fit(alpha: float, beta: float, l1: float, l2: float, epochs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for part in W.slices(batches, "text"):
            places, starts = features(part.column("text"))
            places = places.astype(np.int32)
            rows += [(places[i:j], y) for i, j, y in zip(starts[:-1], starts[1:], part.column("label").to_pylist())]
        if not rows:
            return
        z, n, bias_z, bias_n = np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 0.0

        def weight(z, n):
            return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

        for _ in range(epochs):
            for x, y in rows:
                old_n = n[x]
                w = weight(z[x], old_n)
                bias = -bias_z / ((beta + bias_n ** 0.5) / alpha)
                g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - y
                n[x] = old_n + g * g
                z[x] += g - (np.sqrt(old_n + g * g) - np.sqrt(old_n)) / alpha * w
                bias_z += g - ((bias_n + g * g) ** 0.5 - bias_n ** 0.5) / alpha * bias
                bias_n += g * g
        w = weight(z, n)
        used = np.flatnonzero(w)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(w[used], -bias_z / ((beta + bias_n ** 0.5) / alpha)))], ["place", "weight"])
    return run


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 24_000, learners: int = 1, epochs: int = 5,
                 alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.0) -> ToxicityModel:
    """Fits the weights on the ``documents`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``label`` 0 or 1) name.

    At most ``max_rows`` labels are used, those whose ids have the smallest hash, so the choice is
    fixed and only their texts travel.  Each of ``learners`` tasks runs FTRL over its share, and the
    weights are averaged; one that sees the whole bounded sample finds more of the rare words than
    several with a share each.  Null labels and ids are left out, an id with several labels takes the
    highest, repeated documents count once, and without any labelled text every score is 0.5.
    """
    chosen = labels.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    shares = rows.repartition(learners, F.hash("doc_id")).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").select("text", "label")
    weights = shares.mapInArrow(_fit(alpha, beta, l1, l2, epochs), "place long, weight double").groupBy("place").agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
    table = weights.toPandas().sort_values("place")
    if table.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    fitted = int(table["n"].iloc[0])
    table["weight"] /= fitted
    return ToxicityModel(table["place"].to_numpy()[1:], table["weight"].to_numpy()[1:], float(table["weight"].iloc[0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds ``score``, the probability that a text is toxic, from its whole text alone.

    Null and empty texts have no features and get the model's base rate.  A column of that name
    is replaced; other columns stay as they are.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in documents.columns if c != score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << BITS)
        dense[held.value.places] = held.value.weights
        for part in W.slices(batches, text):
            places, starts = features(part.column(text))
            sums = np.concatenate(([0.0], np.cumsum(dense[places])))[starts]
            scores = 1 / (1 + np.exp(-np.clip(np.diff(sums) + held.value.bias, -35, 35)))
            yield pa.record_batch([*(part.column(c) for c in columns), pa.array(scores)], [*columns, score])

    rows = documents.select(*columns)
    return rows.mapInArrow(run, rows.withColumn(score, F.lit(0.0)).schema)
