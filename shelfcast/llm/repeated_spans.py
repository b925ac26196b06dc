"""Removal of long word sequences that occur more than once in a corpus.

The runs of ``span`` consecutive words are called edges and compared by hash.  Consecutive edges
that share the same smallest ``seed``-word hash, their anchor, form one path, and a path travels
as one row.  Rows meet by anchor, so equal edges always meet; where very many edges share an
anchor, each meets by its own hash instead.  Edges are equal if two hashes agree: the one they
meet by and the one they carry.  The coordinates kept with each path turn the repeated ones back
into word positions of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words as W

PATHS = "anchor long, text_key long, place long, hashes binary"
MARKS = "text_key long, place long"
#: A place packs the first edge of a path and its number of edges.
LENGTH_BITS = 16
#: Most anchors whose edges are spread.  One that is left has at most this fraction of all edges.
MOST_SPREAD = 1_000_000


def _cut(flags: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of maximal stretches where ``flags`` holds and ``same`` stay equal, each under 2 ** LENGTH_BITS long."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    new = np.concatenate(([True], np.diff(at) != 1))
    for x in same:
        new[1:] |= x[at[1:]] != x[at[:-1]]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.concatenate((starts, [len(at)])))
    most = (1 << LENGTH_BITS) - 1
    if (pieces := -(-lengths // most)).max() > 1:
        index = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + index * most
        lengths = np.minimum(np.repeat(lengths, pieces) - index * most, most)
    return at[starts], lengths


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


def _anchors(words: W.Words, first: np.ndarray, span: int, seed: int) -> np.ndarray:
    """Smallest ``seed``-word hash of the edges that start at ``first``."""
    seeds = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    hashes, at = W.runs(words, seed)
    seeds[at] = hashes
    return _least_of(seeds, span - seed + 1)[first]


def _anchor_counts(span: int, seed: int, most: int = 2_000_000):
    """Number of different edges by anchor in each slice, added up for about ``most`` anchors at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0

        def out() -> pa.RecordBatch:
            anchors, counts = (np.concatenate(x) for x in zip(*held))
            order, groups = W.grouped(anchors)
            sums = np.add.reduceat(counts[order], groups)
            return pa.record_batch([_long(anchors[order[groups]]), pa.array(sums)], ["anchor", "n"])

        for part in W.slices(batches, "text"):
            words = W.words_of(part.column("text"))
            edges, first = W.runs(words, span)
            if not len(edges):
                continue
            order, groups = W.grouped(edges)
            anchors = np.sort(_anchors(words, first[order[groups]], span, seed))
            at = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
            held.append((anchors[at], np.diff(np.append(at, len(anchors)))))
            waiting += len(at)
            if waiting > most:
                yield out()
                held, waiting = [], 0
        if held:
            yield out()
    return run


def _halves(words: W.Words, first: np.ndarray, span: int) -> np.ndarray:
    """A second hash of the edges that start at ``first``, from those of their first and last words."""
    half = -(-span // 2)
    hashes = np.zeros(len(words.hashes), np.uint64)
    runs, at = W.runs(words, half)
    hashes[at] = runs
    return W.mix(hashes[first] + W.mix(hashes[first + span - half]))


def _paths(span: int, seed: int, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            words = W.words_of(part.column("text"))
            edges, first = W.runs(words, span)
            if not len(edges):
                continue
            anchors = _anchors(words, first, span, seed)
            spread = np.isin(anchors, crowded)
            anchors = np.where(spread, edges, anchors)
            owner = words.owner()[first]
            place = first - words.offsets[owner]
            keys = np.asarray(part.column("text_key")).view(np.uint64)[owner]
            order, groups = W.grouped(edges)
            several = np.repeat(np.diff(np.concatenate((groups, [len(edges)]))) > 1, np.diff(np.concatenate((groups, [len(edges)]))))
            repeated, leading = np.zeros(len(edges), bool), np.zeros(len(edges), bool)
            repeated[order], leading[order[groups]] = several, True
            # repeats within the slice are settled here; one edge of each group goes on, for the other slices
            starts, lengths = _cut(repeated, owner)
            yield pa.record_batch([_long(W.mix(keys[starts] + place[starts].astype(np.uint64))), _long(keys[starts]), pa.array(place[starts] << LENGTH_BITS | lengths), pa.nulls(len(starts), pa.binary())], ["anchor", "text_key", "place", "hashes"])
            starts, lengths = _cut(leading, owner, anchors, repeated)
            carried = edges.copy()
            if spread.any():
                carried[spread] = _halves(words, first[spread], span)
            chosen = np.repeat(starts, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            ends = np.concatenate(([0], np.cumsum(lengths * 8))).astype(np.int32)
            blobs = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(carried[chosen])])
            known = np.where(repeated[starts], -1, 1)
            yield pa.record_batch([_long(anchors[starts]), _long(keys[starts]), pa.array((place[starts] << LENGTH_BITS | lengths) * known), blobs], ["anchor", "text_key", "place", "hashes"])
    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks the edges that several paths hold.  Rows come sorted by anchor; of the last anchor of a batch, one edge of each kind waits for the next batch."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        settled = np.asarray(batch.column("hashes").is_null())
        anchor, key, place = (np.asarray(batch.column(c)) for c in ("anchor", "text_key", "place"))
        if settled.any():
            yield pa.record_batch([pa.array(key[settled]), pa.array(place[settled])], ["text_key", "place"])
        going = ~settled
        if not going.any():
            continue
        blobs = batch.column("hashes").drop_null()
        edge = np.frombuffer(b"".join(blobs.to_pylist()), np.uint64)
        anchor, key, place = anchor[going], key[going], place[going]
        known, place = place < 0, np.abs(place)
        lengths = place & ((1 << LENGTH_BITS) - 1)
        row = np.repeat(np.arange(len(lengths)), lengths)
        index = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        now = {"anchor": anchor[row], "edge": edge, "key": key[row], "at": (place >> LENGTH_BITS)[row] + index, "known": known[row]}
        if held is not None:
            now = {c: np.concatenate((held[c], now[c])) for c in now}
        order = np.lexsort((now["edge"], now["anchor"]))
        groups = np.flatnonzero(np.concatenate(([True], (np.diff(now["anchor"][order]) != 0) | (np.diff(now["edge"][order]) != 0))))
        sizes = np.diff(np.concatenate((groups, [len(order)])))
        repeated = np.zeros(len(order), bool)
        repeated[order] = np.repeat((sizes > 1) | np.logical_or.reduceat(now["known"][order], groups), sizes)
        starts, lengths = _cut(repeated & ~now["known"], now["key"], now["at"] - np.arange(len(order)))
        yield pa.record_batch([pa.array(now["key"][starts]), pa.array(now["at"][starts] << LENGTH_BITS | lengths)], ["text_key", "place"])
        wait = order[groups]
        wait = wait[now["anchor"][wait] == anchor[-1]]
        now["known"] = repeated
        held = {c: now[c][wait] for c in now}


def repeated_places(documents: DataFrame, text: str = "text", span: int = 35, seed: int = 8, crowd: int = 10_000) -> DataFrame:
    """Where each text repeats what stands elsewhere: ``text_key`` (xxhash64 of the text) and ``places``.

    A place is ``first << 16 | n``: the ``n`` runs of ``span`` words that start at word ``first``
    and following ones also start somewhere else, in the same or another document.  Anchors with
    ``crowd`` or more edges do not gather them in one task; of very many such anchors, that holds
    for the ``MOST_SPREAD`` fullest, so the list of them stays small on any corpus.
    """
    if not 0 < seed <= span:
        raise ValueError("seed must lie between 1 and span")
    texts = documents.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    counts = texts.mapInArrow(_anchor_counts(span, seed), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    fullest = counts.where(F.col("n") >= crowd).orderBy(F.desc("n"), "anchor").limit(MOST_SPREAD)
    crowded = fullest.select("anchor").toPandas()["anchor"].to_numpy(np.int64).view(np.uint64)
    paths = texts.mapInArrow(_paths(span, seed, crowded), PATHS)
    marks = paths.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_meet, MARKS)
    return marks.groupBy("text_key").agg(F.collect_set("place").alias("places"))


def _kept(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            words = W.words_of(part.column("text"))
            drop = np.zeros(len(words.hashes) + 1, np.int32)
            places = part.column("places")
            flat = np.asarray(places.flatten(), np.int64)
            document = np.asarray(pc.list_parent_indices(places))
            first = words.offsets[document] + (flat >> LENGTH_BITS)
            np.add.at(drop, first, 1)
            np.add.at(drop, first + (flat & ((1 << LENGTH_BITS) - 1)) + span - 1, -1)
            gone = np.cumsum(drop[:-1]) > 0
            data, starts, ends, kept = words.data.tobytes(), words.starts, words.ends, []
            for i, j in zip(words.offsets[:-1], words.offsets[1:]):
                stay = np.flatnonzero(~gone[i:j]) + i
                kept.append(b" ".join([data[a:b] for a, b in zip(starts[stay].tolist(), ends[stay].tolist())]).decode("utf-8", "replace"))
            counts = np.diff(words.offsets)
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.offsets])
            columns = [c for c in part.schema.names if c not in ("text", "places")]
            yield pa.record_batch([*(part.column(c) for c in columns), pa.array(counts), pa.array(removed), pa.array(kept, pa.string())], [*columns, "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", span: int = 35, seed: int = 8) -> DataFrame:
    """Removes each word that a repeated run of ``span`` words covers: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``.

    Words are runs of bytes other than ASCII white space, compared unchanged.  Runs are judged on
    the input as it is, so every occurrence goes, the first one too.  Kept words are joined by one
    space.  Null and empty texts have no words; texts under ``span`` words stay whole; repeated
    rows are occurrences like any other; other columns of the input are ignored.
    """
    places = repeated_places(documents, text, span, seed)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    rows = rows.join(places, "text_key", "left").select("doc_id", "text", "places")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_kept(span), f"doc_id {kind}, n_words long, n_removed long, kept_text string")
