"""Finds benchmark items inside documents by greedy string tiling.

Runs of words that an item and a document share are the seeds.  Only the first seed of each match
is looked at, and it grows to the whole match by running hashes.  The longest match is marked
first, then the longest among the words still free, and so on, so an item whose sentences were
moved around is found as well.  The share of marked item words decides.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words as W


def stretches(free: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches of at least ``least`` places where ``free`` holds."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], free, [False]))))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    return starts[lengths >= least], lengths[lengths >= least]


def tiles(document: np.ndarray, item: np.ndarray, lengths: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches, longest first, as (place in the document, place in the item, words).

    The arguments are the places and lengths of all matches that can't be made longer.  The search
    ends as soon as either side has no free stretch of ``least`` words.
    """
    heap = list(zip((-lengths).tolist(), document.tolist(), item.tolist()))
    heapq.heapify(heap)
    free_document, free_item = covered(document, lengths), covered(item, lengths)
    found = []
    while heap:
        length, d, i = heapq.heappop(heap)
        free = free_document[d:d - length] & free_item[i:i - length]
        if free.all():
            found.append((d, i, -length))
            free_document[d:d - length] = free_item[i:i - length] = False
            if not len(stretches(free_item, least)[0]) or not len(stretches(free_document, least)[0]):
                break
            continue
        for start, left in zip(*(x.tolist() for x in stretches(free, least))):
            heapq.heappush(heap, (-left, d + start, i + start))
    return found


def covered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each place lies in one of the matches."""
    ends = starts + lengths
    change = np.bincount(starts, minlength=ends.max() + 1) - np.bincount(ends)
    return np.cumsum(change)[:-1] > 0


class Runs:
    """Words of several texts, their runs of ``least`` words, and the word before each run (0 at the start of a text)."""

    def __init__(self, column: pa.Array, least: int):
        words = W.words_of(column, W.PLAIN)
        self.hashes, self.offsets = words.hashes, words.offsets
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(words.hashes * W.powers(W.BASE, len(words.hashes)), dtype=np.uint64)))
        self.seeds, self.first = W.runs(words, least)
        self.text = words.owner()[self.first]
        self.before = np.where(self.first > self.offsets[self.text], words.hashes[self.first - 1], np.uint64(0)) if len(self.first) else self.seeds

    def keys(self) -> np.ndarray:
        """One number for each run and the word before it."""
        return W.mix(self.seeds ^ W.mix(self.before))

    def hash_of(self, start: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Karp-Rabin hash of the ``n`` words from ``start``."""
        return (self.sums[start + n] - self.sums[start]) * W.powers(W.BASE_INVERSE, len(self.sums))[start]


class ItemIndex(Runs):
    """Runs of a block of items, sorted by their words and then by the word before them."""

    def __init__(self, texts: list[str], least: int):
        super().__init__(pa.array(texts, pa.string()), least)
        order = np.lexsort((self.before, self.seeds))
        self.seeds, self.before, self.first, self.text = (x[order] for x in (self.seeds, self.before, self.first, self.text))
        keys = self.keys()
        begin = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        order = np.argsort(keys[begin])
        self.known, self.begin, self.end = keys[begin][order], begin[order], np.append(begin[1:], len(keys))[order]


def match_starts(index: ItemIndex, texts: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of the texts, the entries of the index where a match starts: two ranges, as start and length each.

    Equal runs after equal words continue a match, so the entries after the same word are left out.
    """
    low, high = np.searchsorted(index.seeds, texts.seeds), np.searchsorted(index.seeds, texts.seeds, "right")
    skip, resume = high.copy(), high.copy()
    if len(index.known):
        keys = texts.keys()
        at = np.minimum(np.searchsorted(index.known, keys), len(index.known) - 1)
        same = (index.known[at] == keys) & (texts.before != 0)
        skip[same], resume[same] = index.begin[at[same]], index.end[at[same]]
    return low, skip - low, resume, high - resume


def match_lengths(index: ItemIndex, texts: Runs, place: np.ndarray, entry: np.ndarray, least: int) -> np.ndarray:
    """Words of the longest match from each pair of places, found by halving steps over running hashes."""
    other = index.first[entry]
    most = np.minimum(texts.offsets[np.searchsorted(texts.offsets, place, "right")] - place, index.offsets[index.text[entry] + 1] - other)
    lengths = np.full(len(place), least)
    going = np.flatnonzero(most > least)
    going = going[texts.hashes[place[going] + least] == index.hashes[other[going] + least]]
    step = 1 << int(most[going].max()).bit_length() if len(going) else 0
    while step := step >> 1:
        some = going[lengths[going] + step <= most[going]]
        longer = lengths[some] + step
        same = texts.hash_of(place[some], longer) == index.hash_of(other[some], longer)
        lengths[some[same]] += step
    return lengths


def _search(index, keys: list, least: int, coverage: float, most: int = 2_000_000):
    def found_in(held: ItemIndex, texts: Runs, chosen: slice, ranges: tuple) -> Iterator[tuple[int, int, int, float]]:
        low, n, resume, more = (x[chosen] for x in ranges)
        times = n + more
        place = np.repeat(texts.first[chosen], times)
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        entry = step + np.repeat(low, times)
        later = step >= np.repeat(n, times)
        entry[later] += np.repeat(resume - low - n, times)[later]
        lengths = match_lengths(held, texts, place, entry, least)
        document, item = np.repeat(texts.text[chosen], times), held.text[entry]
        order = np.lexsort((item, document))
        document, item, lengths = document[order], item[order], lengths[order]
        place, at = place[order] - texts.offsets[document], held.first[entry[order]] - held.offsets[item]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(document) != 0) | (np.diff(item) != 0)))) if len(order) else order
        total = np.diff(held.offsets)[item[new]]
        # matches can't cover more words than they have
        enough = np.add.reduceat(lengths, new) >= coverage * total if len(new) else np.zeros(0, bool)
        for a, b, words in zip(new[enough].tolist(), np.append(new[1:], len(order))[enough].tolist(), total[enough].tolist()):
            if min(covered(x[a:b], lengths[a:b]).sum() for x in (at, place)) < coverage * words:
                continue
            matched = sum(n for _, _, n in tiles(place[a:b], at[a:b], lengths[a:b], least))
            if matched >= coverage * words:
                yield int(document[a]), int(item[a]), matched, matched / words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = index.value
        for part in W.slices(batches, "text"):
            texts = Runs(part.column("text"), least)
            ranges = match_starts(held, texts)
            # whole documents at a time, with about ``most`` matches
            sums = np.concatenate(([0], np.cumsum(ranges[1] + ranges[3])))
            bounds = np.searchsorted(texts.text, np.arange(len(part) + 1))
            rows, start = [], 0
            while start < len(part):
                stop = max(start + 1, int(np.searchsorted(sums[bounds], sums[bounds[start]] + most, "right")) - 1)
                rows += found_in(held, texts, slice(bounds[start], bounds[stop]), ranges)
                start = stop
            if rows:
                docs, items, matched, shares = zip(*rows)
                yield pa.record_batch([part.column("doc_id").take(pa.array(docs)), pa.array([keys[i] for i in items], pa.int64()), pa.array(matched, pa.int64()), pa.array(shares)], ["doc_id", "item_id", "matched_words", "coverage"])
    return run


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         least: int = 5, coverage: float = 0.6, block_bytes: int = 16 << 20) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``matched_words``, ``coverage``.

    ``benchmark`` has ``item_id`` and ``text``.  Words are compared without case and ASCII
    punctuation; matches have ``least`` words or more, and an item is found when they cover
    ``coverage`` of its words.  Items go to the workers in blocks of about ``block_bytes``, each
    searched in one pass over the documents.  Null and empty texts hold nothing; items under
    ``least`` words cannot be told from chance and are never found; repeated documents are each
    reported, repeated items once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-int(size) // block_bytes))
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(part["text"].tolist(), least))
        keys = [None if k != k else int(k) for k in part["item_id"]]
        hits = rows.mapInArrow(_search(index, keys, least, coverage), f"doc_id {kind}, item_id long, matched_words long, coverage double")
        found = hits if found is None else found.unionByName(hits)
    return found
