"""Ranked lexical search over an index whose documents are grouped by length.

A score depends on a document's length only through a whole number, its normaliser.  Documents of
equal normaliser form a stratum, and within one a term's share of a score depends on nothing but
how often the document holds it, so that share is worked out once for each such count.  The highest counts
of a stratum bound what a query can score there: strata are visited from the highest bound on,
until no further one can change the best results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import words as W
from shelfcast.session import reliable_checkpoint

#: Rows that ``_count`` adds to the terms' document counts: documents with a term, and terms in all.
DOCUMENTS, TERMS = -1, -2
FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


class Items:
    """Terms of a block of items: ``terms`` sorted by hash, and for each item the numbers and counts of its own."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.ids = ids
        words = W.words_of(pa.array(texts, pa.string()), W.PLAIN)
        self.terms, numbers = np.unique(words.hashes, return_inverse=True)
        self.own = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(words.offsets, words.offsets[1:])]


def _held(words: W.Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term number and count of all asked terms in the documents, sorted by document and term."""
    place = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
    hit = np.flatnonzero(terms[place] == words.hashes) if len(terms) else np.zeros(0, np.int64)
    pairs, counts = np.unique(words.owner()[hit] * max(len(terms), 1) + place[hit], return_counts=True)
    return pairs // max(len(terms), 1), pairs % max(len(terms), 1), counts


def _count(items):
    """Documents with each asked term, documents with any term, and terms in all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = items.value.terms
        seen, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for part in W.slices(batches, "text"):
            words = W.words_of(part.column("text"), W.PLAIN)
            seen += np.bincount(_held(words, terms)[1], minlength=len(terms))
            documents += int(np.count_nonzero(np.diff(words.offsets)))
            total += len(words.hashes)
        some = np.flatnonzero(seen)
        yield pa.record_batch([pa.array([DOCUMENTS, TERMS, *some.tolist()], pa.int64()), pa.array([documents, total, *seen[some].tolist()], pa.int64())], ["term", "n"])
    return run


def _postings(items, documents: int, total: int):
    """One row for each document that holds an asked term: its normaliser, and its terms with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            words = W.words_of(part.column("text"), W.PLAIN)
            owner, term, count = _held(words, items.value.terms)
            some, first = np.unique(owner, return_index=True)
            if len(some):
                normaliser = 75 + 25 * np.diff(words.offsets)[some] * documents // total
                ends = pa.array(np.concatenate((first, [len(owner)])), pa.int32())
                yield pa.record_batch([part.column("doc_id").take(pa.array(some)), pa.array(normaliser, pa.int64()),
                                       pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(count, pa.int32()))], ["doc_id", "normaliser", "terms", "counts"])
    return run


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` up to its ``high``."""
    sizes = high - low
    return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Index:
    """Postings of some documents by stratum, term and count; documents of a stratum lie together."""

    def __init__(self, doc_ids: np.ndarray, normalisers: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        order = np.argsort(normalisers, kind="stable")
        values, self.starts = np.unique(normalisers[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))
        self.doc_ids, self.n_terms = doc_ids[order], n_terms
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        place = np.repeat(place, sizes)
        stratum = np.searchsorted(self.starts, place, "right") - 1
        sort = np.lexsort((-counts, terms, stratum))
        self.place, key, count = place[sort], (stratum * n_terms + terms)[sort], counts[sort].astype(np.int64)
        # postings of one stratum, term and count share one impact
        new = np.flatnonzero(np.concatenate(([True], (np.diff(key) != 0) | (np.diff(count) != 0))))
        once = 1_000_000_000 * count[new] // (1000 * count[new] + 12 * values[key[new] // n_terms])
        self.impacts = np.repeat(once, np.diff(np.append(new, len(key))))
        self.keys, self.lists = np.unique(key, return_index=True)
        self.lists = np.append(self.lists, len(key))
        # the first posting of a list has the highest count, so its impact bounds the list
        self.by_term = np.lexsort((self.keys // n_terms, self.keys % n_terms))
        self.sorted_terms = self.keys[self.by_term] % n_terms

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The most that a document of each stratum can score."""
        low, high = np.searchsorted(self.sorted_terms, terms), np.searchsorted(self.sorted_terms, terms, "right")
        lists = self.by_term[ranges(low, high)]
        out = np.zeros(len(self.starts), np.int64)
        np.add.at(out, self.keys[lists] // self.n_terms, np.repeat(weights, high - low) * self.impacts[self.lists[lists]])
        return out

    def scores(self, stratum: int, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of all documents of a stratum."""
        keys = stratum * self.n_terms + terms
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        held = self.keys[place] == keys
        low, high = self.lists[place[held]], self.lists[place[held] + 1]
        some, out = ranges(low, high), np.zeros(self.ends[stratum] - self.starts[stratum], np.int64)
        np.add.at(out, self.place[some] - self.starts[stratum], np.repeat(weights[held], high - low) * self.impacts[some])
        return out

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this index, as (-score, id) in ascending order."""
        bounds = self.bounds(terms, weights)
        for stratum in np.argsort(-bounds, kind="stable"):
            least = -best[-1][0] if len(best) == k else 1
            if bounds[stratum] < least:
                break
            scores = self.scores(stratum, terms, weights)
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            some = np.flatnonzero(scores >= least)
            if len(some):
                ids = self.doc_ids[self.starts[stratum] + some]
                first = np.lexsort((ids, -scores[some]))[:k]
                best = sorted([*best, *zip((-scores[some[first]]).tolist(), ids[first].tolist())])[:k]
        return best


def _search(items, weights: np.ndarray, k: int, held_postings: int = 4_000_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = items.value, [[] for _ in items.value.own]

        def visit(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            terms, counts = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
            sizes = rows.column("terms").combine_chunks().value_lengths().to_numpy()
            index = Index(rows.column("doc_id").to_numpy(), rows.column("normaliser").to_numpy(), sizes, terms, counts, len(block.terms))
            for item, (own, times) in enumerate(block.own):
                best[item] = index.search(own, weights[own] * times, best[item], k)

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > held_postings:
                visit(held)
                held, size = [], 0
        if size:
            visit(held)
        rows = [(item, doc_id, -score) for item, found in zip(block.ids, best) for score, doc_id in found]
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), FOUND.types)], FOUND)
    return run


def search_documents(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int = 20, block_bytes: int = 1 << 20) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``items`` has ``item_id`` and ``text``; ids are whole numbers.  Terms are runs of ASCII letters
    and digits and of all characters beyond ASCII, with A-Z lower-cased, compared by 64-bit hash.  A
    term weighs more the fewer documents hold it, and its repeats in a document count less and less,
    the more so in long documents.  Only documents that score above 0 are listed; equal scores rank by
    smaller id.  Null and empty texts have no terms; documents without id count in the
    statistics but are never listed; repeated documents are each listed; of
    the texts of one item the smallest counts.

    Items go to the workers in blocks of about ``block_bytes``.  Each block takes two passes over the
    texts: one counts, one writes the postings of the block's terms, which are then grouped by length.
    """
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")).where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, spark = max(1, -(-int(size) // block_bytes)), documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = None
    for number in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).orderBy("item_id").collect()
        block = Items([r.item_id for r in part], [r.text for r in part])
        sent = spark.sparkContext.broadcast(block)
        seen = {r.term: r.n for r in rows.select("text").mapInArrow(_count(sent), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
        n, total = seen.get(DOCUMENTS, 0), max(seen.get(TERMS, 0), 1)
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * seen.get(t, 0) + 1))) for t in range(len(block.terms))], np.int64)
        # written before it is dealt out by ranges of length, which reads it twice
        postings = reliable_checkpoint(rows.where("doc_id is not null").mapInArrow(_postings(sent, n, total), "doc_id long, normaliser long, terms array<int>, counts array<int>"))
        hits = postings.repartitionByRange("normaliser", "doc_id").mapInArrow(_search(sent, weights, k), "item_id long, doc_id long, score long")
        found = hits if found is None else found.unionByName(hits)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
