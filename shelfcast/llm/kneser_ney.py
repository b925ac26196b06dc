"""Language-model scores from an interpolated modified Kneser-Ney model.

The model predicts the words of a text one after another, each from the ``order`` - 1 words
before it.  All words that the training texts lack count as one unknown word.  Workers count n-grams of word
numbers, merge them by key and keep them in a shared folder as sorted arrays; to score, they map
those files into memory and search them.

An n-gram's key ends in the number of its last word and begins with a hash of the words before, so what
follows a context lies together, and its statistics are read from there.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import words as W
from shelfcast.session import checkpoint_root

END = 0x0A
#: Of a context: the sum of counts of what follows it, and how many followers count 1, 2 and more.
CONTEXT = 4
#: Stored counts take one byte; rows with a number from here on are in a file of wide rows too.
WIDE = 255
#: Contexts with so many followers, or with a wide one, have their statistics stored.
MANY = 32
#: Parts by which words are sorted, each a file.
PARTS_OF_WORDS = 64
#: Rows on their way between tasks: n-grams of a bucket, or (size below 0) what a task stored.
PARTS = "size int, bucket int, rows binary"


def ngrams(tokens: np.ndarray, texts: np.ndarray, order: int, end: int) -> np.ndarray:
    """The n-gram that ends at each token, one row for each of its words; ``end`` stands for what would lie before a text."""
    inner = np.arange(len(tokens)) - np.repeat(texts[:-1], np.diff(texts))
    out = np.full((order, len(tokens)), end, np.uint32)
    for back in range(order):
        out[order - 1 - back, back:] = np.where(inner[back:] >= back, tokens[:len(tokens) - back], end)
    return out


def contexts_of(grams: np.ndarray) -> np.ndarray:
    """64-bit hash of the words of each column but the last."""
    keys = np.zeros(grams.shape[1], np.uint64)
    for row in grams[:-1]:
        keys = W.mix(keys + row + np.uint64(0x9E3779B97F4A7C15))
    return keys


def keys_of(grams: np.ndarray, bits: int) -> np.ndarray:
    """One number for each column: the last word in the low ``bits``, a hash of the others above."""
    return contexts_of(grams) << np.uint64(bits) | grams[-1]


def buckets_of(grams: np.ndarray, buckets: int) -> np.ndarray:
    """N-grams are dealt by their first two words, which keeps contexts of two words and more whole and spreads frequent words."""
    return (W.mix(contexts_of(grams[:3] if len(grams) > 2 else np.concatenate((grams, grams[:1])))) % np.uint64(buckets)).astype(np.int32)


def summed(rows: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Adds up the rows below the ``size`` word numbers of equal n-grams; gives their sorted keys too."""
    keys = keys_of(rows[:size], bits)
    order, groups = W.grouped(keys)
    if not len(groups):
        return keys, rows
    first = order[groups]
    sums = np.add.reduceat(rows[size:].take(order, axis=1), groups, axis=1, dtype=np.uint32)
    return keys[first], np.concatenate((rows[:size].take(first, axis=1), sums))


class _Tally:
    """Counts by key, merged whenever the parts outgrow what is merged already."""

    def __init__(self):
        self.parts, self.waiting, self.merged = [], 0, 0

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        at = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
        self.parts.append((keys[at], np.diff(np.append(at, len(keys)))))
        self.waiting += len(at)
        if self.waiting > max(2_000_000, self.merged):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate([p[i] for p in self.parts]) if self.parts else np.zeros(0, np.uint64) for i in (0, 1))
        order, groups = W.grouped(keys)
        merged = (keys[order[groups]], np.add.reduceat(counts[order], groups) if len(groups) else counts.astype(np.int64))
        self.parts, self.waiting, self.merged = [merged], 0, len(groups)
        return merged


def _count_words(batches: Iterator[pa.RecordBatch], most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Counts of words, given out early where they outgrow ``most``."""
    tally = _Tally()

    def out(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(keys), 50_000):
            yield pa.record_batch([pa.array(keys[i:i + 50_000].view(np.int64)), pa.array(counts[i:i + 50_000])], ["key", "n"])

    for part in W.slices(batches, "text"):
        words = W.words_of(part.column("text"), W.LOWER)
        tally.add(np.concatenate((words.hashes, np.full(len(part), END, np.uint64))))
        if tally.merged > most:
            yield from out(*tally.merge())
            tally = _Tally()
    yield from out(*tally.merge())


def _write(folder: str):
    """Writes each part of a task's sorted rows to a file of the shared folder; a repeated task writes the same names again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        attempt, last, opened, told = uuid.uuid4().hex, None, [], []

        def close() -> None:
            for kind, file in zip(("keys", "values"), opened):
                file.close()
                store.move(f"{path}/{last:04d}.{kind}.{attempt}", f"{path}/{last:04d}.{kind}")

        for batch in batches:
            parts = batch.column("part").to_numpy()
            for at in np.flatnonzero(np.diff(parts, prepend=-1)) if len(parts) else []:
                some = batch.slice(at, int((parts == parts[at]).sum()))
                if parts[at] != last:
                    close()
                    last = int(parts[at])
                    opened = [store.open_output_stream(f"{path}/{last:04d}.{kind}.{attempt}") for kind in ("keys", "values")]
                opened[0].write(np.asarray(some.column("key")).tobytes())
                opened[1].write(np.asarray(some.column("n")).tobytes())
                counts = np.asarray(some.column("n"))
                told.append((last, int(counts.sum()), np.bincount(magnitude(counts), minlength=64).tolist()))
        close()
        if told:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*told), (pa.int32(), pa.int64(), pa.list_(pa.int64())))], ["part", "tokens", "words"])
    return run


def magnitude(counts: np.ndarray) -> np.ndarray:
    """Number of binary digits of each count."""
    return np.frexp(counts.astype(np.float64))[1]


def _number(folder: str, first: np.ndarray):
    """Numbers the words of each part; ``first`` has the first number for each magnitude of its counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.column("id").to_pylist():
                size = magnitude(mapped(folder, f"{part:04d}.values", "<i8"))
                order = np.argsort(size, kind="stable")
                inner = np.arange(len(size)) - np.searchsorted(size[order], size[order])
                numbers = np.empty(len(size), np.uint32)
                numbers[order] = first[part][size[order]] + inner
                attempt = f"{path}/{part:04d}.numbers.{uuid.uuid4().hex}"
                with store.open_output_stream(attempt) as file:
                    file.write(numbers.tobytes())
                store.move(attempt, f"{path}/{part:04d}.numbers")
        yield from ()
    return run


def mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file mapped into memory; one of a remote store through a local copy without a name."""
    store, path = fs.FileSystem.from_uri(folder)
    if not store.get_file_info(f"{path}/{name}").size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.asarray(np.memmap(f"{path}/{name}", kind, "r"))
    with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as file:
        while block := file.read(8 << 20):
            copy.write(block)
        copy.flush()
        return np.asarray(np.memmap(copy, kind, "r"))


@dataclass(frozen=True)
class WordCounts:
    """Files of sorted word hashes with their counts and numbers, in order, in a folder that all workers reach."""

    folder: str
    names: tuple[str, ...]
    types: int
    tokens: int

    def open(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        return [tuple(mapped(self.folder, f"{name}.{part}", kind) for part, kind in (("keys", "<u8"), ("values", "<i8"), ("numbers", "<u4"))) for name in self.names]


def positions(files: list[tuple[np.ndarray, np.ndarray, np.ndarray]], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and count of the word of each hash; one that isn't held has the number after all others, and 0."""
    wanted, inverse = np.unique(keys, return_inverse=True)
    places, found = np.full(len(wanted), sum(len(held) for held, *_ in files), np.uint32), np.zeros(len(wanted), np.int64)
    for held, values, numbers in files:
        low, high = np.searchsorted(wanted, held[0]), np.searchsorted(wanted, held[-1], "right")
        at = np.searchsorted(held, wanted[low:high])
        same = held[at] == wanted[low:high]
        places[low:high][same], found[low:high][same] = numbers[at[same]], values[at[same]]
    return places[inverse], found[inverse]


def numbered(words: W.Words, counts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Number and training count of each token, where texts start in them, and the number of the end."""
    texts = words.offsets + np.arange(len(words.offsets))
    hashes = np.full(texts[-1] + 1, END, np.uint64)
    hashes[np.arange(len(words.hashes)) + words.owner()] = words.hashes
    places, seen = positions(counts, hashes)
    return places[:-1], seen[:-1], texts, places[-1]


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("/"):
        root = f"file://{root}"
    folder = f"{re.sub('^file:/(?!/)', 'file:///', root)}/{name}-{uuid.uuid4().hex}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    return folder


def count_words(texts: DataFrame) -> WordCounts:
    """Counts all words of the column ``text`` and stores them by hash, which is dealt and sorted once.

    Words are numbered by the magnitude of their counts, so frequent ones have small numbers and n-grams pack well.
    """
    folder = new_folder(texts.sparkSession, "counts")
    counted = texts.mapInArrow(_count_words, "key long, n long").withColumn("part", F.shiftrightunsigned("key", 64 - (PARTS_OF_WORDS - 1).bit_length()).cast("int"))
    merged = counted.repartition("part").groupBy("part", "key").agg(F.sum("n").alias("n"))
    # the keys of a part have equal signs, so this is their order taken as unsigned
    told = merged.sortWithinPartitions("part", "key").mapInArrow(_write(folder), "part int, tokens long, words array<long>").collect()
    sizes = np.zeros((PARTS_OF_WORDS, 64), np.int64)
    for row in told:
        sizes[row["part"]] += row["words"]
    frequent_first = sizes[:, ::-1].T.ravel()
    first = (np.cumsum(frequent_first) - frequent_first).reshape(64, -1).T[:, ::-1]
    parts = sorted({row["part"] for row in told})
    texts.sparkSession.createDataFrame([(part,) for part in parts], "id int").repartition(max(1, len(parts))).mapInArrow(_number(folder, first), "id int").collect()
    return WordCounts(folder, tuple(f"{part:04d}" for part in parts), int(sizes.sum()), sum(row["tokens"] for row in told))


def packed(rows: np.ndarray) -> bytes:
    """Compresses 32-bit rows, the first of them sorted, byte plane by byte plane."""
    rows = np.concatenate((np.diff(rows[:1], prepend=np.uint32(0)), rows[1:]))
    planes = np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1, 4).transpose(0, 2, 1)
    return rows.shape[1].to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(blob: bytes, height: int) -> np.ndarray:
    n = int.from_bytes(blob[:8], "little")
    planes = np.frombuffer(pa.decompress(blob[8:], 4 * height * n, "zstd", asbytes=True), np.uint8).reshape(height, 4, n)
    rows = planes.transpose(0, 2, 1).copy().view(np.uint32).reshape(height, n)
    rows[0] = np.cumsum(rows[0], dtype=np.uint32)
    return rows


class _Dealer:
    """Adds up n-grams of one size and gives them out by bucket whenever they outgrow ``most``, and at the end."""

    def __init__(self, size: int, buckets: int, bits: int, most: int = 2_000_000):
        self.size, self.buckets, self.bits, self.most = size, buckets, bits, most
        self.held, self.waiting, self.merged = [], 0, 0

    def add(self, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append(rows)
        self.waiting += rows.shape[1]
        if self.waiting > max(self.most // 2, self.merged):
            self.held = [summed(np.concatenate(self.held, axis=1), self.size, self.bits)[1]]
            self.waiting, self.merged = 0, self.held[0].shape[1]
            if self.merged > self.most:
                yield from self.give()

    def give(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        rows = summed(np.concatenate(self.held, axis=1), self.size, self.bits)[1]
        self.held, self.waiting, self.merged = [], 0, 0
        bucket = buckets_of(rows[:self.size], self.buckets)
        # the second word only brings equal contexts together, so its low bits do
        order = np.argsort(bucket.astype(np.uint64) << np.uint64(40) | rows[0].astype(np.uint64) << np.uint64(8) | rows[min(1, self.size - 1)] & np.uint64(0xFF))
        rows, bucket = rows.take(order, axis=1), bucket[order]
        groups = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(groups[1:], len(bucket))
        for i in range(0, len(groups), 256):
            blobs = [packed(rows[:, a:b]) for a, b in zip(groups[i:i + 256], ends[i:i + 256])]
            yield pa.record_batch([pa.array(np.full(len(blobs), self.size, np.int32)), pa.array(bucket[groups[i:i + 256]]), pa.array(blobs, pa.binary())], ["size", "bucket", "rows"])


def _count_ngrams(counts: WordCounts, order: int, buckets: int, bits: int):
    """N-grams of a task's texts with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, dealer = counts.open(), _Dealer(order, buckets, bits)
        for part in W.slices(batches, "text"):
            tokens, _, texts, end = numbered(W.words_of(part.column("text"), W.LOWER), files)
            yield from dealer.add(np.concatenate((ngrams(tokens, texts, order, end), np.ones((1, len(tokens)), np.uint32))))
        yield from dealer.give()
    return run


def context_stats(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """CONTEXT numbers for each run of followers' counts; runs begin at ``starts`` and fill ``counts``."""
    return np.stack([np.add.reduceat(x, starts, dtype=np.int64) for x in (counts, counts == 1, counts == 2, counts > 2)], axis=1) if len(starts) else np.zeros((0, CONTEXT), np.int64)


def _settle(folder: str, size: int, buckets: int, bits: int):
    """Adds up the n-grams of each bucket, stores them and hands on what they say about shorter ones.  Rows come sorted by bucket.

    A repeated task writes the same names again.  The last row says what the task stored: how many
    n-grams count 1, 2, 3, 4 and more, the sum of counts, then each bucket and its number of n-grams.
    """
    stats = 1 + CONTEXT if size == 1 else 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        task, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        name = f"{path}/{size}-{task:06d}"
        totals, stored, height, shorter = np.zeros(6, np.int64), [], 0, _Dealer(size - 1, buckets, bits)

        def settle(bucket: int, blobs: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal height
            found, rows = summed(np.concatenate([unpacked(b, size + stats) for b in blobs], axis=1), size, bits)
            n = rows[size]
            keys.write(found.tobytes())
            values.write(np.ascontiguousarray(np.minimum(rows[size:], WIDE).T.astype(np.uint8)).tobytes())
            large = np.flatnonzero((rows[size:] >= WIDE).any(axis=0))
            wide.write(np.ascontiguousarray(np.concatenate((large[None] + height, rows[size:, large])).T.astype(np.int64)).tobytes())
            if size > 2:
                starts = np.flatnonzero(np.diff(found >> np.uint64(bits), prepend=~found[:1] >> np.uint64(bits)))
                many = (np.diff(np.append(starts, len(n))) >= MANY) | (np.maximum.reduceat(n, starts) >= WIDE)
                contexts.write(np.concatenate((starts[many, None] + height, context_stats(n, starts)[many]), axis=1).astype(np.int64).tobytes())
            height += len(found)
            stored.extend((bucket, len(found)))
            totals[:5] += np.bincount(np.minimum(n, 5), minlength=6)[1:]
            totals[5] += n.sum(dtype=np.int64)
            one, zero = np.ones(len(n), np.uint32), np.zeros(len(n), np.uint32)
            if size > 2:
                yield from shorter.add(np.stack((*rows[1:size], one)))
            elif size == 2:
                after, before = (rows[1], one, zero, zero, zero, zero), (rows[0], zero, n, n == 1, n == 2, n > 2)
                yield from shorter.add(np.concatenate((np.stack(after), np.stack(before).astype(np.uint32)), axis=1))

        with ExitStack() as opened:
            keys, values, wide, contexts = (opened.enter_context(store.open_output_stream(f"{name}.{part}.{attempt}")) for part in ("keys", "values", "wide", "contexts"))
            last, waiting = None, []
            for batch in batches:
                told = np.asarray(batch.column("size")) < 0
                if told.any():
                    yield batch.filter(pa.array(told))
                for bucket, blob, skip in zip(batch.column("bucket").to_pylist(), batch.column("rows"), told):
                    if skip:
                        continue
                    if bucket != last and waiting:
                        yield from settle(last, waiting)
                        waiting = []
                    last = bucket
                    waiting.append(blob.as_py())
            if waiting:
                yield from settle(last, waiting)
        yield from shorter.give()
        for part in ("keys", "values", "wide", "contexts"):
            store.move(f"{name}.{part}.{attempt}", f"{name}.{part}")
        if stored:
            yield pa.record_batch([pa.array([-size], pa.int32()), pa.array([task], pa.int32()), pa.array([np.concatenate((totals, stored)).astype(np.int64).tobytes()], pa.binary())], ["size", "bucket", "rows"])
    return run


@dataclass(frozen=True)
class NgramTable:
    """Stored n-grams of one size.  ``places`` has the file, first row and end of each bucket."""

    folder: str
    size: int
    bits: int
    names: tuple[str, ...]
    places: np.ndarray

    def open(self) -> list[tuple[np.ndarray, ...]]:
        """Keys, numbers, wide rows and contexts (both led by the number of the row they stand for) of each file."""
        width = 1 + CONTEXT if self.size == 1 else 1
        return [(mapped(self.folder, f"{name}.keys", "<u8"), mapped(self.folder, f"{name}.values", "u1").reshape(-1, width),
                 mapped(self.folder, f"{name}.wide", "<i8").reshape(-1, width + 1), mapped(self.folder, f"{name}.contexts", "<i8").reshape(-1, CONTEXT + 1)) for name in self.names]

    def find(self, files: list[tuple[np.ndarray, ...]], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is stored of each n-gram, and the statistics of its context where that has two words or more; zeros where there is nothing."""
        out, about = np.zeros((grams.shape[1], 1 + CONTEXT if self.size == 1 else 1), np.int64), np.zeros((grams.shape[1], CONTEXT), np.int64)
        keys, bucket = keys_of(grams, self.bits), buckets_of(grams, len(self.places))
        order = np.argsort(keys)
        # numbers of 16 bits and less are put in order without comparing them
        order = order[np.argsort(bucket.astype(np.min_scalar_type(len(self.places)))[order], kind="stable")]
        keys, bucket = keys[order], bucket[order]
        groups = np.flatnonzero(np.diff(bucket, prepend=-1))
        for a, b in zip(groups, np.append(groups[1:], len(keys))):
            file, first, end = self.places[bucket[a]]
            if first == end:
                continue
            held, values, wide, contexts = files[file]
            held = held[first:end]
            at = np.minimum(np.searchsorted(held, keys[a:b]), len(held) - 1)
            same = held[at] == keys[a:b]
            rows = first + at[same]
            found = values[rows].astype(np.int64)
            if len(large := np.flatnonzero((found == WIDE).any(axis=1))):
                found[large] = wide[np.searchsorted(wide[:, 0], rows[large]), 1:]
            out[a:b][same] = found
            if self.size > 2:
                about[a:b] = self._contexts(keys[a:b] >> np.uint64(self.bits), held, values[first:end, 0], contexts, first)
        # filled in the order of keys, which touches memory in a row; now back to the order asked for
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return out.take(place, axis=0), about.take(place, axis=0) if self.size > 2 else about

    def _contexts(self, wanted: np.ndarray, held: np.ndarray, counts: np.ndarray, contexts: np.ndarray, first: int) -> np.ndarray:
        """Statistics of contexts, given in order, from the counts of what follows them or, for large ones, as stored."""
        starts = np.flatnonzero(np.diff(wanted, prepend=~wanted[:1]))
        lowest = wanted[starts] << np.uint64(self.bits)
        low, high = np.searchsorted(held, lowest), np.searchsorted(held, lowest | np.uint64((1 << self.bits) - 1), "right")
        out = np.zeros((len(starts), CONTEXT), np.int64)
        place = np.searchsorted(contexts[:, 0], first + low)
        stored = (high > low) & (contexts[np.minimum(place, len(contexts) - 1), 0] == first + low) if len(contexts) else np.zeros(len(low), bool)
        out[stored] = contexts[place[stored], 1:]
        some = np.flatnonzero((high > low) & ~stored)
        sizes = high[some] - low[some]
        begins = np.cumsum(sizes) - sizes
        out[some] = context_stats(counts[np.repeat(low[some] - begins, sizes) + np.arange(sizes.sum())], begins)
        return np.repeat(out, np.diff(np.append(starts, len(wanted))), axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """``tables`` and ``discounts`` (of counts 0, 1, 2 and more) by size of n-gram; ``root``: statistics of the empty context; ``counts``: training count by word."""

    order: int
    tables: tuple[NgramTable, ...]
    discounts: np.ndarray
    root: np.ndarray
    counts: WordCounts

    @property
    def tokens(self) -> int:
        return self.counts.tokens

    @property
    def types(self) -> int:
        return self.counts.types


def fit_language_model(documents: DataFrame, text: str = "text", order: int = 3) -> LanguageModel:
    """Counts the texts and stores the model.  ``order`` is at least 2 words.

    Discounts follow the counts of n-grams seen once to four times; lower orders count the
    different words before an n-gram instead of its occurrences.  Null texts count as empty.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = documents.select(F.col(text).alias("text"))
    counts = count_words(texts)
    if counts.types >= 1 << 32:
        raise ValueError("too many different words")
    # at most about four million n-grams meet in one bucket
    bits, buckets, folder = max(1, counts.types.bit_length()), max(256, counts.tokens // 4_000_000), new_folder(documents.sparkSession, "ngrams")
    parts = texts.mapInArrow(_count_ngrams(counts, order, buckets, bits), PARTS)
    for size in range(order, 0, -1):
        parts = parts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_settle(folder, size, buckets, bits), PARTS)
    told = sorted((-r["size"], r["bucket"], bytes(r["rows"])) for r in parts.collect())
    tables, discounts, root = [], np.zeros((order + 1, 4)), np.zeros(CONTEXT, np.int64)
    for size in range(1, order + 1):
        names, places, seen = [], np.zeros((buckets, 3), np.int64), np.zeros(6, np.int64)
        for _, task, blob in (t for t in told if t[0] == size):
            row = np.frombuffer(blob, np.int64)
            seen += row[:6]
            bucket, n = row[6::2], row[7::2]
            places[bucket] = np.stack((np.full(len(n), len(names)), np.cumsum(n) - n, np.cumsum(n)), axis=1)
            names.append(f"{size}-{task:06d}")
        tables.append(NgramTable(folder, size, bits, tuple(names), places))
        n1, n2, n3, n4 = (max(1, int(n)) for n in seen[:4])
        y = n1 / (n1 + 2 * n2)
        discounts[size, 1:] = [min(max(d, 0.05), i - 0.05) for i, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]
        if size == 1:
            root = np.array([seen[5], seen[0], seen[1], seen[2:5].sum()])
    return LanguageModel(order, tuple(tables), discounts, root, counts)


def last_two(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words among the last two of all n-grams, and the places in them of each n-gram's last but one and last word.

    Most n-grams follow on the one before, whose last word is their last but one, so only other words are looked for again.
    """
    others = np.flatnonzero(np.concatenate(([True], grams[-2, 1:] != grams[-1, :-1])))[:grams.shape[1]]
    apart, which = np.unique(grams[-2, others], return_inverse=True)
    words, place = np.unique(np.concatenate((grams[-1], apart)), return_inverse=True)
    last = place[:grams.shape[1]]
    before = np.roll(last, 1)
    before[others] = place[grams.shape[1]:][which]
    return words, before, last


def log_probabilities(grams: np.ndarray, model: LanguageModel, files: list) -> np.ndarray:
    """log10 probability of the last word of each n-gram among all known words and the unknown one."""
    probability = np.full(grams.shape[1], 1 / (model.types + 1))
    # each word is looked up once, as a word and as the context of the next one
    words, before, last = last_two(grams)
    single = model.tables[0].find(files[0], words[None])[0]
    for size in range(1, model.order + 1):
        if size == 1:
            found, context = single[last, :1], np.broadcast_to(model.root, (grams.shape[1], CONTEXT))
        else:
            found, context = model.tables[size - 1].find(files[size - 1], grams[model.order - size:])
        if size == 2:
            context = single[before, 1:]
        cut, total = model.discounts[size], np.maximum(context[:, 0], 1)
        weight = np.where(context[:, 0] > 0, context[:, 1:] @ cut[1:] / total, 1.0)
        probability = (found[:, 0] - cut[np.minimum(found[:, 0], 3)]) / total + weight * probability
    return np.log10(probability)


def score_texts(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores whole texts: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``perplexity``.

    Tokens are the words, A-Z lower-cased, and one end of text.  ``score`` is the model's log10
    probability of the text, ``base_score`` that of single tokens with add-one counts, and
    ``perplexity`` is per token.  Null and empty texts hold the end alone.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, files = model.counts.open(), [t.open() for t in model.tables]
        for part in W.slices(batches, "text", 8 * W.SLICE_BYTES):
            numbers, seen, texts, end = numbered(W.words_of(part.column("text"), W.LOWER), counts)
            score = np.add.reduceat(log_probabilities(ngrams(numbers, texts, model.order, end), model, files), texts[:-1])
            tokens = np.diff(texts)
            base = np.add.reduceat(np.log10((seen + 1) / (model.tokens + model.types + 1)), texts[:-1])
            known = np.add.reduceat((seen > 0).astype(np.int64), texts[:-1])
            yield pa.record_batch([part.column("doc_id"), pa.array(tokens), pa.array(known), pa.array(base), pa.array(score), pa.array(10 ** np.minimum(-score / tokens, 300))], ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, perplexity double")
