"""Fill-in-middle training texts, assembled by a secondary sort.

A text is cut at line ends into prefix, middle and suffix, which a marked output holds in another
order.  Every part travels as pieces of limited size, keyed by their row and their place in the
output.  Spark sorts the pieces by that key, so an output is written or hashed piece by piece and
never held whole.  Sorted once more, by the places that an output's marks stand for, the pieces
give the text back.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words as W

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: What each mark's part comes to in the text.
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
ABOUT = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
#: ``row`` tells documents apart, ``at`` counts the pieces of an output, ``copies`` how often the row occurs.
PIECES = pa.schema([("row", pa.binary()), ("at", pa.int64()), ("copies", pa.int64()), ("doc_id", pa.string()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("piece", pa.binary())])
PIECES_SQL = "row binary, at long, copies long, doc_id string, n long, form string, prefix_chars long, middle_chars long, piece binary"


def line_ends(text: bytes) -> np.ndarray:
    """Where the first 0, 1, 2 and so on lines of a text end; a last line may lack its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate(([0], ends, [len(text)] if text and text[-1] != 10 else [])).astype(np.int64)


def characters(text: bytes) -> int:
    """Code points of UTF-8 bytes."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def pieces(part: bytes, size: int) -> Iterator[bytes]:
    """Pieces of at most ``size`` bytes, one at least: as many whole lines as fit, or a stretch of a longer line."""
    start = 0
    while len(part) - start > size:
        stop = part.rfind(b"\n", start, start + size) + 1 or start + size
        yield part[start:stop]
        start = stop
    yield part[start:]


def rearranged(doc_id: str | None, text: bytes, seed: int, changed: int, suffix_first: int) -> tuple[tuple, list[bytes]]:
    """What is told about an output, and its parts in order."""
    first, second, third, fourth = struct.unpack(">4I", hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).digest()[:16])
    ends = line_ends(text)
    n = len(ends) - 1
    if not text or any(mark in text for mark in PLACES) or third % 100 >= changed:
        return (n, "plain", None, None), [text]
    a, b = (int(ends[i]) for i in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    spm = fourth % 100 < suffix_first
    return (n, "spm" if spm else "psm", characters(text[:a]), characters(text[a:b])), [suffix, prefix, middle] if spm else [prefix, suffix, middle]


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = W.SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``size`` bytes; the last value of a row takes most of them."""
    held, taken = [], 0
    for row in rows:
        held.append(row)
        taken += 100 + len(row[-1])
        if taken > size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema)
            held, taken = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema)


def _cut(seed: int, changed: int, suffix_first: int, size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        task = TaskContext.get().partitionId()
        for part in W.slices(batches, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.large_binary()).to_pylist()):
                (n, form, before, between), parts = rearranged(doc_id, text or b"", seed, changed, suffix_first)
                # equal rows of one task share a key and are told apart by count alone
                row = hashlib.blake2b(f"{task}:{doc_id!r}:".encode(), digest_size=16)
                row.update(text or b"")
                row = row.digest()
                for at, piece in enumerate(p for part in parts for p in pieces(part, size)):
                    yield row, at, 1, doc_id, n, form, before, between, piece

    return lambda batches: _batches(rows(batches), PIECES)


def _outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """The pieces of one output after another, in order; equal pieces of equal rows become one that counts them."""
    def merged(stream):
        for _, equal in groupby(stream, itemgetter(1)):
            row = next(equal)
            yield row[:2] + (row[2] + sum(other[2] for other in equal),) + row[3:]
    stream = (row for part in W.slices(batches, "piece") for row in zip(*(c.to_pylist() for c in part.columns)))
    for _, output in groupby(stream, itemgetter(0)):
        yield merged(output)


def fill_in_middle(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7, changed: int = 100,
                   suffix_first: int = 50, piece_bytes: int = 1 << 14) -> DataFrame:
    """Fill-in-middle outputs of all documents, as pieces sorted by ``row`` and ``at`` within partitions.

    Joined in that order, the column ``piece`` is the output of the document ``doc_id``; see
    ``output_texts`` and ``output_digests``.  ``n`` counts the lines, ``prefix_chars`` and
    ``middle_chars`` the code points of two parts.  The ``form`` is psm (prefix, suffix, middle) or spm
    (suffix, prefix, middle); it is plain, and the text unchanged, for null and empty texts, for those that
    hold a mark, and for all but ``changed`` percent of the others.  ``suffix_first`` percent become
    spm.  Draws follow from ``seed`` and the id alone (a null id draws like an empty one).
    Repeated rows each have an output; other columns are left out.
    """
    rows = documents.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_cut(seed, changed, suffix_first, piece_bytes), PIECES_SQL).repartition("row").sortWithinPartitions("row", "at")


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for output in _outputs(batches):
            held = list(output)
            yield from [held[0][:-1] + (b"".join(row[-1] for row in held),)] * held[0][2]
    return _batches(rows(), PIECES)


def output_texts(outputs: DataFrame) -> DataFrame:
    """Whole outputs as strings, one row for each document: for texts that fit a task's memory."""
    return outputs.mapInArrow(_join, PIECES_SQL).select(*ABOUT, F.col("piece").cast("string").alias("output"))


def _hash_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces without marks, at the places that they have in the text, and then the digest of the output."""
    def rows():
        for output in _outputs(batches):
            digest, place = hashlib.sha256(), 0
            for row, at, copies, *about, piece in output:
                digest.update(piece)
                # a changed text holds no marks of its own, so each one found starts a part
                if about[2] != "plain" and piece[:3] in PLACES:
                    place, piece = PLACES[piece[:3]], piece[3:]
                yield row, (place << 40) + at, copies, *about, piece
            yield row, len(PLACES) << 40, copies, *about, digest.digest()
    return _batches(rows(), PIECES)


DIGESTS = pa.schema([PIECES.field(name) for name in ABOUT] + [("output_sha256", pa.string()), ("restored_sha256", pa.string())])


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for text in _outputs(batches):
            digest = hashlib.sha256()
            for _, at, copies, *about, piece in text:
                if at >> 40 == len(PLACES):
                    yield from [(*about, piece.hex(), digest.hexdigest())] * copies
                else:
                    digest.update(piece)
    return _batches(rows(), DIGESTS)


def output_digests(outputs: DataFrame) -> DataFrame:
    """SHA-256 of each output and of the text restored from it, hashed piece by piece.

    The text is restored from the output alone: pieces are sorted again, within the same partitions,
    by the places that the output's marks stand for.
    """
    placed = outputs.mapInArrow(_hash_outputs, PIECES_SQL).sortWithinPartitions("row", "at")
    return placed.mapInArrow(_hash_texts, "doc_id string, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
