"""Byte-pair encoding that encodes each repeated piece of text once.

Texts are cut after the words whose hash says so, so equal passages are cut alike wherever they
stand.  A worker encodes each distinct chunk once and reuses its tokens for all later texts.  A
cut holds only where no token can reach across it, as the words on both sides show when they are
split together; otherwise the two chunks are joined and encoded as one.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType

from shelfcast.llm import words as W

_WORKERS: dict = {}


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable ones as they are, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ChunkEncoder:
    """One worker's tokenizer with the tokens of the chunks it has seen, about ``memory`` bytes at most."""

    def __init__(self, tokenizer: bytes, cut_one_in: int, memory: int = 160 << 20):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        if type(self.tokenizer.decoder).__name__ != "ByteLevel":
            raise ValueError("a byte-level tokenizer is needed")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut_one_in, self.memory, self.used = np.uint64(cut_one_in), memory, 0
        self.known: dict[bytes, bytes] = {b"": b""}
        self.seams: dict[int, bool] = {}
        letters, added = byte_characters(), self.tokenizer.get_added_tokens_decoder()
        pieces = [b""] * (max(self.tokenizer.get_vocab().values()) + 1)
        for token, i in self.tokenizer.get_vocab().items():
            pieces[i] = token.encode() if i in added else bytes(letters[c] for c in token)
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_lengths = np.array([len(p) for p in pieces])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths

    def learn(self, chunks: list[bytes]) -> None:
        """Encodes the chunks that are new to this worker."""
        new = list(set(chunks).difference(self.known))
        if self.used > self.memory:
            self.known, self.used = {b"": b""}, 0
            new = list(set(chunks) - {b""})
        for chunk, found in zip(new, self.tokenizer.encode_batch_fast([c.decode() for c in new], add_special_tokens=False)):
            self.known[chunk] = ids = array("I", found.ids).tobytes()
            self.used += len(chunk) + len(ids) + 180

    def cuts(self, words: W.Words) -> np.ndarray:
        """Places where a chunk ends: before the gap after a chosen word, where no token reaches across."""
        data = words.data
        last = np.zeros(len(words.ends), bool)
        last[words.offsets[1:][np.diff(words.offsets) > 0] - 1] = True
        at = np.flatnonzero(~last & (words.hashes % self.cut_one_in == 0))
        ends = words.ends[at]
        # whether a token can reach across depends on the characters beside the gap: each kind of meeting is tried once
        one, two, three = (np.where(ends >= back, data[ends - back], 0).astype(np.int64) for back in (1, 2, 3))
        before = one | np.where(one >= 0x80, two << 8, 0) | np.where((one >= 0x80) & (two < 0xC0), three << 16, 0)
        one, two, three = (np.where(ends + on < len(data), data[np.minimum(ends + on, len(data) - 1)], 0).astype(np.int64) for on in (1, 2, 3))
        after = one | np.where(one >= 0xC0, two << 8, 0) | np.where(one >= 0xE0, three << 16, 0)
        kinds = before << 32 | data[ends].astype(np.int64) << 24 | after
        order, groups = W.grouped(kinds)
        for i in order[groups].tolist():
            if (kind := int(kinds[i])) not in self.seams:
                left, right = (data[a:b].tobytes().decode() for a, b in ((words.starts[at[i]], ends[i]), (ends[i], words.ends[at[i] + 1])))
                self.seams[kind] = len(left) in [start for _, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(left + right)]
        return ends if all(self.seams.values()) else ends[np.isin(kinds, [k for k, same in self.seams.items() if same])]

    def encode(self, column: pa.Array) -> list[bytes]:
        """Tokens of each text as little-endian 32-bit ids."""
        data, places = W.text_bytes(column)
        words = W.words_of(column)
        cuts = self.cuts(words) if len(words.hashes) else np.zeros(0, np.int64)
        starts = np.sort(np.concatenate((places[:-1], cuts)))
        texts = np.searchsorted(starts, places)
        ends = np.append(starts[1:], places[-1])
        ends[texts[1:] - 1] -= 1
        raw = data.tobytes()
        chunks = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        self.learn(chunks)
        ids = list(map(self.known.__getitem__, chunks))
        return [b"".join(ids[a:b]) for a, b in zip(texts[:-1].tolist(), texts[1:].tolist())]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each list of ids, special tokens included."""
        flat = np.frombuffer(b"".join(ids), "<u4")
        lengths = self.piece_lengths[flat]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        raw = self.piece_bytes[np.repeat(self.piece_starts[flat] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        bounds = ends[np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids])))].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]


def encode_texts(documents: DataFrame, tokenizer_file: str, text: str = "text", tokens: str = "tokens", decoded: str = "decoded", cut_one_in: int = 1) -> DataFrame:
    """Adds ``tokens`` (binary, little-endian 32-bit ids) and ``decoded``, the text that those ids decode to.

    The ids are those of the tokenizers library without added special tokens; the file is read
    where the job starts.  One word in ``cut_one_in`` ends a chunk: small chunks recur most in
    varied prose, larger ones suit a corpus of many copies.  Null and empty texts have no tokens.
    Columns with the names of the new ones are replaced; others stay.
    """
    with open(tokenizer_file, "rb") as file:
        held = documents.sparkSession.sparkContext.broadcast(file.read())
    columns = [c for c in documents.columns if c not in (tokens, decoded)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (hash(held.value), cut_one_in)
        if key not in _WORKERS:
            _WORKERS[key] = ChunkEncoder(held.value, cut_one_in)
        for part in W.slices(batches, text):
            ids = _WORKERS[key].encode(part.column(text))
            yield pa.record_batch([*(part.column(c) for c in columns), pa.array(ids, pa.binary()), pa.array(_WORKERS[key].decode(ids), pa.string())], [*columns, tokens, decoded])

    schema = documents.select(*columns).schema.add(tokens, BinaryType()).add(decoded, StringType())
    return documents.mapInArrow(run, schema)
