"""Byte-level BPE encoding and decoding on padded numpy matrices.

A text is split by the tokenizer's pattern.  Distinct pieces of equal length
class become the rows of one matrix of token ids; in each round every row
merges its leftmost pair of lowest rank, found in a hash table of pairs, and
closes the gap.  Rows without a pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from shelfline.llm.words import range_hashes, text_chunks

#: The split pattern, which ``piece_starts`` follows; \\s is Unicode white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LETTER, _NUMBER, _WHITE = 1, 2, 3
#: Pieces encoded in an earlier batch of the same task are looked up; the table starts anew at this size.
KNOWN_PIECES = 500_000
MATRIX_CELLS = 1 << 20
#: Bytes of text split at once; the split takes some 50 bytes of memory for each.
SPLIT_BYTES = 1 << 18
_NONE = np.int64(1 << 40)


class Vocabulary:
    """Token ranks and a hash table that finds the rank of each pair of tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks]
        left, right, self.rank = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else (np.empty(0, np.int64),) * 3
        self.width = max(self.tokens) + 1
        self.bits = max(8, int(len(pairs) * 4).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, _NONE)
        waiting, values = left * self.width + right, self.rank
        slot = self._slot(waiting)
        while len(waiting):  # keys that find their slot taken move on to the next
            free = self.keys[slot] < 0
            self.keys[slot[free]] = waiting[free]
            placed = self.keys[slot] == waiting
            self.values[slot[placed]] = values[placed]
            waiting, values, slot = waiting[~placed], values[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair; a large number where no token joins the two."""
        keys = np.where((left < 0) | (right < 0), -2, left * self.width + right)
        out, at = np.full(keys.shape, _NONE).ravel(), np.flatnonzero(keys.ravel() >= 0)
        wanted = keys.ravel()[at]
        slot = self._slot(wanted)
        while len(at):
            found = self.keys[slot]
            hit = found == wanted
            out[at[hit]] = self.values[slot[hit]]
            on = ~hit & (found >= 0)
            at, wanted, slot = at[on], wanted[on], (slot[on] + 1) & ((1 << self.bits) - 1)
        return out.reshape(keys.shape)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(read_ranks(path))


def merge_rows(tokens: np.ndarray, vocab: Vocabulary) -> list[np.ndarray]:
    """Merge each row of ``tokens`` (padded with -1) until no pair is left."""
    out: list = [None] * len(tokens)
    rows = np.arange(len(tokens))
    ranks = vocab.pair_ranks(tokens[:, :-1], tokens[:, 1:])
    while len(rows):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
        best = np.take_along_axis(ranks, at[:, None], 1)[:, 0] if ranks.shape[1] else np.full(len(rows), _NONE)
        done = best == _NONE
        if done.any():
            for row, ids in zip(rows[done], tokens[done]):
                out[row] = ids[ids >= 0]
            rows, tokens, ranks, at, best = rows[~done], tokens[~done], ranks[~done], at[~done], best[~done]
            if not len(rows):
                break
        column = np.arange(tokens.shape[1] - 1)
        tokens = np.take_along_axis(tokens, column + (column > at[:, None]), 1)
        ranks = np.take_along_axis(ranks, column[:-1] + (column[:-1] >= at[:, None]), 1)
        line = np.arange(len(rows))
        tokens[line, at] = best
        before, after = at > 0, at < tokens.shape[1] - 1
        ranks[line[before], at[before] - 1] = vocab.pair_ranks(tokens[line[before], at[before] - 1], tokens[line[before], at[before]])
        ranks[line[after], at[after]] = vocab.pair_ranks(tokens[line[after], at[after]], tokens[line[after], at[after] + 1])
    return out


def encode_pieces(pieces: list[bytes], vocab: Vocabulary) -> list[np.ndarray]:
    """Token ids of each piece; pieces of similar length share a matrix."""
    out: list = [np.empty(0, np.int64)] * len(pieces)
    size = np.array([len(p) for p in pieces], np.int64)
    order = np.argsort(size, kind="stable")
    order = order[size[order] > 0]
    while len(order):
        longest = max(size[order[0]] + 2, size[order[0]] * 5 // 4)
        n = min(int(np.searchsorted(size[order], longest, "right")), max(1, int(MATRIX_CELLS // longest)))
        mine, order = order[:n], order[n:]
        width = size[mine[-1]]
        tokens = np.full((n, width), -1, np.int64)
        tokens[np.arange(width) < size[mine][:, None]] = vocab.bytes[np.frombuffer(b"".join(pieces[k] for k in mine), np.uint8)]
        for k, ids in zip(mine, merge_rows(tokens, vocab)):
            out[k] = ids
    return out


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other (0), by code point."""
    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = 0
    text, classes = points.tobytes().decode("utf-32-le"), np.zeros(len(points), np.uint8)
    for value, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_WHITE, _SPACE + "+")):
        for run in regex.finditer(pattern, text):
            classes[run.start() : run.end()] = value
    return classes


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the pieces of texts begin, by the rules of ``PATTERN``.

    A piece is a run of one class.  The last character of white space before
    other text stands apart, and joins what follows if it is a plain space.
    """
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    at = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF).astype(np.int8) + (points > 0xFFFF))])
    classes = character_classes()[points]
    edge = np.zeros(len(points) + 1, bool)
    edge[np.searchsorted(at, offsets)] = True
    inner = np.flatnonzero((classes[1:] != classes[:-1]) & ~edge[1:-1]) + 1
    starts = edge.copy()
    starts[inner] = True
    after = inner[classes[inner - 1] == _WHITE]
    starts[after - 1] = True
    starts[after] = points[after - 1] != 0x20
    marks = np.flatnonzero((points == 0x27) & starts[:-1])
    if len(marks):
        one, two = (np.where(marks + k < len(points), points[np.minimum(marks + k, len(points) - 1)], 0) for k in (1, 2))
        one = np.where(edge[marks + 1], 0, one)
        two = np.where(edge[np.minimum(marks + 2, len(points))], 0, two)
        long = np.isin(one * 128 + two, [ord(x) * 128 + ord(y) for x, y in ("re", "ve", "ll")]) & (one < 128) & (two < 128)
        short = np.isin(one, [ord(x) for x in "stmd"])
        ending = short | long
        starts[marks[ending] + 1] = False
        starts[marks[ending] + 2 + long[ending]] = True
    return at[:-1][starts[:-1]]


class PieceTable:
    """Token ids of the pieces seen so far, found by a 64-bit hash of their bytes."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.clear()

    def clear(self) -> None:
        self.hashes, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.begin = np.empty(0, np.int32), np.zeros(1, np.int64)

    def add(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        made = encode_pieces(pieces, self.vocab)
        place = np.concatenate([self.place, np.arange(len(pieces)) + len(self.place)])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.place = hashes[order], place[order]
        self.ids = np.concatenate([self.ids, *made]).astype(np.int32)
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum([len(x) for x in made], dtype=np.int64)])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return at, self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined token ids of whole texts, and where each text's ids begin."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, back = np.unique(range_hashes(data + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
        if len(self.place) > KNOWN_PIECES:
            self.clear()
        new = ~self.find(hashes)[1]
        whole = data.tobytes()
        self.add(hashes[new], [whole[i:j] for i, j in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        used = self.place[self.find(hashes)[0]][back]
        size = self.begin[used + 1] - self.begin[used]
        total = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(total[-1]) + np.repeat(self.begin[used] - total[:-1], size)
        return self.ids[at], total[np.searchsorted(starts, offsets)]


def _local(spark_path: str) -> str:
    return SparkFiles.get(os.path.basename(spark_path))


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, ids): the token ids of every whole text, without special tokens; none for null.

    ``ranks_path`` is any path that Spark can read; executors get their own
    copy of the file.  Repeated rows each get a row; other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(vocabulary(_local(ranks_path)))
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(1), SPLIT_BYTES):
                ids, begin = table.encode(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), lists], [id_column, "ids"])

    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {dict(docs.dtypes)[id_column]}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Return (id, ids, bytes): the bytes that each row's token ids stand for, none for null."""
    encoded.sparkSession.sparkContext.addFile(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(_local(ranks_path)).tokens
        table = pa.array([tokens.get(k, b"") for k in range(max(tokens) + 1)], pa.binary())
        size = np.diff(np.frombuffer(table.buffers()[1], np.int32))
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = part.column(1)
                flat = ids.flatten()
                text = np.concatenate([[0], np.cumsum(size[flat.to_numpy(zero_copy_only=False).astype(np.int64)])])
                counts = np.array([len(x) if x is not None else 0 for x in ids], np.int64) if ids.null_count else np.diff(ids.offsets.to_numpy())
                ends = text[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                joined = table.take(flat).buffers()[2] if len(flat) else pa.py_buffer(b"")
                raw = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), joined])
                yield pa.RecordBatch.from_arrays([part.column(0), ids, raw], [id_column, ids_column, "bytes"])

    kind = dict(encoded.dtypes)[id_column]
    return encoded.select(id_column, ids_column).mapInArrow(run, f"`{id_column}` {kind}, `{ids_column}` array<int>, bytes binary")
