"""Documents packed into training sequences of a fixed length, by the sum-of-squares rule.

Texts become token ids, and documents longer than a sequence are cut.  Each
piece then goes where the squared numbers of open sequences per remaining gap
sum to the least, which keeps gaps of many sizes open for the pieces to come.
Only lengths matter for that, so placing is narrow work: groups of up to
``GROUP_PIECES`` pieces are packed side by side, and token ids stay in the
stored table of pieces.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfline.llm.tables import stored
from shelfline.llm.words import range_hashes, text_chunks

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces packed by one task. Each group leaves a few sequences partly filled.
GROUP_PIECES = 100_000
#: Words whose ids a Python worker remembers, from one task to the next; about 100 MB.
REMEMBERED_WORDS = 2_000_000
#: Words given to the tokenizer at once, as its results are large until their ids are taken out.
ENCODED_AT_ONCE = 1000
#: Texts split into words at once.
SPLIT_AT_ONCE = 1000
#: A letter, then closing punctuation up to the next space: two tokens for any tokenizer that splits words from symbols.
WORD_END = r"(\pL)([.,;:!?]+)(\s|$)"


class WordTokenizer:
    """Token ids of texts, encoding each distinct word once.

    For tokenizers that drop white space and never merge across it, so that
    the ids of a text are those of its words, one after the other.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids = pa.array([], pa.list_(pa.int32()))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands among the remembered ones, and whether it does."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def learn(self, words: pa.Array, hashes: np.ndarray) -> None:
        """Encode distinct words that aren't remembered yet."""
        parts = [self.ids]
        for begin in range(0, len(words), ENCODED_AT_ONCE):
            encoded = self.tokenizer.encode_batch_fast(words.slice(begin, ENCODED_AT_ONCE).to_pylist(), add_special_tokens=False)
            parts.append(pa.array([word.ids for word in encoded], pa.list_(pa.int32())))
        places = np.append(self.places, np.arange(len(self.ids), len(self.ids) + len(words)))
        hashes = np.append(self.hashes, hashes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places, self.ids = hashes[order], places[order], pa.concat_arrays(parts)

    def places_of(self, words: pa.Array) -> np.ndarray:
        """Where the ids of these distinct words are remembered; words are told apart by a 64-bit hash of their bytes."""
        hashes = np.concatenate([range_hashes(data + np.uint64(1), offsets[:-1], offsets[1:]) for _, _, data, offsets in text_chunks(words)])
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        new = ~self.find(hashes)[1]
        if new.any():
            self.learn(words.filter(pa.array(new)), hashes[new])
        return self.places[self.find(hashes)[0]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text ends in it; a null text is empty."""
        spaced = pc.replace_substring_regex(texts.cast(pa.string()).fill_null(""), WORD_END, r"\1 \2\3")
        split = pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        places = self.places_of(words.dictionary)
        by_word = self.ids.take(pa.array(places[words.indices.to_numpy()]))
        ends = np.append(0, np.cumsum(pc.list_value_length(by_word).to_numpy()))[np.cumsum(pc.list_value_length(split).to_numpy())]
        return by_word.flatten().to_numpy(), ends


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cut(ids: np.ndarray, ends: np.ndarray, longest: int, end_id: int) -> dict[str, np.ndarray]:
    """Close each document with ``end_id`` and cut it into pieces: document, piece, start, and where the piece ends in ``ids``."""
    ids, ends = np.insert(ids, ends, end_id).astype(np.int32), ends + np.arange(1, len(ends) + 1)
    sizes = np.diff(ends, prepend=0)
    pieces = -(-sizes // longest)
    document = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = piece * longest
    return {"ids": ids, "document": document, "piece": piece, "start": start, "ends": np.minimum(ends[document], (ends - sizes)[document] + start + longest)}


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, longest pieces first.

    Taking a piece of length s into a sequence with gap g changes the sum of
    squares by 2 (open[g - s] - open[g] + 1), or by 1 - 2 open[g] if it fills
    the gap; the smallest change wins, among equals the smallest gap.  A new
    sequence is begun only for a piece that fits in none: beginning one where
    that sum would be smaller still took 0.3% more sequences.
    """
    open_at, waiting = np.zeros(capacity + 1, np.int64), [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[at])
        fits = open_at[size:] > 0
        if fits.any():
            change = 2 * (open_at[: len(fits)] - open_at[size:] + 1)
            change[0] -= 1
            gap = int(np.where(fits, change, np.iinfo(np.int64).max).argmin()) + size
            chosen = waiting[gap].pop()
            open_at[gap] -= 1
        else:
            gap, chosen, used = capacity, used, used + 1
        sequence[at], offset[at] = chosen, capacity - gap
        if gap > size:
            waiting[gap - size].append(chosen)
            open_at[gap - size] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   longest: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Return one row per piece: (id, piece, start, length, ids, checksum, sequence_id, offset).

    ``start`` is the number of the document's tokens before the piece,
    ``checksum`` the CRC-32 of its ids as little-endian 32-bit numbers, and
    ``offset`` its place in the sequence, without gaps from 0.  Every document
    ends with ``end_id``, so null and empty texts are one token long.  Each row
    is a document of its own, also where ids are null or repeat; other columns
    are left out.  An empty table gives an empty result.
    """
    kind = dict(docs.dtypes)[id_column]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in (whole.slice(k, SPLIT_AT_ONCE) for whole in batches for k in range(0, whole.num_rows, SPLIT_AT_ONCE)):
            made = cut(*tokenizer.encode(batch.column(1)), longest, end_id)
            ids, ends = made["ids"], np.append(0, made["ends"])
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(made["document"])), pa.array(made["piece"].astype(np.int32)), pa.array(made["start"]),
                 pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)), pa.array(sums, pa.int64())],
                [id_column, "piece", "start", "length", "ids", "checksum"])

    def placed(group: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_row").combine_chunks()
        sequence, offset = place(rows.column("length").to_numpy(), longest)
        return pa.table({"_row": rows.column("_row"), "sequence_id": (sequence << 24) + group[0].as_py(), "offset": offset})

    shape = f"`{id_column}` {kind}, piece int, start bigint, length bigint, ids array<int>, checksum bigint"
    cut_up = stored(docs.select(id_column, text_column).mapInArrow(pieces, shape).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = cut_up.count() // GROUP_PIECES + 1
    places = (cut_up.select("_row", "length").groupBy(F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("group"))
              .applyInArrow(placed, "_row bigint, sequence_id bigint, offset bigint"))
    return cut_up.join(places, "_row").drop("_row")
