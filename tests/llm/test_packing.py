"""Packed sequences against the tokenizer library, and against the fewest sequences possible."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfline.llm import packing


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark):
    texts = ["Hello,  world!\nIt's 42...", None, "", " \t\n", "word " * 200, "x" * 3000, "Ünïcodé é   中文,。 ?!. a,b ;", "same text.", "same text.",
             "<|endoftext|> a<|endoftext|>.", "İstanbul, ΣΑΣ. \x1c\x85 \r\nnaïve? (yes)."]
    rows = [(k // 2 if k < 4 else k, text, "extra") for k, text in enumerate(texts)] + [(None, "no id.", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    got = packing.pack_documents(docs, tokenizer_path(), longest=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        expected += [(str(doc_id), k // 64, k, ids[k : k + 64]) for k in range(0, len(ids), 64)]
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["ids"]) for r in got) == sorted(expected)
    assert all(r["length"] == len(r["ids"]) and r["checksum"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in got)
    sequences = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64


def test_words_are_remembered_with_their_own_ids():
    words = ["same", "", "\u241e", "Ünïcodé", "x.y", "\u0301e", *(f"w{k}" for k in range(2500))]
    tokenizer, known = Tokenizer.from_file(tokenizer_path()), packing.WordTokenizer(tokenizer_path())
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    for some in (slice(0, 3), slice(1, None), slice(None)):  # the second and third time partly remembered
        places = known.places_of(pa.array(words[some]))
        assert known.ids.take(places).to_pylist() == expected[some]
    assert len(known.ids) == len(words)


def test_few_sequences():
    lengths = np.minimum(np.random.default_rng(1).lognormal(6.5, 1, 5000).astype(int) + 1, 4096)
    sequence, offset = packing.place(lengths, 4096)
    assert sequence.max() + 1 <= -(-lengths.sum() // 4096) + 2
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 4096 and (np.bincount(sequence, weights=offset * 0 + lengths) == filled).all()
    order = np.lexsort([offset, sequence])
    begins = np.diff(sequence[order], prepend=-1) != 0
    assert (np.where(begins, 0, np.roll(offset[order] + lengths[order], 1)) == offset[order]).all()


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).count() == 0
