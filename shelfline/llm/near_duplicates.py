"""Near-duplicate documents by weighted MinHash (BagMinHash) over counted word shingles.

A document is a bag: its five-word shingles with their counts.  Each shingle
owns a Poisson process over the levels of its count.  The levels are grouped
in blocks of doubling length (1, 2, 3-4, 5-8, ...), a process runs per block,
and a point counts only in documents whose count reaches the point's level.
The first point in each of the signature's registers is then the same for two
bags with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.tables import small, stored
from shelfline.llm.words import by_bytes, mix, shingles, text_chunks, text_sums, words

#: Registers of a signature come in bands; documents that agree in a whole band are compared.
BANDS, BAND_REGISTERS = 20, 4
SIMILARITY = 0.8
#: Texts compared with as many others at once, in bytes; each text counts as some bytes more.
BLOCK_BYTES, TEXT_BYTES = 1 << 20, 2000
#: Shingles counted at once when two blocks of texts are compared.
SHINGLES_AT_ONCE = 2048

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(hashes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text index, 48-bit hash and count."""
    text = np.repeat(np.arange(len(begin) - 1, dtype=np.uint64), np.diff(begin))
    keys = np.sort((text << np.uint64(48)) | (hashes >> np.uint64(16)))
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    counts = np.diff(np.append(at, len(keys)))
    return (keys[at] >> np.uint64(48)).astype(np.int64), keys[at] & np.uint64((1 << 48) - 1), counts


def bag_minhash(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int,
                registers: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """Signatures (n_texts x registers) of bags; infinite where a text has no shingle.

    Points are drawn up to a time by which nearly every register has one; the
    few texts with a register left open are drawn again up to twice that time.
    """
    out = np.full((n_texts, registers), np.inf)
    total = np.bincount(text, count, n_texts)
    limit = (np.log(registers) + 4) / np.maximum(total, 1)
    levels = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64)
    entry = np.repeat(np.arange(len(text)), levels + 1)
    block = np.arange(len(entry)) - np.repeat(np.cumsum(levels + 1) - levels - 1, levels + 1)
    length = np.where(block > 0, 1 << np.maximum(block - 1, 0), 1)
    below = np.where(block > 0, length, 0)
    seed = mix(shingle[entry] + (block.astype(np.uint64) + np.uint64(1)) * _GOLDEN)
    open_texts = total > 0
    while open_texts.any():
        keep = np.flatnonzero(open_texts[text[entry]])
        flat = np.full(n_texts * registers, np.inf)
        owner, key, size, floor, most = text[entry][keep], seed[keep], length[keep], below[keep], count[entry][keep]
        time = np.zeros(len(keep))
        while len(owner):
            key = key + _GOLDEN
            drawn = mix(key)
            time = time - np.log1p((drawn >> np.uint64(11)) * -(2.0**-53)) / (registers * size)
            alive = time <= limit[owner]
            owner, key, size, floor, most, time = (x[alive] for x in (owner, key, size, floor, most, time))
            place = mix(drawn[alive] ^ _GOLDEN)
            level = floor + 1 + ((place >> np.uint64(32)) % size.astype(np.uint64)).astype(np.int64)
            hit = level <= most
            register = (place & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            np.minimum.at(flat, owner[hit] * registers + register[hit].astype(np.int64), time[hit])
        drawn = flat.reshape(n_texts, registers)
        out[open_texts] = drawn[open_texts]
        open_texts = open_texts & np.isinf(drawn).any(axis=1)
        limit = np.where(open_texts, limit * 2, limit)
    return out


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per text and band."""
    bits = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    keys = np.zeros(bits.shape[:2], np.uint64) + np.arange(1, bands + 1, dtype=np.uint64) * _GOLDEN
    for k in range(bits.shape[2]):
        keys = mix(keys ^ bits[:, :, k])
    return keys


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, data, offsets in text_chunks(batch.column(1)):
            for low in range(0, j - i, 1 << 15):
                part = slice(low, min(j - i, low + (1 << 15)) + 1)
                edges = offsets[part]
                found = words(data[edges[0] : edges[-1]], edges - edges[0])
                n = len(edges) - 1
                keys = band_keys(bag_minhash(*weighted_shingles(*shingles(found)), n))
                blank = np.diff(found.first) == 0
                sums = text_sums(found)
                keys = pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)),
                                                pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i + low, n), *(pa.array(s.view(np.int64), mask=blank) for s in sums), pa.array(np.diff(edges)), keys],
                    ["id", "sum_a", "sum_b", "bytes", "bands"])


def _overlap_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of the two texts of each row."""
    for whole in batches:
        for batch in by_bytes(whole, (2, 3)):
            sides = [bag_by_row(batch.column(k)) for k in (2, 3)]
            both = np.sort(np.concatenate([bag for bag, _ in sides]), order=("row", "key"))
            same = both[1:] == both[:-1]
            common = np.bincount(both["row"][1:][same], minlength=batch.num_rows)
            total = sides[0][1] + sides[1][1]
            share = common / np.maximum(total - common, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(share)], ["a", "b", "similarity"])


def bag_by_row(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of each text as distinct (row, key), where repeats of a shingle get keys of their own; and their number."""
    parts, sizes = [np.empty(0, [("row", np.int64), ("key", np.uint64)])], []
    for i, _, data, offsets in text_chunks(column):
        hashes, begin = shingles(words(data, offsets))
        row = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        order = np.lexsort((hashes, row))
        hashes = hashes[order]
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])])[: len(hashes)]
        at = np.arange(len(hashes))
        repeat = at - np.maximum.accumulate(np.where(new, at, 0))
        part = np.empty(len(hashes), parts[0].dtype)
        part["row"], part["key"] = row + i, mix(hashes + repeat.astype(np.uint64) * _GOLDEN)
        parts.append(part)
        sizes.append(np.diff(begin))
    return np.concatenate(parts), np.concatenate(sizes) if sizes else np.empty(0, np.int64)


def common_shingles(left: np.ndarray, right: np.ndarray, n_left: int, n_right: int) -> np.ndarray:
    """How many shingles each text of one bag table shares with each text of another (n_left x n_right)."""
    keys = np.intersect1d(left["key"], right["key"])
    sides = []
    for bag in (left, right):
        shared = np.sort(bag[np.isin(bag["key"], keys)], order="key")
        sides.append((shared["row"], np.searchsorted(keys, shared["key"])))
    total = np.zeros((n_left, n_right), np.float32)
    for low in range(0, len(keys), SHINGLES_AT_ONCE):
        high = min(low + SHINGLES_AT_ONCE, len(keys))
        holds = []
        for (row, at), n in zip(sides, total.shape):
            part = slice(*np.searchsorted(at, [low, high]))
            holds.append(np.zeros((n, high - low), np.float32))
            holds[-1][row[part], at[part] - low] = 1
        total += holds[0] @ holds[1].T
    return total


def linked_classes(rows: pa.Table, similarity: float) -> pa.Table:
    """Pairs of classes (a, b) with similar texts, one of them marked ``outside`` and the other not."""
    sides = [rows.filter(mask) for mask in (rows.column("outside"), pc.invert(rows.column("outside")))]
    classes = [side.column("component").combine_chunks() for side in sides]
    at = [np.empty(0, np.int64)] * 2
    if all(side.num_rows for side in sides):
        (left, size_left), (right, size_right) = (bag_by_row(side.column("text").combine_chunks()) for side in sides)
        common = common_shingles(left, right, len(size_left), len(size_right))
        at = np.nonzero(common / np.maximum(size_left[:, None] + size_right - common, 1) >= similarity)
    pairs = pa.table({"a": classes[0].take(pa.array(at[0])), "b": classes[1].take(pa.array(at[1]))})
    return pairs.filter(pc.not_equal(pairs["a"], pairs["b"])).group_by(["a", "b"]).aggregate([])


def links_across_classes(members: DataFrame, classes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between classes of documents that share a bucket.

    Each document outside a bucket's largest class is compared with all
    documents of the bucket, block by block.  Buckets of up to three documents
    are left out: comparing with the smallest and largest id covers them.
    """
    placed = members.select("bucket", "id", (F.col("bytes") + TEXT_BYTES).alias("weight")).join(small(classes), "id", "left").select(
        "bucket", "id", "weight", F.coalesce("component", "id").alias("component"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    order = F.struct("n", "component")
    split = (sizes.groupBy("bucket").agg(F.max_by("component", order).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("size"),
                                         F.sum("weight").alias("all"), F.max_by("weight", order).alias("inside"))
             .where("parts > 1 and size > 3")
             .select("bucket", "main", F.ceil((F.col("all") - F.col("inside")) / BLOCK_BYTES).cast("int").alias("out_blocks"),
                     F.ceil(F.col("all") / BLOCK_BYTES).cast("int").alias("blocks")))
    rows = stored(placed.join(small(stored(split, "split-buckets")), "bucket"), "open-members")

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    outside = rows.where("component <> main").select("id", "bucket", "component", F.lit(True).alias("outside"), block("out_blocks").alias("one"), each("blocks").alias("two"))
    everyone = rows.select("id", "bucket", "component", F.lit(False).alias("outside"), each("out_blocks").alias("one"), block("blocks").alias("two"))
    kind = dict(members.dtypes)["id"]
    return (texts.join(small(stored(outside.union(everyone), "blocks")), "id").select("bucket", "one", "two", "outside", "component", "text")
            .groupBy("bucket", "one", "two").applyInArrow(lambda part: linked_classes(part, similarity), f"a {kind}, b {kind}").distinct())


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose texts have at least this weighted Jaccard similarity."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts.join(small(stored(ids, "compared")), "id", "left_semi")
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return (both.select("a", "b", "text_a", "text_b")
            .mapInArrow(_overlap_batches, _pair_schema(pairs))
            .where(F.col("similarity") >= similarity).select("a", "b"))


def _pair_schema(pairs: DataFrame) -> str:
    kind = dict(pairs.dtypes)["a"]
    return f"a {kind}, b {kind}, similarity double"


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Return (id, class_id, kept) for every row of ``docs``.

    Documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least ``similarity``; ``class_id`` is the smallest
    id reachable by links and ``kept`` marks that document.  Texts of equal
    words count as copies and are compared once.  In each band's bucket every
    document is first compared with the smallest and the largest id; where
    that leaves a bucket in several classes, each document outside its largest
    class is compared with all others.  Only links between classes are listed.

    A null or word-free text is a class of its own, as is a row whose id is
    null (class_id null).  Repeated rows each get their class.  Other columns
    are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(docs.dtypes)["id"]
    signed = stored(docs.mapInArrow(_signature_batches, f"id {kind}, sum_a bigint, sum_b bigint, bytes bigint, bands array<bigint>"), "signatures")
    firsts = stored(signed.where("sum_a is not null and id is not null").groupBy("sum_a", "sum_b")
                    .agg(F.min("id").alias("id"), F.max("bytes").alias("bytes"), F.first("bands").alias("bands")), "first-copies")
    rows = firsts.select("id", "bytes", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    members = stored(rows.join(small(stored(shared, "buckets")), "bucket"), "members")
    ends = members.select("id", F.explode(F.array("low", "high")).alias("end")).where("id <> end")
    pairs = ends.select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")).distinct()
    links = stored(verified(stored(pairs, "pairs"), docs, similarity), "links")
    classes = stored(connected_components(links), "classes")
    found = stored(links_across_classes(members, classes, docs, similarity), "more-links")
    classes = stored(connected_components(links.union(found)), "classes")

    by_text = (firsts.select("sum_a", "sum_b", "id").join(small(classes), "id", "left")
               .select("sum_a", "sum_b", F.coalesce("component", "id").alias("class_id")))
    return (signed.select("id", "sum_a", "sum_b").join(by_text, ["sum_a", "sum_b"], "left")
            .select(F.col("id").alias(id_column),
                    F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("class_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class of near-equal texts, with all its columns.

    Rows are told apart by id and text, so a text stays when another row with
    its id is a copy, and copies without an id go.  Of rows that repeat both id
    and text one stays.
    """
    row = F.xxhash64(id_column, text_column)
    rows = docs.select(row.alias("_row"), F.col(text_column).alias("_text"))
    rows = stored(near_duplicates(rows, "_row", "_text", similarity), "row-classes")
    copies = stored(rows.where("not kept").select("_row").distinct(), "copies")
    repeats = small(stored(rows.where("kept").groupBy("_row").count().where("count > 1").select("_row"), "repeated-rows"))
    rest = docs.withColumn("_row", row).join(small(copies), "_row", "left_anti")
    once = rest.join(repeats, "_row", "left_semi").dropDuplicates(["_row"])
    return rest.join(repeats, "_row", "left_anti").union(once).select(docs.columns)
