"""Short codes for vectors: codebooks per part of the vector, trained by ball k-means.

Vectors are cut into equal parts, and each part is replaced by the number of
its nearest codebook entry.  An entry and the parts assigned to it form a ball.
Its radius says which other entries can be nearest for any of them, parts close
to the entry (the stable core) keep it without another look, and the rest falls
into rings around it, each with as many neighbour entries to compare as its
outer edge needs.  All distances are whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import small, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components become whole numbers of this many steps to one.
SCALE = 1024
#: Components beyond this many steps count as this many, so that squared distances stay exact in double precision.
LARGEST = 1 << 20
#: Neighbours that the outer edges of the rings take in.
RINGS = (0, 4, 16, 64)

#: Codebooks: parts x entries x components.
Codebooks = np.ndarray


def to_steps(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers of steps per component, as parts of equal length; zeros fill up the last part."""
    steps = np.clip(np.floor(vectors * float(SCALE)), -LARGEST, LARGEST)
    steps = np.pad(steps, ((0, 0), (0, -vectors.shape[1] % PARTS)))
    return steps.reshape(len(vectors), PARTS, steps.shape[1] // PARTS)


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each point; the first among equally near ones."""
    return ((entries**2).sum(axis=1) - 2 * points @ entries.T).argmin(axis=1)


def reassigned(points: np.ndarray, entries: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The nearest entry of each point, given the entry it had before the entries moved.

    An entry can only be as near as the point's own one, at distance d, if the
    two entries are at most 2d apart.  The balls are those of the given points.
    """
    codes, apart = codes.copy(), ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    reach = 4 * ((points - entries[codes]) ** 2).sum(axis=1)
    members = np.argsort(codes, kind="stable")
    bounds = np.searchsorted(codes[members], np.arange(len(entries) + 1))
    for entry in np.flatnonzero(np.diff(bounds)).tolist():
        ball = members[bounds[entry] : bounds[entry + 1]]
        neighbours = np.flatnonzero(apart[entry] <= reach[ball].max())
        neighbours = neighbours[neighbours != entry]
        neighbours = neighbours[np.argsort(apart[entry, neighbours], kind="stable")]
        rivals = np.searchsorted(apart[entry, neighbours], reach[ball], side="right")
        for inner, outer in zip(RINGS, (*RINGS[1:], len(entries)), strict=True):
            ring = ball[(rivals > inner) & (rivals <= outer)]
            if len(ring):
                candidates = np.sort(np.append(neighbours[:outer], entry))
                codes[ring] = candidates[nearest(points[ring], entries[candidates])]
    return codes


def assigned(steps: np.ndarray, books: Codebooks, codes: np.ndarray | None) -> np.ndarray:
    """Codes of all parts: from scratch, or from the codes before the last change of the codebooks."""
    return np.stack([nearest(steps[:, p], books[p]) if codes is None else reassigned(steps[:, p], books[p], codes[:, p]) for p in range(PARTS)], axis=1)


def errors(steps: np.ndarray, books: Codebooks, codes: np.ndarray) -> np.ndarray:
    return sum(((steps[:, p] - books[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(PARTS))


def matrix(column: pa.Array, *shape: int) -> np.ndarray:
    """Lists of equal length as rows of the given shape."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), *shape)


def lists(values: np.ndarray) -> pa.Array:
    flat = values.reshape(len(values), -1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]), pa.array(flat.ravel().astype(np.int32)))


def encode_equal_lengths(rows: DataFrame, length: int) -> tuple[DataFrame, Codebooks]:
    """Codes of (id, label, vector) rows whose vectors all have this length, and the codebooks they refer to."""
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).select("vector").collect()
    books = to_steps(np.array([r["vector"] for r in first], np.float64).reshape(len(first), length)).transpose(1, 0, 2)
    width = books.shape[2]
    shape = f"id {dict(rows.dtypes)['id']}, label {dict(rows.dtypes)['label']}, steps array<int>, codes array<int>, error bigint"

    def assign(table: DataFrame, books: Codebooks, begun: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                steps = matrix(batch.column("steps"), PARTS, width) if begun else to_steps(matrix(batch.column("vector"), length))
                codes = assigned(steps, books, matrix(batch.column("codes"), PARTS).astype(int) if begun else None)
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), lists(steps), lists(codes), pa.array(errors(steps, books, codes).astype(np.int64))],
                                                 ["id", "label", "steps", "codes", "error"])

        return stored(table.mapInArrow(run, shape), "vector-codes")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            steps, codes = matrix(batch.column("steps"), PARTS, width), matrix(batch.column("codes"), PARTS).astype(int)
            for p in range(PARTS):
                np.add.at(total[p], codes[:, p], steps[:, p].astype(np.int64))
                count[p] += np.bincount(codes[:, p], minlength=len(count[p]))
        part, entry = np.nonzero(count)
        held = np.column_stack([count[part, entry], total[part, entry]])
        ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * held.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.ListArray.from_arrays(ends, pa.array(held.ravel()))], ["part", "entry", "held"])

    table = assign(rows, books, begun=False)
    for _ in range(ROUNDS):
        held = table.select("steps", "codes").mapInArrow(sums, "part bigint, entry bigint, held array<bigint>")
        books = books.copy()
        for row in held.groupBy("part", "entry").agg(F.array(*[F.sum(F.col("held")[k]) for k in range(width + 1)]).alias("held")).collect():
            books[row["part"], row["entry"]] = np.array(row["held"][1:]) // row["held"][0]
        table = assign(table, books, begun=True)
    return table.drop("steps"), books


def vector_codes(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> tuple[DataFrame, dict[int, Codebooks]]:
    """Return one row per vector: (id, length, codes, error, label_error), and the codebooks by vector length.

    ``error`` is the squared distance to the entries that the codes stand for,
    ``label_error`` its sum over all rows with an equal label (null labels
    together).  Rows whose vector is null or holds null or non-finite
    components are left out.  Vectors of different lengths have codebooks of
    their own.  Codebooks start from the vectors with the smallest ids; rows
    that repeat an id count one by one, and null ids come last.  An empty table
    gives no rows and no codebooks.
    """
    rows = table.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
    lengths = sorted(r["n"] for r in rows.select(F.size("vector").alias("n")).distinct().collect())
    coded, books = rows.where("false").selectExpr("id", "label", "array(0) AS codes", "0L AS error", "0 AS length"), {}
    for length in lengths:
        codes, books[length] = encode_equal_lengths(rows.where(F.size("vector") == length), length)
        coded = codes.withColumn("length", F.lit(length)) if len(books) == 1 else coded.unionByName(codes.withColumn("length", F.lit(length)))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(small(stored(by_label, "label-errors")), F.col("label").eqNullSafe(F.col("_label")))
            .select(F.col("id").alias(id_column), "length", "codes", "error", "label_error")), books
