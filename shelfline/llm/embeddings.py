"""Near-duplicate vectors by Euclidean (p-stable) hashing and exact cosine checks.

Vectors of length one are projected on random directions, and the projections
are cut into steps; several of these steps make a bucket, in several tables.
The number of steps grows with the logarithm of the table, so buckets of
unrelated vectors stay small, and the number of tables follows from it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.tables import small, stored
from shelfline.llm.words import mix

COSINE = 0.95
STEP = 2.5
#: Share of linked pairs at the threshold itself that may share no bucket; closer pairs share one almost surely.
MISS = 0.001
#: Unrelated vectors that a bucket holds on average, at most.
BUCKET_ROWS = 200
#: Rows compared with as many others at once; larger buckets are compared block by block.
BLOCK_ROWS = 2000


def same_step(distance: float, step: float = STEP) -> float:
    """Probability that two points so far apart fall in the same step of a random projection."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_sizes(rows: int, cosine: float = COSINE, miss: float = MISS) -> tuple[int, int]:
    """Steps per bucket and number of tables for this many vectors."""
    steps = max(1, math.ceil(math.log(max(rows, 2) / BUCKET_ROWS) / -math.log(same_step(math.sqrt(2)))))
    return steps, math.ceil(math.log(miss) / math.log1p(-same_step(math.sqrt(2 - 2 * cosine)) ** steps))


def unit_vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def bucket_keys(vectors: np.ndarray, steps: int, tables: int, seed: int = 0) -> np.ndarray:
    """A 32-bit bucket key for each vector and table."""
    rng = np.random.default_rng(seed)
    cut = np.floor((vectors @ rng.standard_normal((vectors.shape[1], steps * tables)) + rng.uniform(0, STEP, steps * tables)) / STEP)
    cut, keys = cut.astype(np.int64).astype(np.uint64).reshape(len(vectors), tables, steps), np.zeros((len(vectors), tables), np.uint64)
    for k in range(steps):
        keys = mix(keys + cut[:, :, k] + np.uint64(k + 1))
    return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest row that each row reaches by the links a-b."""
    roots = np.arange(n)
    while True:
        low = np.minimum(roots[a], roots[b])
        new = roots.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def compare_blocks(key: tuple, rows: pa.Table, cosine: float) -> pa.Table:
    """Links between two blocks of a bucket (or inside one): per vector the weight linked to and a linked id to join components by.

    A pair that shares a bucket of an earlier table was counted there.
    """
    table, _, one, two = (k.as_py() for k in key)
    rows = rows.sort_by("id").combine_chunks()
    vectors = unit_vectors(rows.column("vector").combine_chunks())
    keys = np.array(rows.column("keys").combine_chunks().flatten()).reshape(len(rows), -1)[:, :table]
    ids, weight, block = rows.column("id"), rows.column("weight").to_numpy(), rows.column("block").to_numpy()
    left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
    a, b = np.nonzero(vectors[left] @ vectors[right].T >= cosine)
    a, b = left[a], right[b]
    if one == two:
        a, b = a[a < b], b[a < b]
    for k in range(table):
        new = keys[a, k] != keys[b, k]
        a, b = a[new], b[new]
    links = np.bincount(a, weight[b], len(rows)) + np.bincount(b, weight[a], len(rows))
    linked = np.flatnonzero(links)
    return pa.table({"id": ids.take(pa.array(linked)), "root": ids.take(pa.array(local_roots(len(rows), a, b)[linked])),
                     "links": pa.array(links[linked].astype(np.int64))})


def linked_vectors(distinct: DataFrame, cosine: float) -> DataFrame:
    """Links (id, root, links) between distinct vectors (vector, id, weight) of one length, in parts: see :func:`compare_blocks`."""
    steps, tables = table_sizes(distinct.count(), cosine)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = bucket_keys(unit_vectors(batch.column(0)), steps, tables)
                ends = pa.array(np.arange(0, keys.size + 1, tables, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], ["vector", "id", "weight", "keys"])

    kind = dict(distinct.dtypes)["id"]
    hashes = stored(distinct.mapInArrow(hashed, f"vector array<double>, id {kind}, weight bigint, keys array<int>"), "vector-hashes")
    sizes = (hashes.select(F.posexplode("keys").alias("table", "bucket")).groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
             .select("table", "bucket", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    placed = (hashes.select("*", F.posexplode("keys").alias("table", "bucket")).join(small(stored(sizes, "vector-buckets")), ["table", "bucket"])
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("one"), F.greatest("block", other).alias("two")))
    return stored(placed.select("table", "bucket", "id", "vector", "weight", "keys", "block", F.explode(pairs).alias("pair"))
                   .select("*", "pair.*").drop("pair").groupBy("table", "bucket", "one", "two")
                   .applyInArrow(lambda key, part: compare_blocks(key, part, cosine), f"id {kind}, root {kind}, links bigint"), "vector-links")


def near_duplicate_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Return (id, n_links, component_id, kept) for every row.

    Two vectors are linked when a bucket holds both and their cosine is at
    least ``cosine``.  ``n_links`` counts the other rows linked to a row,
    ``component_id`` is the smallest id reachable by links and ``kept`` marks
    the row with that id.  Equal vectors are compared once and counted in
    full.  Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, and vectors of different lengths don't link
    with each other.  Repeated ids count as rows of their own in ``n_links``; a
    null id is never a component.
    """
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    good = F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    distinct = stored(rows.where(good & F.col("id").isNotNull()).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")), "vectors")
    lengths = sorted(r["n"] for r in distinct.select(F.size("vector").alias("n")).distinct().collect()) or [0]
    found = reduce(DataFrame.union, [linked_vectors(distinct.where(F.size("vector") == n), cosine) for n in lengths])
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_vector = (distinct.join(links, "id", "left").join(classes, "id", "left")
                 .select(F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    return (rows.join(by_vector, (F.col("vector") == F.col("_vector")) & F.col("id").isNotNull(), "left")
            .select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
