"""Shuffled training shards, by a two-pass external shuffle.

The first pass scatters records by seeded hashes into buckets that fit in
memory; the second shuffles each bucket (Fisher-Yates) and writes it.  A
record's shard depends on its id and the number of shards only, and one more
shard takes records from the others without moving any between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import small, stored

BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the highest seeded hash for this key."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.struct(F.xxhash64(F.lit(seed), key, k).alias("draw"), k.alias("shard")))
    return F.array_max(draws)["shard"]


def shuffle_bucket(key: tuple, bucket: pa.Table, seed: int) -> pa.Table:
    """The bucket's rows in a seeded random order, whatever order they came in."""
    bucket = bucket.sort_by("order")
    order = np.random.default_rng([seed, *(k.as_py() for k in key)]).permutation(len(bucket))
    return bucket.take(pa.array(order)).drop_columns(["order"]).append_column("at", pa.array(np.arange(len(bucket), dtype=np.int64)))


def shuffled_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", seed: int = 0,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return (shard, slot, record), stored in slot order within each bucket.

    ``record`` has all columns of the row and ``slot`` counts from 0 without
    gaps in each shard.  Equal texts spread over buckets by their ids; rows
    that repeat id and text share a bucket.  A null id is a key like any other.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 100)).first()[0] or 0
    buckets = int(size // (shards * bucket_bytes)) + 1
    order = F.xxhash64(F.lit(seed + 1), id_column, text_column)
    placed = docs.select(shard_of(F.col(id_column), shards, seed).alias("shard"), F.pmod(order, F.lit(buckets)).cast("int").alias("bucket"),
                         order.alias("order"), F.struct(*docs.columns).alias("record"))
    shape = f"shard int, bucket int, record {placed.schema['record'].dataType.simpleString()}, at bigint"
    written = stored(placed.groupBy("shard", "bucket").applyInArrow(lambda key, rows: shuffle_bucket(key, rows, seed), shape), "shards")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begin = (written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
             .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")))
    return written.join(small(stored(begin, "buckets")), ["shard", "bucket"]).select("shard", (F.col("begin") + F.col("at")).alias("slot"), "record")
