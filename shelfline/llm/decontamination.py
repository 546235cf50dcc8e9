"""Benchmark decontamination: find test items inside documents by exact word windows.

Built-in Spark functions only.  A window is ``window`` consecutive words of a
benchmark item (all its words if it has fewer).  Window hashes of the
documents meet a broadcast hash table of the benchmark's windows, and each hit
is verified word by word before it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import stored, text_key

#: What stands between words: ASCII characters other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: Windows broadcast at once, about 50 MB; a larger benchmark is matched in several passes.
PASS_WINDOWS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_list(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), BETWEEN), "")


def word_count(text: Column) -> Column:
    """The size of ``word_list``, without making the words."""
    parts = F.split(F.coalesce(text, F.lit("")), BETWEEN)
    return let(parts, lambda p: F.size(p) - (p[0] == "").cast("int") - ((F.size(p) > 1) & (F.element_at(p, -1) == "")).cast("int")).cast("bigint")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def window_keys(words: Column, length: int) -> Column:
    """A hash for the window of ``length`` words at each place, of its first, middle and last word."""
    return let(words, lambda all_words: F.transform(all_words, lambda word, i: F.xxhash64(
        word, F.get(all_words, i + length // 2), F.get(all_words, i + (length - 1)))))


def benchmark_windows(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """Distinct windows (length, hash, words) with the ids of the items that hold them, as text."""
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), word_list(F.col(text_column)).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    places = items.select("item", "length", "words", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("i"))
    return (places.select("item", "length", F.slice("words", F.col("i"), F.col("length")).alias("window"))
            .groupBy("length", "window").agg(F.array_sort(F.collect_set("item")).alias("items"))
            .withColumn("hash", F.xxhash64(F.col("window")[0], F.get("window", F.expr("length div 2")), F.get("window", F.col("length") - 1))))


def covered(ranges: Column) -> Column:
    """Words covered by ranges (start, length), which may overlap."""
    state = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("n"))

    def step(seen: Column, r: Column) -> Column:
        end = r["start"] + r["length"]
        return F.struct(F.greatest(seen["upto"], end).alias("upto"),
                        (seen["n"] + F.greatest(end - F.greatest(seen["upto"], r["start"]), F.lit(0))).alias("n"))

    return F.aggregate(F.array_sort(ranges), state, step, lambda seen: seen["n"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_id_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Return (id, text_key, ranges, items) for each document that holds a benchmark window.

    ``ranges`` has the word ranges (start from 0, length) of all occurrences
    and ``items`` the sorted ids of the items they belong to, as text.  Items
    without words or without an id hit nothing or are not named, respectively.
    """
    keys = stored(benchmark_windows(benchmark, item_id_column, item_text_column, window), "benchmark-windows")
    lengths = [r[0] for r in keys.select("length").distinct().collect()]  # at most ``window`` values
    passes = -(-keys.count() // PASS_WINDOWS)
    docs = docs.select(F.col(id_column).alias("id"), text_key(text_column).alias("text_key"), word_list(F.col(text_column)).alias("words"))
    hits = None
    for length in lengths:
        placed = docs.withColumn("at", window_keys(F.col("words"), length))
        for k in range(passes):
            part = keys.where((F.col("length") == length) & (F.pmod("hash", F.lit(passes)) == k))
            found = (placed.select("id", "text_key", "words", F.posexplode_outer("at").alias("start", "hash"))
                     .join(F.broadcast(part), "hash").where(F.slice("words", F.col("start") + 1, length) == F.col("window"))
                     .select("id", "text_key", F.struct("start", "length").alias("range"), "items"))
            hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = docs.select("id", "text_key", F.struct(F.lit(0).alias("start"), F.lit(0).alias("length")).alias("range"),
                           F.array(F.lit("")).alias("items")).where(F.lit(False))
    return hits.groupBy("id", "text_key").agg(
        F.collect_set("range").alias("ranges"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row per document: (id, n_words, n_hit, ranges, items).

    ``n_hit`` counts words inside any occurrence of a benchmark window.  A null
    text has no words.  Repeated rows each get a row; other columns are ignored.
    """
    hits = benchmark_hits(docs, benchmark, id_column, text_column, **options)
    counted = docs.select(F.col(id_column).alias("id"), text_key(text_column).alias("text_key"),
                          word_count(F.col(text_column)).alias("n_words"))
    same = counted["id"].eqNullSafe(hits["id"]) & (counted["text_key"] == hits["text_key"])
    return counted.join(hits, same, "left").select(
        counted["id"].alias(id_column), "n_words", F.coalesce(covered(F.col("ranges")), F.lit(0).cast("bigint")).alias("n_hit"),
        "ranges", F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark window."""
    hits = benchmark_hits(docs, benchmark, id_column, text_column, **options).select("id", "text_key")
    hits = hits.toDF("_hit_id", "_hit_text")
    return docs.join(hits, docs[id_column].eqNullSafe(F.col("_hit_id")) & (F.xxhash64(docs[text_column]) == F.col("_hit_text")), "left_anti")
