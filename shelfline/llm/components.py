"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Map each id of ``links`` (a, b) to the smallest id it is connected to: (id, component).

    Every round points the neighbours of each id to its smallest neighbour,
    which shrinks long chains fast; rounds go on until nothing changes.  A
    neighbourhood is only ever reduced to its minimum and joined back, so an
    id with very many links stays spread over tasks.  Null ids are ignored.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        edges = (joined.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(members.select("component", "component").distinct())
