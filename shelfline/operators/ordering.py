"""Order-dependent rules: first sighting per key, and similar per-key picks.

A product listed under several categories keeps its first listing's context.
"First" is defined by data, never by arrival: the page capture's ``seq`` and
the card's ``position`` on the page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq", "position")) -> DataFrame:
    """Keep the first row per ``keys`` in ``order`` (ascending, nulls last).

    ``row_number() == 1`` over a window lets Spark insert a partial group
    limit before the shuffle, so repeated sightings are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per ``keys`` in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
