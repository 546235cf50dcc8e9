"""Rejects: unusable product rows are kept apart with the reason, never dropped silently.

Every item an extraction job reads ends up either kept or rejected.  The
first failing rule gives the reason: ``no_url``, then ``bad_price``, then
``no_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import utrim
from shelfline.operators.caching import cached

REJECT_COLUMNS = ["site", "request_id", "pos", "operator", "reason", "raw"]

ALL_RULES = ("no_url", "bad_price", "no_name")


def reject_reason(rules: Sequence[str] = ALL_RULES, url: str = "url", price: str = "price",
                  name: str = "name") -> Column:
    """The first failing rule's name, or null for a usable row."""
    checks = {
        "no_url": F.col(url).isNull() | (F.col(url) == ""),
        "bad_price": F.col(price).isNull(),
        "no_name": F.col(name).isNull() | (utrim(F.col(name)) == ""),
    }
    out = None
    for rule in ALL_RULES:
        if rule in rules:
            out = F.when(checks[rule], F.lit(rule)) if out is None else out.when(checks[rule], F.lit(rule))
    return out if out is not None else F.lit(None).cast("string")


def split_rejects(cards: DataFrame, operator: str, rules: Sequence[str] = ALL_RULES,
                  raw_price: str = "raw_price", persist: bool = False) -> tuple[DataFrame, DataFrame]:
    """(kept cards, rejects) of one extraction job's rows.

    ``rejects`` has site, request_id, pos, operator, reason and raw (the raw
    price text for ``bad_price``).  The two outputs are complementary filters
    of one tagged frame, so nothing can fall between them.
    """
    # both outputs are read from one tagged frame; with ``persist`` a job that
    # writes kept rows and rejects extracts the cards only once
    tagged = cards.withColumn("_reason", reject_reason(rules))
    if persist:
        tagged = cached(tagged)
    kept = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    raw = F.col(raw_price) if raw_price in cards.columns else F.lit(None).cast("string")
    pos = F.col("position") if "position" in cards.columns else F.lit(0)
    rejects = tagged.filter(F.col("_reason").isNotNull()).select(
        "site", "request_id", pos.cast("int").alias("pos"), F.lit(operator).alias("operator"),
        F.col("_reason").alias("reason"),
        F.when(F.col("_reason") == "bad_price", raw).alias("raw"))
    return kept, rejects


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected rows and distinct pages per (site, operator, reason)."""
    return rejects.groupBy("site", "operator", "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.countDistinct("request_id").alias("pages"))
