"""Jobs over the stored catalog table and its companions.

The stored table is append-only (earlier runs never checked duplicates), so
these jobs compact it, find URL collisions, work out which images are still
missing or broken, and apply price updates.  There is no UPDATE on Parquet:
a refresh is a join that produces a new snapshot.

Hot keys: one deal URL can carry a large share of all price updates.  The
latest update per URL is picked with a top-1 window, which Spark limits
per map partition before the shuffle, so the hot key reaches the reducer as
one row per input partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.prices import normalize_price, price_text
from shelfline.operators.ordering import last_by
from shelfline.sources.schemas import STORED_COLUMNS

DEFAULT_AS_OF = dt.datetime(2026, 12, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def as_of_literal(as_of: dt.datetime | str | None = None) -> Column:
    """A timestamp literal for the run time of a job (UTC)."""
    value = as_of or DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


def dedupe_stored_products(stored: DataFrame) -> DataFrame:
    """One row per (site, url) as exact text: the latest insert_date, ties by larger row_id."""
    return last_by(stored, ["site", "url"], ["insert_date", "row_id"]).select(*STORED_COLUMNS)


def url_collisions_ci(stored: DataFrame) -> DataFrame:
    """Groups of stored URLs that differ as text but are equal lower-cased without trailing spaces."""
    key = F.regexp_replace(F.lower("url"), " +$", "")
    grouped = stored.withColumn("url_key", key).groupBy("site", "url_key").agg(
        F.array_sort(F.collect_set("url")).alias("urls"), F.count(F.lit(1)).alias("row_count"))
    return grouped.filter(F.size("urls") >= 2)


def missing_images(stored: DataFrame, image_store: DataFrame) -> DataFrame:
    """Image paths that stored products claim but the image store lacks.

    The earliest claimant (insert_date, then row_id) gives site, image_url
    and row_id; ``claims`` counts the distinct image URLs claiming the path.
    """
    claims = stored.filter((F.col("image_url") != "") & (F.col("image_path") != "")).select(
        F.col("image_path").alias("path"), "site", "image_url", "row_id", "insert_date")
    missing = claims.join(image_store.select("path"), "path", "left_anti")
    first = F.min_by(F.struct("site", "image_url", "row_id"), F.struct("insert_date", "row_id"))
    return missing.groupBy("path").agg(first.alias("c"), F.countDistinct("image_url").alias("claims")).select(
        "path", "c.site", "c.image_url", "c.row_id", "claims")


def broken_images(image_store: DataFrame, stored: DataFrame, min_bytes: int = 1024) -> DataFrame:
    """Stored image files that are empty, too small to be images, or referenced by no product."""
    referenced = stored.select(F.col("image_path").alias("path")).distinct().withColumn("_ref", F.lit(True))
    files = image_store.join(referenced, "path", "left")
    reason = (F.when(F.col("length") == 0, F.lit("empty"))
              .when(F.col("length") < min_bytes, F.lit("too_small"))
              .when(F.col("_ref").isNull(), F.lit("orphan")))
    return files.select("path", F.get(F.split("path", "/"), F.lit(1)).alias("site"), "length",
                        reason.alias("reason")).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- price updates

def resolve_update_urls(updates: DataFrame, shops: DataFrame) -> DataFrame:
    """Identical repeated updates once; relative URLs made absolute with the shop's base_url."""
    base = shops.select("site", "base_url")
    once = updates.dropDuplicates(["update_id"])
    url = F.when(F.col("url").startswith("/"), F.concat("base_url", F.expr("substr(url, 2)"))).otherwise(F.col("url"))
    return once.join(base, "site", "left").withColumn("url", url).drop("base_url")


def latest_updates(resolved: DataFrame) -> DataFrame:
    """Per (site, url) the applicable update with the largest seq (ties: larger update_id)."""
    parsed = (resolved.withColumn("new_price", normalize_price("price"))
              .withColumn("new_old", normalize_price("old_price"))
              .filter(F.col("new_price").isNotNull()))
    return last_by(parsed, ["site", "url"], ["seq", "update_id"])


def apply_updates(stored: DataFrame, winners: DataFrame, as_of: Column | str) -> DataFrame:
    """Overwrite price, old_price and discount of every stored row whose (site, url) has a winner.

    ``winners``: site, url, new_price and new_old (decimals), discount (text).
    ``as_of`` is the new update_date of changed rows: a timestamp column, or
    the name of a column of ``winners`` (each winner's own time).
    """
    when = F.col(as_of) if isinstance(as_of, str) else F.lit(None).cast("timestamp")
    w = winners.select("site", "url", price_text("new_price").alias("u_price"),
                       price_text("new_old").alias("u_old"),
                       F.coalesce("discount", F.lit("")).alias("u_discount"),
                       when.alias("_when"), F.lit(True).alias("_matched"))
    as_of = F.col("_when") if isinstance(as_of, str) else as_of
    j = stored.join(w, ["site", "url"], "left")
    matched = F.col("_matched").isNotNull()
    changed = matched & (~F.col("price").eqNullSafe(F.col("u_price")) | ~F.col("old_price").eqNullSafe(F.col("u_old"))
                         | ~F.col("discount").eqNullSafe(F.col("u_discount")))
    out = (j.withColumn("_changed", changed)
           .withColumn("price", F.when(matched, F.col("u_price")).otherwise(F.col("price")))
           .withColumn("old_price", F.when(matched, F.col("u_old")).otherwise(F.col("old_price")))
           .withColumn("discount", F.when(matched, F.col("u_discount")).otherwise(F.col("discount")))
           .withColumn("update_date", F.when(F.col("_changed"), as_of).otherwise(F.col("update_date"))))
    return out.select(*STORED_COLUMNS)


def refresh_prices(stored: DataFrame, updates: DataFrame, shops: DataFrame, as_of=None) -> DataFrame:
    """The stored catalog with the latest valid update per URL applied (one row per stored row)."""
    winners = latest_updates(resolve_update_urls(updates, shops))
    return apply_updates(stored, winners, as_of_literal(as_of))


def unmatched_price_updates(updates: DataFrame, stored: DataFrame, shops: DataFrame) -> DataFrame:
    """Updates the refresh cannot apply: 'bad_price', else 'unknown_url'."""
    resolved = resolve_update_urls(updates, shops)
    keys = stored.select("site", "url").distinct().withColumn("_known", F.lit(True))
    j = resolved.join(keys, ["site", "url"], "left")
    reason = (F.when(normalize_price("price").isNull(), F.lit("bad_price"))
              .when(F.col("_known").isNull(), F.lit("unknown_url")))
    return j.select("update_id", "site", "url", reason.alias("reason")).filter(F.col("reason").isNotNull())


def normalize_update_prices(updates: DataFrame, grouping: bool = False) -> DataFrame:
    once = updates.dropDuplicates(["update_id"])
    return once.select("update_id", F.col("price").alias("price_raw"),
                       normalize_price("price", grouping).alias("price"),
                       normalize_price("old_price", grouping).alias("old_price"))


def pick_price_tokens(updates: DataFrame) -> DataFrame:
    """Thousands-aware prices; an old price equal to the price is blanked."""
    once = updates.dropDuplicates(["update_id"])
    price = normalize_price("price", grouping=True)
    old = normalize_price("old_price", grouping=True)
    return once.select("update_id", price.alias("price"),
                       F.when(~old.eqNullSafe(price), old).alias("old_price"))


def price_changes(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Stored rows whose price, old price or discount text a refresh changes, before and after."""
    before = stored.select("row_id", "site", "url", F.col("price").alias("price_before"),
                           F.col("old_price").alias("old_price_before"), F.col("discount").alias("discount_before"))
    after = refreshed.select("row_id", F.col("price").alias("price_after"),
                             F.col("old_price").alias("old_price_after"), F.col("discount").alias("discount_after"))
    j = before.join(after, "row_id")
    changed = (~F.col("price_before").eqNullSafe(F.col("price_after"))
               | ~F.col("old_price_before").eqNullSafe(F.col("old_price_after"))
               | ~F.col("discount_before").eqNullSafe(F.col("discount_after")))
    return j.filter(changed).select("row_id", "site", "url", "price_before", "price_after", "old_price_before",
                                    "old_price_after", "discount_before", "discount_after")
