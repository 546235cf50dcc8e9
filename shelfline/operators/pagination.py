"""Listing pages in order: the repeated-page cut-off and listing completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.prices import variant_int
from shelfline.functions.urls import page_number, strip_query
from shelfline.operators import payloads


def drop_repeated_pages(pages: DataFrame, cards: DataFrame, scope: str = "listing") -> DataFrame:
    """Kept pages of each listing, cut at the first page whose first card appeared earlier.

    ``pages``: request_id, url, site, seq (one row per page).  ``cards``:
    request_id, position, url (card product URL).  A page is dropped when its
    first card's URL was on an earlier page in scope (its listing by page
    number, or with ``scope='site'`` every page of the shop stored earlier),
    or when an earlier page of its listing was dropped.  Other repeated cards
    stay.  Only per-listing and per-(scope, URL) minima are computed, so no
    page is ever compared with every other page.
    """
    pg = pages.select("request_id", "site", "seq", strip_query("url").alias("listing_url"),
                      page_number("url", ("p",)).alias("page"))
    c = cards.join(pg, "request_id")
    counts = cards.groupBy("request_id").agg(F.count(F.lit(1)).alias("cards"),
                                             F.min(F.struct("position", "url"))["url"].alias("first_url"))
    if scope == "site":
        order_key, group = "seq", ["site"]
    else:
        order_key, group = "page", ["site", "listing_url"]
    seen = c.groupBy(*group, F.col("url").alias("first_url")).agg(F.min(order_key).alias("first_at"))
    p = pg.join(counts, "request_id", "left")
    flagged = p.join(seen, group + ["first_url"], "left").withColumn(
        "repeated", F.coalesce(F.col("first_at") < F.col(order_key), F.lit(False)))
    cut = flagged.filter("repeated").groupBy("site", "listing_url").agg(F.min("page").alias("cut_page"))
    kept = flagged.join(cut, ["site", "listing_url"], "left").filter(
        F.col("cut_page").isNull() | (F.col("page") < F.col("cut_page")))
    return kept.select("request_id", "listing_url", F.col("page").cast("int"),
                       F.coalesce("cards", F.lit(0)).cast("int").alias("cards"), "site")


def listing_completeness(live: DataFrame) -> DataFrame:
    """Per counted listing: stated pages, captured page numbers, and the missing ones."""
    search = payloads.parse(live.filter(F.col("layout") == "search_json"), payloads.SEARCH_PAGE).filter(
        F.col("j.hits").isNotNull()).select(
        "site", F.col("j.canonical_url").alias("listing"), variant_int("j.search.page").alias("page"),
        variant_int("j.nbPages").alias("count"))
    feed = payloads.parse(live.filter(F.col("layout") == "feed_json"), payloads.FEED_PAGE).filter(
        F.col("j.data").isNotNull()).select(
        "site", strip_query("url").alias("listing"), variant_int("j.search.page").alias("page"),
        variant_int("j.pages").alias("count"))
    mixed = payloads.parse(live.filter(F.col("layout") == "mixed_listing"), payloads.MIXED_LISTING).filter(
        F.col("j.Products").isNotNull()).select(
        "site", strip_query("url").alias("listing"), variant_int("j.CurrentPage").alias("page"),
        variant_int("j.MaxPage").alias("count"))
    rows = search.unionByName(feed).unionByName(mixed)
    # pages whose page number or page count is unreadable are ignored
    rows = rows.filter(F.col("page").isNotNull() & F.col("count").isNotNull())
    per = rows.groupBy("site", "listing").agg(
        F.max("count").alias("pages_expected"),
        F.array_distinct(F.collect_list("page")).alias("captured"))
    expected = F.coalesce("pages_expected", F.lit(0))
    all_pages = F.when(expected >= 1, F.sequence(F.lit(1), expected)).otherwise(F.array().cast("array<int>"))
    return per.select("site", "listing", F.col("pages_expected").cast("int"),
                      F.size("captured").cast("int").alias("pages_captured"),
                      F.array_sort(F.array_except(all_pages, "captured")).alias("missing"))
