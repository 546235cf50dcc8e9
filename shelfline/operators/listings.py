"""Card extraction from JSON listing pages: one row per hit, entry or product.

Each function takes live captures joined to their shop profile (columns
``base_url``, ``api_url``, ``cdn_url``) and returns card rows keyed by
``(request_id, position)``, repeats included.  Deduplication, rejects and
detail joins happen later, in the shop plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.prices import json_price
from shelfline.functions.text import backticks, strip_bare_tags
from shelfline.functions.urls import absolutize
from shelfline.operators import payloads
from shelfline.sources.schemas import MONEY


# ---------------------------------------------------------------- search-API shop

def search_pages(live: DataFrame) -> DataFrame:
    """Search pages: live captures whose body is a JSON object with a ``hits`` array."""
    parsed = payloads.parse(live.filter(payloads.may_hold("hits")), payloads.SEARCH_PAGE)
    return parsed.filter(F.col("j.hits").isNotNull())


def sale_prices(list_price: Column, sale_price: Column) -> tuple[Column, Column, Column]:
    """(price, old_price, discount) from a list price and a sale price.

    A sale price that is neither null nor 0 becomes the price and the list
    price becomes the old price; the discount is the integer part, truncated
    toward zero, of ``(list - sale) * 100 / list`` in double precision, plus
    '%'.  A list price of 0 gives no discount.
    """
    on_sale = sale_price.isNotNull() & (sale_price != 0)
    lst, sale = list_price.cast("double"), sale_price.cast("double")
    pct = F.when(lst != 0, ((lst - sale) * F.lit(100.0) / lst).cast("int"))
    discount = F.when(on_sale & pct.isNotNull(), F.concat(pct.cast("string"), F.lit("%")))
    price = F.when(on_sale, sale_price).otherwise(list_price).cast(MONEY)
    old = F.when(on_sale, list_price).cast(MONEY)
    return price, old, discount


def breadcrumb_split(crumbs: Column) -> tuple[Column, Column]:
    """First crumb and, with two or more crumbs, the last one."""
    category = F.try_element_at(crumbs, F.lit(1))
    sub = F.when(F.size(crumbs) >= 2, F.element_at(crumbs, -1))
    return category, sub


CARRIED = ("fetched_at",)


def _carried(df: DataFrame) -> list[str]:
    """Optional page columns passed through to card rows when present (event time for streams)."""
    return [c for c in CARRIED if c in df.columns]


def search_hits(live: DataFrame) -> DataFrame:
    """Raw hits of search pages with list and sale prices parsed (one row per hit)."""
    pages = search_pages(live)
    hits = pages.select(
        "request_id", "site", "seq", "url", "base_url", "api_url", "cdn_url", *_carried(pages),
        F.col("j.canonical_url").alias("canonical_url"),
        F.transform("j.breadcrumbs", lambda b: b["name"]).alias("crumbs"),
        F.posexplode("j.hits").alias("position", "hit"))
    return (hits
            .withColumn("list_price", json_price("hit.price"))
            .withColumn("sale_price", json_price("hit.sale_price")))


def products_from_search_hits(live: DataFrame) -> DataFrame:
    """Product rows of the search-API shop's hits, with each product's detail request URL."""
    hits = search_hits(live)
    price, old, discount = sale_prices(F.col("list_price"), F.col("sale_price"))
    category, sub = breadcrumb_split(F.col("crumbs"))
    sku = F.col("hit.sku")
    return hits.select(
        "request_id", "position",
        F.concat("base_url", "hit.url", F.lit("/"), sku, F.lit("/p/")).alias("url"),
        sku.alias("ean"),
        backticks("hit.name").alias("name"),
        backticks("hit.brand").alias("brand_name"),
        price.alias("price"), old.alias("old_price"), discount.alias("discount"),
        F.concat("cdn_url", F.lit("/"), "hit.image_key", F.lit(".webp")).alias("image_url"),
        backticks(category).alias("category"), backticks(sub).alias("sub_category"),
        F.concat("base_url", "canonical_url").alias("found_on"),
        F.lit("SAR").alias("currency"),
        F.concat("api_url", F.lit("/product/"), sku, F.lit("?shippingCountryCode=SA")).alias("detail_url"),
        "site", "seq",
        F.col("hit.price").try_cast("string").alias("raw_price"),
        *_carried(hits),
    )


def apply_sale_prices(live: DataFrame) -> DataFrame:
    """Sale-price rule on every hit: request_id, position, price, old_price, discount."""
    hits = search_hits(live)
    price, old, discount = sale_prices(F.col("list_price"), F.col("sale_price"))
    return hits.select("request_id", "position", price.alias("price"), old.alias("old_price"),
                       discount.alias("discount"))


# ---------------------------------------------------------------- feed shop

def feed_pages(live: DataFrame) -> DataFrame:
    """Feed pages: live JSON captures with a ``data`` array."""
    parsed = payloads.parse(live.filter(payloads.may_hold("data")), payloads.FEED_PAGE)
    return parsed.filter(F.col("j.data").isNotNull())


FEED_PREFIX = "/api/feed/v2/u"


def feed_entries(live: DataFrame) -> DataFrame:
    pages = feed_pages(live)
    return pages.select("request_id", "site", "seq", "url", "base_url", "cdn_url", *_carried(pages),
                        F.posexplode("j.data").alias("position", "e"))


def highlights_text(col: Column) -> Column:
    """Highlight lines joined by newlines ('' for a null or empty array; null lines skipped)."""
    return F.coalesce(F.array_join(col, "\n"), F.lit(""))


def products_from_feed(live: DataFrame) -> DataFrame:
    """Product rows of the feed shop's ``data[]`` entries."""
    e = feed_entries(live)
    return e.select(
        "request_id", "position",
        F.concat("base_url", "e.link").alias("url"),
        F.col("e.sku").alias("ean"),
        backticks("e.name").alias("name"),
        backticks("e.brand.name").alias("brand_name"),
        json_price("e.price").alias("price"),
        json_price("e.offerPrice").alias("old_price"),
        F.col("e.discount").alias("discount"),
        F.concat("cdn_url", F.lit("/product/"), "e.imageKey", F.lit("/1-product.jpg")).alias("image_url"),
        F.replace(F.col("url"), F.lit(FEED_PREFIX), F.lit("")).alias("found_on"),
        backticks(highlights_text(F.col("e.highlights"))).alias("specs"),
        F.lit("SAR").alias("currency"),
        "site", "seq",
        F.col("e.price").try_cast("string").alias("raw_price"),
        F.col("url").alias("page_url"),
        *_carried(e),
    )


def specs_from_highlights(live: DataFrame) -> DataFrame:
    e = feed_entries(live)
    return e.select("request_id", "position", F.col("e.sku").alias("sku"),
                    highlights_text(F.col("e.highlights")).alias("specs"))


# ---------------------------------------------------------------- mixed shop, JSON listings

def mixed_json_pages(live: DataFrame) -> DataFrame:
    parsed = payloads.parse(live.filter(payloads.may_hold("Products")), payloads.MIXED_LISTING)
    return parsed.filter(F.col("j.Products").isNotNull())


def listing_from_json(live: DataFrame) -> DataFrame:
    """Cards of the mixed shop's JSON listings, with both full-mode and refresh-mode fields."""
    pages = mixed_json_pages(live)
    p = pages.select("request_id", "site", "seq", "url", "base_url", *_carried(pages),
                     F.posexplode("j.Products").alias("position", "p"))
    discount = strip_bare_tags("p.SavingPercent")
    return p.select(
        "request_id", "position",
        absolutize("p.GtmProductFriendlyUrl", "base_url").alias("url"),
        F.col("p.ImageUrl").alias("image_url"),
        F.col("url").alias("found_on"),
        json_price("p.activeprice").alias("price"),
        json_price("p.ProductPrice").alias("old_price"),
        F.when(discount != "", discount).alias("discount"),
        "site", "seq",
        F.col("p.GtmProductFriendlyUrl").alias("link"),
        F.col("p.activeprice").try_cast("string").alias("raw_price"),
        F.col("p.SavingPercent").alias("raw_discount"),
        *_carried(p),
    )


# ---------------------------------------------------------------- URL templates

def build_urls(live: DataFrame) -> DataFrame:
    """Product, image, listing-page and detail URLs of the two JSON shops."""
    search = products_from_search_hits(live.filter(F.col("layout") == "search_json")).select(
        "request_id", "position", "site", "url", "image_url", "found_on", "detail_url")
    feed = products_from_feed(live.filter(F.col("layout") == "feed_json")).select(
        "request_id", "position", "site", "url", "image_url", "found_on",
        F.lit(None).cast("string").alias("detail_url"))
    return search.unionByName(feed)
