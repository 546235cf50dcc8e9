"""The link graph between captured pages, and walks over it.

Every live capture leads to the requests its shop's jobs derive from it:
menu links, next pages, product detail requests and card images.  A request
is identified like a capture (hash of site, locale, method, URL and body);
GET links inherit the page's locale, images have none.

Walks are iterated joins over the links between captured pages: each step
joins only the current frontier, drops pages already visited (anti join) and
writes the visited set to the session's checkpoint folder, which cuts the
lineage and lets a lost executor resume from the last step.  The loop ends when
no new page is found or at ``max_depth``.  Requests that were never captured
have no links of their own, so one join at the end adds them.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.urls import absolutize
from shelfline.operators import cards, links, listings, menus
from shelfline.plans import shops
from shelfline.sinks.snapshots import new_version_path, snapshot, write_snapshot
from shelfline.sources.captures import request_id
from shelfline.sources.profiles import Inputs
from shelfline.sources.schemas import SHOP_PRODUCT_COLUMNS

EDGE_COLUMNS = ["parent_request_id", "request_id", "site", "url"]


def _get_edges(parents: DataFrame, children: DataFrame, url: str | None = "url", image: str | None = None) -> DataFrame:
    """GET requests from ``children`` (parent_request_id, url) with the parent's locale.

    The column ``image`` holds a second URL, requested without a locale.
    """
    j = children.join(parents.select(F.col("request_id").alias("parent_request_id"), "site", "locale"),
                      "parent_request_id")
    targets = [F.struct(F.col("locale"), F.col(url).alias("url"))] if url else []
    if image:
        targets.append(F.struct(F.lit(None).cast("string").alias("locale"), F.col(image).alias("url")))
    j = j.select("parent_request_id", "site", F.explode(F.array(*targets)).alias("to")).filter(F.col("to.url") != "")
    rid = request_id(F.col("site"), F.col("to.locale"), F.lit("GET"), F.col("to.url"), F.lit(None).cast("string"))
    return j.select("parent_request_id", rid.alias("request_id"), "site", F.col("to.url").alias("url"))


def _card_edges(live: DataFrame, rows: DataFrame, detail: str | None) -> DataFrame:
    """Requests for the cards' images and, where the shop has them, product pages."""
    cols = ["image_url", detail] if detail else ["image_url"]
    return _get_edges(live, rows.select(F.col("request_id").alias("parent_request_id"), *cols), detail, "image_url")


def edges(inputs: Inputs) -> DataFrame:
    """(parent_request_id, request_id, site, url) of every request derived from a live capture; some rows repeat."""
    layouts = {p.layout for p in inputs.profiles.values()}
    parts: list[DataFrame] = []
    if "search_json" in layouts:
        live = inputs.live_with_profile("search_json")
        sec = menus.section_links(live).select(F.col("request_id").alias("parent_request_id"), "url")
        parts.append(_get_edges(live, sec))
        body = links.next_page_by_body(live).select(*EDGE_COLUMNS)
        parts.append(body)
        hits = listings.products_from_search_hits(live)
        parts.append(_card_edges(live, hits, "detail_url"))
    if "feed_json" in layouts:
        live = inputs.live_with_profile("feed_json")
        menu = menus.menu_from_json_tree(menus.json_from_script(live)).select(
            F.col("request_id").alias("parent_request_id"), "url")
        parts.append(_get_edges(live, menu))
        nxt = links.next_page_by_counter(live).select(F.col("request_id").alias("parent_request_id"),
                                                      F.col("next_url").alias("url"))
        parts.append(_get_edges(live, nxt))
        parts.append(_card_edges(live, listings.products_from_feed(live), None))
    if "data_attrs" in layouts:
        live = inputs.live_with_profile("data_attrs")
        mk = cards.markup_of(live)
        ext = links.extract_links(mk).select("parent_request_id", "url")
        parts.append(_get_edges(live, ext))
        nxt = links.next_page_by_link(mk, "data_attrs").select(F.col("request_id").alias("parent_request_id"),
                                                               F.col("next_url").alias("url"))
        parts.append(_get_edges(live, nxt))
        parts.append(_card_edges(live, cards.products_from_data_attrs(mk), "url"))
    if "microdata" in layouts:
        live = inputs.live_with_profile("microdata")
        mk = cards.markup_of(live)
        menu = menus.menu_from_nested_lists(mk).select(F.col("request_id").alias("parent_request_id"), "url")
        parts.append(_get_edges(live, menu))
        nxt = links.next_page_by_link(mk, "microdata").select(F.col("request_id").alias("parent_request_id"),
                                                              F.col("next_url").alias("url"))
        parts.append(_get_edges(live, nxt))
        parts.append(_card_edges(live, cards.products_from_microdata(mk), None))
    if "tracking_attrs" in layouts:
        live = inputs.live_with_profile("tracking_attrs")
        mk = cards.tracking_markup(live)
        menu = menus.menu_from_popups(mk).select(F.col("request_id").alias("parent_request_id"), "url")
        parts.append(_get_edges(live, menu))
        kept = shops.tracking_kept_pages(mk).join(inputs.shops_of("tracking_attrs").select("site", "page_size"),
                                                  "site")
        nxt = links.next_page_by_fill(kept).select(F.col("request_id").alias("parent_request_id"),
                                                   F.col("next_url").alias("url"))
        parts.append(_get_edges(live, nxt))
        parts.append(_card_edges(live, cards.products_from_tracking_attrs(mk), "url"))
    if "mixed_listing" in layouts:
        live = inputs.live_with_profile("mixed_listing")
        mk = cards.markup_of(live)
        menu = shops.mixed_menu_links(live).select(F.col("request_id").alias("parent_request_id"), "url")
        parts.append(_get_edges(live, menu))
        for nxt in (links.next_page_by_counter(live), links.next_page_by_link(mk, "mixed_listing")):
            parts.append(_get_edges(live, nxt.select(F.col("request_id").alias("parent_request_id"),
                                                     F.col("next_url").alias("url"))))
        parts.append(_card_edges(live, shops.mixed_cards(live, mk), "url"))
    out = parts[0].select(*EDGE_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*EDGE_COLUMNS))
    return out


def reachable_pages(inputs: Inputs, max_depth: int = 10) -> DataFrame:
    """Every request reachable from the roots, once, with its shortest depth and whether it was captured.

    Roots (depth 0) are live captures whose referer is their shop's base URL.
    Only captured requests have out-edges; uncaptured ones are returned as a
    table an outside fetcher can work from.
    """
    spark = inputs.spark
    live = inputs.live_with_profile()
    edge = edges(inputs)
    edge = spark.read.schema(edge.schema).parquet(write_snapshot(edge, new_version_path(spark, "link_edges")))
    captured = live.select("request_id").distinct()
    roots = live.filter(F.col("referer") == F.col("base_url")).select("request_id", "site", "url").dropDuplicates(["request_id"])
    base = new_version_path(spark, "reachable")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(write_snapshot(rows, f"{base}/{name}"))

    # most requests lead nowhere; only links between captured pages are walked
    inner = stored(edge.select("parent_request_id", "request_id").join(captured, "request_id", "left_semi").distinct(), "links")
    frontier = stored(roots.select("request_id", F.lit(0).alias("depth")), "pages/step=0")
    for depth in range(1, max_depth):
        visited = spark.read.schema(frontier.schema).parquet(f"{base}/pages")
        reached = inner.join(frontier.select(F.col("request_id").alias("parent_request_id")), "parent_request_id", "left_semi")
        new = reached.select("request_id").distinct().join(visited, "request_id", "left_anti")
        frontier = stored(new.select("request_id", F.lit(depth).alias("depth")), f"pages/step={depth}")
        if frontier.isEmpty():
            break
    pages = spark.read.schema(frontier.schema).parquet(f"{base}/pages")
    found = (edge.join(pages.select(F.col("request_id").alias("parent_request_id"), (F.col("depth") + 1).alias("depth")), "parent_request_id")
             .filter(F.col("depth") <= max_depth).select("request_id", "site", "url", "depth"))
    first = found.unionByName(roots.withColumn("depth", F.lit(0))).groupBy("request_id").agg(F.min(F.struct("depth", "site", "url")).alias("r"))
    return snapshot(spark, first.join(captured.withColumn("_cap", F.lit(True)), "request_id", "left")
                    .select("request_id", "r.site", "r.url", "r.depth", F.coalesce("_cap", F.lit(False)).alias("captured")), "reachable_pages")


# ---------------------------------------------------------------- single listings

def next_edges(inputs: Inputs, layout: str) -> DataFrame:
    """(parent_request_id, request_id) from each listing page to its next-page request, by the shop's rule."""
    live = inputs.live_with_profile(layout)
    if layout == "search_json":
        return links.next_page_by_body(live).select("parent_request_id", "request_id")
    if layout in ("feed_json",):
        nxt = links.next_page_by_counter(live)
    elif layout in ("data_attrs", "microdata"):
        nxt = links.next_page_by_link(cards.markup_of(live), layout)
    elif layout == "tracking_attrs":
        mk = cards.tracking_markup(live)
        kept = shops.tracking_kept_pages(mk).join(inputs.shops_of(layout).select("site", "page_size"), "site")
        nxt = links.next_page_by_fill(kept)
    else:
        nxt = links.next_page_by_counter(live).unionByName(
            links.next_page_by_link(cards.markup_of(live), "mixed_listing"))
    pairs = nxt.select(F.col("request_id").alias("parent_request_id"), F.col("next_url").alias("url"))
    return _get_edges(live, pairs).select("parent_request_id", "request_id")


def follow(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Every id that ``starts`` (id) reaches over ``links`` (parent, child), the starts included.

    The links are doubled after each step, so the number of steps grows with
    the logarithm of the longest path.
    """
    spark = starts.sparkSession
    base = new_version_path(spark, "followed")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(write_snapshot(rows, f"{base}/{name}"))

    links, new = stored(links.distinct(), "links=0"), stored(starts.distinct(), "ids/step=0")
    for step in itertools.count(1):
        seen = spark.read.schema(new.schema).parquet(f"{base}/ids")
        reached = seen.join(links, seen["id"] == F.col("parent")).select(F.col("child").alias("id")).distinct()
        new = stored(reached.join(seen, "id", "left_anti"), f"ids/step={step}")
        if new.isEmpty():
            return seen
        after = links.select(F.col("parent").alias("child"), F.col("child").alias("end"))
        links = stored(links.join(after, "child").select("parent", F.col("end").alias("child")).distinct(), f"links={step}")


def follow_listings(inputs: Inputs, layouts: list[str], starts: DataFrame) -> DataFrame:
    """Captured pages reached from the start pages by following next-page requests, each once.

    ``starts``: (site, url) of listing URLs; their live captures are the first pages.
    """
    live = inputs.live_with_profile(*layouts)
    first = live.join(starts.select("site", "url"), ["site", "url"], "left_semi").select(F.col("request_id").alias("id"))
    links = reduce(DataFrame.unionByName, [next_edges(inputs, layout) for layout in layouts]).join(live.select("request_id"), "request_id", "left_semi")
    return follow(first, links.select(F.col("parent_request_id").alias("parent"), F.col("request_id").alias("child"))).select(F.col("id").alias("request_id"))


def listing_starts(inputs: Inputs, layout: str) -> DataFrame:
    """(site, url) of every listing URL the shop's menus name (the first page of each listing)."""
    live = inputs.live_with_profile(layout)
    if layout == "search_json":
        rows = menus.section_links(live).select("request_id", "url")
    elif layout == "feed_json":
        rows = menus.menu_from_json_tree(menus.json_from_script(live)).select("request_id", "url")
    elif layout == "data_attrs":
        rows = links.extract_links(cards.markup_of(live)).select(F.col("parent_request_id").alias("request_id"), "url")
    elif layout == "microdata":
        rows = menus.menu_from_nested_lists(cards.markup_of(live)).select("request_id", "url")
    elif layout == "tracking_attrs":
        rows = menus.menu_from_popups(cards.tracking_markup(live)).select("request_id", "url")
    else:
        rows = menus.routed_menu_links(live).filter(F.col("kind") == "listing").select(
            "request_id", absolutize("routed", "base_url").alias("url"))
    return rows.join(live.select("request_id", "site"), "request_id").select("site", "url").distinct()


def listing_runs(inputs: Inputs, layout: str, starts: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Products of the listings starting at ``starts`` and all their following pages, without menu context."""
    if pages is None:
        pages = follow_listings(inputs, [layout], starts)
    cat = shops.shop_catalog(inputs, layout, pages)
    return cat.products.select(*SHOP_PRODUCT_COLUMNS)


def single_listing_run(inputs: Inputs, site: str, listing_url: str) -> DataFrame:
    """Products of one listing URL and all its following pages (no menu discovery)."""
    layout = inputs.profiles[site].layout
    starts = inputs.spark.createDataFrame([(site, listing_url)], "site string, url string")
    return listing_runs(inputs, layout, starts).filter(F.col("site") == site)
