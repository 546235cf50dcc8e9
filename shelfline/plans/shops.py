"""One catalog job per shop layout.

Reading the pages of a shop gives :class:`ShopPages`: cards, menu links and
product details.  Its catalog job works on these rows alone: it splits off
rejects, keeps the first sighting of every product URL and, where the shop has
detail pages, joins them.  It returns a :class:`ShopCatalog`: products (one row
per ``(site, url)``) and the rejects beside them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import backticks, sanitize
from shelfline.functions.urls import absolutize, strip_query
from shelfline.operators import cards, listings, menus, pagination, specs
from shelfline.operators.caching import cached
from shelfline.operators.ordering import first_by, last_by
from shelfline.operators.rejects import split_rejects
from shelfline.sources.profiles import Inputs
from shelfline.sources.schemas import SHOP_PRODUCT_COLUMNS


class ShopCatalog(NamedTuple):
    products: DataFrame
    rejects: DataFrame


class ShopPages(NamedTuple):
    """What a shop's pages hold, each row with its page's ``request_id`` and ``seq``.

    A page is read on its own, so rows read earlier stay valid when more
    pages arrive.  Catalogs are made from these narrow rows alone.
    """
    cards: DataFrame                  # product cards; ``listing_url`` and ``detail_url`` where the shop has them
    links: DataFrame | None = None    # menu links: kind, url, category, sub_category, position
    details: DataFrame | None = None  # product pages by ``detail_url``, with their specs


def _project(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in SHOP_PRODUCT_COLUMNS]
    return df.select(*cols, *extra)


def _links(menu: DataFrame) -> DataFrame:
    """Menu rows of a shop whose menu links all lead to listings."""
    return menu.select("request_id", "seq", "position", F.lit("listing").alias("kind"), "url", "category", "sub_category")


def page_details(pages: DataFrame, folded: DataFrame) -> DataFrame:
    """Detail pages with their folded specs."""
    return pages.select("request_id", F.col("url").alias("detail_url"), "seq").join(folded, "request_id")


def newest_details(details: DataFrame) -> DataFrame:
    """The newest detail capture per requested URL."""
    return last_by(details, ["detail_url"], ["seq"]).select(
        "detail_url", F.col("request_id").alias("detail_request_id"), "specs", "specs_map")


# ---------------------------------------------------------------- search-API shop

def search_details(live: DataFrame) -> DataFrame:
    pages = cached(specs.product_pages(live).select("request_id", "url", "seq", "j"))  # parsed once for the pages and their pairs
    return page_details(pages, specs.collect_specs(pages, specs.spec_pairs_of(pages)))


def search_shop_details(live: DataFrame) -> DataFrame:
    return newest_details(search_details(live))


def read_search_json(live: DataFrame) -> ShopPages:
    return ShopPages(listings.products_from_search_hits(live), details=search_details(live))


def search_json_catalog(found: ShopPages, context: bool = True, persist: bool = False) -> ShopCatalog:
    """Full-mode catalog of the search-API shop: first sighting of every hit,
    joined to the specifications of its product detail capture."""
    kept, rejects = split_rejects(found.cards, "products_from_search_hits", persist=persist)
    first = first_by(kept, ["site", "url"], ["seq", "position"])
    return ShopCatalog(_project(first.join(newest_details(found.details), "detail_url")), rejects)


# ---------------------------------------------------------------- feed shop

def first_link_per_url(links: DataFrame, url: str = "url") -> DataFrame:
    """Menu links deduplicated by URL: the first by (menu seq, position) wins."""
    return first_by(links, [url], ["seq", "position"])


def listing_context(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Category context of the menu link whose URL equals the row's ``listing_url``."""
    ctx = first_link_per_url(links).select(F.col("url").alias("listing_url"), F.col("category").alias("_cat"),
                                           F.col("sub_category").alias("_sub"))
    return (rows.join(ctx, "listing_url", "left").withColumn("category", F.col("_cat"))
            .withColumn("sub_category", F.col("_sub")).drop("_cat", "_sub"))


def read_feed_json(live: DataFrame) -> ShopPages:
    entries = listings.products_from_feed(live).withColumn("listing_url", strip_query("page_url"))
    return ShopPages(entries, _links(menus.menu_from_json_tree(menus.json_from_script(live))))


def feed_json_catalog(found: ShopPages, context: bool = True, persist: bool = False) -> ShopCatalog:
    """Catalog of the feed shop: menu context from the script menu, products
    from every entry of every feed page, first sighting per product URL."""
    kept, rejects = split_rejects(found.cards, "products_from_feed", persist=persist)
    first = first_by(kept, ["site", "url"], ["seq", "position"])
    out = listing_context(first, found.links if context else found.links.limit(0))
    out = out.withColumn("category", backticks("category")).withColumn("sub_category", backticks("sub_category"))
    return ShopCatalog(_project(out), rejects)


# ---------------------------------------------------------------- data-attribute shop

def definition_details(mk: cards.Markup) -> DataFrame:
    pages = cards.spec_pages_definitions(mk)
    return page_details(pages, specs.collect_specs(pages, cards.spec_pairs_from_definitions(mk)))


def data_attrs_details(mk: cards.Markup) -> DataFrame:
    return newest_details(definition_details(mk))


def read_data_attrs(live: DataFrame) -> ShopPages:
    mk = cards.markup_of(live)
    return ShopPages(cards.products_from_data_attrs(mk).withColumn("detail_url", F.col("url")), details=definition_details(mk))


def data_attrs_catalog(found: ShopPages, context: bool = True, persist: bool = False) -> ShopCatalog:
    """Catalog of the data-attribute shop: card fields of every listing page,
    first sighting per product URL, joined to the product's spec page."""
    rows = found.cards.withColumn("sub_category", F.lit(None).cast("string"))
    kept, rejects = split_rejects(rows, "products_from_data_attrs", persist=persist)
    first = first_by(kept, ["site", "url"], ["seq", "position"])
    joined = first.join(newest_details(found.details), "detail_url")
    return ShopCatalog(_project(joined, ("source_id", "id_winner_unit", "title")), rejects)


# ---------------------------------------------------------------- microdata shop

def read_microdata(live: DataFrame) -> ShopPages:
    mk = cards.markup_of(live)
    rows = cards.products_from_microdata(mk).withColumn("listing_url", strip_query("found_on"))
    return ShopPages(rows, _links(menus.menu_from_nested_lists(mk)))


def microdata_catalog(found: ShopPages, context: bool = True, persist: bool = False) -> ShopCatalog:
    """Catalog of the microdata shop: menu tree context, products from every listing page's cards."""
    kept, rejects = split_rejects(found.cards, "products_from_microdata", persist=persist)
    first = first_by(kept, ["site", "url"], ["seq", "position"])
    out = listing_context(first, found.links if context else found.links.limit(0))
    out = out.withColumn("category", sanitize("category")).withColumn("sub_category", sanitize("sub_category"))
    return ShopCatalog(_project(out), rejects)


# ---------------------------------------------------------------- tracking-attribute shop

def tracking_kept_pages(mk: cards.Markup, scope: str = "listing") -> DataFrame:
    card_urls = cards.products_from_tracking_attrs(mk).select("request_id", "position", "url")
    return pagination.drop_repeated_pages(mk.pages.select("request_id", "url", "site", "seq"), card_urls, scope)


def read_tracking_attrs(live: DataFrame) -> ShopPages:
    mk = cards.tracking_markup(live)
    rows = cards.products_from_tracking_attrs(mk).withColumn("listing_url", strip_query("page_url"))
    return ShopPages(rows, _links(menus.menu_from_popups(mk)))


def tracking_catalog(found: ShopPages, context: bool = True, persist: bool = False) -> ShopCatalog:
    """Catalog of the tracking shop: popup menus, HTML and JSON-wrapped listings,
    listings cut at their first repeated page, products from card markup."""
    pages = found.cards.select("request_id", F.col("page_url").alias("url"), "site", "seq").distinct()
    kept_pages = pagination.drop_repeated_pages(pages, found.cards.select("request_id", "position", "url"))
    rows = found.cards.join(kept_pages.select("request_id"), "request_id", "left_semi")
    if context:
        rows = rows.join(found.links.select(F.col("url").alias("listing_url")), "listing_url", "left_semi")
    kept, rejects = split_rejects(rows, "products_from_tracking_attrs", persist=persist)
    first = first_by(kept, ["site", "url"], ["seq", "position"]).withColumn("found_on", F.col("listing_url"))
    out = listing_context(first, found.links if context else found.links.limit(0))
    out = out.withColumn("category", sanitize("category")).withColumn("sub_category", sanitize("sub_category"))
    return ShopCatalog(_project(out), rejects)


# ---------------------------------------------------------------- mixed-layout shop

MIXED_LISTINGS = ("listing_from_json", "listing_from_boxes", "listing_from_slides")


def mixed_menu_links(live: DataFrame) -> DataFrame:
    """Routed menu links made absolute: links to listings, and to products of families and sub-families."""
    cols = ["request_id", "seq", "position", "site", "kind", absolutize("routed", "base_url").alias("url")]
    listing = menus.routed_menu_links(live).filter(F.col("kind") == "listing")
    return listing.select(*cols).unionByName(menus.menu_product_links(live).select(*cols))


def mixed_cards(live: DataFrame, mk: cards.Markup) -> DataFrame:
    """All listing cards of the mixed shop (JSON, productbox and slides) with their operator."""
    cols = ["request_id", "position", "url", "image_url", "found_on", "price", "old_price", "discount",
            "site", "seq", "link", "raw_price"]
    parts = [
        listings.listing_from_json(live).select(*cols).withColumn("operator", F.lit("listing_from_json")),
        cards.listing_from_boxes(mk).select(*cols).withColumn("operator", F.lit("listing_from_boxes")),
        cards.listing_from_slides(mk).select(*cols).withColumn("operator", F.lit("listing_from_slides")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_mixed_listing(live: DataFrame) -> ShopPages:
    mk = cards.markup_of(live)
    rows = mixed_cards(live, mk).withColumn("listing_url", strip_query("found_on")).withColumn("detail_url", F.col("url"))
    folded = specs.collect_specs(cards.spec_list_pages(mk, "mixed_listing"), cards.spec_pairs_from_lists(mk, "mixed_listing"))
    details = cards.detail_from_breadcrumb_page(mk).join(folded.select("request_id", "specs"), "request_id", "left")
    return ShopPages(rows, mixed_menu_links(live), details.withColumn("detail_url", F.col("url")))


def mixed_catalog(found: ShopPages, context: bool = True, persist: bool = False) -> ShopCatalog:
    """Full-mode catalog of the mixed shop: routed JSON menu, three listing
    layouts, then every product's detail page with its spec list."""
    listed = found.cards
    if context:
        routed = found.links.filter("kind = 'listing'").select(F.col("url").alias("listing_url"))
        listed = listed.join(routed, "listing_url", "left_semi")
    parts = [split_rejects(listed.filter(F.col("operator") == op), op, rules=("no_url",), persist=persist) for op in MIXED_LISTINGS]
    cols = ["url", "image_url", "found_on", "seq", "position"]
    sightings = parts[0][0].select(*cols)
    for kept, _ in parts[1:]:
        sightings = sightings.unionByName(kept.select(*cols))
    if context:
        none = F.lit(None).cast("string")
        sightings = sightings.unionByName(found.links.filter("kind = 'product'").select(
            "url", none.alias("image_url"), none.alias("found_on"), "seq", "position"))
    first = first_by(sightings, ["url"], ["seq", "position"]).select(
        "url", F.col("image_url").alias("listing_image"), "found_on")
    parts.append(split_rejects(found.details.withColumn("position", F.lit(0)), "detail_from_breadcrumb_page",
                               rules=("bad_price", "no_name"), persist=persist))
    j = first.join(last_by(parts[-1][0], ["url"], ["seq"]), "url")
    image = F.when(F.col("listing_image").isNotNull() & (F.col("listing_image") != ""),
                   F.col("listing_image")).otherwise(F.col("image_url"))
    out = (j.withColumn("image_url", image)
           .withColumn("currency", F.lit("SAR"))
           .withColumn("specs", F.coalesce("specs", F.lit("{}"))))
    for c in ("name", "brand_name", "category", "sub_category", "specs"):
        out = out.withColumn(c, sanitize(c))
    rejects = parts[0][1]
    for _, more in parts[1:]:
        rejects = rejects.unionByName(more)
    return ShopCatalog(_project(out), rejects)


# ---------------------------------------------------------------- any shop

READERS = {"search_json": read_search_json, "feed_json": read_feed_json, "data_attrs": read_data_attrs,
           "microdata": read_microdata, "tracking_attrs": read_tracking_attrs, "mixed_listing": read_mixed_listing}
CATALOGS = {"search_json": search_json_catalog, "feed_json": feed_json_catalog, "data_attrs": data_attrs_catalog,
            "microdata": microdata_catalog, "tracking_attrs": tracking_catalog, "mixed_listing": mixed_catalog}


def shop_catalog(inputs: Inputs, layout: str, pages: DataFrame | None = None) -> ShopCatalog:
    """Catalog of the shops with this layout, or of the given listing pages alone, then without menu context."""
    found = READERS[layout](inputs.live_with_profile(layout))
    if pages is not None:
        found = found._replace(cards=found.cards.join(pages.select("request_id"), "request_id", "left_semi"))
    return CATALOGS[layout](found, pages is None, inputs.shared)


# ---------------------------------------------------------------- all card rows

# Output columns of each card extraction job.
CARD_JOB_COLUMNS = {
    "products_from_data_attrs": ["request_id", "position", "url", "ean", "name", "brand_name", "price", "old_price",
                                 "discount", "image_url", "source_id", "id_winner_unit", "title", "category",
                                 "currency"],
    "products_from_microdata": ["request_id", "position", "url", "ean", "name", "brand_name", "price", "old_price",
                                "discount", "image_url", "currency", "specs"],
    "products_from_tracking_attrs": ["request_id", "position", "url", "ean", "name", "brand_name", "price",
                                     "old_price", "discount", "image_url", "currency"],
    "products_from_feed": ["request_id", "position", "url", "ean", "name", "brand_name", "price", "old_price",
                           "discount", "image_url", "found_on", "specs", "currency"],
    "products_from_search_hits": ["request_id", "position", "url", "ean", "name", "brand_name", "price",
                                  "old_price", "discount", "image_url", "category", "sub_category", "found_on",
                                  "currency", "detail_url"],
    "listing_from_json": ["request_id", "position", "url", "image_url", "found_on", "price", "old_price", "discount"],
    "listing_from_boxes": ["request_id", "position", "url", "image_url", "found_on", "price", "old_price",
                           "discount"],
    "listing_from_slides": ["request_id", "position", "url", "image_url", "found_on", "price", "old_price",
                            "discount"],
}

UNION_COLUMNS = ["request_id", "position", "site", "operator", "url", "ean", "name", "brand_name", "category",
                 "sub_category", "price", "old_price", "currency", "discount", "image_url", "found_on", "specs",
                 "source_id", "id_winner_unit", "title", "detail_url"]


def card_frames(inputs: Inputs) -> dict[str, DataFrame]:
    """Rows of every card extraction job of the shops present, with site, seq and layout."""
    layouts = {p.layout for p in inputs.profiles.values()}
    out: dict[str, DataFrame] = {}
    if "data_attrs" in layouts:
        out["products_from_data_attrs"] = cards.products_from_data_attrs(
            cards.markup_of(inputs.live_with_profile("data_attrs")))
    if "microdata" in layouts:
        out["products_from_microdata"] = cards.products_from_microdata(
            cards.markup_of(inputs.live_with_profile("microdata")))
    if "tracking_attrs" in layouts:
        out["products_from_tracking_attrs"] = cards.products_from_tracking_attrs(
            cards.tracking_markup(inputs.live_with_profile("tracking_attrs")))
    if "feed_json" in layouts:
        out["products_from_feed"] = listings.products_from_feed(inputs.live_with_profile("feed_json"))
    if "search_json" in layouts:
        out["products_from_search_hits"] = listings.products_from_search_hits(inputs.live_with_profile("search_json"))
    if "mixed_listing" in layouts:
        live = inputs.live_with_profile("mixed_listing")
        mk = cards.markup_of(live)
        out["listing_from_json"] = listings.listing_from_json(live)
        out["listing_from_boxes"] = cards.listing_from_boxes(mk)
        out["listing_from_slides"] = cards.listing_from_slides(mk)
    return out


def union_sites(frames: dict[str, DataFrame], extra: tuple[str, ...] = ()) -> DataFrame:
    """All card rows in one table by column name, each with site and operator; duplicates kept."""
    parts = []
    for op, df in frames.items():
        cols = []
        own = CARD_JOB_COLUMNS[op]
        for c in UNION_COLUMNS:
            if c == "operator":
                cols.append(F.lit(op).alias(c))
            elif c == "site" or c in own:
                cols.append(F.col(c))
            else:
                typ = "decimal(18,2)" if c in ("price", "old_price") else ("int" if c == "position" else "string")
                cols.append(F.lit(None).cast(typ).alias(c))
        parts.append(df.select(*cols, *extra))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
