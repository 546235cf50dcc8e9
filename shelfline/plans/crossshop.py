"""Jobs that look across shops: listing context, first sightings, field
derivations, spec inventories and page classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import first_word, sanitize, spec_key, strip_bare_tags, tracked_brand, tracked_id
from shelfline.functions.urls import absolutize, page_number, strip_query
from shelfline.operators import cards, listings, markup, menus, payloads, specs
from shelfline.operators.markup import Sel
from shelfline.operators.ordering import first_by
from shelfline.plans import shops
from shelfline.sources.profiles import Inputs

MENU_LAYOUTS = ("tracking_attrs", "microdata", "feed_json", "mixed_listing")


# ---------------------------------------------------------------- listing context

def menu_links(inputs: Inputs) -> DataFrame:
    """All menu links with context: (site, url, category, sub_category, seq, position, request_id)."""
    layouts = {p.layout for p in inputs.profiles.values()}
    parts = []
    if "tracking_attrs" in layouts:
        live = inputs.live_with_profile("tracking_attrs")
        parts.append(menus.menu_from_popups(cards.markup_of(live)).join(
            live.select("request_id", "site"), "request_id"))
    if "microdata" in layouts:
        live = inputs.live_with_profile("microdata")
        parts.append(menus.menu_from_nested_lists(cards.markup_of(live)).join(
            live.select("request_id", "site"), "request_id"))
    if "feed_json" in layouts:
        live = inputs.live_with_profile("feed_json")
        parts.append(menus.menu_from_json_tree(menus.json_from_script(live)).join(
            live.select("request_id", "site"), "request_id"))
    if "mixed_listing" in layouts:
        live = inputs.live_with_profile("mixed_listing")
        routed = menus.routed_menu_links(live).filter(F.col("kind") == "listing")
        parts.append(routed.select("request_id", "seq", "position", "site",
                                   absolutize("routed", "base_url").alias("url"),
                                   F.lit(None).cast("string").alias("category"),
                                   F.lit(None).cast("string").alias("sub_category")))
    cols = ["request_id", "seq", "position", "site", "url", "category", "sub_category"]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out


def attach_context(inputs: Inputs) -> DataFrame:
    """Listing context of every live capture named by a menu link (inner join)."""
    links = first_by(menu_links(inputs), ["site", "url"], ["seq", "position"]).select(
        "site", F.col("url").alias("listing_url"), "category", "sub_category")
    live = inputs.live(*MENU_LAYOUTS).select("request_id", "site", "url")
    pages = live.withColumn("listing_url", strip_query("url"))
    return pages.join(links, ["site", "listing_url"]).select(
        "request_id", "site", "listing_url", "category", "sub_category",
        page_number("url").cast("int").alias("page"))


def first_seen(inputs: Inputs) -> DataFrame:
    """First sighting of every product URL across all card rows, with menu context."""
    rows = shops.union_sites(shops.card_frames(inputs), extra=("seq",)).filter(F.col("url").isNotNull())
    ctx = attach_context(inputs).select("request_id", F.col("category").alias("ctx_category"),
                                        F.col("sub_category").alias("ctx_sub"))
    first = first_by(rows.select("site", "url", "request_id", "position", "seq"), ["site", "url"],
                     ["seq", "position"])
    return first.join(ctx, "request_id", "left").select(
        "site", "url", "request_id", "position", F.col("ctx_category").alias("category"),
        F.col("ctx_sub").alias("sub_category"))


# ---------------------------------------------------------------- field rules

TEXT_FIELDS = ("name", "brand_name", "category", "sub_category", "specs")


def sanitize_text(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Apostrophes to backticks and trimmed text, except for the data-attribute shop."""
    j = rows.join(layouts, "site", "left")
    keep = F.col("layout") == "data_attrs"
    cols = [F.when(keep, F.col(c)).otherwise(sanitize(c)).alias(c) for c in TEXT_FIELDS]
    return j.select("request_id", "position", "operator", "site", *cols)


def derive_brands(inputs: Inputs) -> DataFrame:
    micro = cards.products_from_microdata(cards.markup_of(inputs.live_with_profile("microdata"))).select(
        "request_id", "position", F.lit("name").alias("source"), first_word("raw_name").alias("brand_name"))
    mk_mixed = cards.markup_of(inputs.live_with_profile("mixed_listing"))
    detail = cards.detail_from_breadcrumb_page(mk_mixed).select(
        "request_id", F.lit(0).alias("position"), F.lit("name").alias("source"), first_word("name").alias("brand_name"))
    track = cards.products_from_tracking_attrs(cards.tracking_markup(inputs.live_with_profile("tracking_attrs"))).select(
        "request_id", "position", F.lit("tracking").alias("source"), tracked_brand("onclick").alias("brand_name"))
    return micro.unionByName(detail).unionByName(track)


def derive_identifiers(inputs: Inputs) -> DataFrame:
    track = cards.products_from_tracking_attrs(cards.tracking_markup(inputs.live_with_profile("tracking_attrs"))).select(
        "request_id", "position", F.lit("tracking").alias("source"), tracked_id("onclick").alias("ean"))
    mk_mixed = cards.markup_of(inputs.live_with_profile("mixed_listing"))
    detail = cards.detail_from_breadcrumb_page(mk_mixed).select(
        "request_id", F.lit(0).alias("position"), F.lit("model").alias("source"), "ean")
    return track.unionByName(detail)


def clean_discount_labels(inputs: Inputs) -> DataFrame:
    live = inputs.live_with_profile("mixed_listing")
    js = listings.listing_from_json(live).select("request_id", "position", F.col("raw_discount").alias("raw"))
    badges = cards.tracking_badges(cards.tracking_markup(inputs.live_with_profile("tracking_attrs"))).filter(
        F.col("badge_inner").isNotNull()).select("request_id", "position", F.col("badge_inner").alias("raw"))
    rows = js.unionByName(badges)
    return rows.select("request_id", "position", "raw", strip_bare_tags("raw").alias("discount"))


def distinct_products_estimate(rows: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct product URLs per shop (HyperLogLog++, about 0.5% error)."""
    return rows.filter(F.col("url").isNotNull()).groupBy("site").agg(
        F.approx_count_distinct("url", rsd).cast("double").alias("estimate"))


# ---------------------------------------------------------------- page kinds and breadcrumbs

def classify_payloads(inputs: Inputs) -> DataFrame:
    """Layout label of every live capture of the search and mixed shops."""
    live = inputs.live_with_profile("search_json", "mixed_listing")
    obj = payloads.json_object("body")
    keys = F.map_keys(obj.try_cast("map<string,variant>"))
    typ = F.try_variant_get(obj, "$.type", "string")
    hits_array = F.schema_of_variant(F.try_variant_get(obj, "$.hits", "variant")).startswith("ARRAY")
    search = (F.when(typ == "static", F.lit("static")).when(hits_array, F.lit("search"))
              .when(F.array_contains(keys, "product"), F.lit("detail")).otherwise(F.lit("other")))
    mixed_json = (F.when(F.array_contains(keys, "Products"), F.lit("json_listing"))
                  .when(F.array_contains(keys, "Categories"), F.lit("menu")).otherwise(F.lit("other")))
    pages = markup.html_pages(live.filter(F.col("layout") == "mixed_listing"))
    el = markup.html_elements(pages)
    flags = el.groupBy("request_id").agg(
        F.max(Sel(class_is="productbox").predicate().cast("int")).alias("box"),
        F.max((F.col("tag") == "page-viewer").cast("int")).alias("viewer"),
        F.max((Sel(id="FullSpec").predicate() | Sel(classes=("modelno",)).predicate()).cast("int")).alias("detail"))
    html = (F.when(F.col("box") == 1, F.lit("box_listing")).when(F.col("viewer") == 1, F.lit("viewer_listing"))
            .when(F.col("detail") == 1, F.lit("detail")).otherwise(F.lit("other")))
    j = live.select("request_id", "site", "layout", "content", "body", obj.alias("obj")).join(flags, "request_id", "left")
    label = (F.when(F.col("content").isNotNull(), F.lit("image"))
             .when(F.col("obj").isNotNull() & (F.col("layout") == "search_json"), search)
             .when(F.col("obj").isNotNull(), mixed_json)
             .when((F.col("layout") == "mixed_listing") & markup.is_html("body"), html)
             .otherwise(F.lit("other")))
    return j.select("request_id", "site", label.alias("label"))


def split_breadcrumbs(inputs: Inputs) -> DataFrame:
    search = listings.search_pages(inputs.live_with_profile("search_json")).select(
        "request_id", F.lit("first_last").alias("style"),
        F.coalesce(F.transform("j.breadcrumbs", lambda b: b["name"]), F.array().cast("array<string>")).alias("crumbs"))
    category, sub = listings.breadcrumb_split(F.col("crumbs"))
    search = search.select("request_id", "style", "crumbs", category.alias("category"), sub.alias("sub_category"))
    detail = cards.detail_from_breadcrumb_page(cards.markup_of(inputs.live_with_profile("mixed_listing")))
    cat2, sub2 = cards.split_second_rest(F.col("crumbs"))
    detail = detail.select("request_id", F.lit("second_rest").alias("style"), "crumbs", cat2.alias("category"),
                           sub2.alias("sub_category"))
    return search.unionByName(detail)


def cumulative_paths(inputs: Inputs) -> DataFrame:
    tree = menus.menu_from_json_tree(menus.json_from_script(inputs.live_with_profile("feed_json"))).withColumn(
        "group_key", F.col("i") * 1_000_000 + F.col("j"))
    nested = menus.menu_from_nested_lists(cards.markup_of(inputs.live_with_profile("microdata")))
    cols = ["request_id", "position", "url", "group_key", "group_title", "leaf_title"]
    leaves = tree.select(*cols).unionByName(nested.select(*cols))
    return menus.cumulative_paths(leaves)


# ---------------------------------------------------------------- specifications

def spec_sources(inputs: Inputs) -> list[tuple[DataFrame, DataFrame]]:
    """(detail pages, pairs) of every spec layout; pages carry site."""
    out = []
    layouts = {p.layout for p in inputs.profiles.values()}
    if "data_attrs" in layouts:
        mk = cards.markup_of(inputs.live_with_profile("data_attrs"))
        out.append((cards.spec_pages_definitions(mk), cards.spec_pairs_from_definitions(mk)))
    for layout in ("mixed_listing", "tracking_attrs"):
        if layout in layouts:
            mk = cards.markup_of(inputs.live_with_profile(layout))
            out.append((cards.spec_list_pages(mk, layout), cards.spec_pairs_from_lists(mk, layout)))
    if "search_json" in layouts:
        live = inputs.live_with_profile("search_json")
        out.append((specs.product_pages(live).select("request_id", "site", "url", "seq"),
                    specs.spec_pairs_from_json(live)))
    return out


def collect_specs(inputs: Inputs) -> DataFrame:
    parts = [specs.collect_specs(pages, pairs.select(*specs.PAIR_COLUMNS)) for pages, pairs in spec_sources(inputs)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spec_key_counts(inputs: Inputs) -> DataFrame:
    parts = [pairs.select(*specs.PAIR_COLUMNS).join(pages.select("request_id", "site"), "request_id")
             for pages, pairs in spec_sources(inputs)]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    norm = specs.normalized_pairs(allp)
    return norm.groupBy("site", "key").agg(F.countDistinct("request_id").alias("pages"),
                                           F.count(F.lit(1)).alias("pairs"))


def spec_entries(specs_col: str = "specs"):
    """Normalized (key, value) entries of a specs JSON text (empty for non-JSON text)."""
    m = F.from_json(F.col(specs_col), "map<string,string>")
    return F.transform(F.coalesce(F.map_entries(m), F.array()), lambda e: F.struct(spec_key(e["key"]).alias("key"),
                                                                              e["value"].alias("value")))


def top_spec_keys(rows: DataFrame, max_columns: int = 500) -> list[str]:
    """The most frequent normalized spec keys (at most ``max_columns``, a bounded driver-side list)."""
    keys = (rows.select(F.explode(spec_entries()).alias("e")).select(F.col("e.key").alias("key"))
            .filter(F.col("key") != "").groupBy("key").count()
            .orderBy(F.col("count").desc(), F.col("key")).limit(max_columns))
    return [r["key"] for r in keys.collect()]


def widen_specs(rows: DataFrame, keys: list[str] | None = None, max_columns: int = 500) -> DataFrame:
    """One ``specs_<key>`` column per normalized spec key (the last duplicate wins).

    The most frequent keys get columns; all other pairs stay in the map ``other_specs``.
    """
    keys = (keys if keys is not None else top_spec_keys(rows, max_columns))[:max_columns]
    parsed = rows.withColumn("_entries", spec_entries())
    last = F.filter("_entries", lambda e, i: ~F.exists(F.slice("_entries", i + 2, F.size("_entries")), lambda o: o["key"] == e["key"]))
    parsed = parsed.withColumn("_specs", F.map_from_entries(last))
    known = F.array(*map(F.lit, keys)).cast("array<string>")
    return parsed.select(*rows.columns, *(F.try_element_at("_specs", F.lit(k)).alias(f"specs_{k}") for k in keys),
                         F.map_filter("_specs", lambda k, v: ~F.array_contains(known, k)).alias("other_specs"))


def attach_details(inputs: Inputs, how: str = "inner") -> DataFrame:
    """Listing rows with the specs of their detail page (search hits and data-attribute cards)."""
    search_live = inputs.live_with_profile("search_json")
    hits = listings.products_from_search_hits(search_live).select(
        "request_id", "position", "site", "url", F.col("detail_url").alias("detail_key"))
    s_details = shops.search_shop_details(search_live)
    mk = cards.markup_of(inputs.live_with_profile("data_attrs"))
    attrs = cards.products_from_data_attrs(mk).select("request_id", "position", "site", "url",
                                                      F.col("url").alias("detail_key"))
    d_details = shops.data_attrs_details(mk)
    parts = []
    for rows, det in ((hits, s_details), (attrs, d_details)):
        d = det.select(F.col("detail_url").alias("detail_key"), "detail_request_id", "specs")
        parts.append(rows.join(d, "detail_key", how).select("request_id", "position", "site", "url",
                                                            "detail_request_id", "specs"))
    return parts[0].unionByName(parts[1])


def unseen_links(inputs: Inputs) -> DataFrame:
    """First sighting of every raw product link text of the mixed shop."""
    live = inputs.live_with_profile("mixed_listing")
    mk = cards.markup_of(live)
    cols = ["link", "request_id", "position", "seq", "site"]
    parts = [listings.listing_from_json(live).select(*cols),
             cards.listing_from_boxes(mk).select(*cols),
             cards.listing_from_slides(mk).select(*cols),
             menus.menu_product_links(live).select(*cols)]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.filter(F.col("link").isNotNull())
    first = first_by(rows, ["link"], ["seq", "position"])
    base = inputs.shops_of("mixed_listing").select("site", "base_url")
    return first.join(base, "site").select("link", "request_id", "position",
                                           absolutize("link", "base_url").alias("url"))

