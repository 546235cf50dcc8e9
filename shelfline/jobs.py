"""Runnable jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(captures, shops, stored_products, price_updates, image_store, seed_lines).
Each function returns the job's result as a DataFrame; jobs whose work
includes writing (snapshots, catalog tables, files) write under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfline.functions.text import utrim
from shelfline.operators import (cards, catalog_table, conform, links, listings, markup, menus, offers, pagination,
                                 rejects, seeds, snapshots, specs)
from shelfline.operators.catalog_table import as_of_literal
from shelfline.plans import crossshop, full, shops
from shelfline.sinks.snapshots import snapshot
from shelfline.sources.captures import latest_captures
from shelfline.sources.profiles import Inputs
from shelfline.sources.schemas import CATALOG_COLUMNS, STORED_COLUMNS


def _in(spark: SparkSession, root: str) -> Inputs:
    """Inputs of a job that reads one shop layout (shop filter pushed into the scan)."""
    return Inputs(spark, root)


def _all(spark: SparkSession, root: str) -> Inputs:
    """Inputs of a job that reads several shops (live captures computed once, shared)."""
    return Inputs(spark, root, shared=True)


# ---------------------------------------------------------------- sources

def latest_captures_job(spark, root):
    """Newest successful capture of each request."""
    return latest_captures(_in(spark, root).captures)


def seed_requests_job(spark, root):
    """Start requests of every shop and locale."""
    return seeds.seed_requests(_in(spark, root).shops)


def read_seed_list_job(spark, root):
    """Distinct listing URLs of the seed file, for every shop."""
    inp = _in(spark, root)
    return seeds.read_seed_list(inp.table("seed_lines"), inp.shops_of())


# ---------------------------------------------------------------- stored catalog

def dedupe_stored_products_job(spark, root):
    """Compacted catalog (latest copy per shop and URL), written as a new snapshot."""
    out = catalog_table.dedupe_stored_products(_in(spark, root).table("stored_products"))
    return snapshot(spark, out, "stored_products_compacted", partition_by=("site",))


def url_collisions_ci_job(spark, root):
    return catalog_table.url_collisions_ci(_in(spark, root).table("stored_products"))


def missing_images_job(spark, root):
    inp = _in(spark, root)
    return catalog_table.missing_images(inp.table("stored_products"), inp.table("image_store"))


def broken_images_job(spark, root):
    inp = _in(spark, root)
    return catalog_table.broken_images(inp.table("image_store"), inp.table("stored_products"))


def refresh_prices_job(spark, root):
    """Stored catalog with price updates applied, written as a new snapshot."""
    inp = _in(spark, root)
    out = catalog_table.refresh_prices(inp.table("stored_products"), inp.table("price_updates"), inp.shops_of())
    return snapshot(spark, out, "stored_products_refreshed", partition_by=("site",))


def price_changes_job(spark, root):
    """Stored products whose price texts the latest price updates change, before and after."""
    inp = _in(spark, root)
    stored = inp.table("stored_products")
    refreshed = catalog_table.refresh_prices(stored, inp.table("price_updates"), inp.shops_of())
    return catalog_table.price_changes(stored, refreshed)


def unmatched_price_updates_job(spark, root):
    inp = _in(spark, root)
    return catalog_table.unmatched_price_updates(inp.table("price_updates"), inp.table("stored_products"), inp.shops_of())


def normalize_prices_job(spark, root):
    return catalog_table.normalize_update_prices(_in(spark, root).table("price_updates"))


def pick_price_tokens_job(spark, root):
    return catalog_table.pick_price_tokens(_in(spark, root).table("price_updates"))


# ---------------------------------------------------------------- JSON pages

def apply_sale_prices_job(spark, root):
    return listings.apply_sale_prices(_in(spark, root).live_with_profile("search_json"))


def products_from_search_hits_job(spark, root):
    out = listings.products_from_search_hits(_in(spark, root).live_with_profile("search_json"))
    return out.select("request_id", "position", "url", "ean", "name", "brand_name", "price", "old_price",
                      "discount", "image_url", "category", "sub_category", "found_on", "currency", "detail_url")


def products_from_feed_job(spark, root):
    out = listings.products_from_feed(_in(spark, root).live_with_profile("feed_json"))
    return out.select("request_id", "position", "url", "ean", "name", "brand_name", "price", "old_price",
                      "discount", "image_url", "found_on", "specs", "currency")


def listing_from_json_job(spark, root):
    out = listings.listing_from_json(_in(spark, root).live_with_profile("mixed_listing"))
    return out.select("request_id", "position", "url", "image_url", "found_on", "price", "old_price", "discount")


def specs_from_highlights_job(spark, root):
    return listings.specs_from_highlights(_in(spark, root).live_with_profile("feed_json"))


def build_urls_job(spark, root):
    return listings.build_urls(_all(spark, root).live_with_profile("search_json", "feed_json"))


def spec_pairs_from_json_job(spark, root):
    return specs.spec_pairs_from_json(_in(spark, root).live_with_profile("search_json"))


def section_links_job(spark, root):
    return menus.section_links(_in(spark, root).live_with_profile("search_json")).select(
        "request_id", "position", "url")


def json_from_script_job(spark, root):
    return menus.json_from_script(_in(spark, root).live_with_profile("feed_json")).select(
        "request_id", "url", "nav_json")


def menu_from_json_tree_job(spark, root):
    live = _in(spark, root).live_with_profile("feed_json")
    return menus.menu_from_json_tree(menus.json_from_script(live)).select(*menus.MENU_COLUMNS)


def menu_leaf_links_job(spark, root):
    return menus.menu_leaf_links(_in(spark, root).live_with_profile("mixed_listing")).select(
        "request_id", "position", "link")


def route_category_links_job(spark, root):
    return menus.route_category_links(_in(spark, root).live_with_profile("mixed_listing"))


def next_page_by_counter_job(spark, root):
    return links.next_page_by_counter(_all(spark, root).live_with_profile("feed_json", "mixed_listing"))


def next_page_by_body_job(spark, root):
    return links.next_page_by_body(_in(spark, root).live_with_profile("search_json")).select(
        "parent_request_id", "request_id", "url", "request_body")


def listing_completeness_job(spark, root):
    return pagination.listing_completeness(
        _all(spark, root).live_with_profile("search_json", "feed_json", "mixed_listing"))


def filter_domains_job(spark, root):
    inp = _in(spark, root)
    return links.filter_domains(inp.captures, inp.shops_of())


# ---------------------------------------------------------------- HTML pages

def _markup(spark, root, *layouts) -> cards.Markup:
    return cards.markup_of(_in(spark, root).live_with_profile(*layouts))


def html_elements_job(spark, root):
    """Element table of every live HTML page."""
    live = _in(spark, root).live()
    return markup.html_elements(markup.html_pages(live))


def resolve_links_job(spark, root):
    inp = _in(spark, root)
    live = inp.live()
    pages = markup.html_pages(live).withColumn("html", F.col("body"))
    mk = cards.Markup(pages, markup.html_elements(pages, html_col="html"))
    return links.resolve_links(mk)


def extract_records_job(spark, root):
    """Generic selector job: every list (``ul``) of every live HTML page with its
    first and last item text and all link targets inside it."""
    live = _in(spark, root).live()
    el = markup.html_elements(markup.html_pages(live))
    rec = markup.extract_records(el, markup.Sel("ul"), [
        markup.Field("first_item", markup.Sel("li"), take="first", child=True),
        markup.Field("last_item", markup.Sel("li"), take="last", child=True),
        markup.Field("hrefs", markup.Sel("a"), "attr:href", take="all"),
    ])
    return rec.select("request_id", F.col("pos").alias("position"), utrim("first_item").alias("first_item"),
                      utrim("last_item").alias("last_item"), "hrefs")


def extract_links_job(spark, root):
    return links.extract_links(_markup(spark, root, "data_attrs")).select("parent_request_id", "position", "url", "text")


def html_from_attribute_job(spark, root):
    return cards.html_from_attribute(_markup(spark, root, "mixed_listing"))


def html_from_json_job(spark, root):
    return cards.html_from_json(_in(spark, root).live_with_profile("tracking_attrs")).select(
        "request_id", "url", "is_json", "html")


def products_from_data_attrs_job(spark, root):
    out = cards.products_from_data_attrs(_markup(spark, root, "data_attrs"))
    return out.select("request_id", "position", "url", "ean", "name", "brand_name", "price", "old_price",
                      "discount", "image_url", "source_id", "id_winner_unit", "title", "category", "currency")


def products_from_microdata_job(spark, root):
    out = cards.products_from_microdata(_markup(spark, root, "microdata"))
    return out.select("request_id", "position", "url", "ean", "name", "brand_name", "price", "old_price",
                      "discount", "image_url", "currency", "specs")


def products_from_tracking_attrs_job(spark, root):
    mk = cards.tracking_markup(_in(spark, root).live_with_profile("tracking_attrs"))
    return cards.products_from_tracking_attrs(mk).select(
        "request_id", "position", "url", "ean", "name", "brand_name", "price", "old_price", "discount",
        "image_url", "currency")


def listing_from_boxes_job(spark, root):
    out = cards.listing_from_boxes(_markup(spark, root, "mixed_listing"))
    return out.select("request_id", "position", "url", "image_url", "found_on", "price", "old_price", "discount")


def listing_from_slides_job(spark, root):
    out = cards.listing_from_slides(_markup(spark, root, "mixed_listing"))
    return out.select("request_id", "position", "url", "image_url", "found_on", "price", "old_price", "discount")


def detail_from_breadcrumb_page_job(spark, root):
    out = cards.detail_from_breadcrumb_page(_markup(spark, root, "mixed_listing"))
    return out.select("request_id", "url", "ean", "name", "brand_name", "category", "sub_category", "price",
                      "old_price", "discount", "image_url")


def detail_from_microdata_page_job(spark, root):
    mk = cards.tracking_markup(_in(spark, root).live_with_profile("tracking_attrs"))
    return cards.detail_from_microdata_page(mk).select(
        "request_id", "url", "name", "brand_name", "price", "old_price", "discount", "image_url")


def spec_pairs_from_definitions_job(spark, root):
    return cards.spec_pairs_from_definitions(_markup(spark, root, "data_attrs"))


def spec_pairs_from_lists_job(spark, root):
    inp = _all(spark, root)
    mixed = cards.spec_pairs_from_lists(cards.markup_of(inp.live_with_profile("mixed_listing")), "mixed_listing")
    tracking = cards.spec_pairs_from_lists(cards.markup_of(inp.live_with_profile("tracking_attrs")),
                                           "tracking_attrs")
    return mixed.unionByName(tracking)


def menu_from_popups_job(spark, root):
    mk = cards.markup_of(_in(spark, root).live_with_profile("tracking_attrs"))
    return menus.menu_from_popups(mk).select(*menus.MENU_COLUMNS)


def menu_from_nested_lists_job(spark, root):
    return menus.menu_from_nested_lists(_markup(spark, root, "microdata")).select(*menus.MENU_COLUMNS)


def next_page_by_link_job(spark, root):
    inp = _all(spark, root)
    parts = [links.next_page_by_link(cards.markup_of(inp.live_with_profile(layout)), layout)
             for layout in ("data_attrs", "microdata", "mixed_listing")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def drop_repeated_pages_job(spark, root):
    mk = cards.tracking_markup(_in(spark, root).live_with_profile("tracking_attrs"))
    return shops.tracking_kept_pages(mk).select("request_id", "listing_url", "page", "cards")


def next_page_by_fill_job(spark, root):
    inp = _in(spark, root)
    mk = cards.tracking_markup(inp.live_with_profile("tracking_attrs"))
    kept = shops.tracking_kept_pages(mk).join(inp.shops_of("tracking_attrs").select("site", "page_size"), "site")
    return links.next_page_by_fill(kept)


# ---------------------------------------------------------------- shop catalogs

def catalog_search_json_shop_job(spark, root):
    return shops.shop_catalog(_in(spark, root), "search_json").products


def catalog_feed_shop_job(spark, root):
    return shops.shop_catalog(_in(spark, root), "feed_json").products


def catalog_data_attr_shop_job(spark, root):
    return shops.shop_catalog(_in(spark, root), "data_attrs").products


def catalog_microdata_shop_job(spark, root):
    return shops.shop_catalog(_in(spark, root), "microdata").products


def catalog_tracking_shop_job(spark, root):
    return shops.shop_catalog(_in(spark, root), "tracking_attrs").products


def catalog_mixed_shop_job(spark, root):
    return shops.shop_catalog(_in(spark, root), "mixed_listing").products


def split_rejects_job(spark, root):
    return full.union_catalogs(full.shop_catalogs(_all(spark, root))).rejects


def reject_counts_job(spark, root):
    return rejects.reject_counts(split_rejects_job(spark, root))


def conform_products_job(spark, root):
    parts = full.union_catalogs(full.shop_catalogs(_all(spark, root)))
    return conform.conform_products(parts.products, as_of_literal())


def assign_image_paths_job(spark, root):
    conformed = conform_products_job(spark, root)
    return conform.assign_image_paths(conformed).select("site", "url", "ean", "image_url", "image_path")


def build_catalog_full_job(spark, root):
    """Nightly full build: catalog table partitioned by site, rejects beside it."""
    cat = full.build_catalog(_all(spark, root))
    products = snapshot(spark, cat.products.select(*CATALOG_COLUMNS), "catalog", partition_by=("site",))
    snapshot(spark, cat.rejects, "catalog_rejects", partition_by=("site",))
    return products


def catalog_custom_stages_job(spark, root):
    """The full catalog without products that have no brand, after naming brands by the product's first word."""
    stages = [(900, full.drop_without_brand), (400, full.brand_from_name)]
    cat = full.build_catalog(_all(spark, root), stages=stages)
    return snapshot(spark, cat.products.select(*CATALOG_COLUMNS), "catalog_custom", partition_by=("site",))


def count_products_job(spark, root):
    cat = full.build_catalog(_all(spark, root)).products
    return cat.groupBy("site", "category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(~F.col("specs").isin("", "{}"), True)).alias("with_specs"),
        F.count("old_price").alias("on_sale"))


def refresh_catalog_prices_job(spark, root):
    out = full.refresh_catalog_prices(_all(spark, root))
    return snapshot(spark, out, "stored_products_refreshed", partition_by=("site",))


def insert_new_products_job(spark, root):
    from shelfline.sinks.catalog import insert_new_products
    inp = _all(spark, root)
    new = full.build_catalog(inp).products
    return insert_new_products(spark, inp.table("stored_products"), new, as_of_literal())


def append_products_job(spark, root):
    from shelfline.sinks.catalog import append_products
    inp = _all(spark, root)
    new = full.build_catalog(inp).products
    return append_products(spark, inp.table("stored_products"), new, as_of_literal())


# ---------------------------------------------------------------- cross-shop views

def union_sites_job(spark, root):
    """All card rows of every extraction job, by column name, duplicates kept."""
    return shops.union_sites(shops.card_frames(_all(spark, root)))


def sanitize_text_job(spark, root):
    inp = _all(spark, root)
    rows = shops.union_sites(shops.card_frames(inp))
    return crossshop.sanitize_text(rows, inp.shops_of().select("site", "layout"))


def distinct_products_estimate_job(spark, root):
    return crossshop.distinct_products_estimate(shops.union_sites(shops.card_frames(_all(spark, root))))


def attach_context_job(spark, root):
    return crossshop.attach_context(_all(spark, root))


def first_seen_job(spark, root):
    return crossshop.first_seen(_all(spark, root))


def derive_brands_job(spark, root):
    return crossshop.derive_brands(_all(spark, root))


def derive_identifiers_job(spark, root):
    return crossshop.derive_identifiers(_all(spark, root))


def clean_discount_labels_job(spark, root):
    return crossshop.clean_discount_labels(_all(spark, root))


def classify_payloads_job(spark, root):
    return crossshop.classify_payloads(_all(spark, root))


def split_breadcrumbs_job(spark, root):
    return crossshop.split_breadcrumbs(_all(spark, root))


def cumulative_paths_job(spark, root):
    return crossshop.cumulative_paths(_all(spark, root))


def collect_specs_job(spark, root):
    return crossshop.collect_specs(_all(spark, root))


def spec_key_counts_job(spark, root):
    return crossshop.spec_key_counts(_all(spark, root))


def attach_details_job(spark, root):
    return crossshop.attach_details(_all(spark, root))


def unseen_links_job(spark, root):
    return crossshop.unseen_links(_in(spark, root))


def widen_specs_job(spark, root):
    """Built catalog rows with one specs_<key> column per spec key (at most 500)."""
    cat = full.build_catalog(_all(spark, root)).products
    return crossshop.widen_specs(cat)


def merge_spec_columns_job(spark, root):
    """Stored catalog with the spec columns of the built catalog added; unmatched rows get null."""
    inp = _all(spark, root)
    wide = crossshop.widen_specs(full.build_catalog(inp).products)
    spec_cols = [c for c in wide.columns if c.startswith("specs_") or c == "other_specs"]
    stored = inp.table("stored_products")
    add = wide.select("site", "url", *[F.col(f"`{c}`") for c in spec_cols if c not in stored.columns])
    return stored.join(add, ["site", "url"], "left").select(*STORED_COLUMNS, *[f"`{c}`" for c in add.columns[2:]])


# ---------------------------------------------------------------- catalog snapshots

def price_history_job(spark, root):
    return snapshots.price_history(_in(spark, root).table("catalog_snapshots"))


def catalog_changes_job(spark, root):
    return snapshots.catalog_changes(_in(spark, root).table("catalog_snapshots"))


def inflated_old_prices_job(spark, root):
    return snapshots.inflated_old_prices(_in(spark, root).table("catalog_snapshots"))


def shop_price_index_job(spark, root):
    return snapshots.shop_price_index(_in(spark, root).table("catalog_snapshots"))


def compare_shop_prices_job(spark, root):
    return offers.compare_shop_prices(_in(spark, root).table("catalog_snapshots"))


# ---------------------------------------------------------------- files and streams

def _fresh_dir(spark, name: str) -> str:
    from shelfline.sinks.snapshots import new_version_path
    return new_version_path(spark, name)


def write_images_job(spark, root):
    """Store every missing image's bytes under a fresh image root; one status row per file."""
    from shelfline.sinks.images import write_images
    inp = _all(spark, root)
    manifest = catalog_table.missing_images(inp.table("stored_products"), inp.table("image_store"))
    statuses = write_images(manifest, latest_captures(inp.captures), _fresh_dir(spark, "image_root"))
    return snapshot(spark, statuses, "image_write_status")


def price_update_stream_job(spark, root):
    """Price updates applied as a stream (restartable), then the catalog after all batches."""
    from shelfline.sources.tables import table_path
    from shelfline.streaming.prices import price_update_stream
    inp = _in(spark, root)
    return price_update_stream(spark, inp.table("stored_products"), table_path(root, "price_updates"),
                               inp.shops_of(), _fresh_dir(spark, "price_stream"))


def first_seen_stream_job(spark, root):
    """First sightings of product URLs over the captures stream, forgetting after two days."""
    from shelfline.streaming.sightings import first_seen_stream
    return first_seen_stream(spark, root, _fresh_dir(spark, "sightings"))


def daily_capture_ingest_job(spark, root):
    """Captures ingested as a stream; the products appended to the catalog."""
    from shelfline.streaming.ingest import daily_capture_ingest
    return daily_capture_ingest(spark, root, _fresh_dir(spark, "capture_ingest"))


def daily_price_ingest_job(spark, root):
    """Listing prices ingested as a stream; the stored catalog refreshed by them, written as a new snapshot."""
    from shelfline.streaming.listing_prices import daily_price_ingest
    out = daily_price_ingest(spark, root, _fresh_dir(spark, "price_ingest"))
    return snapshot(spark, out, "stored_products_refreshed", partition_by=("site",))


def reachable_pages_job(spark, root):
    """Requests reachable from the menu pages, with depth and whether they were captured."""
    from shelfline.plans.graph import reachable_pages
    return reachable_pages(_all(spark, root))


def single_listing_run_job(spark, root):
    """Every menu-named listing run on its own: its first page and all following pages,
    products without menu context; one row per product (first sighting)."""
    from shelfline.plans.graph import follow_listings, listing_runs, listing_starts
    inp = _all(spark, root)
    layouts = sorted({p.layout for p in inp.profiles.values()})
    starts = listing_starts(inp, layouts[0])
    for layout in layouts[1:]:
        starts = starts.unionByName(listing_starts(inp, layout))
    pages = follow_listings(inp, layouts, starts)
    parts = [listing_runs(inp, layout, None, pages=pages) for layout in layouts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
