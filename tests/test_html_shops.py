"""Catalog jobs of the HTML shops on made-up pages: menus, cut-offs, tracking text, details."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from shelfline import jobs
from tests.shop_tables import BURJ_LISTING, MANAR_LISTING, RAYYAN, write_tables


@pytest.fixture(scope="module")
def root():
    return write_tables(tempfile.mkdtemp(prefix="html-shop-tables-"))


def _rows(df, site=None):
    rows = [r.asDict() for r in df.collect()]
    return [r for r in rows if site is None or r.get("site") == site]


def test_microdata_shop(spark, root):
    menu = _rows(jobs.menu_from_nested_lists_job(spark, root))
    assert [(m["category"], m["sub_category"], m["url"], m["position"]) for m in menu] == [
        ("Computers", "Small Appliances/Tablets", BURJ_LISTING, 0)]
    cat = _rows(jobs.catalog_microdata_shop_job(spark, root))
    assert len(cat) == 1
    p = cat[0]
    assert (p["name"], p["brand_name"], p["ean"]) == ("Acme Tab`s X", "Acme", "31")
    assert (p["category"], p["sub_category"]) == ("Computers", "Small Appliances/Tablets")
    assert (p["price"], p["old_price"], p["discount"]) == (Decimal("512.25"), Decimal("3192.85"), "-24%")
    assert (p["specs"], p["currency"], p["found_on"], p["image_url"]) == ("", "SAR", BURJ_LISTING, "https://img/t.jpg")
    nxt = _rows(jobs.next_page_by_link_job(spark, root), "burj")
    assert [n["next_url"] for n in nxt] == [BURJ_LISTING + "?p=2"]
    rej = _rows(jobs.split_rejects_job(spark, root), "burj")
    assert [(r["operator"], r["reason"], r["pos"]) for r in rej] == [("products_from_microdata", "bad_price", 1)]


def test_tracking_shop(spark, root):
    menu = _rows(jobs.menu_from_popups_job(spark, root))
    assert [(m["category"], m["sub_category"], m["url"]) for m in menu] == [("Kitchen", "Kettles", MANAR_LISTING)]
    kept = _rows(jobs.drop_repeated_pages_job(spark, root))
    # pages without cards (the menu page) are kept too; of the listing only page 1 survives
    assert [(k["page"], k["cards"]) for k in kept if k["listing_url"] == MANAR_LISTING] == [(1, 2)]
    fill = _rows(jobs.next_page_by_fill_job(spark, root))
    assert [f["next_url"] for f in fill] == [MANAR_LISTING + "?is_ajax=1&p=2&is_scroll=1"]
    wrapped = {r["url"]: r for r in _rows(jobs.html_from_json_job(spark, root))}
    page2 = wrapped[MANAR_LISTING + "?is_ajax=1&p=2&is_scroll=1"]
    assert page2["is_json"] and page2["html"].startswith('<ul class="products-grid">')
    cat = {r["ean"]: r for r in _rows(jobs.catalog_tracking_shop_job(spark, root))}
    assert sorted(cat) == ["M1", "M2"]                       # pages 2 and 3 are cut
    one, two = cat["M1"], cat["M2"]
    assert (one["name"], one["brand_name"], one["price"], one["old_price"], one["discount"]) == (
        "Kettle`s One", "Acme", Decimal("152.60"), None, None)
    assert (two["brand_name"], two["price"], two["old_price"], two["discount"]) == (
        None, Decimal("48.00"), Decimal("60.00"), "Save 20%")
    assert (one["category"], one["sub_category"], one["found_on"], one["image_url"]) == (
        "Kitchen", "Kettles", MANAR_LISTING, "https://img/M1.jpg")
    labels = {r["raw"]: r["discount"] for r in _rows(jobs.clean_discount_labels_job(spark, root))}
    assert labels.get("<span>Save 20%</span> ") == "Save 20%"


def test_mixed_shop(spark, root):
    routed = {r["link"]: (r["kind"], r["url"]) for r in _rows(jobs.route_category_links_job(spark, root))}
    assert routed == {"/en/kitchen/products/kettles-100": ("listing", "/en/kitchen/products/CategoryProducts/kettles-100"),
                      "/en/p/deal-150000": ("product", "/en/p/deal-150000"),
                      "/en/p/promo-160000": ("product", "/en/p/promo-160000")}
    listing_url = RAYYAN + "en/kitchen/products/CategoryProducts/kettles-100"
    cat = {r["url"]: r for r in _rows(jobs.catalog_mixed_shop_job(spark, root))}
    assert sorted(cat) == [RAYYAN + "en/p/kettle-1", RAYYAN + "en/p/kettle-2"]
    k1, k2 = cat[RAYYAN + "en/p/kettle-1"], cat[RAYYAN + "en/p/kettle-2"]
    assert (k1["ean"], k1["name"], k1["brand_name"]) == ("MX-1", "Acme Kettle`s 1", "Acme")
    assert (k1["category"], k1["sub_category"]) == ("Kitchen", "Kettles/Electric")
    assert (k1["price"], k1["old_price"], k1["discount"]) == (Decimal("1299.50"), Decimal("1499.00"), "13%")
    assert (k1["image_url"], k1["found_on"]) == ("https://img/k1.jpg", listing_url)   # the listing's image wins
    assert k1["specs"] == '{"Color":"Blue","Size":"1 L"}'
    assert (k2["sub_category"], k2["old_price"], k2["discount"], k2["image_url"], k2["specs"]) == (
        None, None, None, "https://img/k2_big.jpg", "{}")
    rej = _rows(jobs.split_rejects_job(spark, root), "rayyan")
    assert [(r["operator"], r["reason"]) for r in rej] == [("detail_from_breadcrumb_page", "bad_price")]
    boxes = {r["url"]: r for r in _rows(jobs.listing_from_boxes_job(spark, root))}
    two = boxes[RAYYAN + "en/p/kettle-2"]
    assert (two["price"], two["old_price"], two["discount"]) == (Decimal("50.00"), None, None)


def test_payload_labels_breadcrumbs_and_derived_fields(spark, root):
    d = "https://www.dukan.example.com/"
    labels = {r["request_id"]: r["label"] for r in _rows(jobs.classify_payloads_job(spark, root))}
    live = {r["url"]: r["request_id"] for r in _rows(jobs.latest_captures_job(spark, root))}
    assert labels[live[d + "en-sa/kitchen"]] == "search"
    assert labels[live["https://api.dukan.example.com/product/SKU1?shippingCountryCode=SA"]] == "detail"
    assert labels[live["https://api.rayyan.example.com/menu?lang=en"]] == "menu"
    assert labels[live[RAYYAN + "en/kitchen/products/CategoryProducts/kettles-100"]] == "box_listing"
    assert labels[live[RAYYAN + "en/p/kettle-1"]] == "detail"
    crumbs = {(r["style"], r["request_id"]): r for r in _rows(jobs.split_breadcrumbs_job(spark, root))}
    k1 = crumbs[("second_rest", live[RAYYAN + "en/p/kettle-1"])]
    assert (k1["crumbs"], k1["category"], k1["sub_category"]) == (
        ["Home", "Kitchen", "Kettles", "Electric"], "Kitchen", "Kettles/Electric")
    k2 = crumbs[("second_rest", live[RAYYAN + "en/p/kettle-2"])]
    assert (k2["category"], k2["sub_category"]) == ("Kitchen", None)
    search = crumbs[("first_last", live[d + "en-sa/kitchen"])]
    assert (search["category"], search["sub_category"]) == ("Kitchen", "Kettles")
    brands = {(r["source"], r["brand_name"]) for r in _rows(jobs.derive_brands_job(spark, root))}
    assert {("name", "Acme"), ("tracking", "Acme"), ("tracking", None), ("name", "Plain")} <= brands
    ids = {(r["source"], r["ean"]) for r in _rows(jobs.derive_identifiers_job(spark, root))}
    assert {("tracking", "M1"), ("tracking", "M2"), ("model", "MX-1"), ("model", "MX-2")} <= ids


def test_context_first_sightings_links_and_counts(spark, root):
    live = {r["url"]: r["request_id"] for r in _rows(jobs.latest_captures_job(spark, root))}
    ctx = {r["request_id"]: r for r in _rows(jobs.attach_context_job(spark, root))}
    page2 = ctx[live[BURJ_LISTING + "?p=2"]]
    assert (page2["listing_url"], page2["category"], page2["sub_category"], page2["page"]) == (
        BURJ_LISTING, "Computers", "Small Appliances/Tablets", 2)
    third = ctx[live[MANAR_LISTING + "?is_ajax=1&p=3&is_scroll=1"]]
    assert (third["category"], third["page"]) == ("Kitchen", 3)
    mixed = ctx[live[RAYYAN + "en/kitchen/products/CategoryProducts/kettles-100"]]
    assert (mixed["category"], mixed["sub_category"], mixed["page"]) == (None, None, 1)
    seen = {(r["site"], r["url"]): r for r in _rows(jobs.first_seen_job(spark, root))}
    tab = seen[("burj", "https://www.burj.example.com/en-sa/acme-tab-31.html")]
    assert (tab["request_id"], tab["position"], tab["category"]) == (live[BURJ_LISTING], 0, "Computers")
    links = {r["link"]: r["url"] for r in _rows(jobs.unseen_links_job(spark, root))}
    assert links == {"/en/p/kettle-1": RAYYAN + "en/p/kettle-1", "/en/p/kettle-2": RAYYAN + "en/p/kettle-2",
                     "/en/p/deal-150000": RAYYAN + "en/p/deal-150000",
                     "/en/p/promo-160000": RAYYAN + "en/p/promo-160000"}
    counts = {(r["site"], r["operator"], r["reason"]): (r["rejects"], r["pages"])
              for r in _rows(jobs.reject_counts_job(spark, root))}
    assert counts[("burj", "products_from_microdata", "bad_price")] == (1, 1)
    products = {(r["site"], r["category"]): r for r in _rows(jobs.count_products_job(spark, root))}
    assert products[("manar", "Kitchen")]["products"] == 2
    assert products[("manar", "Kitchen")]["on_sale"] == 1
    total = sum(r["products"] for r in products.values())
    assert total == jobs.build_catalog_full_job(spark, root).count()
