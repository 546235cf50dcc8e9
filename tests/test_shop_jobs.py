"""Shop catalog jobs on a small made-up tables folder (pages and odd rows built by the test)."""

from __future__ import annotations

import json
import tempfile
from decimal import Decimal

import pytest

from shelfline import jobs
from tests.shop_tables import write_tables


@pytest.fixture(scope="module")
def root():
    return write_tables(tempfile.mkdtemp(prefix="shop-tables-"))


def _by(rows, key):
    return {r[key]: r.asDict() for r in rows}


def test_latest_captures_ignores_later_failures_and_copies(spark, root):
    live = jobs.latest_captures_job(spark, root).collect()
    assert len(live) == len({r.request_id for r in live})
    sku4 = [r for r in live if r.url.endswith("SKU4?shippingCountryCode=SA")]
    assert len(sku4) == 1 and sku4[0].status == 200


def test_search_shop_catalog(spark, root):
    rows = _by(jobs.catalog_search_json_shop_job(spark, root).collect(), "ean")
    # SKU2's detail product is null and SKU3 has no price: both absent; SKU1 keeps its first sighting
    assert sorted(rows) == ["SKU1", "SKU4"]
    one = rows["SKU1"]
    assert one["url"] == "https://www.dukan.example.com/acme-sku1/SKU1/p/"
    assert (one["price"], one["old_price"], one["discount"]) == (Decimal("66.50"), Decimal("100.00"), "33%")
    assert one["name"] == "Acme`s Kettle"
    assert (one["category"], one["sub_category"]) == ("Kitchen", "Kettles")
    assert one["image_url"] == "https://img.dukan-cdn.example.net/k/SKU1.webp"
    assert one["found_on"] == "https://www.dukan.example.com/en-sa/kitchen/"
    assert one["specs"] == '{"Größe":"groß","a":"3","b":"2"}'
    four = rows["SKU4"]
    assert (four["price"], four["old_price"], four["discount"], four["specs"]) == (
        Decimal("39.92"), Decimal("49.90"), "19%", "{}")
    rejects = jobs.split_rejects_job(spark, root).collect()
    assert {(r.operator, r.reason, r.pos) for r in rejects if r.site == "dukan"} == {
        ("products_from_search_hits", "bad_price", 2)}


def test_next_search_page_body(spark, root):
    rows = jobs.next_page_by_body_job(spark, root).collect()
    assert len(rows) == 1
    body = rows[0].request_body
    assert body == json.dumps({"category": ["kitchen"], "limit": "50", "page": "2"})
    assert rows[0].url == "https://api.dukan.example.com/_svc/catalog/api/search"
    # the derived request is exactly the captured page 2
    live_ids = {r.request_id for r in jobs.latest_captures_job(spark, root).collect()}
    assert rows[0].request_id in live_ids


def test_feed_shop(spark, root):
    menu = jobs.menu_from_json_tree_job(spark, root).collect()
    assert [(m.category, m.sub_category, m.url, m.position) for m in menu] == [
        ("Home", "Deals/Irons", "https://www.wahat.example.com/api/feed/v2/u/irons-1", 0)]
    rows = _by(jobs.catalog_feed_shop_job(spark, root).collect(), "ean")
    assert sorted(rows) == ["W1"]
    w1 = rows["W1"]
    assert (w1["price"], w1["old_price"], w1["discount"]) == (Decimal("1234567.50"), Decimal("99.50"), "5%")
    assert (w1["name"], w1["brand_name"], w1["category"], w1["sub_category"]) == (
        "Iron`s Best", "Ferro", "Home", "Deals/Irons")
    assert w1["specs"] == "A: 1\nB: 2"
    assert w1["found_on"] == "https://www.wahat.example.com/irons-1"
    assert w1["image_url"] == "https://img.wahat-cdn.example.net/product/i1/1-product.jpg"
    nav = jobs.json_from_script_job(spark, root).first().nav_json
    assert json.loads(nav)["menu"][0]["title"] == "Home" and nav.endswith("}")


def test_data_attribute_shop(spark, root):
    cards = _by(jobs.products_from_data_attrs_job(spark, root).collect(), "ean")
    one = cards["E1"]
    assert one["url"] == "https://www.sawaq.example.com/en-sa/one/i/"
    assert (one["name"], one["brand_name"], one["category"]) == ("Acme's One", "Acme", "Kettles")
    assert (one["price"], one["old_price"], one["discount"]) == (Decimal("1091.22"), Decimal("1381.30"), "22% off")
    assert (one["image_url"], one["source_id"], one["id_winner_unit"]) == ("https://img/one_L.jpg", "77", "9")
    assert cards["E2"]["image_url"] == "https://img/two_S.jpg" and cards["E2"]["price"] is None
    pairs = [(p.pos, p.key, p.value) for p in sorted(jobs.spec_pairs_from_definitions_job(spark, root).collect(),
                                                      key=lambda p: p.pos)]
    assert pairs == [(0, "water_resistant", "y"), (1, "kid's_safe", "n"), (2, "color", "Red")]
    cat = jobs.catalog_data_attr_shop_job(spark, root).collect()
    assert [(c.ean, c.specs) for c in cat] == [("E1", '{"color":"Red","kid\'s_safe":"n","water_resistant":"y"}')]
