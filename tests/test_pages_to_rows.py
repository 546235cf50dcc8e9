"""Rows read from single pages. All pages are made up for the test."""

from __future__ import annotations

import json

import pytest

from shelfline.operators import cards, listings, menus

BASE = "https://shop.example.com/"


@pytest.fixture(scope="module")
def live(spark):
    """Live captures of one shop from {request_id: body}."""
    def make(pages: dict[str, str]):
        rows = [(k, "s", n, f"{BASE}en/{k}?p=2", None, None, body, BASE, "https://api.example.com", "https://cdn.example.com") for n, (k, body) in enumerate(pages.items())]
        return spark.createDataFrame(rows, "request_id string, site string, seq long, url string, final_url string, content binary, body string, base_url string, api_url string, cdn_url string")
    return make


def rows(df, *columns) -> list[tuple]:
    return [tuple(r) for r in df.orderBy("request_id", "position").select(*columns).collect()]


def box(kind: str, link: str, now: str, was: str, save: str) -> str:
    return (f'<div class="{kind}"><a href="javascript:open(\'{link}\', \'x\')">k</a><img src="i.jpg"><div class="price-now">{now}</div>'
            f'<div class="price-was">{was}</div><div class="saveText"><span> {save} </span></div></div>')


def test_json_listing(live):
    products = [{"GtmProductFriendlyUrl": "/en/p/1", "ImageUrl": "1.jpg", "activeprice": 99.5, "ProductPrice": "1299", "SavingPercent": "<p><span>5%</span></p>"},
                {"GtmProductFriendlyUrl": None, "ImageUrl": None, "activeprice": None, "ProductPrice": None, "SavingPercent": ""}]
    got = listings.listing_from_json(live({"a": json.dumps({"Products": products}), "b": json.dumps({"Products": []}), "c": "[1"}))
    assert [tuple(map(str, r)) for r in rows(got, "url", "image_url", "price", "old_price", "discount", "found_on")] == [
        (BASE + "en/p/1", "1.jpg", "99.50", "1299.00", "5%", f"{BASE}en/a?p=2"), ("None", "None", "None", "None", "None", f"{BASE}en/a?p=2")]


def test_cards_in_viewer_attributes(live):
    inner = "<div>" + box("slideprodbox", "/en/p/9", "1,299.50 SR", "1,499 SR", "13%") + box("slideprodbox", "/en/p/8", "50", "50 SR", "") + "</div>"
    escaped = inner.replace("<", "\\u003c").replace(">", "\\u003e").replace("'", "\\u0027").replace('"', "&quot;")
    mk = cards.markup_of(live({"p": f'<html><page-viewer content="{escaped}"></page-viewer><page-viewer content="{escaped}"></page-viewer></html>'}))
    assert rows(cards.html_from_attribute(mk), "position", "html") == [(0, inner), (1, inner)]
    got = rows(cards.listing_from_slides(mk), "position", "url", "price", "old_price", "discount")
    assert [(p, u[len(BASE):], str(price), str(old), d) for p, u, price, old, d in got] == [
        (0, "en/p/9", "1299.50", "1499.00", "13%"), (1, "en/p/8", "50.00", "None", None), (2, "en/p/9", "1299.50", "1499.00", "13%"), (3, "en/p/8", "50.00", "None", None)]


def test_markup_inside_json_keeps_the_order_of_its_keys(live):
    got = cards.html_from_json(live({"a": json.dumps({"z": "<ul>", "n": 5, "a": "<li>x</li>", "m": {"k": "no"}, "b": "</ul>"}), "b": "<p>plain</p>", "c": "{}"}))
    assert [tuple(r) for r in got.orderBy("request_id").select("is_json", "html").collect()] == [(True, "<ul><li>x</li></ul>"), (False, "<p>plain</p>"), (True, "")]


def test_tracking_shop_product_page(live):
    page = ('<html><h1 class="product__name"> Acme\'s Kettle </h1><span class="product__manufacturer"> Acme </span>'
            '<p class="special-price"><span class="price">SR</span><span class="price">80</span></p>'
            '<p class="old-price"><span class="price">SR</span><span class="price"> 100,50 </span></p>'
            '<span class="gift-summary__icon-amount"> 20% </span><img class="cloudzoom" src="k.jpg">'
            '<div id="specifications"><ul><li class="product-attributes__item"><b class="product-attributes__label"> Color </b><i class="product-attributes__value"> Red </i></li>'
            '<li class="product-attributes__item"><b class="product-attributes__label"> </b><i class="product-attributes__value">x</i></li></ul></div></html>')
    mk = cards.markup_of(live({"p": page, "other": "<html><p>no product</p></html>"}))
    got = cards.detail_from_microdata_page(mk).select("request_id", "name", "brand_name", "price", "old_price", "discount", "image_url").collect()
    assert [tuple(map(str, r)) for r in got] == [("p", "Acme`s Kettle", "Acme", "80.00", "100.50", "20%", "k.jpg")]
    assert [tuple(r) for r in cards.spec_pairs_from_lists(mk, "tracking_attrs").select("request_id", "key", "value").collect()] == [("p", "Color", "Red")]


def test_legacy_paths_grow_within_a_group(spark):
    leaves = spark.createDataFrame([("m", k, f"u{k}", g, f"G{g}", t) for k, (g, t) in enumerate([(1, "a"), (1, "b"), (2, "c"), (1, "d")])],
                                   "request_id string, position int, url string, group_key int, group_title string, leaf_title string")
    got = menus.cumulative_paths(leaves)
    assert rows(got, "legacy_sub_category") == [("G1/a",), ("G1/a/b",), ("G2/c",), ("G1/a/b/d",)]
