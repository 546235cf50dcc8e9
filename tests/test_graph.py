"""The link graph walk on the made-up tables: roots, shortest depth, captured flags, each request once."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfline.plans.graph import follow, reachable_pages
from shelfline.session import state_path
from shelfline.sources.profiles import Inputs
from tests.shop_tables import SEARCH_URL, rid, write_tables


@pytest.fixture(scope="module")
def walk(spark):
    root = write_tables(tempfile.mkdtemp(prefix="graph-tables-"))
    return {r.request_id: r for r in reachable_pages(Inputs(spark, root)).collect()}


def test_each_request_once_with_depth(walk):
    d = "https://www.dukan.example.com/"
    api = "https://api.dukan.example.com"
    first = walk[rid("dukan", "en-sa", "GET", d + "en-sa/kitchen", None)]
    assert (first.depth, first.captured) == (0, True)
    page2 = walk[rid("dukan", "en-sa", "POST", SEARCH_URL,
                     '{"category": ["kitchen"], "limit": "50", "page": "2"}')]
    assert (page2.depth, page2.captured) == (1, True)
    sku1 = walk[rid("dukan", "en-sa", "GET", api + "/product/SKU1?shippingCountryCode=SA", None)]
    assert (sku1.depth, sku1.captured) == (1, True)     # reached from page 1 and page 2; the shortest counts
    sku3 = walk[rid("dukan", "en-sa", "GET", api + "/product/SKU3?shippingCountryCode=SA", None)]
    assert (sku3.depth, sku3.captured) == (1, False)    # requested but never stored: work for a fetcher
    image = walk[rid("dukan", None, "GET", "https://img.dukan-cdn.example.net/k/SKU1.webp", None)]
    assert (image.depth, image.captured) == (1, False)


def test_feed_and_data_attribute_paths(walk):
    w = "https://www.wahat.example.com/"
    listing = walk[rid("wahat", "en-sa", "GET", w + "api/feed/v2/u/irons-1", None)]
    assert (listing.depth, listing.captured) == (1, True)
    nxt = walk[rid("wahat", "en-sa", "GET", w + "api/feed/v2/u/irons-1?page=2", None)]
    assert (nxt.depth, nxt.captured) == (2, False)
    s = "https://www.sawaq.example.com/"
    spec = walk[rid("sawaq", "en-sa", "GET", s + "en-sa/one/i/", None)]
    assert (spec.depth, spec.captured) == (1, True)
    assert all(r.depth >= 0 for r in walk.values())


def test_product_links_of_menu_families(walk):
    deal = walk[rid("rayyan", "en-sa", "GET", "https://www.rayyan.example.com/en/p/deal-150000", None)]
    assert (deal.depth, deal.captured) == (1, True)
    # a family with sub-families of its own can lead to a product too
    promo = walk[rid("rayyan", "en-sa", "GET", "https://www.rayyan.example.com/en/p/promo-160000", None)]
    assert (promo.depth, promo.captured) == (1, False)


def test_only_captured_pages_are_walked(spark, walk):
    """Requests that lead nowhere take no part in the steps, which would shuffle them again each time."""
    newest = max(os.listdir(state_path(spark, "tables/reachable")))
    steps = spark.read.parquet(state_path(spark, f"tables/reachable/{newest}/pages")).collect()
    assert sorted(r.request_id for r in steps) == sorted(r.request_id for r in walk.values() if r.captured)


def test_long_listings_are_followed_in_few_steps(spark):
    # a chain of 40 pages, a cycle, a fork and a page that nothing leads to
    links = [(f"p{k}", f"p{k + 1}") for k in range(40)] + [("c1", "c2"), ("c2", "c1"), ("p3", "q"), ("x", "p0")]
    starts = spark.createDataFrame([("p0",), ("p0",), ("c1",)], "id string")
    got = [r["id"] for r in follow(starts, spark.createDataFrame(links, "parent string, child string")).collect()]
    assert sorted(got) == sorted([f"p{k}" for k in range(41)] + ["c1", "c2", "q"])
