"""Column functions: price rules, text rules and URL resolution, on small hand-built rows."""

from __future__ import annotations

from decimal import Decimal
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from shelfline.functions import prices, text, urls
from shelfline.operators.listings import sale_prices
from shelfline.operators.menus import route_link


def _one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


SEPARATOR_RULE = [
    ("99", "99.00"), ("99.", "99.00"), ("SAR 1,299.00", "1299.00"), ("1.299,50", "1299.50"), ("12,5", "12.50"),
    ("1,299", "1.30"), ("1,234,567", "1234.57"), ("-5", "5.00"), ("SR. 99", "0.99"),
    ("1,299.00 ر.س", "129900.00"), ("10 - 20", "1020.00"), ("0.125", "0.13"), ("2.675", "2.68"),
    ("", None), (None, None), ("free", None), ("٩٩", None),
]


def test_separator_rule(spark):
    got = _one_col(spark, [v for v, _ in SEPARATOR_RULE], prices.normalize_price)
    assert [None if g is None else str(g) for g in got] == [e for _, e in SEPARATOR_RULE]


THOUSANDS_RULE = [
    ("1,299.50 SR", "1299.50"), ("1,499", "1499.00"), ("١,٤٣٢.١٣ ر.س", "1432.13"), ("1.299,50", "1299.50"),
    ("7,265", "7265.00"), ("SAR 3,012.12", "3012.12"), ("12,5", "12.50"), ("2.675", "2675.00"), ("free", None),
    ("", None), (None, None), ("۱۲۳", "123.00"),
]


def test_thousands_rule(spark):
    got = _one_col(spark, [v for v, _ in THOUSANDS_RULE], lambda c: prices.normalize_price(c, grouping=True))
    assert [None if g is None else str(g) for g in got] == [e for _, e in THOUSANDS_RULE]


def test_json_price_keeps_numbers_exact(spark):
    df = spark.createDataFrame([('{"p": 12345678.5}',), ('{"p": "1,299"}',), ('{"p": null}',), ('{"p": 1e7}',),
                                ('{"q": 1}',)], "b string")
    got = [r[0] for r in df.select(prices.json_price(F.from_json("b", "p variant")["p"])).collect()]
    assert got == [Decimal("12345678.50"), Decimal("1.30"), None, Decimal("10000000.00"), None]


SALES = [
    # list, sale, price, old, discount
    ("100.00", "66.50", "66.50", "100.00", "33%"),
    ("49.90", "39.92", "39.92", "49.90", "19%"),
    ("100.00", "120.50", "120.50", "100.00", "-20%"),
    ("100.00", None, "100.00", None, None),
    ("100.00", "0", "100.00", None, None),
    ("0", "5", "5.00", "0.00", None),
]


def test_sale_prices(spark):
    df = spark.createDataFrame([(i, a, b) for i, (a, b, *_) in enumerate(SALES)], "i int, l string, s string")
    price, old, disc = sale_prices(F.col("l").cast("decimal(18,2)"), F.col("s").cast("decimal(18,2)"))
    rows = df.orderBy("i").select(price.cast("string"), old.cast("string"), disc).collect()
    assert [tuple(r) for r in rows] == [(p, o, d) for _, _, p, o, d in SALES]


def test_price_text(spark):
    got = _one_col(spark, ["1299.5", None, "0"], lambda c: prices.price_text(c.cast("decimal(18,2)")))
    assert got == ["1299.50", "", "0.00"]


def test_text_rules(spark):
    # made-up click-tracking text for the test
    onclick = "dataLayer.push({'event':'productClick','brand'   : 'O\\'Rielle','id'      : 'MA1','price':'1'})"
    df = spark.createDataFrame([(onclick, "Model No : MX-58515 | RA005000036A", "<span>Save 46%</span> <p></p>",
                                 "  Kid`s Safe ", " Acme Steel Kettle")], "o string, m string, d string, k string, n string")
    r = df.select(text.tracked_brand("o"), text.tracked_id("o"), text.model_number("m"), text.strip_bare_tags("d"),
                  text.spec_key("k"), text.first_word("n"), text.sanitize(F.lit(" it's \t"))).first()
    assert tuple(r) == ("O'Rielle", "MA1", "MX-58515", "Save 46%", "kid's_safe", "Acme", "it`s")
    nb = spark.createDataFrame([("x({'brand' : 'Non Branded'})",)], "o string").select(text.tracked_brand("o")).first()[0]
    assert nb is None


RFC_BASE = "http://a/b/c/d;p?q"
RFC_CASES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
    "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s",
    "g#s": "http://a/b/c/g#s", "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x",
    "g;x?y#s": "http://a/b/c/g;x?y#s", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/",
    "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/",
    "../../g": "http://a/g", "../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g",
    "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
    "g;x=1/./y": "http://a/b/c/g;x=1/y", "g;x=1/../y": "http://a/b/c/y",
    "javascript:track('x')": "javascript:track('x')", "a b%20c": "http://a/b/c/a b%20c",
}


def test_resolve_url_rfc_examples(spark):
    refs = sorted(RFC_CASES)
    df = spark.createDataFrame([(r, RFC_BASE) for r in refs], "h string, b string")
    got = dict(df.select("h", urls.resolve_url("h", "b")).collect())
    assert got == RFC_CASES
    # the standard library's resolver agrees on every case
    assert {r: urljoin(RFC_BASE, r) for r in refs if r not in ("a b%20c",)} == {
        r: RFC_CASES[r] for r in refs if r not in ("a b%20c",)}


def test_base_fragment_and_host(spark):
    df = spark.createDataFrame([("", "https://x.example.com/a/b#frag", "HTTPS://User@M.A.Example.COM:8080/x?y")],
                               "h string, b string, u string")
    r = df.select(urls.resolve_url("h", "b"), urls.host_of("u"), urls.absolutize(F.lit("/p/1"), F.lit("https://s/"))).first()
    assert tuple(r) == ("https://x.example.com/a/b", "m.a.example.com", "https://s/p/1")


@pytest.mark.parametrize("link,kind,url", [
    ("/x/products/tv", "listing", "/x/products/CategoryProducts/tv"),
    ("/x/products/tv/led", "listing", "/x/products/tv/ProductListingProducts/led"),
    ("/x/promotions/sale", "listing", "/x/promotions/ProductsPageProducts/sale"),
    ("/x/fan-123456", "product", "/x/fan-123456"),
    ("/x/fan-12345", None, None),
    ("/x/fan-sale", "listing", "/x/fan-sale"),
    ("/tv/products/tv", "listing", "/tv/products/CategoryProducts/tv"),
])
def test_route_link(spark, link, kind, url):
    df = spark.createDataFrame([(link,)], "l string")
    k, u = route_link(F.col("l"))
    assert tuple(df.select(k, u).first()) == (kind, url)
