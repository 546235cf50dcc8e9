"""The element table and selectors, on small made-up pages (including broken markup)."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfline.operators.markup import (CHILD, Field, Sel, chain_at, extract_records, html_elements, inner_markup,
                                        nearest_node, parse_html)

PAGE_A = """<html><body>
<div class="cards main"><ul>
  <li class="card" data-id="1"><a class="link" href="/p/1">One &amp; only</a><span class="price">SAR 10</span>
      <div class="img"><img src="a.jpg"><img class="big" data-src="A.jpg"></div></li>
  <li class="card" data-id="2"><a class="link" href="/p/2">Two</a><span class="price"><b>2</b>0</span>
      <div class="img"><img src="b.jpg"></div>
  <li class="card" data-id="3"><span class="price">30</span></li>
</ul></div>
<footer><a class="link" href="/outside">Out</a><span class="price">99</span></footer>
<p>open paragraph<div id="z"><span>x</span></div>
</body></html>"""

PAGE_B = "<div><p>unclosed <b>bold</p><script>if (a < b) { x = '</p>'; }</script><ul><li>1<li>2</ul></div>"


def _pages(spark, docs):
    return spark.createDataFrame(list(docs.items()), "request_id string, body string")


def test_parser_closes_and_keeps_order():
    rows = parse_html(PAGE_B)
    tags = [r[5] for r in rows]
    assert tags == ["div", "p", "b", "script", "ul", "li", "li"]
    script = rows[3]
    assert script[8] == "if (a < b) { x = '</p>'; }"
    li1, li2 = rows[5], rows[6]
    assert (li1[1], li2[1]) == (rows[4][0], rows[4][0])      # both items are children of the list
    assert li1[8] == "1" and li2[8] == "2"
    # ancestors are recorded from the root down
    assert [a["tag"] for a in rows[2][9]] == ["div", "p"]


def test_entities_attributes_and_inner_offsets():
    doc = '<a title="x &quot;y&quot;" href=/q?a=1&amp;b=2>T&eacute;st</a><i class="k"  id=z></i>'
    rows = parse_html(doc)
    a, i = rows
    assert a[6] == {"title": 'x "y"', "href": "/q?a=1&b=2"}
    assert a[8] == "Tést"
    assert doc[a[10]:a[11]] == "T&eacute;st"
    assert i[6] == {"class": "k", "id": "z"}


def test_child_and_descendant_chains(spark):
    el = html_elements(_pages(spark, {"a": PAGE_A}))
    child = {r.node_id for r in el.filter(chain_at([Sel("ul"), CHILD, Sel("li")])).collect()}
    desc = {r.node_id for r in el.filter(chain_at([Sel("div", classes=("cards",)), Sel("li")])).collect()}
    lis = {r.node_id for r in el.filter(F.col("tag") == "li").collect()}
    assert child == desc == lis and len(lis) == 3
    # the footer link is not inside the card list
    inside = el.filter(chain_at([Sel(classes=("cards",)), Sel("a", classes=("link",))])).count()
    assert inside == 2
    # nearest container of each price span
    spans = el.filter(Sel("span", classes=("price",)).predicate()).select(
        nearest_node(Sel("li", classes=("card",))).alias("c")).collect()
    assert sorted(r.c is None for r in spans) == [False, False, False, True]


def test_extract_records(spark):
    pages = _pages(spark, {"a": PAGE_A, "b": PAGE_B})
    el = html_elements(pages)
    rec = extract_records(el, [Sel("div", classes=("cards",)), CHILD, Sel("ul"), CHILD, Sel("li")], [
        Field("href", Sel("a", classes=("link",)), "attr:href"),
        Field("name", Sel("a", classes=("link",))),
        Field("price", Sel("span", classes=("price",))),
        Field("img", [Sel("div", classes=("img",)), Sel("img")], "attr:src", take="last"),
        Field("big", [Sel("div", classes=("img",)), Sel("img", classes=("big",))], "attr:data-src"),
        Field("srcs", Sel("img"), "attr:src", take="all"),
    ])
    got = sorted((r.pos, r.attrs["data-id"], r.href, r.name, r.price, r.img, r.big, r.srcs)
                 for r in rec.filter(F.col("request_id") == "a").collect())
    assert got == [
        (0, "1", "/p/1", "One & only", "SAR 10", "a.jpg", "A.jpg", ["a.jpg"]),
        (1, "2", "/p/2", "Two", "20", "b.jpg", None, ["b.jpg"]),
        (2, "3", None, None, "30", None, None, None),
    ]
    assert rec.filter(F.col("request_id") == "b").count() == 0


def test_page_level_records_and_inner_markup(spark):
    pages = _pages(spark, {"a": PAGE_A})
    el = html_elements(pages)
    rec = extract_records(el, None, [Field("first_price", Sel("span", classes=("price",))),
                                     Field("last_price", Sel("span", classes=("price",)), take="last"),
                                     Field("second_price", Sel("span", classes=("price",)), take="second"),
                                     Field("inner", Sel("span", classes=("price",)), "inner", take="second")])
    rec = inner_markup(rec, pages, "inner")
    r = rec.first()
    assert (r.first_price, r.last_price, r.second_price, r.inner) == ("SAR 10", "99", "20", "<b>2</b>0")


def test_quoting_of_attributes_does_not_change_the_elements():
    plain = '<DIV Class="a b"\n id="">x<p title="1 > 0">y<li a="1" A="2">z</DIV><br>'
    other = plain.replace('"', "'")
    assert parse_html(plain) == parse_html(other)
    rows = parse_html(plain)
    assert [row[5:7] for row in rows] == [["div", {"class": "a b", "id": ""}], ["p", {"title": "1 > 0"}], ["li", {"a": "1"}], ["br", {}]]
    assert [plain[row[10]:row[11]] for row in rows] == [plain[plain.index('x'):plain.index('</DIV>')], "y", "z", ""]
