"""Card and detail extraction from HTML pages, one declarative field map per layout.

Every function takes a :class:`Markup` (the shop's HTML pages and their
element table) and returns rows keyed by ``(request_id, position)``; page
columns (site, seq, url) come from one join back to the pages.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.prices import normalize_price
from shelfline.functions.text import (backticks, blank_to_null, first_word, model_number, sanitize,
                                      tracked_brand, tracked_id, utrim)
from shelfline.functions.urls import absolutize, resolve_url
from shelfline.operators import payloads
from shelfline.operators.markup import (CHILD, Field, Sel, chain_at, extract_records, html_elements, html_pages,
                                        inner_markup, nearest_node, page_info)


class Markup(NamedTuple):
    pages: DataFrame      # one row per page: request_id, html and page columns
    elements: DataFrame   # element table of ``pages.html``

    @property
    def info(self) -> DataFrame:
        return page_info(self.pages)


def markup_of(live: DataFrame) -> Markup:
    """HTML pages of live captures and their element table."""
    pages = html_pages(live).withColumn("html", F.col("body"))
    return Markup(pages, html_elements(pages, html_col="html"))


def _with_page(records: DataFrame, mk: Markup) -> DataFrame:
    return records.withColumnRenamed("pos", "position").join(mk.info, "request_id")


def _t(col: str):
    return utrim(col)


# ---------------------------------------------------------------- data-attribute shop

DATA_ATTR_CARD = [Sel("div", classes=("category-products",)), CHILD, Sel("ul"), CHILD, Sel("li")]


def products_from_data_attrs(mk: Markup) -> DataFrame:
    """Cards of the data-attribute shop: fields from ``data-*`` attributes and card text."""
    rec = extract_records(mk.elements, DATA_ATTR_CARD, [
        Field("href", Sel("a", classes=("itemLink",)), "attr:href"),
        Field("source_id", Sel("a", classes=("quickViewAction",)), "attr:data-id"),
        Field("title", Sel("h6", classes=("title",))),
        Field("price_raw", Sel("span", classes=("itemPrice",))),
        Field("old_raw", Sel("span", classes=("itemOldPrice",))),
        Field("discount", Sel("span", classes=("discount",))),
        Field("currency", Sel("span", classes=("currency-text",))),
        Field("img_lazy", [Sel("div", classes=("img-bucket",)), Sel("img", classes=("img-size-medium",))],
              "attr:data-src"),
        Field("img_src", [Sel("div", classes=("img-bucket",)), Sel("img")], "attr:src"),
    ])
    a = F.col("attrs")
    r = _with_page(rec, mk)
    return r.select(
        "request_id", "position",
        resolve_url(_t("href"), "page_base").alias("url"),
        _t(a.getItem("data-ean")).alias("ean"),
        _t(a.getItem("data-name")).alias("name"),
        _t(a.getItem("data-brand-name")).alias("brand_name"),
        normalize_price(_t("price_raw")).alias("price"),
        normalize_price(_t("old_raw")).alias("old_price"),
        _t("discount").alias("discount"),
        _t(F.coalesce("img_lazy", "img_src")).alias("image_url"),
        _t("source_id").alias("source_id"),
        _t(a.getItem("data-id-winner-unit")).alias("id_winner_unit"),
        _t("title").alias("title"),
        _t(a.getItem("data-category-name")).alias("category"),
        _t("currency").alias("currency"),
        F.col("url").alias("found_on"),
        "site", "seq", F.col("price_raw").alias("raw_price"))


def spec_pairs_from_definitions(mk: Markup) -> DataFrame:
    """Each ``dt`` under ``#specs-full`` with its following ``dd``; icons give 'n' or 'y'."""
    el = mk.elements
    sib = Window.partitionBy("request_id", "parent_node").orderBy("sib_pos").rowsBetween(1, Window.unboundedFollowing)
    siblings = el.filter(F.col("tag").isin("dt", "dd")).withColumn(
        "next_dd", F.first(F.when(F.col("tag") == "dd", F.col("node_id")), ignorenulls=True).over(sib))
    dts = siblings.filter((F.col("tag") == "dt") & chain_at([Sel(id="specs-full"), Sel("dt")])).select(
        "request_id", "node_id", "next_dd", "text")
    x_icon, check_icon = Sel("i", classes=("fi-x",)), Sel("i", classes=("fi-check",))
    icons = (el.filter(x_icon.predicate() | check_icon.predicate())
             .select("request_id", nearest_node(Sel("dd")).alias("next_dd"),
                     x_icon.predicate().cast("int").alias("x"), check_icon.predicate().cast("int").alias("check"))
             .groupBy("request_id", "next_dd").agg(F.max("x").alias("x"), F.max("check").alias("check")))
    dds = el.filter(F.col("tag") == "dd").select("request_id", F.col("node_id").alias("next_dd"),
                                                F.col("text").alias("dd_text"))
    pairs = (dts.join(dds, ["request_id", "next_dd"], "left").join(icons, ["request_id", "next_dd"], "left")
             .filter(utrim("text") != ""))
    value = (F.when(F.col("x") == 1, F.lit("n")).when(F.col("check") == 1, F.lit("y")).otherwise(utrim("dd_text")))
    key = F.translate(F.lower(utrim("text")), " `", "_'")
    w = Window.partitionBy("request_id").orderBy("node_id")
    return pairs.select("request_id", (F.row_number().over(w) - 1).cast("int").alias("pos"),
                        key.alias("key"), value.alias("value"))


def spec_pages_definitions(mk: Markup) -> DataFrame:
    """Pages of the data-attribute shop that hold ``#specs-full``."""
    roots = mk.elements.filter(Sel(id="specs-full").predicate()).select("request_id").distinct()
    return mk.info.join(roots, "request_id", "left_semi")


# ---------------------------------------------------------------- microdata shop

def products_from_microdata(mk: Markup) -> DataFrame:
    """Cards of the microdata shop: itemprop price, quick-view id, the card's own image."""
    rec = extract_records(mk.elements, Sel("div", classes=("product-item",)), [
        Field("href", [Sel("span", classes=("product-name",)), CHILD, Sel("a")], "attr:href"),
        Field("name", [Sel("span", classes=("product-name",)), CHILD, Sel("a")]),
        Field("ean", Sel("button", class_is="button mt-tooltip show-quickview"), "attr:data-id"),
        Field("price_raw", Sel("meta", attr_is=(("itemprop", "price"),)), "attr:content"),
        Field("old_raw", Sel("span", classes=("beforeprice",))),
        Field("discount", [Sel("div", classes=("save-percent-container",)), CHILD, Sel("label")]),
        Field("image_url", [Sel("span", classes=("front", "margin-image")), CHILD, Sel("img")], "attr:src"),
    ])
    r = _with_page(rec, mk)
    name = sanitize("name")
    return r.select(
        "request_id", "position",
        _t("href").alias("url"),
        _t("ean").alias("ean"),
        name.alias("name"),
        sanitize(first_word("name")).alias("brand_name"),
        normalize_price(_t("price_raw")).alias("price"),
        normalize_price(_t("old_raw")).alias("old_price"),
        _t("discount").alias("discount"),
        _t("image_url").alias("image_url"),
        F.lit("SAR").alias("currency"),
        F.lit("").alias("specs"),
        F.col("url").alias("found_on"),
        "site", "seq", F.col("price_raw").alias("raw_price"), _t("name").alias("raw_name"))


# ---------------------------------------------------------------- tracking-attribute shop

def html_from_json(live: DataFrame) -> DataFrame:
    """Markup of a capture: a JSON object's top-level string values joined, or the body itself."""
    texts = live.filter(F.col("content").isNull() & F.col("body").isNotNull())
    obj = payloads.json_object("body")
    m = F.from_json("body", "map<string,variant>")  # a VARIANT object would sort its keys
    strings = F.filter(F.map_values(m), lambda v: F.schema_of_variant(v) == "STRING")
    joined = F.array_join(F.transform(strings, lambda v: v.try_cast("string")), "")
    is_json = obj.isNotNull()
    return texts.select("*", is_json.alias("is_json"),
                        F.when(is_json, F.coalesce(joined, F.lit(""))).otherwise(F.col("body")).alias("html"))


def tracking_markup(live: DataFrame) -> Markup:
    pages = html_from_json(live)
    return Markup(pages, html_elements(pages, html_col="html"))


TRACKING_CARD = [Sel("ul", classes=("products-grid",)), CHILD, Sel("li")]
BADGE = Sel("span", classes=("gift-summary__icon-amount",))


def tracking_card_records(mk: Markup) -> DataFrame:
    link = [Sel("h3", classes=("product-name",)), CHILD, Sel("a")]
    return extract_records(mk.elements, TRACKING_CARD, [
        Field("href", Sel("a", classes=("product-image",)), "attr:href"),
        Field("title", link, "attr:title"),
        Field("onclick", link, "attr:onclick"),
        Field("micro", Sel(attr_is=(("itemprop", "price"),)), "attr:content"),
        Field("span_price", Sel("span", id_has="product-price")),
        Field("span_old", Sel("span", id_has="old-price")),
        Field("badge", BADGE),
        Field("badge_inner", BADGE, "inner"),
        Field("image_url", Sel("img", id_has="product-collection-image"), "attr:data-src"),
    ])


def products_from_tracking_attrs(mk: Markup) -> DataFrame:
    """Cards of the tracking shop: brand and id from the click-tracking text,
    microdata price or span prices and the discount badge."""
    r = _with_page(tracking_card_records(mk), mk)
    micro = F.col("micro").isNotNull()
    price = F.when(micro, normalize_price(_t("micro"))).otherwise(normalize_price(_t("span_price")))
    old = F.when(~micro, normalize_price(_t("span_old")))
    discount = F.when(~micro, _t("badge"))
    return r.select(
        "request_id", "position",
        _t("href").alias("url"),
        backticks("title").alias("name"),
        backticks(tracked_brand("onclick")).alias("brand_name"),
        tracked_id("onclick").alias("ean"),
        price.alias("price"), old.alias("old_price"), sanitize(discount).alias("discount"),
        _t("image_url").alias("image_url"),
        F.lit("SAR").alias("currency"),
        F.col("url").alias("page_url"),
        "site", "seq",
        F.when(micro, F.col("micro")).otherwise(F.col("span_price")).alias("raw_price"),
        F.col("onclick"))


def tracking_badges(mk: Markup) -> DataFrame:
    """Raw inner markup of every card's discount badge (for label cleaning)."""
    rec = tracking_card_records(mk).select("request_id", F.col("pos").alias("position"), "badge_inner")
    return inner_markup(rec, mk.pages, "badge_inner", html_col="html")


def detail_from_microdata_page(mk: Markup) -> DataFrame:
    """Product pages of the tracking shop (pages with ``.product__name``)."""
    el = mk.elements
    has = el.filter(Sel(classes=("product__name",)).predicate()).select("request_id").distinct()
    rec = extract_records(el.join(has, "request_id", "left_semi"), None, [
        Field("name", Sel(classes=("product__name",))),
        Field("brand", Sel(classes=("product__manufacturer",))),
        Field("micro", Sel(attr_is=(("itemprop", "price"),)), "attr:content"),
        Field("special", [Sel("p", classes=("special-price",)), CHILD, Sel("span", class_is="price")], take="second"),
        Field("old", [Sel("p", classes=("old-price",)), CHILD, Sel("span", class_is="price")], take="second"),
        Field("badge", BADGE),
        Field("image_url", Sel("img", classes=("cloudzoom",)), "attr:src"),
    ])
    r = rec.join(mk.info, "request_id")
    price = F.coalesce(normalize_price(_t("micro")), normalize_price(_t("special")))
    return r.select(
        "request_id", "url",
        sanitize("name").alias("name"),
        sanitize(blank_to_null(_t("brand"))).alias("brand_name"),
        price.alias("price"),
        normalize_price(_t("old")).alias("old_price"),
        _t("badge").alias("discount"),
        _t("image_url").alias("image_url"),
        "site", "seq")


# ---------------------------------------------------------------- mixed shop, HTML

def script_call_link(href) -> object:
    """The first single-quoted argument of a ``javascript:`` call."""
    return F.when(F.col(href).rlike(r"'[^']*'"), F.regexp_extract(href, r"'([^']*)'", 1))


def pick_price(col: str):
    return normalize_price(col, grouping=True)


def _box_fields() -> list[Field]:
    return [
        Field("href", Sel("a"), "attr:href", child=True),
        Field("image_url", Sel("img"), "attr:src"),
        Field("now", Sel("div", classes=("price-now",))),
        Field("was", Sel("div", classes=("price-was",))),
        Field("save", [Sel("div", classes=("saveText",)), Sel("span")]),
    ]


def _box_columns():
    price = pick_price("now")
    old = pick_price("was")
    save = _t("save")
    return [
        absolutize(script_call_link("href"), "base_url").alias("url"),
        _t("image_url").alias("image_url"),
        F.col("url").alias("found_on"),
        price.alias("price"),
        F.when(~old.eqNullSafe(price), old).alias("old_price"),
        F.when(save != "", save).alias("discount"),
        "site", "seq",
        script_call_link("href").alias("link"),
        F.col("now").alias("raw_price"),
    ]


def listing_from_boxes(mk: Markup) -> DataFrame:
    """``productbox`` cards of the mixed shop's HTML listings."""
    rec = extract_records(mk.elements, Sel(class_is="productbox"), _box_fields())
    return _with_page(rec, mk).select("request_id", "position", *_box_columns())


VIEWER_ESCAPES = (("\\u003c", "<"), ("\\u003e", ">"), ("\\u0027", "'"))


def html_from_attribute(mk: Markup) -> DataFrame:
    """Markup carried escaped in ``page-viewer`` ``content`` attributes, as new documents."""
    viewers = mk.elements.filter((F.col("tag") == "page-viewer") & F.col("attrs").getItem("content").isNotNull())
    html = F.col("attrs").getItem("content")
    for lit, ch in VIEWER_ESCAPES:
        html = F.replace(html, F.lit(lit), F.lit(ch))
    w = Window.partitionBy("request_id").orderBy("node_id")
    return viewers.select("request_id", (F.row_number().over(w) - 1).cast("int").alias("position"),
                          html.alias("html"))


def listing_from_slides(mk: Markup) -> DataFrame:
    """``slideprodbox`` cards inside the embedded viewer markup of the mixed shop's pages."""
    docs = html_from_attribute(mk).withColumn("doc_id", F.concat_ws("#", "request_id", F.col("position").cast("string")))
    inner = html_elements(docs, id_col="doc_id", html_col="html")
    rec = extract_records(inner, Sel(class_is="slideprodbox"), _box_fields())
    outer = docs.select(F.col("doc_id").alias("request_id"), F.col("request_id").alias("outer_id"),
                        F.col("position").alias("viewer"))
    j = rec.join(outer, "request_id").drop("request_id").withColumnRenamed("outer_id", "request_id")
    w = Window.partitionBy("request_id").orderBy("viewer", "pos")
    j = j.withColumn("position", (F.row_number().over(w) - 1).cast("int")).drop("pos")
    return j.join(mk.info, "request_id").select("request_id", "position", *_box_columns())


def split_second_rest(crumbs):
    """Category is the second crumb; the third and later crumbs joined by '/' are the sub-category."""
    category = F.try_element_at(crumbs, F.lit(2))
    sub = F.when(F.size(crumbs) >= 3, F.array_join(F.slice(crumbs, 3, 1 << 20), "/"))
    return category, sub


def detail_from_breadcrumb_page(mk: Markup) -> DataFrame:
    """Product pages of the mixed shop (pages with ``li.modelno``)."""
    el = mk.elements
    has = el.filter(Sel("li", classes=("modelno",)).predicate()).select("request_id").distinct()
    rec = extract_records(el.join(has, "request_id", "left_semi"), None, [
        Field("model", Sel("li", classes=("modelno",))),
        Field("title", [Sel(id="pageTitle"), CHILD, Sel("span"), CHILD, Sel("span")], take="last"),
        Field("crumbs", [Sel(id="siteMapPath"), CHILD, Sel("span"), Sel("a")], take="all"),
        Field("now", [Sel("div", classes=("newpricebox",)), Sel("li", classes=("price2",))]),
        Field("was", Sel("li", classes=("oldprice2",))),
        Field("save", [Sel(classes=("saveText",)), CHILD, Sel("span")]),
        Field("image_url", Sel(id="mainImagePreview"), "attr:src"),
    ])
    r = rec.join(mk.info, "request_id")
    crumbs = F.transform(F.coalesce("crumbs", F.array().cast("array<string>")), lambda c: utrim(c))
    category, sub = split_second_rest(crumbs)
    name = _t("title")
    price = pick_price("now")
    old = pick_price("was")
    save = _t("save")
    return r.select(
        "request_id", "url",
        model_number("model").alias("ean"),
        name.alias("name"),
        first_word(name).alias("brand_name"),
        category.alias("category"), sub.alias("sub_category"),
        price.alias("price"),
        F.when(~old.eqNullSafe(price), old).alias("old_price"),
        F.when(save != "", save).alias("discount"),
        _t("image_url").alias("image_url"),
        crumbs.alias("crumbs"),
        "site", "seq", F.col("now").alias("raw_price"))


def spec_pairs_from_lists(mk: Markup, layout: str) -> DataFrame:
    """Label/value pairs of HTML spec lists ('mixed_listing' or 'tracking_attrs' layout)."""
    el = mk.elements
    if layout == "mixed_listing":
        rec = extract_records(el, [Sel("div", id="FullSpec"), CHILD, Sel("ul")], [
            Field("key", Sel("li", class_is="value"), child=True),
            Field("value", Sel("li"), take="last", child=True),
        ])
    else:
        rec = extract_records(el, [Sel("div", id="specifications"), Sel("li", class_is="product-attributes__item")], [
            Field("key", Sel(class_is="product-attributes__label")),
            Field("value", Sel(class_is="product-attributes__value")),
        ])
    kept = rec.select("request_id", "cnode", utrim("key").alias("key"), utrim("value").alias("value")).filter(
        F.col("key").isNotNull() & (F.col("key") != ""))
    w = Window.partitionBy("request_id").orderBy("cnode")
    return kept.select("request_id", (F.row_number().over(w) - 1).cast("int").alias("pos"), "key", "value",
                       F.lit(layout).alias("layout"))


def spec_list_pages(mk: Markup, layout: str) -> DataFrame:
    """Detail pages whose spec lists are read (pages holding the list root)."""
    root = Sel("li", classes=("modelno",)) if layout == "mixed_listing" else Sel(classes=("product__name",))
    ids = mk.elements.filter(root.predicate()).select("request_id").distinct()
    return mk.info.join(ids, "request_id", "left_semi")
