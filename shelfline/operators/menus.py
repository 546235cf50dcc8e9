"""Category menus: from menu pages to listing links with category context.

JSON menus are unnested with ``posexplode`` (array order is kept in the
positions).  HTML menus are matched over the element table of
:mod:`shelfline.operators.markup`.  Every menu row carries ``position``, its
0-based order among the rows of its page, computed by a window per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import utrim
from shelfline.operators import payloads
from shelfline.operators.markup import CHILD, Field, Sel, extract_records, match, nearest_index, nearest_node

MENU_COLUMNS = ["request_id", "position", "category", "sub_category", "url"]


def _number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    w = Window.partitionBy("request_id").orderBy(*order)
    return df.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


# ---------------------------------------------------------------- feed shop: script menu

NAV_MARK = "window.nav="


def _json_object_end(text: Column) -> Column:
    """1-based index of the brace closing the JSON object that starts ``text``,
    or -1; braces inside strings are ignored.  A scan with ``aggregate``."""
    init = F.struct(F.lit(0).alias("d"), F.lit(False).alias("q"), F.lit(False).alias("e"),
                    F.lit(-1).alias("end"), F.lit(0).alias("i"))

    def step(st, c):
        i = st["i"] + 1
        in_q = st["q"]
        esc = in_q & ~st["e"] & (c == "\\")
        quote = F.when(in_q, F.when(st["e"], F.lit(True)).when(c == '"', F.lit(False)).otherwise(F.lit(True))
                       ).otherwise(c == '"')
        depth = (F.when(in_q, st["d"]).when(c == "{", st["d"] + 1).when(c == "}", st["d"] - 1)
                 .otherwise(st["d"]))
        end = F.when(~in_q & (c == "}") & (st["d"] == 1), i).otherwise(F.lit(-1))
        nxt = F.struct(depth.alias("d"), quote.alias("q"), esc.alias("e"), end.alias("end"), i.alias("i"))
        return F.when(st["end"] >= 0, st).otherwise(nxt)

    return F.aggregate(F.split(text, ""), init, step)["end"]


def json_from_script(live: DataFrame) -> DataFrame:
    """The JSON object assigned to ``window.nav`` in the page's inline script.

    ``nav_json`` is the exact text from after the first ``window.nav=`` to the
    brace that closes the object; null when the object does not close.
    """
    pages = live.filter(F.col("body").contains(NAV_MARK) & F.col("content").isNull())
    after_first = F.expr(f"substr(body, instr(body, '{NAV_MARK}') + {len(NAV_MARK)})")
    end = _json_object_end(after_first)
    nav = F.when(after_first.startswith("{") & (end > 0), F.substring(after_first, F.lit(1), end))
    keep = [c for c in ("site", "seq", "base_url") if c in live.columns]
    return pages.select("request_id", "url", nav.alias("nav_json"), *keep)


def menu_from_json_tree(scripts: DataFrame) -> DataFrame:
    """Listing requests from the feed shop's menu tree.

    Top node (category) -> child group -> leaf with a non-empty URL; the
    listing URL is ``base_url + 'api/feed/v2/u' + leaf url`` and the
    sub-category ``group/leaf``.
    """
    m = scripts.withColumn("m", F.from_json("nav_json", payloads.NAV_MENU))
    top = m.select("request_id", "base_url", "seq", F.posexplode("m.menu").alias("i", "t")).filter(
        F.col("t.children").isNotNull())
    grp = top.select("*", F.posexplode("t.children").alias("j", "g")).filter(F.col("g.children").isNotNull())
    leaf = grp.select("*", F.posexplode("g.children").alias("k", "l"))
    leaf_url = F.col("l.url")
    leaf = leaf.filter((F.schema_of_variant(leaf_url) == "STRING") & (leaf_url.try_cast("string") != ""))
    rows = leaf.select(
        "request_id", "seq", "i", "j", "k",
        F.col("t.title").alias("category"),
        F.col("g.title").alias("group_title"),
        F.col("l.title").alias("leaf_title"),
        F.concat("g.title", F.lit("/"), "l.title").alias("sub_category"),
        F.concat("base_url", F.lit("api/feed/v2/u"), leaf_url.try_cast("string")).alias("url"))
    return _number_rows(rows, ["i", "j", "k"])


# ---------------------------------------------------------------- mixed shop: four-level JSON menu

def mixed_menu_pages(live: DataFrame) -> DataFrame:
    parsed = payloads.parse(live, payloads.MIXED_MENU)
    return parsed.filter(F.col("j.Categories").isNotNull())


def menu_family_links(pages: DataFrame) -> DataFrame:
    """Every family and sub-family ``Link`` of the menu, in array order, with its role."""
    keep = [c for c in ("site", "base_url") if c in pages.columns]
    fam = (pages.select("request_id", "seq", *keep, F.posexplode("j.Categories").alias("a", "c"))
           .select("*", F.posexplode("c.Columns").alias("b", "col"))
           .select("*", F.posexplode("col.Families").alias("f", "fam")))
    subs = fam.select("request_id", "seq", *keep, "a", "b", "f", F.col("fam.Link").alias("family_link"),
                      F.posexplode_outer("fam.SubFamilies").alias("s", "sub"))
    return subs


def menu_leaf_links(live: DataFrame) -> DataFrame:
    """Each sub-family's link, or the family's own when it has no sub-families."""
    subs = menu_family_links(mixed_menu_pages(live))
    link = F.when(F.col("s").isNull(), F.col("family_link")).otherwise(F.col("sub.Link"))
    keep = [c for c in ("site", "base_url") if c in subs.columns]
    rows = subs.select("request_id", "seq", *keep, "a", "b", "f", F.coalesce("s", F.lit(-1)).alias("s"),
                       link.alias("link")).filter(F.col("link").isNotNull() & (F.col("link") != ""))
    return _number_rows(rows, ["a", "b", "f", "s"])


def all_menu_links(live: DataFrame) -> DataFrame:
    """Every Link value (families and sub-families) of live menu captures."""
    subs = menu_family_links(mixed_menu_pages(live))
    keep = [c for c in ("site", "base_url") if c in subs.columns]
    fam = subs.select("request_id", "seq", *keep, "a", "b", "f", F.lit(-1).alias("s"), F.col("family_link").alias("link"))
    sub = subs.filter(F.col("s").isNotNull()).select("request_id", "seq", *keep, "a", "b", "f", "s",
                                                     F.col("sub.Link").alias("link"))
    return fam.unionByName(sub).dropDuplicates(["request_id", "a", "b", "f", "s"]).filter(
        F.col("link").isNotNull() & (F.col("link") != ""))


def route_link(link: Column) -> tuple[Column, Column]:
    """(kind, url) of a menu link, or a null kind for a dropped link.

    Links containing '/products/' or '/promotions/' are listings, rewritten
    by inserting one segment before the last: 'CategoryProducts' after a
    'products' segment, 'ProductsPageProducts' after 'promotions', else
    'ProductListingProducts'.  Other links are judged by the text after the
    last '-': more than 5 digits with a value above 100 is a product, other
    digits are dropped, anything else is a listing.
    """
    is_listing = link.contains("/products/") | link.contains("/promotions/")
    head = F.regexp_extract(link, r"^(.*)/[^/]*$", 1)
    last = F.regexp_extract(link, r"/([^/]*)$", 1)
    before = F.regexp_extract(head, r"([^/]*)$", 1)
    inserted = (F.when(before == "products", F.lit("CategoryProducts"))
                .when(before == "promotions", F.lit("ProductsPageProducts"))
                .otherwise(F.lit("ProductListingProducts")))
    rewritten = F.concat(head, F.lit("/"), inserted, F.lit("/"), last)
    tail = F.substring_index(link, "-", -1)
    digits = tail.rlike(r"^[0-9]+$")
    value = tail.try_cast("decimal(38,0)")
    is_product = digits & (F.length(tail) > 5) & (value > 100)
    kind = (F.when(is_listing, F.lit("listing")).when(is_product, F.lit("product"))
            .when(digits, F.lit(None)).otherwise(F.lit("listing")))
    url = F.when(is_listing, rewritten).when(kind.isNotNull(), link)
    return kind, url


def route_category_links(live: DataFrame) -> DataFrame:
    """One row per distinct non-empty menu link: link, kind, url (relative, as routed)."""
    links = all_menu_links(live).select("link").distinct()
    kind, url = route_link(F.col("link"))
    return links.select("link", kind.alias("kind"), url.alias("url")).filter(F.col("kind").isNotNull())


def routed_menu_links(live: DataFrame) -> DataFrame:
    """menu_leaf_links rows routed, keeping page order (for attach_context)."""
    leaves = menu_leaf_links(live)
    kind, url = route_link(F.col("link"))
    return leaves.select("*", kind.alias("kind"), url.alias("routed")).filter(F.col("kind").isNotNull())


def menu_product_links(live: DataFrame) -> DataFrame:
    """Menu links of families and sub-families that lead to a product, in page order."""
    rows = _number_rows(all_menu_links(live), ["a", "b", "f", "s"])
    kind, url = route_link(F.col("link"))
    return rows.select("*", kind.alias("kind"), url.alias("routed")).filter(F.col("kind") == "product")


# ---------------------------------------------------------------- search shop: static pages

def section_links(live: DataFrame) -> DataFrame:
    """Links of the first section of the first data block of static pages, appended to the page URL."""
    parsed = payloads.parse(live, payloads.SEARCH_PAGE).filter(F.col("j.type") == "static")
    first = F.try_element_at(F.try_element_at(F.col("j.data"), F.lit(1))["sections"], F.lit(1))
    links = parsed.select("request_id", "seq", F.posexplode(first["sectionLinks"]).alias("position", "e"), "url")
    u = F.col("e.url")
    return links.filter(F.schema_of_variant(u) == "STRING").select(
        "request_id", F.col("position").cast("int"), F.concat("url", u.try_cast("string")).alias("url"), "seq")


def cumulative_paths(leaves: DataFrame) -> DataFrame:
    """Legacy sub-category paths: group title, then each leaf title so far within the group."""
    w = (Window.partitionBy("request_id", "group_key").orderBy("position")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    titles = F.collect_list("leaf_title").over(w)
    return leaves.select("request_id", "position", "url",
                         F.concat_ws("/", F.concat(F.array("group_title"), titles)).alias("legacy_sub_category"))


# ---------------------------------------------------------------- HTML menus

def menu_from_popups(mk) -> DataFrame:
    """Tracking shop: level-one links of each ``popup<N>`` panel under the ``menu<N>`` heading."""
    el = mk.elements
    panel = [Sel("div", id="custommenu"), CHILD, Sel("div", id_re=r"^popup[0-9]+$")]
    link_sel = Sel("a", class_is="menu-desktop__link level1")
    links = (el.filter(link_sel.predicate())
             .withColumn("_pi", nearest_index(panel)).filter(F.col("_pi").isNotNull())
             .withColumn("n", F.regexp_extract(F.get(F.col("anc"), F.col("_pi"))["id"], r"([0-9]+)$", 1)))
    head_sel = [Sel("div", id_re=r"^menu[0-9]+$"), CHILD, Sel("a")]
    heads = (match(el, head_sel)
             .withColumn("n", F.regexp_extract(F.element_at(F.col("anc"), -1)["id"], r"([0-9]+)$", 1))
             .groupBy("request_id", "n").agg(F.min(F.struct("node_id", "text"))["text"].alias("heading")))
    rows = (links.join(heads, ["request_id", "n"], "left")
            .select("request_id", "node_id", utrim("heading").alias("category"),
                    utrim("text").alias("sub_category"), utrim(F.col("attrs").getItem("href")).alias("url")))
    rows = rows.join(mk.info.select("request_id", "seq"), "request_id")
    return _number_rows(rows, ["node_id"])


def menu_from_nested_lists(mk) -> DataFrame:
    """Microdata shop: category li, group li and leaf links three levels down.

    The sub-category is ``group/leaf`` for every leaf (it never accumulates).
    """
    el = mk.elements
    cat_sel = Sel("li", class_has=" parent parent-sub")
    grp_sel = Sel("li", class_has="level1 groups item")
    title = [Sel("a"), Sel("span")]
    cats = extract_records(el, cat_sel, [Field("t", [cat_sel, CHILD] + title)])
    grps = extract_records(el, grp_sel, [Field("t", [grp_sel, CHILD] + title)])
    leaves = (match(el, [grp_sel, CHILD, Sel("div", class_is="groups-wrapper"), CHILD, Sel("ul"), CHILD,
                         Sel("li", class_has="level", not_=Sel(class_has="first")), CHILD, Sel("a")])
              .withColumn("grp", nearest_node(grp_sel))
              .withColumn("cat", nearest_node(cat_sel)))
    g = grps.select("request_id", F.col("cnode").alias("grp"), utrim("t").alias("group_title"))
    c = cats.select("request_id", F.col("cnode").alias("cat"), utrim("t").alias("category"))
    rows = (leaves.join(g, ["request_id", "grp"], "left").join(c, ["request_id", "cat"], "left")
            .select("request_id", "node_id", "category", "group_title", F.col("grp").alias("group_key"),
                    utrim("text").alias("leaf_title"),
                    F.concat("group_title", F.lit("/"), utrim("text")).alias("sub_category"),
                    F.col("attrs").getItem("href").alias("url")))
    rows = rows.join(mk.info.select("request_id", "seq"), "request_id")
    return _number_rows(rows, ["node_id"])
