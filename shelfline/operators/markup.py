"""HTML pages as an element table, and selector matching over it.

``html_elements`` is the only place where markup crosses into Python: one
``mapInArrow`` pass per page with the standard library's ``html.parser``
produces one row per element in document order::

    request_id, node_id, parent_node, depth, sib_pos, end_node, tag,
    attrs map<string,string>, texts array<string>, text, anc array<struct>,
    inner_start, inner_end

``texts`` are the element's direct text nodes and ``text`` its whole text
content, entity-decoded.  ``anc`` lists the ancestors from the root down
(node id, tag, id and class attribute), so a selector chain such as
``[Sel("div", classes=("x",)), CHILD, Sel("ul"), Sel("li")]`` is a plain
column predicate over one row: no join is needed to match it, and an element
finds its nearest matching container from its own row.  ``inner_start`` and
``inner_end`` are the offsets of the element's inner markup in the parsed
text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.operators.caching import cached

ELEMENTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("parent_node", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("sib_pos", T.IntegerType()),
    T.StructField("end_node", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("anc", T.ArrayType(T.StructType([
        T.StructField("node", T.IntegerType()), T.StructField("tag", T.StringType()),
        T.StructField("id", T.StringType()), T.StructField("cls", T.StringType())]))),
    T.StructField("inner_start", T.IntegerType()),
    T.StructField("inner_end", T.IntegerType()),
])

_ARROW_SCHEMA = pa.schema([
    ("request_id", pa.string()), ("node_id", pa.int32()), ("parent_node", pa.int32()),
    ("depth", pa.int32()), ("sib_pos", pa.int32()), ("end_node", pa.int32()), ("tag", pa.string()),
    ("attrs", pa.map_(pa.string(), pa.string())), ("texts", pa.list_(pa.string())),
    ("text", pa.string()),
    ("anc", pa.list_(pa.struct([("node", pa.int32()), ("tag", pa.string()), ("id", pa.string()),
                                ("cls", pa.string())]))),
    ("inner_start", pa.int32()),
    ("inner_end", pa.int32()),
])

# Elements that never have content.
VOID_TAGS = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())

# A start tag of the key closes an open element of the listed tags, unless a
# boundary element (the second set) is more recent.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog dir div dl dd dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table ul".split())
P_SCOPE_BOUNDARY = frozenset("button table td th caption html marquee object applet template".split())

OUTPUT_ROWS = 20_000
#: A start tag in its most common form: attributes in double quotes, without character references.
_PLAIN_TAG = re.compile(r'<([a-zA-Z][a-zA-Z0-9-]*)((?:[ \t\n]+[a-zA-Z][-a-zA-Z0-9_:.]*="[^"&]*")*)[ \t\n]*>')
_PLAIN_ATTR = re.compile(r'([^\s="]+)="([^"]*)"')

# The parser runs in Python workers; ship this module's code with the task
# instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _TreeBuilder(HTMLParser):
    """Builds the element rows of one page (void and unclosed tags handled)."""

    def __init__(self, text: str):
        super().__init__(convert_charrefs=True)
        self.src = text
        self.at = 0                      # offset in the text of what is being handled
        self.rows: list[list] = []
        self.anc_of: list[dict] = []     # ancestor entry of each row
        self.stack: list[int] = []       # indexes into rows
        self.children: dict[int, int] = {}
        self.frags: list[str] = []
        self.root_children = 0
        self.tag_length: int | None = None  # of a start tag that the parser itself didn't read

    def updatepos(self, i: int, j: int) -> int:
        """Count characters alone; the parser's own lines and columns aren't needed."""
        self.at += max(0, j - i)
        return j

    def parse_starttag(self, i: int) -> int:
        """Read a tag in the most common form at once, and leave any other to the parser."""
        found = _PLAIN_TAG.match(self.rawdata, i)
        tag = found and found[1].lower()
        if not tag or tag in self.CDATA_CONTENT_ELEMENTS:
            return super().parse_starttag(i)
        self.tag_length = found.end() - i
        self.handle_starttag(tag, [(name.lower(), value) for name, value in _PLAIN_ATTR.findall(found[2])] if found[2] else ())
        self.tag_length = None
        return found.end()

    def _open(self, tag: str, attrs, self_closing: bool = False) -> None:
        node = len(self.rows)
        parent = self.rows[self.stack[-1]][0] if self.stack else -1
        if self.stack:
            sib = self.children.get(parent, 0)
            self.children[parent] = sib + 1
        else:
            sib = self.root_children
            self.root_children += 1
        amap: dict[str, str] = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        inner = self.at + (self.tag_length or len(self.get_starttag_text() or ""))
        path = [self.anc_of[i] for i in self.stack]
        # node_id, parent, depth, sib, end, tag, attrs, texts, text, path, inner_start, inner_end, frag_start
        row = [node, parent, len(self.stack), sib, node, tag, amap, [], None, path, inner, inner, len(self.frags)]
        self.rows.append(row)
        self.anc_of.append({"node": node, "tag": tag, "id": amap.get("id"), "cls": amap.get("class")})
        if tag in VOID_TAGS or self_closing:
            self._finish(len(self.rows) - 1, inner)
        else:
            self.stack.append(len(self.rows) - 1)

    def _finish(self, idx: int, inner_end: int) -> None:
        row = self.rows[idx]
        row[4] = len(self.rows) - 1
        row[8] = "".join(self.frags[row[12]:])
        row[11] = inner_end

    def _close_to(self, pos: int, inner_end: int) -> None:
        while len(self.stack) > pos:
            self._finish(self.stack.pop(), inner_end)

    def _find_open(self, tags, boundary) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.rows[self.stack[i]][5]
            if t in tags:
                return i
            if t in boundary:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        here = self.at
        if tag in CLOSES_P:
            i = self._find_open({"p"}, P_SCOPE_BOUNDARY)
            if i >= 0:
                self._close_to(i, here)
        if tag in IMPLIED_END:
            tags, boundary = IMPLIED_END[tag]
            i = self._find_open(tags, boundary)
            if i >= 0:
                self._close_to(i, here)
        self._open(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, self_closing=True)

    def handle_endtag(self, tag):
        here = self.at
        for i in range(len(self.stack) - 1, -1, -1):
            if self.rows[self.stack[i]][5] == tag:
                self._close_to(i, here)
                return

    def handle_data(self, data):
        self.frags.append(data)
        if self.stack:
            self.rows[self.stack[-1]][7].append(data)

    def result(self) -> list[list]:
        self.close()
        self._close_to(0, len(self.src))
        for row in self.rows:
            if row[8] is None:
                row[8] = "".join(self.frags[row[12]:])
        return self.rows


def parse_html(text: str) -> list[list]:
    """Element rows of one document (see the module docstring for the columns)."""
    builder = _TreeBuilder(text)
    try:
        builder.feed(text)
    except AssertionError:
        pass
    return builder.result()


def _element_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {n: [] for n in _ARROW_SCHEMA.names}

    def flush():
        batch = pa.RecordBatch.from_pydict(
            {**cols, "attrs": [list(a.items()) for a in cols["attrs"]]}, schema=_ARROW_SCHEMA)
        for v in cols.values():
            v.clear()
        return batch

    for batch in batches:
        ids = batch.column("request_id").to_pylist()
        docs = batch.column("html").to_pylist()
        for rid, doc in zip(ids, docs):
            if doc is None:
                continue
            for r in parse_html(doc):
                cols["request_id"].append(rid)
                cols["node_id"].append(r[0])
                cols["parent_node"].append(r[1])
                cols["depth"].append(r[2])
                cols["sib_pos"].append(r[3])
                cols["end_node"].append(r[4])
                cols["tag"].append(r[5])
                cols["attrs"].append(r[6])
                cols["texts"].append(r[7])
                cols["text"].append(r[8])
                cols["anc"].append(r[9])
                cols["inner_start"].append(r[10])
                cols["inner_end"].append(r[11])
            if len(cols["request_id"]) >= OUTPUT_ROWS:
                yield flush()
    if cols["request_id"]:
        yield flush()


def is_html(body: Column | str = "body") -> Column:
    """A text body that is markup: '<' comes first, after any white space and byte order mark."""
    b = F.col(body) if isinstance(body, str) else body
    return b.isNotNull() & b.rlike(r"^(?U:[\s\x{FEFF}])*<")


def html_pages(live: DataFrame) -> DataFrame:
    """Live captures whose body is HTML (no images, no JSON)."""
    return live.filter(F.col("content").isNull() & is_html("body"))


def html_elements(pages: DataFrame, id_col: str = "request_id", html_col: str = "body",
                  persist: bool = True) -> DataFrame:
    """The element table of the pages' markup (one Python pass per page).

    Only the id and markup columns cross into Python; filter the pages
    (site, layout, page kind) before calling, since filters do not pass
    through ``mapInArrow``.  The result is persisted by default because every
    selector step of a job reads it again.
    """
    src = pages.select(F.col(id_col).cast("string").alias("request_id"), F.col(html_col).alias("html"))
    out = src.mapInArrow(_element_batches, ELEMENTS_SCHEMA)
    return cached(out) if persist else out


# ---------------------------------------------------------------- selectors

class _View:
    """Accessors of one element of a row: the element itself or one of its ancestors."""

    def __init__(self, index: Column | None = None):
        if index is None:
            self.tag = F.col("tag")
            self.id = F.col("attrs").getItem("id")
            self.cls = F.col("attrs").getItem("class")
            self.attrs = F.col("attrs")
        else:
            a = F.get(F.col("anc"), index)
            self.tag, self.id, self.cls, self.attrs = a["tag"], a["id"], a["cls"], None


def _has_token(cls: Column, token: str) -> Column:
    return F.coalesce(F.array_contains(F.split(F.trim(cls), r"\s+"), token), F.lit(False))


@dataclass(frozen=True)
class Sel:
    """One compound selector: tag, id, class tokens, exact or substring class,
    attribute tests and an optional negation.

    Attribute tests other than id and class apply only to the element itself
    (the last step of a chain); ancestors carry only tag, id and class.
    """
    tag: str | None = None
    id: str | None = None
    classes: tuple[str, ...] = ()
    class_is: str | None = None
    class_has: str | None = None
    attr_is: tuple[tuple[str, str], ...] = ()
    attr_has: tuple[tuple[str, str], ...] = ()
    attr_exists: tuple[str, ...] = ()
    id_has: str | None = None
    id_prefix: str | None = None
    id_re: str | None = None
    not_: "Sel | None" = None

    def predicate(self, view: _View | None = None) -> Column:
        v = view or _View()
        conds: list[Column] = []
        if self.tag:
            conds.append(v.tag == self.tag)
        if self.id is not None:
            conds.append(v.id == self.id)
        if self.id_has is not None:
            conds.append(v.id.contains(self.id_has))
        if self.id_prefix is not None:
            conds.append(v.id.startswith(self.id_prefix))
        if self.id_re is not None:
            conds.append(v.id.rlike(self.id_re))
        for c in self.classes:
            conds.append(_has_token(v.cls, c))
        if self.class_is is not None:
            conds.append(v.cls == self.class_is)
        if self.class_has is not None:
            conds.append(v.cls.contains(self.class_has))
        if self.attr_is or self.attr_has or self.attr_exists:
            if v.attrs is None:
                raise ValueError("attribute tests apply only to the last step of a selector chain")
            for k, val in self.attr_is:
                conds.append(v.attrs.getItem(k) == val)
            for k, val in self.attr_has:
                conds.append(v.attrs.getItem(k).contains(val))
            for k in self.attr_exists:
                conds.append(v.attrs.getItem(k).isNotNull())
        if self.not_ is not None:
            conds.append(~self.not_.predicate(v))
        out = F.lit(True)
        for c in conds:
            out = out & F.coalesce(c, F.lit(False))
        return out


CHILD = ">"
DESCENDANT = " "


def _blocks(chain: Sequence | Sel) -> list[list[Sel]]:
    """Split a chain into runs joined by the child combinator."""
    items = [chain] if isinstance(chain, Sel) else list(chain)
    blocks: list[list[Sel]] = []
    comb = DESCENDANT
    for item in items:
        if item in (CHILD, DESCENDANT):
            comb = item
            continue
        if comb == CHILD and blocks:
            blocks[-1].append(item)
        else:
            blocks.append([item])
        comb = DESCENDANT
    return blocks


def _block_at(block: list[Sel], end: Column | None) -> Column:
    """The block matches with its last selector at ancestor index ``end`` (None: the element)."""
    n = F.size("anc")
    out = F.lit(True)
    for j, sel in enumerate(reversed(block)):
        if end is None:
            view = _View() if j == 0 else _View(n - j)
        else:
            view = _View(end - j)
        out = out & sel.predicate(view)
    return out


def _block_matcher(block: list[Sel]):
    return lambda q: _block_at(block, q)


def chain_at(chain: Sequence | Sel, end: Column | None = None) -> Column:
    """True when ``chain`` matches with its last step at ancestor index ``end`` (None: the row itself).

    Runs joined by descendant combinators are placed greedily at the nearest
    matching ancestors, which finds a match whenever one exists.
    """
    blocks = _blocks(chain)
    last = blocks[-1]
    ok = _block_at(last, end)
    start = (F.size("anc") if end is None else end) - (len(last) - 1)
    for block in reversed(blocks[:-1]):
        m = len(block)
        idx = F.when(start > 0, F.array_max(F.filter(F.sequence(F.lit(0), start - 1), _block_matcher(block))))
        ok = ok & idx.isNotNull() & (idx - (m - 1) >= 0)
        start = idx - (m - 1)
    return F.coalesce(ok, F.lit(False))


def nearest_index(chain: Sequence | Sel) -> Column:
    """Index in ``anc`` of the nearest ancestor where ``chain`` matches, or null."""
    n = F.size("anc")
    return F.when(n > 0, F.array_max(F.filter(F.sequence(F.lit(0), n - 1), lambda i: chain_at(chain, i))))


def nearest_node(chain: Sequence | Sel) -> Column:
    """Node id of the nearest ancestor where ``chain`` matches, or null."""
    return F.get(F.col("anc"), nearest_index(chain))["node"]


def match(elements: DataFrame, chain: Sequence | Sel) -> DataFrame:
    """Elements matching a selector chain (one filter, no join)."""
    return elements.filter(chain_at(chain))


@dataclass(frozen=True)
class Field:
    """A value taken from elements matching ``chain`` inside a container.

    value: 'text' (text content), 'own' (direct texts joined), 'first_text'
    (first direct text), 'attr:<name>' or 'inner' (inner markup offsets, see
    :func:`inner_markup`).  take: 'first', 'last', 'all' or 'second'.
    ``child=True`` takes only direct children of the container.
    """
    name: str
    chain: Sequence | Sel
    value: str = "text"
    take: str = "first"
    child: bool = False
    extra: dict = field(default_factory=dict)


def _value(f: Field) -> Column:
    if f.value == "text":
        return F.col("text")
    if f.value == "own":
        return F.array_join("texts", "")
    if f.value == "first_text":
        return F.try_element_at("texts", F.lit(1))
    if f.value.startswith("attr:"):
        return F.col("attrs").getItem(f.value[5:])
    if f.value == "inner":
        return F.concat_ws(":", F.col("inner_start").cast("string"), F.col("inner_end").cast("string"))
    raise ValueError(f"unknown field value {f.value!r}")


def containers(elements: DataFrame, chain: Sequence | Sel | None) -> DataFrame:
    """Matching container elements with ``pos``, their 0-based order on the page."""
    if chain is None:
        roots = elements.filter(F.col("parent_node") == -1).groupBy("request_id").agg(
            F.min("node_id").alias("node_id"))
        return roots.withColumn("pos", F.lit(0)).withColumn("attrs", F.create_map().cast("map<string,string>"))
    w = Window.partitionBy("request_id").orderBy("node_id")
    return match(elements, chain).select("request_id", "node_id", "attrs", "text", "texts",
                                         (F.row_number().over(w) - 1).cast("int").alias("pos"))


def extract_records(elements: DataFrame, container: Sequence | Sel | None, fields: Sequence[Field]) -> DataFrame:
    """One row per container with the chosen field values (null when absent).

    Containers and field candidates are read in one pass: each candidate
    finds its container from its own ancestor list (the nearest ancestor
    matching the container chain), and one aggregation per (request_id,
    container) folds all fields and the container's own columns.  Only the
    filtered candidate rows are shuffled (by page), never the whole element
    table.
    """
    flags = {f.name: chain_at(f.chain) for f in fields}
    any_field = F.lit(False)
    for c in flags.values():
        any_field = any_field | c
    if container is None:
        is_cont = F.col("parent_node") == -1
    else:
        is_cont = chain_at(container)
    cands = elements.filter(any_field | is_cont).select(
        "request_id", "node_id", "anc", "tag", "attrs", "text", "texts", "inner_start", "inner_end",
        is_cont.alias("_is_cont"), *[flags[f.name].alias(f"_m_{i}") for i, f in enumerate(fields)])
    if container is None:
        cands = cands.withColumn("cnode", F.lit(0)).withColumn("_is_child", F.lit(False))
    else:
        # a column of its own, and no filter on it, so that each row's ancestors are searched once
        cands = cands.withColumn("_at", F.when(~F.col("_is_cont"), nearest_index(container)))
        cands = cands.withColumns({
            "cnode": F.when(F.col("_is_cont"), F.col("node_id")).otherwise(F.get(F.col("anc"), F.col("_at"))["node"]),
            "_is_child": F.coalesce(F.col("_at") == F.size("anc") - 1, F.lit(False))})
    own = F.col("_is_cont") & ((F.col("node_id") == F.col("cnode")) | F.lit(container is None))
    aggs = [F.max(own.cast("int")).alias("_has"),
            F.min(F.when(own, F.col("node_id"))).alias("_self"),
            F.first(F.when(own, F.col("attrs")), ignorenulls=True).alias("attrs"),
            F.first(F.when(own, F.col("text")), ignorenulls=True).alias("text"),
            F.first(F.when(own, F.col("texts")), ignorenulls=True).alias("texts")]
    for i, f in enumerate(fields):
        ok = F.col(f"_m_{i}") & _value(f).isNotNull()
        if container is not None:
            ok = ok & ~own
            if f.child:
                ok = ok & F.col("_is_child")
        pick = F.when(ok, F.struct("node_id", _value(f).alias("value")))
        if f.take == "first":
            aggs.append(F.min(pick)["value"].alias(f.name))
        elif f.take == "last":
            aggs.append(F.max(pick)["value"].alias(f.name))
        elif f.take in ("all", "second"):
            arr = F.transform(F.array_sort(F.collect_list(pick)), lambda x: x["value"])
            arr = F.when(F.size(arr) > 0, arr)
            aggs.append((arr if f.take == "all" else F.try_element_at(arr, F.lit(2))).alias(f.name))
        else:
            raise ValueError(f"unknown take {f.take!r}")
    folded = cands.groupBy("request_id", "cnode").agg(*aggs).filter(F.col("_has") == 1)
    if container is None:
        return folded.withColumn("pos", F.lit(0)).withColumn("cnode", F.col("_self")).drop("_has", "_self")
    w = Window.partitionBy("request_id").orderBy("cnode")
    return folded.withColumn("pos", (F.row_number().over(w) - 1).cast("int")).drop("_has", "_self")


def inner_markup(records: DataFrame, sources: DataFrame, col: str, html_col: str = "body") -> DataFrame:
    """Replace an 'inner' field (offsets) by the markup text it points at."""
    src = sources.select("request_id", F.col(html_col).alias("_html"))
    j = records.join(src, "request_id", "left")
    start = F.split(col, ":").getItem(0).cast("int")
    end = F.split(col, ":").getItem(1).cast("int")
    text = F.when(F.col(col).isNotNull(), F.substring(F.col("_html"), start + 1, end - start))
    return j.withColumn(col, text).drop("_html")


def page_info(pages: DataFrame) -> DataFrame:
    """Per page: site, seq, url and the base for relative links (final URL, else URL)."""
    cols = ["request_id", "site", "seq", "url", F.coalesce("final_url", "url").alias("page_base")]
    extra = [c for c in ("base_url", "layout", "page_size") if c in pages.columns]
    return pages.select(*cols, *extra)
