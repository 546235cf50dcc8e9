"""URL handling as column expressions (no Python on the row path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_query(url: Column | str) -> Column:
    """The URL without its query string (and fragment)."""
    return F.regexp_replace(_c(url), r"[?#].*$", "")


def strip_fragment(url: Column | str) -> Column:
    return F.regexp_replace(_c(url), r"#.*$", "")


def query_param(url: Column | str, name: str) -> Column:
    """Raw value of query parameter ``name`` or null when absent."""
    pattern = r"[?&]" + name + r"=([^&#]*)"
    return F.when(_c(url).rlike(pattern), F.regexp_extract(_c(url), pattern, 1))


def page_number(url: Column | str, names: tuple[str, ...] = ("page", "p")) -> Column:
    """Integer value of the first present page parameter, else 1."""
    values = [query_param(url, n).try_cast("int") for n in names]
    return F.coalesce(*values, F.lit(1))


def host_of(url: Column | str) -> Column:
    """Lower-cased host: text between '://' and the next '/', '?', '#' or end,
    without a user part or port."""
    authority = F.regexp_extract(_c(url), r"://([^/?#]*)", 1)
    no_user = F.regexp_replace(authority, r"^.*@", "")
    no_port = F.regexp_replace(no_user, r":[0-9]*$", "")
    return F.lower(no_port)


def absolutize(link: Column | str, base_url: Column | str) -> Column:
    """Make a shop link absolute against the shop's base URL (which ends in '/').

    Links with a scheme stay as they are; ``//host/..`` takes https; ``/path``
    drops its leading slash after the base; other text is appended to the base.
    """
    link_c, base = _c(link), _c(base_url)
    return (F.when(link_c.isNull(), F.lit(None))
            .when(link_c.rlike(SCHEME), link_c)
            .when(link_c.startswith("//"), F.concat(F.lit("https:"), link_c))
            .when(link_c.startswith("/"), F.concat(base, F.regexp_replace(link_c, "^/", "")))
            .otherwise(F.concat(base, link_c)))


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 on a path column, with higher-order functions."""
    segs = F.split(path, "/", -1)
    kept = F.aggregate(
        segs, F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
        .otherwise(F.concat(acc, F.array(s))))
    trailing = F.element_at(segs, -1).isin(".", "..")
    out = F.array_join(F.when(trailing, F.concat(kept, F.array(F.lit("")))).otherwise(kept), "/")
    needs = path.rlike(r"(^|/)\.\.?(/|$)")
    return F.when(needs, out).otherwise(path)


def resolve_url(href: Column | str, base: Column | str) -> Column:
    """Reference resolution of RFC 3986 section 5 (strict parser).

    Absolute references keep their text; ``//host`` keeps the base scheme;
    ``/path`` keeps scheme and host; relative paths merge with the base path;
    ``?q`` and ``#f`` replace query or fragment.  An empty reference gives the
    base without fragment.  Spaces and percent escapes are left alone.
    """
    h, b = _c(href), _c(base)
    scheme = F.regexp_extract(b, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    authority = F.regexp_extract(b, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/?#]*)", 1)
    base_path = F.regexp_extract(b, r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/?#]*)?([^?#]*)", 1)
    base_no_frag = strip_fragment(b)
    base_no_query = F.regexp_replace(b, r"[?#].*$", "")
    # merge: base path up to its last '/', or '/' when the base has an authority and an empty path
    merged_dir = F.when((authority != "") & (base_path == ""), F.lit("/")).otherwise(
        F.regexp_extract(base_path, r"^(.*/)", 1))

    def split_ref(ref: Column):
        path = F.regexp_extract(ref, r"^([^?#]*)", 1)
        rest = F.regexp_extract(ref, r"^[^?#]*(.*)$", 1)
        return path, rest

    abs_path, abs_rest = split_ref(h)
    prefix = F.concat(scheme, F.lit(":"), authority)
    return (F.when(h.isNull(), F.lit(None))
            .when(h == "", base_no_frag)
            .when(h.rlike(SCHEME), h)
            .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
            .when(h.startswith("/"), F.concat(prefix, remove_dot_segments(abs_path), abs_rest))
            .when(h.startswith("?"), F.concat(base_no_query, h))
            .when(h.startswith("#"), F.concat(base_no_frag, h))
            .otherwise(F.concat(prefix, remove_dot_segments(F.concat(merged_dir, abs_path)), abs_rest)))
