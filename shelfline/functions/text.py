"""Text cleaning as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utrim(col: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def backticks(col: Column | str) -> Column:
    """Apostrophes (U+0027) become backticks (U+0060); nulls stay null."""
    return F.replace(_c(col), F.lit("'"), F.lit("`"))  # translate looks up every character


def sanitize(col: Column | str) -> Column:
    """Backticks for apostrophes, then a Unicode trim."""
    return utrim(backticks(col))


def blank_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c != "", c)


def first_word(col: Column | str) -> Column:
    """The trimmed text up to, not including, its first space (all of it without one)."""
    return F.substring_index(utrim(col), " ", 1)


def quoted_value(col: Column | str, key: str) -> Column:
    """The single-quoted value after ``'key'`` + spaces + ':' + spaces, e.g. in
    ``dataLayer.push({'brand'   : 'Acme'})``; ``\\'`` inside it is unescaped."""
    pattern = r"'" + key + r"'\s*:\s*'((?:[^'\\]|\\.)*)'"
    raw = F.regexp_extract(_c(col), pattern, 1)
    found = _c(col).rlike(pattern)
    return F.when(found, F.regexp_replace(raw, r"\\'", "'"))


def tracked_brand(col: Column | str) -> Column:
    """Brand from click-tracking text; ``Non Branded`` means none."""
    brand = quoted_value(col, "brand")
    return F.when(brand != "Non Branded", brand)


def tracked_id(col: Column | str) -> Column:
    return quoted_value(col, "id")


def model_number(col: Column | str) -> Column:
    """``'Model No : MX-1 | RA2'`` gives ``'MX-1'``: cut before the first '|',
    take the text after the last ':', trim."""
    head = F.substring_index(_c(col), "|", 1)
    return utrim(F.substring_index(head, ":", -1))


def strip_bare_tags(col: Column | str) -> Column:
    """Remove the exact tags ``<span>``, ``</span>``, ``<p>``, ``</p>``, then trim."""
    return utrim(F.regexp_replace(_c(col), r"</?(span|p)>", ""))


def spec_key(col: Column | str) -> Column:
    """Normalized spec key: trimmed, lower-cased, space to '_', backtick to apostrophe."""
    return F.translate(F.lower(utrim(col)), " `", "_'")
