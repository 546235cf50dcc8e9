"""Price parsing as column expressions.

Two rules turn raw price text into ``decimal(18,2)``:

* the catalog's **separator rule** (``grouping=False``): commas become dots,
  every dot but the last is dropped, everything but ASCII digits and that dot
  is dropped, and the rest is read as a decimal rounded half up.  So
  ``'1,299'`` gives 1.30 and ``'SR. 99'`` gives 0.99.  Text without a digit
  gives null.
* the **thousands-aware rule** (``grouping=True``): Arabic-Indic digits become
  ASCII, the first numeric token is taken, and a final group of exactly three
  digits marks every separator as a thousands mark; otherwise the last
  separator is the decimal point.

Everything stays in the JVM (``translate``, ``regexp_*``, ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.sources.schemas import MONEY

# Arabic-Indic (U+0660..U+0669) and Extended Arabic-Indic (U+06F0..U+06F9) digits, 0 to 9.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
EXTENDED_ARABIC_INDIC_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ASCII_DIGITS = "0123456789"

# Scale used before the final half-up rounding to two places.
_WIDE = "decimal(38,12)"


def _to_money(text: Column) -> Column:
    """Exact decimal text to decimal(18,2), rounded half up; null if unreadable."""
    return text.try_cast(_WIDE).try_cast(MONEY)


def ascii_digits(col: Column) -> Column:
    """Map Arabic-Indic digits to ASCII digits."""
    return F.translate(col, ARABIC_INDIC_DIGITS + EXTENDED_ARABIC_INDIC_DIGITS, ASCII_DIGITS * 2)


def separator_rule(col: Column) -> Column:
    """The catalog's separator rule (the last separator is the decimal point)."""
    dotted = F.replace(col, F.lit(","), F.lit("."))
    single_dot = F.regexp_replace(dotted, r"\.(?=[^.]*\.)", "")
    cleaned = F.regexp_replace(single_dot, r"[^0-9.]", "")
    return F.when(cleaned.rlike("[0-9]"), _to_money(cleaned))


def numeric_token(col: Column) -> Column:
    """The first run of digits, commas and dots that holds a digit ('' if none)."""
    return F.regexp_extract(ascii_digits(col), r"[0-9.,]*[0-9][0-9.,]*", 0)


def thousands_rule(col: Column) -> Column:
    """The thousands-aware rule on the first numeric token."""
    token = numeric_token(col)
    tail = F.regexp_extract(token, r"[.,]([0-9]*)$", 1)
    has_sep = token.rlike(r"[.,]")
    all_thousands = F.regexp_replace(token, r"[.,]", "")
    head = F.regexp_replace(F.regexp_replace(token, r"[.,][0-9]*$", ""), r"[.,]", "")
    with_point = F.concat(head, F.lit("."), tail)
    text = (F.when(~has_sep, token)
            .when(tail.rlike(r"^[0-9]{3}$"), all_thousands)
            .otherwise(with_point))
    return F.when(token != "", _to_money(text))


def normalize_price(col: Column | str, grouping: bool = False) -> Column:
    """Parse price text to decimal(18,2) by the separator or the thousands-aware rule."""
    col = F.col(col) if isinstance(col, str) else col
    return thousands_rule(col) if grouping else separator_rule(col)


def json_price(value: Column | str, grouping: bool = False) -> Column:
    """A price field read as VARIANT: JSON numbers keep their exact value,
    JSON strings go through :func:`normalize_price`; JSON null gives null."""
    v = F.col(value) if isinstance(value, str) else value
    kind = F.schema_of_variant(v)
    as_text = normalize_price(v.try_cast("string"), grouping)
    as_number = v.try_cast(_WIDE).try_cast(MONEY)
    return F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast(MONEY)).when(kind == "STRING", as_text).otherwise(as_number)


def variant_text(value: Column | str) -> Column:
    """A VARIANT field as text: strings as they are, numbers in their JSON form, null as null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.schema_of_variant(v) != "VOID", v.try_cast("string"))


def variant_int(value: Column | str) -> Column:
    """A VARIANT holding an integer as a JSON number or a numeric string, else null."""
    v = F.col(value) if isinstance(value, str) else value
    text = F.trim(variant_text(v))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def price_text(col: Column | str) -> Column:
    """A money value as stored text: exactly two decimals, '' when null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast(MONEY).cast("string"), F.lit(""))
