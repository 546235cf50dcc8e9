"""JSON payload schemas and JSON-side page parsing.

JSON stays in the JVM: ``from_json`` with explicit schemas.  Fields whose
JSON type varies between pages (prices and page counts arrive as numbers or
as strings) are read as VARIANT, so a number keeps its exact value and a
string can still be cleaned as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Search-API shop: a search page (hits), a static page (sections) or a product detail.
SEARCH_PAGE = (
    "type string, canonical_url string, nbPages variant, "
    "search struct<page: variant, limit: variant>, "
    "breadcrumbs array<struct<name: string>>, "
    "hits array<struct<sku: string, name: string, brand: string, price: variant, sale_price: variant, "
    "image_key: string, url: string>>, "
    "data array<struct<sections: array<struct<sectionLinks: array<struct<url: variant>>>>>>, "
    "product variant"
)

PRODUCT_DETAIL = "product struct<sku: string, specifications: array<struct<name: string, value: string>>>"

# Feed shop: window.nav menu object and feed pages.
NAV_MENU = ("menu array<struct<title: string, url: variant, "
            "children: array<struct<title: string, url: variant, "
            "children: array<struct<title: string, url: variant>>>>>>")

FEED_PAGE = (
    "pages variant, search struct<page: variant>, "
    "data array<struct<sku: string, name: string, brand: struct<name: string>, price: variant, "
    "offerPrice: variant, discount: string, imageKey: string, link: string, highlights: array<string>>>"
)

# Mixed shop: four-level JSON menu and JSON listing pages.
MIXED_MENU = ("Categories array<struct<Columns: array<struct<Families: array<struct<Link: string, "
              "SubFamilies: array<struct<Link: string>>>>>>>>")

MIXED_LISTING = (
    "CurrentPage variant, MaxPage variant, "
    "Products array<struct<GtmProductFriendlyUrl: string, ImageUrl: string, activeprice: variant, "
    "ProductPrice: variant, SavingPercent: string>>"
)


def json_object(body: Column | str) -> Column:
    """The body as VARIANT when it parses as a JSON object, else null."""
    b = F.col(body) if isinstance(body, str) else body
    v = F.try_parse_json(b)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def may_hold(key: str, body: Column | str = "body") -> Column:
    """False only for text in which no JSON object can have ``key``; far cheaper than parsing.

    A key stands in the text as it is, or with letters written as ``\\u`` escapes.
    """
    b = F.col(body) if isinstance(body, str) else body
    return b.contains(key) | b.contains("\\u")


def parse(df: DataFrame, schema: str, body: str = "body", alias: str = "j") -> DataFrame:
    """Add column ``alias`` with ``body`` parsed by ``schema`` (null when not JSON)."""
    return df.withColumn(alias, F.from_json(F.col(body), schema))
