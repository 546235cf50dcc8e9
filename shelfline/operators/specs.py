"""Product specifications: pairs from detail pages, folded into one map per page.

``collect_specs`` groups by the detail page only, which bounds every group
by the size of one page.  Duplicate keys are resolved inside the group with
higher-order functions (the pair with the largest ``pos`` wins), so the fold
needs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import spec_key, utrim
from shelfline.operators import payloads

PAIR_COLUMNS = ["request_id", "pos", "key", "value"]


def product_pages(live: DataFrame) -> DataFrame:
    """Search-shop detail pages: JSON objects whose ``product`` is an object (not null)."""
    product = F.try_variant_get(F.try_parse_json("body"), "$.product", "variant")
    pages = live.filter(payloads.may_hold('"product"')).filter(F.schema_of_variant(product).startswith("OBJECT"))
    return payloads.parse(pages, payloads.PRODUCT_DETAIL)


def spec_pairs_from_json(live: DataFrame) -> DataFrame:
    """One pair per ``product.specifications[]`` entry; name and value as given."""
    return spec_pairs_of(product_pages(live))


def spec_pairs_of(pages: DataFrame) -> DataFrame:
    """The pairs of pages that :func:`product_pages` has parsed."""
    return pages.select("request_id", F.posexplode("j.product.specifications").alias("pos", "s")).select(
        "request_id", "pos", F.col("s.name").alias("key"), F.col("s.value").alias("value"))


def fold_pairs(pairs: DataFrame) -> DataFrame:
    """(request_id, specs_map, specs) from pairs; the largest pos wins per key.

    specs is compact JSON with keys sorted by code point and non-ASCII text as is.
    """
    grouped = pairs.groupBy("request_id").agg(
        F.collect_list(F.struct(F.col("key"), (-F.col("pos")).alias("neg_pos"), F.col("value"))).alias("ps"))
    # sort by key, then by pos descending; keep the first entry of each key
    ordered = F.array_sort("ps")
    deduped = F.filter(ordered, lambda x, i: (i == 0) | (x["key"] != F.get(ordered, i - 1)["key"]))
    entries = F.transform(deduped, lambda x: F.struct(x["key"].alias("key"), x["value"].alias("value")))
    m = F.map_from_entries(entries)
    return grouped.select("request_id", m.alias("specs_map"), F.to_json(m).alias("specs"))


def collect_specs(pages: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per detail page (pages without pairs give an empty map and '{}')."""
    folded = fold_pairs(pairs.filter(F.col("key").isNotNull()))
    empty = F.create_map().cast("map<string,string>")
    return (pages.select("request_id").distinct()
            .join(folded, "request_id", "left")
            .select("request_id", F.coalesce("specs_map", empty).alias("specs_map"),
                    F.coalesce("specs", F.lit("{}")).alias("specs")))


def normalized_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs with keys normalized (trimmed, lower-cased, '_' for spaces); empty keys dropped."""
    return pairs.withColumn("key", spec_key("key")).filter(F.col("key") != "")


def trimmed(col: str) -> Column:
    return utrim(col)
