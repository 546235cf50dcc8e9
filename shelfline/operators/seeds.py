"""Start requests: per shop and language, from a seed file, or one listing page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import utrim
from shelfline.functions.urls import host_of
from shelfline.sources.captures import request_id

REQUEST_COLUMNS = ["request_id", "site", "locale", "method", "url", "request_body", "kind", "page",
                   "category", "sub_category"]


def _requests(df: DataFrame) -> DataFrame:
    rid = request_id(F.col("site"), F.col("locale"), F.col("method"), F.col("url"), F.col("request_body"))
    return df.withColumn("request_id", rid).select(*REQUEST_COLUMNS)


def seed_requests(shops: DataFrame, sites: Sequence[str] | None = None,
                  listing_page: tuple[str, str] | None = None) -> DataFrame:
    """One GET per shop and locale at ``base_url + locale + '/'``; or, with
    ``listing_page=(site, url)``, one listing request for that page instead."""
    chosen = shops.filter(F.col("site").isin(list(sites))) if sites else shops
    nulls = {c: F.lit(None).cast("string") for c in ("request_body", "category", "sub_category")}
    if listing_page:
        site, url = listing_page
        one = shops.filter(F.col("site") == site).select(
            "site", F.element_at("locales", 1).alias("locale"), F.lit("GET").alias("method"),
            F.lit(url).alias("url"), F.lit("listing").alias("kind"), F.lit(1).alias("page"))
        return _requests(one.withColumns(nulls))
    seeds = chosen.select("site", "base_url", F.explode("locales").alias("locale")).select(
        "site", "locale", F.lit("GET").alias("method"), F.concat("base_url", "locale", F.lit("/")).alias("url"),
        F.lit("seed").alias("kind"), F.lit(1).alias("page"))
    return _requests(seeds.withColumns(nulls))


def normalize_seed_url(line: str = "line"):
    """Trimmed line with scheme and host lower-cased; the rest kept as it is."""
    t = utrim(line)
    m = r"^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*)(.*)$"
    has = t.rlike(m)
    url = F.concat(F.lower(F.regexp_extract(t, m, 1)), F.lower(F.regexp_extract(t, m, 2)),
                   F.regexp_extract(t, m, 3))
    return F.when(has, url).otherwise(t)


def read_seed_list(seed_lines: DataFrame, shops: DataFrame, site: str | None = None) -> DataFrame:
    """Distinct listing URLs of a one-URL-per-line seed file for one shop (all shops by default)."""
    chosen = shops.filter(F.col("site") == site) if site else shops
    hosts = chosen.select("site", host_of("base_url").alias("host"))
    urls = (seed_lines.select("line_no", normalize_seed_url().alias("url"))
            .filter(F.col("url") != "")
            .withColumn("host", host_of("url")))
    return (urls.join(hosts, "host")
            .groupBy("site", "url").agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("lines")))
