"""Stored HTTP responses.

``captures`` holds one row per fetch.  The same request is often fetched more
than once (failures before a success, repeated successes), and some rows are
stored twice.  ``latest_captures`` keeps, per request, the newest successful
fetch; every other job reads only those "live" captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.sources import schemas

UNIT_SEP = "\u001f"


def read_captures(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read stored responses from Parquet or JSON lines with the fixed schema.

    JSON lines carry ``content`` as base64 text, which is decoded here.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.CAPTURES).parquet(path)
    if fmt in ("json", "jsonl"):
        T = schemas.T
        fields = [T.StructField("content", T.StringType()) if f.name == "content" else f
                  for f in schemas.CAPTURES.fields]
        raw = spark.read.schema(T.StructType(fields)).json(path)
        return raw.withColumn("content", F.unbase64("content"))
    raise ValueError(f"unsupported captures format: {fmt}")


def request_id(site: Column, locale: Column, method: Column, url: Column, body: Column) -> Column:
    """Hex SHA-256 of site, locale, method, URL and request body joined by U+001F.

    Null parts count as empty text.  The URL alone does not identify a
    request: paginated searches POST to one endpoint with different bodies.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in (site, locale, method, url, body)]
    return F.sha2(F.concat_ws(UNIT_SEP, *parts), 256)


def is_successful() -> Column:
    """Status 200 with a non-empty text body or binary content."""
    has_body = F.col("body").isNotNull() & (F.length("body") > 0)
    return (F.col("status") == 200) & (has_body | F.col("content").isNotNull())


def latest_captures(captures: DataFrame) -> DataFrame:
    """Newest successful capture per request_id, all columns unchanged.

    Failed fetches are filtered out before the shuffle, so a failure stored
    later never replaces a success.  The per-key top-1 window lets Spark run a
    partial group limit before the exchange (identical copies and older
    fetches are dropped map-side).
    """
    w = Window.partitionBy("request_id").orderBy(F.col("seq").desc(), F.col("capture_id").desc())
    return (captures.filter(is_successful())
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .drop("_rn"))


def without_bytes(captures: DataFrame) -> DataFrame:
    """Captures whose ``content`` only tells images apart: empty instead of the image bytes, so that no shuffle moves them."""
    return captures.withColumn("content", F.when(F.col("content").isNotNull(), F.lit(bytearray())))


def every_fetch(captures: DataFrame) -> DataFrame:
    """Each successful fetch as a page of its own, older fetches of a request included.

    ``request_id`` becomes the capture's id, because jobs tell pages apart by
    it.  Captures stored twice count once.
    """
    return captures.filter(is_successful()).dropDuplicates(["capture_id"]).withColumn("request_id", F.col("capture_id").cast("string"))
