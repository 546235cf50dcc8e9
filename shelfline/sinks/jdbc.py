"""Publishing the catalog to a relational database, one table per shop.

Spark's JDBC writer batches the inserts (``batchsize`` rows per round trip,
one transaction per partition), instead of one commit per row.  Each shop is
written on its own, so a failing shop is reported and does not lose the rows
of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.prices import price_text
from shelfline.sources.schemas import CATALOG_COLUMNS

PUBLISH_COLUMNS = [c for c in CATALOG_COLUMNS]


def publish_rows(rows: DataFrame) -> DataFrame:
    """Catalog rows in the published layout: prices as text with two decimals, '' when null."""
    return rows.select(*[price_text(c).alias(c) if c in ("price", "old_price") else F.col(c)
                         for c in PUBLISH_COLUMNS])


def publish_jdbc(spark: SparkSession, rows: DataFrame, url: str, properties: dict,
                 batch_size: int = 1000) -> tuple[DataFrame | None, dict[str, str]]:
    """Append each shop's rows to the table named after the shop (created if missing).

    Returns the union of the shops' tables read back (with ``table_name``)
    and a report of the shops whose write failed.
    """
    props = {"batchsize": str(batch_size), **properties}
    out = publish_rows(rows)
    sites = [r["site"] for r in rows.select("site").distinct().collect()]
    failures: dict[str, str] = {}
    for site in sites:
        try:
            out.filter(F.col("site") == site).write.jdbc(url, site, mode="append", properties=props)
        except Exception as exc:
            failures[site] = f"{type(exc).__name__}: {exc}"
    back = None
    for site in sites:
        if site in failures:
            continue
        t = spark.read.jdbc(url, site, properties=props).select(F.lit(site).alias("table_name"), "*")
        back = t if back is None else back.unionByName(t)
    return back, failures
