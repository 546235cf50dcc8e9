"""Nightly price refresh from new listing pages.

Captures are read as a stream.  Each micro-batch takes the prices on its
listing pages, older fetches of a request included, and merges them into the
latest price per product URL: the one last by (seq, position) wins, whatever
the order in which pages arrive.  A batch writes the merged prices to a folder
of its own, from those of the batch before, so nothing grows but the number of
products, and a restart or a replayed batch changes nothing.  Detail pages and
images are never read.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.caching import released
from shelfline.operators.catalog_table import apply_updates, as_of_literal
from shelfline.operators.ordering import last_by
from shelfline.plans.full import refresh_updates
from shelfline.session import last_batch, stream_reader
from shelfline.sources.profiles import Inputs
from shelfline.sources.schemas import CAPTURES
from shelfline.sources.tables import read_table, table_path

KEY = ["site", "url"]
TEXTS = ["new_price", "new_old", "discount"]
#: One page can show a product twice at one place, in different blocks; its values then decide.
ORDER = ["seq", "position", *TEXTS]


def merge_prices(spark: SparkSession, root: str, prices_dir: str):
    """foreachBatch function: write the latest prices after this batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        now = as_of_literal(dt.datetime.now(dt.timezone.utc))
        with released():
            found = refresh_updates(Inputs(spark, root, captures=batch, all_fetches=True))
            if found is None:  # no shop can be refreshed
                return
            new = found.filter("price IS NOT NULL AND url IS NOT NULL").select(
                *KEY, "seq", F.col("position").cast("int").alias("position"), F.col("price").alias("new_price"), F.col("old_price").alias("new_old"), "discount", now.alias("changed_at"))
            if batch_id > 0:
                before = spark.read.schema(new.schema).parquet(os.path.join(prices_dir, f"batch_id={batch_id - 1}"))
                same = F.lit(True)
                for text in TEXTS:
                    same = same & F.col(text).eqNullSafe(F.col(f"before.{text}"))
                latest = last_by(before.unionByName(new), KEY, ORDER).alias("latest")
                new = latest.join(before.select(*KEY, F.struct(*TEXTS, "changed_at").alias("before")), KEY, "left").withColumn(
                    "changed_at", F.when(same, F.col("before.changed_at")).otherwise(F.col("changed_at"))).drop("before")
            else:
                new = last_by(new, KEY, ORDER)
            new.write.mode("overwrite").parquet(os.path.join(prices_dir, f"batch_id={batch_id}"))
    return run


def daily_price_ingest(spark: SparkSession, root: str, state_dir: str, captures_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every capture file not processed yet; return the stored catalog with the latest listing prices.

    ``update_date`` of a changed row is the time of the batch that last changed its prices.
    """
    prices_dir = os.path.join(state_dir, "prices")
    stream = stream_reader(spark, captures_path or table_path(root, "captures"), CAPTURES, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(merge_prices(spark, root, prices_dir))
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    stored, last = read_table(spark, root, "stored_products"), last_batch(spark, prices_dir)
    if last is None:
        return stored
    return apply_updates(stored, spark.read.parquet(os.path.join(prices_dir, f"batch_id={last}")), "changed_at")
