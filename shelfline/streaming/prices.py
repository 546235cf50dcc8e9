"""Price updates applied incrementally with Structured Streaming.

Each micro-batch keeps, per (site, url), its winning update (largest seq,
then update_id) and writes these winners into a folder named after the
batch id.  A replayed batch overwrites its own folder, and the stream's
checkpoint records which batches are done, so a restart neither loses nor
doubles an update.  The catalog after any number of batches is the stored
table with the overall winner per URL applied; an update that arrives late
never beats a larger seq seen earlier.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.catalog_table import apply_updates, latest_updates, resolve_update_urls
from shelfline.operators.ordering import last_by
from shelfline.session import stream_reader
from shelfline.sources.schemas import PRICE_UPDATES

WINNER_COLUMNS = ["site", "url", "seq", "update_id", "new_price", "new_old", "discount", "batch_time"]


def _winners_dir(state_dir: str) -> str:
    return os.path.join(state_dir, "winners")


def apply_batch(shops: DataFrame, state_dir: str):
    """foreachBatch function: write this batch's winner per URL under its batch id."""
    def run(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        winners = latest_updates(resolve_update_urls(batch, shops)).withColumn(
            "batch_time", F.to_timestamp(F.lit(now)))
        (winners.select(*WINNER_COLUMNS).write.mode("overwrite")
         .parquet(os.path.join(_winners_dir(state_dir), f"batch_id={batch_id}")))
    return run


def run_price_stream(spark: SparkSession, updates_path: str, shops: DataFrame, state_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every price update file not processed yet (restartable)."""
    stream = stream_reader(spark, updates_path, PRICE_UPDATES, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(apply_batch(shops, state_dir))
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_winners(spark: SparkSession, state_dir: str) -> DataFrame:
    """The overall winning update per (site, url) over all processed batches."""
    logged = spark.read.parquet(_winners_dir(state_dir))
    return last_by(logged, ["site", "url"], ["seq", "update_id"])


def refreshed_catalog(spark: SparkSession, stored: DataFrame, state_dir: str) -> DataFrame:
    """The stored catalog with the streamed winners applied; update_date is the winning batch's time."""
    winners = current_winners(spark, state_dir)
    return apply_updates(stored, winners, "batch_time")


def price_update_stream(spark: SparkSession, stored: DataFrame, updates_path: str, shops: DataFrame,
                        state_dir: str) -> DataFrame:
    run_price_stream(spark, updates_path, shops, state_dir)
    return refreshed_catalog(spark, stored, state_dir)
