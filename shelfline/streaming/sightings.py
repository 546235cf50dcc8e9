"""First sightings of product URLs on a stream of captures.

A crawl forgets the URLs it has seen when it ends.  On a stream, a URL is
forgotten once no page has shown it for the length of a horizon, in the time of
the pages.  The sightings of a URL thus fall into runs, and each run is reported
once, by its first card in store order.

Cards of all shops are read from each micro-batch with the same functions as in
the batch jobs.  Runs that later pages can still extend are kept as state, one
folder per batch; the others are written out.  As runs are merged by their times
alone, the order in which pages arrive changes nothing, as long as none comes
later than the allowed lateness.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators.caching import released
from shelfline.plans import shops
from shelfline.session import last_batch, path_exists, stream_reader
from shelfline.sources.profiles import Inputs
from shelfline.sources.schemas import CAPTURES
from shelfline.sources.tables import table_path

KEY = ["site", "url"]
SIGHTING_COLUMNS = ["site", "url", "request_id", "position", "seq", "fetched_at"]
HORIZON = LATENESS = dt.timedelta(days=2)
RUNS = ("site string, url string, begun timestamp, ended timestamp, "
        "first struct<seq: bigint, position: int, request_id: string, fetched_at: timestamp>")


def card_sightings(inputs: Inputs) -> DataFrame:
    """Every card of every successful fetch, with the fetch's request and time. ``inputs`` has to count all fetches."""
    cards = shops.union_sites(shops.card_frames(inputs), extra=("seq",)).filter("url IS NOT NULL")
    fetches = inputs.captures.select(F.col("capture_id").cast("string").alias("fetch"), "request_id", "fetched_at").dropDuplicates(["fetch"])
    return cards.select(*KEY, F.col("request_id").alias("fetch"), "position", "seq").join(fetches, "fetch").select(*SIGHTING_COLUMNS)


def to_runs(sightings: DataFrame, horizon: dt.timedelta) -> DataFrame:
    """Sightings as short runs. Those of a URL within one stretch of the horizon's length belong together, which thins out very frequent URLs early."""
    stretch = F.floor(F.unix_micros("fetched_at") / F.lit(int(horizon.total_seconds() * 1e6)))
    card = F.struct("seq", F.col("position").cast("int").alias("position"), "request_id", "fetched_at")
    return sightings.groupBy(*KEY, stretch.alias("stretch")).agg(
        F.min("fetched_at").alias("begun"), F.max("fetched_at").alias("ended"), F.min(card).alias("first")).drop("stretch")


def merged_runs(runs: DataFrame, horizon: dt.timedelta) -> DataFrame:
    """Runs of a URL that are no more than the horizon apart, as one."""
    in_time = Window.partitionBy(*KEY).orderBy("begun", "ended")
    so_far = F.max("ended").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("begun") > so_far + F.lit(horizon), F.lit(True)).cast("int")
    return (runs.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*KEY, "run").agg(F.min("begun").alias("begun"), F.max("ended").alias("ended"), F.min("first").alias("first")).drop("run"))


def take_batch(spark: SparkSession, root: str, state_dir: str, horizon: dt.timedelta, lateness: dt.timedelta):
    """foreachBatch function: merge this batch's sightings into the open runs and write out those that are over."""
    def run(batch: DataFrame, batch_id: int) -> None:
        def folder(name: str, number: int) -> str:
            return os.path.join(state_dir, name, f"batch_id={number}")

        with released():
            runs = to_runs(card_sightings(Inputs(spark, root, captures=batch.drop("content").withColumn("content", F.lit(None).cast("binary")), shared=True, all_fetches=True)), horizon)
            if batch_id > 0:
                runs = runs.unionByName(spark.read.schema(RUNS).parquet(folder("open", batch_id - 1)))
            merged_runs(runs, horizon).write.mode("overwrite").parquet(folder("merged", batch_id))
        merged = spark.read.schema(RUNS).parquet(folder("merged", batch_id))
        # a page that late could still reach back over the horizon
        over = F.col("ended") < F.lit(merged.agg(F.max("ended")).first()[0]).cast("timestamp") - F.lit(horizon + lateness)
        merged.filter(over).write.mode("overwrite").parquet(folder("over", batch_id))
        merged.filter(F.coalesce(~over, F.lit(True))).write.mode("overwrite").parquet(folder("open", batch_id))
    return run


def first_seen_stream(spark: SparkSession, root: str, state_dir: str, horizon: dt.timedelta = HORIZON, lateness: dt.timedelta = LATENESS,
                      captures_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every capture file not processed yet; return the first sighting of each run so far."""
    stream = stream_reader(spark, captures_path or table_path(root, "captures"), CAPTURES, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(take_batch(spark, root, state_dir, horizon, lateness))
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    last = last_batch(spark, os.path.join(state_dir, "open"))
    if last is None:
        return spark.createDataFrame([], RUNS).select(*KEY, "first.*").select(*SIGHTING_COLUMNS)
    runs = spark.read.schema(RUNS).parquet(os.path.join(state_dir, "open", f"batch_id={last}"))
    if path_exists(spark, os.path.join(state_dir, "over")):
        runs = runs.unionByName(spark.read.schema(RUNS).parquet(os.path.join(state_dir, "over")).select(*runs.columns))
    return runs.select(*KEY, "first.*").select(*SIGHTING_COLUMNS)
