"""Helpers that several operators share: stored steps, row identity and checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import state_path

#: Rows of a few narrow columns; about 50 MB in memory.
BROADCAST_ROWS = 500_000
#: Python functions that run in a stored step get texts in batches of bounded size.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share, and read it back.

    Later steps start from the files, so a lost executor never repeats the work before them.
    """
    path, conf = state_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}"), df.sparkSession.conf
    usual = conf.get(_BATCH_BYTES)
    conf.set(_BATCH_BYTES, "4m")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_BATCH_BYTES, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if a count shows at most ``max_rows`` rows, else unmarked.

    Meant for stored, narrow tables, where the count is cheap; beyond the bound the join shuffles.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def text_key(text: str = "text") -> Column:
    """Tells rows apart that repeat a document id with another text."""
    return F.xxhash64(F.col(text))
