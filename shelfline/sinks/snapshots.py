"""Table snapshots.

Parquet has no UPDATE: every job that changes the catalog writes a complete
new version into a fresh folder and never overwrites its input.  Folders
live under the session's shared checkpoint folder unless a path is given.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import state_path


def new_version_path(spark: SparkSession, table: str, base: str | None = None) -> str:
    """A fresh, unused folder for the next version of ``table``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    name = f"{stamp}-{uuid.uuid4().hex[:12]}"
    return os.path.join(base or state_path(spark, "tables"), table, name)


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new Parquet version at ``path`` (error if it exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def snapshot(spark: SparkSession, df: DataFrame, table: str, partition_by: tuple[str, ...] = (),
             base: str | None = None) -> DataFrame:
    """Write a new version of ``table`` and return it read back."""
    path = write_snapshot(df, new_version_path(spark, table, base), partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
