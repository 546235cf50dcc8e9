"""Readers for the tables the jobs work on.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Every reader applies the explicit schema
from :mod:`shelfline.sources.schemas`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources import schemas

_SCHEMAS = {
    "captures": schemas.CAPTURES,
    "shops": schemas.SHOPS,
    "stored_products": schemas.STORED_PRODUCTS,
    "price_updates": schemas.PRICE_UPDATES,
    "image_store": schemas.IMAGE_STORE,
    "seed_lines": schemas.SEED_LINES,
    "catalog_snapshots": schemas.CATALOG_SNAPSHOTS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the tables folder ``root`` with its schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_shops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shops")


def read_stored_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_products")


def read_price_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_updates")


def read_image_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_store")


def read_seed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seed_lines")
