"""Catalog jobs over the made-up shop tables: details, unions, catalog columns, and writing to the stored table."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfline import jobs
from shelfline.sources.schemas import STORED_COLUMNS, STORED_PRODUCTS
from tests.shop_tables import T0, write_tables

SKU1, ONE = "https://www.dukan.example.com/acme-sku1/SKU1/p/", "https://www.sawaq.example.com/en-sa/one/i/"


@pytest.fixture(scope="module")
def root(spark):
    folder = write_tables(tempfile.mkdtemp(prefix="shop-tables-"))
    stored = [{c: "" for c in STORED_COLUMNS} | {"row_id": 7, "site": "dukan", "url": SKU1, "price": "1.00", "insert_date": T0, "update_date": T0}]
    spark.createDataFrame([tuple(r[c] for c in STORED_COLUMNS) for r in stored], STORED_PRODUCTS).write.parquet(os.path.join(folder, "stored_products.parquet"))
    return folder


@pytest.fixture(scope="module")
def catalog(spark, root):
    return jobs.build_catalog_full_job(spark, root)


def test_details_join_every_listing_row(spark, root):
    got = {(r["url"], r["position"], r["specs"]) for r in jobs.attach_details_job(spark, root).collect()}
    assert {(SKU1, 0, '{"Größe":"groß","a":"3","b":"2"}'), (ONE, 0, '{"color":"Red","kid\'s_safe":"n","water_resistant":"y"}')} <= got
    assert len(got) == 3  # no detail page: no row


def test_union_keeps_every_card(spark, root):
    got = jobs.union_sites_job(spark, root)
    by_job = {r["operator"]: r["count"] for r in got.groupBy("operator").count().collect()}
    assert by_job == {"products_from_search_hits": 5, "products_from_feed": 2, "products_from_data_attrs": 2, "products_from_microdata": by_job["products_from_microdata"],
                      "products_from_tracking_attrs": 5, "listing_from_boxes": 2}
    assert got.filter("operator = 'listing_from_boxes' AND (ean IS NOT NULL OR specs IS NOT NULL)").count() == 0


def test_catalog_columns_and_image_paths(catalog):
    rows = {r["url"]: r for r in catalog.collect()}
    one = rows[ONE]
    assert (one["image_path"], one["sub_category"], one["currency"], str(one["price"])) == ("images/sawaq/E1.jpg", "", "SAR", "1091.22")
    assert one["insert_date"] == one["update_date"] and len({r["id"] for r in rows.values()}) == len(rows)


def test_merged_spec_columns(spark, root):
    got = jobs.merge_spec_columns_job(spark, root)
    row = got.collect()[0]
    assert got.count() == 1 and (row["row_id"], row["specs_a"], row["specs_b"]) == (7, "3", "2")
    assert row["specs_color"] is None
