"""Laws the jobs state: idempotence, independence of partitioning, stream equals batch."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shelfline.operators import catalog_table, pagination
from shelfline.operators.catalog_table import as_of_literal
from shelfline.operators.ordering import first_by
from shelfline.sources.tables import read_table, table_path
from shelfline.streaming.prices import price_update_stream
from tests.frames import spark_rows


def _root(tables_root):
    return os.path.join(tables_root, "sf0.01")


def test_refresh_twice_equals_once(spark, tables_root):
    root = _root(tables_root)
    stored, updates, shops = (read_table(spark, root, t) for t in ("stored_products", "price_updates", "shops"))
    once = catalog_table.refresh_prices(stored, updates, shops)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = catalog_table.refresh_prices(once, updates, shops, as_of="2027-01-01 00:00:00")
    assert spark_rows(once) == spark_rows(twice)


def test_dedupe_is_idempotent_and_unique(spark, tables_root):
    stored = read_table(spark, _root(tables_root), "stored_products")
    once = catalog_table.dedupe_stored_products(stored)
    assert once.groupBy("site", "url").count().filter("count > 1").count() == 0
    assert spark_rows(catalog_table.dedupe_stored_products(once)) == spark_rows(once)


def test_first_sighting_does_not_depend_on_partitioning(spark):
    rows = [("s", f"u{i % 7}", i // 3, i % 3, f"r{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "site string, url string, seq long, position int, request_id string")
    a = spark_rows(first_by(df, ["site", "url"]))
    b = spark_rows(first_by(df.repartition(7, "request_id"), ["site", "url"]))
    c = spark_rows(first_by(df.coalesce(1), ["site", "url"]))
    assert a == b == c and len(a) == 7


def test_repeated_page_cutoff(spark):
    # pages [a, b], [c, a], [a, d], [e] of one listing: the first two are kept, with 'a' twice
    pages = spark.createDataFrame([(f"p{i}", f"https://s/l?p={i}", "s", i) for i in (1, 2, 3, 4)],
                                  "request_id string, url string, site string, seq long")
    cards = spark.createDataFrame([("p1", 0, "a"), ("p1", 1, "b"), ("p2", 0, "c"), ("p2", 1, "a"), ("p3", 0, "a"),
                                   ("p3", 1, "d"), ("p4", 0, "e")], "request_id string, position int, url string")
    kept = pagination.drop_repeated_pages(pages, cards).orderBy("page").collect()
    assert [(k.request_id, k.page, k.cards) for k in kept] == [("p1", 1, 2), ("p2", 2, 2)]


def test_price_stream_equals_batch_refresh(spark, tables_root):
    root = _root(tables_root)
    stored, updates, shops = (read_table(spark, root, t) for t in ("stored_products", "price_updates", "shops"))
    state = tempfile.mkdtemp(prefix="price-stream-")
    streamed = price_update_stream(spark, stored, table_path(root, "price_updates"), shops, state)
    batch = catalog_table.refresh_prices(stored, updates, shops, as_of="2030-01-01 00:00:00")
    cols = [c for c in stored.columns if c != "update_date"]
    assert spark_rows(streamed.select(*cols)) == spark_rows(batch.select(*cols))
    # rows whose texts changed carry the batch time, the others keep their date
    changed = batch.filter(F.col("update_date") == as_of_literal("2030-01-01 00:00:00")).select("row_id")
    unchanged = streamed.join(changed, "row_id", "left_anti").join(
        stored.select("row_id", F.col("update_date").alias("old")), "row_id")
    assert unchanged.filter(~F.col("update_date").eqNullSafe(F.col("old"))).count() == 0
    # a restart over the same input adds nothing and changes nothing
    again = price_update_stream(spark, stored, table_path(root, "price_updates"), shops, state)
    assert spark_rows(again) == spark_rows(streamed)


def test_unmatched_updates_partition_the_input(spark, tables_root):
    root = _root(tables_root)
    stored, updates, shops = (read_table(spark, root, t) for t in ("stored_products", "price_updates", "shops"))
    bad = catalog_table.unmatched_price_updates(updates, stored, shops)
    assert bad.select("update_id").distinct().count() == bad.count()
    assert set(r.reason for r in bad.collect()) <= {"bad_price", "unknown_url"}


def test_price_changes_are_the_rows_a_refresh_dates(spark, tables_root):
    root = _root(tables_root)
    stored, updates, shops = (read_table(spark, root, t) for t in ("stored_products", "price_updates", "shops"))
    refreshed = catalog_table.refresh_prices(stored, updates, shops, as_of="2031-01-01 00:00:00")
    changes = catalog_table.price_changes(stored, refreshed)
    dated = refreshed.filter(F.col("update_date") == as_of_literal("2031-01-01 00:00:00")).select("row_id")
    assert sorted(r.row_id for r in changes.collect()) == sorted(r.row_id for r in dated.collect())
    assert changes.filter("price_before = price_after AND old_price_before = old_price_after "
                          "AND discount_before = discount_after").count() == 0
