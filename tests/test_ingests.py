"""Streams over made-up captures in several batches, against batch jobs over all of them."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shelfline.plans.crossshop import first_seen
from shelfline.sources.profiles import Inputs
from shelfline.sources.schemas import STORED_COLUMNS, STORED_PRODUCTS
from shelfline.streaming.listing_prices import daily_price_ingest
from shelfline.streaming.sightings import first_seen_stream, merged_runs, to_runs
from tests.shop_tables import CAPTURE_SCHEMA, captures_rows, hit, search_page, write_tables


def write_rows(path: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=CAPTURE_SCHEMA), path)


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with all captures, and one with the same captures in three files."""
    root, parts = write_tables(tempfile.mkdtemp(prefix="shop-tables-")), tempfile.mkdtemp(prefix="captures-")
    rows = {r["capture_id"]: r for r in captures_rows()}
    # a newer fetch of the first listing page: one product dearer, one gone, one new
    newer = rows[1] | {"capture_id": 101, "seq": 1101, "fetched_at": rows[1]["fetched_at"] + dt.timedelta(hours=20), "body": search_page(1, [
        hit("SKU1", "120.00", 80), hit("SKU4", 30, name="Acme Mug"), hit("SKU2", "5")])}
    # the detail page of SKU2, at first without a product
    detail = rows[4] | {"capture_id": 104, "seq": 1104, "body": json.dumps({"product": {"sku": "SKU2", "specifications": []}})}
    rows = {**rows, 101: newer, 104: detail}
    write_rows(os.path.join(root, "captures.parquet"), [*rows.values()])
    late = {3, 52, 104, 11}  # details and a feed page that come after what leads to them
    menus_last = {40, 30, 10}
    old_last = {1}  # the older fetch arrives after the newer one
    last = menus_last | old_last | {104}
    batches = [[r for k, r in rows.items() if k not in late | last], [r for k, r in rows.items() if k in late - last], [r for k, r in rows.items() if k in last] + [rows[2]]]
    for k, batch in enumerate(batches):
        write_rows(os.path.join(parts, f"part-{k}.parquet"), batch)
        os.utime(os.path.join(parts, f"part-{k}.parquet"), (1_700_000_000 + k, 1_700_000_000 + k))
    stored = [("dukan", "https://www.dukan.example.com/acme-sku1/SKU1/p/", "1.00"), ("rayyan", "https://www.rayyan.example.com/en/p/kettle-2", "50.00"), ("sawaq", "u", "2.00")]
    stored = [{c: "" for c in STORED_COLUMNS} | {"row_id": k, "site": s, "url": u, "price": p, "insert_date": newer["fetched_at"], "update_date": newer["fetched_at"]}
              for k, (s, u, p) in enumerate(stored)]
    spark.createDataFrame([tuple(r[c] for c in STORED_COLUMNS) for r in stored], STORED_PRODUCTS).write.parquet(os.path.join(root, "stored_products.parquet"))
    return root, parts


def values(rows, columns) -> list[tuple]:
    return sorted(map(tuple, rows.select(*columns).collect()), key=repr)


def test_prices_do_not_depend_on_batches(spark, tables):
    root, parts = tables
    columns = [c for c in STORED_COLUMNS if c != "update_date"]
    whole = daily_price_ingest(spark, root, tempfile.mkdtemp(prefix="prices-"))
    split = daily_price_ingest(spark, root, tempfile.mkdtemp(prefix="prices-"), parts, max_files_per_trigger=1)
    assert values(whole, columns) == values(split, columns)
    prices = {r["row_id"]: (r["price"], r["old_price"]) for r in split.collect()}
    assert prices == {0: ("80.00", "120.00"), 1: ("50.00", ""), 2: ("2.00", "")}


def test_first_sightings_do_not_depend_on_batches(spark, tables):
    root, parts = tables
    whole = first_seen_stream(spark, root, tempfile.mkdtemp(prefix="seen-"))
    split = first_seen_stream(spark, root, tempfile.mkdtemp(prefix="seen-"), captures_path=parts, max_files_per_trigger=1)
    assert values(whole, whole.columns) == values(split, whole.columns)
    # within the horizon each URL is new once, at its first card among all fetches
    first = first_seen(Inputs(spark, root, all_fetches=True, shared=True))
    assert values(whole, ["site", "url", "position"]) == values(first, ["site", "url", "position"])


def test_urls_are_forgotten_after_the_horizon(spark):
    day = dt.timedelta(days=1)
    times = [0, 0.5, 1.4, 2.3, 5, 5.9, 9]
    rows = [("s", "u", str(k), 0, 100 - k, dt.datetime(2026, 11, 1) + t * day) for k, t in enumerate(times)]
    sightings = spark.createDataFrame(rows, "site string, url string, request_id string, position int, seq long, fetched_at timestamp")
    one, two = to_runs(sightings.filter("request_id <> '2'"), day), to_runs(sightings.filter("request_id = '2'"), day)
    runs = merged_runs(merged_runs(one, day).unionByName(two), day)
    assert sorted(r["first"]["request_id"] for r in runs.collect()) == ["3", "5", "6"]
