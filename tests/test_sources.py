"""Readers: captures from Parquet and from JSON lines give the same rows (exact round trip)."""

from __future__ import annotations

import base64
import json
import os
import tempfile

from shelfline.sources.captures import latest_captures, read_captures
from tests.frames import spark_rows
from tests.shop_tables import captures_rows, write_tables


def test_json_lines_captures_round_trip(spark):
    folder = write_tables(tempfile.mkdtemp(prefix="captures-"))
    rows = captures_rows()
    rows[0]["content"] = b"\x89PNG made-up bytes"          # an image row, made up for the test
    path = os.path.join(folder, "captures.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        for r in rows:
            out = dict(r)
            out["fetched_at"] = r["fetched_at"].isoformat()
            out["content"] = base64.b64encode(r["content"]).decode() if r["content"] is not None else None
            fh.write(json.dumps(out, ensure_ascii=False) + "\n")
    from_json = read_captures(spark, path, fmt="json")
    expected = spark.createDataFrame([tuple(r[c] for c in from_json.columns) for r in rows], from_json.schema)
    assert spark_rows(from_json) == spark_rows(expected)
    assert spark_rows(latest_captures(from_json)) == spark_rows(latest_captures(expected))


def test_seed_requests_and_seed_list(spark):
    from shelfline.operators.seeds import read_seed_list, seed_requests
    from shelfline.sources.schemas import SHOPS as SHOPS_SCHEMA
    from tests.shop_tables import SHOPS, T0, rid
    shops = spark.createDataFrame([(s, lay, b, a, c, "SAR", loc, ps, r, T0) for s, lay, b, a, c, loc, ps, r in SHOPS],
                                  SHOPS_SCHEMA)
    seeds = {r.request_id: r for r in seed_requests(shops, sites=["dukan"]).collect()}
    url = "https://www.dukan.example.com/en-sa/"
    assert list(seeds) == [rid("dukan", "en-sa", "GET", url, None)] and seeds[list(seeds)[0]].url == url
    one = seed_requests(shops, listing_page=("sawaq", "https://www.sawaq.example.com/x/l/")).collect()
    assert [(r.kind, r.locale, r.page, r.category) for r in one] == [("listing", "en-sa", 1, None)]
    lines = [(1, "HTTPS://WWW.Sawaq.example.com/en-sa/Kettles//l/ \t"), (2, ""), (3, "   "),
             (4, "https://www.sawaq.example.com/en-sa/Kettles//l/\r"), (5, "https://elsewhere.example.org/a"),
             (6, "https://www.sawaq.example.com/en-sa/a%20b c/l/")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r.url: (r.line_no, r.lines) for r in read_seed_list(df, shops, site="sawaq").collect()}
    assert got == {"https://www.sawaq.example.com/en-sa/Kettles//l/": (1, 2),
                   "https://www.sawaq.example.com/en-sa/a%20b c/l/": (6, 1)}
    repeated = df.unionByName(df.filter("line_no = 6"))
    again = {r.url: (r.line_no, r.lines) for r in read_seed_list(repeated, shops, site="sawaq").collect()}
    assert again["https://www.sawaq.example.com/en-sa/a%20b c/l/"] == (6, 2)
