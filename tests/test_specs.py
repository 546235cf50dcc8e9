"""Wide spec columns, and pages that begin with white space or a byte order mark."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfline.operators.markup import is_html
from shelfline.plans.crossshop import widen_specs


def test_widen_specs_keeps_every_pair(spark):
    rows = spark.createDataFrame([
        (1, '{"Color": "red", "color ": "blue", "Weight": "2 kg"}'), (2, '{"Color": "green"}'), (3, None), (4, "plain text"), (5, "{}")],
        "id int, specs string")
    got = {r["id"]: r for r in widen_specs(rows, max_columns=1).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1]["specs_color"] == "blue" and got[1]["other_specs"] == {"weight": "2 kg"}
    assert got[2]["specs_color"] == "green" and not got[2]["other_specs"]
    assert all(got[k]["specs_color"] is None for k in (3, 4, 5))


def test_markup_may_start_with_white_space_or_bom(spark):
    bodies = {"<p>": True, "\n<!DOCTYPE html>": True, "\t\r\n <p>x": True, "﻿<html>": True, "﻿\n<html>": True, "{}": False, "a<b": False, "": False}
    rows = spark.createDataFrame(list(bodies.items()), "body string, html boolean")
    assert rows.where(is_html("body") != F.col("html")).count() == 0
