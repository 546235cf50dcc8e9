"""Image files on small made-up inputs."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfline.sinks.images import inside_root, write_images


def test_inside_root():
    assert inside_root("images/a/b.jpg")
    assert not inside_root("../x.jpg") and not inside_root("/etc/x") and not inside_root("images/../../x")
    assert not inside_root("")


@pytest.mark.parametrize("form", ["path", "file:/", "file:///"])
def test_write_images(spark, form):
    # made-up image bytes and paths for the test
    live = spark.createDataFrame([
        ("https://img/a.jpg", 200, bytearray(b"\xff\xd8abc"), 2),
        ("https://img/a.jpg", 200, bytearray(b"\xff\xd8old"), 1),
        ("https://img/c.jpg", 200, bytearray(b"cc"), 3),
    ], "url string, status int, content binary, seq long")
    manifest = spark.createDataFrame([
        ("images/s1/A.jpg", "s1", "https://img/a.jpg"),
        ("images/s1/B.jpg", "s1", "https://img/missing.jpg"),
        ("../outside.jpg", "s1", "https://img/c.jpg"),
    ], "path string, site string, image_url string")
    out_root = tempfile.mkdtemp(prefix="images-")
    uri = {"path": out_root, "file:/": f"file:{out_root}", "file:///": f"file://{out_root}"}[form]
    rows = {r.path: (r.status, r.length) for r in write_images(manifest, live, uri).collect()}
    assert rows == {"images/s1/A.jpg": ("written", 5), "images/s1/B.jpg": ("not_captured", None),
                    "../outside.jpg": ("refused", None)}
    with open(os.path.join(out_root, "images/s1/A.jpg"), "rb") as fh:
        assert fh.read() == b"\xff\xd8abc"
    assert not os.path.exists(os.path.join(out_root, "..", "outside.jpg"))
