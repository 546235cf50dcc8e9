"""Embedding links against all pairs, and archives against the pages they were made from."""

from __future__ import annotations

import hashlib

import numpy as np

from shelfline.llm import embeddings, web_archives


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    vectors = [*np.repeat(centres, 6, axis=0) + draw.standard_normal((240, 16)) * 0.12, *[centres[0]] * 5, *draw.standard_normal((60, 16))]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [float("inf")] * 16), (906, [1.0])]
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(vectors))
    for _ in range(len(vectors)):
        root = np.where(linked, root, len(vectors)).min(axis=1)
    assert [got[k]["n_links"] for k in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[k]["component_id"] for k in range(len(vectors))] == root.tolist()
    assert all(got[k]["n_links"] == 0 and got[k]["component_id"] == k and got[k]["kept"] for k in range(900, 907))


def test_vectors_of_each_length_are_compared(spark):
    rows = [(k, [1.0, float(k % 2)]) for k in range(6)] + [(k, [0.0, 1.0, 2.0 + k % 2]) for k in range(10, 14)] + [(20, [1.0])]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {**{k: (2, k % 2) for k in range(6)}, **{k: (3, 10) for k in range(10, 14)}, 20: (0, 20)}
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark):
    copied, own = "<p>copied</p>" * 20, "<p>own</p>" * 30
    pages = spark.createDataFrame([(3, "a", copied), (5, "b", copied), (5, "c", own)], "page_id long, url string, html string")
    files = web_archives.write_archives(pages, web_archives.archive_folder(pages))
    got = sorted((r["url"], r["record_type"], r["refers_to"], bytes(r["payload"] or b"").decode()) for r in web_archives.read_archives(files).collect())
    assert got == [("a", "response", None, copied), ("b", "revisit", "3", ""), ("c", "response", None, own)]


def test_archives_round_trip(spark):
    long = "<p>" + "é" * 200
    rows = [(5, "http://a.example.com/", long), (3, "http://b.example.com/\r\nx", long), (9, None, long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", "WARC/1.1\r\n\r\n" * 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = web_archives.write_archives(pages, web_archives.archive_folder(pages))
    got = {int(r["record_id"]): r for r in web_archives.read_archives(files).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record = got[page_id]
        assert (record["payload_bytes"], record["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (record["record_type"], record["refers_to"]) == (("revisit", "3") if page_id in (5, 9) else ("response", None))
        assert record["payload"] == (None if page_id in (5, 9) else payload)
