"""JSON pages are parsed only where the wanted key can stand in their text."""

from shelfline.operators import listings, payloads, specs

PAGE = "request_id string, site string, seq long, url string, base_url string, api_url string, cdn_url string, body string"


def _live(spark, bodies):
    return spark.createDataFrame([(name, "s", 1, "u", "b", "a", "c", body) for name, body in bodies.items()], PAGE)


def test_pages_without_the_key_are_not_parsed(spark):
    live = _live(spark, {"hits": '{"hits": []}', "escaped": r'{"\u0068its": []}', "detail": '{"product": {"sku": "1"}}', "null": None})
    assert {r["request_id"] for r in live.filter(payloads.may_hold("hits")).collect()} == {"hits", "escaped"}


def test_keys_are_found_however_they_are_written(spark):
    hit = '[{"sku": "1", "name": "Kettle", "price": 5}]'
    live = _live(spark, {"plain": '{"hits": %s}' % hit, "escaped": r'{"\u0068its": %s}' % hit, "single": "{'hits': %s}" % hit, "text": '["hits"]'})
    assert {r["request_id"] for r in listings.search_hits(live).select("request_id").collect()} == {"plain", "escaped", "single"}
    pair = '{"specifications": [{"name": "Colour", "value": "red"}]}'
    live = _live(spark, {"plain": '{"product": %s}' % pair, "escaped": r'{"\u0070roduct": %s}' % pair, "none": '{"product": null}',
                         "list": '[{"product": %s}]' % pair, "text": '{"product": "x"}'})
    assert {(r["request_id"], r["key"], r["value"]) for r in specs.spec_pairs_from_json(live).collect()} == {
        ("plain", "Colour", "red"), ("escaped", "Colour", "red")}
