"""Offers of different shops under nearly the same name."""

import random

from pyspark.sql import functions as F

from shelfline.operators import offers


def _lists(spark, lists):
    return spark.createDataFrame([(sorted(set(x)),) for x in lists], "words array<string>")


def test_matching_names_equal_all_pairs(spark):
    rng = random.Random(5)
    lists = {tuple(sorted(rng.sample(range(45), n))) for n in (1, 3, 4, 9, 20, 24, 30, 40) for _ in range(4)}
    for one in list(lists):  # near copies: words left out, added or exchanged
        for _ in range(4):
            near = set(rng.sample(one, len(one) - rng.randint(0, min(4, len(one) - 1)))) | set(rng.sample(range(45, 60), rng.randint(0, 3)))
            lists.add(tuple(sorted(near)))
    lists = [[f"w{i}" for i in x] for x in lists]
    got = [(frozenset((tuple(r["words_a"]), tuple(r["words_b"]))), round(r["similarity"], 9)) for r in offers.matching_names(_lists(spark, lists)).collect()]
    sets = [set(x) for x in lists]
    want = {(frozenset((tuple(sorted(a)), tuple(sorted(b)))), round(len(a & b) / len(a | b), 9))
            for a in sets for b in sets if 5 * len(a & b) >= 4 * len(a | b)}
    assert len(got) == len(set(got)) and set(got) == want
    assert len(want) > len(lists) + 50


def test_names_of_one_pattern_are_not_compared(spark):
    """Eight words of which one differs don't match, so no two such names may meet in the join."""
    names = _lists(spark, [["retired", "item", str(i), "with", "a", "very", "long", "description"] for i in range(300)])
    sized = offers.with_partner_sizes(offers.rarest_first(names))
    lead = F.slice("ranked", F.lit(1), F.col("size") - F.col("common") + 4)
    keys = sized.select("size", "partner", F.explode(offers.word_groups(lead, 4)).alias("key"))
    small, large = keys.filter("size <= partner"), keys.filter("size >= partner").selectExpr("partner AS size", "size AS partner", "key")
    assert keys.count() > 300
    assert small.join(large, ["size", "partner", "key"]).count() == 0
