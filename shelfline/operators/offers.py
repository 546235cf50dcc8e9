"""The same product in several shops, found by nearly equal names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.prices import normalize_price
from shelfline.operators.ordering import last_by

#: Names match if they share at least 4 of 5 of the words that they hold together.
SHARED, OF = 4, 5
#: Words of two lists together beyond which they are paired by two words, not four.
LONG_PAIR = 40


def current_offers(snapshots: DataFrame) -> DataFrame:
    """(site, url, name, price) of each shop's latest snapshot, each URL once."""
    latest = snapshots.groupBy("site").agg(F.max("snapshot_at").alias("snapshot_at"))
    held = last_by(snapshots.join(latest, ["site", "snapshot_at"]), ["site", "url"], ["entry_id"])
    return held.select("site", "url", "name", normalize_price("price").alias("price"))


def name_words(name: Column | str) -> Column:
    """The distinct words of a name in lower case, sorted: runs of letters, marks and digits."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))))


def rarest_first(names: DataFrame) -> DataFrame:
    """Distinct word lists (words) with their words from rare to frequent (ranked)."""
    lists = names.select("words").distinct()
    each = lists.select("words", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count("*").alias("uses"))
    return (each.join(counts, "word").groupBy("words").agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("ranked"))
            .select("words", F.col("ranked.word").alias("ranked")))


def with_partner_sizes(lists: DataFrame) -> DataFrame:
    """Each list once for every size (partner) that other lists matching it can have, with the words they share at least."""
    size = F.size("words")
    sizes = F.sequence(F.ceil(size * SHARED / OF).cast("int"), F.floor(size * OF / SHARED).cast("int"))
    common = F.ceil((F.col("size") + F.col("partner")) * SHARED / (SHARED + OF)).cast("int")
    return (lists.select("words", "ranked", size.alias("size"), F.explode(sizes).alias("partner")).withColumn("common", common)
            .filter((F.col("common") <= F.least("size", "partner")) & (F.col("common") < F.greatest("size", "partner"))))


def word_groups(words: Column, group: int) -> Column:
    """Hashes of all ways to take ``group`` of the words, in their order; each hash once."""
    chosen = F.transform(words, lambda w, i: F.struct((i + 1).alias("next"), F.array(w).alias("taken")))
    for _ in range(group - 1):
        chosen = F.flatten(F.transform(chosen, lambda c: F.transform(
            F.slice(words, c["next"] + 1, F.size(words)),
            lambda w, i: F.struct((c["next"] + i + 1).alias("next"), F.array_append(c["taken"], w).alias("taken")))))
    return F.array_distinct(F.transform(chosen, lambda c: F.xxhash64(c["taken"])))


def pairs_by_group(lists: DataFrame, group: int) -> DataFrame:
    """Pairs of different lists that share enough words for their sizes, each pair once.

    Lists that share s words share ``group`` of them among the size - s +
    ``group`` rarest of each.
    """
    lead = F.slice("ranked", F.lit(1), F.col("size") - F.col("common") + group)
    keyed = lists.withColumn("lead", lead).withColumn("key", F.explode(word_groups(F.col("lead"), group)))
    a, b = (keyed.select("key", F.col(one).alias("size_a"), F.col(other).alias("size_b"), F.col("words").alias(f"words_{k}"), F.col("lead").alias(f"lead_{k}"), "common")
            for k, one, other in (("a", "size", "partner"), ("b", "partner", "size")))
    # both leads are in the same order, so a pair is taken at the first words they share
    first = F.slice(F.array_intersect("lead_a", "lead_b"), 1, group)
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return (a.filter("size_a <= size_b").join(b.filter("size_a <= size_b").drop("common"), ["key", "size_a", "size_b"])
            .filter(((F.col("size_a") < F.col("size_b")) | (F.col("words_a") < F.col("words_b"))) & (F.col("key") == F.xxhash64(first)) & (shared >= F.col("common")))
            .select("words_a", "words_b", (shared / (F.col("size_a") + F.col("size_b") - shared)).alias("similarity")))


def matching_names(names: DataFrame) -> DataFrame:
    """(words_a, words_b, similarity) of all matching word lists, each pair once, lists with themselves included.

    Different lists are compared if they share a group of rare words: single
    words such as colours recur in ever more names, groups of four hardly.
    Long lists have too many groups of four, so they are paired by two words.
    """
    lists = rarest_first(names)
    sized, long = with_partner_sizes(lists), F.col("size") + F.col("partner") > LONG_PAIR
    same = lists.select(F.col("words").alias("words_a"), F.col("words").alias("words_b"), F.lit(1.0).alias("similarity"))
    return pairs_by_group(sized.filter(~long), 4).union(pairs_by_group(sized.filter(long), 2)).union(same)


def matching_offers(offers: DataFrame) -> DataFrame:
    """Pairs of offers (a, b) of different shops with nearly the same name; the site of a comes first in code point order."""
    named = offers.withColumn("words", name_words("name")).filter(F.size("words") > 0)
    sold = named.select("words", "site").distinct()
    either = F.array_distinct(F.array(F.struct("words_a", "words_b"), F.struct(F.col("words_b").alias("words_a"), F.col("words_a").alias("words_b"))))
    pairs = matching_names(named).select(F.explode(either).alias("pair"), "similarity").select("pair.*", "similarity")
    # shops are paired before their offers, so that a name which one shop repeats isn't paired with itself
    pairs = (pairs.join(sold.select(F.col("words").alias("words_a"), F.col("site").alias("site_a")), "words_a")
             .join(sold.select(F.col("words").alias("words_b"), F.col("site").alias("site_b")), "words_b").filter("site_a < site_b"))
    offer = F.struct("site", "url", "price")
    one = named.select(F.col("words").alias("words_a"), F.col("site").alias("site_a"), offer.alias("a"))
    two = named.select(F.col("words").alias("words_b"), F.col("site").alias("site_b"), offer.alias("b"))
    return pairs.join(one, ["words_a", "site_a"]).join(two, ["words_b", "site_b"]).select("a", "b", "similarity")


def compare_shop_prices(snapshots: DataFrame) -> DataFrame:
    """Products that different shops sell under nearly the same name, with their current prices."""
    cheaper = F.when(F.col("a.price") < F.col("b.price"), F.col("a.site")).when(F.col("a.price") > F.col("b.price"), F.col("b.site"))
    return matching_offers(current_offers(snapshots)).select(
        F.col("a.site").alias("site_a"), F.col("a.url").alias("url_a"), F.col("b.site").alias("site_b"), F.col("b.url").alias("url_b"),
        "similarity", F.col("a.price").alias("price_a"), F.col("b.price").alias("price_b"), cheaper.alias("cheaper_site"))
