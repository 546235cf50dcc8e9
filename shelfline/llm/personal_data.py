"""Personal data in texts: fixed rules, extended by patterns learnt from context.

Built-in Spark functions only.  The rules find e-mail and IP addresses, payment
cards and phone numbers.  These seeds then vote for the words they follow, and
the words vote for other identifier-like tokens that follow them; a few rounds
over this graph of words and tokens settle which tokens are personal data that
no rule describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import small, stored, text_key

KINDS = ("email", "ip", "card", "phone")

# A match starts where the last one ended or where its run of characters begins;
# no other start can match, and long runs stay linear.
_RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]"}
_TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"

ROUNDS = 3
#: A word counts as a sign of a kind if at least so many different seeds follow it, and so large a share of what follows it.
MIN_SEEDS, MIN_SHARE = 3, 0.6
#: Noisy-or of the shares of all words that a token follows.
MIN_CONFIDENCE = 0.8

_SPAN = "array<struct<start:int,end:int,kind:string,value:string,cue:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(d == "", 0).otherwise(
        F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a match of a rule passes the rule's check of numbers."""
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, pattern: str, needs: str, kind: str | None) -> Column:
    """All matches of ``pattern`` with code point positions and the word before each (the cue)."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        cue = F.lower(F.substring_index(F.rtrim(F.translate(F.right(pair["gap"], F.lit(40)), "\n\t", "  ")), " ", -1))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).cast("string").alias("kind"), pair["value"].alias("value"), cue.alias("cue"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(values, F.slice(gaps, 1, F.size(gaps) - 1), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.when(text.rlike(needs), F.aggregate(pairs, start, step, lambda state: state["found"])).otherwise(F.array().cast(_SPAN))


def rule_spans(text: Column) -> Column:
    """Spans that the rules find, by start and then in the order of ``KINDS``."""
    def passing(kind: str) -> Column:
        return F.filter(matches(text, _RULES[kind], _NEEDS[kind], kind), lambda s: valid(kind, s["value"]))

    return by_place(F.concat(*map(passing, KINDS)))


def by_place(spans: Column) -> Column:
    order = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
                                                  s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"), s["cue"].alias("cue")))
    return F.array_sort(order)


def _could_be(kind: Column, value: Column) -> Column:
    digits = F.length(_digits(value))
    return (F.when(kind == "email", value.contains("@")).when(kind == "ip", value.rlike(r"[0-9]\.[0-9]+\.[0-9]"))
            .when(kind == "card", digits >= 12).otherwise(digits.between(7, 15)))


def learnt(tokens: DataFrame) -> DataFrame:
    """Personal data among other tokens: (value, kind).

    ``tokens``: one row per seed (kind set) or other token (kind null), with its value and cue.
    """
    pairs = stored(tokens.where("cue <> ''").select("cue", "value", "kind").distinct(), "cues")
    belief = pairs.where("kind is not null").select("value", "kind", F.lit(1.0).alias("belief")).distinct()
    all_of = pairs.groupBy("cue").agg(F.count_distinct("value").alias("n"))
    seeds = pairs.groupBy("cue", "kind").agg(F.count("*").alias("seeds")).where(F.col("kind").isNotNull() & (F.col("seeds") >= MIN_SEEDS))
    signs = small(stored(seeds.join(all_of, "cue").select("cue", F.col("kind").alias("of"), "n"), "signs"))
    others = stored(pairs.where("kind is null").select("cue", "value").join(signs, "cue").where(_could_be(F.col("of"), F.col("value"))), "candidates")
    known = pairs.where("kind is not null").join(signs, "cue").where("kind = of").groupBy("cue", "of", "n").agg(F.count("*").alias("sure"))
    belief = others.select("value", "of").distinct().withColumn("belief", F.lit(0.0))
    for k in range(ROUNDS):
        guessed = others.join(belief, ["value", "of"]).groupBy("cue", "of").agg(F.sum("belief").alias("guessed"))
        share = (known.join(guessed, ["cue", "of"], "left").select("cue", "of", ((F.col("sure") + F.coalesce("guessed", F.lit(0.0))) / F.col("n")).alias("share"))
                 .where(F.col("share") >= MIN_SHARE))
        belief = stored(others.join(share, ["cue", "of"]).groupBy("value", "of").agg(
            (1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("share"), F.lit(1e-9)))))).alias("belief")), f"belief-{k}")
    return belief.where(F.col("belief") >= MIN_CONFIDENCE).groupBy("value").agg(F.max_by("of", F.struct("belief", "of")).alias("kind"))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (id, base, spans).

    ``base`` has the spans of the rules and ``spans`` these and the learnt
    ones, each an array of (start, rank, end, kind, value, cue) by place;
    positions count code points and ``end`` is exclusive.  A null text has no
    spans.  Repeated rows each get a row; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = stored(docs.select(F.col(id_column).alias("id"), text_key(text_column).alias("text_key"), rule_spans(text).alias("base"),
                               matches(text, _TOKEN, "[0-9@]", None).alias("tokens")), "spans")
    apart = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    found = found.withColumn("tokens", apart)
    seeds = found.select(F.explode("base").alias("s")).select("s.value", "s.kind", "s.cue")
    others = found.select(F.explode("tokens").alias("s"), "id", "text_key")
    new = learnt(seeds.union(others.select("s.value", "s.kind", "s.cue")))
    more = (others.join(small(stored(new, "learnt")).withColumnsRenamed({"value": "new_value", "kind": "new_kind"}), F.col("s.value") == F.col("new_value"))
            .groupBy("id", "text_key").agg(F.collect_set(F.struct("s.start", "s.end", F.col("new_kind").alias("kind"), "s.value", "s.cue")).alias("more"))
            .withColumnsRenamed({"id": "more_id", "text_key": "more_key"}))
    joined = found.join(more, F.col("id").eqNullSafe(F.col("more_id")) & F.col("text_key").eqNullSafe(F.col("more_key")), "left")
    everything = by_place(F.concat(F.transform("base", lambda s: s.dropFields("rank")), F.coalesce("more", F.array().cast(_SPAN))))
    return joined.select(F.col("id").alias(id_column), "base", everything.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
