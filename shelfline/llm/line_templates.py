"""Boilerplate lines: recurring line templates found by a parse tree of fixed depth.

Built-in Spark functions only.  A line goes down the tree by its number of
tokens and its first tokens, where tokens with digits count as variable.  In a
leaf, a position keeps its token if most lines share it and is variable
otherwise; lines that agree with enough kept tokens have the leaf's template,
other lines are their own.  Recurring lines that follow each other form a run;
templates whose runs stand between different lines are boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import small, stored, text_key

LEADING_TOKENS = 3
#: Documents in which a template recurs, and different surroundings of its runs, at least.
MIN_DOCUMENTS = 10
#: Share of a line's tokens that must equal the template's.
MIN_AGREEMENT = 0.6
#: A document with a smaller share of characters in lines that don't recur is a copied text, perhaps edited; its surroundings don't count.
MIN_OWN_SHARE = 0.3


def tokens(line: Column) -> Column:
    """Tokens of a line, those with digits generalised."""
    return F.transform(F.split(line, " "), lambda t: F.when(t.rlike("[0-9]"), "<*>").otherwise(t))


def leaf(line: Column) -> Column:
    """Leaf of the tree: the number of tokens and the first of them."""
    count = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.xxhash64(count, tokens(F.substring_index(line, " ", LEADING_TOKENS)))


def line_rows(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank, with its rank among them, hashes of those before and after it, and the characters of all."""
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(F.trim(x).alias("line"), i.alias("at")))
    lines = docs.select("id", "text_key", F.filter(lines, lambda x: x["line"] != "").alias("lines"))
    lines = lines.select("id", "text_key", "lines", F.transform("lines", lambda x: F.xxhash64(x["line"])).alias("hashes"),
                         F.aggregate("lines", F.lit(0), lambda n, x: n + F.length(x["line"])).alias("all_chars"))
    around = F.transform("lines", lambda x, i: F.struct(x["line"].alias("line"), x["at"].alias("at"), F.get("hashes", i - 1).alias("before"),
                                                        F.get("hashes", i + 1).alias("after")))
    return (lines.select("id", "text_key", "all_chars", F.posexplode(around).alias("rank", "x"))
            .select("id", "text_key", "all_chars", "rank", "x.*", F.length("x.line").alias("chars"), leaf(F.col("x.line")).alias("leaf")))


def leaf_templates(rows: DataFrame) -> DataFrame:
    """(leaf, template): for each position the token that at least half of the leaf's lines share, else null."""
    counts = rows.select("leaf", F.posexplode("tokens").alias("i", "token")).groupBy("leaf", "i", "token").agg(F.count("*").alias("n"))
    places = counts.groupBy("leaf", "i").agg(F.max_by("token", F.struct("n", "token")).alias("token"), (F.max("n") * 2 >= F.sum("n")).alias("kept"))
    places = places.select("leaf", F.struct("i", F.when(F.col("kept"), F.col("token")).alias("token")).alias("place"))
    return places.groupBy("leaf").agg(F.transform(F.array_sort(F.collect_list("place")), lambda p: p["token"]).alias("template"))


def surroundings(rows: DataFrame) -> DataFrame:
    """(template, before, after): the lines around each run of recurring lines, for all templates in the run.

    A text that was copied as a whole has hardly any lines but recurring ones,
    and says nothing about which of them are boilerplate.
    """
    line = F.struct("rank", "before", "after", "chars", "template")
    texts = rows.groupBy("id", "text_key", "all_chars").agg(F.array_sort(F.collect_set(line)).alias("lines"))
    recurring_chars = F.aggregate("lines", F.lit(0), lambda n, x: n + x["chars"])
    texts = texts.where(recurring_chars <= (1 - MIN_OWN_SHARE) * F.col("all_chars"))
    lines = texts.select("id", "text_key", F.posexplode("lines").alias("i", "x")).select("id", "text_key", (F.col("x.rank") - F.col("i")).alias("run"), "x.*")
    runs = lines.groupBy("id", "text_key", "run").agg(F.min_by("before", "rank").alias("before"), F.max_by("after", "rank").alias("after"),
                                                      F.collect_set("template").alias("templates"))
    return runs.select(F.explode("templates").alias("template"), "before", "after")


def boilerplate_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(id, text_key, at) of each line whose template recurs; ``docs``: id, text_key, text."""
    rows = line_rows(docs)
    leaves = rows.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("leaf")
    rows = stored(rows.join(small(stored(leaves, "leaves")), "leaf").withColumn("tokens", tokens(F.col("line"))).drop("line"), "lines")
    agrees = F.aggregate(F.zip_with("tokens", "template", lambda a, b: F.when(a == b, 1).otherwise(0)), F.lit(0), lambda n, x: n + x)
    rows = (rows.join(small(stored(leaf_templates(rows), "templates"), 200_000), "leaf")
            .select("id", "text_key", "all_chars", "rank", "at", "before", "after", "chars",
                    F.when(agrees >= MIN_AGREEMENT * F.size("tokens"), F.col("leaf")).otherwise(F.xxhash64("tokens")).alias("template")))
    rows = stored(rows, "template-lines")
    recurring = rows.groupBy("template").agg(F.count_distinct("id", "text_key").alias("documents")).where(F.col("documents") >= min_documents)
    rows = stored(rows.join(small(stored(recurring.select("template"), "recurring")), "template"), "recurring-lines")
    varied = (surroundings(rows).groupBy("template").agg(F.count_distinct(F.struct("before", "after")).alias("n"))
              .where(F.col("n") >= min_documents).select("template"))
    return rows.join(small(stored(varied, "boilerplate")), "template").select("id", "text_key", "at")


def without_boilerplate(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with recurring lines taken out of the text, and how many as a last column ``dropped_lines``.

    Every row stays: a text of nothing but boilerplate becomes empty, a null
    text stays null.  All columns keep their values but the text; an input
    column named ``dropped_lines`` is replaced.
    """
    keyed = docs.select(F.col(id_column).alias("id"), text_key(text_column).alias("text_key"), F.col(text_column).alias("text"))
    drops = (boilerplate_lines(keyed, min_documents).groupBy("id", "text_key").agg(F.collect_set("at").alias("drop"))
             .toDF("_id", "_text_key", "_drop"))
    joined = docs.join(drops, docs[id_column].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_column]) == F.col("_text_key")), "left")
    lines = F.split(docs[text_column], "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_drop"))
    left = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(places, lambda i: all_lines[i]), "\n"))[0]
    text = F.when(F.col("_drop").isNull(), docs[text_column]).otherwise(left)
    return joined.select(*(text.alias(c) if c == text_column else docs[c] for c in docs.columns if c != "dropped_lines"),
                         F.coalesce(F.size("_drop"), F.lit(0)).alias("dropped_lines"))
