"""From raw documents to token ids: the stages that a training corpus passes through.

Each stage takes what the one before it kept, written as Parquet.  The stages
before the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import bpe, decontamination, line_templates, near_duplicates, toxicity
from shelfline.llm.queries import ranks_path, trained_model
from shelfline.llm.tables import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return toxicity.without_toxic(docs, trained_model(spark, tables_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents."""
    cleaned = line_templates.without_boilerplate(docs).drop("dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-equal texts."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_contaminated(docs, read(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    known = docs.withColumn("doc_id", F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")))
    # written between the two, so that each core keeps one Python worker in memory and not two
    decoded = bpe.decode(stored(bpe.encode(known, ranks_path()), "encoded"), ranks_path())
    return decoded.select("doc_id.doc_id", F.size("ids").alias("n_tokens"), "ids", (F.sha2("bytes", 256) == F.col("doc_id.digest")).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass ``documents`` through all stages."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
