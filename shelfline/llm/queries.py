"""The operators applied to whole tables of a folder, with the settings for production."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import bpe, decontamination, embeddings, line_templates, near_duplicates, packing, personal_data, sharding, toxicity, vector_codes, web_archives
from shelfline.llm.tables import read

SHARDS = 16


def joined(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")


def sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def held_out(id_column: str = "doc_id") -> Column:
    """Documents whose labels training never sees: a fifth, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def trained_model(spark: SparkSession, tables_dir: str) -> dict:
    return toxicity.train_on(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels").where(~held_out()))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-equal texts of each document, and which document of the class to keep."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and of which items."""
    found = decontamination.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        sha256(joined(F.col("items"))).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of each document in a shuffled training set, and its shard if there were one more."""
    shards = sharding.shuffled_shards(read(spark, tables_dir, "documents"), SHARDS)
    text = F.coalesce("record.text", F.lit(""))
    return shards.select("record.doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("key").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
                         sharding.shard_of(F.col("record.doc_id"), SHARDS + 1).alias("grown_shard"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a network trained on a bounded sample of the labels."""
    scores = toxicity.score_documents(read(spark, tables_dir, "documents"), trained_model(spark, tables_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by rule, and all spans."""
    found = personal_data.personal_data(read(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), sha256(personal_data.span_list(F.col("base"))).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines whose templates recur across documents."""
    return line_templates.without_boilerplate(read(spark, tables_dir, "documents")).select("doc_id", "text", "dropped_lines")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written to archives and read back, with repeated payloads stored once."""
    pages = read(spark, tables_dir, "pages")
    records = web_archives.read_archives(web_archives.write_archives(pages, web_archives.archive_folder(pages)))
    kind = dict(pages.dtypes)["page_id"]
    return records.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of each embedding by cosine similarity."""
    return embeddings.near_duplicate_vectors(read(spark, tables_dir, "embeddings"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and digest of the text they decode to."""
    decoded = bpe.decode(bpe.encode(read(spark, tables_dir, "documents"), ranks_path()), ranks_path())
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), sha256(joined(F.col("ids"))).alias("ids_sha256"),
                          sha256(F.col("bytes")).alias("decoded_sha256"))


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte code of each embedding, how far it is from what the code stands for, and a digest of the codebooks."""
    codes, books = vector_codes.vector_codes(read(spark, tables_dir, "embeddings"))
    digests = {length: hashlib.sha256(",".join(map(str, book.astype(int).ravel().tolist())).encode()).hexdigest() for length, book in books.items()}
    digest = F.create_map(*[F.lit(x) for pair in digests.items() for x in pair])[F.col("length")] if digests else F.lit(None).cast("string")
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return codes.select("vec_id", code.alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequence and place in it of each piece of a document."""
    packed = packing.pack_documents(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.col("checksum").alias("ids_crc32"), "sequence_id", "offset")
