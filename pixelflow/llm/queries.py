"""Ready-made jobs over a folder of tables: each applies one operator to a whole table and digests its output."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.llm import bpe, decontaminate, language, lines, neighbours, records, secrets, setjoin, sharding, toxicity
from pixelflow.session import new_run_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _remainder(key: str, divisor: int) -> Column:
    """Fold of a record: the CRC of its key as text, modulo ``divisor``.  A NULL key counts as empty."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor


def read_vocabulary(path: str | None = None) -> bytes:
    """A .tiktoken rank file; by default the multilingual one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON file; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 equal shards by document id, with the shard each would have among 25."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    shards = sharding.assign_shards(records, "doc_id", [1.0] * 24, order=["text_crc32", "size"])
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 25).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the spans, and the spans."""
    docs = _table(spark, folder, "documents")
    found = secrets.findings_by_document(docs, secrets.scan_unseen(docs))
    listed = F.coalesce(
        F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit("")
    )

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), _sha256(listed).alias("base_sha256"), listed.alias("spans")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the bytes they decode to."""
    vocabulary = read_vocabulary()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, vocabulary).drop("text")
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from three quarters of those with a known one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _remainder("doc_id", 4) == 2
    profiles = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.coalesce(F.get("languages", F.lit(0))["lang"], F.lit(language.UNKNOWN)).alias("lang_pred"),
        F.coalesce(F.get("languages", F.lit(0))["share"], F.lit(0.0)).alias("score"),
        "languages",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 5) == 0
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model, into="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Size and group of every document's set of 3-word shingles, linked from a Jaccard similarity of 0.9 on."""
    return setjoin.group_near_duplicates(_table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of ten or more words of a benchmark item, and those items."""
    found = decontaminate.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without lines that resemble an earlier one, and how many were taken out."""
    return lines.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"), removed="n_removed")


def document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the binary records written for all of them."""
    location = new_run_dir(spark, "token-records")
    records.write_records(_table(spark, folder, "documents"), read_tokenizer(), location)
    return records.read_records(spark, location).select(
        "doc_id", "start", F.shiftright(F.octet_length("tokens"), 2).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )
