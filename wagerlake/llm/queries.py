"""The operators of this package applied to the whole tables of a folder."""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.llm import (bpe, exact_dedup, language, manifest, mixing, near_dedup, neighbours, private_data, records,
                            sharding, token_counts, warc, whitening)
from wagerlake.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the document that stays of its group of equal texts."""
    return exact_dedup.mark_copies(_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 40 and slot in it, with shard sizes at most one row apart."""
    return (sharding.shard_rows(_table(spark, folder, "documents"), shards=40)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def byte_bpe_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of byte-level BPE ids, with digests of the ids and of the text decoded from them."""
    docs, ranks = _table(spark, folder, "documents").select("doc_id", "text"), _tokenizer("byte_bpe_multi_50k.tiktoken")
    return bpe.decode_ids(bpe.encode_texts(docs, ranks).drop("text"), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids as read back from binary record files: where they start, how many, their checksum."""
    vocabulary = Path(_tokenizer("word_bpe_49k.json")).read_text(encoding="utf-8")
    index = records.write_records(_table(spark, folder, "documents"), vocabulary, end_id=1)
    return records.read_records(index).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's record as read back from WARC archives in which equal large payloads are stored once."""
    pages = warc.read_archives(warc.write_archives(_table(spark, folder, "pages")))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document for a mix of 1.5 times the corpus, sources weighted 5, 2, 1 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, weights=(5, 2, 1)).select("doc_id", "size", "source_size", "target", "taken")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a new store that follows the documents:
    a hundredth comes with half its text and is revised, another is deleted and comes again."""
    docs, ranks = _table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(100))
    half = F.substring("text", F.lit(1), F.floor(F.length("text") / 2).cast("int"))
    totals = token_counts.TokenTotals(spark, fresh_dir(spark, "token-totals"))
    totals.insert(token_counts.count_tokens(docs.withColumn("text", F.when(part == 0, half).otherwise(F.col("text"))), ranks),
                  "documents")
    totals.revise(token_counts.count_tokens(docs.where(part == 0), ranks), "revised")
    totals.delete(docs.where(part == 1), "deleted")
    totals.insert(token_counts.count_tokens(docs.where(part == 1), ranks), "restored")
    return totals.current()


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model learned from the labelled documents that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", language.held_out())
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of nearly equal texts, named by its smallest id, and whether it is the one that stays."""
    return near_dedup.near_classes(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 vectors nearest to each vector whose id is divisible by 100."""
    found = neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")


def membership_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof of membership in a Merkle manifest, held against the documents as they come back after
    a fifth of them, by the checksum of their ids, had the capital letters of their text changed."""
    docs = _table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    stored = manifest.leaf(*fields, F.col("text"))
    read = F.when(changed, manifest.leaf(*fields, small)).alias("read")
    return manifest.prove(docs, stored, read).select(
        "doc_id", "leaf", F.col("group_root").alias("subroot"), "root",
        F.sha2(manifest.sibling_text(F.col("siblings")), 256).alias("proof_sha256"),
        manifest.folded(F.coalesce("read", "leaf"), F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's first four principal components, scaled to unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: how many spans patterns find of each kind, a digest of these spans, and all spans."""
    docs = _table(spark, folder, "documents")
    by_pattern = F.filter("private", lambda s: s["by_pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return private_data.find(docs, private_data.train(docs)).select(
        "doc_id", *map(number, private_data.KINDS), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("private")).alias("spans"))
