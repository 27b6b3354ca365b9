"""From raw documents to token ids in five stages, each stored before the next one starts.

A stage takes what the one before it kept. All but the last return the columns
of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.llm import bpe, exact_dedup, language, mixing, near_dedup
from wagerlake.llm.files import staged

#: Weights of the sources in the mix, repeated in their order.
SOURCE_WEIGHTS = (5, 2, 1)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, and fills in languages that aren't given, if any could be learned."""
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select("text", F.struct("*").alias("row"))
    found = language.identify(rows, language.train(docs))
    lang = F.coalesce("row.lang", F.nullif("lang_pred", F.lit(language.UNKNOWN)))
    return found.select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of nearly equal texts."""
    return near_dedup.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents, some repeatedly or in part, so that sources have their weights."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    mix = mixing.written_out(mixing.mix(rows, SOURCE_WEIGHTS))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mix.select(F.col("row").withField("text", F.col("text")).withField("n_chars", length).alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, and their number."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_texts(docs, ranks).select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
