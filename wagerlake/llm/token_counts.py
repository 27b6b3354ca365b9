"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so they can follow the corpus without a recount: a new document
adds its tokens, a deleted one takes them away, and a revised one does both. A
store in the shared folder holds three tables, the first two partitioned by batch:

- ``changes``: the signed changes of a batch, one row per document and group;
- ``totals``: the same, summed by source, language and tokenizer version;
- ``log``: when a batch is begun and when it is done, a row each.

A batch has a name. Applying it again changes nothing once it is done, whatever
came after it. A batch that was interrupted counts for nothing until it is
applied again, which replaces its partitions. What the corpus holds now is the
sum over all other batches.

Defined results: a null text has no tokens; null sources, languages and ids are
groups and ids of their own; documents with one id count together; an empty
batch changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.llm.bpe import PATTERN, read_ranks
from wagerlake.llm.files import hold_batches, ship

GROUP = ["source", "lang", "tokenizer"]
CHANGES = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long, batch string"
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long, batch string"
LOG = "batch string, done boolean"


def count_tokens(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the rank file's name) and ``tokens`` of each document."""
    hold_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # a vocabulary, of fixed size

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={})
        for texts in batches:
            yield texts.fillna("").map(lambda text: len(encoding.encode_ordinary(text))).astype("int64")

    version = os.path.splitext(os.path.basename(ranks_path))[0]
    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), tokens("text").alias("tokens"))


class TokenTotals:
    """The store at ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        for table, schema in (("changes", CHANGES), ("totals", TOTALS)):
            # no rows: creates the folder of a new store and leaves an existing one alone
            spark.createDataFrame([], schema).write.mode("append").partitionBy("batch").parquet(f"{path}/{table}")
        spark.createDataFrame([], LOG).write.mode("append").parquet(f"{path}/log")

    def _log(self) -> DataFrame:
        """Each batch once, with whether it is done."""
        return self.spark.read.schema(LOG).parquet(f"{self.path}/log").groupBy("batch").agg(F.max("done").alias("done"))

    def _mark(self, batch: str, done: bool) -> None:
        self.spark.createDataFrame([(batch, done)], LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _read(self, table: str, schema: str) -> DataFrame:
        """A table without the rows of interrupted batches."""
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
        return rows.join(F.broadcast(self._log().where("NOT done")), "batch", "left_anti")

    def _commit(self, signed: DataFrame, batch: str) -> None:
        """Replaces the batch's partitions, unless it is done: first the changes, then their sums, which are read
        from them."""
        if self._log().where((F.col("batch") == batch) & F.col("done")).count():
            return
        self._mark(batch, done=False)
        changes, totals = (f"{self.path}/{table}/batch={batch}" for table in ("changes", "totals"))
        signed.write.mode("overwrite").parquet(changes)
        stored = self.spark.read.schema(signed.schema).parquet(changes)
        self._summed(stored).write.mode("overwrite").parquet(totals)
        self._mark(batch, done=True)

    @staticmethod
    def _summed(rows: DataFrame, *more: str) -> DataFrame:
        return rows.groupBy(*more, *GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))

    def insert(self, counted: DataFrame, batch: str) -> None:
        """Adds documents that the store doesn't hold."""
        self._commit(self._summed(counted.withColumn("documents", F.lit(1).cast("long")), "doc_id"), batch)

    def revise(self, counted: DataFrame, batch: str) -> None:
        """Replaces what the store holds of these documents, under the same tokenizer version, with these counts."""
        now = counted.withColumn("documents", F.lit(1).cast("long"))
        keys = counted.select("doc_id", "tokenizer").distinct()
        self._commit(self._summed(self._negated(keys, ["doc_id", "tokenizer"], batch).unionByName(
            now.select("doc_id", *GROUP, "documents", "tokens")), "doc_id"), batch)

    def delete(self, ids: DataFrame, batch: str) -> None:
        """Takes away all counts of the documents in ``doc_id``."""
        self._commit(self._negated(ids.select("doc_id").distinct(), ["doc_id"], batch), batch)

    def _negated(self, keys: DataFrame, on: list[str], batch: str) -> DataFrame:
        """What the other batches hold of the documents in ``keys``, with its sign turned."""
        held = self._read("changes", CHANGES).where(F.col("batch") != batch)
        same = F.lit(True)
        for c in on:
            same &= F.col(f"held.{c}").eqNullSafe(F.col(f"keys.{c}"))
        held = self._summed(held.alias("held").join(keys.alias("keys"), same, "left_semi"), "doc_id")
        return held.select("doc_id", *GROUP, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))

    def current(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; groups without documents are left out."""
        return self._summed(self._read("totals", TOTALS)).where("documents != 0")


ship(__name__)
