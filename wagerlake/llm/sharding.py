"""A reproducible shuffle into shards: each row's shard and slot follow from its row number alone.

Rows are numbered from 0 in a fixed order, and a keyed permutation of those
numbers gives each row its place in the shuffled order. Place ``p`` of ``k``
shards is slot ``p div k`` of shard ``p mod k``, so the shards' row counts
differ by one at most and slots have no gaps. The permutation is a Feistel
network over pairs ``(x mod a, x div a)``; the few results past the last row
go through the network again until they fall inside.

Defined results: a null text has no bytes; repeated rows get neighbouring
numbers and so different places; an empty table gives an empty result. The
same rows, shard count and seed give the same places in any run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16

#: Rounds of the network; an even number, so that both halves end where they began.
ROUNDS = 6


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to ``rows`` - 1) in the shuffled order, a permutation of the numbers."""
    a = math.isqrt(max(rows - 1, 0)) + 1
    b = -(-rows // a) or 1

    def mixed(state: Column, i: Column) -> Column:
        size = F.when(i % 2 == 0, F.lit(a)).otherwise(F.lit(b)).cast("long")
        return F.struct(state["v"].alias("u"),
                        ((state["u"] + F.pmod(F.xxhash64(F.lit(seed), i, state["v"]), size)) % size).alias("v"))

    def network(x: Column) -> Column:
        start = F.struct((x % a).cast("long").alias("u"), F.floor(x / a).cast("long").alias("v"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mixed,
                           lambda s: s["u"] + s["v"] * F.lit(a).cast("long"))

    # A walk leaves the range for at most a * b - rows steps; over many rows each step does so with chance 1 / b.
    steps = min(a * b - rows, 64)
    place = network(number)
    if steps:
        place = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), place,
                            lambda p, _: F.when(p < rows, p).otherwise(network(p)))
    return F.when(place < rows, place).otherwise(F.raise_error(F.lit("the permutation left the range of rows")).cast("long"))


def number_rows(rows: DataFrame, columns: list[str], total: int, per_bucket: int = 500_000) -> DataFrame:
    """``columns`` of every row with its ``number``, 0 to ``total`` - 1, the same in every run.

    Equal rows are counted before they are shuffled. The distinct ones fall
    into hash buckets that are numbered side by side, each from where the
    buckets before it end.
    """
    buckets = max(16, -(-total // per_bucket))
    counted = (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
               .withColumn("bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets))))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counted.groupBy("bucket").agg(F.sum("copies").alias("n"))
              .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    return (counted.withColumn("first", F.coalesce(F.sum("copies").over(within), F.lit(0)))
            .join(starts, "bucket")
            .select(*columns, F.explode(F.sequence(F.col("start") + F.col("first"),
                                                   F.col("start") + F.col("first") + F.col("copies") - 1)).alias("number")))


def shard_rows(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Each row's id, ``size`` in bytes, ``text_crc32``, ``shard`` and ``slot``."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    total = docs.count()
    return (number_rows(rows, ["id", "size", "text_crc32"], total)
            .withColumn("place", permuted(F.col("number"), total, seed))
            .select(F.col("id").alias(id_col), "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot")))
