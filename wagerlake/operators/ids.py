"""Consecutive ids for new rows, given out by many tasks at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.session import fresh_dir
from wagerlake.sources.storage import stage


def consecutive_ids(rows: DataFrame, order: list[Column], start: int, out: str = "id") -> DataFrame:
    """``rows``, stored, with the ids ``start``, ``start + 1`` and so on in ``order``.

    Each task numbers its own range of the order, from where the ranges before
    it end. The rows are stored before they are numbered, so a task that is
    repeated gives the same ids.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = stage(ranged.withColumn("_at", F.monotonically_increasing_id()), fresh_dir(rows.sparkSession, "numbered"))
    stored = stored.withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
             .select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_skipped")))
    return (stored.join(parts, "_part")
            .withColumn(out, F.lit(start) + F.col("_at") - F.col("_first") + F.col("_skipped"))
            .drop("_at", "_part", "_first", "_skipped"))
