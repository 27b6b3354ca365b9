"""The latest version of every bet, kept by day, so that late and corrected wagers cost only the days they change.

The table is partitioned by the UTC day of ``bet_time``. A batch is compared
with the stored versions of its own bets; what is new or newer is written, and
the days it leaves or enters are rewritten, no others. Jobs for a day or a month
then read that day's or month's partitions, and no other versions anywhere.
Bets without a time have no day and are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.operators.dedupe import wager_set
from wagerlake.session import fresh_dir, fresh_name
from wagerlake.sources import storage

DAY = "bet_day"


def _by_day(wagers: DataFrame) -> DataFrame:
    return wager_set(wagers.where(F.col("bet_time").isNotNull())).withColumn(DAY, F.to_date("bet_time"))


def latest_table(spark: SparkSession, wagers: DataFrame, name: str | None = None) -> str:
    """Creates the table from all wagers up to now; returns its name."""
    name = name or fresh_name("pgsoft_latest")
    storage.create_table(_by_day(wagers), name, fresh_dir(spark, name), [DAY])
    return name


def bets_between(spark: SparkSession, name: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """The bets of UTC days ``[lo, hi)``; only their partitions are read."""
    return spark.table(name).where((F.col(DAY) >= F.lit(lo)) & (F.col(DAY) < F.lit(hi))).drop(DAY)


def merge_batch(spark: SparkSession, name: str, batch: DataFrame) -> list[dt.date]:
    """Merges wagers that arrived since into the table; returns the days that changed.

    A version counts as newer by ``row_version``, then ``update_at``. Copies and older
    versions change nothing, so a batch may be merged again.
    """
    version = F.struct("row_version", "update_at")
    stored = spark.table(name).select("bet_id", F.col(DAY).alias("_old_day"), version.alias("_old"))
    newer = (_by_day(batch).join(stored, "bet_id", "left")
             .where(F.col("_old").isNull() | (version > F.col("_old"))).drop("_old"))
    newer = storage.stage(newer, fresh_dir(spark, f"{name}-newer"))
    days = sorted(r[0] for r in newer.select(F.explode(F.array_compact(F.array(DAY, "_old_day")))).distinct().collect())
    if days:
        kept = spark.table(name).where(F.col(DAY).isin(days)).join(newer.select("bet_id"), "bet_id", "left_anti")
        rows = storage.stage(kept.unionByName(newer.drop("_old_day")), fresh_dir(spark, f"{name}-next"))
        keys = {d.isoformat() for d in days}
        storage.replace_scope(rows, name, [DAY], in_scope=lambda spec: spec[DAY] in keys)
    return days
