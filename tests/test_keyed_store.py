"""The keyed wager store: who owns an id, which version stays, and which files a merge or a lookup touches.
Wagers are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from wagerlake.session import fresh_dir
from wagerlake.sources import lake


def arrivals(spark, rows):
    """bet_id, player, amount, version and page."""
    made = spark.createDataFrame(rows, "bet_id long, player_name string, amount int, row_version long, payload_id long")
    return made.select("*", F.timestamp_seconds(F.col("payload_id")).alias("fetched_at"), F.lit(0).alias("position"),
                       F.floor(F.col("bet_id") / 100).alias("bet_id_range"))


def held(spark, name):
    return {r.bet_id: (r.player_name, r.amount) for r in spark.table(name).collect()}


def scanned_rows(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_lookup_reads_few_rows(spark):
    rows = spark.range(400_000).select((F.col("id") * 2).alias("bet_id"), F.sha2(F.col("id").cast("string"), 256).alias("player_name"))
    path = fresh_dir(spark, "by-id")
    lake.write_by_id(rows.coalesce(1), path, row_group_bytes=1024 * 1024)
    store = spark.read.parquet(path)
    found = lake.lookup_by_id(store, spark.createDataFrame([(10,), (500_000,), (None,), (500_000,)], "bet_id long"))
    assert sorted(r.bet_id for r in found.collect()) == [10, 500_000]
    assert 0 < scanned_rows(found) < 100_000
    # between the stored ids, where only the Bloom filter can tell
    assert scanned_rows(lake.lookup_by_id(store, spark.createDataFrame([(501,)], "bet_id long"))) == 0
    many = spark.range(3000).select((F.col("id") * 100).alias("bet_id"))
    assert lake.lookup_by_id(store, many).count() == 3000
