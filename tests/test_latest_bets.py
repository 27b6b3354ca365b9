"""The latest bets by day: what a batch changes, and nothing else. Wagers are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from wagerlake.operators.latest import bets_between, latest_table


def wagers(spark, rows):
    """bet_id, day of January, player, win and version."""
    made = spark.createDataFrame(rows, "bet_id long, day int, player_name string, win int, row_version long")
    time = F.expr("make_timestamp(2024, 1, day, 12, 0, 0)")
    return made.select("bet_id", time.alias("bet_time"), "player_name", F.lit("THB").alias("currency"),
                       F.lit(10).cast("decimal(20,6)").alias("bet_amount"), F.col("win").cast("decimal(20,6)").alias("win_amount"),
                       "row_version", time.alias("update_at"))


def files(spark, name):
    """The table's files by day."""
    out = {}
    for file in spark.table(name).inputFiles():
        out.setdefault(os.path.basename(os.path.dirname(file))[-10:], set()).add(file)
    return out


def test_a_month_reads_its_own_days(spark):
    name = latest_table(spark, wagers(spark, [(1, 1, "amy", 0, 1), (2, 9, "amy", 5, 2)]))
    found = bets_between(spark, name, dt.date(2024, 1, 5), dt.date(2024, 1, 31))
    assert [r.bet_id for r in found.collect()] == [2]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bet_day" in plan
