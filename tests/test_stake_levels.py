"""Levels of stake totals; all rows are made up for the test."""

from decimal import Decimal

from pyspark.sql import functions as F

from wagerlake.operators import rewards


def test_totals_of_one_currency_are_not_dealt_by_it(spark):
    totals = spark.range(100).select(F.col("id").cast("string").alias("login_name"), F.lit("THB").alias("currency"),
                                     (F.col("id") * 20).cast("decimal(20,6)").alias("eligible_stake_amount"))
    levels = spark.createDataFrame([("THB", 1, Decimal(0)), ("THB", 2, Decimal(1000)), ("USD", 9, Decimal(0))],
                                   "currency string, level int, total_eligible_stake_amount decimal(20,6)")
    found = rewards.stake_level_band(totals, levels, ["login_name", "currency"])
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.level, r.eligible_stake_amount >= 1000) for r in found.collect()} == {(1, False), (2, True)}
