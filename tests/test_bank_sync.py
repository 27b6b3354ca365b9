"""Storing what banks' histories bring: where a poll ends, ids, and runs that find everything stored. Lines are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from wagerlake.operators.ids import consecutive_ids
from wagerlake.plans import statements
from wagerlake.sources.tables import Tables


def test_ids_follow_the_order_without_gaps(spark):
    rows = spark.range(10_000).select(((F.col("id") * 7919) % 5000).alias("page"), "id").withColumnRenamed("id", "position")
    got = consecutive_ids(rows.repartition(7), [F.col("page"), F.col("position")], 101).orderBy("id").collect()
    assert [r.id for r in got] == list(range(101, 10_101))
    assert [(r.page, r.position) for r in got] == sorted((r.page, r.position) for r in got)
    assert consecutive_ids(rows.where("false"), [F.col("page")], 1).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_second_run_stores_nothing(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    name = statements.statement_table(spark, t.online_bank_data)
    days = dt.date(2024, 1, 1), dt.date(2024, 4, 3)
    before = spark.table(name)
    open_before, count = before.where("deposit_id = 0").count(), before.count()
    new = statements.sync_bank_history(spark, t, t.bank_page, name, *days)
    found, matched = new.count(), new.where("deposit_id != 0").count()
    assert found > 0
    after = spark.table(name)
    assert after.count() == count + found == after.select("id").distinct().count() + count - t.online_bank_data.select("id").distinct().count()
    assert open_before + found - after.where("deposit_id = 0").count() > matched  # stored lines get deposits too
    held = after.orderBy("id").collect()
    assert statements.sync_bank_history(spark, t, t.bank_page, name, *days).count() == 0
    assert spark.table(name).orderBy("id").collect() == held
