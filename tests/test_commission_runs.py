"""A commission run carries over from all earlier periods, and continues from a stored table."""

import datetime as dt

from pyspark.sql import functions as F

from wagerlake.plans import commission
from wagerlake.sources import storage
from wagerlake.sources.tables import Tables

COLUMNS = ["affiliate_id", "currency", "previous_settlement", "total_amount", "grand_total", "rollover_next_month"]


def rows(df):
    return sorted(map(tuple, df.select(*COLUMNS).collect()))


def test_third_period_equals_the_rollover_of_three(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    due = commission.run_affiliate_commission(spark, folder, dt.date(2024, 4, 1))
    march = commission.run_commission_rollover(spark, folder).where("period_start = date'2024-03-01'")
    assert rows(due) == rows(march) and rows(due)


def test_a_stored_table_is_continued_and_approved_rows_stay(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    partials = commission.daily_partials_table(spark, t)
    whole = commission.commission_run(spark, t, dt.date(2024, 4, 1), partials=partials)
    name = commission.commission_run(spark, t, dt.date(2024, 2, 1), partials=partials).commission
    for run_date in (dt.date(2024, 3, 1), dt.date(2024, 4, 1)):
        found = commission.commission_run(spark, t, run_date, name=name, partials=partials)
        assert found.commission == name and spark.table(found.wagers).count() and spark.table(found.summary).count()
    march = F.col("from_transaction_date") == "2024-03-01"
    assert rows(spark.table(name).where(march)) == rows(spark.table(whole.commission).where(march))

    approved = spark.table(name).where(march).withColumns({
        "commission_status": F.lit(int(commission.CommissionStatus.APPROVED)).cast(spark.table(name).schema["commission_status"].dataType),
        "grand_total": F.lit(7).cast(spark.table(name).schema["grand_total"].dataType)})
    kept = storage.stage(approved, f"{commission.fresh_dir(spark, 'approved')}")
    storage.replace_partitions(kept.drop("from_transaction_date"), name, {"from_transaction_date": dt.date(2024, 3, 1)})
    commission.commission_run(spark, t, dt.date(2024, 4, 1), name=name, partials=partials)
    assert rows(spark.table(name).where(march)) == rows(kept)
