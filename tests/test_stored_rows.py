"""Exports, layouts, purges and reruns keep exactly the rows they should. All rows are made up for the tests."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wagerlake.operators.maintenance import retention_purge
from wagerlake.session import fresh_dir, fresh_name
from wagerlake.sources import feeds, lake, paging, storage


def test_rows_written_to_a_purged_day_stand_alone(spark):
    days = [dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 2, 1)]
    rows = spark.createDataFrame([(i, p, d) for d in days for p in ("a", "b") for i in range(5)],
                                 "member_id long, product string, business_date date")
    name = fresh_name("purged")
    storage.create_table(rows, name, fresh_dir(spark, name), ["business_date", "product"])
    assert retention_purge(spark, name, dt.date(2024, 4, 2)) == []
    assert retention_purge(spark, name, dt.date(2024, 4, 1)) == days[:2]
    assert spark.table(name).count() == 10
    storage.append(rows.where((F.col("business_date") == days[0]) & (F.col("product") == "a")).limit(1), name)
    assert spark.table(name).where(F.col("business_date") == days[0]).count() == 1


def test_layout_files_are_sorted(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(i * 7919 % 500, f"p{i % 3}", start + dt.timedelta(hours=i * 37 % 2000)) for i in range(500)]
    store = lake.write_layouts(spark, spark.createDataFrame(rows, "bet_id long, player_name string, bet_time timestamp"),
                               fresh_dir(spark, "layouts"), id_width=100)
    for path, key in ((store["by_id"], ["bet_id"]), (store["by_month"], ["bet_time", "bet_id"])):
        files = glob.glob(f"{path.removeprefix('file:')}/*/*.parquet")
        assert len(files) > 2
        for file in files:
            found = [tuple(r.values()) for r in pq.ParquetFile(file).read(columns=key).select(key).to_pylist()]
            assert found == sorted(found)


def page(spark, source, body):
    return spark.createDataFrame([(1, source, None, 200, body, dt.datetime(2024, 1, 1))],
                                 "payload_id long, source string, bank_account_id long, http_status int, body string, fetched_at timestamp")


def test_xml_text_keeps_its_spaces(spark):
    body = ("<R><ErrorMsgId>0</ErrorMsgId><BetDetailList><BetDetail><BetID> 7 </BetID><Username>anna </Username>"
            "<BetAmount>1.5</BetAmount><State>true</State></BetDetail></BetDetailList></R>")
    row = feeds.xml_feed_decode(page(spark, "simpleplay_xml", body)).first()
    assert (row.bet_id, row.username, float(row.bet_amount), row.state, row.detail) == (7, "anna ", 1.5, True, None)


def test_failed_calls_by_reason(spark):
    accounts = spark.createDataFrame([(9, "bank")], "id long, provider string")
    cases = [("pgsoft_json", 500, "{}", "http", None), ("pgsoft_json", 200, '{"data": [', "malformed", None),
             ("pgsoft_json", 200, '{"error": {"message": "no key"}}', "rejected", "no key"),
             ("acb", 200, '{"success": false, "message": "locked"}', "rejected", "locked"),
             ("simpleplay_xml", 200, "<R><ErrorMsgId>112</ErrorMsgId><ErrorMsg>busy</ErrorMsg></R>", "rejected", "busy"),
             ("acb", 200, '{"success": true, "success": true, "transactions": []}', None, None)]
    rows = spark.createDataFrame([(i, s, 9, h, b) for i, (s, h, b, _, _) in enumerate(cases)],
                                 "payload_id long, source string, bank_account_id long, http_status int, body string")
    got = {r.payload_id: (r.reason, r.message, r.provider) for r in feeds.feed_error_rows(rows, accounts).collect()}
    assert got == {i: (reason, message, "bank") for i, (_, _, _, reason, message) in enumerate(cases) if reason}


def test_a_page_with_a_repeated_key_is_read(spark):
    body = '{"data": [{"betId": 5, "betId": 5, "playerName": "p"}], "error": null}'
    assert [r.bet_id for r in feeds.json_feed_decode(page(spark, "pgsoft_json", body)).collect()] == [5]


def test_an_interface_that_never_runs_dry_is_an_error(spark):
    accounts = spark.createDataFrame([(1, 1, "VTB")], "id long, bank_id long, route string")

    def endless(requests):
        line = F.to_json(F.struct(F.lit(True).alias("success"), F.struct(F.array(F.struct(
            F.concat(F.lit("r"), "page").alias("trxId"), F.lit("x").alias("remark"), F.lit("5").alias("amount"),
            F.lit("1-2-2024 00:00:00").alias("processDate"))).alias("transactions")).alias("data")))
        return requests.select(F.col("page").cast("long").alias("payload_id"), F.lower("route").alias("source"), "bank_id", "bank_account_id",
                               F.col("page").cast("int").alias("page"), F.lit(200).alias("http_status"), line.alias("body"),
                               F.lit("2024-02-01").cast("timestamp").alias("fetched_at"))

    known = spark.createDataFrame([], "bank_account_id long, hash_id string")
    with pytest.raises(RuntimeError, match="more than 2 pages"):
        paging.paged_feed_scan(spark, accounts, endless, known, max_pages=2)


def test_a_full_answer_without_known_lines_is_marked(spark):
    accounts = spark.createDataFrame([(1, 2, "ACB"), (2, 3, "EXIM")], "id long, bank_id long, route string")

    def fetch(requests):
        line = F.transform(F.sequence(F.lit(1), F.col("page_size")), lambda i: F.struct(
            i.cast("string").alias("Reference"), F.lit("x").alias("Description"), F.lit("5").alias("Amount"),
            F.lit("1/2/2024 00:00:00").alias("TransactionDateFull")))
        body = F.to_json(F.struct(F.lit(True).alias("success"), line.alias("transactions")))
        return requests.select(F.lit(1).cast("long").alias("payload_id"), F.lower("route").alias("source"), "bank_id", "bank_account_id",
                               F.col("page").cast("int").alias("page"), F.lit(200).alias("http_status"), body.alias("body"),
                               F.lit("2024-02-01").cast("timestamp").alias("fetched_at"))

    none = spark.createDataFrame([], "bank_account_id long, hash_id string")
    found = paging.paged_feed_scan(spark, accounts, fetch, none)
    assert {(r.bank_account_id, r.cut_off) for r in found.collect()} == {(1, True), (2, False)}
    requests = paging.page_requests(accounts.withColumnRenamed("id", "bank_account_id"), 0)
    known = paging.fetched_fingerprints(fetch(requests)).limit(1)
    assert [r.cut_off for r in paging.paged_feed_scan(spark, accounts, fetch, known).collect()] == [False, False]
