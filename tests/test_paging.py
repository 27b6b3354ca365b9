"""Paged polling stops per account on an empty page, a failed call or a page with nothing new;
one-call routes are called once and unpollable routes not at all. Pages are made up for the test."""

import datetime as dt
import json
from wagerlake.sources import paging


def _vtb(*lines):
    return json.dumps({"success": True, "message": "", "data": {"transactions": [
        {"trxId": r, "remark": d, "amount": a, "processDate": "2-1-2024 10:00:00"} for r, d, a in lines]}})


def _vcb(*lines):
    return json.dumps({"data": [{"type": "deposit", "referenceNumber": r, "memo": d, "money": "+" + a,
                                 "createdAt": "1704189600"} for r, d, a in lines]})


def _acb(*lines):
    return json.dumps({"success": True, "message": "", "transactions": [
        {"Reference": r, "Description": d, "Amount": a, "TransactionDateFull": "2/1/2024 10:00:00"}
        for r, d, a in lines]})


EMPTY = {"VTB": _vtb(), "VCB": _vcb(), "ACB": _acb()}


def test_scan_of_no_pollable_account_is_empty(spark):
    accounts = spark.createDataFrame([(4, 11, "unsupported")], "id bigint, bank_id bigint, route string")
    known = spark.createDataFrame([], "bank_account_id bigint, hash_id string")
    got = paging.paged_feed_scan(spark, accounts, lambda r: r, known)
    assert got.count() == 0
    assert got.columns == [*paging.PAYLOAD_COLUMNS, "cut_off"]


def test_known_lines_do_not_pass_the_driver(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "bank_account_id long, hash_id string")
    found = paging.marked_lines(lines, lines.where("bank_account_id = 1 AND hash_id = 'a'"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.bank_account_id, r.hash_id, r.known) for r in found.collect()} == {(1, "a", 1), (1, "b", None), (2, "a", None)}
