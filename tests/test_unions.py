"""Flat and nested sources stacked into one schema, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wagerlake.operators import unions


def test_flat_and_nested_sources_align_and_stack(spark):
    flat = spark.createDataFrame([
        (7, 3, Decimal("500"), "AB12", dt.datetime(2024, 1, 2, 3, 4, 5), "VND"),
        (8, None, Decimal("1"), None, None, None),
    ], "id bigint, bank_account_id bigint, net_amount decimal(20,6), ref_code string, created_at timestamp, "
       "currency string")
    pages = spark.createDataFrame([
        (1, 9, 3, {"success": True, "message": "", "data": {"currentHistoryList": [
            {"tranRef": "R1", "tranDesc": "top up AB12", "amount": "500000", "tranTimeNoFormat": "20240102030405"},
            {"tranRef": None, "tranDesc": "no ref", "amount": "12a", "tranTimeNoFormat": "2024-01-02"},
        ]}}),
        (2, 9, 3, {"success": False, "message": "locked", "data": None}),
        (3, 9, 4, {"success": True, "message": "", "data": {"currentHistoryList": None}}),
        (4, 9, 4, None),
    ], unions.EXIM_PAGE_SCHEMA)
    got = unions.payment_movements(flat, pages)
    assert got.columns == ["id", *unions.MOVEMENT_COLUMNS]
    rows = sorted(tuple(r) for r in got.select("id", "source", "amount", "happened_at", "currency").collect())
    assert rows == [
        ("deposit_3_7", "deposit", Decimal("500"), dt.datetime(2024, 1, 2, 3, 4, 5), "VND"),
        ("deposit__8", "deposit", Decimal("1"), None, None),
        ("exim_3_", "exim", None, None, None),
        ("exim_3_R1", "exim", Decimal("500000"), dt.datetime(2024, 1, 2, 3, 4, 5), None),
    ]


def test_unmapped_columns_are_null_and_typed(spark):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    out = unions.mixed_source_union([(df, {"name": F.col("v")}), (df, {"name": F.upper("v"), "n": F.col("k")})],
                                    {"name": "string", "n": "int"}, ["name", "n"])
    assert dict(out.dtypes) == {"id": "string", "name": "string", "n": "int"}
    assert sorted(tuple(r) for r in out.collect()) == [("A_1", "A", 1), ("a_", "a", None)]
