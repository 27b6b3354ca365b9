"""Fee rows, charged adjustments, affiliate adjustment sums and the commission backlink,
on small rows built here, odd ones included."""

import datetime as dt
from decimal import Decimal

from wagerlake.operators import commission as C

D = Decimal
T = dt.datetime


def _members(spark):
    return spark.createDataFrame([
        (1, 10, "alice"), (2, 0, "bob"), (3, 11, "carol"), (4, 10, None),
    ], "id bigint, affiliate_id bigint, login_name string")


def _methods(spark):
    methods = spark.createDataFrame([(1, "DLBT"), (2, "QR"), (3, "CARD"), (4, "BAD")], "id bigint, code string")
    currencies = spark.createDataFrame([
        (1, "VND", '{"affiliate_fee": "1.5"}'),
        (2, "THB", '{"affiliate_fee": "0"}'),
        (3, "THB", '{"affiliate_fee": 3}'),
        (3, "USD", '{"affiliate_fee": "2.5"}'),
        (4, "VND", '{"affiliate_fee": '),  # cut-off JSON, made up for the test
    ], "payment_method_id bigint, currency string, fees string")
    return methods, currencies


def test_affiliate_adjustments_net_open_credits_and_debits(spark):
    adjustments = spark.createDataFrame([
        (5, 10, 3, D("100"), "USD", 2, False),
        (2, 10, 4, D("30"), "USD", 2, None),     # claimed unknown: counted
        (9, 10, 3, D("1000"), "USD", 2, True),   # claimed
        (7, 10, 5, D("1000"), "USD", 2, False),  # neither credit nor debit
        (8, 10, 3, D("1000"), "USD", 1, False),  # not approved
        (3, 11, 3, D("10"), "THB", 2, False),
    ], "id bigint, affiliate_id bigint, transaction_type int, amount decimal(20,6), currency string, "
       "status int, claimed boolean")
    got = {(r.affiliate_id, r.currency): (r.total_adjustment, r.adjustment_ids)
           for r in C.affiliate_adjustments(adjustments).collect()}
    assert got == {(10, "USD"): (D("70"), "2,5"), (11, "THB"): (D("0.28"), "3")}


def test_usd_conversion_converts_only_the_named_columns(spark):
    from wagerlake.functions.currency import usd_conversion
    df = spark.createDataFrame([("vnd", D("1000"), D("1000")), ("EUR", D("5"), D("5")), (None, D("1"), D("1"))],
                               "currency string, company_win_loss decimal(20,6), total_stake decimal(20,6)")
    got = sorted((r.currency or "", r.usd_rate, r.company_win_loss, r.total_stake)
                 for r in usd_conversion(df, ["company_win_loss"]).collect())
    assert got == [("", D("0"), D("0"), D("1")), ("EUR", D("0"), D("0"), D("5")),
                   ("vnd", D("0.041"), D("41"), D("1000"))]
