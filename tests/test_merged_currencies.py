"""One commission tier over all currencies of an affiliate. Amounts are made up for the worked examples."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from wagerlake.config import CommissionSettings
from wagerlake.operators import commission as C
from wagerlake.plans import commission

MERGED = CommissionSettings(merge_currencies=True)
CENT = Decimal("0.000001")


def payout(spark, rows, members=9):
    """Rows of affiliate 1: currency, company win/loss, adjustment and carry-over."""
    ledger = spark.createDataFrame([(1, c, *map(Decimal, amounts)) for c, *amounts in rows],
                                   "affiliate_id long, currency string, company_win_loss decimal(20,6), total_adjustment decimal(20,6), "
                                   "previous_settlement decimal(20,6)")
    ledger = ledger.withColumns({"expenses": F.lit(0).cast(C.MONEY), "other_fee": F.lit(0).cast(C.MONEY), "total_members_stake": F.lit(members)})
    terms = spark.createDataFrame([(1, Decimal(28), Decimal(38), Decimal(48), 10)],
                                  "affiliate_id long, commission_tier1 decimal(12,6), commission_tier2 decimal(12,6), "
                                  "commission_tier3 decimal(12,6), min_active_player int")
    no_fee = CommissionSettings(merge_currencies=True, platform_fee_percent=Decimal(0))
    return {r.currency: r for r in C.merged_payout(ledger, terms, no_fee).collect()}


def test_currencies_share_one_tier(spark):
    got = payout(spark, [("THB", 6000, 0, 0), ("VND", 9000, 5, 7)])
    assert [(r.tier, r.total_amount, r.grand_total, r.rollover_next_month, r.commission_status) for r in (got["THB"], got["VND"])] == [
        (2, 1880, 1880, 0, 1), (2, 2820, 2832, 0, 1)]


def test_shares_add_up_to_the_whole(spark):
    got = payout(spark, [("RMB", 100, 0, 0), ("THB", 100, 0, 0), ("VND", 100, 0, 0), ("USD", "0.01", 0, 0)])
    assert sum(r.total_amount for r in got.values()) == Decimal("84.0028")
    assert got["THB"].total_amount == got["VND"].total_amount != got["RMB"].total_amount or got["RMB"].total_amount == 28
    assert {r.commission_status for r in got.values()} == {2} and got["THB"].rollover_next_month == got["THB"].grand_total


def test_odd_sums(spark):
    assert {r.total_amount for r in payout(spark, [("THB", 500, 0, 0), ("VND", -500, 0, 0)]).values()} == {0}
    few = payout(spark, [("THB", 50000, 3, 11), ("VND", 0, 0, -2)], members=4)
    assert {(r.commission_status, r.rollover_next_month) for r in few.values()} == {(2, 11), (2, -2)}
    assert few["THB"].grand_total == few["THB"].total_amount + 3


def test_a_month_equals_a_recount(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = commission.run_affiliate_commission_with_fees(spark, folder).collect()
    terms = {r.affiliate_id: r for r in C.affiliate_terms(spark.read.parquet(f"{folder}/affiliate_account.parquet"), "monthly").collect()}
    groups, want = defaultdict(list), {}
    for r in rows:
        groups[r.affiliate_id].append(r)
    for affiliate, rs in groups.items():
        t = terms[affiliate]
        wins = sum(r.company_win_loss for r in rs) > 0
        nets = {r.currency: r.company_win_loss - r.expenses - r.other_fee
                - ((r.company_win_loss * Decimal("0.02")).quantize(CENT, ROUND_HALF_UP) if wins else 0) for r in rs}
        net = sum(nets.values())
        r1, r2, r3 = (x / 100 for x in (t.commission_tier1, t.commission_tier2, t.commission_tier3))
        tier = 1 if net < 10000 else 2 if net < 100000 else 3
        whole = [net * r1, 10000 * r1 + (net - 10000) * r2, 10000 * r1 + 90000 * r2 + (net - 110000) * r3][tier - 1].quantize(CENT, ROUND_HALF_UP)
        shares = {c: (whole * n / net).quantize(CENT, ROUND_HALF_UP) if net else Decimal(0) for c, n in nets.items()}
        if net:
            largest = min(nets, key=lambda c: (-abs(nets[c]), c))
            shares[largest] += whole - sum(shares.values())
        few = sum(r.total_members_stake for r in rs) < t.min_active_player
        grand = {r.currency: shares[r.currency] + r.total_adjustment + (0 if few else r.previous_settlement) for r in rs}
        held = few or sum(grand.values()) < 100
        for r in rs:
            rollover = r.previous_settlement if few else grand[r.currency] if held else 0
            want[affiliate, r.currency] = (nets[r.currency], net, tier, shares[r.currency], grand[r.currency], rollover, 2 if held else 1)
    got = {(r.affiliate_id, r.currency): tuple(r)[2:] for r in commission.run_commission_across_currencies(spark, folder).collect()}
    assert got == want and any(len(rs) > 1 for rs in groups.values())
