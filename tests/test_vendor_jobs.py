"""Jobs over all vendors' wagers, reward accounts and payment entries."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from oracle import duck
from wagerlake.operators import commission as C
from wagerlake.operators.products import PRODUCTS, product_rows, saba_source
from wagerlake.plans import commission, rewards, vendors
from wagerlake.sources import storage
from wagerlake.sources.tables import Tables

DAY = dt.date(2024, 2, 15)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cash_outs_settle_tickets(spark):
    tickets = spark.createDataFrame(
        [(1, "6"), (1, "6"), (2, "5"), (3, None)], "trans_id long, amount string").select(
        "trans_id", F.lit(dt.datetime(2024, 1, 5)).alias("transaction_time"), F.lit("amy").alias("vendor_member_id"),
        F.lit(10).alias("stake"), F.col("amount").cast("decimal(20,6)").alias("winlost_amount"), F.lit(2).alias("odds_type"),
        F.lit(Decimal("0.9")).alias("odds"), F.lit("won").alias("ticket_status"))
    cashouts = spark.createDataFrame([(1, 3, -1), (2, 1, None), (2, -5, 0), (9, 1, 1)], "trans_id long, buyback_amount int, winlost_amount int")
    found = product_rows([PRODUCTS["saba"]], saba_source(tickets, cashouts)).select("bet_id", "commission_stake", "commission_win_loss")
    # a resent ticket counts once, one with two cash-outs twice, and an amount of 0 has no stake
    assert rows(found) == [("1", 10, 8), ("2", 10, 6), ("2", None, 0), ("3", None, None)]


def test_union_has_every_product(spark, data_dir):
    found = vendors.run_product_union_all(spark, f"{data_dir}/sf0.01").groupBy("product").agg(F.countDistinct("profile")).collect()
    assert {r[0] for r in found} == set(PRODUCTS)


def test_a_new_product_leaves_the_others_alone(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = vendors.run_custom_product_totals(spark, folder).where("product != 'pgsoft_cash'")
    partials = commission.daily_partials(Tables(spark, folder)).select("product", "business_date", "member_id", "total_stake", "win_loss")
    stakes = rewards.run_eligible_stake_totals(spark, folder).select("product", "reward_date", "login_name", "currency", "eligible_stake_amount")
    assert rows(found.where("job = 'commission'").select("product", "day", "member_id", "stake", "win_loss")) == rows(partials)
    assert rows(found.where("job = 'reward'").select("product", "day", "login_name", "currency", "stake")) == rows(stakes)


def test_a_day_in_the_ledgers(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    whole = rewards.run_eligible_stake_totals(spark, t.root).where((F.col("reward_date") == F.lit(DAY)) & (F.col("eligible_stake_amount") != 0))
    found, names = rewards.settle_day(spark, t, DAY)
    with duck(t.root) as con:
        taken = set(con.execute("SELECT login_name, currency, unnest(bonuses).product_code FROM reward_member_account").fetchall())
        levels = dict(((a, b), c) for a, b, c in con.execute(
            "SELECT login_name, currency, level FROM reward_member_account ORDER BY member_id DESC").fetchall())
    want = [(r.login_name, r.currency, r["product"], r.eligible_stake_amount, levels.get((r.login_name, r.currency)) or 1)
            for r in whole.collect() if (r.login_name, r.currency, r["product"]) not in taken]
    assert want and rows(found.select("login_name", "currency", "product", "eligible_stake_amount", "level")) == sorted(want, key=repr)

    first = rows(spark.table(names["daily_vip"]))
    rewards.settle_day(spark, t, DAY + dt.timedelta(days=1), names)
    rewards.settle_day(spark, t, DAY, names)
    assert rows(spark.table(names["daily_vip"]).where(F.col("vip_date") == F.lit(DAY))) == first
    assert spark.table(names["daily_vip"]).select("vip_date").distinct().count() == 2

    claimed = spark.table(names["daily_vip"]).where(F.col("vip_date") == F.lit(DAY)).withColumn("status", F.lit(2))
    storage.replace_partitions(storage.stage(claimed, rewards.fresh_dir(spark, "claimed")).drop("vip_date"),
                               names["daily_vip"], {"vip_date": DAY}, ["product"])
    rewards.settle_day(spark, t, DAY, names)
    assert {r.status for r in spark.table(names["daily_vip"]).where(F.col("vip_date") == F.lit(DAY)).collect()} == {2}


COSTS = """
WITH rates AS (SELECT code, TRY_CAST(c.fees->>'$.affiliate_fee' AS DECIMAL(12,6)) AS fee
               FROM (SELECT code, unnest(currencies) AS c FROM payment_method)),
paid AS (SELECT member_id, currency, payment_method_code AS code, net_amount AS amount, created_at FROM deposit WHERE status = 2
         UNION ALL
         SELECT member_id, currency, payment_method_code, amount, created_at FROM ledger_entry WHERE kind = 'withdrawal' AND status = 6)
SELECT m.affiliate_id, p.currency, sum(p.amount * r.fee / 100)
FROM paid p JOIN rates r ON r.code = p.code AND r.fee > 0 JOIN members m ON m.id = p.member_id
WHERE m.affiliate_id > 0 AND p.created_at >= '2024-01-01' AND p.created_at < '2024-02-01' GROUP BY ALL
"""


def test_commission_carries_costs_adjustments_and_stored_entries(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = commission.run_affiliate_commission_with_fees(spark, folder).collect()
    with duck(folder) as con:
        costs = {(a, b): float(c) for a, b, c in con.execute(COSTS).fetchall()}
        carried = dict(((a, b), c) for a, b, c in con.execute(
            "SELECT affiliate_id, currency, sum(amount) FROM ledger_entry JOIN affiliate_account a USING (affiliate_id) WHERE kind = 'commission' "
            "AND status = 2 AND period.period_start = DATE '2023-12-01' AND period.period_end = DATE '2024-01-01' "
            "AND period.total_members >= coalesce(a.min_active_player, 5) GROUP BY ALL").fetchall())
    assert len({(r.affiliate_id, r.currency) for r in found}) == len(found) > 0
    for r in found:
        key = (r.affiliate_id, r.currency)
        assert abs(float(r.expenses) - costs.get(key, 0) * float(r.usd_rate)) < 0.001
        assert r.previous_settlement == carried.get(key, 0)
    assert any(r.total_adjustment for r in found) and any(r.other_fee for r in found) and any(r.previous_settlement for r in found)


def test_adjustments_are_linked_to_their_commission(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    found = commission.month_with_costs(spark, t, commission.JANUARY)
    paid = {(r.affiliate_id, r.currency): (r.id, r.total_adjustment) for r in commission.due_rows(spark, found).collect()}
    linked = spark.table(found.adjustments).where("commission_id LIKE '%:20240101:%'").collect()
    sums = {}
    for r in linked:
        assert paid[r.affiliate_id, r.currency][0] == r.commission_id
        sums[r.affiliate_id, r.currency] = sums.get((r.affiliate_id, r.currency), 0) + (r.amount if r.transaction_type == 3 else -r.amount)
    assert {k for k, (_, total) in paid.items() if total} <= set(sums)
    assert all(spark.catalog.tableExists(name) for name in (found.wagers, found.summary, found.fees))


def test_revenue_report_adds_up(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    report = vendors.run_product_revenue_report(spark, folder).collect()
    assert {r["product"] for r in report} == set(PRODUCTS)
    union = vendors.run_product_union_all(spark, folder).where("profile = 'commission'")
    stake, win_loss = union.agg(F.sum("stake"), F.sum("win_loss")).first()
    assert sum(r.stake for r in report) == stake and sum(r.revenue for r in report) == -win_loss
    shares = {}
    for r in report:
        shares[r.month, r.currency] = shares.get((r.month, r.currency), 0) + r.revenue_share
    assert all(abs(s - 1) < 1e-9 for s in shares.values())


def test_fee_jobs_agree_with_the_stored_entries(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    with duck(folder) as con:
        costs = {(a, b): c for a, b, c in con.execute(COSTS).fetchall()}
        charged = con.execute("SELECT count(*) FROM ledger_entry e JOIN members m ON m.id = e.member_id WHERE kind = 'member_adjustment' AND e.status = 2 "
                              "AND reason.is_charge_to_affiliate AND m.affiliate_id > 0").fetchone()[0]
        opened = {r[0] for r in con.execute("SELECT id FROM ledger_entry WHERE kind = 'affiliate_adjustment' AND status = 2 AND NOT claimed "
                                            "AND transaction_type IN (3, 4)").fetchall()}
    fees = C.fee_split(commission.run_period_fees(spark, folder)).groupBy("affiliate_id", "currency").agg(F.sum("expenses").alias("paid")).collect()
    found = {(r.affiliate_id, r.currency): r.paid for r in fees if r.paid}
    assert found.keys() == {k for k, c in costs.items() if c} and all(abs(float(found[k]) - float(costs[k])) < 0.01 for k in found)
    assert commission.run_chargeable_adjustments(spark, folder).count() == charged > 0
    parts = [job(spark, folder).count() for job in (commission.run_deposit_fees, commission.run_withdrawal_fees, commission.run_chargeable_adjustments)]
    assert all(parts) and commission.run_fee_split(spark, folder).count() == sum(parts)
    named = commission.run_affiliate_adjustments(spark, folder).collect()
    assert {int(i) for r in named for i in r.adjustment_ids.split(",")} == opened
    linked = commission.run_adjustment_backlink(spark, folder).where("commission_id LIKE '%:20240101:%'").collect()
    assert {r.id for r in linked} == opened
