"""Affiliate commission: daily partials, period totals, tiers, payout and carry-over.

Grains: the *member key* is ``(affiliate_id, member_id, member_name, currency)``;
payout rows are per ``(affiliate_id, currency)``, so tiers and minimums apply
per source currency (``usd_rate`` stays in the key).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.config import CommissionSettings, CommissionStatus
from wagerlake.functions import money as M
from wagerlake.functions.currency import usd_rate
from wagerlake.functions.days import commission_day, ts_window
from wagerlake.operators.members import member_keys

MONEY = "decimal(20,6)"
RATE = "decimal(12,6)"
MEMBER_KEY = ["affiliate_id", "member_id", "member_name", "currency"]
PAYOUT_KEY = ["affiliate_id", "currency"]


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def member_daily_wagers(rows: DataFrame, members: DataFrame,
                        cfg: CommissionSettings = CommissionSettings(),
                        window: tuple | None = None) -> DataFrame:
    """Stake, win/loss and bet count per product, commission day and affiliated member.

    ``rows`` are product rule results (``products.rows_for``). Bets are first
    reduced per login and day, so the member join sees one row per login
    and day however active a player is; the join then fans each login out
    to its member rows. ``window`` = (lo, hi) limits to commission days
    in ``[lo, hi)`` with a filter on the raw timestamp.
    """
    if window is not None:
        rows = rows.where(ts_window(F.col("bet_time"), window[0], window[1], "commission",
                                    cfg.cutoff_hour))
    per_login = (rows.where(F.col("login_name").isNotNull())
                 .groupBy("product", commission_day(F.col("bet_time"), cfg.cutoff_hour)
                          .alias("business_date"), "login_name")
                 .agg(_sum0("commission_stake").alias("total_stake"),
                      _sum0("commission_win_loss").alias("win_loss"),
                      F.count(F.lit(1)).alias("total_count")))
    keys = member_keys(members, affiliated_only=True)
    return (per_login.join(keys, "login_name")
            .select("product", "business_date", "affiliate_id", "member_id",
                    F.col("login_name").alias("member_name"),
                    F.col("member_currency").alias("currency"),
                    "total_stake", "win_loss", "total_count"))


def period_wagers(daily: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Daily partials summed over business dates ``[lo, hi)`` per product and member."""
    return (daily.where((F.col("business_date") >= F.lit(lo)) & (F.col("business_date") < F.lit(hi)))
            .groupBy("product", *MEMBER_KEY)
            .agg(_sum0("total_stake").alias("total_stake"), _sum0("win_loss").alias("win_loss"),
                 F.sum("total_count").cast("bigint").alias("total_count")))


def affiliate_terms(accounts: DataFrame, frequency: str,
                    cfg: CommissionSettings = CommissionSettings()) -> DataFrame:
    """Affiliates paid on ``frequency`` (exact match), with default rates and minimum filled."""
    r1, r2, r3 = cfg.tier_rates
    return (accounts.where(F.col("payout_frequency") == F.lit(frequency))
            .select("affiliate_id", "login_name",
                    F.coalesce("commission_tier1", F.lit(r1)).cast(RATE).alias("commission_tier1"),
                    F.coalesce("commission_tier2", F.lit(r2)).cast(RATE).alias("commission_tier2"),
                    F.coalesce("commission_tier3", F.lit(r3)).cast(RATE).alias("commission_tier3"),
                    F.coalesce("min_active_player", F.lit(cfg.min_active_player)).cast("int")
                    .alias("min_active_player")))


def payout_cohort_filter(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows of affiliates paid on the terms' frequency."""
    return df.join(terms.select("affiliate_id"), "affiliate_id", "left_semi")


def fee_split(fees: DataFrame) -> DataFrame:
    """Deposit (type 1), withdrawal (2) and other (3) amounts with expenses at the fee rate."""
    t = F.col("fee_type")
    amt = F.col("amount").cast(MONEY)
    return fees.withColumns({
        "deposit_amount": F.when(t == 1, amt).otherwise(_zero()),
        "withdrawal_amount": F.when(t == 2, amt).otherwise(_zero()),
        "other_fee": F.when(t == 3, amt).otherwise(_zero()),
        "expenses": F.when(t.isin(1, 2), M.money(M.pct(amt, F.col("rate")))).otherwise(_zero()),
    })


def member_commission_summary(wagers: DataFrame, fees: DataFrame | None = None) -> DataFrame:
    """Per member key: total stake, company win/loss (= -win/loss) and fee measures.

    Members with fees only are kept, as are members with zero stake.
    """
    w = wagers.select(*MEMBER_KEY, "total_stake", (-F.col("win_loss")).cast(MONEY).alias("company_win_loss"))
    if fees is not None:
        f = fee_split(fees).select(*MEMBER_KEY, "deposit_amount", "withdrawal_amount", "other_fee", "expenses")
        w = w.unionByName(f, allowMissingColumns=True)
    cols = ["total_stake", "company_win_loss", "deposit_amount", "withdrawal_amount", "other_fee", "expenses"]
    for c in cols:
        if c not in w.columns:
            w = w.withColumn(c, _zero())
    return w.groupBy(*MEMBER_KEY).agg(*[_sum0(c).alias(c) for c in cols])


def affiliate_totals(summary: DataFrame, cfg: CommissionSettings = CommissionSettings()) -> DataFrame:
    """Per affiliate and currency: sums in USD, stake unconverted, and active members.

    ``total_members_stake`` counts member keys, so fee-only and zero-stake
    members count as active.
    """
    rate = usd_rate(F.col("currency"), cfg.usd_rates)
    sums = (summary.groupBy(*PAYOUT_KEY)
            .agg(_sum0("total_stake").alias("total_stake"),
                 _sum0("company_win_loss").alias("company_win_loss"),
                 _sum0("expenses").alias("expenses"),
                 _sum0("other_fee").alias("other_fee"),
                 F.count(F.lit(1)).cast("int").alias("total_members_stake")))
    return sums.select(
        *PAYOUT_KEY, rate.alias("usd_rate"), "total_stake",
        *[M.money(F.col(c) * rate).alias(c) for c in ("company_win_loss", "expenses", "other_fee")],
        "total_members_stake")


def net_revenue(totals: DataFrame, cfg: CommissionSettings = CommissionSettings()) -> DataFrame:
    fee = M.platform_fee(F.col("company_win_loss"), cfg)
    return totals.withColumn("platform_fee", fee).withColumn(
        "net_company_win_loss",
        M.net_company_win_loss(F.col("company_win_loss"), F.col("expenses"), F.col("other_fee"),
                               F.col("platform_fee")))


def tiered_commission(net: DataFrame, terms: DataFrame,
                      cfg: CommissionSettings = CommissionSettings()) -> DataFrame:
    """Tier and commission amount from net revenue and the affiliate's rates."""
    n = F.col("net_company_win_loss")
    return (net.join(terms, "affiliate_id")
            .withColumn("tier", M.commission_tier(n, cfg))
            .withColumn("total_amount", M.tiered_commission(
                n, F.col("commission_tier1"), F.col("commission_tier2"), F.col("commission_tier3"), cfg)))


def payout_decision(df: DataFrame, cfg: CommissionSettings = CommissionSettings()) -> DataFrame:
    """Grand total, status and rollover; needs total_amount, total_adjustment,
    previous_settlement, total_members_stake and min_active_player."""
    out = M.payout_decision(F.col("total_amount"), F.col("total_adjustment"),
                            F.col("previous_settlement"), F.col("total_members_stake"),
                            F.col("min_active_player"), cfg)
    return df.withColumns(out)


def merged_payout(ledger: DataFrame, terms: DataFrame, cfg: CommissionSettings = CommissionSettings()) -> DataFrame:
    """Net revenue, commission and payout decision with one tier for each affiliate over all its currencies.

    Amounts are in USD already. The commission on the affiliate's summed net revenue is
    shared back by net revenue; the currency with the largest one takes what rounding
    leaves over, so the shares add up. Fee, minimum of members and payout threshold go by the sums too.
    """
    of_affiliate = Window.partitionBy("affiliate_id")
    net = F.col("net_company_win_loss")
    largest_first = of_affiliate.orderBy(F.abs(net).desc(), "currency")

    def whole(c: Column) -> Column:
        return F.sum(c).over(of_affiliate)

    fee = F.when(whole(F.col("company_win_loss")) > 0, M.money(M.pct(F.col("company_win_loss"), M.dec(cfg.platform_fee_percent))))
    df = ledger.withColumn("platform_fee", F.coalesce(fee, _zero())).withColumn(
        "net_company_win_loss", M.money(F.col("company_win_loss") - F.col("expenses") - F.col("other_fee") - F.col("platform_fee")))
    df = df.withColumns({"affiliate_net": M.money(whole(net)), "_largest": F.row_number().over(largest_first) == 1,
                         "_members": whole(F.col("total_members_stake"))})
    total, amount = F.col("affiliate_net"), F.col("_amount")
    df = df.join(terms, "affiliate_id").withColumns({
        "tier": M.commission_tier(total, cfg),
        "_amount": M.tiered_commission(total, *[F.col(f"commission_tier{i}") for i in (1, 2, 3)], cfg)})
    df = df.withColumn("_share", M.share(amount, net, total))
    left = F.when(F.col("_largest") & (total != 0), amount - whole(F.col("_share"))).otherwise(_zero())
    df = df.withColumn("total_amount", M.money(F.col("_share") + left))
    base = M.money(F.col("total_amount") + F.col("total_adjustment"))
    df = df.withColumns({"_few": F.col("_members") < F.col("min_active_player"), "_base": base,
                         "_with_previous": M.money(base + F.col("previous_settlement"))})
    held = F.col("_few") | (whole(F.col("_with_previous")) < M.dec(cfg.payout_threshold))
    status = F.when(held, F.lit(int(CommissionStatus.THRESHOLD))).otherwise(F.lit(int(CommissionStatus.PROCESSING)))
    df = df.withColumn("commission_status", status)
    return df.withColumns({
        "payment_status": F.col("commission_status"),
        "grand_total": F.when(F.col("_few"), F.col("_base")).otherwise(F.col("_with_previous")),
        "rollover_next_month": F.when(F.col("_few"), F.col("previous_settlement"))
        .when(F.col("commission_status") == int(CommissionStatus.THRESHOLD), F.col("_with_previous")).otherwise(_zero()),
    }).drop("_largest", "_members", "_amount", "_share", "_few", "_base", "_with_previous")


def affiliate_member_counts(members: DataFrame) -> DataFrame:
    """Registered members per affiliate, whatever their status."""
    return (members.where(F.col("affiliate_id") > 0).groupBy("affiliate_id")
            .agg(F.count(F.lit(1)).alias("total_members")))


def previous_settlement(previous: DataFrame, counts: DataFrame | None, terms: DataFrame) -> DataFrame:
    """Carry-over per (affiliate, currency) from the previous period's held rows.

    A held row (status 2) carries its rollover when the affiliate's
    registered members reach its minimum. Every (affiliate, currency) row
    carries, so no balance is lost when an affiliate has several. Without
    ``counts``, the number of members is the one stored with the row.
    """
    held = previous.where(F.col("commission_status") == int(CommissionStatus.THRESHOLD))
    if counts is not None:
        held = held.select(*PAYOUT_KEY, "rollover_next_month").join(counts, "affiliate_id", "left")
    return (held.select(*PAYOUT_KEY, "rollover_next_month", "total_members")
            .join(terms.select("affiliate_id", "min_active_player"), "affiliate_id", "left")
            .where(F.coalesce("total_members", F.lit(0)) >= F.col("min_active_player"))
            .select(*PAYOUT_KEY, F.col("rollover_next_month").cast(MONEY).alias("previous_settlement")))


def open_adjustments(adjustments: DataFrame) -> DataFrame:
    """Approved credits (type 3) and debits (type 4) of affiliates that no payout has claimed."""
    return adjustments.where((F.col("status") == 2) & ~F.coalesce(F.col("claimed"), F.lit(False))
                             & F.col("transaction_type").isin(3, 4))


def affiliate_adjustments(adjustments: DataFrame, cfg: CommissionSettings = CommissionSettings(),
                          list_ids: bool = True) -> DataFrame:
    """Open credits minus debits per affiliate and currency, in USD.

    ``adjustment_ids`` lists them comma-joined in id order, for exports. It gathers each affiliate's ids in one
    task, so commission runs go without and use ``fees.adjustment_links``.
    """
    signed = F.when(F.col("transaction_type") == 3, F.col("amount")).otherwise(-F.col("amount"))
    ids = [F.array_join(F.sort_array(F.collect_list(F.col("id").cast("bigint"))), ",").alias("adjustment_ids")] if list_ids else []
    total = M.money(F.col("_local") * usd_rate(F.col("currency"), cfg.usd_rates)).alias("total_adjustment")
    return (open_adjustments(adjustments).groupBy(*PAYOUT_KEY).agg(_sum0_expr(signed).alias("_local"), *ids)
            .select(*PAYOUT_KEY, total, *["adjustment_ids"] * list_ids))


def _sum0_expr(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def affiliate_ledger_union(totals: DataFrame, adjustments: DataFrame | None,
                           carried: DataFrame | None) -> DataFrame:
    """Stacks period totals, adjustments and carry-over per (affiliate, currency),
    zero-filling what a source lacks; an affiliate with only a carry-over gets a row."""
    measures = ["total_stake", "company_win_loss", "expenses", "other_fee", "total_members_stake",
                "total_adjustment", "previous_settlement"]
    frames = [totals.drop("usd_rate")]
    if adjustments is not None:
        frames.append(adjustments)
    if carried is not None:
        frames.append(carried)
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    for c in measures:
        if c not in u.columns:
            u = u.withColumn(c, F.lit(None))
    aggs = [F.coalesce(F.sum(c), F.lit(0)).cast("int" if c == "total_members_stake" else MONEY).alias(c)
            for c in measures]
    if "adjustment_ids" in u.columns:
        aggs.append(F.max("adjustment_ids").alias("adjustment_ids"))
    return u.groupBy(*PAYOUT_KEY).agg(*aggs)


def commission_id(period_start: Column) -> Column:
    """Stable id of a commission row: affiliate, period start and currency."""
    return F.concat_ws(":", F.col("affiliate_id").cast("string"),
                       F.date_format(period_start, "yyyyMMdd"), F.col("currency"))


def period_commission(ledger: DataFrame, terms: DataFrame, counts: DataFrame, period: tuple,
                      frequency: str, cfg: CommissionSettings = CommissionSettings()) -> DataFrame:
    """Final commission rows of one period from its ledger (``affiliate_ledger_union``);
    affiliates without members have none."""
    lo, hi = period
    rate = usd_rate(F.col("currency"), cfg.usd_rates)
    df = ledger.withColumn("usd_rate", rate).join(counts, "affiliate_id")
    if cfg.merge_currencies:
        df = merged_payout(df, terms, cfg)
    else:
        df = payout_decision(tiered_commission(net_revenue(df, cfg), terms, cfg), cfg)
    if "adjustment_ids" not in df.columns:
        df = df.withColumn("adjustment_ids", F.lit(None).cast("string"))
    return df.select(
        commission_id(F.lit(lo)).alias("id"), "affiliate_id", "login_name",
        F.lit(frequency).alias("payout_frequency"), "currency", "usd_rate", "adjustment_ids",
        "other_fee", "expenses", "total_stake", "company_win_loss", "total_adjustment",
        "previous_settlement", "platform_fee", "net_company_win_loss", "total_amount",
        "grand_total", "rollover_next_month", "total_members_stake",
        F.col("total_members").cast("int").alias("total_members"),
        "tier", "commission_status", "payment_status",
        F.lit(lo).cast("date").alias("from_transaction_date"),
        F.lit(hi).cast("date").alias("to_transaction_date"))
