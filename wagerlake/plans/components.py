"""Building blocks of the larger jobs, each run on its own over the given tables.

The commission, reward, reconciliation, report and feed jobs are made of
these steps; running one alone shows its output for the same inputs the
full job would give it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.config import RewardSettings
from wagerlake.functions import money as M
from wagerlake.functions.currency import usd_conversion
from wagerlake.operators import commission as C
from wagerlake.operators import reconcile as REC
from wagerlake.operators import reports as REP
from wagerlake.operators import rewards as R
from wagerlake.operators.maintenance import statement_match_update
from wagerlake.plans.commission import JANUARY, MONTHLY, daily_partials, run_periods
from wagerlake.plans.feeds import JSON_COLUMNS
from wagerlake.plans.rewards import PROTOTYPE_BANDS, eligible_totals
from wagerlake.plans.statements import STATEMENT_COLUMNS
from wagerlake.sources import feeds, lake
from wagerlake.sources.tables import Tables

WINDOW = (dt.date(2024, 1, 1), dt.date(2024, 4, 3))
FEBRUARY = (dt.date(2024, 2, 1), dt.date(2024, 3, 1))
LOAD_TIME = dt.datetime(2024, 4, 1)


# --- reconciliation -----------------------------------------------------------------------

def run_open_statement_lines(spark: SparkSession, root: str, lo: dt.date = WINDOW[0],
                             hi: dt.date = WINDOW[1]) -> DataFrame:
    """Statement lines without a deposit, dated in ``[lo, hi]``."""
    return REC.open_statement_lines(Tables(spark, root).online_bank_data, lo, hi).select(*STATEMENT_COLUMNS)


def run_statement_match_update(spark: SparkSession, root: str, lo: dt.date = WINDOW[0],
                               hi: dt.date = WINDOW[1]) -> DataFrame:
    """The statement lines with this run's matches written on, as a DataFrame (no table)."""
    t = Tables(spark, root)
    lines = t.online_bank_data
    pending = REC.pending_deposits(t.deposit, t.bank_account, t.bank, lines)
    matches = REC.deposit_match(pending, REC.open_statement_lines(lines, lo, hi))
    return statement_match_update(lines, REC.statement_match_rows(matches)).select(*STATEMENT_COLUMNS)


# --- commission ---------------------------------------------------------------------------

def _january_wagers(t: Tables) -> tuple[DataFrame, DataFrame]:
    terms = C.affiliate_terms(t.affiliate_account, MONTHLY)
    return C.period_wagers(daily_partials(t, window=JANUARY), *JANUARY), terms


def run_payout_cohort_filter(spark: SparkSession, root: str) -> DataFrame:
    """January member wagers of the affiliates paid monthly."""
    wagers, terms = _january_wagers(Tables(spark, root))
    return C.payout_cohort_filter(wagers, terms)


def run_member_commission_summary(spark: SparkSession, root: str) -> DataFrame:
    """January per member key: stake, company win/loss and fee measures, local currency."""
    wagers, terms = _january_wagers(Tables(spark, root))
    return C.member_commission_summary(C.payout_cohort_filter(wagers, terms))


def run_usd_conversion(spark: SparkSession, root: str) -> DataFrame:
    """The January member summary with company win/loss, expenses and other fees in USD."""
    summary = run_member_commission_summary(spark, root)
    return usd_conversion(summary, ["company_win_loss", "expenses", "other_fee"])


def run_previous_settlement(spark: SparkSession, root: str) -> DataFrame:
    """The carry-over each affiliate and currency brings from January into February."""
    t = Tables(spark, root)
    name = run_periods(spark, t, [JANUARY])
    terms = C.affiliate_terms(t.affiliate_account, MONTHLY)
    return C.previous_settlement(spark.table(name), C.affiliate_member_counts(t.members), terms)


def run_affiliate_ledger_union(spark: SparkSession, root: str) -> DataFrame:
    """February totals stacked with the carry-over from January, per affiliate and currency."""
    t = Tables(spark, root)
    terms = C.affiliate_terms(t.affiliate_account, MONTHLY)
    carried = run_previous_settlement(spark, root)
    wagers = C.payout_cohort_filter(C.period_wagers(daily_partials(t, window=FEBRUARY), *FEBRUARY), terms)
    totals = C.affiliate_totals(C.member_commission_summary(wagers))
    return C.affiliate_ledger_union(totals, None, carried)


# --- rewards ------------------------------------------------------------------------------

def _leveled(t: Tables) -> DataFrame:
    return R.member_level_lookup(eligible_totals(t, "rebate_date"), None)


def run_rebate_ratio_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Eligible stake per member, product and day at the default level, with its rebate ratio."""
    t = Tables(spark, root)
    return R.rebate_ratio_lookup(_leveled(t), t.product_rebate_ratio)


def run_rebate_amount(spark: SparkSession, root: str) -> DataFrame:
    """The rebate amount of every eligible total at its ratio, rounded to 5 decimals."""
    rows = run_rebate_ratio_lookup(spark, root)
    return rows.withColumn("rebate_amt", M.rebate_amount(F.col("eligible_stake_amount"), F.col("rebate_ratio")))


def run_reward_points(spark: SparkSession, root: str, cfg: RewardSettings = RewardSettings()) -> DataFrame:
    """Reward points of every eligible total: stake over the currency's divisor."""
    return R.point_rows(eligible_totals(Tables(spark, root)), cfg.point_divisors)


def run_stake_level_band(spark: SparkSession, root: str, cfg: RewardSettings = RewardSettings()) -> DataFrame:
    """Eligible totals with the highest stake band each reaches, from a level table."""
    t = Tables(spark, root)
    levels = spark.createDataFrame(
        [(cur, level, float(threshold)) for cur in cfg.kept_currencies for level, threshold in PROTOTYPE_BANDS[None]],
        "currency string, level int, total_eligible_stake_amount double").withColumn(
        "total_eligible_stake_amount", F.col("total_eligible_stake_amount").cast(R.MONEY))
    totals = eligible_totals(t, "rebate_date")
    return R.stake_level_band(totals, levels, [*R.REWARD_KEY, "rebate_date"])


# --- reports ------------------------------------------------------------------------------

def run_shared_account_flag(spark: SparkSession, root: str) -> DataFrame:
    """Payout accounts flagged when their account number is on more than one row."""
    accounts = REP.json_detail_extract(Tables(spark, root).member_payment_account)
    return REP.shared_account_flag(accounts).select("id", "member_id", "account_no", "is_duplicate")


def run_member_profile(spark: SparkSession, root: str) -> DataFrame:
    """One document per member with payout accounts and VIP level."""
    t = Tables(spark, root)
    nested = REP.payment_accounts_nest(t.members, t.member_payment_account)
    return REP.member_profile(t.members, nested, t.reward_member_account)


# --- wager feeds ---------------------------------------------------------------------------

def run_feed_conform(spark: SparkSession, root: str) -> DataFrame:
    """Decoded JSON wagers cut to the warehouse columns and stamped with the load time."""
    decoded = feeds.json_feed_decode(Tables(spark, root).feed_payload)
    return lake.feed_conform(decoded, LOAD_TIME, lake.WAREHOUSE_COLUMNS)


def run_drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Decoded JSON wagers without the rows that miss an id, player, time or amount."""
    decoded = feeds.json_feed_decode(Tables(spark, root).feed_payload).select(*JSON_COLUMNS)
    return lake.drop_incomplete(decoded, ["bet_id", "player_name", "bet_time", "bet_amount", "win_amount"])
