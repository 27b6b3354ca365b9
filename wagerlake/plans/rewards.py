"""Daily reward jobs: rebate, reward points and VIP turnover ledgers, and the
stake-banded rebate.

The three ledgers share one eligible-stake aggregate. A ledger is a table
partitioned by day and product; a run replaces the open rows of the days
and products it covers, keeps claimed rows, and nets the claimed amounts
out of what it writes, so a rerun after a claim yields only the difference.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.config import LedgerStatus, RewardSettings
from wagerlake.functions import money as M
from wagerlake.functions.days import ts_window, utc_day
from wagerlake.operators import rewards as R
from wagerlake.operators.dedupe import dedupe_keep_first, wager_set
from wagerlake.operators.maintenance import open_rows_replace
from wagerlake.operators.members import member_keys
from wagerlake.operators.products import PRODUCTS, limited_to, rows_for
from wagerlake.session import fresh_dir, fresh_name
from wagerlake.sources import storage
from wagerlake.sources.tables import Tables

REWARD_PRODUCTS = ("pgsoft", "saba")


class Ledger:
    """How one reward ledger is keyed, measured and built from eligible stake."""

    def __init__(self, label: str, day_col: str, measures: Sequence[str], nonzero: str, build):
        self.label = label
        self.day_col = day_col
        self.measures = list(measures)
        self.nonzero = nonzero
        self.build = build  # (totals, tables) -> DataFrame with the measure columns

    @property
    def keys(self) -> list[str]:
        return [*R.REWARD_KEY, self.day_col]


def _rebate(totals, t):
    return R.rebate_rows(totals, t.product_rebate_ratio).select(
        *R.REWARD_KEY, "rebate_date", "eligible_stake_amount", "rebate_ratio", "rebate_amt")


def _points(totals, t, divisors=None):
    divisors = divisors or RewardSettings().point_divisors
    return R.point_rows(totals, divisors).select(*R.REWARD_KEY, "reward_date", "eligible_stake_amount",
                                                 "reward_point")


REBATE = Ledger("daily_rebate", "rebate_date", ["eligible_stake_amount", "rebate_amt"], "rebate_amt", _rebate)
REWARD = Ledger("daily_reward", "reward_date", ["eligible_stake_amount", "reward_point"], "reward_point", _points)
VIP = Ledger("daily_vip", "vip_date", ["eligible_stake_amount"], "eligible_stake_amount",
             lambda totals, t: totals)


def eligible_totals(t: Tables, day_col: str = "reward_date", cfg: RewardSettings = RewardSettings(),
                    days: tuple | None = None, products=REWARD_PRODUCTS, registry=PRODUCTS) -> DataFrame:
    """Eligible stake of the products, on all reward days or on those in ``days``, a half-open range."""
    if days is not None:
        registry = limited_to(registry, *days, "reward", cfg.cutoff_hour)
    rows = rows_for(products, t, registry)
    if days is not None:
        rows = rows.where(ts_window(F.col("bet_time"), *days, "reward", cfg.cutoff_hour))
    return R.eligible_stake_totals(rows, t.members, registry, cfg, day_col)


def create_ledger(spark: SparkSession, ledger: Ledger, like: DataFrame, name: str | None = None) -> str:
    name = name or fresh_name(ledger.label)
    storage.create_empty_table(spark, like, name, fresh_dir(spark, name), [ledger.day_col, "product"])
    return name


def run_ledger(spark: SparkSession, t: Tables, ledger: Ledger, name: str | None = None) -> str:
    """One ledger run over the whole span; creates the ledger table when needed."""
    return write_ledger(spark, ledger, ledger.build(eligible_totals(t, ledger.day_col), t), name)


def write_ledger(spark: SparkSession, ledger: Ledger, fresh: DataFrame, name: str | None = None,
                 products=REWARD_PRODUCTS, days: tuple | None = None) -> str:
    """Replaces a ledger's open rows of the products by ``fresh`` less what has been claimed, on all
    reward days or on those in ``days``; returns the table, which is created if it doesn't exist."""
    if name is None or not spark.catalog.tableExists(name):
        name = create_ledger(spark, ledger, R.ledger_rows(fresh, ledger.day_col, fresh.columns[4:]), name)
    stored = spark.table(name)
    if days is not None:
        stored = stored.where((F.col(ledger.day_col) >= F.lit(days[0])) & (F.col(ledger.day_col) < F.lit(days[1])))
    netted = R.claimed_netting(fresh, stored, ledger.keys, ledger.measures, ledger.nonzero)
    new = R.ledger_rows(netted, ledger.day_col, [c for c in fresh.columns if c not in ledger.keys])
    nxt = open_rows_replace(stored, new, scope=F.col("product").isin(*products),
                            is_open=F.col("status") == int(LedgerStatus.OPEN))
    staged = storage.stage(nxt, fresh_dir(spark, f"{name}-run"))
    storage.replace_scope(staged, name, [ledger.day_col, "product"],
                          in_scope=lambda spec: spec["product"] in products and (
                              days is None or str(days[0]) <= spec[ledger.day_col] < str(days[1])))
    return name


def settle_day(spark: SparkSession, t: Tables, day: dt.date, ledgers: dict[str, str] | None = None,
               products=REWARD_PRODUCTS, registry=PRODUCTS, cfg: RewardSettings = RewardSettings()) -> tuple[DataFrame, dict[str, str]]:
    """The rewards of one day, and the names of the three ledgers that hold them, by label.

    Levels and bonuses come from the members' reward accounts. ``ledgers`` are
    tables to continue; only rows of the day and the products are touched.
    """
    days, accounts = (day, day + dt.timedelta(days=1)), t.reward_member_account
    bonuses = bonuses_taken(accounts)
    totals = eligible_totals(t, cfg=cfg, days=days, products=products, registry=registry).where("eligible_stake_amount != 0")
    rows = R.rebate_rows(R.bonus_exclusion(totals, bonuses, accounts), t.product_rebate_ratio, accounts, cfg)
    rows = storage.stage(R.point_rows(rows, cfg.point_divisors).select(
        *R.REWARD_KEY, "reward_date", "eligible_stake_amount", "level", "rebate_ratio", "rebate_amt", "reward_point"),
        fresh_dir(spark, "reward-day"))
    names = {}
    for ledger, columns in ((REBATE, ["eligible_stake_amount", "rebate_ratio", "rebate_amt"]), (REWARD, REWARD.measures), (VIP, VIP.measures)):
        fresh = rows.select(*R.REWARD_KEY, F.col("reward_date").alias(ledger.day_col), *columns)
        names[ledger.label] = write_ledger(spark, ledger, fresh, (ledgers or {}).get(ledger.label), products, days)
    return rows, names


def run_reward_day(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 2, 15)) -> DataFrame:
    """Rebate, points and VIP turnover of one reward day, at members' levels and without bonus takers."""
    return settle_day(spark, Tables(spark, root), day)[0]


def bonuses_taken(accounts: DataFrame) -> DataFrame:
    """One row per bonus that a reward account lists."""
    return accounts.select("member_id", F.explode("bonuses.product_code").alias("product_code"))


def run_member_level_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Eligible stake totals with the VIP level of the member's reward account."""
    t = Tables(spark, root)
    return R.member_level_lookup(eligible_totals(t), t.reward_member_account)


def run_bonus_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Eligible stake totals without those of members who took a bonus on the product."""
    t = Tables(spark, root)
    return R.bonus_exclusion(eligible_totals(t), bonuses_taken(t.reward_member_account), t.reward_member_account)


def run_eligible_stake_totals(spark: SparkSession, root: str) -> DataFrame:
    return eligible_totals(Tables(spark, root))


def ledger_table(spark: SparkSession, name: str, ledger: Ledger) -> DataFrame:
    """A ledger's rows in its column order."""
    df = spark.table(name)
    rest = [c for c in df.columns if c not in (*ledger.keys, "status")]
    return df.select(*R.REWARD_KEY, ledger.day_col, *rest, "status")


def run_daily_rebate(spark: SparkSession, root: str) -> DataFrame:
    """Rebate ledger after one run: unclaimed rebate per member, product and reward day."""
    return ledger_table(spark, run_ledger(spark, Tables(spark, root), REBATE), REBATE)


def run_daily_reward_points(spark: SparkSession, root: str) -> DataFrame:
    return ledger_table(spark, run_ledger(spark, Tables(spark, root), REWARD), REWARD)


def run_daily_vip_turnover(spark: SparkSession, root: str) -> DataFrame:
    return ledger_table(spark, run_ledger(spark, Tables(spark, root), VIP), VIP)


# Stake bands of the prototype rebate: level -> lowest daily stake, for every currency.
PROTOTYPE_BANDS = {None: [(1, 0), (2, 1000), (3, 10000), (4, 50000), (5, 200000)]}


def prototype_stakes(t: Tables) -> DataFrame:
    """Plain stakes with no gate or zeroing: latest slot bet versions and one row per
    sports ticket (its earliest copy)."""
    slots = wager_set(t.pgsoft_wager).select(
        F.lit("pgsoft").alias("product"), F.col("player_name").alias("login_name"), "bet_time",
        F.col("bet_amount").alias("stake"))
    tickets = dedupe_keep_first(t.saba_wager, ["trans_id"], [F.col("transaction_time").asc()]).select(
        F.lit("saba").alias("product"), F.col("vendor_member_id").alias("login_name"),
        F.col("transaction_time").alias("bet_time"), "stake")
    return slots.unionByName(tickets)


def run_stake_banded_rebate(spark: SparkSession, root: str, bands=None) -> DataFrame:
    """Prototype rebate: UTC days, all currencies, level from the day's own stake band."""
    t = Tables(spark, root)
    bands = bands or PROTOTYPE_BANDS
    per_login = (prototype_stakes(t).where(F.col("login_name").isNotNull())
                 .groupBy("product", "login_name", utc_day(F.col("bet_time")).alias("rebate_date"))
                 .agg(F.coalesce(F.sum("stake"), F.lit(0)).cast(R.MONEY).alias("eligible_stake_amount")))
    keys = member_keys(t.members).select("login_name", F.col("member_currency").alias("currency"))
    totals = per_login.join(keys, "login_name")
    leveled = totals.withColumn("level", R.stake_level(F.col("eligible_stake_amount"), F.col("currency"), bands))
    out = R.rebate_ratio_lookup(leveled, t.product_rebate_ratio)
    return out.select("login_name", "currency", "product", "rebate_date", "eligible_stake_amount", "level",
                      "rebate_ratio",
                      M.rebate_amount(F.col("eligible_stake_amount"), F.col("rebate_ratio")).alias("rebate_amt"))
