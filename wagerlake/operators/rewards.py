"""Daily rewards: eligible stake per member, product and reward day, and the three
ledgers built on it (rebate, reward points, VIP turnover).

All three share one aggregate of eligible stake. Bets are first reduced
per login, product, day and row currency, so the member lookup sees one
row per login and day; ledger reruns replace only open rows and net
what members have already claimed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.config import LedgerStatus, RewardSettings
from wagerlake.functions import money as M
from wagerlake.functions.days import reward_day
from wagerlake.operators.dedupe import dedupe_keep_first
from wagerlake.operators.products import PRODUCTS, ProductSpec

MONEY = "decimal(20,6)"
RATE = "decimal(12,6)"
REWARD_KEY = ["login_name", "currency", "product"]


def eligible_stake_totals(rows: DataFrame, members: DataFrame,
                          registry: Mapping[str, ProductSpec] = PRODUCTS,
                          cfg: RewardSettings = RewardSettings(), day_col: str = "reward_date",
                          day_of=None) -> DataFrame:
    """Eligible stake per login, currency, product and reward day; zero totals kept.

    ``rows`` are product rule results. A login must equal a member login
    exactly. Row-currency products keep the wager's currency; the others
    take each matching member's. Only the kept currencies remain.
    """
    day_of = day_of or (lambda ts: reward_day(ts, cfg.cutoff_hour))
    row_products = [n for n, s in registry.items() if s.reward_currency == "row"]
    per_login = (rows.where(F.col("login_name").isNotNull())
                 .groupBy("product", day_of(F.col("bet_time")).alias(day_col), "login_name", "row_currency")
                 .agg(F.coalesce(F.sum("reward_stake"), F.lit(0)).cast(MONEY).alias("stake")))
    logins = members.where(F.col("login_name").isNotNull()).select("login_name", F.col("currency").alias("_mc"))
    by_row = (per_login.where(F.col("product").isin(*row_products))
              .join(logins.select("login_name").distinct(), "login_name", "left_semi")
              .withColumn("currency", F.col("row_currency")))
    by_member = (per_login.where(~F.col("product").isin(*row_products))
                 .join(logins.where(F.col("_mc").isNotNull()), "login_name")
                 .withColumn("currency", F.col("_mc")))
    both = by_row.select(*REWARD_KEY, day_col, "stake").unionByName(
        by_member.select(*REWARD_KEY, day_col, "stake"))
    return (both.where(F.col("currency").isin(*cfg.kept_currencies))
            .groupBy(*REWARD_KEY, day_col)
            .agg(F.sum("stake").cast(MONEY).alias("eligible_stake_amount")))


def bonus_exclusion(totals: DataFrame, bonuses: DataFrame | None, accounts: DataFrame | None) -> DataFrame:
    """Drops totals of any login, currency and product holding a bonus row, whatever
    its date or status. ``bonuses``: member_id, product_code; ``accounts``: member_id,
    login_name, currency."""
    if bonuses is None or accounts is None:
        return totals
    held = (bonuses.join(accounts, "member_id")
            .select("login_name", "currency", F.col("product_code").alias("product")).distinct())
    return totals.join(held, REWARD_KEY, "left_anti")


def member_level_lookup(totals: DataFrame, accounts: DataFrame | None,
                        cfg: RewardSettings = RewardSettings()) -> DataFrame:
    """VIP level by login and currency, of the lowest member id if several accounts
    have them; members without one get the default level."""
    if accounts is None:
        return totals.withColumn("level", F.lit(cfg.default_level))
    levels = accounts.groupBy("login_name", "currency").agg(F.min_by("level", "member_id").alias("_level"))
    return (totals.join(levels, ["login_name", "currency"], "left")
            .withColumn("level", F.coalesce("_level", F.lit(cfg.default_level)).cast("int")).drop("_level"))


def first_ratios(ratios: DataFrame) -> DataFrame:
    """The lowest-id ratio per exact (product, currency, level)."""
    return dedupe_keep_first(ratios, ["product", "currency", "level"], [F.col("id").asc()]) \
        .select("product", "currency", "level", F.col("rebate_ratio").cast(RATE).alias("rebate_ratio"))


def rebate_ratio_lookup(totals: DataFrame, ratios: DataFrame) -> DataFrame:
    """Rebate ratio of product, level and currency; 0 when none. The ratio table is a
    small settings table: Spark broadcasts it while its measured size is under the
    broadcast threshold and shuffles it beyond."""
    r = first_ratios(ratios)
    return (totals.join(r, ["product", "currency", "level"], "left")
            .withColumn("rebate_ratio", F.coalesce("rebate_ratio", F.lit(0)).cast(RATE)))


def stake_level(stake: Column, currency: Column, bands: Mapping) -> Column:
    """Highest level whose threshold is at most ``stake``; 0 when none.

    ``bands`` maps a currency (or None for every currency) to
    ``[(level, threshold), ...]``.
    """
    default = F.lit(0)
    out = None
    for cur, levels in bands.items():
        expr = F.lit(0)
        for level, threshold in sorted(levels, key=lambda lt: lt[1]):
            expr = F.when(stake >= F.lit(Decimal(str(threshold))), F.lit(level)).otherwise(expr)
        if cur is None:
            default = expr
        else:
            out = (F.when(currency == F.lit(cur), expr) if out is None
                   else out.when(currency == F.lit(cur), expr))
    return (default if out is None else out.otherwise(default)).cast("int")


def stake_level_band(totals: DataFrame, levels: DataFrame, keys: Sequence[str],
                     stake: str = "eligible_stake_amount") -> DataFrame:
    """Level from a per-currency table (currency, level, total_eligible_stake_amount):
    the highest level whose threshold is at most the stake, else 0; a total without one
    of its ``keys`` has level 0. Every total looks its level up where it is: the table,
    one row per currency, is broadcast, as few currencies would put all totals into few tasks."""
    by_currency = levels.groupBy("currency").agg(F.collect_list(
        F.struct(F.col("total_eligible_stake_amount").alias("threshold"), "level")).alias("_levels"))
    reached = F.array_max(F.transform(F.filter("_levels", lambda v: F.col(stake) >= v["threshold"]), lambda v: v["level"]))
    keyed = reduce(and_, [F.col(k).isNotNull() for k in keys])
    level = F.coalesce(F.when(keyed, reached), F.lit(0)).cast("int")
    return (totals.join(F.broadcast(by_currency), "currency", "left")
            .select(*keys, *[c for c in totals.columns if c not in keys], level.alias("level")))


def claimed_netting(new: DataFrame, ledger: DataFrame | None, keys: Sequence[str],
                    measures: Sequence[str], nonzero: str) -> DataFrame:
    """Subtracts claimed (status 2) ledger amounts per key from new totals.

    Claims are summed per key first, so two claims of one key are both
    counted. Rows whose ``nonzero`` measure nets to 0 are dropped; negative
    results are kept.
    """
    if ledger is None:
        return new.where(F.col(nonzero) != 0)
    claimed = (ledger.where(F.col("status") == int(LedgerStatus.CLAIMED))
               .groupBy(*keys).agg(*[F.sum(m).alias(f"_claimed_{m}") for m in measures]))
    out = new.join(claimed, list(keys), "left")
    for m in measures:
        out = out.withColumn(m, (F.col(m) - F.coalesce(F.col(f"_claimed_{m}"), F.lit(0))).cast(MONEY)) \
                 .drop(f"_claimed_{m}")
    return out.where(F.col(nonzero) != 0)


def rebate_rows(totals: DataFrame, ratios: DataFrame, accounts: DataFrame | None = None,
                cfg: RewardSettings = RewardSettings()) -> DataFrame:
    """Rebate per total: level, ratio and ``round(stake * ratio / 100, 5)``."""
    with_level = member_level_lookup(totals, accounts, cfg)
    r = rebate_ratio_lookup(with_level, ratios)
    return r.withColumn("rebate_amt", M.rebate_amount(F.col("eligible_stake_amount"), F.col("rebate_ratio")))


def point_rows(totals: DataFrame, divisors: Mapping[str, Decimal]) -> DataFrame:
    """Reward points per total from the currency's divisor; no divisor gives 0."""
    div = F.lit(None).cast(MONEY)
    for cur, d in divisors.items():
        div = F.when(F.col("currency") == F.lit(cur), F.lit(Decimal(str(d))).cast(MONEY)).otherwise(div)
    return totals.withColumn("reward_point", M.reward_points(F.col("eligible_stake_amount"), div))


def ledger_rows(df: DataFrame, day_col: str, columns: Sequence[str]) -> DataFrame:
    """Open ledger rows with their status."""
    return df.withColumn("status", F.lit(int(LedgerStatus.OPEN))).select(
        "login_name", "currency", "product", day_col, *columns, "status")
