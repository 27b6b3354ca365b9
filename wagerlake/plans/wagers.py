"""Wager normalisation jobs: products in the shared schema and their building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.functions.currency import currency_canonicalize
from wagerlake.functions.days import business_day_slice
from wagerlake.functions.keys import JSON_ID_WIDTH, partition_keys
from wagerlake.functions.odds import odds_eligibility
from wagerlake.operators.dedupe import dedupe_keep_first, earliest_first, wager_set
from wagerlake.operators.members import member_enrich, unknown_members
from wagerlake.operators.products import (PRODUCTS, SABA_FAMILY, ProductSpec, custom_product,
                                          product_union, wagers_of)
from wagerlake.sources.tables import Tables

# The four sports rule sets all read the one sports ticket table here.
SABA_TABLES = {name: "saba_wager" for name in SABA_FAMILY}
BUILT_IN = ("pgsoft",) + SABA_FAMILY
WAGER_COLUMNS = ["bet_id", "player_name", "currency", "bet_amount", "win_amount", "row_version",
                 "bet_time", "create_at", "update_at"]


def _product(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return wagers_of([name], Tables(spark, root), table_override=SABA_TABLES)
    run.__name__ = f"run_wagers_{name}"
    run.__doc__ = f"Wagers of product {name!r} in the shared schema, both rule sets."
    return run


run_wagers_pgsoft = _product("pgsoft")
run_wagers_saba = _product("saba")
run_wagers_sabacv = _product("sabacv")
run_wagers_sabanumbergames = _product("sabanumbergames")
run_wagers_sabavirtualsport = _product("sabavirtualsport")


def run_product_union(spark: SparkSession, root: str) -> DataFrame:
    """All built-in products stacked; the sports rule sets share one scan and one join."""
    t = Tables(spark, root)
    return product_union([wagers_of(BUILT_IN, t, table_override=SABA_TABLES)])


def run_odds_eligibility(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return odds_eligibility(t.saba_wager.select("trans_id", "odds_type", "odds"))


def run_currency_canonicalize(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return currency_canonicalize(wager_set(t.pgsoft_wager).select("bet_id", "currency"))


def run_member_enrich(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bets = wager_set(t.pgsoft_wager).select("bet_id", F.col("player_name").alias("login_name"))
    return (member_enrich(bets, t.members)
            .select("bet_id", "member_id", "affiliate_id", "login_name",
                    F.col("member_currency").alias("currency")))


def run_unknown_members(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    logins = (t.pgsoft_wager.select(F.lit("pgsoft").alias("product"),
                                    F.col("player_name").alias("login_name"))
              .unionByName(t.saba_wager.select(F.lit("saba").alias("product"),
                                               F.col("vendor_member_id").alias("login_name"))))
    return unknown_members(logins, t.members)


def run_business_day_slice(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return business_day_slice(wager_set(t.pgsoft_wager).select("bet_id", "bet_time"))


def run_dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dedupe_keep_first(t.pgsoft_wager, ["bet_id"], earliest_first()).select(*WAGER_COLUMNS)


def run_partition_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return partition_keys(t.pgsoft_wager.select("bet_id", "row_version", "bet_time"),
                          id_width=JSON_ID_WIDTH).drop("bet_time")


def _cash_bets(tables) -> DataFrame:
    return wager_set(tables.get("pgsoft_wager")).where(F.col("transaction_type") == 1)


# An example of a user-registered product: cash bets of the slot feed only.
PGSOFT_CASH = ProductSpec(
    "pgsoft_cash", "pgsoft_wager", "bet_id", "bet_time", "player_name",
    commission_stake="bet_amount", commission_win_loss="win_amount - bet_amount",
    reward_stake="bet_amount", source=_cash_bets)


def run_custom_product(spark: SparkSession, root: str) -> DataFrame:
    """A product registered by a user runs through the shared code unchanged."""
    registry = custom_product(PRODUCTS, PGSOFT_CASH)
    return wagers_of(["pgsoft_cash"], Tables(spark, root), registry=registry,
                     profiles=("commission",))
