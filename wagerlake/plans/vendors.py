"""Jobs over the products of all vendors, and over a product that a user adds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlake.operators import commission as C
from wagerlake.operators.products import PRODUCTS, SABA_FAMILY, custom_product, rows_for, saba_source, wagers_of
from wagerlake.plans.commission import COMMISSION_PRODUCTS, JANUARY, daily_partials
from wagerlake.plans.rewards import REWARD_PRODUCTS, eligible_totals
from wagerlake.plans.wagers import PGSOFT_CASH
from wagerlake.sources.tables import Tables
from wagerlake.sources.vendors import VendorTables


def _settled_tickets(tables) -> DataFrame:
    return saba_source(tables.get("saba_wager"), tables.get("saba_cashout"))


def _digitain_orders(tables) -> DataFrame:
    """One row for each bet and stake of an order."""
    return tables.get("digitain_order_wager").select("*", F.inline("bets")).select("*", F.inline("stakes"))


#: All products, with cash-outs of sports tickets, as ``VendorTables`` serves them.
ALL_PRODUCTS = PRODUCTS | {"saba": replace(PRODUCTS["saba"], source=_settled_tickets),
                           "digitain": replace(PRODUCTS["digitain"], source=_digitain_orders)}


def run_product_union_all(spark: SparkSession, root: str) -> DataFrame:
    """Wagers of every product in the shared schema, under both rule sets."""
    return wagers_of(ALL_PRODUCTS, VendorTables(Tables(spark, root)), registry=ALL_PRODUCTS)


def run_product_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """The company's revenue, stake and active players per product, calendar month (UTC) and currency, and the
    product's share of the month's revenue in that currency."""
    rows = wagers_of(ALL_PRODUCTS, VendorTables(Tables(spark, root)), registry=ALL_PRODUCTS, profiles=["commission"])
    per_player = rows.groupBy("product", F.trunc("bet_time", "month").alias("month"), "currency", "login_name").agg(
        F.sum("stake").alias("stake"), F.sum("win_loss").alias("win_loss"))
    totals = per_player.groupBy("product", "month", "currency").agg(
        (-F.coalesce(F.sum("win_loss"), F.lit(0))).cast(C.MONEY).alias("revenue"), F.coalesce(F.sum("stake"), F.lit(0)).cast(C.MONEY).alias("stake"),
        F.count(F.lit(1)).alias("active_players"))
    whole = F.sum("revenue").over(Window.partitionBy("month", "currency"))
    return totals.withColumn("revenue_share", F.try_divide(F.col("revenue").cast("double"), whole.cast("double")))


def _wagers(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return wagers_of([name], VendorTables(Tables(spark, root)), registry=ALL_PRODUCTS)
    run.__name__ = f"run_wagers_{name}"
    run.__doc__ = f"The {name} wagers in the shared schema, under both rule sets."
    return run


run_wagers_allbet = _wagers("allbet")
run_wagers_asiagaming = _wagers("asiagaming")
run_wagers_agslot = _wagers("agslot")
run_wagers_agyoplay = _wagers("agyoplay")
run_wagers_sagaming = _wagers("sagaming")
run_wagers_simpleplay = _wagers("simpleplay")
run_wagers_simpleplayfisher = _wagers("simpleplayfisher")
run_wagers_ebet = _wagers("ebet")
run_wagers_bti = _wagers("bti")
run_wagers_tfgaming = _wagers("tfgaming")
run_wagers_evolution = _wagers("evolution")
run_wagers_genesis = _wagers("genesis")
run_wagers_weworld = _wagers("weworld")
run_wagers_digitain = _wagers("digitain")


def run_sportsbook_period_totals(spark: SparkSession, root: str, period: tuple = JANUARY) -> DataFrame:
    """Stake and win/loss of a payout period per affiliated member and sports product, cash-outs settled."""
    t = Tables(spark, root)
    rows = rows_for(SABA_FAMILY, VendorTables(t), ALL_PRODUCTS)
    return C.period_wagers(C.member_daily_wagers(rows, t.members, window=period), *period)


def run_custom_product_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily commission partials and reward stakes of a product that a user registers, beside the built-in ones."""
    t = Tables(spark, root)
    registry = custom_product(PRODUCTS, PGSOFT_CASH)
    partials = daily_partials(t, products=(*COMMISSION_PRODUCTS, PGSOFT_CASH.name), registry=registry)
    stakes = eligible_totals(t, products=(*REWARD_PRODUCTS, PGSOFT_CASH.name), registry=registry)
    return partials.select(
        F.lit("commission").alias("job"), "product", F.col("business_date").alias("day"), "member_id",
        F.col("member_name").alias("login_name"), "currency", F.col("total_stake").alias("stake"), "win_loss",
    ).unionByName(stakes.select(
        F.lit("reward").alias("job"), "product", F.col("reward_date").alias("day"),
        F.lit(None).cast("bigint").alias("member_id"), "login_name", "currency",
        F.col("eligible_stake_amount").alias("stake"), F.lit(None).cast(C.MONEY).alias("win_loss")))
