"""Member lookups by exact login."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def member_keys(members: DataFrame, affiliated_only: bool = False) -> DataFrame:
    """Members usable for enrichment: a login and a currency; optionally an affiliate."""
    m = members.where(F.col("login_name").isNotNull() & F.col("currency").isNotNull())
    if affiliated_only:
        m = m.where(F.col("affiliate_id") > 0)
    return m.select(F.col("id").alias("member_id"), "affiliate_id", "login_name",
                    F.col("currency").alias("member_currency"))


def member_enrich(wagers: DataFrame, members: DataFrame, login: str = "login_name",
                  affiliated_only: bool = False) -> DataFrame:
    """Adds member id, affiliate and member currency by exact login (case and spaces count).

    Unknown logins and members without a currency drop. Spark picks the
    join strategy from the measured sizes; a hot login is split by AQE's
    skew-join handling rather than landing in one task.
    """
    keys = member_keys(members, affiliated_only).withColumnRenamed("login_name", login)
    return wagers.join(keys, login, "inner")


def unknown_members(logins: DataFrame, members: DataFrame, login: str = "login_name") -> DataFrame:
    """Logins with no member row. ``logins`` carries ``product`` and ``login``;
    the result counts each unknown login's rows per product."""
    known = members.select(F.col("login_name").alias(login)).where(F.col(login).isNotNull())
    per_login = (logins.where(F.col(login).isNotNull())
                 .groupBy("product", login).agg(F.count(F.lit(1)).alias("wager_count")))
    return per_login.join(known, login, "left_anti")
