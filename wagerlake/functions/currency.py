"""Currency codes: vendor aliases to house codes, and USD rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.config import CURRENCY_ALIASES, USD_RATES


def canonical_currency(cur: Column, aliases: dict | None = None) -> Column:
    """Maps aliases exactly (case-sensitive, untrimmed); other values and null pass."""
    aliases = CURRENCY_ALIASES if aliases is None else aliases
    out = cur
    for alias, code in aliases.items():
        out = F.when(cur == F.lit(alias), F.lit(code)).otherwise(out)
    return out


def currency_canonicalize(df: DataFrame, col: str = "currency", keep: tuple = ("THB",),
                          aliases: dict | None = None) -> DataFrame:
    """Canonical currency plus ``reward_kept``: true only for a kept currency."""
    cur = canonical_currency(F.col(col), aliases)
    return df.withColumn(col, cur).withColumn(
        "reward_kept", F.coalesce(F.col(col).isin(*keep), F.lit(False)))


def usd_rate(cur: Column, rates: dict | None = None) -> Column:
    """USD rate by upper-cased currency; unknown or null currency gives 0."""
    rates = USD_RATES if rates is None else rates
    up = F.upper(cur)
    out = F.lit(0)
    for code, rate in rates.items():
        out = F.when(up == F.lit(code), F.lit(rate)).otherwise(out)
    return out.cast("decimal(12,6)")


def usd_conversion(df: DataFrame, cols, currency: str = "currency", rates: dict | None = None) -> DataFrame:
    """Adds ``usd_rate`` by upper-cased currency (0 when unknown) and converts ``cols``
    into USD money; other columns, stakes among them, stay in local currency."""
    out = df.withColumn("usd_rate", usd_rate(F.col(currency), rates))
    return out.withColumns({c: (F.col(c).cast("decimal(20,6)") * F.col("usd_rate")).cast("decimal(20,6)")
                            for c in cols})
