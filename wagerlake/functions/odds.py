"""Odds eligibility: whether a sports bet's odds are long enough for its stake to count."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

D = Decimal

# Qualifying odds per odds style, as inclusive (low, high) ranges; None is open-ended.
# Styles: 1 Malay, 2 Hong Kong, 3 European, 4 Indonesian, 5 American.
ODDS_RULES: dict[int, list[tuple[Decimal | None, Decimal | None]]] = {
    1: [(D("-0.99"), D("-0.1")), (D("0.65"), D("1"))],
    2: [(D("0.65"), None)],
    3: [(D("1.65"), None)],
    4: [(D("-1.54"), D("-0.1")), (D("1"), D("9"))],
    5: [(D("-154"), D("-10")), (D("100"), D("900"))],
}

# Style names used by vendors that send the style as text.
STYLE_NAMES = {
    "Malay": 1, "malay": 1,
    "Hongkong": 2, "hongkong": 2,
    "European": 3, "euro": 3,
    "Indo": 4, "indo": 4,
}


def _in_range(odds: Column, low, high) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (odds >= F.lit(low))
    if high is not None:
        cond = cond & (odds <= F.lit(high))
    return cond


def style_code(style: Column) -> Column:
    """Numeric style for a style given as a number or a vendor name; unknown gives null."""
    by_name = F.create_map(*[x for k, v in STYLE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(by_name, style.cast("string")), style.cast("string").try_cast("int"))


def odds_qualify(style: Column, odds: Column, rules: dict = ODDS_RULES) -> Column:
    """True when ``odds`` lies in a qualifying range of ``style``; never null.

    An unknown or null style, or null odds, fails.
    """
    odds = odds.cast("decimal(20,6)")
    cond = F.lit(False)
    for code, ranges in rules.items():
        any_range = F.lit(False)
        for low, high in ranges:
            any_range = any_range | _in_range(odds, low, high)
        cond = cond | ((style == F.lit(code)) & any_range)
    return F.coalesce(cond, F.lit(False))


def odds_eligibility(df, style: str = "odds_type", odds: str = "odds", out: str = "qualifies"):
    """Adds the boolean ``qualifies`` flag to each ticket."""
    return df.withColumn(out, odds_qualify(style_code(F.col(style)), F.col(odds)))
