"""Settings of the commission and reward jobs, with the operator's defaults."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from enum import IntEnum


class CommissionStatus(IntEnum):
    PROCESSING = 1
    THRESHOLD = 2
    APPROVED = 4


class LedgerStatus(IntEnum):
    OPEN = 1
    CLAIMED = 2


# Default tier rates in percent, used when an affiliate has none.
DEFAULT_TIER_RATES = (Decimal("28"), Decimal("38"), Decimal("48"))

# Upper bounds of tier 1 and tier 2 net revenue.
TIER_BOUNDS = (Decimal("10000"), Decimal("100000"))

# USD value of one unit of each house currency; any other currency is worth 0.
USD_RATES = {"VND": Decimal("0.041"), "THB": Decimal("0.028"), "RMB": Decimal("0.14"), "USD": Decimal("1")}

# Vendor currency aliases and the house code each one means.
CURRENCY_ALIASES = {"CNY": "RMB", "VND2": "VND", "VN2": "VND"}


@dataclass(frozen=True)
class CommissionSettings:
    tier_rates: tuple[Decimal, Decimal, Decimal] = DEFAULT_TIER_RATES
    tier_bounds: tuple[Decimal, Decimal] = TIER_BOUNDS
    min_active_player: int = 5
    platform_fee_percent: Decimal = Decimal("2")
    payout_threshold: Decimal = Decimal("100")
    usd_rates: dict = field(default_factory=lambda: dict(USD_RATES))
    weekly_day: int = 0  # 0 = Monday
    bi_monthly_day: int = 15
    monthly_day: int = 1
    cutoff_hour: int = 16
    continuous_tiers: bool = False
    merge_currencies: bool = False


@dataclass(frozen=True)
class RewardSettings:
    cutoff_hour: int = 16
    kept_currencies: tuple[str, ...] = ("THB",)
    default_level: int = 1
    point_divisors: dict = field(default_factory=lambda: {"THB": Decimal("100")})
