"""Money rules of the commission and reward jobs, as column expressions.

Money is ``decimal(20,6)`` and rates ``decimal(12,6)``. Every rule is
computed exactly in decimals and rounded once at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagerlake.config import CommissionSettings

MONEY = "decimal(20,6)"
RATE = "decimal(12,6)"


def money(c: Column) -> Column:
    return c.cast(MONEY)


def dec(v) -> Column:
    return F.lit(Decimal(str(v)))


def pct(amount: Column, percent: Column) -> Column:
    """``amount * percent / 100`` without a decimal division."""
    return amount.cast(MONEY) * percent.cast(RATE) * dec("0.01")


def platform_fee(company_win_loss: Column, cfg: CommissionSettings = CommissionSettings()) -> Column:
    return money(pct(company_win_loss, dec(cfg.platform_fee_percent)))


def net_company_win_loss(company_win_loss: Column, expenses: Column, other_fee: Column,
                         fee: Column) -> Column:
    """Company win/loss less costs and the platform fee when it is positive."""
    return money(company_win_loss.cast(MONEY) - expenses.cast(MONEY) - other_fee.cast(MONEY)
                 - F.greatest(fee.cast(MONEY), dec(0).cast(MONEY)))


def commission_tier(net: Column, cfg: CommissionSettings = CommissionSettings()) -> Column:
    b1, b2 = cfg.tier_bounds
    return F.when(net < dec(b1), 1).when(net < dec(b2), 2).otherwise(3)


def tiered_commission(net: Column, r1: Column, r2: Column, r3: Column,
                      cfg: CommissionSettings = CommissionSettings()) -> Column:
    """Commission for net revenue ``net`` and tier rates in percent.

    Tier 3 subtracts both bounds from the net (the operator's formula), so
    the amount drops when the net crosses the second bound; the option
    ``continuous_tiers`` subtracts the second bound only.
    """
    b1, b2 = cfg.tier_bounds
    span2 = b2 - b1
    tier3_base = b2 if cfg.continuous_tiers else b1 + b2
    t1 = pct(net, r1)
    t2 = pct(dec(b1), r1) + pct(net - dec(b1), r2)
    t3 = pct(dec(b1), r1) + pct(dec(span2), r2) + pct(net - dec(tier3_base), r3)
    return money(F.when(net < dec(b1), t1).when(net < dec(b2), t2).otherwise(t3))


def payout_decision(total_amount: Column, total_adjustment: Column, previous_settlement: Column,
                    active_members: Column, min_active: Column,
                    cfg: CommissionSettings = CommissionSettings()) -> dict[str, Column]:
    """Grand total, status and rollover of one affiliate-currency row.

    Too few active members: status 2 and only the carried settlement rolls
    over. Otherwise the carry-over is added; below the threshold the grand
    total rolls over with status 2, else it is paid with status 1.
    """
    base = money(total_amount.cast(MONEY) + total_adjustment.cast(MONEY))
    with_prev = money(base + previous_settlement.cast(MONEY))
    too_few = active_members < min_active
    below = with_prev < dec(cfg.payout_threshold)
    grand = F.when(too_few, base).otherwise(with_prev)
    status = F.when(too_few | below, F.lit(2)).otherwise(F.lit(1))
    rollover = (F.when(too_few, previous_settlement.cast(MONEY))
                .when(below, with_prev).otherwise(dec(0).cast(MONEY)))
    return {"grand_total": grand, "rollover_next_month": money(rollover),
            "commission_status": status, "payment_status": status}


def share(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` rounded half-up to 6 decimals; 0 if ``whole`` is 0."""
    exact = [c.cast("decimal(16,6)") for c in (amount, part, whole)]  # so that the product keeps all its decimals
    return money(F.coalesce(F.round(F.try_divide(exact[0] * exact[1], F.nullif(exact[2], dec(0).cast("decimal(16,6)"))), 6), dec(0)))


def rebate_amount(stake: Column, ratio: Column) -> Column:
    """``stake * ratio / 100`` rounded half-even to 5 decimals."""
    return money(F.bround(pct(stake, ratio), 5))


def reward_points(stake: Column, divisor: Column) -> Column:
    """Stake over the currency's point divisor, half-even to 6 decimals; no divisor gives 0."""
    q = F.try_divide(stake.cast(MONEY), divisor.cast(MONEY))
    q = F.when(divisor.isNull() | (divisor == 0), dec(0)).otherwise(q)
    return money(F.bround(q, 6))
