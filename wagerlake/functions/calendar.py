"""Payout calendar: which payout frequencies are due on a run date, and their periods.

Periods are half-open ``[start, end)``. Weekly is due on the configured
weekday and covers the 7 days before; monthly is due on the 1st and
covers the previous month; bi-monthly is due on the 15th for days 1-14
and on the 1st for the 15th to the month's end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.config import CommissionSettings

FREQUENCIES = ("weekly", "bi_monthly", "monthly")


def _period(freq: str, start: Column, end: Column, prev_start: Column, prev_end: Column) -> Column:
    return F.struct(F.lit(freq).alias("frequency"), start.alias("period_start"), end.alias("period_end"),
                    prev_start.alias("previous_start"), prev_end.alias("previous_end"))


def due_periods(run_date: Column, cfg: CommissionSettings = CommissionSettings()) -> Column:
    """Array of the periods due on ``run_date`` (possibly empty)."""
    d = run_date
    month = F.trunc(d, "month")
    last_month = F.add_months(month, -1)
    mid = cfg.bi_monthly_day - 1  # days from the 1st to the mid-month cut
    weekly = _period("weekly", F.date_sub(d, 7), d, F.date_sub(d, 14), F.date_sub(d, 7))
    monthly = _period("monthly", F.add_months(d, -1), d, F.add_months(d, -2), F.add_months(d, -1))
    bi_mid = _period("bi_monthly", month, d, F.date_add(last_month, mid), month)
    bi_first = _period("bi_monthly", F.date_add(last_month, mid), d, last_month, F.date_add(last_month, mid))
    day = F.dayofmonth(d)
    candidates = F.array(
        F.when(F.weekday(d) == cfg.weekly_day, weekly),
        F.when(day == cfg.bi_monthly_day, bi_mid),
        F.when(day == cfg.monthly_day, bi_first),
        F.when(day == cfg.monthly_day, monthly),
    )
    return F.filter(candidates, lambda p: p.isNotNull())


def payout_calendar(dates: DataFrame, cfg: CommissionSettings = CommissionSettings(),
                    col: str = "run_date") -> DataFrame:
    """One row per run date and due frequency with current and previous bounds."""
    return dates.select(F.col(col).alias("run_date"), F.inline(due_periods(F.col(col), cfg)))
