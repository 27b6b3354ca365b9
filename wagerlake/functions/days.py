"""Business days cut at a fixed UTC hour.

A commission day D starts on D at the cut-off hour; a reward day D ends
on D at the cut-off hour. Both are half-open, so the cut-off instant
belongs to the later day. The session zone must be UTC (``use_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shift(ts: Column, hours: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def commission_day(ts: Column, cutoff_hour: int = 16) -> Column:
    return F.to_date(_shift(ts, -cutoff_hour))


def reward_day(ts: Column, cutoff_hour: int = 16) -> Column:
    return F.to_date(_shift(ts, 24 - cutoff_hour))


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def day_start(day, kind: str, cutoff_hour: int = 16) -> dt.datetime:
    """First instant of business day ``day`` of ``kind`` (commission, reward or utc)."""
    base = dt.datetime.combine(_as_date(day), dt.time())
    if kind == "commission":
        return base + dt.timedelta(hours=cutoff_hour)
    if kind == "reward":
        return base - dt.timedelta(hours=24 - cutoff_hour)
    if kind == "utc":
        return base
    raise ValueError(kind)


def ts_window(ts: Column, lo_day, hi_day, kind: str, cutoff_hour: int = 16) -> Column:
    """Raw-timestamp filter for business days in ``[lo_day, hi_day)``.

    Filtering on the raw column lets the bound reach the Parquet scan.
    """
    lo = day_start(lo_day, kind, cutoff_hour)
    hi = day_start(hi_day, kind, cutoff_hour)
    return (ts >= ts_literal(lo)) & (ts < ts_literal(hi))


def ts_literal(t: dt.datetime) -> Column:
    """A timestamp literal read in the session zone (UTC), never the host's zone."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def business_day_slice(df: DataFrame, ts: str = "bet_time", cutoff_hour: int = 16) -> DataFrame:
    """Labels each row with its commission day, reward day and UTC day."""
    t = F.col(ts)
    return df.withColumns({
        "commission_day": commission_day(t, cutoff_hour),
        "reward_day": reward_day(t, cutoff_hour),
        "utc_day": utc_day(t),
    })
