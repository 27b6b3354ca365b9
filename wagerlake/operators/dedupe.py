"""One row per key under an explicit order.

``row_number() = 1`` over a key lets Spark insert a partial group limit
before the shuffle, so each key is reduced map-side before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.functions.days import ts_window


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def dedupe_keep_first(df: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """Keeps the first row of each key under ``order``; the order must be explicit."""
    if not order:
        raise ValueError("dedupe_keep_first needs an explicit order")
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_first() -> list[Column]:
    """Highest row_version first; among equal versions the latest update."""
    return [F.col("row_version").desc(), F.col("update_at").desc_nulls_last()]


def earliest_first() -> list[Column]:
    """Lowest row_version first; among equal versions the earliest update."""
    return [F.col("row_version").asc(), F.col("update_at").asc_nulls_last()]


def wager_set(wagers: DataFrame) -> DataFrame:
    """The latest version of every bet: the highest ``row_version`` per ``bet_id``."""
    return dedupe_keep_first(wagers, ["bet_id"], latest_first())


def wager_set_in_window(wagers: DataFrame, lo_day, hi_day, kind: str = "utc",
                        ts: str = "bet_time", cutoff_hour: int = 16) -> DataFrame:
    """The wager set restricted to bets whose latest version falls in a day range.

    A bet's latest version lies in the range only if some version does, so
    the range filter reaches the scan first; only versions of those bets
    are then deduplicated. The result equals filtering the full wager set.
    """
    window = ts_window(F.col(ts), lo_day, hi_day, kind, cutoff_hour)
    candidates = wagers.where(window).select("bet_id").distinct()
    versions = wagers.join(candidates, "bet_id", "left_semi")
    return wager_set(versions).where(window)
