"""Table maintenance: each rule is a pure function from the stored table and new
rows to what should be stored next; writing it is left to ``sources.storage``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.operators.dedupe import dedupe_keep_first
from wagerlake.sources import storage


def time_range_replace(old: DataFrame, new: DataFrame, ts: str, lo, hi) -> DataFrame:
    """Drops stored rows whose ``ts`` lies in ``[lo, hi)`` and adds the new rows;
    with no new rows the range is simply cleared."""
    lo_c = F.lit(str(lo)).cast("timestamp")
    hi_c = F.lit(str(hi)).cast("timestamp")
    inside = (F.col(ts) >= lo_c) & (F.col(ts) < hi_c)
    return old.where(~F.coalesce(inside, F.lit(False))).unionByName(new)


def open_rows_replace(old: DataFrame, new: DataFrame, scope: Column, is_open: Column,
                      keys: Sequence[str] | None = None) -> DataFrame:
    """Replaces the open rows of a scope with ``new``.

    Closed rows (claimed, approved) in the scope are kept; when ``keys`` is
    given, new rows whose key is held by a kept closed row are not emitted
    again. Empty ``new`` clears the scope's open rows.
    """
    in_scope_open = F.coalesce(scope & is_open, F.lit(False))
    kept = old.where(~in_scope_open)
    if keys:
        closed = old.where(F.coalesce(scope & ~is_open, F.lit(False))).select(*keys)
        new = new.join(closed, list(keys), "left_anti")
    return kept.unionByName(new)


def insert_if_absent(old: DataFrame, new: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """Rows of ``new`` to append: the first per key, and only keys not yet stored."""
    first = dedupe_keep_first(new, keys, order)
    key_cols = [k if isinstance(k, str) else k for k in keys]
    return first.join(old.select(*key_cols).distinct(), key_cols, "left_anti")


def insert_if_absent_same_day(old: DataFrame, new: DataFrame, order: Sequence,
                              key: str = "bet_id", ts: str = "bet_time") -> DataFrame:
    """Rows of ``new`` to append unless the key is stored for the same UTC day of ``ts``."""
    day = "_utc_day"
    first = dedupe_keep_first(new.withColumn(day, F.to_date(ts)), [key, day], order)
    stored = old.select(key, F.to_date(ts).alias(day)).distinct()
    return first.join(stored, [key, day], "left_anti").drop(day)


def upsert_latest(old: DataFrame, new: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """The stored table after a merge where the last version of a key wins."""
    return dedupe_keep_first(old.unionByName(new), keys, order)


def statement_match_update(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Writes deposit id, transaction id and deposit amount onto matched lines.

    ``matches`` holds ``line_id, deposit_id, transaction_id, deposit_amount``.
    """
    m = matches.select(F.col("line_id").alias("id"), F.col("deposit_id").alias("_dep"),
                       F.col("transaction_id").alias("_tx"), F.col("deposit_amount").alias("_amt"))
    return (lines.join(m, "id", "left")
            .withColumn("deposit_id", F.coalesce("_dep", "deposit_id"))
            .withColumn("transaction_id", F.when(F.col("_dep").isNotNull(), F.col("_tx"))
                        .otherwise(F.col("transaction_id")))
            .withColumn("deposit_amount", F.when(F.col("_dep").isNotNull(), F.col("_amt"))
                        .otherwise(F.col("deposit_amount")).cast("decimal(20,6)"))
            .drop("_dep", "_tx", "_amt"))


def dimension_backfill(dim: DataFrame, fact_logins: DataFrame, master: DataFrame,
                       key: str = "id", login: str = "login_name") -> DataFrame:
    """Master rows to append to a local dimension: seen in facts, missing locally."""
    seen = fact_logins.where(F.col(login).isNotNull()).select(login).distinct()
    return (master.join(seen, login, "left_semi")
            .join(dim.select(key), key, "left_anti"))


def purge_month(run_date: dt.date, months: int = 3) -> tuple[dt.date, dt.date] | None:
    """On the 1st, the calendar month ``months`` back as ``[start, end)``; else None."""
    if run_date.day != 1:
        return None
    y, m = run_date.year, run_date.month - months
    while m <= 0:
        y, m = y - 1, m + 12
    start = dt.date(y, m, 1)
    end = dt.date(y + (m == 12), m % 12 + 1, 1)
    return start, end


def retention_purge(spark: SparkSession, table: str, run_date: dt.date, months: int = 3,
                    day_col: str = "business_date") -> list[dt.date]:
    """On the 1st of a month removes the daily partitions of the month ``months`` back; returns their days."""
    window = purge_month(run_date, months)
    if window is None:
        return []
    lo, hi = window
    specs = storage.partitions(spark, table)
    days = sorted({d for d in (dt.date.fromisoformat(s[day_col]) for s in specs) if lo <= d < hi})
    for day in days:
        storage.clear_partitions(spark, table, {day_col: day}, [c for c in specs[0] if c != day_col])
    return days
