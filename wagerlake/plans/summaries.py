"""Player summary jobs: daily table, monthly table and month-to-date folding."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.operators.dedupe import wager_set, wager_set_in_window
from wagerlake.operators.latest import DAY, bets_between, latest_table, merge_batch
from wagerlake.operators.summaries import SUMMARY_KEY, month_to_date, player_daily_summary, player_monthly_summary
from wagerlake.session import fresh_dir, fresh_name
from wagerlake.sources import storage
from wagerlake.sources.tables import Tables


def daily_summary_table(spark: SparkSession, summary: DataFrame, name: str | None = None) -> str:
    """Creates the day-partitioned summary table from a backfill; returns its name."""
    name = name or fresh_name("pgsoft_daily_summary")
    storage.create_table(summary, name, fresh_dir(spark, name), partition_by=["summary_date"])
    return name


def rerun_summary_day(raw_wagers: DataFrame, name: str, day: dt.date, with_count: bool = True) -> None:
    """Recomputes one UTC day from the raw wager rows and replaces exactly that
    day's partition; only the day's rows (and other versions of its bets) are
    read. The day is cleared even when it has no wagers any more.
    """
    bets = wager_set_in_window(raw_wagers, day, day + dt.timedelta(days=1), "utc")
    rows = player_daily_summary(bets, with_count=with_count)
    storage.replace_partitions(rows.drop("summary_date"), name, {"summary_date": day})


def restate_summary(spark: SparkSession, latest: str, summary: str, batch: DataFrame) -> DataFrame:
    """Brings a daily summary up to date after late and corrected wagers; returns the rows that changed.

    ``latest`` is the table of latest bets by day, ``summary`` the daily summary of the same bets. Of the
    days whose bets changed, those whose summary differs are written. ``old_`` columns hold what the
    summary said before, null where it had no row.
    """
    days = merge_batch(spark, latest, batch)
    stored = spark.table(summary)
    before = stored.where(F.col("summary_date").isin(days)) if days else stored.where("false")
    bets = spark.table(latest)
    after = player_daily_summary(bets.where(F.col(DAY).isin(days)) if days else bets.where("false"))
    key = ["summary_date", *SUMMARY_KEY]
    values = [c for c in after.columns if c not in key]
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns])
    same_key = reduce(and_, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in key])
    # every column is null on the side that has no row, the day never is in a row
    changed = after.join(old, same_key, "full").where(~reduce(and_, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in values]))
    changed = storage.stage(changed.select(*[F.coalesce(c, f"old_{c}").alias(c) for c in key],
                                           *[x for c in values for x in (f"old_{c}", c)]), fresh_dir(spark, f"{summary}-changes"))
    dates = {r[0] for r in changed.select("summary_date").distinct().collect()}
    if dates:
        rows = storage.stage(after.where(F.col("summary_date").isin(*dates)), fresh_dir(spark, f"{summary}-next"))
        keys = {d.isoformat() for d in dates}
        storage.replace_scope(rows, summary, ["summary_date"], in_scope=lambda spec: spec["summary_date"] in keys)
    return changed


def rerun_summary_month(raw_wagers: DataFrame, name: str, month: dt.date) -> None:
    """Recomputes one calendar month from the raw wager rows and replaces exactly that month's partition."""
    lo = month.replace(day=1)
    bets = wager_set_in_window(raw_wagers, lo, (lo + dt.timedelta(days=31)).replace(day=1), "utc")
    storage.replace_partitions(player_monthly_summary(bets).drop("summary_month"), name, {"summary_month": lo})


def run_player_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals per player over the latest version of every bet, kept by day."""
    t = Tables(spark, root)
    name = daily_summary_table(spark, player_daily_summary(wager_set(t.pgsoft_wager)))
    return spark.table(name)


def run_player_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals per player, kept in a table partitioned by month."""
    t = Tables(spark, root)
    name = fresh_name("pgsoft_monthly_summary")
    storage.create_table(player_monthly_summary(wager_set(t.pgsoft_wager)), name,
                         fresh_dir(spark, name), partition_by=["summary_month"])
    return spark.table(name)


def run_summary_restatement(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2024, 3, 1)) -> DataFrame:
    """What the wagers updated from ``since`` (UTC) on change in the daily summary of those before."""
    wagers = Tables(spark, root).pgsoft_wager
    before = F.coalesce(F.col("update_at") < F.lit(str(since)).cast("timestamp"), F.lit(False))
    latest = latest_table(spark, wagers.where(before))
    return restate_summary(spark, latest, daily_summary_table(spark, player_daily_summary(spark.table(latest))), wagers.where(~before))


def run_summary_incremental_merge(spark: SparkSession, root: str, rerun_every: int = 10) -> DataFrame:
    """Month-to-date totals folded from one stored partial per day.

    Days are processed in order: each day's partial is written to its own
    partition, then every ``rerun_every``-th day is recomputed and its
    partition replaced. The month-to-date state is re-aggregated from the
    stored partials, so reprocessing a day never double counts.
    The per-day steps of the backfill are done in one partitioned write;
    the reruns are single-day replacements, which read the day's latest bets only.
    """
    t = Tables(spark, root)
    latest = latest_table(spark, t.pgsoft_wager)
    name = daily_summary_table(spark, player_daily_summary(spark.table(latest), with_count=False))
    days = sorted(dt.date.fromisoformat(p["summary_date"]) for p in storage.partitions(spark, name))
    for day in days[rerun_every - 1::rerun_every]:
        rows = player_daily_summary(bets_between(spark, latest, day, day + dt.timedelta(days=1)), with_count=False)
        storage.replace_partitions(rows.drop("summary_date"), name, {"summary_date": day})
    return month_to_date(spark.table(name))
