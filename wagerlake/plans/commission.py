"""Affiliate commission jobs.

One plan goes from the vendor tables to daily partials per member, stored
by business date and product; a second goes from the partials of a
payout period to the commission rows. Periods run in order because each
carries the previous period's rollover; within a period every affiliate
is computed in parallel.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlake.config import CommissionSettings, CommissionStatus
from wagerlake.functions.calendar import payout_calendar
from wagerlake.operators import commission as C
from wagerlake.operators import fees as FEES
from wagerlake.operators.maintenance import open_rows_replace, retention_purge
from wagerlake.operators.products import PRODUCTS, limited_to, rows_for
from wagerlake.session import fresh_dir, fresh_name
from wagerlake.sources import storage
from wagerlake.sources.tables import Tables

# Products with commission data in these tables; the sports tickets use the saba rules.
COMMISSION_PRODUCTS = ("pgsoft", "saba")
MONTHLY = "monthly"
JANUARY = (dt.date(2024, 1, 1), dt.date(2024, 2, 1))
QUARTER = [(dt.date(2024, 1, 1), dt.date(2024, 2, 1)), (dt.date(2024, 2, 1), dt.date(2024, 3, 1)),
           (dt.date(2024, 3, 1), dt.date(2024, 4, 1))]
DAILY_PARTITIONS = ["business_date", "product"]


def daily_partials(t: Tables, cfg: CommissionSettings = CommissionSettings(), window=None,
                   products=COMMISSION_PRODUCTS, registry=PRODUCTS) -> DataFrame:
    """Commission partials of the products, of all days or of those in ``window``."""
    if window is not None:
        registry = limited_to(registry, *window, "commission", cfg.cutoff_hour)
    return C.member_daily_wagers(rows_for(products, t, registry), t.members, cfg, window)


def daily_partials_table(spark: SparkSession, t: Tables, cfg: CommissionSettings = CommissionSettings(),
                         name: str | None = None) -> str:
    """Backfills the daily partials table, partitioned by business date and product."""
    name = name or fresh_name("cm_member_daily_wager")
    storage.create_table(daily_partials(t, cfg), name, fresh_dir(spark, name), DAILY_PARTITIONS)
    return name


def rerun_partials_day(t: Tables, name: str, day: dt.date,
                       cfg: CommissionSettings = CommissionSettings()) -> None:
    """Recomputes one business date and replaces all of its product partitions,
    also those of products that have no rows that day any more."""
    rows = daily_partials(t, cfg, window=(day, day + dt.timedelta(days=1)))
    storage.replace_partitions(rows.drop("business_date"), name, {"business_date": day}, ["product"])


def period_totals(daily: DataFrame, terms: DataFrame, period: tuple,
                  cfg: CommissionSettings = CommissionSettings(), fees: DataFrame | None = None) -> DataFrame:
    wagers = C.payout_cohort_filter(C.period_wagers(daily, *period), terms)
    if fees is not None:
        fees = C.payout_cohort_filter(fees, terms)
    return C.affiliate_totals(C.member_commission_summary(wagers, fees), cfg)


class PaymentCosts:
    """Optional payment inputs of a commission run.

    Deposits, withdrawals and payment adjustments become the members' fee
    rows of each period (by ``created_at``); unclaimed affiliate adjustments
    of any date go into the ledger of the period that is due. Any input may
    be left out; without ``reasons``, each payment adjustment holds its own.
    """

    def __init__(self, members: DataFrame, methods: DataFrame | None = None,
                 method_currencies: DataFrame | None = None, deposits: DataFrame | None = None,
                 withdrawals: DataFrame | None = None, adjustments: DataFrame | None = None,
                 reasons: DataFrame | None = None, affiliate_adjustments: DataFrame | None = None):
        self.members = members
        self.methods, self.method_currencies = methods, method_currencies
        self.deposits, self.withdrawals = deposits, withdrawals
        self.adjustments, self.reasons = adjustments, reasons
        self.affiliate_adjustments = affiliate_adjustments

    def fees(self, lo: dt.date, hi: dt.date) -> DataFrame | None:
        parts = []
        if self.methods is not None and self.method_currencies is not None:
            if self.deposits is not None:
                parts.append(FEES.deposit_fees(self.deposits, self.methods, self.method_currencies,
                                               self.members, lo, hi))
            if self.withdrawals is not None:
                parts.append(FEES.withdrawal_fees(self.withdrawals, self.methods, self.method_currencies,
                                                  self.members, lo, hi))
        if self.adjustments is not None:
            parts.append(FEES.chargeable_adjustments(self.adjustments, self.reasons, self.members, lo, hi))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def ledger_adjustments(self, cfg: CommissionSettings) -> DataFrame | None:
        if self.affiliate_adjustments is None:
            return None
        return C.affiliate_adjustments(self.affiliate_adjustments, cfg, list_ids=False)


# --- queries ---------------------------------------------------------------------------

def run_member_daily_wagers(spark: SparkSession, root: str) -> DataFrame:
    """Commission partials per product, commission day and affiliated member, stored by day."""
    t = Tables(spark, root)
    return spark.table(daily_partials_table(spark, t))


def run_period_wagers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.period_wagers(spark.table(daily_partials_table(spark, t)), *JANUARY)


def run_affiliate_terms(spark: SparkSession, root: str) -> DataFrame:
    return C.affiliate_terms(Tables(spark, root).affiliate_account, MONTHLY)


def run_affiliate_member_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.affiliate_member_counts(Tables(spark, root).members)


def _january_totals(spark: SparkSession, root: str):
    t = Tables(spark, root)
    terms = C.affiliate_terms(t.affiliate_account, MONTHLY)
    daily = daily_partials(t, window=JANUARY)
    return t, terms, period_totals(daily, terms, JANUARY)


def run_affiliate_totals(spark: SparkSession, root: str) -> DataFrame:
    return _january_totals(spark, root)[2]


def run_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    _, _, totals = _january_totals(spark, root)
    return C.net_revenue(totals).select("affiliate_id", "currency", "usd_rate", "company_win_loss",
                                        "platform_fee", "net_company_win_loss")


def run_tiered_commission(spark: SparkSession, root: str) -> DataFrame:
    _, terms, totals = _january_totals(spark, root)
    return (C.tiered_commission(C.net_revenue(totals), terms)
            .select("affiliate_id", "currency", "net_company_win_loss", "tier", "total_amount"))


def run_payout_decision(spark: SparkSession, root: str) -> DataFrame:
    _, terms, totals = _january_totals(spark, root)
    df = (C.tiered_commission(C.net_revenue(totals), terms)
          .withColumn("total_adjustment", F.lit(0).cast(C.MONEY))
          .withColumn("previous_settlement", F.lit(0).cast(C.MONEY)))
    return C.payout_decision(df).select("affiliate_id", "currency", "total_amount", "grand_total",
                                        "rollover_next_month", "commission_status", "payment_status")


def run_payout_calendar(spark: SparkSession, root: str,
                        lo: dt.date = dt.date(2024, 1, 1), hi: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Payout calendar for every date of the quarters that have wagers, within ``[lo, hi]``."""
    t = Tables(spark, root)
    span = t.pgsoft_wager.agg(F.trunc(F.min("bet_time"), "quarter").alias("a"),
                              F.date_sub(F.add_months(F.trunc(F.max("bet_time"), "quarter"), 3), 1).alias("b"))
    dates = span.select(F.explode(F.sequence(F.greatest("a", F.lit(lo)), F.least("b", F.lit(hi))))
                        .alias("run_date"))
    return payout_calendar(dates)


def write_period(spark: SparkSession, rows: DataFrame, name: str, period_start: dt.date) -> None:
    """Replaces a period's open commission rows; approved rows stay and are not re-emitted."""
    existing = spark.table(name).where(F.col("from_transaction_date") == F.lit(period_start))
    nxt = open_rows_replace(existing, rows, scope=F.lit(True),
                            is_open=F.col("commission_status") < int(CommissionStatus.APPROVED),
                            keys=C.PAYOUT_KEY)
    staged = storage.stage(nxt, fresh_dir(spark, f"{name}-{period_start:%Y%m%d}"))
    storage.replace_partitions(staged.drop("from_transaction_date"), name,
                               {"from_transaction_date": period_start})


def run_periods(spark: SparkSession, t: Tables, periods, frequency: str = MONTHLY,
                cfg: CommissionSettings = CommissionSettings(), name: str | None = None,
                daily: DataFrame | None = None, costs: PaymentCosts | None = None,
                previous: DataFrame | None = None) -> str:
    """Computes and writes the commission rows of ``periods`` in order; returns the table.

    With ``name``, an existing table is continued: the first period carries over from
    the stored rows of the period that ends where it starts, if there are any, and else
    from ``previous``, commission rows that are kept elsewhere. With
    ``costs``, each period carries its members' fees, and the last (due) period the
    open affiliate adjustments."""
    terms = C.affiliate_terms(t.affiliate_account, frequency, cfg)
    counts = C.affiliate_member_counts(t.members)
    if daily is None:
        daily = spark.table(daily_partials_table(spark, t, cfg))
    name = name or fresh_name("cm_commission")
    if spark.catalog.tableExists(name):
        stored = spark.table(name).where(F.col("to_transaction_date") == F.lit(periods[0][0]))
        previous = previous if stored.isEmpty() else stored
    for lo, hi in periods:
        fees = costs.fees(lo, hi) if costs is not None else None
        totals = period_totals(daily, terms, (lo, hi), cfg, fees=fees)
        carried = C.previous_settlement(previous, None, terms) if previous is not None else None
        due = (lo, hi) == tuple(periods[-1])
        adjustments = costs.ledger_adjustments(cfg) if costs is not None and due else None
        if adjustments is not None:
            adjustments = C.payout_cohort_filter(adjustments, terms)
        ledger = C.affiliate_ledger_union(totals, adjustments, carried)
        rows = C.period_commission(ledger, terms, counts, (lo, hi), frequency, cfg)
        rows = rows.withColumn("created_at", F.current_timestamp()).withColumn("updated_at", F.current_timestamp())
        if not spark.catalog.tableExists(name):
            storage.create_empty_table(spark, rows, name, fresh_dir(spark, name), ["from_transaction_date"])
        write_period(spark, rows, name, lo)
        previous = spark.table(name).where(F.col("from_transaction_date") == F.lit(lo))
    return name


def run_commission_rollover(spark: SparkSession, root: str) -> DataFrame:
    """Monthly commission for January to March 2024, each period carrying the last one's rollover."""
    t = Tables(spark, root)
    name = run_periods(spark, t, QUARTER)
    return spark.table(name).select(
        F.col("from_transaction_date").alias("period_start"), "affiliate_id", "currency",
        "previous_settlement", "total_amount", "grand_total", "rollover_next_month", "commission_status")


def due_until(spark: SparkSession, run_date: dt.date, frequency: str, since: dt.date) -> list[tuple]:
    """The periods of ``frequency`` that end after ``since``, up to the one due on ``run_date``, in order."""
    days = spark.range((run_date - since).days + 1).select(F.date_sub(F.lit(run_date), F.col("id").cast("int")).alias("run_date"))
    due = payout_calendar(days).where(F.col("frequency") == frequency).orderBy("period_end").collect()
    if not due or due[-1].run_date != run_date:
        raise ValueError(f"{frequency} commission is not due on {run_date}")
    return [(p.period_start, p.period_end) for p in due if p.period_end > since]


@dataclass(frozen=True)
class CommissionTables:
    """Names of a run's tables: the commission rows of all periods, and the due period's details. ``adjustments``
    holds the affiliates' adjustments with the commission rows that they are in."""

    commission: str
    period: tuple
    wagers: str
    summary: str
    fees: str | None
    adjustments: str | None = None


def commission_run(spark: SparkSession, t: Tables, run_date: dt.date, frequency: str = MONTHLY,
                   costs: PaymentCosts | None = None, name: str | None = None, partials: str | None = None) -> CommissionTables:
    """The commission run of ``run_date`` with its wager, fee (with ``costs``) and summary details.

    ``name`` is the commission table to continue: only periods after the last one it
    holds are computed, and the due one, whose approved rows stay. Without it, all
    periods since the first wager are computed in order, since each carries the last
    one's rollover. ``partials`` is the daily partials table, if it is kept.
    """
    daily = spark.table(partials or daily_partials_table(spark, t))
    first = daily.agg(F.min("business_date")).first()[0] or run_date - dt.timedelta(days=1)
    periods = due_until(spark, run_date, frequency, min(first, run_date - dt.timedelta(days=1)))
    if name and spark.catalog.tableExists(name):
        stored = {r[0] for r in spark.table(name).select("from_transaction_date").distinct().collect()}
        missing = [i for i, (lo, _) in enumerate(periods) if lo not in stored]
        periods = periods[min([*missing, len(periods) - 1]):]
    name = run_periods(spark, t, periods, frequency, daily=daily, costs=costs, name=name)
    return write_details(spark, t, name, daily, periods[-1], frequency, costs)


def due_rows(spark: SparkSession, found: CommissionTables) -> DataFrame:
    """The commission rows of a run's due period."""
    return spark.table(found.commission).where(F.col("from_transaction_date") == F.lit(found.period[0]))


def write_details(spark: SparkSession, t: Tables, name: str, daily: DataFrame, period: tuple, frequency: str,
                  costs: PaymentCosts | None) -> CommissionTables:
    """Writes the wager, summary and fee details of a period whose commission rows are in ``name``."""
    lo, hi = period
    terms = C.affiliate_terms(t.affiliate_account, frequency)
    wager_detail = C.payout_cohort_filter(C.period_wagers(daily, lo, hi), terms)
    fee_detail = costs.fees(lo, hi) if costs is not None else None
    if fee_detail is not None:
        fee_detail = C.payout_cohort_filter(fee_detail, terms)
    summary_detail = C.member_commission_summary(wager_detail, fee_detail)
    names = []
    for detail, label in ((wager_detail, "cm_member_wager_product"), (summary_detail, "cm_commission_summary"),
                          (fee_detail, "cm_commission_fee")):
        names.append(None if detail is None else fresh_name(label))
        if detail is not None:
            stamped = detail.withColumns({"commission_status": F.lit(1), "from_transaction_date": F.lit(lo),
                                          "to_transaction_date": F.lit(hi), "usd_rate": C.usd_rate(F.col("currency"))})
            storage.create_table(stamped, names[-1], fresh_dir(spark, label))
    return CommissionTables(name, (lo, hi), *names)


def run_affiliate_commission(spark: SparkSession, root: str, run_date: dt.date = dt.date(2024, 3, 1),
                             frequency: str = MONTHLY, costs: PaymentCosts | None = None) -> DataFrame:
    """The commission rows due on ``run_date``, with what earlier periods carry over."""
    found = commission_run(spark, Tables(spark, root), run_date, frequency, costs)
    return due_rows(spark, found)


def stored_costs(t: Tables) -> PaymentCosts:
    """Payment costs and affiliate adjustments as the ledger of entries holds them."""
    def entries(kind: str) -> DataFrame:
        return t.ledger_entry.where(F.col("kind") == kind)

    return PaymentCosts(
        t.members, t.payment_method, t.payment_method.select(F.col("id").alias("payment_method_id"), F.inline("currencies")),
        deposits=t.deposit, withdrawals=entries("withdrawal").withColumnRenamed("amount", "withdrawal_amount"),
        adjustments=entries("member_adjustment"), affiliate_adjustments=entries("affiliate_adjustment").where("NOT claimed"))


def run_deposit_fees(spark: SparkSession, root: str) -> DataFrame:
    """Fees of paid deposits that members' affiliates bear."""
    c = stored_costs(Tables(spark, root))
    return FEES.deposit_fees(c.deposits, c.methods, c.method_currencies, c.members)


def run_withdrawal_fees(spark: SparkSession, root: str) -> DataFrame:
    """Fees of paid withdrawals that members' affiliates bear."""
    c = stored_costs(Tables(spark, root))
    return FEES.withdrawal_fees(c.withdrawals, c.methods, c.method_currencies, c.members)


def run_chargeable_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Corrections to members' balances that their affiliates bear."""
    c = stored_costs(Tables(spark, root))
    return FEES.chargeable_adjustments(c.adjustments, c.reasons, c.members)


def run_fee_split(spark: SparkSession, root: str) -> DataFrame:
    """All fee rows with their deposit, withdrawal and other amounts, and expenses at the fee rate."""
    return C.fee_split(stored_costs(Tables(spark, root)).fees(None, None))


def run_member_daily_fees(spark: SparkSession, root: str) -> DataFrame:
    """Fee amounts per day and member."""
    return FEES.member_daily_fees(stored_costs(Tables(spark, root)).fees(None, None))


def run_period_fees(spark: SparkSession, root: str, period: tuple = JANUARY) -> DataFrame:
    """A period's fee amounts per member."""
    return FEES.period_fees(run_member_daily_fees(spark, root), *period)


def run_affiliate_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Open credits less debits per affiliate and currency, with the ids of the entries."""
    return C.affiliate_adjustments(stored_costs(Tables(spark, root)).affiliate_adjustments)


def run_adjustment_backlink(spark: SparkSession, root: str, period: tuple = JANUARY) -> DataFrame:
    """The open adjustments with the commission rows that name them, one for each affiliate and currency."""
    adjustments = stored_costs(Tables(spark, root)).affiliate_adjustments
    rows = C.affiliate_adjustments(adjustments).select(C.commission_id(F.lit(period[0])).alias("id"), "adjustment_ids")
    return FEES.adjustment_backlink(adjustments.withColumn("commission_id", F.col("commission_id").cast("string")), rows)


def month_with_costs(spark: SparkSession, t: Tables, period: tuple, name: str | None = None,
                     cfg: CommissionSettings = CommissionSettings()) -> CommissionTables:
    """A month's commission with payment costs, open affiliate adjustments, and the carry-over of stored
    commission entries. Detail tables are written, and the adjustments linked to their commission rows.
    With ``name``, a rerun keeps that table's approved rows."""
    costs = stored_costs(t)
    before = t.ledger_entry.where((F.col("kind") == "commission") & (F.col("period.period_end") == F.lit(period[0]))
                                  & (F.col("period.period_start") == F.add_months(F.lit(period[0]), -1))).select(
        *C.PAYOUT_KEY, F.col("amount").alias("rollover_next_month"), F.col("status").alias("commission_status"), "period.total_members")
    daily = storage.stage(daily_partials(t, window=period), fresh_dir(spark, "period-partials"))
    name = run_periods(spark, t, [period], daily=daily, costs=costs, name=name, previous=before, cfg=cfg)
    found = write_details(spark, t, name, daily, period, MONTHLY, costs)
    adjustments = costs.affiliate_adjustments.withColumn("commission_id", F.col("commission_id").cast("string"))
    linked = FEES.linked_adjustments(adjustments, FEES.adjustment_links(adjustments, due_rows(spark, found)))
    found = replace(found, adjustments=fresh_name("cm_affiliate_adjustment"))
    storage.create_table(linked, found.adjustments, fresh_dir(spark, "linked-adjustments"))
    return found


def run_commission_across_currencies(spark: SparkSession, root: str, period: tuple = JANUARY) -> DataFrame:
    """A month's commission with one tier for each affiliate over all its currencies."""
    rows = due_rows(spark, month_with_costs(spark, Tables(spark, root), period, cfg=CommissionSettings(merge_currencies=True)))
    whole = F.sum("net_company_win_loss").over(Window.partitionBy("affiliate_id")).cast(C.MONEY)
    return rows.select(*C.PAYOUT_KEY, "net_company_win_loss", whole.alias("affiliate_net"), "tier", "total_amount", "grand_total",
                       "rollover_next_month", "commission_status")


def run_affiliate_commission_with_fees(spark: SparkSession, root: str, period: tuple = JANUARY,
                                       name: str | None = None) -> DataFrame:
    """A month's commission with payment costs, adjustments and carry-over."""
    rows = due_rows(spark, month_with_costs(spark, Tables(spark, root), period, name))
    return rows.select(*C.PAYOUT_KEY, "usd_rate", "total_stake", "company_win_loss", "expenses", "other_fee",
                       "total_members_stake", "total_adjustment", "previous_settlement", "platform_fee", "net_company_win_loss",
                       "total_amount", "grand_total", "rollover_next_month", "commission_status", "payment_status")


def run_retention_purge(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 4, 1),
                        end: dt.date = dt.date(2024, 4, 30)) -> DataFrame:
    """Daily runs from ``start`` to ``end``: each 1st drops the partials three months back."""
    t = Tables(spark, root)
    name = daily_partials_table(spark, t)
    day = start
    while day <= end:
        retention_purge(spark, name, day)
        day += dt.timedelta(days=1)
    return spark.table(name).select("product", "business_date", "member_id", "total_stake",
                                    "win_loss", "total_count")
