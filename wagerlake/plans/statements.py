"""Bank statement and deposit reconciliation jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.functions.fingerprint import statement_fingerprint
from wagerlake.operators import reconcile as REC
from wagerlake.operators.ids import consecutive_ids
from wagerlake.operators.maintenance import statement_match_update
from wagerlake.operators.payouts import withdrawal_turnover
from wagerlake.operators.products import wagers_of
from wagerlake.session import fresh_dir, fresh_name
from wagerlake.sources import feeds, paging, storage
from wagerlake.sources.tables import Tables

STATEMENT_COLUMNS = ["id", "bank_id", "bank_account_id", "bank_reference", "bank_description", "amount",
                     "transaction_date", "deposit_id", "transaction_id", "deposit_amount"]
LINE_COLUMNS = ["payload_id", "position", "bank_id", "bank_account_id", "bank_reference", "bank_description",
                "amount", "transaction_date", "hash_id"]


def _decoder(source: str):
    decode = feeds.STATEMENT_DECODERS[source]

    def run(spark: SparkSession, root: str) -> DataFrame:
        return decode(Tables(spark, root).feed_payload).select(*feeds.STATEMENT_COLUMNS)
    run.__name__ = f"run_statement_decode_{source}"
    run.__doc__ = f"Statement lines of the {source.upper()} bank pages."
    return run


run_statement_decode_exim = _decoder("exim")
run_statement_decode_acb = _decoder("acb")
run_statement_decode_vtb = _decoder("vtb")
run_statement_decode_vcb = _decoder("vcb")


def run_feed_error_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feeds.feed_error_rows(t.feed_payload, t.bank_account)


def run_statement_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return statement_fingerprint(Tables(spark, root).online_bank_data).select("id", "hash_id")


# Statement tables are partitioned by the month of the transaction date, so a
# reconciliation run rewrites only the months its lookback window covers.
STATEMENT_MONTH = "statement_month"


def with_statement_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn(STATEMENT_MONTH, F.trunc(F.to_date("transaction_date"), "month"))


def statement_table(spark: SparkSession, lines: DataFrame, name: str | None = None) -> str:
    """A statement table holding ``lines``, partitioned by transaction month."""
    name = name or fresh_name("online_bank_data")
    storage.create_table(with_statement_month(lines.select(*STATEMENT_COLUMNS)), name, fresh_dir(spark, name),
                         [STATEMENT_MONTH])
    return name


def empty_statement_table(spark: SparkSession, like: DataFrame) -> str:
    """An empty statement table with the columns of ``like``, partitioned by transaction month."""
    name = fresh_name("online_bank_data")
    storage.create_empty_table(spark, with_statement_month(like.select(*STATEMENT_COLUMNS)), name,
                               fresh_dir(spark, name), [STATEMENT_MONTH])
    return name


def months_between(lo: dt.date, hi: dt.date) -> list[dt.date]:
    """First days of the months from ``lo`` to ``hi``, both included."""
    out, m = [], lo.replace(day=1)
    while m <= hi:
        out.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def append_new_lines(spark: SparkSession, new: DataFrame, name: str) -> DataFrame:
    """Appends statement lines as open ones, with the ids that follow the highest stored one; returns them with it.

    Ids rise by page and position, so older lines come first when deposits are matched.
    """
    highest = spark.table(name).agg(F.max("id")).first()[0] or 0
    new = consecutive_ids(new, [F.col("payload_id"), F.col("position")], highest + 1)
    rows = new.select("id", "bank_id", "bank_account_id", "bank_reference", "bank_description", "amount", "transaction_date",
                      F.lit(0).cast("bigint").alias("deposit_id"), F.lit(None).cast("string").alias("transaction_id"),
                      F.lit(None).cast("decimal(20,6)").alias("deposit_amount"))
    storage.append(with_statement_month(rows), name)
    return new


def ingest_statement_lines(spark: SparkSession, payloads: DataFrame, name: str) -> DataFrame:
    """Decodes bank pages and appends the lines not stored yet; returns them. A rerun finds them stored and adds nothing."""
    new = REC.new_statement_lines(feeds.statement_lines(payloads), spark.table(name))
    return append_new_lines(spark, new, name).select(*LINE_COLUMNS)


def run_new_statement_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the fetched pages that the statement table does not hold yet, appended to it."""
    t = Tables(spark, root)
    name = statement_table(spark, t.online_bank_data)
    return ingest_statement_lines(spark, t.feed_payload, name)


def run_pollable_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return REC.pollable_accounts(t.bank_account, t.bank)


def run_pending_deposits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return REC.pending_deposits(t.deposit, t.bank_account, t.bank, t.online_bank_data)


def run_deposit_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pending = REC.pending_deposits(t.deposit, t.bank_account, t.bank, t.online_bank_data)
    return REC.deposit_match(pending, REC.open_statement_lines(t.online_bank_data)).drop("transaction_id")


def write_matches(spark: SparkSession, name: str, matches: DataFrame, lo: dt.date, hi: dt.date) -> None:
    """Writes matches of lines dated in ``[lo, hi]`` onto statement table ``name``.

    Only the months of the window are rewritten (staged first, then swapped in by partition).
    """
    months = months_between(lo, hi)
    scope = spark.table(name).where(F.col(STATEMENT_MONTH).isin(*months))
    staged = storage.stage(statement_match_update(scope, matches), fresh_dir(spark, f"{name}-v"))
    keys = {m.isoformat() for m in months}
    storage.replace_scope(staged, name, [STATEMENT_MONTH], in_scope=lambda spec: spec[STATEMENT_MONTH] in keys)


def reconcile(spark: SparkSession, t: Tables, name: str, lo: dt.date, hi: dt.date) -> None:
    """One reconciliation run over statement table ``name``: open lines dated in
    ``[lo, hi]`` are matched to pending deposits and the matches written back.

    Lines outside the window are read for their linked deposit ids alone.
    """
    lines = spark.table(name)
    pending = REC.pending_deposits(t.deposit, t.bank_account, t.bank, lines)
    matches = REC.deposit_match(pending, REC.open_statement_lines(lines, lo, hi))
    write_matches(spark, name, REC.statement_match_rows(matches), lo, hi)


def run_deposit_reconciliation(spark: SparkSession, root: str, lo: dt.date = dt.date(2024, 1, 1),
                               hi: dt.date = dt.date(2024, 4, 3)) -> DataFrame:
    """The statement table after matching its open lines to pending deposits."""
    t = Tables(spark, root)
    name = statement_table(spark, t.online_bank_data)
    reconcile(spark, t, name, lo, hi)
    return spark.table(name).select(*STATEMENT_COLUMNS)


def routed_accounts(t: Tables) -> DataFrame:
    """``id``, ``bank_id`` and ``route`` of the accounts that can be polled."""
    accounts = REC.pollable_accounts(t.bank_account, t.bank).where(F.col("route") == F.col("bank_code"))
    return accounts.select("id", "route").join(t.bank_account.select("id", "bank_id"), "id")


def sync_bank_history(spark: SparkSession, t: Tables, pages: DataFrame, name: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """One polling run over statement table ``name``: stores the lines of ``pages`` that it lacks, then matches all
    open lines dated in ``[lo, hi]``, old and new, to pending deposits.

    ``pages``: page_id, poll_id, bank_account_id, page and body. Returns the new lines as they are stored now.
    """
    routes = routed_accounts(t).select(F.col("id").alias("bank_account_id"), F.lower("route").alias("source"))
    polled = pages.join(routes, "bank_account_id")
    lines = feeds.statement_lines(polled.withColumnRenamed("page_id", "payload_id").withColumn("http_status", F.lit(200)))
    unknown = storage.stage(REC.unknown_lines(lines, spark.table(name)), fresh_dir(spark, f"{name}-unknown"))
    new = append_new_lines(spark, REC.one_per_fingerprint(REC.lines_up_to_known(polled, unknown)), name)
    reconcile(spark, t, name, lo, hi)
    now = spark.table(name).select("id", "deposit_id", "transaction_id", "deposit_amount")
    return new.join(now, "id").select(
        F.col("payload_id").alias("page_id"), "position", "bank_id", "bank_account_id", "bank_reference", "bank_description",
        "amount", "transaction_date", "hash_id", "deposit_id", "transaction_id", "deposit_amount")


def run_bank_statement_sync(spark: SparkSession, root: str, lo: dt.date = dt.date(2024, 1, 1),
                            hi: dt.date = dt.date(2024, 4, 3)) -> DataFrame:
    """Statement lines that the recorded polls bring, with the deposits they pay."""
    t = Tables(spark, root)
    name = statement_table(spark, t.online_bank_data)
    return sync_bank_history(spark, t, t.bank_page, name, lo, hi)


def run_paged_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """The pages that polling every account fetches, with the banks' recorded answers in place of the banks."""
    t = Tables(spark, root)
    known = statement_fingerprint(t.online_bank_data).select("bank_account_id", "hash_id")
    return paging.paged_feed_scan(spark, routed_accounts(t), paging.recorded_fetch(t.bank_page), known)


def run_deposit_review_queue(spark: SparkSession, root: str, lo: dt.date = dt.date(2024, 1, 1),
                             hi: dt.date = dt.date(2024, 4, 3)) -> DataFrame:
    """Near matches among the deposits and lines that a reconciliation leaves open, for staff to settle by hand."""
    t = Tables(spark, root)
    pending = storage.stage(REC.pending_deposits(t.deposit, t.bank_account, t.bank, t.online_bank_data), fresh_dir(spark, "pending"))
    lines = REC.open_statement_lines(t.online_bank_data, lo, hi)
    matches = storage.stage(REC.deposit_match(pending, lines), fresh_dir(spark, "matches"))
    return REC.near_matches(pending.join(matches.select(F.col("deposit_id").alias("id")), "id", "left_anti"),
                            lines.join(matches.select(F.col("line_id").alias("id")), "id", "left_anti"))


def run_withdrawal_turnover_check(spark: SparkSession, root: str) -> DataFrame:
    """What members staked between their last deposit and a payout, as a multiple of the deposit."""
    t = Tables(spark, root)
    bets = wagers_of(["pgsoft", "saba"], t, profiles=["reward"]).select("login_name", "bet_time", "stake")
    return withdrawal_turnover(t.ledger_entry.where("kind = 'withdrawal'"), t.deposit.where("status = 2"), bets, t.members)
