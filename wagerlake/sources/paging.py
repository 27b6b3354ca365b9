"""Paged polling of bank statement interfaces.

VTB is paged by page number and VCB by offset (100 lines a page): an
account is polled page after page until a page is empty, fails, or holds
no line that is not already stored or fetched earlier in the scan. ACB
(up to 200 lines) and EXIM answer in one call; if such an answer is full and
holds no known line, older new lines may be missing. Its page is marked
``cut_off``, so that the account's history can be asked for in another way.

Each round fetches the next page of every account still being polled, so
accounts are polled in parallel and only the page loop is sequential. The
fetch itself is the caller's: a function from a DataFrame of requests
(``bank_account_id, bank_id, route, page, page_size``) to payload rows,
for example a ``mapInPandas`` over an HTTP client. Whether a page is new
is decided with a join against the stored fingerprints, never by holding
an account's history in one task. Every round's pages are written to
shared storage before the next round plans, so the lineage stays one
round deep and a lost executor only repeats the current round.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.functions.fingerprint import statement_fingerprint
from wagerlake.session import fresh_dir
from wagerlake.sources import feeds, storage

# Routes polled page by page, with their page sizes, and routes answered in one call.
PAGED_ROUTES = {"VTB": 100, "VCB": 100}
ONE_CALL_ROUTES = {"ACB": 200, "EXIM": None}

PAYLOAD_COLUMNS = ["payload_id", "source", "bank_id", "bank_account_id", "page", "http_status", "body",
                   "fetched_at"]
PAYLOAD_SCHEMA = ("payload_id bigint, source string, bank_id bigint, bank_account_id bigint, page int, "
                  "http_status int, body string, fetched_at timestamp")

Fetch = Callable[[DataFrame], DataFrame]


def page_requests(accounts: DataFrame, page: int) -> DataFrame:
    """One request per account for ``page``, with the route's page size."""
    size = F.lit(None).cast("int")
    for route, n in {**PAGED_ROUTES, **ONE_CALL_ROUTES}.items():
        if n is not None:
            size = F.when(F.col("route") == route, F.lit(n)).otherwise(size)
    return accounts.select("bank_account_id", "bank_id", "route", F.lit(page).alias("page"),
                           size.alias("page_size"))


def fetched_fingerprints(pages: DataFrame) -> DataFrame:
    """(bank_account_id, hash_id) of every statement line in ``pages``."""
    lines = statement_fingerprint(feeds.statement_lines(pages))
    return lines.select("bank_account_id", "hash_id")


def marked_lines(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """``lines`` with ``known``, 1 for those in ``seen`` and else null.

    The history in ``seen`` has no bound, so it is shuffled, never broadcast through the driver.
    """
    known = seen.distinct().withColumn("known", F.lit(1))
    return lines.join(known.hint("merge"), ["bank_account_id", "hash_id"], "left")


def continuing_accounts(accounts: DataFrame, pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Paged accounts whose page came back with at least one line (see ``marked_lines``) that isn't known."""
    ok = pages.where(F.col("http_status") == 200).select("bank_account_id")
    new = lines.where(F.col("known").isNull()).select("bank_account_id").distinct()
    return (accounts.where(F.col("route").isin(*PAGED_ROUTES))
            .join(ok, "bank_account_id", "left_semi").join(new, "bank_account_id", "left_semi"))


def cut_off_accounts(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """One-call accounts whose answer has as many lines (see ``marked_lines``) as it can hold, all of them new."""
    counts = lines.groupBy("bank_account_id").agg(F.count(F.lit(1)).alias("n"), F.count("known").alias("known"))
    sizes = page_requests(accounts.where(F.col("route").isin(*ONE_CALL_ROUTES)), 0).select("bank_account_id", "page_size")
    full = counts.join(sizes, "bank_account_id").where((F.col("n") >= F.col("page_size")) & (F.col("known") == 0))
    return full.select("bank_account_id", F.lit(True).alias("cut_off"))


def recorded_fetch(recorded: DataFrame) -> Fetch:
    """A fetch that replays recorded answers: each account's latest poll, a page past its end being empty.

    ``recorded``: page_id, poll_id, bank_account_id, page (from 1) and body. For tests, and to work through a
    history again without calling the banks.
    """
    latest = recorded.groupBy("bank_account_id").agg(F.max("poll_id").alias("poll_id"))
    answers = recorded.join(latest, ["bank_account_id", "poll_id"]).select(
        "page_id", "bank_account_id", (F.col("page") - 1).alias("page"), "body")

    def fetch(requests: DataFrame) -> DataFrame:
        got = requests.join(answers.hint("merge"), ["bank_account_id", "page"], "left")
        return got.select(F.col("page_id").alias("payload_id"), F.lower("route").alias("source"), "bank_id", "bank_account_id",
                          "page", F.lit(200).alias("http_status"), "body", F.current_timestamp().alias("fetched_at"))
    return fetch


def paged_feed_scan(spark: SparkSession, accounts: DataFrame, fetch: Fetch, known: DataFrame,
                    max_pages: int | None = None) -> DataFrame:
    """All pages fetched for ``accounts`` (``id, bank_id, route`` as from
    ``pollable_accounts``; other routes are skipped), as payload rows with ``cut_off``.

    ``known`` holds ``bank_account_id, hash_id`` of the stored lines.
    ``max_pages`` guards against an interface that never runs dry: accounts
    that still have pages after so many rounds are an error. None polls until
    every account stops.
    """
    active = storage.stage(
        accounts.where(F.col("route").isin(*PAGED_ROUTES, *ONE_CALL_ROUTES))
        .select(F.col("id").alias("bank_account_id"), "bank_id", "route"), fresh_dir(spark, "scan-accounts"))
    seen = storage.stage(known.select("bank_account_id", "hash_id"), fresh_dir(spark, "scan-known"))
    rounds = []
    page = 0
    while not active.isEmpty():
        if page == max_pages:
            raise RuntimeError(f"{active.count()} accounts have more than {max_pages} pages")
        pages = storage.stage(fetch(page_requests(active, page)).select(*PAYLOAD_COLUMNS),
                              fresh_dir(spark, f"scan-page-{page}"))
        lines = storage.stage(marked_lines(fetched_fingerprints(pages), seen), fresh_dir(spark, f"scan-lines-{page}"))
        cut_off = cut_off_accounts(active, lines)
        rounds.append(pages.join(cut_off, "bank_account_id", "left").withColumn("cut_off", F.coalesce("cut_off", F.lit(False)))
                      .select(*PAYLOAD_COLUMNS, "cut_off"))
        active = storage.stage(continuing_accounts(active, pages, lines), fresh_dir(spark, f"scan-active-{page}"))
        seen = seen.unionByName(lines.select("bank_account_id", "hash_id"))
        page += 1
    if not rounds:
        return spark.createDataFrame([], f"{PAYLOAD_SCHEMA}, cut_off boolean")
    return reduce(lambda a, b: a.unionByName(b), rounds)
