"""Decoders for raw vendor and bank pages.

A payload table holds one fetched page per row: ``payload_id, source,
bank_id, bank_account_id, page, http_status, body, fetched_at``. Each
decoder turns the successful pages of one source into typed rows, one
per list element, with the element's 0-based ``position``. Parsing is
done by Spark's JSON and XML readers with declared schemas; leaves are
read as text and converted with ``try_cast``/``try_to_timestamp`` so a
bad value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(20,6)"
PAYLOAD_KEYS = ["payload_id", "bank_id", "bank_account_id"]
STATEMENT_COLUMNS = ["payload_id", "bank_id", "bank_account_id", "position", "bank_reference",
                     "bank_description", "amount", "transaction_date"]


def _struct(fields: list[str]) -> str:
    return ", ".join(f"`{f}`: string" for f in fields)


def valid_json(body: Column) -> Column:
    """Whether ``body`` parses as JSON; an object that repeats a key does, though it has no variant value."""
    return F.try_parse_json(body).isNotNull() | F.from_json(body, "map<string,string>").isNotNull()


def _pages(payloads: DataFrame, source: str) -> DataFrame:
    return payloads.where((F.col("source") == source) & (F.col("http_status") == 200)
                          & valid_json(F.col("body")))


def _amount(text: Column, strip: str = "") -> Column:
    if strip:
        text = F.translate(text, strip, "")
    return text.try_cast(MONEY)


def _ts(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(text, F.lit(fmt))


# --- bank statement pages -----------------------------------------------------------

def _statement_lines(pages: DataFrame, schema: str, items: str, ref: str, desc: str, amount: Column,
                     when: Column, keep: Column | None = None) -> DataFrame:
    parsed = pages.select(*PAYLOAD_KEYS, F.from_json("body", schema).alias("j"))
    lines = parsed.select(*PAYLOAD_KEYS, F.posexplode(F.expr(f"j.{items}")).alias("position", "e"))
    if keep is not None:
        lines = lines.where(keep)
    return lines.select(*PAYLOAD_KEYS, F.col("position").cast("int").alias("position"),
                        F.col(f"e.{ref}").alias("bank_reference"), F.col(f"e.{desc}").alias("bank_description"),
                        amount.alias("amount"), when.alias("transaction_date"))


def statement_decode_exim(payloads: DataFrame) -> DataFrame:
    """EXIM pages: ``data.currentHistoryList[]``, times ``yyyyMMddHHmmss`` (UTC)."""
    schema = (f"success boolean, message string, data struct<currentHistoryList: array<struct<"
              f"{_struct(['tranRef', 'tranDesc', 'amount', 'tranTimeNoFormat'])}>>>")
    pages = _pages(payloads, "exim").where(F.from_json("body", schema)["success"] == F.lit(True))
    return _statement_lines(pages, schema, "data.currentHistoryList", "tranRef", "tranDesc",
                            _amount(F.col("e.amount")), _ts(F.col("e.tranTimeNoFormat"), "yyyyMMddHHmmss"))


def statement_decode_acb(payloads: DataFrame) -> DataFrame:
    """ACB pages: ``transactions[]``, amounts with thousands commas, day-first times."""
    schema = (f"success boolean, message string, transactions array<struct<"
              f"{_struct(['Reference', 'Description', 'Amount', 'TransactionDateFull'])}>>")
    pages = _pages(payloads, "acb").where(F.from_json("body", schema)["success"] == F.lit(True))
    return _statement_lines(pages, schema, "transactions", "Reference", "Description",
                            _amount(F.col("e.Amount"), ","), _ts(F.col("e.TransactionDateFull"), "d/M/yyyy HH:mm:ss"))


def statement_decode_vtb(payloads: DataFrame) -> DataFrame:
    """VTB pages: ``data.transactions[]``, day-first times with dashes."""
    schema = (f"success boolean, message string, data struct<transactions: array<struct<"
              f"{_struct(['trxId', 'remark', 'amount', 'processDate'])}>>>")
    pages = _pages(payloads, "vtb").where(F.from_json("body", schema)["success"] == F.lit(True))
    return _statement_lines(pages, schema, "data.transactions", "trxId", "remark",
                            _amount(F.col("e.amount")), _ts(F.col("e.processDate"), "d-M-yyyy HH:mm:ss"))


def statement_decode_vcb(payloads: DataFrame) -> DataFrame:
    """VCB pages: ``data[]`` incoming elements only; signed amounts, epoch-second times.
    Positions count every element, withdrawals included."""
    schema = f"error string, data array<struct<{_struct(['type', 'referenceNumber', 'memo', 'money', 'createdAt'])}>>"
    pages = _pages(payloads, "vcb")
    return _statement_lines(pages, schema, "data", "referenceNumber", "memo",
                            _amount(F.col("e.money"), ",+"),
                            F.timestamp_seconds(F.col("e.createdAt").try_cast("bigint")),
                            keep=F.col("e.type") == F.lit("deposit"))


STATEMENT_DECODERS = {"exim": statement_decode_exim, "acb": statement_decode_acb,
                      "vtb": statement_decode_vtb, "vcb": statement_decode_vcb}


def statement_lines(payloads: DataFrame) -> DataFrame:
    """Lines of all four banks, tagged by ``source``."""
    out = None
    for source, decode in STATEMENT_DECODERS.items():
        part = decode(payloads).withColumn("source", F.lit(source))
        out = part if out is None else out.unionByName(part)
    return out


# --- wager pages -------------------------------------------------------------------------

JSON_WAGER_FIELDS = ["betId", "parentBetId", "playerName", "currency", "gameId", "platform", "betType",
                     "transactionType", "betAmount", "winAmount", "jackpotRtpContributionAmount",
                     "jackpotWinAmount", "balanceBefore", "balanceAfter", "rowVersion", "betTime"]
JSON_WAGER_SCHEMA = f"data array<struct<{_struct(JSON_WAGER_FIELDS)}>>, error string"


def json_feed_pages(payloads: DataFrame) -> DataFrame:
    """Successful slot wager pages: status 200, valid JSON, no error."""
    return (_pages(payloads, "pgsoft_json")
            .withColumn("j", F.from_json("body", JSON_WAGER_SCHEMA))
            .where(F.col("j.error").isNull()))


def json_feed_decode(payloads: DataFrame) -> DataFrame:
    """One typed wager per element of ``data[]``; ``betTime`` is epoch milliseconds."""
    pages = json_feed_pages(payloads)
    e = F.col("e")
    return (pages.select("payload_id", "fetched_at", F.posexplode("j.data").alias("position", "e"))
            .select("payload_id", "fetched_at", F.col("position").cast("int").alias("position"),
                    e.betId.try_cast("bigint").alias("bet_id"),
                    e.parentBetId.try_cast("bigint").alias("parent_bet_id"),
                    e.playerName.alias("player_name"), e.currency.alias("currency"),
                    e.gameId.try_cast("int").alias("game_id"),
                    e.betAmount.try_cast(MONEY).alias("bet_amount"),
                    e.winAmount.try_cast(MONEY).alias("win_amount"),
                    e.balanceBefore.try_cast(MONEY).alias("balance_before"),
                    e.balanceAfter.try_cast(MONEY).alias("balance_after"),
                    e.rowVersion.try_cast("bigint").alias("row_version"),
                    F.timestamp_millis(e.betTime.try_cast("bigint")).alias("bet_time")))


XML_FIELDS = [("BetID", "bet_id", "bigint"), ("BetTime", "bet_time", "ts"), ("PayoutTime", "payout_time", "ts"),
              ("Username", "username", "string"), ("HostID", "host_id", "bigint"), ("Detail", "detail", "string"),
              ("GameID", "game_id", "string"), ("Round", "round", "bigint"), ("Set", "set", "bigint"),
              ("BetAmount", "bet_amount", MONEY), ("Rolling", "rolling", MONEY),
              ("ResultAmount", "result_amount", MONEY), ("Balance", "balance", MONEY),
              ("GameType", "game_type", "string"), ("BetType", "bet_type", "int"),
              ("BetSource", "bet_source", "bigint"), ("TransactionID", "transaction_id", "bigint"),
              ("GameResult", "game_result", "string"), ("State", "state", "boolean")]
XML_SCHEMA = (f"ErrorMsgId string, ErrorMsg string, BetDetailList struct<BetDetail: array<struct<"
              f"{_struct([f for f, _, _ in XML_FIELDS])}>>>, _corrupt_record string")


def parse_xml(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("x", F.from_xml("body", XML_SCHEMA, {"ignoreSurroundingSpaces": "false"}))


def xml_feed_pages(payloads: DataFrame) -> DataFrame:
    """Successful XML wager pages: status 200, well-formed, ``ErrorMsgId`` 0."""
    return (parse_xml(payloads.where((F.col("source") == "simpleplay_xml") & (F.col("http_status") == 200)))
            .where(F.col("x._corrupt_record").isNull() & (F.trim(F.col("x.ErrorMsgId")) == "0")))


def _xml_value(text: Column, kind: str) -> Column:
    if kind == "ts":
        return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    if kind == "string":
        return text
    if kind == "boolean":
        return F.when(F.lower(F.trim(text)) == "true", True).when(F.lower(F.trim(text)) == "false", False)
    return text.try_cast(kind)


def xml_feed_decode(payloads: DataFrame) -> DataFrame:
    """One typed wager per ``BetDetail`` element, entities decoded, absent elements NULL."""
    pages = xml_feed_pages(payloads)
    rows = pages.select("payload_id", "fetched_at",
                        F.posexplode("x.BetDetailList.BetDetail").alias("position", "e"))
    return rows.select("payload_id", "fetched_at", F.col("position").cast("int").alias("position"),
                       *[_xml_value(F.col(f"e.{src}"), kind).alias(dst) for src, dst, kind in XML_FIELDS])


# --- failed calls -----------------------------------------------------------------------

def feed_error_rows(payloads: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per failed call with its reason; the first applicable rule wins:
    bad HTTP status, unparseable body, then a rejection reported in the body."""
    src = F.col("source")
    j = F.from_json("body", "success boolean, message string, error string")
    x = F.from_xml("body", "ErrorMsgId string, ErrorMsg string, _corrupt_record string")
    is_xml = src == "simpleplay_xml"
    malformed = F.when(is_xml, x["_corrupt_record"].isNotNull() | x["ErrorMsgId"].isNull()) \
        .otherwise(~valid_json(F.col("body")))
    bank_reject = src.isin("exim", "acb", "vtb") & (j["success"] == F.lit(False))
    vcb_reject = (src == "vcb") & j["error"].isNotNull()
    wager_reject = (src == "pgsoft_json") & j["error"].isNotNull()
    xml_reject = is_xml & (F.trim(x["ErrorMsgId"]) != "0")
    err_text = F.coalesce(F.get_json_object(j["error"], "$.message"), j["error"])
    vcb_text = F.coalesce(F.when(F.try_parse_json(j["error"]).isNotNull(),
                                 F.get_json_object(j["error"], "$.message")), j["error"])
    reason = (F.when(F.col("http_status") != 200, "http")
              .when(malformed, "malformed")
              .when(bank_reject | vcb_reject | wager_reject | xml_reject, "rejected"))
    message = (F.when(F.col("http_status") != 200, F.lit(None))
               .when(malformed, F.lit(None))
               .when(bank_reject, j["message"])
               .when(vcb_reject, vcb_text)
               .when(wager_reject, err_text)
               .when(xml_reject, x["ErrorMsg"]))
    failed = payloads.select("payload_id", "source", "bank_account_id", "http_status",
                             reason.alias("reason"), message.cast("string").alias("message")) \
        .where(F.col("reason").isNotNull())
    providers = accounts.select(F.col("id").alias("bank_account_id"), "provider")
    return failed.join(providers, "bank_account_id", "left").select(
        "payload_id", "source", "bank_account_id", "provider", "http_status", "reason", "message")
