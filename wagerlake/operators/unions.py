"""Stacking sources of different shape into one schema.

A source is a DataFrame plus a mapping from each target column to a column
expression over it: a renamed flat column, a struct path, an array item or
a piece of a split string. Every source is projected onto the same target
columns, given a composite id and stacked with ``unionByName``; the stack
is a narrow plan (no shuffle), each source keeping its own partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(20,6)"

# Columns of a payment movement: a deposit request or a bank statement line.
MOVEMENT_COLUMNS = {"source": "string", "dataset_id": "string", "bank_account_id": "bigint",
                    "amount": MONEY, "description": "string", "happened_at": "timestamp", "currency": "string"}

# Flat CSV columns of the deposit export and the nested JSON of an EXIM statement page.
DEPOSIT_CSV_SCHEMA = ("id bigint, transaction_id string, member_id bigint, bank_account_id bigint, "
                      "payment_method_code string, ref_code string, status int, currency string, "
                      "net_amount decimal(20,6), gross_amount decimal(20,6), created_at timestamp, "
                      "update_at timestamp")
EXIM_PAGE_SCHEMA = ("payload_id bigint, bank_id bigint, bank_account_id bigint, page struct<success: boolean, "
                    "message: string, data: struct<currentHistoryList: array<struct<tranRef: string, "
                    "tranDesc: string, amount: string, tranTimeNoFormat: string>>>>")


def aligned(df: DataFrame, mapping: Mapping[str, Column], schema: Mapping[str, str]) -> DataFrame:
    """``df`` projected onto the target columns; a column the mapping lacks is null."""
    return df.select(*[(mapping[c] if c in mapping else F.lit(None)).cast(t).alias(c) for c, t in schema.items()])


def composite_id(parts: Sequence[str]) -> Column:
    """``part1_part2_...``; a null part is written as an empty piece."""
    return F.concat_ws("_", *[F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts])


def mixed_source_union(sources: Sequence[tuple[DataFrame, Mapping[str, Column]]], schema: Mapping[str, str],
                       id_parts: Sequence[str], id_col: str = "id") -> DataFrame:
    """Every source aligned to ``schema``, with ``id_col`` built from ``id_parts``, stacked."""
    frames = [aligned(df, mapping, schema) for df, mapping in sources]
    stacked = reduce(lambda a, b: a.unionByName(b), frames)
    return stacked.select(composite_id(id_parts).alias(id_col), *schema.keys())


def deposit_movements(deposits: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Flat deposit rows: columns renamed onto the movement schema."""
    return deposits, {"source": F.lit("deposit"), "dataset_id": F.col("id"),
                      "bank_account_id": F.col("bank_account_id"), "amount": F.col("net_amount"),
                      "description": F.col("ref_code"), "happened_at": F.col("created_at"),
                      "currency": F.col("currency")}


def exim_movements(pages: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Nested EXIM pages: one movement per element of ``page.data.currentHistoryList``
    of a successful page, read by struct path. Statement lines carry no currency."""
    items = (pages.where(F.col("page.success") == F.lit(True))
             .select("bank_account_id", F.explode("page.data.currentHistoryList").alias("e")))
    return items, {"source": F.lit("exim"), "dataset_id": F.col("e.tranRef"),
                   "bank_account_id": F.col("bank_account_id"), "amount": F.col("e.amount").try_cast(MONEY),
                   "description": F.col("e.tranDesc"),
                   "happened_at": F.try_to_timestamp(F.col("e.tranTimeNoFormat"), F.lit("yyyyMMddHHmmss"))}


def payment_movements(deposits: DataFrame, exim_pages: DataFrame) -> DataFrame:
    """Deposits and EXIM statement lines in one movement table, id ``source_account_datasetid``."""
    return mixed_source_union([deposit_movements(deposits), exim_movements(exim_pages)], MOVEMENT_COLUMNS,
                              ["source", "bank_account_id", "dataset_id"])
