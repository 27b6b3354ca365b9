"""Other vendors' wagers, kept in one table with a struct column for each vendor.

``VendorTables`` serves them under the table names that the products read, so
the product rules run on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Table name to its struct column in ``vendor_wager`` and the name that the wager id has in it.
VENDOR_TABLES = {
    "allbet_wager": ("allbet", "bet_num"),
    "asiagaming_wager": ("asiagaming", "bill_no"),
    "sagaming_wager": ("sagaming", "bet_id"),
    "simpleplay_wager": ("simpleplay", "bet_id"),
    "ebet_wager": ("ebet", "bet_history_id"),
    "genesis_wager": ("genesis", "bet_history_id"),
    "bti_wager": ("bti", "purchase_id"),
    "tfgaming_wager": ("tfgaming", "bet_history_id"),
    "evolution_wager": ("evolution", "transaction_id"),
    "weworld_wager": ("weworld", "bet_id"),
    "sabacv_wager": ("sabacv", "trans_id"),
    "saba_number": ("saba_number", "trans_id"),
    "saba_virtual": ("saba_virtual", "trans_id"),
    "saba_cashout": ("saba_cashout", "trans_id"),
    "digitain_order_wager": ("digitain", "order_number"),
}


class VendorTables:
    """Tables by name: vendor tables come from ``vendor_wager``, all others from ``tables``."""

    def __init__(self, tables):
        self._tables = tables

    def get(self, name: str) -> DataFrame:
        if name not in VENDOR_TABLES:
            return self._tables.get(name)
        source, id_col = VENDOR_TABLES[name]
        return (self._tables.get("vendor_wager").where(F.col("source") == source)
                .select(F.col("wager_id").alias(id_col), f"{source}.*"))
