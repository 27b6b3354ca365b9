"""What each vendor's rules make of single wagers: stake and win/loss for commission, stake for rewards.

The wagers are made up for the tests.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wagerlake.operators.products import PRODUCTS, product_rows

MONEY = "decimal(20,6)"
AG = f"flag int, game_type_code string, platform_type string, bet_amount {MONEY}, valid_bet_amount {MONEY}, net_amount {MONEY}"
SA = f"game_type string, bet_amount {MONEY}, rolling {MONEY}, result_amount {MONEY}"
EBET = f"bet {MONEY}, valid_bet {MONEY}, payout {MONEY}"
AG_ROWS = [(1, "AGIN", "AGIN", 10, 8, -8), (0, "AGIN", "AGIN", 10, 8, -8), (1, "SLOT", "XIN", 10, 9, 0), (1, "SLOT", "YOPLAY", 10, 9, 5),
           (1, "AGIN", "YOPLAY", 20, 9, 5), (1, "HUNTER", "AGIN", 10, 9, 5), (1, "SLOT", "AGIN", 30, 9, None), (1, "SLOT", "AGIN", 30, 9, 2)]
SIMPLEPLAY = [("slot", 10, 0, -10), ("slot", 10, 0, 0), ("slot", 10, 0, None), ("multiplayer", 20, 0, 5), ("multiplayer", 20, 0, 0),
              ("multiplayer", 20, 0, None), ("Slot", 30, 0, 1)]

#: Product: its columns besides the keys, wagers, and for each wager that counts its number, commission stake and
#: win/loss, and reward stake.
CASES = {
    "allbet": (f"valid_amount {MONEY}, win_or_loss_amount {MONEY}", [(10, -10), (0, 0), (None, 3)],
               [(0, 10, -10, 10), (1, 0, 0, 0), (2, None, 3, None)]),
    "asiagaming": (AG, AG_ROWS, [(0, 8, -8, 8)]),
    "agslot": (AG, AG_ROWS, [(2, 0, 0, 0), (6, 0, None, 0), (7, 30, 2, 30)]),
    "agyoplay": (AG, AG_ROWS, [(4, 20, 5, 20)]),
    "sagaming": (SA, [("bac", 10, 9, -10), ("bac", 10, 0, 4)], [(0, 9, -10, 9), (1, 0, 0, 0)]),
    "simpleplay": (SA, SIMPLEPLAY, [(0, None, -10, 10), (1, None, 0, 0), (2, None, None, 10)]),
    "simpleplayfisher": (SA, SIMPLEPLAY, [(3, 20, 5, 20), (4, 0, 0, 0), (5, 20, None, 20), (6, 30, 1, 30)]),
    "ebet": (EBET, [(10, 8, 25), (10, 0, 10)], [(0, 8, 15, 8), (1, 0, 0, 0)]),
    "genesis": (EBET, [(10, 8, 0), (10, 0, 3)], [(0, 8, -10, 8), (1, 0, 0, 0)]),
    "bti": (f"bet_status string, odds_style_of_user string, odds_in_user_style decimal(12,6), total_stake {MONEY}, valid_stake {MONEY}, "
            f"`return` {MONEY}, pl {MONEY}",
            [("Won", "European", 2, 10, 9, 20, 10), ("Won", "European", 1, 10, 9, 20, 10), ("Cashout", "European", 2, 10, 9, 4, -6),
             ("Canceled", "European", 2, 10, 9, 4, -6), ("Open", "European", 2, 10, 9, 0, 0)],
            [(0, 9, 10, 9), (1, None, 0, None), (2, 6, 6, 6)]),
    "tfgaming": (f"result_status string, settlement_status string, member_odds_style string, member_odds decimal(12,6), amount {MONEY}, "
                 f"earnings {MONEY}",
                 [("WIN", "settled", "euro", 2, 10, 10), ("WIN", "confirmed", "euro", 2, 10, 10), ("WIN", "settled", "euro", 1, 10, 1),
                  ("CANCELLED", "settled", "euro", 2, 10, 0)],
                 [(0, 10, 10, 10), (1, None, 0, None), (2, None, 0, None)]),
    "evolution": (f"status string, stake {MONEY}, payout {MONEY}", [("Resolved", 10, 25), ("Cancelled", 10, 0), ("Resolved", 10, 10)],
                  [(0, None, 15, 10), (1, None, 0, 10), (2, None, 0, 0)]),
    "weworld": (f"bet_amount {MONEY}, valid_bet_amount {MONEY}, winloss_amount {MONEY}", [(10, 8, -8)], [(0, 8, -8, 8)]),
    "digitain": (f"payout_fill_date date, stake_status int, bet_factor decimal(12,6), argument2 int, is_cash_out boolean, amount {MONEY}, "
                 f"win_amount {MONEY}",
                 [("2024-01-06", 1, 2, 1, False, 10, 20), ("2024-01-06", 4, 2, 1, False, 10, 20), (None, 1, 2, 1, False, 10, 20), ("2024-01-06", 1, Decimal("0.5"), 1, False, 10, 20),
                  ("2024-01-06", 1, Decimal("0.5"), 2, False, 10, 0), ("2024-01-06", 1, 2, 1, True, 10, 20), ("2024-01-06", 1, -1, 1, False, 10, 20)],
                 [(0, 10, 10, 10), (3, None, 0, None), (4, 10, -10, 10), (5, 0, 0, 0), (6, 10, 10, 10)]),
}


@pytest.mark.parametrize("product", CASES)
def test_rules_of(spark, product):
    schema, wagers, want = CASES[product]
    spec = PRODUCTS[product]
    columns = [c.split(None, 1) for c in schema.split(", ")]
    text = spark.createDataFrame([(i, *[None if v is None else str(v) for v in w]) for i, w in enumerate(wagers)],
                                 "i int, " + ", ".join(f"{name} string" for name, _ in columns))
    rows = text.select(F.col("i").alias(spec.bet_id), F.lit("2024-01-05").cast("timestamp").alias(spec.bet_time),
                       F.lit("amy").alias(spec.login), F.lit("THB").alias("currency"),
                       *[F.col(name).cast(kind).alias(name.strip("`")) for name, kind in columns])
    found = product_rows([spec], rows).select("bet_id", "commission_stake", "commission_win_loss", "reward_stake").collect()
    assert sorted((int(r[0]), *r[1:]) for r in found) == want
