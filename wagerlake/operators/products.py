"""The wager products and their two rule sets, as data.

Every vendor table is normalised to one shared schema
``(product, profile, bet_id, bet_time, login_name, currency, stake, win_loss)``.
Each product carries two rule sets that differ and are both kept: the
``commission`` profile gives stake and the player's win/loss with the
member's currency; the ``reward`` profile gives the eligible stake only,
with the currency of the wager row or of the member.

Rules are Spark SQL expressions over the vendor table, so a product is
one ``select``; products that share a table are produced in one scan.
A user adds a product by registering one more ``ProductSpec``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.functions.currency import canonical_currency
from wagerlake.functions.odds import odds_qualify, style_code
from wagerlake.operators.dedupe import wager_set, wager_set_in_window

MONEY = "decimal(20,6)"
PROFILES = ("commission", "reward")
SHARED_COLUMNS = ["product", "profile", "bet_id", "bet_time", "login_name", "currency", "stake", "win_loss"]


@dataclass(frozen=True)
class ProductSpec:
    """One product: its table, key columns and the SQL rules of both profiles.

    ``commission_win_loss`` and ``reward_stake`` may refer to the computed
    commission stake as ``_stake``. ``odds`` names the (style, odds)
    columns whose eligibility is available to the rules as ``_odds_ok``.
    """

    name: str
    table: str
    bet_id: str
    bet_time: str
    login: str
    commission_stake: str
    commission_win_loss: str
    reward_stake: str
    reward_currency: str = "member"  # "member" or "row"
    row_currency: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    where: str | None = None
    odds: tuple[str, str] | None = None
    prototype_stake: str | None = None
    source: Callable | None = None  # tables -> DataFrame, when the table needs preparing


# --- rule snippets shared by the sports products -------------------------------------

def _gate(amount: str) -> str:
    """Stake passes when odds qualify, the ticket is settled and the amount is not 0."""
    return (f"coalesce(_odds_ok AND ticket_status NOT IN ('waiting', 'running') "
            f"AND {amount} <> 0, false)")


SABA_GATE = _gate("winlost_amount")
CASHOUT_AMOUNT = "(winlost_amount + _cashout_buyback + _cashout_winlost)"


def _pgsoft_source(tables) -> DataFrame:
    return wager_set(tables.get("pgsoft_wager")).where(F.col("player_name").isNotNull())


def limited_to(registry: Mapping[str, ProductSpec], lo, hi, kind: str, cutoff_hour: int = 16) -> dict[str, ProductSpec]:
    """The registry with slot wagers read for business days ``[lo, hi)`` only, before their versions are compared."""

    def slots(tables) -> DataFrame:
        wagers = wager_set_in_window(tables.get("pgsoft_wager"), lo, hi, kind, cutoff_hour=cutoff_hour)
        return wagers.where(F.col("player_name").isNotNull())

    return {name: replace(spec, source=slots) if spec.source is _pgsoft_source else spec
            for name, spec in registry.items()}


def saba_source(wagers: DataFrame, cashout: DataFrame | None = None) -> DataFrame:
    """Sports tickets with their cash-out amounts (0 when there is no cash-out).

    With a cash-out table, each ticket is repeated for each of its cash-outs,
    and rows that are equal in all columns count once.
    """
    if cashout is None:
        return wagers.withColumns({"_cashout_buyback": F.lit(0).cast(MONEY),
                                   "_cashout_winlost": F.lit(0).cast(MONEY)})
    amounts = cashout.select("trans_id", F.col("buyback_amount").alias("_cashout_buyback"),
                             F.col("winlost_amount").alias("_cashout_winlost"))
    return (wagers.join(amounts, "trans_id", "left").distinct()
            .withColumns({"_cashout_buyback": F.coalesce("_cashout_buyback", F.lit(0)).cast(MONEY),
                          "_cashout_winlost": F.coalesce("_cashout_winlost", F.lit(0)).cast(MONEY)}))


def _digitain_source(tables) -> DataFrame:
    orders = tables.get("digitain_order_wager")
    bets = tables.get("digitain_order_bet_wager")
    stakes = tables.get("digitain_order_bet_stake_wager")
    users = tables.get("digitain_user").select(F.col("id").alias("partner_client_id"), "login_name")
    return (orders.join(bets, "order_number").join(stakes, "order_number")
            .join(users, "partner_client_id"))


_SABA_KEYS = dict(bet_id="trans_id", bet_time="transaction_time", login="vendor_member_id",
                  odds=("odds_type", "odds"), prototype_stake="stake")
_AG = dict(table="asiagaming_wager", bet_id="bill_no", bet_time="bet_time", login="player_name",
           reward_currency="row", row_currency="currency", aliases={"CNY": "RMB"})
_EBET_RULES = dict(commission_stake="valid_bet",
                   commission_win_loss="CASE WHEN valid_bet <> 0 THEN payout - bet ELSE 0 END",
                   reward_stake="_stake")

PRODUCTS: dict[str, ProductSpec] = {p.name: p for p in [
    ProductSpec("allbet", "allbet_wager", "bet_num", "bet_time", "login_name",
                commission_stake="valid_amount", commission_win_loss="win_or_loss_amount",
                reward_stake="_stake", reward_currency="row", row_currency="currency",
                aliases={"CNY": "RMB", "VND2": "VND"}, prototype_stake="valid_amount"),
    ProductSpec("asiagaming", **_AG,
                where="flag = 1 AND game_type_code = 'AGIN' AND platform_type <> 'YOPLAY'",
                commission_stake="valid_bet_amount", commission_win_loss="net_amount",
                reward_stake="_stake", prototype_stake="valid_bet_amount"),
    ProductSpec("agslot", **_AG,
                where="flag = 1 AND game_type_code = 'SLOT' AND platform_type IN ('AGIN', 'XIN')",
                commission_stake="CASE WHEN net_amount <> 0 THEN bet_amount ELSE 0 END",
                commission_win_loss="net_amount", reward_stake="_stake",
                prototype_stake="valid_bet_amount"),
    ProductSpec("agyoplay", **_AG,
                where="flag = 1 AND game_type_code = 'AGIN' AND platform_type = 'YOPLAY'",
                commission_stake="CASE WHEN net_amount <> 0 THEN bet_amount ELSE 0 END",
                commission_win_loss="net_amount", reward_stake="_stake",
                prototype_stake="valid_bet_amount"),
    ProductSpec("sagaming", "sagaming_wager", "bet_id", "bet_time", "username",
                commission_stake="rolling",
                commission_win_loss="CASE WHEN rolling <> 0 THEN result_amount ELSE 0 END",
                reward_stake="_stake", prototype_stake="bet_amount"),
    # The commission rules of simpleplay and evolution select no stake.
    ProductSpec("simpleplay", "simpleplay_wager", "bet_id", "bet_time", "username",
                where="game_type = 'slot'",
                commission_stake="CAST(NULL AS DECIMAL(20,6))", commission_win_loss="result_amount",
                reward_stake="CASE WHEN NOT (result_amount <=> 0) THEN bet_amount ELSE 0 END",
                prototype_stake="bet_amount"),
    ProductSpec("simpleplayfisher", "simpleplay_wager", "bet_id", "bet_time", "username",
                where="game_type <> 'slot'",
                commission_stake="CASE WHEN NOT (result_amount <=> 0) THEN bet_amount ELSE 0 END",
                commission_win_loss="result_amount", reward_stake="_stake",
                prototype_stake="bet_amount"),
    ProductSpec("pgsoft", "pgsoft_wager", "bet_id", "bet_time", "player_name",
                commission_stake=("CASE WHEN (CASE WHEN win_amount >= 0 THEN win_amount - bet_amount "
                                  "ELSE 0 END) <> 0 THEN bet_amount ELSE 0 END"),
                commission_win_loss="CASE WHEN win_amount >= 0 THEN win_amount - bet_amount ELSE 0 END",
                reward_stake="CASE WHEN win_amount >= 0 THEN bet_amount ELSE 0 END",
                reward_currency="row", row_currency="currency", aliases={"CNY": "RMB"},
                prototype_stake="bet_amount", source=_pgsoft_source),
    ProductSpec("ebet", "ebet_wager", "bet_history_id", "create_time", "user_name",
                prototype_stake="valid_bet", **_EBET_RULES),
    ProductSpec("bti", "bti_wager", "purchase_id", "creation_date", "username",
                where="bet_status NOT IN ('Canceled', 'Open')",
                odds=("odds_style_of_user", "odds_in_user_style"),
                commission_stake=("CASE WHEN _odds_ok THEN CASE WHEN bet_status = 'Cashout' "
                                  "THEN total_stake - `return` ELSE valid_stake END END"),
                commission_win_loss=("CASE WHEN _stake > 0 THEN CASE WHEN bet_status = 'Cashout' "
                                     "THEN total_stake - `return` ELSE pl END ELSE 0 END"),
                reward_stake="_stake", reward_currency="row", row_currency="currency",
                prototype_stake="valid_stake"),
    ProductSpec("sabacv", "sabacv_wager", **_SABA_KEYS,
                commission_stake=f"CASE WHEN {SABA_GATE} THEN stake END",
                commission_win_loss="CASE WHEN _stake > 0 THEN winlost_amount ELSE 0 END",
                reward_stake="_stake"),
    ProductSpec("saba", "saba_wager", **_SABA_KEYS,
                commission_stake=f"CASE WHEN {_gate(CASHOUT_AMOUNT)} THEN stake END",
                commission_win_loss=CASHOUT_AMOUNT, reward_stake="_stake"),
    ProductSpec("sabanumbergames", "saba_number", **_SABA_KEYS,
                commission_stake=f"CASE WHEN {SABA_GATE} THEN stake END",
                commission_win_loss=("CASE WHEN ticket_status IN ('waiting', 'running') THEN 0 "
                                     "ELSE winlost_amount END"),
                reward_stake=("CASE WHEN winlost_amount <> 0 AND ticket_status <> 'waiting' "
                              "THEN stake ELSE 0 END")),
    ProductSpec("sabavirtualsport", "saba_virtual", **_SABA_KEYS,
                commission_stake=f"CASE WHEN {SABA_GATE} THEN stake END",
                commission_win_loss="winlost_amount", reward_stake="_stake"),
    ProductSpec("tfgaming", "tfgaming_wager", "bet_history_id", "date_created", "member_code",
                where="result_status <> 'CANCELLED'", odds=("member_odds_style", "member_odds"),
                commission_stake="CASE WHEN _odds_ok AND settlement_status = 'settled' THEN amount END",
                commission_win_loss="CASE WHEN _stake > 0 THEN earnings ELSE 0 END",
                reward_stake="_stake", reward_currency="row", row_currency="currency",
                prototype_stake="amount"),
    ProductSpec("evolution", "evolution_wager", "transaction_id", "placed_on", "player_id",
                commission_stake="CAST(NULL AS DECIMAL(20,6))",
                commission_win_loss="CASE WHEN status = 'Resolved' THEN payout - stake ELSE 0 END",
                reward_stake="CASE WHEN stake <> payout THEN stake ELSE 0 END",
                reward_currency="row", row_currency="currency",
                aliases={"CNY": "RMB", "VN2": "VND"}, prototype_stake="stake"),
    ProductSpec("genesis", "genesis_wager", "bet_history_id", "create_time", "user_name",
                prototype_stake="bet", **_EBET_RULES),
    ProductSpec("weworld", "weworld_wager", "bet_id", "bet_datetime", "player_id",
                commission_stake="valid_bet_amount", commission_win_loss="winloss_amount",
                reward_stake="_stake", prototype_stake="valid_bet_amount"),
    ProductSpec("digitain", "digitain_order_wager", "order_number", "fill_date", "login_name",
                where="payout_fill_date IS NOT NULL AND stake_status NOT IN (4, 7, 8)",
                commission_stake=("CASE WHEN bet_factor >= 0.65 OR bet_factor BETWEEN -1.54 AND -0.1 "
                                  "OR argument2 > 1 THEN CASE WHEN is_cash_out THEN 0 ELSE amount END END"),
                commission_win_loss="CASE WHEN _stake > 0 THEN win_amount - amount ELSE 0 END",
                reward_stake="_stake", reward_currency="row", row_currency="currency",
                prototype_stake="amount", source=_digitain_source),
]}

SABA_FAMILY = ("saba", "sabacv", "sabanumbergames", "sabavirtualsport")


def custom_product(registry: Mapping[str, ProductSpec], spec: ProductSpec) -> dict[str, ProductSpec]:
    """A new registry with ``spec`` added; every downstream job uses it unchanged."""
    if spec.name in registry:
        raise ValueError(f"product {spec.name!r} is already registered")
    if spec.reward_currency not in ("member", "row"):
        raise ValueError("reward_currency must be 'member' or 'row'")
    return {**registry, spec.name: spec}


def on_table(spec: ProductSpec, table: str) -> ProductSpec:
    """The same rules read from another table name."""
    return replace(spec, table=table)


# --- normalisation --------------------------------------------------------------------

def product_source(spec: ProductSpec, tables) -> DataFrame:
    """The vendor rows a product reads, before its rules."""
    if spec.source is not None:
        return spec.source(tables)
    df = tables.get(spec.table)
    if spec.name in SABA_FAMILY:
        return saba_source(df)
    return df


def _rule_struct(spec: ProductSpec) -> F.Column:
    stake = F.expr(spec.commission_stake).cast(MONEY)
    cur = (canonical_currency(F.col(spec.row_currency), dict(spec.aliases))
           if spec.row_currency else F.lit(None).cast("string"))
    keep = F.expr(spec.where) if spec.where else F.lit(True)
    return F.struct(
        F.lit(spec.name).alias("product"),
        keep.alias("_keep"),
        cur.alias("row_currency"),
        stake.alias("commission_stake"),
        F.expr(spec.prototype_stake).cast(MONEY).alias("prototype_stake")
        if spec.prototype_stake else F.lit(None).cast(MONEY).alias("prototype_stake"),
    )


def product_rows(specs: Iterable[ProductSpec], df: DataFrame) -> DataFrame:
    """Rule results of several products that read the same rows, in one scan.

    Columns: product, bet_id, bet_time, login_name, row_currency,
    commission_stake, commission_win_loss, reward_stake, prototype_stake.
    """
    specs = list(specs)
    first = specs[0]
    odds_cols = {s.odds for s in specs if s.odds}
    if len(odds_cols) > 1:
        raise ValueError("products read in one scan must share their odds columns")
    if odds_cols:
        style, odds = odds_cols.pop()
        df = df.withColumn("_odds_ok", odds_qualify(style_code(F.col(style)), F.col(odds)))
    # Stakes first, so that win/loss and reward rules can refer to them as _stake.
    staged = df.withColumn("_rules", F.array(*[_rule_struct(s) for s in specs]))
    exploded = staged.select("*", F.posexplode("_rules").alias("_spec", "_r")).where("_r._keep")
    wl = F.lit(None).cast(MONEY)
    rs = F.lit(None).cast(MONEY)
    for i, s in enumerate(specs):
        wl = F.when(F.col("_spec") == i, F.expr(s.commission_win_loss)).otherwise(wl)
        rs = F.when(F.col("_spec") == i, F.expr(s.reward_stake)).otherwise(rs)
    return (exploded.withColumn("_stake", F.col("_r.commission_stake"))
            .select(
                F.col("_r.product").alias("product"),
                F.col(first.bet_id).cast("string").alias("bet_id"),
                F.col(first.bet_time).alias("bet_time"),
                F.col(first.login).cast("string").alias("login_name"),
                F.col("_r.row_currency").alias("row_currency"),
                F.col("_stake").alias("commission_stake"),
                wl.cast(MONEY).alias("commission_win_loss"),
                rs.cast(MONEY).alias("reward_stake"),
                F.col("_r.prototype_stake").alias("prototype_stake"),
            ))


def rows_for(names: Iterable[str], tables, registry: Mapping[str, ProductSpec] = PRODUCTS,
             table_override: Mapping[str, str] | None = None) -> DataFrame:
    """Rule results of the named products; products on one table share a scan."""
    groups: dict[tuple, list[ProductSpec]] = {}
    for n in names:
        spec = registry[n]
        if table_override and n in table_override:
            spec = on_table(spec, table_override[n])
        key = (spec.table, spec.source, spec.bet_id, spec.odds)
        groups.setdefault(key, []).append(spec)
    frames = [product_rows(specs, product_source(specs[0], tables)) for specs in groups.values()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def members_by_login(members: DataFrame) -> DataFrame:
    """One row per login with the list of its member rows (logins may repeat)."""
    return (members.where(F.col("login_name").isNotNull())
            .groupBy("login_name")
            .agg(F.collect_list(F.struct(
                F.col("id").alias("member_id"), "affiliate_id", "currency")).alias("_members")))


_MEMBER_LIST = "array<struct<member_id:bigint,affiliate_id:bigint,currency:string>>"


def shared_schema(rows: DataFrame, members: DataFrame, registry: Mapping[str, ProductSpec] = PRODUCTS,
                  profiles: Iterable[str] = PROFILES) -> DataFrame:
    """Rule results in the shared wager schema, one row per profile.

    Commission rows take the currency of every member row with the exact
    login, so unknown logins and null member currencies drop. Reward rows
    take the row's currency or the member's, as the product says. One
    left join serves both profiles.
    """
    profiles = tuple(profiles)
    rows = rows.where(F.col("login_name").isNotNull())
    joined = rows.join(members_by_login(members), "login_name", "left")
    matches = F.filter(F.coalesce(F.col("_members"), F.array().cast(_MEMBER_LIST)),
                       lambda m: m["currency"].isNotNull())
    row_currency_products = [n for n, s in registry.items() if s.reward_currency == "row"]

    def out(profile: str, currency, stake, win_loss):
        return F.struct(F.lit(profile).alias("profile"), currency.cast("string").alias("currency"),
                        stake.cast(MONEY).alias("stake"), win_loss.cast(MONEY).alias("win_loss"))

    parts = []
    if "commission" in profiles:
        parts.append(F.transform(matches, lambda m: out(
            "commission", m["currency"], F.col("commission_stake"), F.col("commission_win_loss"))))
    if "reward" in profiles:
        from_row = F.array(out("reward", F.col("row_currency"), F.col("reward_stake"), F.lit(None)))
        from_member = F.transform(matches, lambda m: out(
            "reward", m["currency"], F.col("reward_stake"), F.lit(None)))
        parts.append(F.when(F.col("product").isin(*row_currency_products), from_row)
                     .otherwise(from_member))
    arr = parts[0] if len(parts) == 1 else F.concat(*parts)
    return (joined.select("product", "bet_id", "bet_time", "login_name", F.inline(arr))
            .select(*SHARED_COLUMNS))


def wagers_of(names: Iterable[str], tables, members: DataFrame | None = None,
              registry: Mapping[str, ProductSpec] = PRODUCTS,
              table_override: Mapping[str, str] | None = None,
              profiles: Iterable[str] = PROFILES) -> DataFrame:
    """Normalised wagers of the named products, both profiles, tagged by product."""
    members = tables.get("members") if members is None else members
    rows = rows_for(names, tables, registry, table_override)
    return shared_schema(rows, members, registry, profiles)


def product_union(frames: Iterable[DataFrame]) -> DataFrame:
    """Stacks normalised product frames by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
