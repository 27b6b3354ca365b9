"""The Parquet wager lake and the keyed wager store's lookup copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlake.functions.days import ts_literal
from wagerlake.functions.keys import JSON_ID_WIDTH, bet_id_range, year_month
from wagerlake.operators.dedupe import dedupe_keep_first

GRAINS = {
    "quarter": ["year", "quarter"],
    "day": ["year", "month", "day"],
}


#: Ids that a lookup hands to the scan.
FEW_IDS = 1000


def with_grain(df: DataFrame, grain: str, ts: str = "bet_time") -> DataFrame:
    t = F.col(ts)
    cols = {"year": F.year(t), "quarter": F.quarter(t), "month": F.month(t), "day": F.dayofmonth(t)}
    return df.withColumns({c: cols[c] for c in GRAINS[grain]})


def lake_append(df: DataFrame, path: str, grain: str = "quarter", ts: str = "bet_time") -> None:
    """Appends rows to the lake partitioned by year and quarter (or year, month and day)
    of ``ts`` in UTC. Appending is not idempotent: a second append doubles rows."""
    (with_grain(df, grain, ts).hint("rebalance", *GRAINS[grain])
     .write.mode("append").partitionBy(*GRAINS[grain]).parquet(path))


def lake_scan(spark: SparkSession, path: str, lo: dt.datetime, hi: dt.datetime, ts: str = "bet_time") -> DataFrame:
    """Lake rows with ``ts`` in ``[lo, hi)``, reading only the year-quarter partitions
    that can hold them; the exact bound is applied to the rows."""
    lake = spark.read.parquet(path)
    lo_q = lo.year * 4 + (lo.month - 1) // 3
    hi_last = hi - dt.timedelta(microseconds=1)
    hi_q = hi_last.year * 4 + (hi_last.month - 1) // 3
    quarter_no = F.col("year") * 4 + F.col("quarter") - 1
    return lake.where(quarter_no.between(lo_q, hi_q)) \
        .where((F.col(ts) >= ts_literal(lo)) & (F.col(ts) < ts_literal(hi)))


def write_by_id(wagers: DataFrame, path: str, id_width: int = JSON_ID_WIDTH, row_group_bytes: int = 16 * 1024 * 1024) -> None:
    """Writes wagers for lookups by id: partitioned by id range, sorted by id, with a Bloom filter of the ids in
    each row group. Ids that a row group lacks then cost nothing but its filter."""
    (wagers.withColumn("bet_id_range", bet_id_range("bet_id", id_width))
     .hint("rebalance", "bet_id_range").sortWithinPartitions("bet_id_range", "bet_id")
     .write.option("parquet.bloom.filter.enabled#bet_id", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
     .option("parquet.block.size", row_group_bytes).partitionBy("bet_id_range").parquet(path))


def write_layouts(spark: SparkSession, wagers: DataFrame, root: str, id_width: int = JSON_ID_WIDTH,
                  buckets: int = 8, player: str = "player_name", name_prefix: str | None = None) -> dict[str, str]:
    """Keeps three copies of the store for its three lookups; returns their paths or names.

    ``by_id``: partitioned by id range, sorted by id, for point lookups.
    ``by_player``: bucketed by player and sorted by time, so a player's
    history is one bucket; rows without a player are left out.
    ``by_month``: partitioned by month, sorted by time, for period scans.
    The partition column leads each sort, since the writer would otherwise sort by it again.
    """
    from wagerlake.session import fresh_name

    by_id = f"{root}/by_id"
    write_by_id(wagers, by_id, id_width)
    by_month = f"{root}/by_month"
    (wagers.withColumn("year_month", year_month(F.col("bet_time")))
     .hint("rebalance", "year_month").sortWithinPartitions("year_month", "bet_time", "bet_id")
     .write.partitionBy("year_month").parquet(by_month))
    table = fresh_name(name_prefix or "wager_by_player")
    (wagers.where(F.col(player).isNotNull())
     .write.format("parquet").option("path", f"{root}/by_player")
     .bucketBy(buckets, player).sortBy("bet_time", "bet_id").saveAsTable(table))
    return {"by_id": by_id, "by_month": by_month, "by_player": table}


def read_layouts(spark: SparkSession, layouts: dict[str, str], columns: list[str]) -> DataFrame:
    """The three copies stacked and tagged by layout."""
    parts = [spark.read.parquet(layouts["by_id"]).select(F.lit("by_id").alias("layout"), *columns),
             spark.table(layouts["by_player"]).select(F.lit("by_player").alias("layout"), *columns),
             spark.read.parquet(layouts["by_month"]).select(F.lit("by_month").alias("layout"), *columns)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def lookup_by_id(store: DataFrame, keys: DataFrame, id_width: int = JSON_ID_WIDTH) -> DataFrame:
    """Stored rows of a batch of ids.

    Up to ``FEW_IDS`` ids go into the scan's filter, which skips row groups by their Bloom filters.
    More are joined; they carry their id range, so the join on (range, id) lets
    dynamic partition pruning skip ranges the batch does not touch.
    """
    k = keys.select("bet_id").distinct().withColumn("bet_id_range", bet_id_range("bet_id", id_width))
    few = k.where(F.col("bet_id").isNotNull()).limit(FEW_IDS + 1).collect()
    if len(few) <= FEW_IDS:
        ranges, ids = {r["bet_id_range"] for r in few}, [r["bet_id"] for r in few]
        return store.where(F.col("bet_id_range").isin(*ranges) & F.col("bet_id").isin(*ids)) if few else store.where("false")
    return store.join(k, ["bet_id_range", "bet_id"], "left_semi")


def drop_incomplete(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drops rows with a null in any of ``subset``."""
    return df.na.drop(how="any", subset=subset)


def feed_conform(df: DataFrame, as_of: dt.datetime, columns: list[str]) -> DataFrame:
    """Keeps the warehouse columns and stamps the load time."""
    stamp = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return df.select(*columns, stamp.alias("create_at"), stamp.alias("update_at"))


WAREHOUSE_COLUMNS = ["bet_id", "parent_bet_id", "player_name", "currency", "bet_amount", "win_amount",
                     "row_version", "bet_time"]


def load_warehouse(spark: SparkSession, lake: DataFrame, name: str, path: str, as_of: dt.datetime) -> None:
    """Cleaned copy of the lake: complete rows only, one per bet id (highest version,
    ties to the later page), in the warehouse table ``name``."""
    clean = drop_incomplete(lake, ["bet_id", "player_name", "bet_time", "bet_amount", "win_amount"])
    latest = dedupe_keep_first(clean, ["bet_id"], [F.col("row_version").desc_nulls_last(),
                                                   F.col("fetched_at").desc(), F.col("payload_id").desc(),
                                                   F.col("position").desc()])
    storage_df = feed_conform(latest, as_of, WAREHOUSE_COLUMNS)
    storage_df.write.format("parquet").option("path", path).saveAsTable(name)
