"""Exact duplicates by sorting texts: equal texts end up next to each other.

Texts are compared after every run of white space has become one space; a
null text counts as empty. Spark samples splitters of the sort key (the first
characters of the normalised text and a hash of all of it) and deals the rows
into ranges; each range is sorted on disk if need be, and a window compares
whole neighbouring texts.

A text with so many copies that one range would be much larger than the rest
takes another way: its copies are counted where they are read, so only one row
per text and task is shuffled.

Defined results: of equal texts the row with the smallest id stays, null ids
last; of repeated rows with that id, exactly one stays. An empty table gives an
empty result. Other columns play no part and are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A text is hot when its copies number more than this share of all rows, and
#: more than the given number; so there are at most 10,000 hot texts.
HOT_SHARE, HOT_ROWS = 1e-4, 1000


def one_spaced(text: Column) -> Column:
    """The text with every run of space, tab, line feed, vertical tab, form feed and return as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]+[\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _keyed(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """id, text (normalised), the sort key ``start`` and ``hash``, and what else is asked for."""
    text = one_spaced(F.col(text_col))
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"), *more)
            .withColumns({"start": F.substring("text", 1, 32), "hash": F.xxhash64("text")}))


def _hot(keyed: DataFrame, share: float, rows: int) -> Column:
    """Whether a row's text is hot. The list of hashes has at most ``1 / share`` entries."""
    least = max(rows, int(keyed.count() * share))
    found = keyed.groupBy("hash").count().where(F.col("count") > least).select("hash").collect()
    return F.col("hash").isin([r["hash"] for r in found]) if found else F.lit(False)


def _neighbours(keyed: DataFrame) -> tuple[DataFrame, Window]:
    """The rows in content order, and the window of equal texts in it, smallest id first."""
    return (keyed.repartitionByRange("start", "hash"),
            Window.partitionBy("start", "hash", "text").orderBy(F.col("id").asc_nulls_last()))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                hot_share: float = HOT_SHARE, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per input row: the id, ``keep_id`` (the id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text."""
    keyed = _keyed(docs, id_col, text_col)
    hot = _hot(keyed, hot_share, hot_rows)
    sorted_rows, equal = _neighbours(keyed.where(~hot))
    out = sorted_rows.select(
        "id", F.first("id").over(equal).alias("keep_id"),
        F.count(F.lit(1)).over(equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("group_size"),
        (F.row_number().over(equal) == 1).alias("kept"), F.sha2("text", 256).alias("text_sha256"))
    copies = keyed.where(hot)
    groups = (copies.groupBy("text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = copies.groupBy("id", F.sha2("text", 256).alias("text_sha256")).agg(F.count(F.lit(1)).alias("n"))
    out = out.unionByName(
        rows.join(groups, "text_sha256").withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .select("id", "keep_id", "group_size",
                (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256"))
    return out.withColumnRenamed("id", id_col)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                hot_share: float = HOT_SHARE, hot_rows: int = HOT_ROWS) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, with all their columns."""
    keyed = _keyed(docs, id_col, text_col, F.struct("*").alias("row"))
    hot = _hot(keyed, hot_share, hot_rows)
    sorted_rows, equal = _neighbours(keyed.where(~hot))
    first = sorted_rows.withColumn("nth", F.row_number().over(equal)).where("nth = 1").select("row.*")
    smallest = F.min_by("row", F.struct(F.col("id").isNull(), F.col("id")))
    return first.unionByName(keyed.where(hot).groupBy("text").agg(smallest.alias("row")).select("row.*"))
