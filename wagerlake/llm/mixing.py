"""Mixing sources to target weights by equal blocks of words.

The mix has a given number of words. Sources share it by weight, but none
gives more than a set multiple of what it has; what is over goes to the others.
The Sainte-Laguë method turns these targets into whole numbers of blocks of
1,000 words. A source's blocks are then shared out among its shards in the same
way, to the highest quotients of 1, 3, 5, ..., so each shard has a quota before
any document is chosen. What a target leaves over is taken as part of a block,
so a source gets its target however small it is.

The documents of a shard lie in a seeded order on a circle, and its blocks
are taken one after the other from a seeded one on, so nearly all documents are taken
whole, once or more often. No task orders a whole source, and no list of
sources leaves Spark.

Defined results: a null text and one of white space have no words and are never
taken; rows without a source form a source of their own, the last one; repeated
rows are rows like others; an empty table gives an empty result. Columns of the
input with the names of the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.llm.files import staged
from wagerlake.operators.ids import consecutive_ids

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: Words of a block, and documents that one shard holds, on average at most.
BLOCK_WORDS, SHARD_ROWS = 1000, 1000


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (source, words) with ``mix_key``, their place in code point order, None last, and ``target``:
    ``share`` of all words by weight, ``most`` times a source's words at most. Weights repeat over the places.

    The words that a weight of 1 gets are raised until the targets add up; sources that are full by then stay so.
    """
    placed = consecutive_ids(sources, [F.col("source").asc_nulls_last()], 0, "mix_key")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("mix_key") % len(weights)).cast("int"))
    placed = staged(placed.withColumns({"weight": weight, "full": F.lit(float(most)) * F.col("words")}), "mix-sources")
    wanted = share * (placed.agg(F.sum("words")).first()[0] or 0)
    each = 0.0
    while True:
        is_open = F.col("weight") * each < F.col("full")
        taken, open_weight = placed.agg(F.sum(F.when(~is_open, F.col("full"))), F.sum(F.when(is_open, F.col("weight")))).first()
        raised = (wanted - (taken or 0.0)) / open_weight if open_weight else each
        if raised <= each * (1 + 1e-12):
            break
        each = raised
    return placed.withColumn("target", F.least(F.col("weight") * each, F.col("full"))).drop("weight", "full")


def whole_words(sources: DataFrame, most: float, group: int = 10_000) -> DataFrame:
    """``sources`` with ``mix_run``, their ``target`` as a whole number. Targets are added up and each sum is rounded, so
    that all together have the mix's size, however many sources there are."""
    exact = F.col("target").cast("decimal(28,6)")  # sums then don't depend on their order
    rows = sources.withColumn("group", F.floor(F.col("mix_key") / group))
    ahead = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("group").agg(F.sum(exact).alias("sum")).select("group", F.coalesce(F.sum("sum").over(ahead), F.lit(0)).alias("ahead"))
    upto = F.col("ahead") + F.sum(exact).over(Window.partitionBy("group").orderBy("mix_key"))
    run = F.least(F.round(upto) - F.round(upto - exact), F.floor(F.lit(float(most)) * F.col("words")))
    return rows.join(groups, "group").withColumn("mix_run", run.cast("long")).drop("group", "ahead")


def quotas(shards: DataFrame, most: float) -> DataFrame:
    """``shards`` (mix_key, mix_shard, mix_words, and their source's words, mix_blocks and mix_run) with ``mix_take``, the words to take.

    A source's blocks go one by one to the shard with the highest quotient of its words and 1, 3, 5, ...; only
    the seats around a shard's even share are compared, since it is sure of the ones before. What the
    source's run of words has over its blocks goes to the first shards with room.
    """
    source = Window.partitionBy("mix_key")
    even = F.floor(F.col("mix_blocks") * F.col("mix_words") / F.greatest("words", F.lit(1)))
    room = F.floor(F.lit(float(most)) * F.col("mix_words"))
    rows = shards.withColumns({"sure": F.greatest(even - 2, F.lit(0)), "last": F.least(even + 3, F.floor(room / BLOCK_WORDS))})
    seats = (rows.withColumn("left", F.col("mix_blocks") - F.sum("sure").over(source))
             .where("last > sure").withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("last")))))
    nth = F.row_number().over(source.orderBy((F.col("mix_words") / (2 * F.col("seat") - 1)).desc(), "mix_shard"))
    won = seats.withColumn("nth", nth).where("nth <= left").groupBy("mix_key", "mix_shard").agg(F.count("*").alias("won"))
    rows = rows.join(won, ["mix_key", "mix_shard"], "left").withColumn(
        "blocks", (F.col("sure") + F.coalesce("won", F.lit(0))) * BLOCK_WORDS).withColumn("room", room - F.col("blocks"))
    over = F.col("mix_run") - F.sum("blocks").over(source)
    before = F.sum("room").over(source.orderBy("mix_shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("room")
    part = F.greatest(F.lit(0), F.least(F.col("room"), over - before))
    return rows.withColumn("mix_take", F.col("blocks") + part).select("mix_key", "mix_shard", "mix_words", "mix_take")


def _words_before(point: Column, start: Column, size: Column, circle: Column) -> Column:
    """Words of a document that a run from 0 to ``point`` passes on a circle, all rounds counted."""
    within = F.least(F.greatest(point % circle - start, F.lit(0)), size)
    return F.floor(point / circle) * size + within


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, seed: int = 0,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The input's columns with ``size`` (words), ``source_size``, ``target`` (both of the source),
    ``taken`` (words the mix takes, repeats counted) and ``first_word`` (where a part begins)."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sources = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"), F.sum(size).alias("words"))
    # a target divided by the block, rounded, is what the highest quotients give when blocks have this size
    blocks = F.least(F.round(F.col("target") / BLOCK_WORDS), F.floor(F.col("mix_run") / BLOCK_WORDS)).cast("long")
    plan = whole_words(targets(sources, weights, share, most), most).withColumns(
        {"mix_blocks": blocks, "mix_shards": F.ceil(F.col("n") / SHARD_ROWS).cast("int")})
    plan = staged(plan, "mix-plan")

    of_source = plan.select(F.col("source").alias("mix_source"), "mix_key", "mix_shards", F.col("words").alias("source_size"), "target")
    rows = (docs.withColumns({"size": size, "mix_order": F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))})
            .drop("source_size", "target")
            .join(of_source, F.col(source_col).eqNullSafe(F.col("mix_source")))
            .withColumn("mix_shard", F.pmod("mix_order", "mix_shards")))
    shard = ["mix_key", "mix_shard"]
    shards = rows.groupBy(*shard).agg(F.sum("size").alias("mix_words")).join(plan.select("mix_key", "words", "mix_run", "mix_blocks"), "mix_key")
    row = Window.partitionBy(*shard).orderBy("mix_order", id_col, "size")
    start = F.sum("size").over(row.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = rows.withColumn("mix_start", start).join(staged(quotas(shards, most), "mix-quotas"), shard)

    circle = F.greatest("mix_words", F.lit(1))
    begin = BLOCK_WORDS * F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), *shard), F.greatest(F.floor(circle / BLOCK_WORDS), F.lit(1)))
    at = [F.col("mix_start"), F.col("size"), circle]
    taken = _words_before(begin + F.col("mix_take"), *at) - _words_before(begin, *at)
    inside = (begin >= F.col("mix_start")) & (begin < F.col("mix_start") + F.col("size"))
    return (placed.withColumns({"taken": taken.cast("long"), "first_word": F.when(inside, begin - F.col("mix_start")).otherwise(0)})
            .drop("mix_order", "mix_source", "mix_shards", "mix_start", "mix_words", "mix_take", *shard))


def written_out(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix itself: each document as often as it is taken whole, and once more the part that is left,
    its words joined by single spaces."""
    part = F.col("taken") % F.col("size")
    words = F.filter(F.split(F.col(text_col), SPACE), lambda w: w != "")
    after = F.slice(words, F.col("first_word").cast("int") + 1, part.cast("int"))
    around = F.slice(words, F.lit(1), F.greatest(F.lit(0), F.col("first_word") + part - F.col("size")).cast("int"))
    text = F.when(F.col("mix_copy") == F.floor(F.col("taken") / F.col("size")), F.array_join(F.concat(after, around), " "))
    copies = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("taken") / F.col("size")) - 1)
    return (mixed.where("taken > 0").withColumn("mix_copy", F.explode(copies))
            .withColumn(text_col, F.coalesce(text, F.col(text_col)))
            .drop("mix_copy", "size", "source_size", "target", "taken", "first_word"))
