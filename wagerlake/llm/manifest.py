"""A Merkle manifest of a dataset: proofs that a row belongs to a stored state of it.

Each row has a leaf digest. Within a group (such as a source) leaves are in
ascending id order; every run of 16 neighbours, the last one perhaps shorter,
becomes the SHA-256 of its digests joined as hex text, level by level until
one is left. These group digests, in the order of the group values, become the
root in the same way.

A block holds 256 neighbouring nodes of a tree in one row, and keeps each level
as one string of hex digests. A parent is the digest of a fixed-width substring,
and a node's siblings are the substrings at its sides. The tops of the blocks
are the nodes of the next round, so a tree of a billion leaves takes four rounds
and no task sees more than a block of it at once.

Defined results: null fields count as ``-``; a null id comes first; rows with
equal ids are ordered by their leaves, so equal rows change nothing in each
other's place. An empty table gives an empty result. Columns other than those
named play no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.llm.files import staged

#: Nodes that become one parent, levels within a block, and nodes of a block.
RUN, LEVELS = 16, 2
BLOCK = RUN ** LEVELS

#: Characters of a digest in hex.
WIDTH = 64

SIBLINGS = "array<struct<before: binary, after: binary>>"


def field(value: Column) -> Column:
    """A value as text that can't run into the next one: its length in bytes, a colon, and itself; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    """The digest of a row's values."""
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def folded(node: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings, one level after the other."""
    return F.aggregate(siblings, node, lambda h, s: F.sha2(F.concat(s["before"], h.cast("binary"), s["after"]), 256))


def sibling_text(siblings: Column) -> Column:
    """All siblings of a leaf from its own level to the root, as one binary string."""
    return F.aggregate(siblings, F.lit(b""), lambda all_, s: F.concat(all_, s["before"], s["after"]))


def _numbered(rows: DataFrame, tree: str, order: list[Column], name: str) -> DataFrame:
    """``rows``, stored, with their place ``pos`` in the ``order`` of their tree, and the tree's number of rows ``total``.

    The rows are dealt into ranges; a row's place is its place in its range and
    the number of the tree's rows in ranges before it, so no range holds a whole tree.
    """
    sorted_rows = rows.repartitionByRange(F.col(tree), *order).sortWithinPartitions(F.col(tree), *order)
    stored = staged(sorted_rows.withColumn("at", F.monotonically_increasing_id()), name)
    stored = stored.withColumn("part", F.shiftright("at", 33))
    parts = stored.groupBy(tree, "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    of_tree = Window.partitionBy(tree)
    before = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(tree, "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"),
                         F.sum("n").over(of_tree).alias("total"))
    return (stored.join(parts, [tree, "part"])
            .withColumn("pos", F.col("at") - F.col("first") + F.col("skipped")).drop("at", "part", "first", "skipped"))


def _digest(level: Column, start: Column, count: Column | int) -> Column:
    """``count`` digests of a level from the given place, counted from 0."""
    return F.substring(level, (start * WIDTH + 1).cast("int"), (F.lit(count) * WIDTH).cast("int"))


def _places(count: Column) -> Column:
    return F.sequence(F.lit(0), (count - 1).cast("int"))


def _parents(level: Column) -> Column:
    runs = F.ceil(F.octet_length(level) / (RUN * WIDTH))
    return F.array_join(F.transform(_places(runs), lambda i: F.sha2(_digest(level, i * RUN, RUN), 256)), "").cast("binary")


def _blocks(nodes: DataFrame, name: str) -> DataFrame:
    """Blocks of up to 256 neighbouring nodes with their levels. A tree that has one node left goes no higher."""
    blocks = (nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block"))
              .agg(F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct("pos", "node", "row"))).alias("items"))
              .select("tree", "block", "total", F.transform("items", lambda x: x["row"]).alias("rows"),
                      F.array_join(F.transform("items", lambda x: x["node"]), "").cast("binary").alias("level0")))
    for i in range(LEVELS):
        below = F.col(f"level{i}")
        blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("total") > RUN ** i, _parents(below)).otherwise(below))
    return staged(blocks, name)


def _climb(nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each round, and ``tree``, its top ``node`` and the ``round`` in which it was reached."""
    rounds, tops = [], []
    while True:
        blocks = _blocks(nodes, f"{name}-{len(rounds)}")
        top = F.col(f"level{LEVELS}").cast("string").alias("node")
        tops.append(blocks.where(F.col("total") <= BLOCK).select("tree", top, F.lit(len(rounds)).alias("round")))
        rounds.append(blocks)
        unfinished = blocks.where(F.col("total") > BLOCK)
        if unfinished.isEmpty():
            return rounds, reduce(DataFrame.unionByName, tops)
        nodes = unfinished.select("tree", F.col("block").alias("pos"), F.ceil(F.col("total") / BLOCK).alias("total"),
                                  top, F.lit(None).cast("string").alias("row"))


def _sides(blocks: DataFrame, place: Column) -> Column:
    """A node's siblings on each level of its block."""
    sides = []
    for i in range(LEVELS):
        level, at = F.col(f"level{i}"), F.floor(place / RUN ** i)
        run = F.floor(at / RUN) * RUN
        side = F.struct(_digest(level, run, at - run).alias("before"),
                        _digest(level, at + 1, run + RUN - at - 1).alias("after"))
        sides.append(F.when(F.col("total") > RUN ** i, F.array(side)).otherwise(F.array().cast(SIBLINGS)))
    return F.concat(*sides)


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``row`` of every node of the first round with the ``siblings`` from its own level to the root, and what
    else ``tops`` says of its tree."""
    more = [c for c in tops.columns if c not in ("tree", "round", "siblings")]
    above = None
    for number, blocks in reversed(list(enumerate(rounds))):
        ended = tops.where(F.col("round") == number).drop("round").withColumn("block", F.lit(0).cast("long"))
        above = ended if above is None else ended.unionByName(above.drop("row"))
        joined = blocks.join(above, ["tree", "block"])
        nodes = F.transform(_places(F.size("rows")), lambda i: F.struct(
            F.get("rows", i).alias("row"), (F.col("block") * BLOCK + i).alias("place"),
            F.concat(_sides(blocks, i), F.col("siblings")).alias("siblings")))
        above = (joined.select("tree", *more, F.explode(nodes).alias("x"))
                 .select("tree", *more, F.col("x.place").alias("block"), "x.row", "x.siblings"))
    return above.drop("tree", "block")


def prove(docs: DataFrame, leaf_digest: Column, *more: Column, id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: its id, ``leaf``, the columns ``more``, ``group_root``, ``root`` and ``siblings``, an
    array of the hex digests before and after the row's node in its run, from its own level to the root.

    ``folded(leaf, siblings)`` is the root, and any other leaf gives another value.
    """
    keyed = docs.select(field(F.col(group_col)).alias("tree"), F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                        leaf_digest.alias("leaf"), F.struct(F.lit(0).alias("_"), *more).alias("more"))
    numbered = _numbered(keyed, "tree", [F.col("id").asc_nulls_first(), F.col("leaf")], "leaves")
    row = F.struct("id", "leaf", "more").alias("row")
    rounds, tops = _climb(numbered.select("tree", "pos", "total", F.col("leaf").alias("node"), row), "groups")

    groups = numbered.where("pos = 0").select("tree", "group")
    listed = tops.join(groups, "tree").withColumnsRenamed({"tree": "key", "round": "ended"}).withColumn("tree", F.lit(""))
    listed = _numbered(listed, "tree", [F.col("group").asc_nulls_first()], "group-roots")
    above, root = _climb(listed.select("tree", "pos", "total", "node", F.struct("key", "ended", "node").alias("row")), "root")
    root = root.withColumnRenamed("node", "root").withColumn("siblings", F.array().cast(SIBLINGS))
    tops = staged(_descend(above, root), "group-proofs").select(
        F.col("row.key").alias("tree"), F.col("row.ended").alias("round"), F.col("row.node").alias("group_root"), "root", "siblings")
    names = [f.name for f in numbered.schema["more"].dataType.fields[1:]]
    return _descend(rounds, tops).select(F.col("row.id").alias(id_col), "row.leaf", *[F.col(f"row.more.{n}") for n in names],
                                         "group_root", "root", "siblings")
