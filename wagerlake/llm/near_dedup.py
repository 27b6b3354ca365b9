"""Near duplicates by BagMinHash: texts whose word shingles overlap by a given share, counted with repeats.

A text is the bag of its runs of five words. BagMinHash gives it a signature in
which two texts agree, at each place, with a chance equal to their weighted
Jaccard similarity. Every shingle has Poisson processes over intervals of weight
that double in width; a point counts for a text if its weight lies below the
shingle's count in it, and each place of the signature keeps the earliest point
that falls to it. So no shingle has to be expanded into its repeats.

Texts that agree on a band of places are candidates, and their bags are compared
in full. In each band value, all texts are first compared with one of them, which
joins groups of copies at the cost of one comparison a text. Texts there that are
still in different groups are then compared with each other. Links make classes:
connected components, found by star contraction.

Defined results: texts with equal bags are in one class without a comparison; a
text of fewer than five words has one shingle; null texts and texts without words
are in a class of their own, each. A class has the smallest id in it; null ids
come last. Shingles are told apart by 32 bits of their hash when bags are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.llm.files import free_memory, hold_batches, ship, staged

#: Words of a shingle, bands of a signature and places of a band. At a similarity of 0.8, texts miss
#: each other in all bands with a chance of 1 in 2800.
WORDS, BANDS, PLACES = 5, 20, 5

#: Texts of one band on either side of a block of comparisons.
BLOCK = 256

#: Hashes of words that a task keeps.
KNOWN_WORDS = 100_000


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Known(dict):
    """Hashes of words, computed when first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return found


def bag(text: str | None, known: Known) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, as sorted hashes, and how often each occurs."""
    words = (text or "").split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    total = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(total)]
    return np.unique(mixed(total), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], places: int = BANDS * PLACES) -> np.ndarray:
    """One row of ``places`` numbers for each bag; no bag may be empty."""
    found = np.zeros((len(bags), places), np.uint64)
    weight = np.array([counts.sum() for _, counts in bags], np.float64)
    # so many points are expected by then that all places have one, but for a few texts, which go again
    until = places * (np.log(places) + 4) / weight
    todo = np.arange(len(bags))
    while len(todo):
        text = np.repeat(todo, [len(bags[i][0]) for i in todo])
        shingle, count = (np.concatenate([bags[i][part] for i in todo]) for part in (0, 1))
        points = []
        low, width = 0, 1  # weights from low to low + width, one process each
        while len(text):
            points += _process(text, shingle ^ np.uint64(low), count, low, width, until, places)
            low, width = low + width, max(1, low + width)
            more = count > low
            text, shingle, count = text[more], shingle[more], count[more]
        text, place, time, name = map(np.concatenate, zip(*points))
        order = np.lexsort((name, time, text * places + place))
        slot = (text * places + place)[order]
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        found.reshape(-1)[slot[first]] = name[order][first]
        full = np.bincount(slot[first] // places, minlength=len(bags)) == places
        todo = todo[~full[todo]]
        until[todo] *= 2
    return found


def _process(text, key, count, low, width, until, places) -> list[tuple]:
    """The points of one Poisson process a shingle, at a rate equal to the interval's width, that count for its text."""
    key, time, points = mixed(key + np.uint64(0x632BE59BD9B4E019)), np.zeros(len(text)), []
    while len(text):
        key = mixed(key + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((key >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width
        early = time <= until[text]
        text, key, count, time = text[early], key[early], count[early], time[early]
        name = mixed(key ^ np.uint64(0xD6E8FEB86659FD93))
        at = low + width * ((name >> np.uint64(32)).astype(np.float64) * 2.0 ** -32)
        under = at < count
        place = ((name & np.uint64(0xFFFFFFFF)) % np.uint64(places)).astype(np.int64)
        points.append((text[under], place[under], time[under], name[under]))
    return points


def _described(texts: pd.Series, known: Known) -> pd.DataFrame:
    """The digest of each text's bag, its size with repeats, and a hash of each band."""
    bags = [bag(text, known) for text in texts]
    if len(known) > KNOWN_WORDS:
        known.clear()
    some = [i for i, (shingles, _) in enumerate(bags) if len(shingles)]
    bands: list = [None] * len(bags)
    if some:
        values = np.zeros((len(some), BANDS), np.uint64)
        for column in signatures([bags[i] for i in some]).reshape(-1, BANDS, PLACES).transpose(2, 0, 1):
            values = mixed(values * np.uint64(0x9E3779B97F4A7C15) + column)
        values = mixed(values + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        for i, row in zip(some, values):
            bands[i] = row
    digest = [xxhash.xxh3_128_digest(s.tobytes() + c.tobytes()) if len(s) else None for s, c in bags]
    return pd.DataFrame({"bag": digest, "size": [int(c.sum()) for _, c in bags], "bands": bands})


def _elements(text: str, known: Known) -> np.ndarray:
    """The bag as a set: the n-th occurrence of a shingle is an element of its own."""
    shingles, counts = bag(text, known)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.unique(mixed(np.repeat(shingles, counts) + nth.astype(np.uint64)).astype(np.uint32)).view(np.int32)


def described(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The stored rows, each as ``row`` with a number of its own, its id and text, and what ``_described`` gives."""
    hold_batches(docs.sparkSession)

    @F.pandas_udf("bag binary, size int, bands array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Known()
        for texts in batches:
            yield _described(texts, known)
        known.clear()
        free_memory()

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return staged(rows.select("row", F.monotonically_increasing_id().alias("number"), describe("text").alias("of"))
                  .select("row", "number", "of.*"), "described").withColumns(
                      {"id": F.col("row")[id_col], "text": F.col("row")[text_col]})


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of ``links`` (a, b); only nodes
    with links have a row, roots none."""
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        # every node's larger neighbours, and then its smaller ones and itself, go to the smallest it knows
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        edges = staged(small, "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _only(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``number`` is in ``wanted``, which may repeat it.

    The numbers are first put into bitmaps. With a bit for each row, Spark can send
    them to all tasks where a list of numbers would be too large, and no text is
    shuffled. Beyond its broadcast threshold it shuffles rows by bitmap.
    """
    at, bucket = F.bitmap_bit_position("number"), F.bitmap_bucket_number("number")
    bits = staged(wanted.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(at).alias("bits")), "bitmaps")
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("bucket", bucket).join(bits, "bucket")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("bucket", "bits"))


def _sets(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and ``elements``, the bag as a set, of the ``wanted`` nodes."""

    @F.pandas_udf("array<int>")
    def elements(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Known()
        for some in batches:
            yield pd.Series([_elements(text, known) for text in some], dtype=object)
            if len(known) > KNOWN_WORDS:
                known.clear()
        known.clear()
        free_memory()

    texts = _only(rows.select("number", "text"), wanted.select(F.col("node").alias("number")))
    return staged(texts.select(F.col("number").alias("node"), elements("text").alias("elements")), "sets")


def links_to_hubs(members: DataFrame, nodes: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of each band's hub and another text in it that overlap by ``similarity`` or more."""
    sizes = nodes.select("node", "size")
    pairs = members.where("node != hub").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
    pairs = staged(pairs.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
                   .where(F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b"))  # else it can't be
                   .select("a", "b"), "pairs")
    sets = _sets(rows, pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
    shared = F.size(F.array_intersect("elements_a", "elements_b"))
    return (pairs.join(sets.toDF("a", "elements_a"), "a").join(sets.toDF("b", "elements_b"), "b")
            .where(shared >= similarity * (F.size("elements_a") + F.size("elements_b") - shared)).select("a", "b"))


def links_between_groups(members: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) that overlap so among texts of one band with different ``root``.

    Bands are taken together by their largest group, so that two texts meet once and
    not in every band they share. The texts outside that group meet all texts, in
    blocks of ``BLOCK`` by ``BLOCK``, and only links leave a block.
    """
    groups = members.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    main = groups.groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most"))
    main = main.where("n > most and n > 2").select("band", "main")  # two texts have been compared
    texts = staged(members.join(main, "band").select("main", "node", "root").distinct(), "mixed-bands")
    shape = texts.groupBy("main").agg(F.ceil(F.count_if(F.col("root") != F.col("main")) / BLOCK).cast("int").alias("outside"),
                                      F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("all"))
    texts = texts.join(shape, "main")
    texts = texts.join(_sets(rows, texts.select("node")), "node")
    some = F.xxhash64("node")
    left = (texts.where("root != main").withColumn("i", F.pmod(some, F.col("outside")).cast("int"))
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("all") - 1))))
    right = (texts.withColumn("j", F.pmod(some, F.col("all")).cast("int"))
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("outside") - 1))))

    def compare(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(one) and len(other):
            size = other["elements"].map(len).to_numpy()
            names, code = np.unique(np.concatenate(list(other["elements"])), return_inverse=True)
            starts, has = np.cumsum(size) - size, np.zeros(len(names) + 1, bool)
            for node, root, mine in zip(one["node"], one["root"], one["elements"]):
                at = np.searchsorted(names, mine)
                at = at[(at < len(names)) & (names[np.minimum(at, len(names) - 1)] == mine)]
                has[at] = True
                shared = np.add.reduceat(has[code], starts, dtype=np.int64)
                has[at] = False
                near = (shared >= similarity * (len(mine) + size - shared)) & (other["root"].to_numpy() != root)
                found += [(min(node, x), max(node, x)) for x in other["node"].to_numpy()[near].tolist()]
        return pd.DataFrame(found, columns=["a", "b"])

    key, columns = ["main", "i", "j"], ["node", "root", "elements"]
    left, right = (side.select(*key, *columns).toDF(*key, *columns) for side in (left, right))
    return staged(left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, "a long, b long").distinct(), "links")


def _classes(rows: DataFrame, similarity: float) -> DataFrame:
    """``bag`` and ``first``, the first row of its class: whether its id is null, the id, and the row's number."""
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "number"))
    nodes = staged(rows.where("bag is not null").groupBy("bag").agg(
        F.min("number").alias("node"), first.alias("first"), F.first("size").alias("size"), F.min_by("bands", "number").alias("bands")), "bags")
    members = nodes.select(F.explode("bands").alias("band"), "node")
    members = staged(members.join(members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band"), "shared-bands")
    # the text that shares most bands with others is most likely the one that the others were made from
    members = members.join(members.groupBy("node").agg(F.sum("n").alias("met")), "node")
    hubs = members.groupBy("band").agg(F.max_by("node", F.struct("met", "node")).alias("hub"))
    members = staged(members.join(hubs, "band").select("band", "node", "hub"), "bands")

    near = staged(links_to_hubs(members, nodes, rows, similarity), "links")
    grouped = members.join(components(near), "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    all_links = near.unionByName(links_between_groups(grouped, rows, similarity))

    grouped = nodes.join(components(all_links), "node", "left").select("bag", "first", F.coalesce("root", "node").alias("root"))
    return grouped.select("bag", "root").join(grouped.groupBy("root").agg(F.min("first").alias("first")), "root").select("bag", "first")


def near_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per input row: its id, ``class_id``, and ``kept``, true for one row of each class."""
    rows = described(docs.select(id_col, text_col), id_col, text_col)
    found = rows.select("id", "number", "bag").join(_classes(rows, similarity), "bag", "left")
    return found.select(F.col("id").alias(id_col), F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
                        (F.coalesce("first.number", "number") == F.col("number")).alias("kept"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stay, one of each class, with all their columns."""
    rows = described(docs, id_col, text_col)
    kept = _classes(rows, similarity).select(F.col("first.number").alias("number"))
    alone = rows.where("bag is null").select("number")
    return _only(rows, kept.unionByName(alone)).select("row.*")


ship(__name__)
