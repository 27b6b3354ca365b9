"""Proofs of membership against a tree built in plain Python, on rows made up for the tests."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wagerlake.llm import manifest, queries


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root of some nodes, and the siblings of each."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            siblings[i].append("".join(nodes[run:place] + nodes[place + 1:run + 16]))
            at[i] = place // 16
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def proofs(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([x[2] for x in sorted(groups[g])]) for g in names]
    root, above = tree([top for top, _ in trees])
    return Counter((x[3], x[2], top, root, digest(*own, *shared)) for g, (top, siblings), shared in zip(names, trees, above)
                   for x, own in zip(sorted(groups[g]), siblings))


ROWS = {
    # a group of three rounds of runs, null and odd names, repeated ids and rows, a run of one node
    "odd": [(i, "a", f"t{i}") for i in range(700)] + [(i, None, None) for i in range(17)] + [(i, "c", "z") for i in range(257)]
    + [(1, "b", "x"), (1, "é", "x"), (1, "é", "w"), (None, "é", "y"), (None, "é", "y"), (2, "-", ""), (3, "", "long " * 50_000)],
    "one row": [(1, "a", "b")],
    "many groups": [(i, f"s{i % 300}", "z") for i in range(600)],
}


@pytest.mark.parametrize("rows", ROWS.values(), ids=ROWS)
def test_proofs(spark, rows):
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, source string, text string, root string").repartition(5)
    digests = manifest.leaf(F.col("doc_id"), F.col("source"), F.col("text"))
    found = manifest.prove(docs, digests).select(
        "doc_id", "leaf", "group_root", "root", F.sha2(manifest.sibling_text(F.col("siblings")), 256).alias("proof"),
        manifest.folded(F.col("leaf"), F.col("siblings")).alias("again"),
        manifest.folded(F.sha2("leaf", 256), F.col("siblings")).alias("other")).collect()
    assert Counter(tuple(r)[:5] for r in found) == proofs(rows)
    assert all(r.again == r.root != r.other for r in found)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string")
    assert manifest.prove(docs, manifest.leaf(F.col("doc_id"))).count() == 0


def test_changed_documents_are_found(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = queries.membership_proofs(spark, folder)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    changed = docs.where((F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0) & F.col("text").rlike("[A-Z]"))
    assert {r.doc_id for r in found.where("not verified").collect()} == {r.doc_id for r in changed.collect()}
    assert found.count() == docs.count() and found.select("root").distinct().count() == 1
