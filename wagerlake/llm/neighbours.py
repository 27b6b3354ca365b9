"""The nearest vectors of many queries, exact, by a join of matrix blocks in 8 bits.

Vectors are packed into blocks. For every pair of a query block and a candidate
block, one matrix product of 8-bit codes gives all distances up to a known
error: a vector is its scaled code plus a rest whose length is stored, so two
vectors are as far apart as their codes, give or take the lengths of both rests.
Only pairs that these bounds leave open are computed again from the original
numbers, in double precision, and merged into the nearest found so far.

Defined results: vectors that are null, zero or hold null or non-finite numbers
take no part; vectors of different lengths are never compared; ties go to the
smaller id. Rows with one id count as one vector at several places, as near as
its nearest place, and never as neighbours of each other. A query with fewer
candidates than asked for gets them all.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.llm.files import few_rows_at_once, hold_batches, ship, staged

#: Vectors of a query block and of a candidate block, and candidates that meet in one join key.
QUERIES, CANDIDATES, PER_KEY = 512, 2048, 65536

BLOCK = "dims int, block string, ids binary, vectors binary, codes binary, scales binary, rests binary"


def usable(vector: Column) -> Column:
    """Whether a vector has numbers only, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the scale of each vector, and the length of what the codes leave out."""
    scales = np.abs(vectors).max(axis=1) / 127
    scales[scales == 0] = 1  # numbers too small to be divided
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(vectors - codes * scales[:, None], axis=1)


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors of one length."""

    def block(ids: list[int], vectors: list) -> pd.DataFrame:
        array = np.stack(vectors).astype(np.float64)
        codes, scales, rests = quantised(array)
        return pd.DataFrame([(array.shape[1], uuid.uuid4().hex, np.array(ids, np.int64).tobytes(), array.tobytes(),
                              codes.tobytes(), scales.tobytes(), rests.tobytes())], columns=[c.split()[0] for c in BLOCK.split(", ")])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for key, vector in zip(batch["id"], batch["vector"]):
                ids, vectors = held.setdefault(len(vector), ([], []))
                ids.append(key)
                vectors.append(vector)
                if len(ids) == size:
                    yield block(*held.pop(len(vector)))
        for ids, vectors in held.values():
            yield block(ids, vectors)

    return rows.mapInPandas(pack, BLOCK)


class Block:
    """A block's arrays again, from the columns whose names begin with ``prefix``."""

    def __init__(self, row, prefix: str):
        dims = row.dims
        self.ids = np.frombuffer(getattr(row, prefix + "ids"), np.int64)
        self.vectors = np.frombuffer(getattr(row, prefix + "vectors")).reshape(-1, dims)
        self.scales = np.frombuffer(getattr(row, prefix + "scales"))
        self.rests = np.frombuffer(getattr(row, prefix + "rests"))
        # products of 8-bit codes and their sums are whole numbers that these types hold exactly
        kind = np.float32 if dims * 127 ** 2 < 2 ** 24 else np.float64
        self.codes = np.frombuffer(getattr(row, prefix + "codes"), np.int8).reshape(-1, dims).astype(kind)
        self.squares = (self.codes.astype(np.float64) ** 2).sum(axis=1) * self.scales ** 2


def merge_tile(queries: Block, candidates: Block, nearest: list[list[tuple[float, int]]], k: int) -> None:
    """Brings the ``k`` nearest found of each query, pairs of distance and id in order, up to date with a block."""
    products = (queries.codes @ candidates.codes.T).astype(np.float64) * queries.scales[:, None] * candidates.scales
    squares = queries.squares[:, None] + candidates.squares
    about = np.sqrt(np.maximum(squares - 2 * products, 0))
    # the last term covers the rounding of this line and the last one
    error = queries.rests[:, None] + candidates.rests + 1e-7 * np.sqrt(squares)
    about[queries.ids[:, None] == candidates.ids] = np.inf
    limit = np.array([found[k - 1][0] if len(found) >= k else np.inf for found in nearest])
    if len(candidates.ids) > k and len(np.unique(candidates.ids)) == len(candidates.ids):
        limit = np.minimum(limit, np.partition(about + error, k - 1, axis=1)[:, k - 1])
    rows, columns = np.nonzero((about - error <= limit[:, None]) & np.isfinite(about))
    exact = np.sqrt(((queries.vectors[rows] - candidates.vectors[columns]) ** 2).sum(axis=1))
    ends = np.searchsorted(rows, np.arange(len(nearest) + 1))
    for i in np.unique(rows).tolist():
        part = slice(ends[i], ends[i + 1])
        new = sorted(zip(exact[part].tolist(), candidates.ids[columns[part]].tolist()))
        merged, ids = [], set()
        for pair in heapq.merge(nearest[i], new):
            if pair[1] not in ids:
                ids.add(pair[1])
                merged.append(pair)
                if len(merged) == k:
                    break
        nearest[i] = merged


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score``, the Euclidean distance: the ``k`` rows nearest to
    each row for which ``is_query`` holds, among all rows."""
    with few_rows_at_once(vectors.sparkSession):
        hold_batches(vectors.sparkSession, 2048)
        usable_rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
        columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")]
        queries, rows = usable_rows.where(is_query).select(*columns), usable_rows.select(*columns)
        keys = max(16, -(-rows.count() // PER_KEY))
        parts = -(-queries.count() // QUERIES) or 1

        # each query block goes to every join key once, each candidate block to one of them
        left = staged(packed(queries.repartition(parts), QUERIES), "query-blocks").withColumnsRenamed(
            {c: f"query_{c}" for c in ("block", "ids", "vectors", "codes", "scales", "rests")})
        left = left.withColumn("key", F.explode(F.sequence(F.lit(0), F.lit(keys - 1))))
        right = staged(packed(rows, CANDIDATES), "candidate-blocks").withColumn("key", F.pmod(F.xxhash64("block"), F.lit(keys)).cast("int"))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            block, queries, found = None, None, []

            def result() -> pd.DataFrame:
                return pd.DataFrame([(int(q), i, d) for q, near in zip(queries.ids, found) for d, i in near],
                                    columns=["query_id", "id", "score"])

            for batch in batches:
                for row in batch.itertuples(index=False):
                    if row.query_block != block:
                        if block is not None:
                            yield result()
                        block, queries = row.query_block, Block(row, "query_")
                        found = [[] for _ in queries.ids]
                    merge_tile(queries, Block(row, ""), found, k)
            if block is not None:
                yield result()

        hold_batches(vectors.sparkSession, 16)  # a row is now a pair of blocks
        found = staged(left.join(right, ["dims", "key"]).sortWithinPartitions("query_block")
                       .mapInPandas(search, "query_id long, id long, score double"), "neighbours")
    best = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return best.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


ship(__name__)
