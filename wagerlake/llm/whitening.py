"""Whitening of vectors: projections on their principal directions, scaled to unit variance.

Vectors are first put on a grid of whole numbers. The different grid vectors
make up the fit list, so repeated vectors don't weigh more. Tasks reduce blocks
of centred vectors to triangular factors by QR, and merge these factors in
groups until one is left: covariances are never formed, which would square the
condition number. What follows works on that one square factor, of the vectors'
dimension: Householder reflections make it bidiagonal, the dqds algorithm finds
its singular values to high relative accuracy, and a twisted factorisation for
each value gives its direction.

Defined results: vectors that are null or hold a null or a non-finite number
take no part, and neither do those of another length than the most common one.
Directions without variance are left out, so fewer components may come back,
and none for a single vector. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.llm.files import ship, staged

EPS = np.finfo(float).eps

#: Triangular factors that one task merges.
MERGED = 32


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right transformation ``v`` with ``r = u @ b @ v.T`` for an orthogonal ``u``."""
    a, n = r.astype(float), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x / (np.abs(x).max() or 1.0)
        w[0] += np.copysign(np.linalg.norm(w), w[0])
        return w / (np.linalg.norm(w) or 1.0)

    for k in range(n):
        w = reflector(a[k:, k].copy())
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < n - 2:
            w = reflector(a[k, k + 1:].copy())
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first, by differential quotient-difference
    steps with shifts (dqds).

    A shift is a lower bound of the smallest value; one that proves too large shows in a negative
    quotient and is taken back. All other operations add, multiply or divide positive numbers.
    """
    q, e, found = list(diagonal ** 2), list(above ** 2), []
    shifted, tries = 0.0, 0
    while q:
        if len(q) == 1 or e[-1] <= EPS ** 2 * (shifted + q[-1]) or e[-1] == 0:
            found.append(shifted + q.pop())
            if e:
                e.pop()
            tries = 0
            continue
        a, b = np.sqrt(q), np.sqrt([0.0, *e, 0.0])
        bound = max(0.0, float((a - (b[:-1] + b[1:]) / 2).min()))
        shift = bound ** 2 * (1 - 8 * EPS) if tries < 1000 else 0.0
        while True:
            d, new_q, new_e = q[0] - shift, [], []
            for i, off in enumerate(e):
                new_q.append(d + off)
                ratio = q[i + 1] / new_q[-1] if new_q[-1] > 0 else 0.0
                new_e.append(off * ratio)
                d = d * ratio - shift
                if d < 0:
                    break
            if d >= 0:
                break
            shift = shift / 4 if shift > EPS * q[-1] else 0.0
        q, e, shifted, tries = [*new_q, d], new_e, shifted + shift, tries + 1
    return np.sort(found)[::-1]


def direction(diagonal: np.ndarray, above: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for a squared singular value.

    The tridiagonal product, less ``value``, is factorised from the top and from the bottom; where both meet
    with the smallest pivot, the vector is largest. Vectors of (nearly) equal values, ``others``, are
    projected out, and the factorisation is solved again until the vector stays.
    """
    n = len(diagonal)
    main = diagonal ** 2 + np.append(0.0, above ** 2) - value
    side, least = diagonal[:-1] * above, EPS * max(value, np.finfo(float).tiny)
    down, up = main.copy(), main.copy()
    for i in range(n):
        if i:
            down[i] -= side[i - 1] ** 2 / down[i - 1]
        down[i] = down[i] or least
    for i in reversed(range(n)):
        if i < n - 1:
            up[i] -= side[i] ** 2 / up[i + 1]
        up[i] = up[i] or least
    meet = down + up - main
    k = int(np.abs(meet).argmin())
    meet_k = meet[k] or least

    def solve(rhs: np.ndarray) -> np.ndarray:
        z, x = rhs.copy(), np.zeros(n)
        for i in range(k):
            z[i + 1] -= side[i] / down[i] * z[i]
        for i in range(n - 1, k, -1):
            z[i - 1] -= side[i - 1] / up[i] * z[i]
        x[k] = z[k] / meet_k
        for i in range(k - 1, -1, -1):
            x[i] = (z[i] - side[i] * x[i + 1]) / down[i]
        for i in range(k + 1, n):
            x[i] = (z[i] - side[i - 1] * x[i - 1]) / up[i]
        return x

    x = np.zeros(n)
    x[k] = 1.0
    for step in range(4):
        x = solve(x)
        x /= np.abs(x).max()
        for _ in range(2):
            for other in others:
                x -= (x @ other) * other
        size = np.linalg.norm(x)
        # a start that lies among the others leaves nothing behind
        x = x / size if size > 1e-8 else np.random.default_rng(step).standard_normal(n)
    return x


@dataclass
class Whitening:
    """What the fit list of ``n`` vectors with per-dimension ``sums`` gives: variances ``values`` (largest first),
    unit ``directions`` as columns, and the sum of all variances, ``total``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    total: float


def solve(r: np.ndarray, n: int, sums: np.ndarray, components: int) -> Whitening:
    """The largest ``components`` variances and directions from the triangular factor of the centred vectors."""
    diagonal, above, v = bidiagonal(r)
    squares = squared_singular_values(diagonal, above)
    squares = squares[:components][squares[:components] > len(r) * EPS * squares[0]]
    found: list[np.ndarray] = []
    for i, value in enumerate(squares):
        near = [found[j] for j in range(i) if squares[j] - value <= 1e-3 * squares[0]]
        found.append(direction(diagonal, above, value, near))
    return Whitening(n, sums, squares / n, v @ np.array(found).reshape(-1, len(r)).T, float((r ** 2).sum()) / n)


def on_grid(vector: Column, steps: int) -> Column:
    """A vector of whole numbers: every entry times ``steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long"))


def _usable(vectors: DataFrame, id_col: str, vector_col: str, steps: int) -> DataFrame:
    """``id`` and grid vector ``x`` of the rows that take part."""
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & finite).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (length["n"] if length else 0)).select("id", on_grid(F.col("v"), steps).alias("x"))


def _triangular(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of some rows, filled up with zeros if they are few."""
    d = rows.shape[1]
    return np.linalg.qr(np.concatenate([rows, np.zeros((max(0, d - len(rows)), d))]), mode="r")


def _factor(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors of the fit list."""
    def of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, len(sums)))
        for batch in batches:
            if len(batch):
                r = _triangular(np.concatenate([r, (n * np.stack(batch["x"]) - sums) / n]))
        if len(r):
            yield pd.DataFrame({"r": [r.ravel()]})

    def of_factors(factors: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"r": [_triangular(np.concatenate([r.reshape(-1, len(sums)) for r in factors["r"]])).ravel()]})

    factors = staged(fit.mapInPandas(of_blocks, "r array<double>"), "factors")
    while (left := factors.count()) > MERGED:
        group = F.pmod(F.xxhash64("r"), F.lit(-(-left // MERGED)))
        factors = staged(factors.groupBy(group).applyInPandas(of_factors, "r array<double>"), "factors")
    return _triangular(np.concatenate([np.array(row["r"]).reshape(-1, len(sums)) for row in factors.collect()]))


def _fit(fit: DataFrame, components: int) -> Whitening:
    """Counts, sums and directions of a stored fit list."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"n": [len(batch)], "sums": [np.stack(batch["x"]).sum(axis=0)]})

    parts = fit.mapInPandas(partial, "n long, sums array<long>")
    by_dimension = parts.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum"))
    rows = by_dimension.orderBy("pos").collect()  # one row per dimension
    if not rows:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    n, sums = rows[0]["n"], np.array([r["sum"] for r in rows], np.int64)
    return solve(_factor(fit, n, sums), n, sums, components)


def _projected(x: np.ndarray, w: Whitening) -> np.ndarray:
    return ((w.n * x - w.sums) / w.n) @ w.directions / np.sqrt(w.values)


def _identity_error(fit: DataFrame, w: Whitening) -> float:
    """How far the covariance of the whitened fit list is from the identity: the largest entry of the difference."""
    k = len(w.values)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                y = np.column_stack([np.ones(len(batch)), _projected(np.stack(batch["x"]), w)])
                yield pd.DataFrame({"p": [(y.T @ y).ravel()]})

    rows = fit.mapInPandas(products, "p array<double>").select(F.posexplode("p")).groupBy("pos").agg(F.sum("col").alias("sum"))
    p = np.array([r["sum"] for r in rows.orderBy("pos").collect()]).reshape(k + 1, k + 1) / w.n
    return float(np.abs(p[1:, 1:] - np.outer(p[0, 1:], p[0, 1:]) - np.eye(k)).max())


def _deviations(x: np.ndarray, w: Whitening) -> list[int | None]:
    """Each row's exact sum of (n * x - sum) squared over the dimensions; null if it doesn't fit in 64 bits."""
    apart = w.n * x - w.sums
    if len(apart) and float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2.0 ** 62:
        return (apart ** 2).sum(axis=1).tolist()
    exact = [sum((w.n * int(c) - int(s)) ** 2 for c, s in zip(row, w.sums)) for row in x]
    return [d if d < 2 ** 63 else None for d in exact]


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: the id, ``component`` from 1, ``n`` (vectors of the fit list),
    ``deviation`` (from the mean: the sum over dimensions of (n * x - sum) squared), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the whitened fit list is from unit covariance)."""
    usable = _usable(vectors, id_col, vector_col, steps)
    fit = staged(usable.select("x").distinct(), "fit-list")
    w = _fit(fit, components)
    k = len(w.values)
    error = _identity_error(fit, w) if k else 0.0
    kind = usable.schema["id"].dataType.simpleString()

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and k:
                x = np.stack(batch["x"])
                yield pd.DataFrame({
                    "id": np.repeat(batch["id"].to_numpy(), k), "component": np.tile(np.arange(1, k + 1), len(x)), "n": w.n,
                    "deviation": pd.array(np.repeat(np.array(_deviations(x, w), object), k), "Int64"),
                    "whitened": _projected(x, w).ravel(), "explained": np.tile(w.values / w.total, len(x)),
                    "identity_error": error})

    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return usable.mapInPandas(project, schema).withColumnRenamed("id", id_col)


ship(__name__)
