"""Language identification with a string kernel.

Two texts are alike as far as they have the same character n-grams, of one to
three characters, whatever their number: the kernel is the number of shared
n-grams over the root of the product of both numbers. A sample of labelled texts
serves as landmarks (Nyström's method): a text's features are its kernel values
with them, made orthonormal. Kernel ridge regression on these features gives
each language a score against all others.

All products are of matrices: n-gram presence (texts by n-grams), landmarks
(n-grams by landmarks) and coefficients (landmarks by languages). The last two
are multiplied once, after training, so a text costs one row of one product.

N-grams are hashed to a fixed number of columns. Texts are lower-cased, and
every run of characters that aren't letters counts as one space.

Defined results: a text that is null or has no letter is ``und`` with score 0.
Training takes a bounded sample, the different texts with the smallest hashes,
of each label, and of long texts a piece from anywhere in them; labels that are null, or on
too few different texts to learn from, aren't learned. If no label is left, every
text is ``und``. A model holds 256 KB for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.llm.files import hold_batches, ship

UNKNOWN = "und"

#: Columns that n-grams are hashed to, and their greatest length.
COLUMNS, LONGEST = 1 << 16, 3

#: Characters of a text that are hashed at once.
PIECE = 1 << 20

_OTHER = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def ngram_columns(text: str) -> np.ndarray:
    """The columns of all n-grams that a text has, each once."""
    seen = np.zeros(COLUMNS, bool)
    for start in range(0, len(text), PIECE):
        piece = text[start:start + PIECE + LONGEST]
        chars = np.frombuffer(f" {_OTHER.sub(' ', piece.lower()).strip()} ".encode("utf-32-le", "replace"), np.uint32)
        key = np.zeros(len(chars), np.uint32)
        for n in range(1, LONGEST + 1):
            key = (key[:len(chars) - n + 1] if n > 1 else key) * np.uint32(0x01000193) + chars[n - 1:] + np.uint32(n)
            seen[(key * np.uint32(0x9E3779B1)) >> np.uint32(16)] = True
    return np.flatnonzero(seen)


def presence(texts: list[str]) -> np.ndarray:
    """One row per text of n-gram presence, scaled to length 1."""
    rows = np.zeros((len(texts), COLUMNS), np.float32)
    for row, text in zip(rows, texts):
        columns = ngram_columns(text)
        row[columns] = len(columns) ** -0.5
    return rows


@dataclass
class Model:
    """The learned languages, and a score for each as a column over the n-grams."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str], at_once: int = 32) -> np.ndarray:
        if not texts:
            return np.zeros((0, len(self.languages)), np.float32)
        return np.concatenate([presence(texts[i:i + at_once]) @ self.weights for i in range(0, len(texts), at_once)])


def fit(texts: list[str], labels: list[str], landmarks: int = 200, ridge: float = 1e-2, at_once: int = 32) -> Model:
    """Kernel ridge regression, one language against the rest. The texts are in random order; the first ones
    of each label serve as landmarks."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((COLUMNS, 0), np.float32))
    index, sizes = np.unique(np.array(labels), return_inverse=True, return_counts=True)[1:]
    chosen = np.concatenate([np.flatnonzero(index == i)[:max(1, landmarks // len(languages))] for i in range(len(languages))])
    marks = presence([texts[i] for i in chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    basis = vectors[:, kept] * values[kept] ** -0.5
    alike = [presence(texts[i:i + at_once]) @ marks.T for i in range(0, len(texts), at_once)]
    features = np.concatenate(alike).astype(np.float64) @ basis
    # rare languages weigh as much as common ones
    weighted = features / (sizes[index] * len(languages))[:, None]
    by_language = np.zeros((len(languages), features.shape[1]))
    np.add.at(by_language, index, weighted)
    # wanted is 1 for a text's own language and -1 for the others
    solved = np.linalg.solve(features.T @ weighted + ridge / 10 * np.eye(features.shape[1]),
                             (2 * by_language - by_language.sum(axis=0)).T)
    return Model(languages, (marks.T.astype(np.float64) @ (basis @ solved)).astype(np.float32))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training, to measure accuracy on: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", per_label: int = 300,
           least: int = 5, most: int = 60_000, longest: int = 20_000) -> list[tuple[str, str]]:
    """Different texts with their labels, in random order: at most ``per_label`` of each label that has ``least``,
    and fewer of each if all labels together would have more than ``most``. Of a longer text a piece of ``longest``
    characters is taken, whose place its hash decides, so the sample's size is bounded."""
    start = F.pmod(F.xxhash64(text_col), F.greatest(F.length(text_col) - longest + 1, F.lit(1))).cast("int") + 1
    rows = (labelled.select(F.substring(text_col, start, F.lit(longest)).alias("text"), F.col(label_col).alias("label"))
            .where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("text")))
    counts = rows.select("label", "hash").distinct().groupBy("label").count().where(F.col("count") >= least).collect()
    if not counts:
        return []
    per_label = min(per_label, max(least, most // len(counts)))
    # a text's hash decides whether it is a candidate; the smallest hashes of each label are taken
    below = labelled.sparkSession.createDataFrame(
        [(r["label"], min(1.0, 3 * per_label / r["count"]) * 1_000_003) for r in counts],
        f"label {rows.schema['label'].dataType.simpleString()}, below double")
    candidates = (rows.join(F.broadcast(below), "label").where(F.pmod("hash", F.lit(1_000_003)) < F.col("below"))
                  .dropDuplicates(["label", "hash"]))
    nth = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    taken = candidates.withColumn("nth", nth).where(F.col("nth") <= per_label).orderBy("hash", "label")
    return [(r["text"], r["label"]) for r in taken.select("text", "label").collect()]


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", **bounds: int) -> Model:
    """Fits a model on a sample of the labelled texts; ``bounds`` are those of ``sample``."""
    found = sample(labelled, text_col, label_col, **bounds)
    return fit([text for text, _ in found], [label for _, label in found])


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The input's columns with ``lang_pred`` and ``score``, 0 to 1 and larger the clearer the case."""
    spark = docs.sparkSession
    hold_batches(spark)
    # languages times n-gram columns: of bounded size. As plain values, since executors may lack this package
    shared = spark.sparkContext.broadcast((model.languages, model.weights))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        found = Model(*shared.value)
        names = np.array([*found.languages, UNKNOWN], dtype=object)
        for texts in batches:
            texts = texts.fillna("").tolist()
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            known = [i for i, text in enumerate(texts) if found.languages and _LETTER.search(text)]
            if known:
                scores = found.scores([texts[i] for i in known])
                best[known] = scores.argmax(axis=1)
                score[known] = np.clip((scores.max(axis=1) + 1) / 2, 0, 1)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    return (docs.withColumn("language_found", predict(F.col(text_col)))
            .withColumns({"lang_pred": F.col("language_found.lang_pred"), "score": F.col("language_found.score")})
            .drop("language_found"))


ship(__name__)
