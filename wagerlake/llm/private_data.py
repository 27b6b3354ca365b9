"""Personal data in texts: patterns find what is written in full, a skip-chain conditional random field the rest.

Patterns for email addresses, IP addresses, card numbers and phone numbers give
spans that always stay. People also write the same number without its prefix,
with other separators or run into the next one, and an address by its name
alone. Such mentions are found through their context: all number-like and
name-like tokens of a document are nodes of a random field with the labels
none, email, ip, card and phone. Neighbouring tokens share a potential (the
chain), and so do distant ones that are equal or similar (the skips): numbers
with the same last digits, names with the same letters. Loopy message passing
brings all of a document's labels into line.

Equal tokens are linked through one shared node each, not in pairs, so work
grows with the text however often something is repeated. What the potentials
weigh is learned from the patterns' own spans in a bounded sample of documents.
As a token without a match may still be personal, a token's own look counts for
little; it takes a link to be labelled.

Defined results: a null text counts as empty and has no spans. Added spans
overlap neither patterns' spans nor each other. Equal texts have equal spans.
Positions are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.llm.files import free_memory, hold_batches, ship

KINDS = ("email", "ip", "card", "phone")

#: Label 0 is none, the others are the kinds in order.
LABELS = len(KINDS) + 1

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Tokens of the field: digits with the separators that people put between them, digits alone, and names.
_NUMBER = re.compile(r"(?<![A-Za-z0-9])[0-9](?:[\x20().-]{0,3}[0-9])++")
_DIGITS = re.compile(r"[0-9]++")
_NAME = re.compile(r"[A-Za-z0-9]++(?:[._%+-]++[A-Za-z0-9]++)*+")
_RUN = re.compile(r"[0-9]+|[A-Za-z]+")
_WORD_BEFORE, _WORD_AFTER = re.compile(r"(\w+)\W*$"), re.compile(r"\W*(\w+)")

#: Least digits of a number and characters of a name that can be personal, and how many last digits must agree.
DIGITS, NAME, SAME_DIGITS = 7, 5, 7

#: Columns that features are hashed to, and how many a token has.
COLUMNS, FEATURES = 4096, 4

#: What a token's look and its neighbour may weigh at most, in log odds, and the probability that a span needs.
LOOK, CHAIN, SURE = 1.5, 0.5, 0.85

Span = tuple[int, int, int]  # start, end, label


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, per kind from left to right without overlaps, ordered by start and kind."""
    found, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append((start, end, 1))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((*m.span(), 2))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m.group())
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), 3))
    for m in _PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
            found.append((*m.span(), 4))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _key(text: str, label: int) -> str:
    """What equal or similar mentions have in common."""
    if label == 1:
        return text.rpartition("@")[0].lower()
    digits = re.sub("[^0-9]", "", text)
    return digits[-SAME_DIGITS:] if len(digits) >= DIGITS else ""


def tokens(text: str, spans: list[Span]) -> list[tuple[int, int, str, int]]:
    """The field's tokens in text order: start, end, key and the label that a pattern gave (0: none).

    Names are tokens only if an address in the text has the same name, since no other link can label them.
    """
    found = [(start, end, _key(text[start:end], label), label) for start, end, label in spans]
    names = {key for *_, key, label in found if label == 1 and len(key) >= NAME}
    taken = sorted(spans)
    place = 0

    def is_free(start: int, end: int) -> bool:
        nonlocal place
        while place < len(taken) and taken[place][1] <= start:
            place += 1
        return place == len(taken) or taken[place][0] >= end

    for m in _NUMBER.finditer(text):
        pieces = [m.span()]
        if m.end() - m.start() > 2 * DIGITS:  # numbers may have run into each other
            alone = [(m.start() + p.start(), m.start() + p.end()) for p in _DIGITS.finditer(m.group())]
            pieces += [p for p in alone if p != m.span()]
        for start, end in pieces:
            key = _key(text[start:end], 0)
            if key and not text[end:end + 1].isalpha() and is_free(start, end):
                found.append((start, end, key, 0))
    place = 0
    if names:
        for m in _NAME.finditer(text):
            if m.group().lower() in names and is_free(*m.span()):
                found.append((*m.span(), m.group().lower(), 0))
    return sorted(found)


def look(text: str, start: int, end: int) -> list[int]:
    """Hashed features of a token: how it is written, its number of digits, and the words beside it."""
    token = text[start:min(end, start + 64)]
    shape = _RUN.sub(lambda m: f"{'d' if m.group()[0].isdigit() else 'a'}{len(m.group())}", token)
    before, after = _WORD_BEFORE.search(text[max(0, start - 32):start]), _WORD_AFTER.match(text[end:end + 32])
    digits = sum(c.isdigit() for c in token)
    features = (f"s{shape}", f"n{digits}", f"b{before and before[1].lower()}", f"a{after and after[1].lower()}")
    return [crc32(f.encode("utf-8", "replace")) % COLUMNS for f in features]


@dataclass
class Potentials:
    """Log potentials: of features (columns by labels), of neighbouring labels, and of links between equal tokens."""

    features: np.ndarray
    chain: np.ndarray
    skip: float


def fit(features: np.ndarray, labels: np.ndarray, follows: np.ndarray, agree: int, differ: int, steps: int = 200) -> Potentials:
    """Potentials of each kind on their own: logistic regression for features, pointwise mutual information for
    neighbours (``follows`` counts pairs of labels), and the odds that equal tokens have equal labels."""
    weights = np.zeros((COLUMNS, LABELS))
    if len(labels):
        wanted, flat = np.eye(LABELS)[labels], features.ravel()
        squares = np.full_like(weights, 1e-8)
        for _ in range(steps):
            odds = weights[features].sum(axis=1)
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = np.repeat(chance / chance.sum(axis=1, keepdims=True) - wanted, FEATURES, axis=0) / len(labels)
            slope = np.stack([np.bincount(flat, error[:, k], COLUMNS) for k in range(LABELS)], axis=1) + 1e-5 * weights
            squares += slope ** 2
            weights -= 0.5 * slope / np.sqrt(squares)
    pairs = (follows + 1.0) / (follows + 1.0).sum()
    chain = np.log(pairs / np.outer(pairs.sum(axis=1), pairs.sum(axis=0)))
    return Potentials(weights, np.clip(chain, -CHAIN, CHAIN), float(np.log((agree + 200) / (differ + 1))))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _normal(x: np.ndarray) -> np.ndarray:
    return x - _log_sum(x, 1)[:, None]


def beliefs(own: np.ndarray, given: np.ndarray, doc: np.ndarray, key: np.ndarray, p: Potentials, rounds: int = 10) -> np.ndarray:
    """Label probabilities of tokens, in text order, by loopy message passing.

    ``own`` are the tokens' log potentials, ``given`` their labels by patterns (0: none), ``doc`` and ``key``
    number their documents and links. A link's node takes the mean of what its labelled tokens say and the mean
    of what the others say, so that repeating a token doesn't make it surer.
    """
    n, links = len(own), key.max(initial=-1) + 1
    fixed = np.where(np.arange(LABELS) == given[:, None], 0.0, -50.0)
    own = np.where(given[:, None] > 0, fixed, _normal(own))
    skip = p.skip * np.eye(LABELS)
    joined = doc[1:] == doc[:-1]
    side = 2 * key + (given > 0)
    share = 1.0 / np.bincount(side, minlength=2 * links)[side]
    alone = np.bincount(key, minlength=links)[key] == 1
    right, left, back = np.zeros((n, LABELS)), np.zeros((n, LABELS)), np.zeros((n, LABELS))
    for _ in range(rounds):
        sent = right[:-1] + own[:-1] + back[:-1]
        new_right = np.where(joined[:, None], _log_sum(sent[:, :, None] + p.chain, 1), 0.0)
        sent = left[1:] + own[1:] + back[1:]
        new_left = np.where(joined[:, None], _log_sum(sent[:, :, None] + p.chain.T, 1), 0.0)
        said = share[:, None] * _normal(_log_sum((own + right + left)[:, :, None] + skip, 1))
        shared = np.stack([np.bincount(key, said[:, k], links) for k in range(LABELS)], axis=1)
        back = np.where(alone[:, None], 0.0, _normal(_log_sum((shared[key] - said)[:, :, None] + skip, 1)))
        right[1:], left[:-1] = _normal(new_right), _normal(new_left)
    return np.exp(_normal(own + right + left + back))


def all_spans(texts: list[str], p: Potentials) -> list[list[tuple[int, int, int, bool]]]:
    """For each text its spans by start and label: start, end, label, and whether a pattern found it."""
    found = [pattern_spans(text) for text in texts]
    nodes, keys, seen = [], [], {}
    for i, (text, spans) in enumerate(zip(texts, found)):
        mentions = tokens(text, spans)
        repeated = defaultdict(int)
        for *_, key, _ in mentions:
            repeated[key] += 1
        # a document in which nothing is repeated has no skips, and nothing to add
        if any(key and count > 1 for key, count in repeated.items()):
            for at, (start, end, key, label) in enumerate(mentions):
                nodes.append((i, start, end, label))
                keys.append(seen.setdefault((i, key or at), len(seen)))
    out = [[(*s, True) for s in spans] for spans in found]
    if nodes:
        own = np.clip(p.features[np.array([look(texts[i], a, b) for i, a, b, _ in nodes])].sum(axis=1), -LOOK, LOOK)
        own -= own.mean(axis=1, keepdims=True)
        doc, *_, given = np.array(nodes).T
        chance = beliefs(np.clip(own, -LOOK, LOOK), given, doc, np.array(keys), p)
        label = chance.argmax(axis=1)
        added = [(-(end - start), i, start, end, int(k)) for (i, start, end, by_pattern), k, c in zip(nodes, label, chance.max(axis=1))
                 if not by_pattern and k and c >= SURE]
        ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for _, i, start, end, k in sorted(added, key=lambda x: (x[1], x[2], x[0])):
            if not ends[i] or ends[i][-1][1] <= start:  # of overlapping ones the first and longest stays
                ends[i].append((start, end))
                out[i].append((start, end, k, False))
    return [sorted(spans, key=lambda s: (s[0], s[2])) for spans in out]


def _relevant(text_col: str) -> F.Column:
    """The text if it has a digit or an @, without which there is nothing to find; else an empty one."""
    return F.when(F.col(text_col).rlike("[0-9@]"), F.col(text_col)).otherwise("")


def train(docs: DataFrame, text_col: str = "text", documents: int = 5_000, most: int = 40_000) -> Potentials:
    """Learns potentials from the patterns' spans in about ``documents`` different texts, chosen by hash, and at
    most ``most`` of their tokens."""
    hold_batches(docs.sparkSession)
    texts = docs.select(_relevant(text_col).alias("text")).where("text != ''")
    share = min(1.0, documents / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).distinct()

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                mentions, last, by_key = tokens(text, pattern_spans(text)), -1, {}
                for start, end, key, label in mentions:
                    same = by_key.setdefault(key, label) if key and label else 0
                    rows.append((look(text, start, end), label, last, 0 if not same else 1 if same == label else -1))
                    last = label
            yield pd.DataFrame(rows, columns=["features", "label", "before", "agrees"])

    taken = chosen.mapInPandas(examples, "features array<int>, label int, before int, agrees int")
    rows = taken.orderBy(F.xxhash64("features", "label", "before")).limit(most).toPandas()
    follows = np.zeros((LABELS, LABELS))
    pairs = rows[rows["before"] >= 0]
    np.add.at(follows, (pairs["before"].to_numpy(int), pairs["label"].to_numpy(int)), 1)
    features = np.array(rows["features"].tolist(), dtype=int).reshape(-1, FEATURES)
    return fit(features, rows["label"].to_numpy(int), follows, int((rows["agrees"] == 1).sum()), int((rows["agrees"] == -1).sum()))


def find(docs: DataFrame, potentials: Potentials, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``private``: its spans by start and kind, with whether a pattern found them."""
    hold_batches(docs.sparkSession)
    learned = (potentials.features, potentials.chain, potentials.skip)
    shared = docs.sparkSession.sparkContext.broadcast(learned)  # 160 KB

    @F.pandas_udf("array<struct<start: int, end: int, kind: string, by_pattern: boolean>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        p = Potentials(*shared.value)
        for texts in batches:
            yield pd.Series([[{"start": a, "end": b, "kind": KINDS[k - 1], "by_pattern": known} for a, b, k, known in found]
                             for found in all_spans(texts.tolist(), p)])
            free_memory()

    return docs.select(F.col(id_col), spans(F.coalesce(_relevant(text_col), F.lit(""))).alias("private"))


ship(__name__)
