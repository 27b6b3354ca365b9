"""Byte-level BPE by replaying merges over many distinct words of the corpus at once.

A text is cut by the split pattern; equal pieces ("words") get equal ids. Distinct
words are laid out side by side, with an index from each mergeable token pair to
its positions. The merges are then replayed in rank order: a merge visits only the positions in its index entry,
joins the two tokens there and re-indexes the pairs with the neighbours on
either side. Words never influence each other, so any cut of the corpus gives
the same ids, which are those of a usual encoder that works word by word.

The corpus's common words go through the merges once, and all tasks get their
ids. They are those seen most often in a sixteenth of the texts; this choice
decides only how often merges are repeated. Rarer words are merged where they occur.

Defined results: a null text counts as empty and has no ids; special tokens'
strings are ordinary text; decoding gives back the text's UTF-8 bytes.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.llm.files import free_memory, hold_batches, ship

#: The split pattern of the rank files: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text whose new words are merged together, and rare words kept from one such piece to the next.
PIECE_CHARS, KNOWN_WORDS = 250_000, 150_000

#: Words whose ids all tasks get, how many of them one task merges, and the share of texts they are chosen from.
COMMON_WORDS, MERGED_WORDS, SHARE = 300_000, 50_000, 1 / 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The merges of a vocabulary: (left id, right id) to the id of the joined token, which is also its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = [ranks.get(bytes([b]), -1) for b in range(256)]
        if -1 in self.bytes:
            raise ValueError("the vocabulary must have all single bytes")
        self.joined = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.joined[left, right] = rank

    def encode_words(self, words: Iterable[bytes]) -> list[array]:
        """The ids of each word, all words in one replay of the merges."""
        joined, tokens, starts = self.joined.get, [-1], []
        for word in words:
            starts.append(len(tokens))
            tokens.extend(map(self.bytes.__getitem__, word))
            tokens.append(-1)  # no pair reaches over a word's end
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        pair = [*map(joined, zip(tokens, tokens[1:])), None]  # the merge that each token and the next one allow
        places: dict[int, list[int]] = {}
        for at, rank in enumerate(pair):
            if rank is not None:
                places.setdefault(rank, []).append(at)
        todo = sorted(places)
        while todo:
            rank = heapq.heappop(todo)
            here = sorted(places.pop(rank), reverse=True)
            lower = False
            while here and not lower:
                at = here.pop()
                if pair[at] != rank:
                    continue  # an earlier merge has taken one of the two
                right, left = after[at], before[at]
                follower = after[right]
                tokens[at], tokens[right], pair[right] = rank, -1, None
                after[at], before[follower] = follower, at
                for start, new in (left, joined((tokens[left], rank))), (at, joined((rank, tokens[follower]))):
                    pair[start] = new
                    if new is not None:
                        if new in places:
                            places[new].append(start)
                        else:
                            places[new] = [start]
                            heapq.heappush(todo, new)
                        lower = lower or new < rank
            if here:  # a merge of lower rank has come up, and goes first
                places[rank] = here
                heapq.heappush(todo, rank)
        ends = [*starts[1:], len(tokens)]
        return [array("I", [t for t in tokens[a:b] if t >= 0]) for a, b in zip(starts, ends)]


def word_ids(words: list[str], merges: Merges) -> dict[str, bytes]:
    """The ids of distinct words, as little-endian unsigned 32-bit integers."""
    raw = [word.encode("utf-8", "replace") for word in words]
    whole = [merges.ranks.get(word) for word in raw]  # a word that is a token needs no merges
    found = {word: array("I", [rank]).tobytes() for word, rank in zip(words, whole) if rank is not None}
    rest = [(word, r) for word, r, rank in zip(words, raw, whole) if rank is None]
    found.update((word, ids.tobytes()) for (word, _), ids in zip(rest, merges.encode_words(r for _, r in rest)))
    return found


def pieces(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in groups of about ``PIECE_CHARS`` characters."""
    held, chars = [], 0
    for text in texts:
        held.append(text)
        chars += len(text)
        if chars >= PIECE_CHARS:
            yield held
            held, chars = [], 0
    yield held


def encode(texts: Iterable[str], merges: Merges, pattern: str = PATTERN, known: dict[str, bytes] | None = None,
           common: dict[str, bytes] | None = None) -> Iterator[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers. ``known`` keeps the ids of words
    from one call to the next; when it gets large, only those in ``common`` stay."""
    split, known, common = regex.compile(pattern).findall, {} if known is None else known, common or {}
    for piece in pieces(texts):
        cut = [split(text) for text in piece]
        known.update(word_ids(list(set().union(*cut).difference(known)), merges))
        for words in cut:
            yield b"".join(map(known.__getitem__, words))
        if len(known) > KNOWN_WORDS + len(common):
            known.clear()
            known.update(common)


def decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that ids stand for."""
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))


def common_ids(docs: DataFrame, ranks: Broadcast, text_col: str, pattern: str) -> dict[str, bytes]:
    """The ids of at most ``COMMON_WORDS`` words, those in most pieces of a share of the texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, seen = regex.compile(pattern).findall, Counter()
        for batch in batches:
            for piece in pieces(batch["text"]):
                seen.update(set().union(*map(split, piece)))
            if len(seen) > 4 * COMMON_WORDS:
                seen = Counter({word: n for word, n in seen.items() if n > 1})
        yield pd.DataFrame({"word": pd.Series(list(seen), dtype=object), "n": pd.Series(list(seen.values()), dtype="int64")})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = word_ids([word for batch in batches for word in batch["word"]], Merges(ranks.value))
        yield pd.DataFrame({"word": pd.Series(list(found), dtype=object), "ids": pd.Series(list(found.values()), dtype=object)})

    texts = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL").sample(SHARE, seed=1)
    words = texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS)
    found = common.repartition(-(-COMMON_WORDS // MERGED_WORDS)).mapInPandas(merge, "word string, ids binary").toPandas()
    return dict(zip(found["word"], map(bytes, found["ids"])))


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """The input's columns (one named ``token_ids`` is replaced) with ``token_ids``, a binary column of
    little-endian unsigned 32-bit ids."""
    hold_batches(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    ranks = context.broadcast(read_ranks(ranks_path))  # a vocabulary, of fixed size
    common = context.broadcast(common_ids(docs, ranks, text_col, pattern))  # about 10 MB

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merges, known = Merges(ranks.value), dict(common.value)
        for texts in batches:
            yield pd.Series(list(encode(texts.fillna(""), merges, pattern, known, common.value)), dtype=object)
        del merges, known
        free_memory()

    return docs.withColumn("token_ids", ids(F.col(text_col)))


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """The input's columns with ``decoded``, the bytes that its ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in ranks.value.items()}
        for ids in batches:
            yield ids.map(lambda x: decode(x, tokens))

    return encoded.withColumn("decoded", text(F.col(ids_col)))


ship(__name__)
