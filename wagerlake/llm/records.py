"""Token ids as length-delimited binary records, with an index of their offsets.

Texts are encoded with a ``tokenizers`` file and written in ascending id order,
one file of some size per range of ids. A record is framed as in TFRecord files: its length
(64 bits), the masked CRC-32C of the length, the data, and the masked CRC-32C of
the data. The data are the token ids, little-endian, in 16 bits each if the
vocabulary allows it and else in 32. The index is a table of its own, so a
reader can fetch any selection of records in any order.

Defined results: a null text counts as empty and has only the end id; null
document ids come first; rows with equal ids are ordered by a hash of the text.
A record whose checksum doesn't hold raises an error.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wagerlake.llm import files

#: The reflected polynomial of CRC-32C, and what TFRecord files add to a rotated checksum.
POLYNOMIAL, MASK = 0x82F63B78, 0xA282EAD8

#: Bytes of text that go to one file, words whose ids a task keeps, and words encoded at once.
FILE_BYTES, KNOWN_WORDS, NEW_WORDS = 128 * 1024 * 1024, 1_200_000, 10_000

INDEX = "part int, file string, offset long, length long, width int, id string, before long, n_tokens long"


class Crc32c:
    """CRC-32C of many messages at once.

    A checksum is linear in the message: two neighbouring pieces combine by
    carrying the left one's checksum over the right one's length. Pieces of 8
    bytes are looked up and then combined in pairs until one is left.
    """

    def __init__(self):
        byte = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            byte = (byte >> 1) ^ np.where(byte & 1, np.uint32(POLYNOMIAL), np.uint32(0))
        one = np.stack([byte, *(np.arange(256, dtype=np.uint32) << (8 * i) for i in range(3))])
        self.over = [one]  # over[k] carries a checksum over 2 ** k bytes
        for _ in range(40):
            self.over.append(self._carry(self.over[-1], self.over[-1]))
        self.at = [byte]  # at[i]: the checksum of a byte with i bytes after it
        for _ in range(7):
            self.at.append(self._carry(one, self.at[-1]))

    @staticmethod
    def _carry(table: np.ndarray, state: np.ndarray) -> np.ndarray:
        return table[0][state & 255] ^ table[1][state >> 8 & 255] ^ table[2][state >> 16 & 255] ^ table[3][state >> 24]

    def masked(self, messages: list[bytes]) -> np.ndarray:
        """The masked checksum of each message."""
        lengths = np.array([len(m) for m in messages], np.int64)
        data = np.frombuffer(b"".join(b"\0" * (-len(m) % 8) + m for m in messages), np.uint8).reshape(-1, 8)
        state = np.bitwise_xor.reduce([self.at[7 - i][data[:, i]] for i in range(8)])
        counts, level = -(-lengths // 8), 3
        while counts.max(initial=0) > 1:
            odd = counts % 2 == 1
            state = np.insert(state, (np.cumsum(counts) - counts)[odd], 0).reshape(-1, 2)
            state = self._carry(self.over[level], state[:, 0]) ^ state[:, 1]
            counts, level = (counts + odd) // 2, level + 1
        full = np.zeros(len(messages), np.uint32)
        full[counts > 0] = state
        start = np.full(len(messages), 0xFFFFFFFF, np.uint32)
        for k in range(int(lengths.max(initial=0)).bit_length()):
            start = np.where(lengths >> k & 1, self._carry(self.over[k], start), start)
        crc = (full ^ start ^ np.uint32(0xFFFFFFFF)).astype(np.uint64)
        return (((crc >> 15 | crc << 17) & 0xFFFFFFFF) + MASK & 0xFFFFFFFF).astype(np.uint32)


def encode(texts: list[str], tokenizer: Tokenizer, known: dict[str, bytes], kind: str) -> Iterator[bytes]:
    """The ids of each text as integers of the array type ``kind``. The tokenizer must drop white space and never join over it, so that
    equal words have equal ids and each is encoded once; nor may it join letters and signs, so that words are
    encoded without the comma or full stop after them. ``known`` keeps ids between calls."""
    def new_ids(words: list[str]) -> Iterator[tuple[str, bytes]]:
        for i in range(0, len(words), NEW_WORDS):
            some = words[i:i + NEW_WORDS]
            for word, found in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                yield word, array(kind, found.ids).tobytes()

    cut = [text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for text in texts]
    here = set().union(*cut)
    if len(known) > KNOWN_WORDS:  # common words, which are in these texts too, stay
        kept = {word: known[word] for word in here.intersection(known)}
        known.clear()
        known.update(kept)
    new = here.difference(known)
    signs = dict(new_ids([",", "."]))
    ended = {word: word[:-1] for word in new if word[-1:] in signs and word[:-1].isalpha()}
    known.update(new_ids(list(new.difference(ended).union(ended.values()).difference(known))))
    known.update((word, known[bare] + signs[word[-1]]) for word, bare in ended.items())
    for words in cut:
        yield b"".join(map(known.__getitem__, words))


def write_records(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encodes and writes every text; returns the stored index: file, offset, length and width of
    each record's data, ``id``, ``n_tokens`` and ``start``, the number of token ids before it in id order."""
    spark = docs.sparkSession
    files.hold_batches(spark)
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)  # of fixed size
    folder = files.new_folder(spark, "token-records")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, crc, known, before = None, Crc32c(), {}, 0
        for batch in batches:
            if tokenizer is None:
                os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks keep all cores busy
                tokenizer = Tokenizer.from_str(vocabulary.value)
                tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
                kind = "H" if tokenizer.get_vocab_size() <= 65536 else "I"
                address, out = files.create(folder, ".tfrecord")
                end, width, offset = array(kind, [end_id]).tobytes(), array(kind).itemsize, 0
            data = [ids + end for ids in encode(batch["text"].fillna("").tolist(), tokenizer, known, kind)]
            sizes = [struct.pack("<Q", len(x)) for x in data]
            for size, size_crc, x, x_crc in zip(sizes, crc.masked(sizes), data, crc.masked(data)):
                out.write(b"".join((size, struct.pack("<I", size_crc), x, struct.pack("<I", x_crc))))
            length = np.array([len(x) for x in data], np.int64)
            n, ends = length // width, np.cumsum(length + 16)
            yield pd.DataFrame({
                "part": TaskContext.get().partitionId(), "file": address, "offset": offset + ends - length - 4,
                "length": length, "width": width, "id": batch["id"], "before": before + np.cumsum(n) - n, "n_tokens": n})
            offset, before = offset + int(ends[-1]), before + int(n.sum())
        if tokenizer is not None:
            out.close()
        del tokenizer, known
        files.free_memory()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("tie", F.xxhash64("text"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    in_order = rows.repartitionByRange(-(-size // FILE_BYTES) or 1, "id", "tie").sortWithinPartitions("id", "tie")
    # as text, since pandas would turn whole numbers beside a null into floats
    index = files.staged(in_order.select(F.col("id").cast("string"), "text").mapInPandas(write, INDEX), "token-index")
    index = index.withColumn("id", F.col("id").cast(rows.schema["id"].dataType))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    return index.join(parts, "part").select("file", "offset", "length", "width", "id", "n_tokens",
                                            (F.col("first") + F.col("before")).alias("start"))


def read_records(index: DataFrame) -> DataFrame:
    """Reads the records of ``index``, all or a selection: its columns and ``token_ids``, a binary
    column of little-endian unsigned 32-bit ids. Checksums are compared."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in index.schema)}, token_ids binary"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        crc = Crc32c()
        for batch in batches:
            found = []
            for address, rows in batch.groupby("file", sort=False):
                ranges = [(int(at), int(n) + 4) for at, n in zip(rows["offset"], rows["length"])]
                framed = list(files.read_ranges(address, ranges))
                data = [x[:-4] for x in framed]
                if (np.array([struct.unpack("<I", x[-4:])[0] for x in framed], np.uint32) != crc.masked(data)).any():
                    raise ValueError(f"a record of {address} is damaged")
                found += data
            yield batch.assign(token_ids=[np.frombuffer(x, f"<u{w}").astype("<u4").tobytes() for x, w in zip(found, batch["width"])])

    return files.by_place(index).mapInPandas(read, schema)


files.ship(__name__)
