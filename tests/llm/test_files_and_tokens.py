"""Token ids, record files, archives, token totals and vector search on small rows made up for the tests."""

import array
import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wagerlake.llm import bpe, neighbours, queries, records, token_counts, warc
from wagerlake.session import fresh_dir

TEXTS = ["", None, "a", "  two  spaces ", "The cat's 12 hats, isn't it?", "été́ x y", "line\r\nline\n\n\n end  ", "aaaa" * 3000,
         "<|endoftext|>", "a\x00b\x1cc d", "\U0001F600 \U0001F468‍\U0001F469", "ΑΣ ας İ", "!?" * 200, "The cat's 12 hats, isn't it?"]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_ids_are_those_of_the_usual_encoder(spark, texts, ranks_path):
    usual = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(ranks_path), special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(texts, ranks_path), ranks_path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.token_ids == array.array("I", usual.encode_ordinary(r.text or "")).tobytes()
        assert r.decoded.decode() == (r.text or "")


def test_a_new_pair_of_lower_rank_is_merged_first():
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 300, b"ab": 400, b"abab": 290, b"ababa": 280}
    usual = tiktoken.Encoding("small", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    merges = bpe.Merges(ranks)
    words = ["ababab", "abababa", "aabbcabcab", "cbabcababa"]
    assert [list(x) for x in merges.encode_words(w.encode() for w in words)] == [usual.encode_ordinary(w) for w in words]


def test_records_read_back(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = records.write_records(texts, Path(path).read_text(encoding="utf-8"), end_id=1)
    usual = Tokenizer.from_file(path)
    usual.encode_special_tokens = True
    start = 0
    for r, text in zip(records.read_records(index).orderBy("id").collect(), TEXTS, strict=True):
        want = [*usual.encode(text or "", add_special_tokens=False).ids, 1]
        assert list(memoryview(r.token_ids).cast("I")) == want
        assert (r.start, r.n_tokens) == (start, len(want))
        start += len(want)
    some = records.read_records(index.where(F.col("id").isin(4, 11))).collect()
    assert sorted(r.id for r in some) == [4, 11]


def test_a_damaged_record_is_an_error(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = records.write_records(texts, Path(path).read_text(encoding="utf-8"), end_id=1)
    with pytest.raises(Exception, match="damaged"):
        records.read_records(index.withColumn("offset", F.col("offset") + 1)).collect()


def test_checksums_of_many_messages():
    # the checksum of "123456789" is 0xE3069283 by the definition of CRC-32C
    plain = 0xE3069283
    masked = ((plain >> 15 | plain << 17) & 0xFFFFFFFF) + 0xA282EAD8 & 0xFFFFFFFF
    assert records.Crc32c().masked([b"", b"123456789", b"x" * 1000])[1] == masked


def test_archives_keep_equal_payloads_once(spark):
    big, other = "<p>é</p>" * 200, "b" * 1000
    rows = [(1, "http://a/ b", big), (5, "http://c", big), (3, None, big), (4, "u", other), (2, "u", "small"), (6, "u", "small"),
            (7, "u", None), (None, "u", big), (2 ** 60 + 1, "u", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(pages)
    assert index.count() == len(rows)
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    referred = {1: 5, 3: 5, None: 5, 4: 2 ** 60 + 1}
    for page, _, html in rows:
        data, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", referred[page]) if page in referred else ("response", None))
        assert r.payload == (None if page in referred else data)
    one = warc.read_archives(index.where("url = 'http://c'")).collect()
    assert [r.page_id for r in one] == [5]
    assert warc.read_archives(warc.write_archives(pages.where("false"))).count() == 0


SOURCES = "doc_id long, source string, lang string, text string"


def test_totals_follow_inserts_revisions_and_deletions(spark, ranks_path):
    def counted(rows):
        return token_counts.count_tokens(spark.createDataFrame(rows, SOURCES), ranks_path)

    def current():
        return {(r.source, r.lang): (r.documents, r.tokens) for r in store.current().collect()}

    store = token_counts.TokenTotals(spark, fresh_dir(spark, "totals"))
    assert current() == {}
    first = counted([(1, "a", "en", "one two"), (2, "a", None, None), (None, None, "en", "one")])
    for _ in range(2):  # a batch that is applied twice counts once
        store.insert(first, "b1")
        assert current() == {("a", "en"): (1, 2), ("a", None): (1, 0), (None, "en"): (1, 1)}
    revised = counted([(1, "b", "en", "one two three")])
    for _ in range(2):
        store.revise(revised, "b2")
        assert ("a", "en") not in current() and current()["b", "en"] == (1, 3)
    for _ in range(2):
        store.delete(spark.createDataFrame([(None,), (2,)], "doc_id long"), "b3")
        assert current() == {("b", "en"): (1, 3)}


def test_a_batch_repeated_after_later_ones_changes_nothing(spark, ranks_path):
    def counted(text):
        return token_counts.count_tokens(spark.createDataFrame([(1, "a", "en", text)], SOURCES), ranks_path)

    store = token_counts.TokenTotals(spark, fresh_dir(spark, "totals"))
    store.insert(counted("one two"), "b1")
    store.revise(counted("one two three"), "b2")
    store.delete(spark.createDataFrame([(1,)], "doc_id long"), "b3")
    store.revise(counted("one two three"), "b2")
    assert store.current().count() == 0


def test_an_interrupted_batch_counts_once_it_is_repeated(spark, ranks_path, monkeypatch):
    def counted(text):
        return token_counts.count_tokens(spark.createDataFrame([(1, "a", "en", text)], SOURCES), ranks_path)

    def held():
        return [(r.documents, r.tokens) for r in store.current().collect()]

    store = token_counts.TokenTotals(spark, fresh_dir(spark, "totals"))
    store.insert(counted("one two"), "b1")
    mark = store._mark
    with monkeypatch.context() as patch:
        patch.setattr(store, "_mark", lambda batch, done: None if done else mark(batch, done))
        store.revise(counted("one two three"), "b2")
    assert held() == [(1, 2)]
    store.revise(counted("one"), "b3")
    assert held() == [(1, 1)]
    store.revise(counted("one two three"), "b2")
    assert held() == [(1, 3)]


def test_totals_of_a_folder_are_those_of_its_documents(spark, data_dir, ranks_path):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    want = token_counts.count_tokens(docs, ranks_path).groupBy(*token_counts.GROUP).agg(F.count("*"), F.sum("tokens"))
    got = queries.token_totals(spark, folder).select(*token_counts.GROUP, "documents", "tokens")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_nearest_equal_a_search_of_all_pairs(spark):
    draw = np.random.default_rng(1)
    vectors = {i: draw.normal(size=12) * (100 if i % 7 == 0 else 1) for i in range(400)}
    vectors |= {400 + i: vectors[i] for i in range(0, 40, 4)}  # ties
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [None] + [1.0] * 11), (1003, [float("nan")] * 12), (1004, [float("inf")] * 12),
           (1010, [1.0, 2.0]), (None, [1.0] * 12), (20, vectors[20].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert set(got) == {i for i in vectors if i % 10 == 0}  # vector 1010 has no other of its length
    for q, near in got.items():
        want = sorted((float(np.sqrt(((vectors[q] - v) ** 2).sum())), i) for i, v in vectors.items() if i != q)[:7]
        assert [i for i, _ in near] == [i for _, i in want]
        assert np.allclose([d for _, d in near], [d for d, _ in want], rtol=1e-12, atol=0)


def test_search_leaves_the_session_as_it_was(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    neighbours.nearest(spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<double>"), F.lit(True)).collect()
    assert spark.conf.get(key) == before
