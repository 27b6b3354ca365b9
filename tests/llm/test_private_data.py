"""Personal data in texts made up for the tests; no number or address belongs to anybody."""

import itertools
import random
import re
import time

import numpy as np
import pytest

from wagerlake.llm import private_data, queries

PLAIN = {
    1: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 2: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    3: r"[0-9]([\x20-]?[0-9])+", 4: r"\+[0-9][\x20().0-9-]+[0-9]",
}
UNTRAINED = private_data.fit(np.zeros((0, private_data.FEATURES), int), np.zeros(0, int), np.zeros((5, 5)), 0, 0)


def plain_spans(text):
    found = []
    for label, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m.group())]
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if (label == 1 or label == 2 and all(int(p) <= 255 for p in m.group().split("."))
                    or label == 3 and 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
                    or label == 4 and 10 <= len(digits) <= 15):
                found.append((*m.span(), label))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_patterns_equal_plain_ones():
    pick = random.Random(3)
    pieces = ["a", "B.", "_", "%", "@", "@", "-", ".", ".", "é", " ", " ", "+", "+1", "(", ")", "7", "19", "255", "256", "007",
              "x@y.z", "a.b@c-d.e.f", "10.0.0.1", "4111111111111111", "4111 1111-1111 1111", "+1 (743) 555-3824", "\n"]
    found = 0
    for _ in range(20_000):
        text = "".join(pick.choices(pieces, k=pick.randint(0, 14)))
        spans = private_data.pattern_spans(text)
        assert spans == plain_spans(text), text
        found += len(spans)
    assert found > 10_000


@pytest.mark.parametrize("piece", ["a", "7", "1.", "1 ", "+1 ", "a.", "@", "@a", "a@a.a ", "5553824 "])
def test_long_texts_take_linear_time(piece):
    start = time.monotonic()
    private_data.all_spans([piece * 200_000], UNTRAINED)
    assert time.monotonic() - start < 30


def added(text):
    return [(text[a:b], private_data.KINDS[k - 1]) for a, b, k, known in private_data.all_spans([text], UNTRAINED)[0] if not known]


def test_mentions_of_known_data_are_found():
    assert added("Call +1 (743) 555-3824, not 743 555 3824. Or 555-3824!") == [("743 555 3824", "phone"), ("555-3824", "phone")]
    assert added("hein.19@mail.example.com, known as Hein.19, wrote.") == [("Hein.19", "email")]
    assert added("4111 1111 1111 1111; later 4111.1111.1111.1111") == [("4111.1111.1111.1111", "card")]
    many = "Call +1 (743) 555-3824! " + "743 555 3824, " * 500
    assert added(many) == [("743 555 3824", "phone")] * 500


@pytest.mark.parametrize("text", ["", "no digits", "555-3824", "On 2024-01-05 and 2024-01-05.", "Version 2.0, order 12345678",
                                  "Call +1 (743) 555-3824 about 12345678 and 12345678."])
def test_other_texts_are_left_alone(text):
    assert added(text) == []


def test_messages_on_a_chain_are_exact():
    """Without repeated tokens the field is a chain, whose probabilities follow from all labellings."""
    make = np.random.default_rng(1)
    own, chain = make.normal(size=(5, 5)), make.normal(size=(5, 5))
    p = private_data.Potentials(np.zeros((0, 5)), chain, 3.0)
    got = private_data.beliefs(own, np.array([0, 0, 2, 0, 0]), np.zeros(5, int), np.arange(5), p)
    want = np.zeros((5, 5))
    for labels in itertools.product(range(5), repeat=5):
        if labels[2] == 2:
            weight = np.exp(sum(own[i, k] for i, k in enumerate(labels)) + sum(chain[a, b] for a, b in zip(labels, labels[1:])))
            want[range(5), labels] += weight
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True), atol=1e-6)


def test_documents(spark, data_dir):
    rows = [(1, None), (2, ""), (3, "mail xx.y9@b.com"), (3, "mail xx.y9@b.com"), (None, "xx.y9@b.com or xx.y9"), (5, "w " * 100_000 + "10.0.0.1")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, private string").repartition(3)
    found = private_data.find(docs, private_data.train(docs))
    assert found.columns == ["doc_id", "private"]
    got = sorted((r.doc_id or 0, [tuple(s) for s in r.private]) for r in found.collect())
    mail = [(5, 16, "email", True)]
    assert got == [(0, [(0, 11, "email", True), (15, 20, "email", False)]), (1, []), (2, []), (3, mail), (3, mail),
                   (5, [(200_000, 200_008, "ip", True)])]
    none = docs.where("false")
    assert private_data.find(none, private_data.train(none)).count() == 0


def test_registered_columns(spark, data_dir):
    found = queries.private_spans(spark, f"{data_dir}/odd")
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    rows = {r.doc_id: r for r in found.collect()}
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(docs)
    for doc in docs:
        plain = plain_spans(doc.text or "")
        assert tuple(rows[doc.doc_id])[1:5] == tuple(sum(k == label for *_, k in plain) for label in (1, 2, 3, 4))
        assert {f"{private_data.KINDS[k - 1]}:{a}:{b}" for a, b, k in plain} <= set(rows[doc.doc_id].spans.split(","))
