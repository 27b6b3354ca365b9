"""Deduplication, mixing, sharding and language identification on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wagerlake.llm import exact_dedup, language, mixing, near_dedup, sharding

DOCS = "doc_id long, text string, source string, keep_id string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "own") for i, t, s in rows], DOCS).repartition(3)


def one_spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


ODD = [(1, "a  b", "x"), (2, "a\tb", "x"), (3, "a b", None), (4, None, "x"), (5, "", "y"), (6, " ", "y"), (7, " \n", "y"),
       (8, "A b", "x"), (3, "a b", None), (None, "a b", "x"), (None, "alone", "x"), (9, "a b", "x"), (10, "long " * 50_000, "x")]


@pytest.mark.parametrize("hot_rows", [1000, 1])  # 1: every repeated text takes the way of hot texts
def test_exact_copies(spark, hot_rows):
    got = exact_dedup.mark_copies(docs(spark, ODD), hot_share=0, hot_rows=hot_rows).collect()
    groups = defaultdict(list)
    for i, text, _ in ODD:
        groups[one_spaced(text)].append(i)
    want = Counter()
    for ids in groups.values():
        least = min((i for i in ids if i is not None), default=None)
        want.update((i, least, len(ids)) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    left = exact_dedup.drop_copies(docs(spark, ODD), hot_share=0, hot_rows=hot_rows)
    assert left.columns == ["doc_id", "text", "source", "keep_id"]
    assert Counter(one_spaced(r.text) for r in left.collect()) == Counter(list(groups))


def test_empty_tables(spark):
    none = docs(spark, ODD).where("false")
    assert exact_dedup.mark_copies(none).count() == exact_dedup.drop_copies(none).count() == 0
    assert near_dedup.near_classes(none).count() == near_dedup.keep_one(none).count() == 0
    assert mixing.mix(none, (5, 2, 1)).count() == 0
    assert sharding.shard_rows(none, 4).count() == 0
    assert language.identify(none, language.train(none, label_col="source")).count() == 0


def words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=5)) for _ in range(n)]


def changed(text, seed, share):
    """The words of a text with a share of them replaced, in one stretch."""
    n = int(len(text) * share)
    return [*text[:7], *words(seed, n), *text[7 + n:]]


def jaccard(a, b):
    bags = [Counter(tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))) for t in (a, b)]
    return sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    texts = []
    for family in range(12):
        base = words(family, 120)
        texts += [base, base, *(changed(base, 100 * family + k, share) for k, share in enumerate((0.02, 0.05, 0.08, 0.3)))]
    texts += [["hi"], ["hi"], ["hi", "you"], ["again"] * 90, ["again"] * 95, ["again"] * 40]
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(1000, None, "x"), (1001, "", "x"), (1002, " ", "x")]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(texts):
        for j in range(i):
            if jaccard(a, texts[j]) >= 0.8:
                low, high = sorted((top(i), top(j)))
                root[high] = low
    want = {i: top(i) for i in range(len(texts))} | {i: i for i in (1000, 1001, 1002)}
    got = near_dedup.near_classes(docs(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in got} == want
    assert sorted(r.doc_id for r in got if r.kept) == sorted(set(want.values()))
    assert sorted(r.doc_id for r in near_dedup.keep_one(docs(spark, rows)).collect()) == sorted(set(want.values()))


def test_signatures_agree_as_often_as_bags_overlap():
    known = near_dedup.Known()
    a = ["x"] * 40 + words(1, 200)
    b = ["x"] * 15 + words(1, 200)[:150] + words(2, 30)
    one, two = near_dedup.signatures([near_dedup.bag(" ".join(t), known) for t in (a, b)], places=20_000)
    assert abs((one == two).mean() - jaccard(a, b)) < 0.015


def test_repeated_and_missing_ids_keep_one_row_of_a_class(spark):
    text = " ".join(words(5, 50))
    rows = [(7, text, "x"), (7, text, "x"), (None, text, "y"), (None, text + " more", "y")]
    kept = near_dedup.keep_one(docs(spark, rows)).collect()
    assert [r.doc_id for r in kept] == [7]


def test_blocks_go_to_the_highest_quotients(spark):
    """A source's shards get blocks one by one; no shard gives more than twice what it has."""
    draw, rows, want = random.Random(2), [], {}
    for source in range(30):
        words_of = [draw.choice([0, 300, 1000, draw.randrange(60_000), 45_000]) for _ in range(draw.randint(1, 40))]
        run = int(sum(words_of) * draw.choice([0, 0.3, 1, 1.7, 2]))
        blocks, given = run // 1000, [0] * len(words_of)
        for _ in range(blocks):
            open_ = [i for i, w in enumerate(words_of) if (given[i] + 1) * 1000 <= 2 * w]
            if open_:
                given[max(open_, key=lambda i: (words_of[i] / (2 * given[i] + 1), -i))] += 1
        want |= {(source, i): given[i] for i in range(len(words_of))}
        rows += [(source, i, w, sum(words_of), run, blocks) for i, w in enumerate(words_of)]
    shards = spark.createDataFrame(rows, "mix_key long, mix_shard long, mix_words long, words long, mix_run long, mix_blocks long")
    runs, taken = {r[0]: r[4] for r in rows}, defaultdict(int)
    parts = 0
    for r in mixing.quotas(shards, 2.0).collect():
        over = r.mix_take - 1000 * want[r.mix_key, r.mix_shard]
        assert 0 <= over and r.mix_take <= 2 * r.mix_words
        parts += over > 0
        taken[r.mix_key] += r.mix_take
    assert taken == runs and parts < 200


def test_targets_stop_at_twice_a_source(spark):
    sources = spark.createDataFrame([("b", 100), ("a", 10), (None, 50)], "source string, words long")
    got = {r.source: r.target for r in mixing.targets(sources, (1, 5, 2), 1.5, 2.0).collect()}
    # 240 words: a may give 20 at most; b and the rows without a source share 220 as 5 to 2, and the latter give 62.9
    assert got == {"a": 20.0, "b": pytest.approx(1100 / 7), None: pytest.approx(440 / 7)}
    with_room = {r.source: r.target for r in mixing.targets(sources, (5, 2, 1), 1.5, 2.0).collect()}
    assert with_room == {"a": 20.0, "b": pytest.approx(440 / 3), None: pytest.approx(220 / 3)}


def test_mix_takes_what_it_says(spark):
    rows = [(i, " ".join(words(i, i % 17)), "abc"[i % 3]) for i in range(300)] + [(900, None, None), (901, "one two three", None)]
    table = docs(spark, rows)
    mixed = mixing.mix(table, (5, 2, 1))
    got = mixed.collect()
    assert Counter(got) == Counter(mixing.mix(table, (5, 2, 1)).collect())
    size = {i: len((t or "").split()) for i, t, _ in rows}
    by_source = defaultdict(int)
    for r in got:
        assert r["size"] == size[r.doc_id] and 0 <= r.taken <= 2 * r["size"] and r.keep_id == "own"
        by_source[r.source, r.target] += r.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in by_source.items())
    written = Counter()
    for r in mixing.written_out(mixed).collect():
        written[r.doc_id] += len(r.text.split())
    assert written == Counter({r.doc_id: r.taken for r in got if r.taken})


def test_small_sources_reach_their_targets_beside_a_large_one(spark):
    large = spark.range(45_000).select("id", F.repeat(F.lit("word "), 100).alias("text"), F.lit("large").alias("source"))
    small = spark.createDataFrame([(-i, "one two three", f"small{i % 3}") for i in range(1, 13)] + [(-99, "a b c d e", "tiny")],
                                  large.schema)
    mixed = mixing.mix(large.union(small), (5, 2, 1), id_col="id")
    got = mixed.groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert {r.source: r.source_size for r in got} == {"large": 4_500_000, "small0": 12, "small1": 12, "small2": 12, "tiny": 5}
    assert all(abs(r.taken - r.target) <= 1 for r in got)
    assert mixed.where("taken > 2 * size").count() == 0


def test_more_than_a_million_sources(spark):
    rows = spark.range(1_000_100).select("id", F.lit("one two").alias("text"), F.col("id").cast("string").alias("source"))
    got = mixing.mix(rows, (5, 2, 1), id_col="id").agg(F.count("*"), F.sum("taken"), F.max(F.abs(F.col("taken") - F.col("target"))))
    count, taken, off = got.first()
    assert count == 1_000_100 and taken == 3_000_300 and off <= 1


@pytest.mark.parametrize("rows", [1, 2, 5, 41, 1000])
def test_places_are_a_permutation(spark, rows):
    got = spark.range(rows).select(sharding.permuted(F.col("id"), rows, seed=3).alias("p")).collect()
    assert sorted(r.p for r in got) == list(range(rows))


def test_shards(spark):
    rows = [(i, "é" * (i % 9), "x") for i in range(500)] + [(3, "ééé", "x")] * 40 + [(None, None, "x")] * 25
    got = sharding.shard_rows(docs(spark, rows), 7).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 7
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {r["size"] for r in got if r.doc_id is None} == {16}
    again = sharding.shard_rows(docs(spark, rows[::-1]), 7).collect()
    assert Counter(got) == Counter(again)


SYLLABLES = {"en": "the ing and ion ent ter her".split(), "fr": "les eau que ment tion oi é".split(), "de": "der ung sch ein ich ver ö".split()}


def sentence(lang, seed, n=30):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=2)) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rows = [(i, sentence(lang, i), lang) for i in range(300) for lang in [list(SYLLABLES)[i % 3]]]
    model = language.fit([t for i, t, _ in rows if i % 5], [s for i, _, s in rows if i % 5])
    got = language.identify(docs(spark, [r for r in rows if r[0] % 5 == 0] + [(999, None, "en"), (998, "12 !", "en"), (997, "", "en")]), model)
    found = {r.doc_id: r for r in got.collect()}
    assert all(found[i].lang_pred == language.UNKNOWN and found[i].score == 0 for i in (997, 998, 999))
    right = [found[i].lang_pred == s for i, _, s in rows if i % 5 == 0]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())


def test_training_leaves_out_labels_with_few_texts(spark):
    rows = [(i, sentence("en", i), "en") for i in range(20)] + [(90, sentence("fr", 1), "fr"), (91, "no label", None)]
    assert language.train(docs(spark, rows), label_col="source").languages == ["en"]


def test_copies_of_a_text_are_one_text_to_learn_from(spark):
    # a label of 6 texts, each 5,000 times, and one with a text that has 3,000 copies beside 20 others
    few = spark.createDataFrame([(sentence("fr", i), "fr") for i in range(6)], "text string, lang string").crossJoin(spark.range(5000))
    one = spark.createDataFrame([(sentence("de", 0), "de")], "text string, lang string").crossJoin(spark.range(3000))
    rest = spark.createDataFrame([(sentence("de", i), "de", 0) for i in range(1, 21)], few.schema)
    table = few.union(one).union(rest)
    assert language.train(table).languages == ["de", "fr"]
    got = language.sample(table)
    assert Counter(label for _, label in got) == {"fr": 6, "de": 21} and len(set(got)) == 27


def test_long_texts_are_learned_from(spark):
    rows = [(i, sentence(lang, i, 3000), lang) for i in range(12) for lang in ("en", "fr")]
    assert language.train(docs(spark, rows), label_col="source", longest=5000).languages == ["en", "fr"]


def test_every_label_with_enough_texts_is_learned(spark):
    rows = [(i, sentence("en", i, 4), f"label{i % 210:03}") for i in range(210 * 6)]
    assert len(language.train(docs(spark, rows), label_col="source").languages) == 210


def test_documents_stay_if_no_language_can_be_learned(spark):
    rows = [(1, "a text", None), (2, "été", None), (3, None, None), (4, "12 !", None), (5, "", None)]
    table = docs(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.identify_language(spark, table, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in got) == [(1, "a text", None), (2, "été", None)]
