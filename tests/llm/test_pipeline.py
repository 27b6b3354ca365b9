"""All stages of the corpus pipeline on documents made up for the test, whose columns have the names that stages use themselves."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from wagerlake.session import fresh_dir

OWN = ["score", "size", "taken", "language_found", "lang_pred", "target", "row", "token_ids", "kept"]


def test_columns_come_through_unchanged(spark):
    pick = random.Random(5)
    words = {"en": "the ing and ion ent ter her".split(), "de": "der ung sch ein ich ver ö".split()}

    def text(lang):
        return " ".join("".join(pick.choices(words[lang], k=3)) for _ in range(60))

    rows = [(i, text(lang), lang if i % 9 else None, f"src{i % 3}") for i in range(80) for lang in ["en" if i % 2 else "de"]]
    rows += [(100 + i, rows[i][1], "en", "src0") for i in range(5)] + [(200, "12 !", "en", "src1"), (201, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long")).withColumns({c: F.concat(F.lit(c), "doc_id") for c in OWN})
    folder = fresh_dir(spark, "documents")
    docs.write.parquet(f"{folder}/documents.parquet")
    lost = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns, name
        docs = corpus_pipeline.staged(docs, "stage")
        kept = docs.collect()
        assert all(r[c] == f"{c}{r.doc_id}" for r in kept for c in OWN), name
        assert all(r.n_chars == len(r.text) for r in kept)
        lost.append({r[0] for r in before.select("doc_id").distinct().collect()} - {r.doc_id for r in kept})
    assert lost[0] == {200, 201} and lost[1] == {100, 101, 102, 103, 104} and lost[2] == set()
    assert all(r.lang == ("en" if r.doc_id % 2 else "de") for r in kept if r.doc_id < 80)
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert len(tokens) == len(kept) and all(len(r.token_ids) == 4 * r.n_tokens > 0 for r in tokens)
