"""Quality scores: held-out texts of two made-up kinds are told apart."""

import random

from rotor.llm.arrays import drawn
from rotor.llm.unlabelled_quality import SAMPLE, scored, train

DOCS, LABELS = "doc_id long, text string", "doc_id long, quality int"


def invented_text(pick: random.Random, good: bool) -> str:
    """Sentences, or shouted offers, made up for the test."""
    if good:
        words = ["river", "the", "of", "stone", "walked", "under", "morning", "letter", "quiet"]
        return " ".join(" ".join(pick.choices(words, k=8)).capitalize() + "." for _ in range(pick.randint(2, 9)))
    return " ".join(pick.choices(["BUY", "NOW!!!", "$$$", "click", "FREE", "100%", ">>>"], k=pick.randint(10, 60)))


def test_held_out_texts(spark):
    pick = random.Random(6)
    kinds = [pick.random() < 0.4 for _ in range(1200)]
    docs = [(i, invented_text(pick, good)) for i, good in enumerate(kinds)]
    labels = [(i, int(kinds[i])) for i in range(300)]
    model = train(spark.createDataFrame(docs[:900], DOCS), spark.createDataFrame(labels, LABELS))
    rows = scored(spark.createDataFrame(docs[900:], DOCS), model).collect()
    right = sum((row.score >= 0.5) == kinds[row.doc_id] for row in rows)
    assert len(rows) == 300 and right >= 294


def test_all_texts_labelled(spark):
    pick = random.Random(8)
    kinds = [pick.random() < 0.4 for _ in range(600)]
    docs = spark.createDataFrame([(i, invented_text(pick, good)) for i, good in enumerate(kinds)], DOCS)
    labels = spark.createDataFrame([(i, int(good)) for i, good in enumerate(kinds[:400])], LABELS)
    rows = scored(docs.where("doc_id >= 400"), train(docs.where("doc_id < 400"), labels)).collect()
    assert sum((row.score >= 0.5) == kinds[row.doc_id] for row in rows) >= 196


def test_odd_rows(spark):
    pick = random.Random(7)
    texts = [None, "", " ", "long text. " * 100_000, "same", "same", *(invented_text(pick, i % 2 == 0) for i in range(60))]
    docs = spark.createDataFrame([(i if i else None, t, "old") for i, t in enumerate(texts)], DOCS + ", score string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(6, 30)] + [(None, 1), (40, None)], LABELS)
    rows = scored(docs, train(docs, labels)).collect()
    score = {row.doc_id or 0: row.score for row in rows}
    assert len(rows) == len(texts) and all(0 <= s <= 1 for s in score.values())
    assert score[0] == score[1] and score[4] == score[5]


def test_nothing_to_learn_from(spark):
    docs, labels = spark.createDataFrame([(1, "text")], DOCS), spark.createDataFrame([], LABELS)
    model = train(docs, labels)
    assert [row.score for row in scored(docs, model).collect()] == [0.5]
    assert scored(docs.where("false"), model).collect() == []


def test_samples_of_very_large_tables(spark):
    """A share too small for whole parts in a million still draws its rows."""
    share = SAMPLE / 50_000_000_000  # a made-up number of documents
    found = spark.range(1 << 28).where(drawn("id", share)).count()
    assert 30 <= found <= 110 and abs(found - share * (1 << 28)) < 5 * 64**0.5
    assert spark.range(1000).where(drawn("id", 1.0)).count() == 1000
