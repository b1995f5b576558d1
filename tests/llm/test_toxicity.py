from __future__ import annotations

import random

from corpus import DOCUMENT_SCHEMA, documents, words

from feedloom.llm import toxicity
from feedloom.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score

LABELS = "doc_id long, toxic int"
#: Insults made up for the test.
INSULTS = ("grobnik", "snarvle", "druzzock", "quimblat")


def labelled_texts(rng: random.Random, n: int) -> list[tuple[str, int]]:
    """Every third text holds made-up insults, with endings of their own."""
    out = []
    for i in range(n):
        text = words(rng, 60, 800)
        if i % 3 == 0:
            for _ in range(6):
                text[rng.randrange(60)] = rng.choice(INSULTS) + rng.choice(("", "s", "ish", "er"))
        out.append((" ".join(text), int(i % 3 == 0)))
    return out


def test_held_out_documents_are_told_apart(spark):
    rows = labelled_texts(random.Random(1), 300)
    docs = documents(spark, [text for text, _ in rows])
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows) if i < 200], LABELS)
    score = toxicity_score(spark, fit_toxicity(docs, labels))
    got = {r.doc_id: r.score for r in docs.select("doc_id", score("text").alias("score")).collect()}
    right = [(got[i] >= 0.5) == bool(toxic) for i, (_, toxic) in enumerate(rows) if i >= 200]
    assert sum(right) >= 0.95 * len(right)


def test_scores_keep_the_ratio_of_all_labels_when_few_are_read(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FIT_DOCUMENTS", 10)
    monkeypatch.setattr(toxicity, "SCALE_DOCUMENTS", 10)
    docs = documents(spark, ["the same words in every text"] * 400)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], LABELS)
    score = toxicity_score(spark, fit_toxicity(docs, labels))
    assert 0.05 < docs.select(score("text").alias("score")).first().score < 0.15


def test_clean_null_and_empty_texts_stay(spark):
    rows = labelled_texts(random.Random(2), 90)
    texts = [text for text, _ in rows] + [None, "", " \n", "é世 42"]
    labels = [(i, toxic) for i, (_, toxic) in enumerate(rows)] + [(None, 1), (0, None), (90, 0), (10_000, 1)]
    kept = {r.doc_id for r in drop_toxic(documents(spark, texts), spark.createDataFrame(labels, LABELS)).collect()}
    assert kept >= {90, 91, 92, 93}
    wrong = [i for i, (_, toxic) in enumerate(rows) if (i in kept) == bool(toxic)]
    assert len(wrong) <= 4


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], LABELS)
    docs = documents(spark, ["some text", None])
    assert drop_toxic(docs, none).count() == 2
    assert drop_toxic(docs, spark.createDataFrame([(0, 0)], LABELS)).count() == 2
    assert drop_toxic(spark.createDataFrame([], DOCUMENT_SCHEMA), none).count() == 0
