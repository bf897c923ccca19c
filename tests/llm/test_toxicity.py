"""The clause grammar on worked sentences, and accuracy on documents kept from training."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradeshare.llm.queries import toxicity_scores
from tradeshare.llm.toxicity import PATTERNS, Model, add_toxicity, fit

MODEL = Model(frozenset({"fool", "nitwi*"}), (-2.0, *[1.0] * (2 * len(PATTERNS))))


def found(text):
    return {p: int(n) for p, n in zip(PATTERNS, MODEL.patterns(text), strict=True) if n}


def test_clauses_are_matched_not_words():
    assert found("You fool! A foolish plan.") == {"insult+target": 1}
    assert found("fool. nitwittery") == {"insult": 2}
    assert found("He is not a fool, you are one.") == {"insult+negation": 1}
    assert found("She said that fool was late; fool") == {"insult+report": 1, "insult": 1}
    assert found("I will kill you") == {"threat": 1}
    assert found("you I will kill") == {"threat+target": 1}
    assert found("plain words, and no more") == {} == found("")


def test_accuracy_on_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity_scores(spark, data).where("held_out").join(labels, "doc_id")
    cells = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert cells[1, 1] / (cells[1, 1] + cells.get((1, 0), 0)) > 0.85
    assert cells.get((0, 1), 0) / (cells[0, 0] + cells.get((0, 1), 0)) < 0.02


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "you fool", None), (2, "a " * 100_000 + "fool", 1)], "doc_id long, text string, score long")
    scores = [r.score for r in add_toxicity(docs, MODEL).orderBy(F.length("text")).collect()]
    assert len(scores) == 4 and scores[0] == scores[1] < min(scores[2:])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert 0 < add_toxicity(docs, fit(docs, labels)).first().score < 0.3
    assert add_toxicity(docs.limit(0), MODEL).count() == 0


def learned(spark, texts):
    """The model of (text, toxic) pairs, whose texts are made up for the test."""
    docs = spark.createDataFrame([(i, text, toxic) for i, (text, toxic) in enumerate(texts)], "doc_id long, text string, toxic int")
    return fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))


def test_rare_insults_are_learned(spark):
    texts = [(f"{i} is a nitwit", 1) for i in range(400)] + [(f"{i} is a zoquete", 1) for i in range(5)] + [(f"{i} is a tree", 0) for i in range(900)]
    model = learned(spark, texts)
    assert model.score("a zoquete") > 0.5 > model.score("a tree")
    assert model.stems == {"nit*", "zoq*"}


def test_only_whole_copies_count_once(spark):
    header = "From the public notice board of the town, all rights reserved.\n"
    texts = [(f"{header}{i} is a nitwit", 1) for i in range(20)] + [(f"{header}{i} is a tree", 0) for i in range(60)]
    model = learned(spark, texts + [(f"{header}nitwit on a pier", 1)] * 9)
    assert model.stems == {"nit*"}
    assert model.score("a nitwit") > 0.5 > model.score("a tree on a pier")
