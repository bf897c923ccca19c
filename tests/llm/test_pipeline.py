"""The corpus pipeline on invented documents with known copies."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_what_they_should(spark, tmp_path):
    rng = random.Random(2)
    texts = [" ".join(rng.choices([f"word{k}" for k in range(500)], k=120)) for _ in range(80)]
    rows = [(k, t, "en", f"s{k % 7 // 3}", len(t)) for k, t in enumerate(texts[:60])]
    rows += [(100, texts[0], "en", "s0", 0), (101, texts[1].replace(" ", "  "), "en", "s0", 0), (102, texts[2].upper(), "en", "s0", 0)]
    rows += [(200 + k, f"{texts[60 + k]} you idiot {k}", "en", "s1", 0) for k in range(20)]
    rows += [(300, None, None, None, None), (5, texts[5], "en", "s1", 1), (301, "", None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k >= 200)) for k in [*range(40), *range(200, 215)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = after
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    clean = sorted([*range(60), 5, 100, 101, 102, 300, 301])
    assert kept[0] == clean
    assert kept[1] == sorted([*range(60), 102, 300])
    assert kept[2] == sorted([*range(60), 300])
    assert set(kept[3]) == set(kept[2])

    ids = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in ids.collect()) == kept[3]
    assert ids.where("n_tokens <> size(ids)").count() == 0


CLASHES = ["_id", "_hash", "full", "stop", "_source", "place", "reading", "_toxicity", "toxicity", "kept_id"]


def test_stages_leave_other_columns_alone(spark, tmp_path):
    """Columns named like those that the stages use inside, a very long text and an empty one, all made up for the test."""
    texts = ["long text " * 30_000, "", *[f"short text number {k} of many" for k in range(30)], "you idiot", "what an idiot"]
    rows = [(k, t, "en", "s", k, *range(len(CLASHES))) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c}` int" for c in CLASHES))
    spark.createDataFrame([(k, int(k > 31)) for k in range(34)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        kept = [tuple(r) for r in after.collect()]
        assert kept and set(kept) <= set(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
