"""Exact copies against a plain grouping of normal texts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tradeshare.llm.exact_copies import drop_exact_copies, exact_copies

SCHEMA = "doc_id long, text string, kept string, n long"
LONG = "word " * 40_000
TEXTS = ["a b", "a  b", "a\t\nb", "a b ", None, "", " ", "\x0b \x0c", "a b", "é b", LONG, LONG + "x", "x" + LONG, LONG, "p" * 300 + "q", "p" * 300 + "r", "a b"]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)


def test_groups_equal_plain_grouping(spark):
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)]
    groups: dict[str, list[int]] = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {(i, min(g), len(g), i == min(g), len(t)) for t, g in groups.items() for i in g}
    got = exact_copies(frame(spark, rows), chars=F.length("normal_text")).select("doc_id", "keep_id", "group_size", "kept", "chars").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    docs = frame(spark, [(None, "a"), (None, "a"), (4, "a"), (4, "a"), (4, "b"), (None, "c"), (None, "c")])
    decided = exact_copies(docs)
    assert sorted((r.keep_id or -1, r.group_size) for r in decided.where("kept").collect()) == [(-1, 2), (4, 1), (4, 4)]
    assert sorted((r.doc_id or -1, r.text, r.kept) for r in drop_exact_copies(docs).collect()) == [(-1, "c", "clash"), (4, "a", "clash"), (4, "b", "clash")]


def test_columns_with_any_names_stay(spark):
    docs = spark.createDataFrame([(1, "a", 5, 6, "x"), (2, "a", 7, 8, "y")], "doc_id long, text string, kept_id int, _hash int, kept_n string")
    assert [tuple(r) for r in drop_exact_copies(docs).collect()] == [(1, "a", 5, 6, "x")]


def test_empty_table(spark):
    docs = frame(spark, [])
    assert exact_copies(docs).count() == 0
    assert drop_exact_copies(docs).columns == docs.columns
