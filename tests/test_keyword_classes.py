"""Out-of-scope classes of product names (names made up for the test)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tradeshare.operators.dictionary import UNREVIEWED, categories_by_words, keyword_categories


def test_first_class_with_a_word_in_the_name_wins(spark):
    names = {"가나와인": "WINE", "RED WINE": "WINE", "다라막걸리": "RICEWINE", "와인막걸리": "WINE", "마바맥주": None}
    keys = spark.createDataFrame([(n, 500.0, UNREVIEWED) for n in names] + [("사케", 500.0, "seen")], "NAME string, SIZE_ML double, SAW string")
    assert {r["NAME"]: r["CATEGORY"] for r in keyword_categories(keys).collect()} == names


def test_callers_own_classes(spark):
    keys = spark.createDataFrame([("알파", 1.0, UNREVIEWED), ("ALPHA", 1.0, UNREVIEWED)], "NAME string, SIZE_ML double, SAW string")
    own = [("EMPTY", []), ("FIRST", ["alpha"])]
    got = keyword_categories(keys, own).where(F.col("CATEGORY").isNotNull()).collect()
    assert [(r["NAME"], r["CATEGORY"]) for r in got] == [("ALPHA", "FIRST")]


def test_word_table_equals_plain_search(spark):
    """Names and words of few letters, so that they overlap in many ways; made up for the test."""
    dice = random.Random(3)
    text = lambda low, high: "".join(dice.choice("ABC와인") for _ in range(dice.randint(low, high)))
    names = [*{text(1, 9) for _ in range(400)}, None, ""]
    words = [(dice.randint(1, 5), dice.choice("xyz"), text(1, 6).lower()) for _ in range(60)] + [(0, "w", ""), (0, "w", None), (0, "w", "zzz")]
    words = [w for w in words if w[2] is None or len(w[2]) != 1 or w[0] > 3]
    keys = spark.createDataFrame([(n, 1.0, UNREVIEWED) for n in names] + [("ABC", 2.0, UNREVIEWED), ("ABC", 3.0, "seen")], "NAME string, SIZE_ML double, SAW string")
    got = [tuple(r) for r in categories_by_words(keys, spark.createDataFrame(words, "PLACE int, CATEGORY string, WORD string")).collect()]
    first = lambda name: min(((p, c) for p, c, w in words if name and w and w.upper() in name), default=(0, None))[1]
    want = [(n, 1.0, first(n)) for n in names] + [("ABC", 2.0, first("ABC"))]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len({c for *_, c in got}) > 3
