"""Snapshots compared by digests, against sets of rows in plain Python."""

from __future__ import annotations

import random
from collections import Counter

from tradeshare.operators import verify
from tradeshare.plans.differences import write_differences

ROWS = "ITEM string, K {}, V double, T string"


def test_differences_equal_sets_of_rows(spark, tmp_path):
    """Rows made up for the test: nulls that change places, repeats, a zero with a sign, and a column whose type widens."""
    dice = random.Random(5)
    pick = lambda *values: dice.choice(values)
    old = [(pick("a", "b", None), pick(None, *range(30)), pick(0.0, 1.5, None), pick("x", None)) for _ in range(400)]
    new = [*old[40:], *old[:10], *old[100:120], (None, 7, None, "a"), ("a", 7, None, None), ("c", 1, -0.0, "x")]
    tables = spark.createDataFrame([*old, ("c", 1, 0.0, "x")], ROWS.format("int")), spark.createDataFrame(new, ROWS.format("long"))
    gone, came = {*old, ("c", 1, 0.0, "x")} - set(new), set(new) - {*old, ("c", 1, 0.0, "x")}
    assert gone and came
    counts = (401, len(new), len(gone), len(came))
    for _ in range(2):
        assert tuple(write_differences(*tables, str(tmp_path)).first()) == counts
    summary, only_old, only_new = verify.snapshot_diff(*tables)
    assert tuple(summary.first()) == counts
    for name, rows, want in (("only_old", only_old, gone), ("only_new", only_new, came)):
        assert Counter(map(tuple, rows.collect())) == Counter(want)
        assert Counter(map(tuple, spark.read.parquet(f"{tmp_path}/{name}").collect())) == Counter(want)
    per_item = {r.ITEM: (r.ONLY_OLD, r.ONLY_NEW) for r in spark.read.parquet(f"{tmp_path}/per_item").collect()}
    assert per_item == {i: (sum(r[0] == i for r in gone), sum(r[0] == i for r in came)) for i in {r[0] for r in gone | came}}


def test_excluded_columns_and_empty_snapshots(spark):
    rows = spark.createDataFrame([("a", 1, 1.0, "x")], ROWS.format("int"))
    other = spark.createDataFrame([("a", 1, 2.0, "x"), ("a", 1, 3.0, "x")], ROWS.format("int"))
    assert tuple(verify.snapshot_diff(rows, other, ["V"])[0].first()) == (1, 2, 0, 0)
    none = rows.limit(0)
    assert tuple(verify.snapshot_diff(none, none)[0].first()) == (0, 0, 0, 0)
    assert tuple(verify.snapshot_diff(none, other)[0].first()) == (0, 2, 0, 2)
