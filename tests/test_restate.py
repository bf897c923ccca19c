"""Months restated for late lines equal the same months built from all lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tradeshare.plans import runs
from tradeshare.plans.monthly import MonthlyChain, data_months
from tradeshare.sources.stored import StoredTable
from tradeshare.sources.tables import Tables

STAGES = ["liquor", "tagged", "company_master", "end_buyer_mart", "trade_geo_mart", "share_cube"]


def bag(df):
    """Rows with their counts; sums of doubles are compared to six digits after the point."""
    rounded = lambda x: round(x, 6) + 0.0 if isinstance(x, float) else x
    return Counter(tuple(rounded(r[c]) for c in sorted(df.columns)) for r in df.collect())


def test_only_months_with_late_lines_are_stored_again(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    newest = t.invoice_lines().agg(F.max("rcv_ts")).first()[0]
    cutoff = newest - dt.timedelta(days=2)
    months = {r.wr_dt for r in t.invoice_lines().where(F.col("rcv_ts") > F.lit(cutoff)).select("wr_dt").distinct().collect()}
    changed = runs.late_line_restatement(spark, sf0001, cutoff, str(tmp_path))
    assert {r.YM for r in changed.select("YM").distinct().collect()} <= months
    stored = StoredTable(spark, f"{tmp_path}/share_cube", "YM")
    assert set(stored.labels()) == months
    assert bag(stored.read()) == bag(MonthlyChain(t, sorted(months)).share_cube)
    assert runs.late_line_restatement(spark, sf0001, newest).count() == 0
