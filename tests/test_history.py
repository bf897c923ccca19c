"""Jobs over the whole history in one plan, against the same work month by month."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tradeshare.functions.calendar import shift_month
from tradeshare.operators import company, dictionary
from tradeshare.plans import publish, runs
from tradeshare.plans.monthly import MonthlyChain, data_months
from tradeshare.session import materialize
from tradeshare.sources.stored import StoredTable
from tradeshare.sources.tables import Tables


def monthly_masters(months, base, components, names, overrides, previous):
    for m in months:
        of = lambda df, c="YM": df.where(F.col(c) == m)
        master = materialize(company.company_master([m], of(base, "wr_dt"), of(components), of(names), overrides, previous), "master")
        previous = master.drop("YM").toDF(*[c.lower() for c in master.columns if c != "YM"])
        yield from (tuple(r) for r in master.collect())


def test_carried_masters_equal_the_loop(spark, sf0001):
    t = Tables(spark, sf0001)
    months = data_months(t)[-6:]
    c = MonthlyChain.shared(t, months)
    parts = (c.base, c.components, c.rep_name, t.company_overrides(), t.company_master_prev())
    want = Counter(monthly_masters(months, *parts))
    assert Counter(tuple(r) for r in company.company_master_history(months, *parts).collect()) == want


def test_carried_addresses_stop_at_missed_months(spark):
    """Companies made up for the test: one resolved once, one missing a month, one without a name, one fixed."""
    months = ["202201", "202202", "202203", "202204"]
    trades = [("202201", "A"), ("202202", "A"), ("202203", "A"), ("202204", "A"), ("202201", "B"), ("202203", "B"), ("202204", "B"), ("202202", "C"), ("202203", "C"), ("202204", "F"), ("202201", "P"), ("202202", "P")]
    base = spark.createDataFrame([(m, c, None) for m, c in trades], "wr_dt string, sup_rgno string, byr_rgno string")
    fields = company.MASTER_COLUMNS
    kinds = {"LEN": "int"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in fields)
    row = lambda c, name, a1, ym: tuple({"COM_RGNO": c, "COM_NM": name, "ADDR1": a1, "LEN": 1, "ADDR_TYPE": "NEW", "ADDR_DATE": ym}.get(f) for f in fields)
    resolved = [("202201", *row("B", "b1", "Seoul", "202201")), ("202202", *row("A", None, "Busan", "202202")), ("202202", *row("C", "c", None, "202202"))]
    components = spark.createDataFrame(resolved, "YM string, " + schema)
    names = spark.createDataFrame([("202203", "A", "a3"), ("202204", "B", "b4"), ("202202", "P", None), ("202201", "A", "a1")], "YM string, COM_RGNO string, COM_NM string")
    overrides = spark.createDataFrame([row("F", "fixed", "Jeju", None)], schema).toDF(*[c.lower() for c in fields]).drop("addr_date")
    previous = spark.createDataFrame([row("P", "p", "Ulsan", "202112"), row("B", "b0", "Daegu", "202112")], schema).toDF(*[c.lower() for c in fields])
    parts = (base, components, names, overrides, previous)
    want = Counter(monthly_masters(months, *parts))
    assert Counter(tuple(r) for r in company.company_master_history(months, *parts).collect()) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lines_get_the_dictionary_of_their_month_and_feed(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    entries = {}
    for m in {shift_month(x, -k) for x in data_months(t) for k in (0, 2)}:
        for r in dictionary.newest_per_key(t.item_dictionary().where(F.col("wr_dt") <= m)).collect():
            entries[m, r.name, float(r.item_sz)] = (r.item, r.wr_dt)
    got = runs.feed_dictionary_tagging(spark, t.root).collect()
    assert len(got) == MonthlyChain.shared(t, data_months(t)).base.count() > 0
    assert any(r.ITEM for r in got)
    for r in got:
        as_of = shift_month(r.wr_dt, -2) if r.feed == "inv" else r.wr_dt
        assert (r.ITEM, r.DICT_YM) == entries.get((as_of, r.NAME, r.SIZE_ML), (None, None))


def test_lines_are_published_only_when_all_came_through_once(spark, sf0001, tmp_path, monkeypatch):
    t = Tables(spark, sf0001)
    c = MonthlyChain.shared(t, data_months(t)[-1])
    publish.publish_tagged(c, str(tmp_path))
    assert StoredTable(spark, f"{tmp_path}/base_tagged", "YM").read().count() == c.base.count()
    assert publish.publish_tagged_history(c, str(tmp_path))
    twice = t.with_table("item_dictionary", t.item_dictionary())
    doubled = MonthlyChain(twice, c.months)
    monkeypatch.setattr(doubled, "tag", lambda base: c.tag(base).unionByName(c.tag(base)), raising=False)
    publish.publish_tagged(doubled, f"{tmp_path}/failed")
    assert StoredTable(spark, f"{tmp_path}/failed/base_tagged", "YM").read() is None


def test_feed_delivery_replaces_its_month(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    c = MonthlyChain.shared(t, data_months(t)[-1])
    distributor = t.liquor_items().where("kind = 'beer'").first().dist_nm
    audits = [tuple(publish.publish_feed(c, str(tmp_path), distributor).first()) for _ in range(2)]
    assert audits[0] == audits[1] and audits[0][1] == audits[0][2] > 0


def test_progress_counts_entries_and_checks(spark):
    """Two known keys and a new one, and a log that checked two of them; made up for the test."""
    schema = "wr_dt string, barcode string, type string, name string, item_sz double, item_up double, amt double, item string, saw string"
    entries = spark.createDataFrame([("202211", None, "01", n, 500.0, 1.0, 1.0, "I1", saw) for n, saw in [("a", None), ("b", "안봄")]], schema)
    keys = spark.createDataFrame([("a", 500.0, "봄"), ("c", 500.0, "안봄")], "NAME string, SIZE_ML double, SAW string")
    log = [("202212", "b", 500.0, None, "1"), ("202212", "b", 500.0, "2", None), ("202212", "c", 500.0, "1", None), ("202211", "a", 500.0, "1", "1"), ("202212", "x", 500.0, "1", "1")]
    reviews = spark.createDataFrame(log, "ym string, name string, item_sz double, category_idx string, predict_label string")
    got = {r.SAW: tuple(r)[2:] for r in dictionary.dictionary_progress("202212", keys, entries, reviews).collect()}
    assert got == {"봄": (1, 1, 0, pytest.approx(100 / 3), 0, 0), "안봄": (2, 1, 1, pytest.approx(200 / 3), 1, 1)}
