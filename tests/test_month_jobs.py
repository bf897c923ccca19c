"""Completeness, maker switching, non-liquor texts and supplier corrections against plain-Python rebuilds.

Small rows are made up for the tests; the rebuilds also run on whole tables.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tradeshare.operators import dictionary, extract, monitor, verify
from tradeshare.plans import jobs, runs
from tradeshare.sources.tables import Tables


def number(ym):
    return int(ym[:4]) * 12 + int(ym[4:])


@pytest.mark.parametrize("month", ["202212", "202203"])
def test_month_completeness(spark, sf001, month):
    end = dt.datetime(number(month) // 12, number(month) % 12 + 1, 1) if month[4:] != "12" else dt.datetime(int(month[:4]) + 1, 1, 1)
    first = {}
    for r in Tables(spark, sf001).invoice_lines().select("feed", "iss_id", "item_no", "rcv_ts", "wr_dt").collect():
        if r["wr_dt"] <= month and r["rcv_ts"] < end:
            key = (r["feed"], r["iss_id"], r["item_no"])
            first[key] = min(first.get(key, (r["rcv_ts"], r["wr_dt"])), (r["rcv_ts"], r["wr_dt"]))
    lags = defaultdict(list)
    for (feed, _, _), (received, written) in first.items():
        lags[feed, written].append(max(0, received.year * 12 + received.month - number(written)))

    def lines(feed, written, k):
        return sum(lag <= k for lag in lags[feed, written])

    expected = {}
    for feed in {f for f, _ in lags}:
        months = [w for f, w in list(lags) if f == feed]
        age = {w: number(month) - number(w) for w in months}
        factor = []
        for k in range(max(age.values())):
            older = [w for w in months if age[w] > k]
            before = sum(lines(feed, w, k) for w in older)
            factor.append(sum(lines(feed, w, k + 1) for w in older) / before if before else 1.0)
        for w in months:
            whole = float(len(lags[feed, w]))
            for f in factor[age[w]:]:
                whole *= f
            expected[w, feed] = (age[w], len(lags[feed, w]), pytest.approx(whole))
    got = jobs.month_completeness(spark, sf001, month).collect()
    assert {(r["YM"], r["FEED"]): (r["AGE"], r["LINES"], r["EXPECTED_LINES"]) for r in got} == expected
    assert len(got) == len(expected) and all(0 < r["COMPLETE_PCT"] <= 100 for r in got)


def test_month_completeness_ignores_resent_copies_and_odd_months(spark):
    t = dt.datetime
    rows = [
        ("dti", "a", 1, t(2022, 1, 5), "202201"), ("dti", "a", 1, t(2022, 2, 5), "202201"),
        ("dti", "b", 1, t(2022, 2, 1), "202201"), ("dti", "c", 1, t(2022, 2, 9), "202202"),
        ("dti", "d", 1, t(2022, 3, 1), "202202"), ("dti", "e", 1, t(2022, 2, 1), "2022xx"), ("dti", "f", 1, None, "202202"),
    ]
    lines = spark.createDataFrame(rows, "feed string, iss_id string, item_no int, rcv_ts timestamp_ntz, wr_dt string")
    got = {r["YM"]: (r["LINES"], r["EXPECTED_LINES"], r["COMPLETE_PCT"]) for r in monitor.month_completeness("202202", lines).collect()}
    assert got == {"202201": (2, 2.0, 100.0), "202202": (1, 2.0, 50.0)}
    assert monitor.month_completeness("202202", lines.limit(0)).count() == 0


MART = "KIND string, BYR_RGNO string, MFG_CD string, QT double"


def test_maker_switching_by_hand(spark):
    prev = spark.createDataFrame([("beer", "x", "A", 9000.0), ("beer", "x", "B", 1000.0), ("beer", "gone", "A", 5000.0)], MART)
    now = spark.createDataFrame([("beer", "x", "A", 3000.0), ("beer", "x", "B", 3000.0), ("beer", "x", "C", 1000.0), ("soju", "x", "D", 1.0)], MART)
    # A lost 6 litres, B won 2 and C won 1: 3 litres moved, the rest left the market.
    moves = {(r["FROM_MFG"], r["TO_MFG"]): (r["VOL"], r["BUYERS"]) for r in verify.maker_switching(now, prev, "202212").collect()}
    assert moves == {("A", "B"): (pytest.approx(2.0), 1), ("A", "C"): (pytest.approx(1.0), 1)}
    back = {(r["TO_MFG"], r["FROM_MFG"]): (r["VOL"], r["BUYERS"]) for r in verify.maker_switching(prev, now, "202212").collect()}
    assert back == moves


def test_nonliquor_items_keep_their_first_month(spark, sf0001):
    t = Tables(spark, sf0001)
    none = spark.createDataFrame([], "item_nm string"), spark.createDataFrame([], "sup_rgno string")
    got = {r["ITEM_NM"]: r["FIRST_YM"] for r in extract.nonliquor_items("202212", t.invoice_lines(), t.company_lists(), *none).collect()}
    known = {}
    for month in ("202210", "202211", "202212"):
        texts = [r["ITEM_NM"] for r in jobs.blocklist_review(spark, sf0001, month).collect()]
        assert all(got[x] <= month for x in texts)
        known |= {x: month for x in texts if x not in known}
    assert known.items() >= {x: m for x, m in got.items() if m >= "202210"}.items()
    supplier = t.invoice_lines().where("wr_dt = '202212' AND item_nm IS NOT NULL").first()
    blocked = spark.createDataFrame([(supplier["sup_rgno"],)], "sup_rgno string")
    confirmed = spark.createDataFrame([(supplier["item_nm"],)], "item_nm string")
    more = {r["ITEM_NM"]: r["FIRST_YM"] for r in extract.nonliquor_items("202212", t.invoice_lines(), t.company_lists(), confirmed, blocked).collect()}
    assert more[supplier["item_nm"]] == "202212"


def test_supplier_item_correction(spark, sf001):
    c = jobs.chain(spark, sf001)
    barcodes = Counter(r["barcode"] for r in c.tables.liquor_items().where("use_yn = 'Y'").collect())
    item_of = {r["barcode"]: r["item_id"] for r in c.tables.liquor_items().where("use_yn = 'Y'").collect() if barcodes[r["barcode"]] == 1}
    tagged = c.tagged.collect()
    named = defaultdict(set)
    for r in tagged:
        if r["ITEM"] is not None and r["BARCODE"] is not None and r["BARCODE"][1:] in item_of:
            named[r["sup_rgno"], r["NAME"], r["SIZE_ML"], r["ITEM"]].add(item_of[r["BARCODE"][1:]])

    def corrected(r):
        items = named.get((r["sup_rgno"], r["NAME"], r["SIZE_ML"], r["ITEM"]), set())
        return next(iter(items)) if len(items) == 1 else r["ITEM"]

    key = ("iss_id", "item_no", "NAME", "rcv_ts")
    expected = Counter((*(r[k] for k in key), corrected(r), r["ITEM"]) for r in tagged)
    got = jobs.supplier_item_correction(spark, sf001).collect()
    assert Counter((*(r[k] for k in key), r["ITEM"], r["OLD_ITEM"]) for r in got) == expected


def test_given_corrections_match_exactly(spark, sf0001):
    c = jobs.chain(spark, sf0001)
    line = c.tagged.where("ITEM IS NOT NULL").first()
    given = spark.createDataFrame(
        [(line["sup_rgno"], line["NAME"], line["SIZE_ML"], line["ITEM"], "NEW")],
        "SUP_RGNO string, NAME string, SIZE_ML double, OLD_ITEM string, NEW_ITEM string",
    )
    got = dictionary.correct_items(c.tagged, given)
    same = f"sup_rgno = '{line['sup_rgno']}' AND NAME = '{line['NAME']}' AND SIZE_ML = {line['SIZE_ML']} AND OLD_ITEM = '{line['ITEM']}'"
    assert got.count() == c.tagged.count()
    assert got.where("ITEM = 'NEW'").count() == got.where(same).count() > 0


def test_packs_hold_every_part(spark, sf0001):
    monitoring = {r["PART"] for r in jobs.collection_monitoring(spark, sf0001).select("PART").distinct().collect()}
    assert {"collection_trend", "lost_supplier_impact", "lost_buyers"} <= monitoring
    checks = {r["PART"] for r in jobs.monthly_verification(spark, sf0001).select("PART").distinct().collect()}
    assert {"period_variance", "panel_continuity", "maker_mix_shift", "rule_coverage"} <= checks


def test_client_reports_are_delivered_once(spark, sf0001, tmp_path):
    first = {r["REPORT"]: (r["N_ROWS"], r["N_MASKED"]) for r in runs.client_reports_run(spark, sf0001, out_dir=str(tmp_path)).collect()}
    again = {r["REPORT"]: (r["N_ROWS"], r["N_MASKED"]) for r in runs.client_reports_run(spark, sf0001, out_dir=str(tmp_path)).collect()}
    assert len(first) == 7 and again == first
    cube = jobs.menu_share_report(spark, sf0001)
    assert first["menu_share_report"] == (cube.count(), cube.where("YN = 'Y'").count())
    assert spark.read.parquet(str(tmp_path / "menu_share_report_202212")).count() == cube.count()
    assert len(jobs.fiscal_flat_view(spark, sf0001).columns) == 18
