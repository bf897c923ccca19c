"""Returns, share drivers and lost suppliers against plain rebuilds."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tradeshare.functions.calendar import shift_month
from tradeshare.operators import movement
from tradeshare.plans import jobs, runs
from tradeshare.plans.monthly import MonthlyChain, reporting_month
from tradeshare.sources.tables import Tables


def charged(months):
    """Returns charged month by month to a list of open sales; made for small numbers."""
    open_sales, out = [], {}
    for ym in sorted(months):
        sold, back = months[ym]
        open_sales.append([ym, sold])
        out[ym] = [sold, 0.0, 0.0]
        for sale in reversed(open_sales):
            taken = min(back, sale[1])
            sale[1] -= taken
            out[sale[0]][1] += taken
            back -= taken
        out[ym][2] = back
    return {ym: (s, r, s - r, u) for ym, (s, r, u) in out.items()}


def test_returns_follow_the_latest_open_sale(spark):
    rng = random.Random(3)
    lines = [(f"2022{rng.randrange(1, 13):02d}", "S", rng.choice(["A", "B", None]), rng.choice(["I1", "I2", "9999"]), float(rng.randrange(-6, 7))) for _ in range(400)]
    months = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for ym, s, b, i, q in lines:
        if i != "9999":
            months[s, b, i][ym][q < 0] += abs(q)
    want = {(ym, *key, *row) for key, m in months.items() for ym, row in charged(m).items()}
    tagged = spark.createDataFrame(lines, "wr_dt string, sup_rgno string, byr_rgno string, ITEM string, QTY double")
    items = spark.createDataFrame([("I1",), ("I2",)], "item_id string")
    got = [tuple(r) for r in movement.returns_by_sale_month(tagged, items).collect()]
    assert len(got) == len(want) and set(got) == want


def test_drivers_add_up_to_the_change_of_share(spark, sf001):
    t = Tables(spark, sf001)
    m = reporting_month(t)
    p = shift_month(m, -1)
    c = MonthlyChain.shared(t, [p, m])
    members = defaultdict(set)
    for r in c.membership.collect():
        members[r.FLTR_ID].add(r.ITEM_ID)
    volume = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    mart = c.trade_geo_mart.collect()
    for menu in jobs.effective_menus(spark, sf001).collect():
        market = members[menu["fltr_id1"]]
        for r in mart:
            if r.ITEM in market:
                cell = volume[menu["mn_id"], r.ADDR1]
                cell[0 if r.YM == m else 1] += r.QT
                cell[2 if r.YM == m else 3] += r.QT * (r.ITEM in members[menu["fltr_id2"]])
    want = {k: 100 * (t1 / a1 - t0 / a0) for k, (a1, a0, t1, t0) in volume.items() if a1 > 0 and a0 > 0}
    got = defaultdict(float)
    for r in runs.share_change_drivers(spark, sf001).collect():
        got[r.MN_ID, r.ADDR1] += r.CHANGE
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)


def test_lost_suppliers(spark, sf001):
    t = Tables(spark, sf001)
    m = reporting_month(t)
    now, before = (jobs.liquor_line_extraction(spark, sf001, x).collect() for x in (m, shift_month(m, -1)))
    raw = t.invoice_lines().where(f"wr_dt = '{m}'").select("sup_rgno", "byr_rgno").collect()
    spent = [defaultdict(float), defaultdict(float)]
    for k, lines in enumerate((before, now)):
        for r in lines:
            spent[k][r.byr_rgno] += r.sup_amt
    want = {}
    for s in {r.sup_rgno for r in before} - {r.sup_rgno for r in now}:
        own = [r for r in before if r.sup_rgno == s]
        buyers = {r.byr_rgno for r in own} - {None}
        stay = [b for b in buyers if b in spent[1]]
        want[s] = (min(r.sup_nm for r in own), s in {r.sup_rgno for r in raw}, round(sum(r.sup_amt for r in own)), len(buyers), len(stay), len(buyers & {r.byr_rgno for r in raw}), round(sum(spent[0][b] for b in buyers)), round(sum(spent[1][b] for b in stay)))
    got = {r.SUP_RGNO: (r.SUP_NM, r.IN_RAW, round(r.AMT_PREV), r.BUYERS_PREV, r.BUYERS_NOW, r.BUYERS_RAW, round(r.BUYER_AMT_PREV), round(r.BUYER_AMT_NOW)) for r in jobs.lost_supplier_impact(spark, sf001).collect()}
    assert got == want and want
