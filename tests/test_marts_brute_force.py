"""Marts and the fiscal rollup rebuilt in plain Python from tagged lines and the master."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradeshare.plans import jobs
from tradeshare.sources.tables import Tables


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    t = Tables(spark, sf001)
    c = jobs.chain(spark, sf001)
    tagged = [r.asDict() for r in c.tagged.collect()]
    items = {r["item_id"]: r.asDict() for r in t.liquor_items().filter("use_yn = 'Y'").collect()}
    lists = defaultdict(set)
    for r in t.company_lists().collect():
        lists[r["list_cd"]].add(r["com_rgno"])
    master = {r["COM_RGNO"]: r.asDict() for r in c.company_master.collect()}
    return c, tagged, items, lists, master


def on_trade(item_text):
    """A channel field 3 before a short type or a type run into the name; or an empty one, then 유흥 after the type."""
    fields = item_text.replace(":", ";").replace(" ", "").split(";")
    for i in range(1, len(fields) - 1):
        following, closed = fields[i + 1], i + 2 < len(fields)
        short = closed and len(following) <= 2 and (following == "" or following.isdecimal())
        digits = len(following) - len(following.lstrip("0123456789"))
        run_in = digits in (1, 2) and following[digits : digits + 1].isalpha()
        if fields[i] in ("3", "03") and (short or run_in):
            return True
        if fields[i] == "" and short and "유흥" in ";".join(fields[i + 2 :]):
            return True
    return False


def test_trade_geo_mart(spark, sf001, inputs):
    c, tagged, items, lists, master = inputs
    strict = [r for r in tagged if on_trade(r["item_nm"])]
    plant_customers = {r["byr_rgno"] for r in strict if r["sup_rgno"] in lists["plant"]}
    drop = lists["plant"] | lists["direct_account"] | plant_customers
    sums = defaultdict(lambda: [0.0, 0.0, 0.0])
    for r in strict:
        it = items.get(r["ITEM"])
        if it is None or it["kind"] not in ("beer", "soju") or r["byr_rgno"] in drop:
            continue
        s = sums[(r["sup_rgno"], r["byr_rgno"], r["ITEM"])]
        s[0] += r["QTY"]
        s[1] += r["QTY"] * it["vsl_size"]
        s[2] += r["sup_amt"]

    def fill(v):
        return "전체" if v is None or v == "" else v

    expected = {}
    for (sup, byr, item), (qty, qt, amt) in sums.items():
        m = master.get(byr)
        if m is None or m["ADDR1"] is None or m["POST_CD"] is None:
            continue
        sm = master.get(sup) or {}
        geo = tuple(fill(m[k]) for k in ("ADDR1", "ADDR2", "ADDR3D", "ADDR3R", "POST_CD"))
        expected[(sup, byr, item)] = (round(qty, 6), round(qt, 6), round(amt, 6), *geo, fill(sm.get("ADDR1")), fill(sm.get("ADDR2")))
    got = {
        (r["SUP_RGNO"], r["BYR_RGNO"], r["ITEM"]): (round(r["QTY"], 6), round(r["QT"], 6), round(r["AMT"], 6), r["ADDR1"], r["ADDR2"], r["ADDR3D"], r["ADDR3R"], r["POST_CD"], r["SUP_ADDR1"], r["SUP_ADDR2"])
        for r in jobs.trade_geo_mart(spark, sf001).collect()
    }
    assert got == expected


def test_menu_rollup(spark, sf001, inputs):
    c, tagged, items, lists, master = inputs
    regrouped = {r["COM_RGNO"]: r.asDict() for r in c.regrouped_master.collect()}
    members = defaultdict(set)
    for r in c.membership.collect():
        members[r["FLTR_ID"]].add(r["ITEM_ID"])
    menus = c.tables.share_menus().filter("use_yn = 'Y'").collect()
    latest = {}
    for m in menus:
        if m["mn_id"] not in latest or m["crtn_ym"] > latest[m["mn_id"]]["crtn_ym"]:
            latest[m["mn_id"]] = m

    def part(v):
        return "주소없음" if v is None or v == "" else v

    lines = []
    for r in tagged:
        it = items.get(r["ITEM"])
        g = regrouped.get(r["byr_rgno"])
        if it is None or it["kind"] not in ("beer", "whisky") or r["byr_rgno"] in lists["wholesaler"] or g is None:
            continue
        lines.append((r, it, (part(g["ADDR1"]), part(g["ADDR2"]), part(g["ADDR3D"]))))
    cells = defaultdict(lambda: [0.0, 0.0, 0.0, set()])
    for mn, m in latest.items():
        market, target = members[m["fltr_id1"]], members[m["fltr_id1"]] & members[m["fltr_id2"]]
        for r, it, (p1, p2, p3) in lines:
            for side, ok in (("DENO", r["ITEM"] in market), ("NUME", r["ITEM"] in target)):
                if not ok:
                    continue
                for place in (("전국", "전체", "전체", 0), (p1, "전체", "전체", 0), (p1, p2, "전체", 1), (p1, p2, p3, 2)):
                    cell = cells[(mn, side, *place)]
                    cell[0] += r["QTY"] * it["vsl_size"]
                    cell[1] += r["QTY"]
                    cell[2] += r["sup_amt"]
                    cell[3].add(r["byr_rgno"])
    expected = {k: (round(v[0], 4), round(v[1], 4), round(v[2], 4), len(v[3])) for k, v in cells.items()}
    got = {
        (r["MN_ID"], r["SIDE"], r["ADDR1"], r["ADDR2"], r["ADDR3"], r["ADDR_LVL"]): (round(r["VOL"], 4), round(r["BOTTLES"], 4), round(r["AMT"], 4), r["BYR"])
        for r in jobs.menu_rollup(spark, sf001).collect()
    }
    assert got == expected


def test_brand_share_report(spark, sf001, inputs):
    c, tagged, items, lists, master = inputs
    all_items = {r["item_id"]: r.asDict() for r in c.tables.liquor_items().collect()}
    zones = {(r["addr1"], r["addr2"]): r["branch"] for r in c.tables.geo_zones().collect()}
    rows = [(r["ADDR1"], r["ADDR2"], all_items[r["ITEM"]], r["QT"] / 1000.0, r["AMT"]) for r in c.brand_mart.collect()]

    def members(it):
        b, h, m = it["brnd_nm"], it["hk_ctgy_nm"], it["mkt_ctgy_nm"]
        return {("Total", "Total", "Total"), (b, "Total", "Total"), (b, h, "Total"), (b, "Total", m), (b, h, m)}

    catalogue = {mem for it in items.values() for mem in members(it)}
    totals, cats, sold = defaultdict(lambda: [0.0, 0.0]), defaultdict(lambda: [0.0, 0.0]), defaultdict(lambda: [0.0, 0.0])
    for a1, a2, it, q, a in rows:
        totals[(a1, a2)][0] += q
        totals[(a1, a2)][1] += a
        cats[(a1, a2, it["mkt_ctgy_nm"])][0] += q
        cats[(a1, a2, it["mkt_ctgy_nm"])][1] += a
        for mem in members(it):
            sold[(a1, a2, *mem)][0] += q
            sold[(a1, a2, *mem)][1] += a

    def share(v, t):
        return 0.0 if t == 0 else 100.0 * v / t

    expected = {}
    for (a1, a2), tot in totals.items():
        for mem in catalogue:
            for i, measure in enumerate(("Quantity", "Amount")):
                v = sold.get((a1, a2, *mem), [0.0, 0.0])[i]
                ct = tot[i] if mem[2] in (None, "Total") else cats.get((a1, a2, mem[2]), [0.0, 0.0])[i]
                expected[(a1, a2, *mem, measure)] = (round(v, 4), round(share(v, tot[i]), 4), round(share(v, ct), 4), zones.get((a1, a2)))
    got = {
        (r["ADDR1"], r["ADDR2"], r["BRNDNM"], r["HK_CTGY_NM"], r["MKT_CTGY_NM"], r["MEASURE"]): (round(r["VALUE"], 4), round(r["MKT_SHARE"], 4), round(r["CTGY_SHARE"], 4), r["BRANCH"])
        for r in jobs.brand_share_report(spark, sf001).collect()
    }
    assert got == expected


def test_top_spend_panel_and_contribution(spark, sf001, inputs):
    c, tagged, items, lists, master = inputs
    codes = {r["ITEM_ID"]: r["MKT_CD"] for r in jobs.market_codes(spark, sf001).collect()}
    order = {}
    for r in c.tables.geo_zones().collect():
        order[r["addr1"]] = min(order.get(r["addr1"], 10**9), r["addr1_order"])
    ebm = [r.asDict() for r in c.end_buyer_mart.collect()]
    spend = defaultdict(float)
    for r in ebm:
        if codes.get(r["ITEM"]) in ("B01", "B02", "B03", "B04", "S01", "S02", "S03"):
            spend[r["BYR_RGNO"]] += r["AMT"]
    eligible = {k for k, m in master.items() if m["ADDR_TYPE"] in ("NEW", "FIX") and (m["LEN"] or 0) > 0}
    cand = [(k, v) for k, v in spend.items() if k in eligible and v > 0]
    cand.sort(key=lambda kv: (-kv[1], order.get(master[kv[0]]["ADDR1"], float("inf")), kv[0]))
    expected = {k: (i + 1, round(v, 4)) for i, (k, v) in enumerate(cand[:200_000])}
    got = {r["COM_RGNO"]: (r["RANK"], round(r["SPEND"], 4)) for r in jobs.top_spend_panel(spark, sf001).collect()}
    assert got == expected

    panel = set(expected)
    rows = [r for r in ebm if r["BYR_RGNO"] in panel and r["ITEM"] in codes]
    prov = defaultdict(lambda: [0.0, 0.0])
    per = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    for r in rows:
        code = codes[r["ITEM"]]
        cases = r["QT"] / (10800.0 if code.startswith("S") else 10000.0)
        p = master[r["BYR_RGNO"]]["ADDR1"]
        prov[p][0] += cases
        prov[p][1] += r["AMT"]
        x = per[(r["BYR_RGNO"], code, p)]
        x[0] += cases
        x[1] += r["AMT"]
        if r["MFG_CD"] == "M01":
            x[2] += cases
            x[3] += r["AMT"]
    want = {(k, code): tuple(round(100.0 * x[i] / prov[p][i % 2], 6) for i in range(4)) for (k, code, p), x in per.items()}
    got2 = {
        (r["COM_RGNO"], r["MKT_CD"]): (round(r["QT_RETAILER_RATIO"], 6), round(r["AMT_RETAILER_RATIO"], 6), round(r["QT_CLIENT_RATIO"], 6), round(r["AMT_CLIENT_RATIO"], 6))
        for r in jobs.retailer_contribution(spark, sf001).collect()
    }
    assert got2 == want
