"""The company master rebuilt in plain Python from the month's base lines and inputs."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

from pyspark.sql import functions as F

from tradeshare.plans import jobs
from tradeshare.sources.tables import Tables


class Page(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hits, self.roads, self.lots, self.alert, self.total, self._in_alert = [], [], [], "", 0, False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        cls = a.get("class", "")
        if tag == "li" and cls == "hit":
            self.hits.append(a.get("data-building_code", ""))
        elif tag == "span" and cls == "road":
            self.roads.append(a.get("data-building_code", ""))
        elif tag == "span" and cls == "lot":
            self.lots.append(a.get("data-building_code", ""))
        elif tag == "p" and cls == "alert":
            self._in_alert = True
        elif tag == "div" and cls == "pager":
            self.total = int(a.get("data-pagetotal") or 0)

    def handle_endtag(self, tag):
        if tag == "p":
            self._in_alert = False

    def handle_data(self, data):
        if self._in_alert:
            self.alert += data


def resolve(html: str):
    p = Page()
    p.feed(html)
    hits = p.total * len(p.hits)

    def parcels(xs):
        return len({x[:19] for x in xs if x != ""})

    ok = hits > 0 and p.alert.strip() == "" and all(parcels(g) <= 1 for g in (p.hits, p.roads, p.lots))
    if not ok:
        return None
    first = [g[0] if g else "" for g in (p.hits, p.roads, p.lots)]
    return next((c for c in first if c != ""), "")


def test_company_master_matches_plain_python(spark, sf001):
    t = Tables(spark, sf001)
    c = jobs.chain(spark, sf001)
    ym = c.ym
    base = [r.asDict() for r in c.base.collect()]
    dic = {(r["name"], r["item_sz"]): r["item"] for r in c.dictionary.filter(F.col("saw") == "봄").collect()}

    def cls(r):
        item = dic.get((r["NAME"], r["SIZE_ML"]))
        if item is None:
            return "other"
        return "beer" if item[:2] in ("BR", "BZ") else "soju" if item[:2] == "SJ" else "other"

    evidence = defaultdict(float)
    for r in base:
        k = cls(r)
        for role, rg, nm, ad in (("SUP", r["sup_rgno"], r["sup_nm"], r["sup_addr"]), ("BYR", r["byr_rgno"], r["byr_nm"], r["byr_addr"])):
            evidence[(role, rg, nm, ad.strip() if ad is not None else None, k)] += r["sup_amt"]

    pages = {}
    for r in t.address_pages().filter("page_no = 1").collect():
        if r["src_adrs"] not in pages or r["fetched_ts"] > pages[r["src_adrs"]][0]:
            pages[r["src_adrs"]] = (r["fetched_ts"], r["html"])
    cache = {r["src_adrs"]: r["bldng_mgmt_nmb"] for r in t.address_cache().collect()}
    addrs = {a.strip() for r in base for a in (r["sup_addr"], r["byr_addr"]) if a is not None and a.strip() != ""}
    for a in addrs:
        key = re.sub(r"\d층", "", re.sub(r"\([^)]*\)", "", a), flags=re.ASCII).strip()
        if key in pages:
            code = resolve(pages[key][1])
            if code is not None:
                cache[a] = code

    rank = {"beer": 1, "soju": 2, "other": 3}
    collapsed = {}
    for (role, rg, nm, ad, k), amt in evidence.items():
        bmn = cache.get(ad, "") if ad is not None else ""
        key = (role, rg, nm, k, amt, bmn)
        if key not in collapsed or (ad is not None and (collapsed[key] is None or ad < collapsed[key])):
            collapsed[key] = ad
    by_com = defaultdict(list)
    for (role, rg, nm, k, amt, bmn), ad in collapsed.items():
        if bmn != "":
            by_com[rg].append((rank[k], -amt, ad, bmn, nm))
    rep = {}
    for rg, rows in by_com.items():
        rows.sort(key=lambda x: (x[0], x[1], x[2] is None, x[2] or "", x[3]))
        named = [x for x in rows if x[4] is not None]
        rep[rg] = (rows[0][3], named[0][4] if named else None, len({x[3] for x in rows}))

    buildings = {r["BD_MNG_NO"]: r for r in c.buildings.collect()}
    by_parcel = defaultdict(list)
    for b in buildings.values():
        by_parcel[b["PNU"]].append(b["BD_MNG_NO"])

    def official(b):
        return ",".join(x for x in (b["SD_NM"], b["SGG_NM"], b["BJD_NM"], b["DNUM"], b["RD_NM"], b["RNUM"], b["ZIP_CD"]) if x is not None)

    names = defaultdict(lambda: defaultdict(float))
    for r in base:
        for rg, nm in ((r["sup_rgno"], r["sup_nm"]), (r["byr_rgno"], r["byr_nm"])):
            if rg is not None and nm is not None:
                names[rg][nm] += r["sup_amt"]
    rep_name = {rg: min(d.items(), key=lambda kv: (-kv[1], kv[0]))[0] for rg, d in names.items()}

    overrides = {r["com_rgno"]: r.asDict() for r in t.company_overrides().collect()}
    new = {}
    for rg, (bmn, nm, n) in rep.items():
        if rg in overrides:
            continue
        b = buildings.get(bmn) or (buildings[min(by_parcel[bmn[:19]])] if by_parcel.get(bmn[:19]) else None)
        if b is None:
            continue
        tok = official(b).replace(" ", ",").split(",")
        if len(tok) == 7:
            a1, a2, d3, dn, r3, rn, pc = tok
        elif len(tok) == 8:
            a1, a2, d3, dn, r3, rn, pc = tok[0], tok[1] + " " + tok[2], *tok[3:]
        else:
            continue
        new[rg] = (rep_name.get(rg, nm), a1, a2, d3, r3, d3 + " " + r3, dn, rn, pc, n, "NEW", ym)
    prev = {r["com_rgno"]: r.asDict() for r in t.company_master_prev().collect() if r["addr1"] is not None}
    ids = {x for r in base for x in (r["sup_rgno"], r["byr_rgno"]) if x is not None} | set(overrides)
    cols = ["com_nm", "addr1", "addr2", "addr3d", "addr3r", "addr3", "dnum", "rnum", "post_cd", "len", "addr_type"]
    expected = {}
    for rg in ids:
        if rg in overrides:
            o = overrides[rg]
            expected[rg] = (*[o[k] for k in cols[:-1]], "FIX", ym)
        elif rg in new:
            expected[rg] = new[rg]
        elif rg in prev:
            p = prev[rg]
            expected[rg] = (rep_name.get(rg, p["com_nm"]), *[p[k] for k in cols[1:]], p["addr_date"])
        else:
            expected[rg] = (rep_name.get(rg),) + (None,) * 11
    got = {r["COM_RGNO"]: tuple(r)[1:] for r in jobs.company_master(spark, sf001).collect()}
    assert got == expected
