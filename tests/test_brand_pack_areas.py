"""Brand-pack shares of sales areas, rebuilt in plain Python from the trade mart."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tradeshare.operators import brand
from tradeshare.plans import jobs

LEVELS = {
    "AREA": [], "ANVR01": ["ADDR1"], "ANVR02": ["ADDR1", "ADDR2"], "ANVR03": ["ADDR1", "ADDR2", "ADDR3D"], "ANVR04": ["ADDR1", "ADDR2", "ADDR3D", "ADDR3R"],
    "ANVR05": ["ADDR1", "ADDR2", "POST_CD"], "ANVR06": ["ADDR1", "ADDR2", "ADDR3D", "ADDR3R", "POST_CD"],
}
MEASURES = ["MKT_VOL", "MKT_AMT", "MKT_BYR", "SHR_VOL", "SHR_AMT", "SHR_BYR"]


def test_shares_and_totals_of_overlapping_areas(spark, sf0001):
    mart = jobs.chain(spark, sf0001).trade_geo_mart
    rows = mart.collect()
    provinces = sorted({r.ADDR1 for r in rows})
    areas = {"north": provinces[:3], "coast": provinces[2:6], "empty": ["nowhere"]}
    market, target = defaultdict(lambda: [0.0, 0.0, set()]), defaultdict(lambda: [0.0, 0.0, set()])
    for r in rows:
        for area in (a for a, members in areas.items() if r.ADDR1 in members):
            for level, cols in LEVELS.items():
                place = tuple(r[c] if c in cols else "" for c in brand.PLACE)
                key = (area, r.KIND, r.VSL_TYPE_CD, r.VSL_SIZE, level, *((area, *place[1:]) if level == "AREA" else place))
                for sums in (market[key], target[*key, r.MFG_CD, r.BRND_NM]):
                    sums[0] += r.QT
                    sums[1] += r.AMT
                    sums[2].add(r.BYR_RGNO)
    part = lambda a, b: 100 * a / b if b else 0.0
    want = {}
    for key, (qt, amt, buyers) in target.items():
        m_qt, m_amt, m_buyers = market[key[:-2]]
        shares = (m_qt / 1000, m_amt / 100000, len(m_buyers), part(qt, m_qt), part(amt, m_amt), part(len(buyers), len(m_buyers)))
        want[key] = ("", *shares) if len(m_buyers) >= 3 else ("Y", *[0] * 6)
    got = brand.brand_pack_report(mart, areas).collect()
    assert len(got) == len(want) and {r.YN for r in got} == {"", "Y"}
    for r in got:
        flag, *values = want[r.AREA, r.KIND, r.VSL_TYPE_CD, r.VSL_SIZE, r.LEVEL, *[r[c] for c in brand.PLACE], r.MFG_CD, r.BRND_NM]
        assert r.YN == flag and [float(r[m]) for m in MEASURES] == pytest.approx(values, abs=0.0051)


def test_one_area_by_default(spark, sf0001):
    report = jobs.brand_pack_report(spark, sf0001)
    totals = report.where("LEVEL = 'AREA'")
    assert {r.ADDR1 for r in totals.collect()} == {"전국"}
