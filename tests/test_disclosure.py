"""Disclosed cells against a plain search over all sums of places."""

from __future__ import annotations

import random

from tradeshare.operators.disclosure import disclosed_cells
from tradeshare.plans import jobs
from tradeshare.sources.tables import Tables


def disclosed(cells, undivided):
    """``cells`` maps (level, *place) of one menu to whether it is masked."""
    sums = []
    for whole in cells:
        level, a1, a2, a3, a3r, post = whole
        at = lambda lv, test: [c for c in cells if c[0] == lv and c != whole and test(c)]
        if level == "ANVR01" and a1 == "전국":
            sums.append([whole, *at("ANVR01", lambda c: True)])
        elif level == "ANVR01":
            sums.append([whole, *at("ANVR02", lambda c: c[1] == a1 and " " not in c[2])])
            if a1 in undivided:
                sums += [[whole, *at(lv, lambda c: c[1] == a1)] for lv in ("ANVR03", "ANVR05")]
        elif level == "ANVR02":
            sums.append([whole, *at("ANVR02", lambda c: c[1] == a1 and c[2].startswith(a2 + " "))])
            sums += [[whole, *at(lv, lambda c: c[1:3] == (a1, a2))] for lv in ("ANVR03", "ANVR05")]
        elif level == "ANVR03":
            sums.append([whole, *at("ANVR04", lambda c: c[1:4] == (a1, a2, a3))])
        elif level == "ANVR04":
            sums.append([whole, *at("ANVR06", lambda c: c[1:5] == (a1, a2, a3, a3r))])
        elif level == "ANVR05":
            sums.append([whole, *at("ANVR06", lambda c: c[1:3] == (a1, a2) and c[5] == post)])
    hidden, step, out = {c for c, masked in cells.items() if masked}, 0, {}
    while True:
        step += 1
        found = {left[0] for s in sums if len(s) > 1 and len(left := [c for c in s if c in hidden]) == 1}
        if not found:
            return out
        out |= dict.fromkeys(found, step)
        hidden -= found


def made_up_menu(rng):
    """Every cell of a few random places, masked at random; made up for the test."""
    cells = {("ANVR01", "전국", None, None, None, None)}
    for _ in range(60):
        a1, a2 = rng.choice([("P", "City East"), ("P", "City West"), ("P", "Gu"), ("Q", "Gun"), ("Q", "전체"), ("Sejong", "전체")])
        a3, a3r, post = rng.choice("xyz"), rng.choice("rst"), rng.choice("12")
        cells |= {("ANVR01", a1, None, None, None, None), ("ANVR03", a1, a2, a3, None, None), ("ANVR04", a1, a2, a3, a3r, None)}
        cells |= {("ANVR05", a1, a2, None, None, post), ("ANVR06", a1, a2, a3, a3r, post)}
        if a1 != "Sejong":
            cells |= {("ANVR02", a1, name, None, None, None) for name in {a2, a2.split(" ")[0]}}
    share = rng.choice([0, 0.1, 0.3, 0.6])
    return {c: rng.random() < share for c in sorted(cells, key=str)}


def test_disclosed_cells(spark):
    rng = random.Random(4)
    menus = {f"M{k}": made_up_menu(rng) for k in range(12)}
    rows = [("202212", m, *cell, "Y" if masked else "") for m, cells in menus.items() for cell, masked in cells.items()]
    cube = spark.createDataFrame(rows, "YM string, MN_ID string, LEVEL string, ADDR1 string, ADDR2 string, ADDR3D string, ADDR3R string, POST_CD string, YN string")
    zones = spark.createDataFrame([("P", "Gu"), ("P", "City West"), ("Q", "Gun"), ("Sejong", "")], "addr1 string, addr2 string")
    want = {(m, *cell, step) for m, cells in menus.items() for cell, step in disclosed(cells, {"Sejong"}).items()}
    got = [tuple(r)[1:] for r in disclosed_cells(cube, zones).collect()]
    assert len(got) == len(want) and set(got) == want
    assert max(step for *_, step in want) > 1


def test_nothing_masked_gives_nothing_away(spark, sf0001):
    cube = jobs.menu_share_report(spark, sf0001)
    assert disclosed_cells(cube.where("YN = ''"), Tables(spark, sf0001).geo_zones()).count() == 0
