"""Reports worked out by hand on a few rows that are made up for the tests."""

from __future__ import annotations

import pytest

from tradeshare.operators import dictionary, panel, verify
from tradeshare.operators.extract import BASE_COLUMNS

ITEM = "item_id string, kind string, item_nm string, brnd_nm string, mfg_cd string, vsl_type_cd string, vsl_size int, barcode string, use_yn string, reg_dt string"
RULE = "fltr_id string, item_tbl_cd string, item_col_cd string, cnd_opr string, cnd_val string"


def tagged(spark, rows):
    """Lines with the given columns; all others are null."""
    schema = ", ".join(f"{c} {'double' if c == 'SIZE_ML' else 'string'}" for c in [*BASE_COLUMNS, "ITEM"])
    return spark.createDataFrame([tuple(r.get(c) for c in [*BASE_COLUMNS, "ITEM"]) for r in rows], schema)


def test_keyed_delta(spark):
    schema = "K string, L string, A double, B int"
    old = spark.createDataFrame([("a", None, 1.0, 5), ("b", "x", 2.0, 1), ("c", "y", None, 1), ("d", "z", 1.0, 1)], schema)
    new = spark.createDataFrame([("a", None, 9.0, 5), ("b", "x", 5.0, 2), ("c", "y", 4.0, 1), ("e", "z", 1.0, 1)], schema)
    got = {tuple(r) for r in verify.keyed_delta(old, new, ["K", "L"], ["A", "B"], 2.0).collect()}
    assert got == {("b|x", "A", 2.0, 5.0, -3.0, True), ("b|x", "B", 1.0, 2.0, -1.0, False), ("c|y", "A", None, 4.0, None, True)}


def test_change_audit(spark):
    cube = "MN_ID string, V double"
    old = spark.createDataFrame([("m1", 1.0), ("m2", 1.0), ("m3", 1.0), ("m4", None)], cube)
    new = spark.createDataFrame([("m1", 2.0), ("m2", 1.0), ("m3", 3.0), ("m4", None)], cube)
    rules = spark.createDataFrame([("f1", "BEER", "vsl_size", ">", "300"), ("f1", "BEER", "kind", "=", "beer"), ("f2", "BEER", None, None, None)], RULE)
    menus = spark.createDataFrame([("m1", "f0", "202201", "Y"), ("m1", "f1", "202202", "Y"), ("m2", "f2", "202201", "Y")], "mn_id string, fltr_id2 string, crtn_ym string, use_yn string")
    got = {tuple(r) for r in verify.change_audit(old, new, ["m2", "m3"], rules, menus).collect()}
    assert got == {("m1", "unexpected", "kind = beer; vsl_size > 300"), ("m2", "missing", None)}


def test_rule_coverage(spark):
    items = [("b1", "beer", "one", "x", "M1", "1", 500, "1", "Y", ""), ("b2", "beer", "two", "x", "M1", "2", 330, "2", "Y", ""), ("b3", "beer", "old", "x", "M1", "2", 330, "3", "N", ""), ("s1", "soju", "so", "y", "M2", "1", 360, "4", "Y", "")]
    rules = [("f1", "BEER", "vsl_size", "in", "500"), ("f1", "BEER", "vsl_size", "in", "777"), ("f2", "BEER", "mfg_cd", "=", "M2"), ("f3", "SOJU", "vsl_size", ">", "100")]
    membership = spark.createDataFrame([("f1", "b1"), ("f3", "s1")], "FLTR_ID string, ITEM_ID string")
    got = {tuple(r) for r in verify.rule_coverage(spark.createDataFrame(rules, RULE), spark.createDataFrame(items, ITEM), membership).collect()}
    assert got == {("item_unselected", "b2", None), ("filter_empty", "f2", None), ("value_unmatched", "f1", "vsl_size in 777"), ("value_unmatched", "f2", "mfg_cd = M2")}


def test_period_variance(spark):
    schema = "KIND string, ITEM string, VSL_TYPE_CD string, MFG_CD string, QT double, AMT double"
    now = spark.createDataFrame([("beer", "BR1", "3", "M1", 30.0, 3.0), ("beer", "BZ1", "1", "M2", 10.0, 1.0), ("soju", "SJ1", "1", "M1", 60.0, 6.0)], schema)
    before = spark.createDataFrame([("beer", "BR1", "3", "M1", 10.0, 3.0), ("beer", "BZ1", "1", "M2", 10.0, 2.0)], schema)
    got = {r.POPULATION: r for r in verify.period_variance(now, before, "202212", "previous_month", ["M1"]).collect()}
    assert set(got) == {"beer", "beer_domestic", "beer_import", "beer_draught", "soju", "all"}
    beer, everything, soju = got["beer"], got["all"], got["soju"]
    assert tuple(beer)[3:] == pytest.approx((40.0, 30.0, 4.0, 3.0, 0.75, 1.0, 2.0, 0.25))
    assert (everything.MKT_VOL, everything.SHARE, everything.MKT_GROWTH) == pytest.approx((100.0, 0.9, 4.0))
    assert (soju.SHARE, soju.MKT_GROWTH, soju.SHARE_CHANGE) == (1.0, None, None)
    assert (got["beer_import"].CLIENT_VOL, got["beer_draught"].MKT_VOL) == (None, 30.0)


def test_quota_panel(spark):
    sales = [("a", "M2", 5000.0), ("b", "M2", 9000.0), ("c", "M1", 4000.0), ("c", "M2", 4000.0), ("d", "M1", 1000.0), ("d", "M2", 3000.0), ("e", "M2", 9000.0), ("f", "M2", 99000.0), ("g", "M2", -5.0)]
    mart = spark.createDataFrame([("202212", *s) for s in sales], "YM string, BYR_RGNO string, MFG_CD string, QT double")
    places = [("a", "NEW", 1, "P1"), ("b", "FIX", 1, "P1"), ("c", "NEW", 2, "P1"), ("d", "NEW", 1, "P1"), ("e", "NEW", 1, "P0"), ("f", "OLD", 1, "P1"), ("g", "NEW", 1, "P1")]
    master = spark.createDataFrame([("202212", *p, "1") for p in places], "YM string, COM_RGNO string, ADDR_TYPE string, LEN int, ADDR1 string, POST_CD string")
    zones = spark.createDataFrame([("P1", 2), ("P0", 1)], "addr1 string, addr1_order int")
    got = {tuple(r) for r in panel.quota_panel(mart, master, zones, ["M1"], 2, 5).collect()}
    assert got == {("202212", "noncustomer", 1, "e", 18.0, 0.0), ("202212", "noncustomer", 2, "b", 18.0, 0.0), ("202212", "loyal", 1, "c", 16.0, 8.0)}


def test_barcode_consensus(spark):
    line = lambda name, code, item, kind=None: {"NAME": name, "SIZE_ML": 500.0, "BARCODE": code, "ITEM": item, "TYPE": kind}
    rows = [line("a", "R1", "I1", "02"), line("a", "R1", "I1", "01"), line("a", "R2", "I2"), line("b", "R1", "I1"), line("c", "R1", "I3"), line("d", None, "I4"), line("e", "R9", None)]
    got = {r.NAME: (r.BARCODE, r.ITEM, r.TYPES, r.MAJ_ITEM, r.MINORITY) for r in dictionary.barcode_consensus(tagged(spark, rows)).collect()}
    assert got == {"a": ("R1", "I1", ["01", "02"], "I1", False), "b": ("R1", "I1", [], "I1", False), "c": ("R1", "I3", [], "I1", True), "d": ("", "I4", [], None, False), "e": ("R9", None, [], None, False)}


def test_regional_retag_by_the_province_of_the_month(spark):
    line = lambda ym, buyer, item: {"wr_dt": ym, "byr_rgno": buyer, "ITEM": item}
    lines = tagged(spark, [line("202211", "a", "?"), line("202212", "a", "?"), line("202212", "b", "?"), line("202212", "a", "I1"), line("202212", None, "?")])
    master = spark.createDataFrame([("202211", "a", "P1"), ("202212", "a", "P2")], "YM string, COM_RGNO string, ADDR1 string")
    rules = spark.createDataFrame([("?", ["P1"], "in", "out")], "PLACEHOLDER string, PROVINCES array<string>, INSIDE string, OUTSIDE string")
    got = sorted(((r.wr_dt, r.byr_rgno or "", r.ITEM) for r in dictionary.regional_retag(lines, master, rules).collect()))
    assert got == [("202211", "a", "in"), ("202212", "", "?"), ("202212", "a", "I1"), ("202212", "a", "out"), ("202212", "b", "?")]
