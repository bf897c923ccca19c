"""Single rules of the reports, each on a few rows made for it."""

from __future__ import annotations

import datetime as dt

import pytest

from tradeshare.operators import brand, dictionary, share
from tradeshare.operators.extract import INVOICE_COLUMNS
from tradeshare.sources.tables import INVOICE_LINES
from tradeshare.streaming.invoice_stream import latest_versions

ZONES = [("Seoul", "Gangnam", "Z1", "North"), ("Gyeonggi", "Suwon Paldal", "Z2", "South"), ("Sejong", "", "Z3", "South")]
MART = "YM string, SUP_RGNO string, BYR_RGNO string, ITEM string, ADDR1 string, ADDR2 string, ADDR3D string, ADDR3R string, POST_CD string, QT double, AMT double"
ITEMS = "item_id string, brnd_nm string, hk_ctgy_nm string, mkt_ctgy_nm string, use_yn string"


@pytest.fixture
def zones(spark):
    return spark.createDataFrame(ZONES, "addr1 string, addr2 string, level2w string, branch string")


@pytest.fixture
def menus(spark):
    return spark.createDataFrame([("202212", "M1", "W", "F1", "F1")], "YM string, mn_id string, mn_type_cd string, fltr_id1 string, fltr_id2 string")


@pytest.fixture
def membership(spark):
    return spark.createDataFrame([("F1", "I1")], "FLTR_ID string, ITEM_ID string")


def mart(spark, places, amt=10.0):
    rows = [("202212", f"S{i}", f"B{i}", "I1", a1, a2, "d", "r", "1", 1000.0, amt) for i, (a1, a2) in enumerate(places)]
    return spark.createDataFrame(rows, MART)


def test_equal_dictionary_entries_keep_the_greatest_barcode_and_type(spark):
    rows = [("202201", b, t, "x", 500.0, 1.0, 1.0, "I1", None) for b, t in [("R1", "01"), ("R2", "01"), ("R2", "02"), (None, "09")]]
    schema = "wr_dt string, barcode string, type string, name string, item_sz double, item_up double, amt double, item string, saw string"
    kept = dictionary.newest_per_key(spark.createDataFrame(rows, schema)).collect()
    assert [(r.barcode, r.type) for r in kept] == [("R2", "02")]


def test_equal_line_copies_are_decided_in_column_order(spark):
    base = dict.fromkeys(INVOICE_COLUMNS) | {"iss_id": "1", "item_no": 1, "feed": "dti", "sup_rgno": "9", "sup_amt": 5.0, "wr_dt": "202212", "date": "20221201", "rcv_ts": dt.datetime(2022, 12, 2)}
    rows = [base | {"sup_nm": "a", "item_up": 9.0}, base | {"sup_nm": "b", "item_up": 1.0}, base | {"sup_nm": "z", "sup_rgno": "8"}]
    kept = latest_versions(spark.createDataFrame([tuple(r[f.name] for f in INVOICE_LINES) for r in rows], INVOICE_LINES)).collect()
    assert [(r.sup_rgno, r.sup_nm) for r in kept] == [("9", "b")]


def test_district_level_leaves_out_only_the_undivided_province(spark, zones, menus, membership):
    places = [("Seoul", "Gangnam"), ("Seoul", "전체"), ("Sejong", "전체"), ("Gyeonggi", "Suwon Paldal")]
    cube = share.menu_share_cube(mart(spark, places), menus, membership, zones)
    found = {(r.ADDR1, r.ADDR2) for r in cube.where("LEVEL = 'ANVR02'").collect()}
    assert found == {("Seoul", "Gangnam"), ("Seoul", "전체"), ("Gyeonggi", "Suwon Paldal"), ("Gyeonggi", "Suwon")}


def test_supplier_zone_takes_the_full_district(spark, zones, menus, membership):
    master = spark.createDataFrame([("202212", "S0", "Gyeonggi", "Suwon Paldal"), ("202212", "S1", "Sejong", None), ("202212", "S2", "Gyeonggi", "Suwon")], "YM string, COM_RGNO string, ADDR1 string, ADDR2 string")
    rows = share.supplier_zone_share(mart(spark, [("x", "y")] * 3), master, zones, menus, membership).collect()
    assert {r.LEVEL2W for r in rows} == {"Z2", "Z3"}


def test_brand_members_without_market_category(spark, zones):
    items = spark.createDataFrame([("I1", "Brand", "Core", None, "Y"), ("I2", "Other", "Core", "Malt", "Y")], ITEMS)
    report = brand.brand_share("202212", mart(spark, [("Seoul", "Gangnam")]), items, zones)
    found = {(r.BRNDNM, r.HK_CTGY_NM, r.MKT_CTGY_NM): (r.VALUE, r.CTGY_SHARE) for r in report.where("MEASURE = 'Amount'").collect()}
    sold = {k: v for k, v in found.items() if v[0]}
    assert set(sold) == {("Total", "Total", "Total"), ("Brand", "Total", "Total"), ("Brand", "Core", "Total"), ("Brand", "Total", None), ("Brand", "Core", None)}
    assert set(sold.values()) == {(10.0, 100.0)} and found["Other", "Core", "Malt"] == (0.0, 0.0) and len(found) == 9
    assert {r.SECTION for r in brand.report_sections(report).select("SECTION").distinct().collect()} == {"Total", "Malt", "None"}


def test_null_shares_fail_even_without_flagged_lines(spark, zones):
    items = spark.createDataFrame([("I1", "Brand", "Core", None, "Y")], ITEMS)
    lines = mart(spark, [("Seoul", "Gangnam")])
    report = brand.brand_share("202212", lines, items, zones)
    assert brand.nonpositive_markets("202212", lines, items, report).collect() == []
    broken = report.selectExpr("*").withColumn("VALUE", report.VALUE * None)
    with pytest.raises(Exception, match="null values or shares"):
        brand.nonpositive_markets("202212", lines, items, broken).collect()
