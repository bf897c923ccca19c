"""Tables that grow with the data meet by key: none is collected and sent whole to every task."""

from pyspark.sql import functions as F

from tradeshare.operators import company, marts, share

PLACE = ["ADDR1", "ADDR2", "ADDR3D", "ADDR3R", "ADDR3", "DNUM", "RNUM", "POST_CD"]


def _broadcasts(df):
    """How many tables were collected for all tasks, once their true sizes were known."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def _master(spark, companies):
    rows = spark.createDataFrame([("202212", c) for c in companies], "YM string, COM_RGNO string")
    return rows.select("*", F.col("COM_RGNO").alias("COM_NM"), *[F.concat(F.lit(f"{c} "), "COM_RGNO").alias(c) for c in PLACE])


def test_trade_mart_meets_the_company_master_by_key(spark):
    sales = [("202212", s, b, "BR1", "beer", "brand", "M01", "1", 500.0, 2.0, 1000.0, 10) for s, b in (("s1", "b1"), ("s1", "b1"), ("s2", "b2"), ("s1", "b3"))]
    sold = spark.createDataFrame(
        sales, "YM string, SUP_RGNO string, BYR_RGNO string, ITEM string, KIND string, BRND_NM string, MFG_CD string, VSL_TYPE_CD string, VSL_SIZE double, QTY double, QT double, AMT long"
    )
    mart = marts.trade_geo_mart(sold, _master(spark, ["s1", "b1", "b2"]))
    assert _broadcasts(mart) == 0
    found = {(r.SUP_RGNO, r.BYR_RGNO, r.ADDR1, r.SUP_ADDR1, r.QTY) for r in mart.collect()}
    assert found == {("s1", "b1", "ADDR1 b1", "ADDR1 s1", 4.0), ("s2", "b2", "ADDR1 b2", company.ALL_SENTINEL, 2.0)}


def test_addresses_are_matched_by_key(spark):
    evidence = spark.createDataFrame(
        [("202212", "BYR", c, c, f"road {c}", "beer", 10) for c in ("c1", "c2", "c3")],
        "YM string, ROLE string, COM_RGNO string, COM_NM string, COM_ADDR string, CLASS string, AMT long",
    )
    lookups = spark.createDataFrame([("202212", "road c1", "new1")], "YM string, src_adrs string, bldng_mgmt_nmb string")
    cache = spark.createDataFrame([("road c1", "old1"), ("road c2", "old2")], "src_adrs string, bldng_mgmt_nmb string")
    matched = company.match_addresses(evidence, lookups, cache)
    assert _broadcasts(matched) == 0
    assert {(r.COM_RGNO, r.BMN) for r in matched.collect()} == {("c1", "new1"), ("c2", "old2"), ("c3", "")}


def test_parts_hold_no_more_sales_when_there_are_more(spark):
    sales = spark.range(40 * share.ROWS_BY_PART).selectExpr("'202212' AS YM", "'p' || id % 100 AS P1", "cast(id AS string) AS BYR_RGNO")
    assert share.dealt_by_buyer(sales, ["P1"]).rdd.getNumPartitions() >= 40


def test_sums_of_finest_places_are_shuffled_once(spark):
    """Nearly every buyer has a postcode and road of its own, so these sums are as many as buyers and menus."""
    menus = spark.createDataFrame([("202212", "m1", "f1", "f2")], "YM string, mn_id string, fltr_id1 string, fltr_id2 string")
    membership = spark.createDataFrame([("f1", "BR1"), ("f1", "BR2"), ("f2", "BR1")], "FLTR_ID string, ITEM_ID string")
    sales = [("202212", f"b{i}", item, "p", "d", "n", f"r{i % 5}", "1", 1000.0, 100000.0) for i in range(20) for item in ("BR1", "BR2")[: 1 + i % 2]]
    mart = spark.createDataFrame(sales, "YM string, BYR_RGNO string, ITEM string, ADDR1 string, ADDR2 string, ADDR3D string, ADDR3R string, POST_CD string, QT double, AMT double")
    zones = spark.createDataFrame([("p", "d")], "addr1 string, addr2 string")
    cube = share.menu_share_cube(mart, menus, membership, zones)
    found = {(r.LEVEL, r.ADDR1, r.ADDR3R): (r.MKT_BYR, r.MKT_VOL, r.SHR_BYR) for r in cube.collect()}
    assert found["ANVR01", company.NATION, None] == found["ANVR03", "p", None] == (20, 30, 100)
    assert found["ANVR06", "p", "r1"] == (4, 6, 100)
    shuffles = [x for x in cube._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines() if "Exchange hashpartitioning" in x and "MN_ID" in x]
    assert len(shuffles) == 1
