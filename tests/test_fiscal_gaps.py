"""Shares and their monthly changes come from single passes over the rollup and the shares."""

from tradeshare.operators import fiscal

ROLLUP = "YM string, MN_ID string, ADDR1 string, ADDR2 string, ADDR3 string, ADDR_LVL int, SIDE string, VOL double, BOTTLES double, AMT long, BYR long"


def _rows(spark):
    """Markets made up for the test: a month is missing, one market has no target, and one is empty."""
    place = ("p", "d", "n", 2)
    rows = [(ym, "m1", *place, "DENO", 100.0, 10.0, 1000, 4) for ym in ("202211", "202212", "202301", "202303")]
    rows += [(ym, "m1", *place, "NUME", v, 1.0, 100, 2) for ym, v in (("202211", 10.0), ("202212", 25.0), ("202303", 50.0))]
    rows += [("202211", "m2", *place, "DENO", 0.0, 0.0, 0, 1), ("202212", "m2", *place, "DENO", 10.0, 1.0, 10, 1), ("202212", "m3", *place, "NUME", 1.0, 1.0, 1, 1)]
    return spark.createDataFrame(rows, ROLLUP)


def test_gaps_follow_the_calendar(spark):
    found = {(r.MN_ID, r.YM): (r.SOM_VOL, r.GAP_VOL) for r in fiscal.with_gaps(fiscal.share_with_status(_rows(spark))).collect()}
    assert found.pop(("m2", "202211"))[1] is None
    assert found == {
        ("m1", "202211"): (10.0, None), ("m1", "202212"): (25.0, 15.0), ("m1", "202301"): (0.0, -25.0), ("m1", "202303"): (50.0, None),
        ("m2", "202212"): (0.0, None),
    }


def test_nothing_is_joined_with_itself(spark):
    status = fiscal.share_with_status(_rows(spark))
    for rows in (status, fiscal.with_gaps(status)):
        assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
