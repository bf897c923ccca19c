"""Laws and brute-force checks for jobs whose results SQL cannot state simply."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradeshare.operators import fiscal, panel, share, verify
from tradeshare.plans import jobs, runs
from tradeshare.sources.tables import Tables


def test_tagging_keeps_every_base_line(spark, sf001):
    c = jobs.chain(spark, sf001)
    assert c.tagged.count() == c.base.count()
    assert jobs.tagged_base_publish(spark, sf001).count() == c.base.count()


def test_share_cube_masks_small_cells(spark, sf001):
    cube = jobs.menu_share_report(spark, sf001)
    bad = cube.filter((F.col("YN") == "") & (F.col("MKT_BYR") < 3)).count()
    masked_nonzero = cube.filter((F.col("YN") == "Y") & ((F.col("MKT_VOL") != 0) | (F.col("SHR_VOL") != 0))).count()
    assert bad == 0 and masked_nonzero == 0


def test_share_cube_buyer_counts_match_brute_force(spark, sf001):
    c = jobs.chain(spark, sf001)
    cube = {(r["MN_ID"], r["ADDR1"]): r for r in c.share_cube.filter((F.col("LEVEL") == "ANVR01") & (F.col("YN") == "")).collect()}
    mart = c.trade_geo_mart.select("BYR_RGNO", "ITEM", "ADDR1", "QT").collect()
    menus = c.menus.collect()
    members = defaultdict(set)
    for r in c.membership.collect():
        members[r["FLTR_ID"]].add(r["ITEM_ID"])
    checked = 0
    for mn in menus:
        market = members[mn["fltr_id1"]]
        target = market & members[mn["fltr_id2"]]
        by_place = defaultdict(lambda: [set(), set(), 0.0, 0.0])
        for r in mart:
            if r["ITEM"] in market:
                for place in ("전국", r["ADDR1"]):
                    cell = by_place[place]
                    cell[0].add(r["BYR_RGNO"])
                    cell[2] += r["QT"]
                    if r["ITEM"] in target:
                        cell[1].add(r["BYR_RGNO"])
                        cell[3] += r["QT"]
        for place, (byr, tbyr, qt, tqt) in by_place.items():
            row = cube.get((mn["mn_id"], place))
            if row is None:
                assert len(byr) < 3
                continue
            assert int(row["MKT_BYR"]) == len(byr)
            assert float(row["SHR_BYR"]) == pytest.approx(round(100 * len(tbyr) / len(byr), 2), abs=0.011)
            assert float(row["MKT_VOL"]) == pytest.approx(qt / 1000, abs=0.011)
            checked += 1
    assert checked > 0


def test_segment_membership_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    items = [r.asDict() for r in t.liquor_items().filter("use_yn = 'Y'").collect()]
    rules = [r.asDict() for r in t.filter_rules().collect()]
    kind = {"BEER": "beer", "SOJU": "soju"}
    groups = defaultdict(list)
    for r in rules:
        if r["item_col_cd"] is not None:
            groups[r["fltr_id"]].append(r)
    expected = set()
    for f, rs in groups.items():
        by = defaultdict(list)
        for r in rs:
            by[(r["item_col_cd"], r["cnd_opr"])].append(r)
        for it in items:
            if it["kind"] != kind.get(rs[0]["item_tbl_cd"]):
                continue
            ok = True
            for (col, op), grp in by.items():
                v = it.get(col)
                vals = [g["cnd_val"] for g in grp]
                if v is None:
                    ok = False
                    break
                num = col == "vsl_size"
                cv = float(v) if num else str(v)
                conv = [float(x) if num else x for x in vals]
                if op == "in":
                    good = cv in conv
                elif op == "not in":
                    good = cv not in conv
                elif op == "=":
                    good = all(cv == x for x in conv)
                elif op == "!=":
                    good = all(cv != x for x in conv)
                elif op in (">", ">=", "<", "<="):
                    good = all({">": cv > x, ">=": cv >= x, "<": cv < x, "<=": cv <= x}[op] for x in conv)
                elif op == "like":
                    import re
                    good = all(re.fullmatch(x.replace("%", ".*").replace("_", "."), cv, re.S) for x in conv)
                else:
                    good = False
                if not good:
                    ok = False
                    break
            if ok:
                expected.add((f, it["item_id"]))
    got = {(r["FLTR_ID"], r["ITEM_ID"]) for r in jobs.segment_membership(spark, sf001).collect()}
    assert got == expected


def test_restart_equals_uninterrupted_run(spark, sf0001):
    t = Tables(spark, sf0001)
    ym = jobs.reporting_month(t)
    one = sorted(map(tuple, runs.RestartableRun(t, ym, tempfile.mkdtemp(dir="/tmp")).run().collect()))
    out = tempfile.mkdtemp(dir="/tmp")
    assert runs.RestartableRun(t, ym, out).run(stop_after="tagged") is None
    resumed = sorted(map(tuple, runs.RestartableRun(t, ym, out).run().collect()))
    assert resumed == one


def test_label_prediction_holdout_accuracy(spark, sf001):
    row = jobs.label_holdout_accuracy(spark, sf001).first()
    assert row["N"] > 0 and row["ACCURACY"] >= 0.85


def test_stream_liquor_lines_equals_batch(spark, sf001):
    t = Tables(spark, sf001)
    from tradeshare.operators import extract
    batch = extract.liquor_lines(extract.valid_lines(t.invoice_lines(), None), t.company_lists())
    got = jobs.stream_liquor_lines(spark, sf001)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_approx_buyer_reach_within_error(spark, sf001):
    c = jobs.MonthlyChain.shared(Tables(spark, sf001), jobs.data_months(Tables(spark, sf001)))
    exact = (
        c.trade_geo_mart.join(c.membership.select("FLTR_ID", F.col("ITEM_ID").alias("ITEM")), "ITEM")
        .groupBy("YM", "FLTR_ID", "ADDR1").agg(F.count_distinct("BYR_RGNO").alias("E"))
    )
    approx = runs.approx_buyer_reach(spark, sf001)
    j = exact.join(approx, ["YM", "FLTR_ID", "ADDR1"], "full").collect()
    assert all(r["E"] is not None and r["BUYERS"] is not None for r in j)
    ok = [abs(r["BUYERS"] - r["E"]) <= (1 if r["E"] < 20 else 0.05 * r["E"]) for r in j]
    assert sum(ok) >= 0.95 * len(ok)


def test_unit_price_quantiles_within_rank_error(spark, sf001):
    got = {(r["YM"], r["ITEM"]): r for r in runs.approx_unit_price_quantiles(spark, sf001).collect()}
    c = jobs.MonthlyChain.shared(Tables(spark, sf001), jobs.data_months(Tables(spark, sf001)))
    values = defaultdict(list)
    for r in c.tagged.filter(F.col("ITEM").isNotNull() & F.col("UNIT_PRICE").isNotNull()).select("wr_dt", "ITEM", "UNIT_PRICE").collect():
        values[(r["wr_dt"], r["ITEM"])].append(r["UNIT_PRICE"])
    assert set(values) == set(got)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k]["N"] == n
        for q, col in ((0.5, "P50"), (0.9, "P90")):
            v = got[k][col]
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol + 1


def test_heavy_suppliers_exact_threshold(spark, sf001):
    got = {(r["YM"], r["SUP_RGNO"]) for r in jobs.heavy_suppliers(spark, sf001).collect()}
    t = Tables(spark, sf001)
    from tradeshare.operators import extract
    liq = extract.liquor_lines(extract.valid_lines(t.invoice_lines(), None), t.company_lists())
    per = {(r["wr_dt"], r["sup_rgno"]): r["n"] for r in liq.groupBy("wr_dt", "sup_rgno").agg(F.count("*").alias("n")).collect()}
    tot = defaultdict(int)
    for (m, _), n in per.items():
        tot[m] += n
    assert got == {k for k, n in per.items() if n * 100.0 / tot[k[0]] >= 1.0}


def test_global_rank_matches_single_window(spark):
    rows = [(f"C{i:03d}", float(i % 7), i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "COM_RGNO string, V double, _order int")
    order = [F.col("V").desc(), F.col("_order").asc_nulls_last(), F.col("COM_RGNO").asc()]
    got = {r["COM_RGNO"]: r["RANK"] for r in panel.global_rank(df, order, partitions=5).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_refreshed_panel_admits_ties_at_cutoff(spark):
    # Invented companies: one kept member, and two candidates tied for the last place.
    ebm = spark.createDataFrame(
        [("202212", "K1", "M09", 10.0), ("202212", "A", "M09", 5.0), ("202212", "B", "M09", 5.0), ("202212", "C", "M09", 1.0)],
        "YM string, BYR_RGNO string, MFG_CD string, QT double",
    )
    master = spark.createDataFrame(
        [("202212", x, "P1", "00001", 1, "NEW") for x in ("K1", "A", "B", "C")],
        "YM string, COM_RGNO string, ADDR1 string, POST_CD string, LEN int, ADDR_TYPE string",
    )
    zones = spark.createDataFrame([("P1", 1)], "addr1 string, addr1_order int")
    fixed = spark.createDataFrame([("K1",)], "com_rgno string")
    got = {(r["COM_RGNO"], r["SOURCE"]) for r in panel.refreshed_panel(ebm, master, zones, fixed, ["M01"], size=2).collect()}
    assert got == {("K1", "kept"), ("A", "topup"), ("B", "topup")}


def test_share_status_special_values_and_gap(spark):
    rows = [
        ("202212", "M1", "전국", "전체", "전체", 0, "DENO", 0.0, 0.0, 0.0, 0),
        ("202212", "M2", "전국", "전체", "전체", 0, "DENO", 0.0, 0.0, 0.0, 0),
        ("202212", "M2", "전국", "전체", "전체", 0, "NUME", -5.0, 1.0, 1.0, 1),
        ("202212", "M3", "전국", "전체", "전체", 0, "DENO", 10.0, 10.0, 10.0, 5),
        ("202212", "M3", "전국", "전체", "전체", 0, "NUME", 12.0, 5.0, 5.0, 2),
    ]
    schema = "YM string, MN_ID string, ADDR1 string, ADDR2 string, ADDR3 string, ADDR_LVL int, SIDE string, VOL double, BOTTLES double, AMT double, BYR bigint"
    status = {r["MN_ID"]: r for r in fiscal.share_with_status(spark.createDataFrame(rows, schema)).collect()}
    assert math.isnan(status["M1"]["SOM_VOL"])
    assert status["M2"]["SOM_VOL"] == float("inf")
    assert status["M3"]["SOM_VOL"] == pytest.approx(120.0)
    prev = fiscal.share_with_status(spark.createDataFrame([("202211",) + r[1:] for r in rows], schema))
    cur = fiscal.share_with_status(spark.createDataFrame(rows, schema))
    gaps = {r["MN_ID"]: r for r in fiscal.share_gap(cur, prev).collect()}
    assert gaps["M3"]["GAP_VOL"] is None and gaps["M3"]["GAP_BYR"] == pytest.approx(0.0)
    assert gaps["M1"]["GAP_VOL"] is None


def test_composite_menus_add_buyer_counts(spark):
    schema = "YM string, MN_ID string, ADDR1 string, ADDR2 string, ADDR3 string, ADDR_LVL int, SIDE string, VOL double, BOTTLES double, AMT double, BYR bigint"
    rows = [("202212", "A", "전국", "전체", "전체", 0, "DENO", 1.0, 1.0, 1.0, 2), ("202212", "B", "전국", "전체", "전체", 0, "DENO", 2.0, 2.0, 2.0, 3)]
    out = fiscal.composite_menus(spark.createDataFrame(rows, schema), [("N", "A", "B")])
    n = out.filter("MN_ID = 'N'").first()
    assert n["BYR"] == 5 and n["VOL"] == 3.0 and out.count() == 3


def test_snapshot_diff_with_one_duplicate(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = a.unionByName(a.limit(1))
    s = verify.snapshot_diff(a, b)[0].first()
    assert (s["N_OLD"], s["N_NEW"], s["ONLY_OLD"], s["ONLY_NEW"]) == (2, 3, 0, 0)


def test_effective_menus_per_month_matches_single_month(spark, sf001):
    t = Tables(spark, sf001)
    m = jobs.reporting_month(t)
    one = {tuple(r) for r in share.effective_menus(t.share_menus(), m).collect()}
    many = {tuple(r)[:-1] for r in share.menus_in_force(t.share_menus(), ["202201", m]).filter(F.col("YM") == m).collect()}
    assert one == many


def test_backfill_month_equals_single_run(spark, sf0001):
    t = Tables(spark, sf0001)
    m = jobs.reporting_month(t)
    months = jobs.data_months(t)[-3:]
    back = runs.share_backfill(spark, sf0001, months[0], months[-1]).filter(F.col("YM") == m)
    single = jobs.menu_share_report(spark, sf0001)
    assert back.exceptAll(single).count() == 0 and single.exceptAll(back).count() == 0


def test_every_registered_job_runs_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    for name in ["invoice_intake", "monthly_base_build", "company_master", "menu_share_report", "brand_share_report", "fiscal_json_view"]:
        getattr(jobs, name)(spark, odd).write.format("noop").mode("overwrite").save()


def _liquor_rows(spark, folder, month):
    from tradeshare.operators import extract
    t = Tables(spark, folder)
    return [r.asDict() for r in extract.liquor_lines(extract.valid_lines(t.invoice_lines(), month), t.company_lists()).collect()]


def _rank_list(amounts: dict, top: int, fmt) -> str:
    ordered = sorted(amounts.items(), key=lambda kv: -kv[1])
    ranks, out = {}, []
    for i, (k, v) in enumerate(ordered):
        ranks[k] = 1 + sum(1 for _, w in ordered if w > v)
    chosen = sorted((ranks[k], k) for k in amounts if ranks[k] <= top)
    return ", ".join(fmt(k, amounts[k]) for _, k in chosen)


def test_lost_buyers_brute_force(spark, sf001):
    m = jobs.reporting_month(Tables(spark, sf001))
    p = jobs.shift_month(m, -1)
    now, prev = _liquor_rows(spark, sf001, m), _liquor_rows(spark, sf001, p)
    sup_now = {r["sup_rgno"] for r in now}
    byr_now = {r["byr_rgno"] for r in now if r["byr_rgno"] is not None}
    names = defaultdict(list)
    for r in prev:
        if r["byr_nm"] is not None:
            names[r["byr_rgno"]].append(r["byr_nm"])
    expected = {}
    for s in {r["sup_rgno"] for r in prev} - sup_now:
        rows = [r for r in prev if r["sup_rgno"] == s and r["byr_rgno"] is not None and r["byr_rgno"] not in byr_now]
        if not rows:
            continue
        by_buyer, by_item = defaultdict(float), defaultdict(float)
        for r in rows:
            by_buyer[r["byr_rgno"]] += r["sup_amt"]
            by_item[r["item_nm"]] += r["sup_amt"]
        half_up = lambda x: int(math.floor(x + 0.5)) if x >= 0 else -int(math.floor(-x + 0.5))
        buyers = _rank_list({max(names[b]): a for b, a in by_buyer.items()}, 5, lambda k, v: f"{k} : {half_up(v)}")
        items = _rank_list(dict(by_item), 5, lambda k, v: f"{k} : {half_up(v)}")
        expected[s] = (len(by_buyer), round(sum(by_buyer.values()), 4), buyers, items)
    got = {r["SUP_RGNO"]: (r["N_BUYERS"], round(r["AMT"], 4), r["TOP_BUYERS"], r["TOP_ITEMS"]) for r in jobs.lost_buyers(spark, sf001).collect()}
    assert got == expected


def test_new_suppliers_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    m = jobs.reporting_month(t)
    now, prev = _liquor_rows(spark, sf001, m), _liquor_rows(spark, sf001, jobs.shift_month(m, -1))
    import re
    before = {r["sup_rgno"] for r in _liquor_rows(spark, sf001, [x for x in jobs.data_months(t) if x < m])}
    expected = {}
    for s in {r["sup_rgno"] for r in now} - {r["sup_rgno"] for r in prev}:
        rows = [r for r in now if r["sup_rgno"] == s]
        amounts = defaultdict(float)
        for r in rows:
            amounts[re.sub(r"^[^;:,]*[;:,]", "", r["item_nm"], count=1)] += r["sup_amt"]
        expected[s] = (round(sum(r["sup_amt"] for r in rows), 4), _rank_list(dict(amounts), 3, lambda k, v: k), s not in before)
    got = {r["SUP_RGNO"]: (round(r["AMT"], 4), r["TOP_ITEMS"], r["FIRST_EVER"]) for r in jobs.new_suppliers(spark, sf001).collect()}
    assert got == expected


def test_streams_replayed_from_scratch_checkpoint_do_not_double_count(spark, sf0001):
    import shutil

    from tradeshare.streaming import invoice_stream as st
    work = tempfile.mkdtemp(dir="/tmp")
    first = sorted(map(tuple, st.duplicate_free_stream(spark, sf0001, work).collect()))
    totals_work = tempfile.mkdtemp(dir="/tmp")
    t1 = sorted(map(tuple, st.supplier_month_totals_stream(spark, sf0001, totals_work).collect()))
    # Losing the stream checkpoint replays every batch into the same outputs.
    shutil.rmtree(os.path.join(work, "checkpoint"))
    shutil.rmtree(os.path.join(totals_work, "checkpoint"))
    again = sorted(map(tuple, st.duplicate_free_stream(spark, sf0001, work).collect()))
    t2 = sorted(map(tuple, st.supplier_month_totals_stream(spark, sf0001, totals_work).collect()))
    assert first == again and t1 == t2


def test_amendment_in_a_later_file_may_change_the_month(spark, sf0001, tmp_path):
    from tradeshare.streaming import invoice_stream as st
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    month = lines.agg(F.min("wr_dt")).first()[0]
    first = st.latest_versions(lines.where(F.col("wr_dt") == month)).orderBy("feed", "iss_id", "item_no").limit(20).localCheckpoint()
    amended = first.limit(1).withColumn("wr_dt", F.lit("209901")).withColumn("rcv_ts", F.col("rcv_ts") + F.expr("INTERVAL 1 DAY"))
    for part in (first, amended):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "invoice_lines.parquet"))
    months = [r.wr_dt for r in st.duplicate_free_stream(spark, str(tmp_path)).collect()]
    assert sorted(months) == [month] * 19 + ["209901"]


def test_all_client_marts_are_built(spark, sf0001):
    built = runs.client_marts_build(spark, sf0001)
    rows = {r.PART: r["count"] for r in built.groupBy("PART").count().collect()}
    marts = {name: getattr(jobs, name)(spark, sf0001).count() for name in ("end_buyer_mart", "trade_geo_mart", "outlet_mart", "brand_mart")}
    assert rows == {name: n for name, n in marts.items() if n}
    assert len(rows) == 4
