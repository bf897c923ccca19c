"""Ranks over many partitions, and streams that get their lines in several files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradeshare.operators import fiscal, share
from tradeshare.operators.panel import global_rank
from tradeshare.plans import jobs
from tradeshare.plans.monthly import MonthlyChain
from tradeshare.sources.tables import Tables
from tradeshare.streaming import invoice_stream


def test_ranks_are_exact_over_many_rows(spark, tmp_path):
    rows = spark.range(400_000, numPartitions=8).withColumn("v", F.pmod(F.xxhash64("id"), F.lit(5000)))
    global_rank(rows, [F.col("v").desc(), F.col("id").asc()], 16).write.parquet(f"{tmp_path}/ranked")
    ranked = spark.read.parquet(f"{tmp_path}/ranked").orderBy("RANK").toPandas()
    assert ranked["RANK"].tolist() == list(range(1, 400_001))
    assert ranked.sort_values(["v", "id"], ascending=[False, True]).index.tolist() == list(range(400_000))


@pytest.fixture(scope="module")
def in_files(spark, sf0001, tmp_path_factory):
    """The smallest data folder, its invoice lines dealt over three files in order of arrival."""
    folder = tmp_path_factory.mktemp("files")
    for name in ("company_lists", "liquor_items"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    lines.repartitionByRange(3, "rcv_ts").write.parquet(f"{folder}/invoice_lines.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["liquor_lines_stream", "supplier_month_totals_stream", "duplicate_free_stream"])
def test_streams_over_several_files_equal_one_batch(spark, sf0001, in_files, name, tmp_path):
    stream = getattr(invoice_stream, name)
    rounded = lambda r: tuple(round(x, 4) if isinstance(x, float) else x for x in r)
    want = sorted((rounded(r) for r in stream(spark, sf0001).collect()), key=repr)
    got = sorted((rounded(r) for r in stream(spark, in_files, f"{tmp_path}/work").collect()), key=repr)
    assert len(want) > 0 and got == want
    again = sorted((rounded(r) for r in stream(spark, in_files, f"{tmp_path}/work").collect()), key=repr)
    assert again == want  # a restart without new files changes nothing


@pytest.mark.parametrize("name", ["liquor_lines_stream", "duplicate_free_stream"])
def test_a_month_is_published_once_for_all_its_new_files(spark, in_files, name, tmp_path):
    getattr(invoice_stream, name)(spark, in_files, f"{tmp_path}/work")
    written = [p.name for p in (tmp_path / "work/view/months").glob("batch=*") if p.name != "batch=-1"]
    assert len(list((tmp_path / "work/staging").glob("batch=*"))) == 3 and len(written) == 1


@pytest.mark.parametrize("name", ["stream_liquor_lines", "stream_duplicate_lines"])
def test_the_files_of_a_backlog_are_staged_together(spark, in_files, name, tmp_path, monkeypatch):
    monkeypatch.setattr(invoice_stream, "scratch_path", lambda spark, label: f"{tmp_path}/work")
    assert getattr(jobs, name)(spark, in_files).count() > 0
    assert len(list((tmp_path / "work/staging").glob("batch=*"))) == 1


def shuffles_by_buyer(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line and "BYR_RGNO" in line]


def test_buyers_of_a_place_are_dealt_to_few_parts(spark):
    sales = spark.range(2000).select(F.lit("202201").alias("YM"), F.col("id").cast("string").alias("BYR_RGNO"), F.lit("a").alias("P1"))
    parts = share.dealt_by_buyer(sales, ["P1"]).select(F.spark_partition_id().alias("part"), "BYR_RGNO")
    assert parts.rdd.getNumPartitions() > share.BUYER_GROUPS
    assert 1 < parts.select("part").distinct().count() <= share.BUYER_GROUPS


@pytest.fixture(scope="module")
def two_menus(spark):
    """Two menus with one item, made up for the test."""
    menus = spark.createDataFrame([("202201", m, "F1", "F1") for m in ("M1", "M2")], "YM string, mn_id string, fltr_id1 string, fltr_id2 string")
    return menus, spark.createDataFrame([("F1", "I1")], "FLTR_ID string, ITEM_ID string")


def test_fiscal_menus_meet_sales_where_their_buyer_is(spark, two_menus):
    outlet = spark.createDataFrame([("202201", b, "I1", 1.0, 1.0, 2.0, *"abc") for b in "xy"], "YM string, BYR_RGNO string, ITEM string, QT double, QTY double, AMT double, ADDR1 string, ADDR2 string, ADDR3D string")
    by_buyer = shuffles_by_buyer(fiscal.menu_rollup(outlet, *two_menus))
    assert len(by_buyer) == 1 and "REPARTITION_BY_NUM" in by_buyer[0]


def test_cube_menus_meet_sales_where_their_buyer_is(spark, two_menus):
    place = ", ".join(f"{c} string" for c in share.PLACE)
    mart = spark.createDataFrame([("202201", b, "I1", 1.0, 2.0, *"abcde") for b in "xy"], f"YM string, BYR_RGNO string, ITEM string, QT double, AMT double, {place}")
    zones = spark.createDataFrame([("a", "b")], "addr1 string, addr2 string")
    by_buyer = shuffles_by_buyer(share.menu_share_cube(mart, *two_menus, zones))
    assert len(by_buyer) == 1 and "REPARTITION_BY_NUM" in by_buyer[0]


def test_changed_tables_are_not_answered_from_old_stages(spark, sf0001, tmp_path):
    tables = Tables(spark, str(tmp_path))
    spark.read.parquet(f"{sf0001}/liquor_items.parquet").write.parquet(f"{tmp_path}/liquor_items.parquet")
    before = MonthlyChain.shared(tables, "202212")
    assert MonthlyChain.shared(tables, "202212") is before
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/liquor_items.parquet")
    assert MonthlyChain.shared(tables, "202212") is not before
