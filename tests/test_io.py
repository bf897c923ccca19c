"""Sinks read back exactly what they wrote."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tradeshare.sources import io

SCHEMA = "YM string, K string, V double"


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="tradeshare-io-", dir="/tmp")


def test_snapshot_fails_when_present_unless_overwrite(spark):
    df = spark.createDataFrame([("202212", "a", 1.0)], SCHEMA)
    path = os.path.join(_tmp(), "snap")
    io.write_snapshot(df, path)
    with pytest.raises(Exception):
        io.write_snapshot(df, path)
    io.write_snapshot(df.withColumn("V", F.lit(2.0)), path, overwrite=True)
    assert io.read_snapshot(spark, path).first()["V"] == 2.0


def test_write_months_replaces_only_written_months(spark):
    path = os.path.join(_tmp(), "months")
    io.write_months(spark.createDataFrame([("202211", "a", 1.0), ("202212", "b", 2.0)], SCHEMA), path)
    io.write_months(spark.createDataFrame([("202212", "c", 3.0)], SCHEMA), path)
    got = sorted((r["YM"], r["K"]) for r in spark.read.schema(SCHEMA).parquet(path).collect())
    assert got == [("202211", "a"), ("202212", "c")]


def test_client_tsv_round_trip_with_inv_month_labels(spark):
    df = spark.createDataFrame([("202212", "x", 1.5), ("202212", "", None)], SCHEMA)
    path = os.path.join(_tmp(), "tsv")
    io.deliver_tsv(df, path, ["K", "V"], feed="inv", sort=["K"])
    back = spark.read.option("sep", "\t").option("header", True).csv(path).collect()
    assert [r["YM"] for r in back] == ["902212", "902212"]
    assert sorted((r["K"], r["V"]) for r in back if r["K"] is not None) == [("x", "1.5")]


def test_sorted_delivery_in_parts(spark):
    """The parts, read in order, are the sorted table, and no part holds it all. A second delivery replaces the first."""
    rows = spark.range(20_000).select(F.lit("202212").alias("YM"), F.format_string("%05d", F.pmod(F.xxhash64("id"), F.lit(9000))).alias("K"), "id")
    path = os.path.join(_tmp(), "tsv")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            io.deliver_tsv(rows, path, ["K", "id"], sort=["K", "id"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = [[tuple(r) for r in spark.read.csv(p, sep="\t", header=True).collect()] for p in io.delivered_parts(spark, path)]
    assert [r for part in parts for r in part] == [tuple(r) for r in io.client_tsv(rows, ["K", "id"], sort=["K", "id"]).collect()]
    assert len(parts) > 4 and max(map(len, parts)) < 10_000
    assert spark.read.csv(path, sep="\t", header=True).count() == 20_000


def test_keyed_upsert_and_replace_period_are_idempotent(spark):
    old = spark.createDataFrame([("202212", "a", 1.0), ("202212", "b", 2.0)], SCHEMA)
    new = spark.createDataFrame([("202212", "b", 9.0), ("202212", "c", 3.0)], SCHEMA)
    once = io.keyed_upsert(old, new, ["K"])
    twice = io.keyed_upsert(once, new, ["K"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(r["V"] for r in once.collect()) == [1.0, 3.0, 9.0]
    table = spark.createDataFrame([("202211", "a", 1.0), ("202212", "a", 2.0)], SCHEMA)
    rows = spark.createDataFrame([("202212", "z", 5.0)], SCHEMA)
    r1 = io.replace_period(table, rows, "YM", ["202212"])
    r2 = io.replace_period(r1, rows, "YM", ["202212"])
    assert sorted(map(tuple, r1.collect())) == sorted(map(tuple, r2.collect())) == [("202211", "a", 1.0), ("202212", "z", 5.0)]


def test_delimited_round_trip(spark):
    df = spark.createDataFrame([("202212", "가;나", 1.0)], SCHEMA)
    path = os.path.join(_tmp(), "csv")
    io.write_delimited(df, path, sep="|")
    back = io.read_delimited(spark, path, df.schema, sep="|")
    assert back.collect() == df.collect()


def test_publish_month_writes_and_reruns_cleanly(spark, sf0001):
    from tradeshare.plans import publish
    from tradeshare.plans.monthly import MonthlyChain, reporting_month
    from tradeshare.sources.tables import Tables

    t = Tables(spark, sf0001)
    c = MonthlyChain.shared(t, reporting_month(t))
    out = _tmp()
    for _ in range(2):
        publish.publish_intake(c, out)
        publish.publish_share_cube(c, out)
    accepted = spark.read.parquet(os.path.join(out, "accepted")).count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert accepted + quarantined == c.intake.count()
    assert spark.read.parquet(os.path.join(out, "share_cube")).count() == c.share_cube.count()
    assert publish.publish_dictionary(c, out).count() == 0
    publish.publish_liquor_lines(c, out)
    with pytest.raises(Exception):
        publish.publish_liquor_lines(c, out)
