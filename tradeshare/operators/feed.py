"""Transaction feed for one distributor, and client-facing catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IMPORTED_WHISKY_CATEGORIES = ["Scotch", "Bourbon"]


def feed_products(items: DataFrame, distributor: str) -> DataFrame:
    """One distributor's beer and whisky: type N for beer and imported whisky, else L; use code 2."""
    p = items.filter(F.col("kind").isin("beer", "whisky") & (F.col("dist_nm") == distributor))
    ptype = F.when((F.col("kind") == "beer") | F.col("mkt_ctgy_nm").isin(IMPORTED_WHISKY_CATEGORIES), F.lit("N")).otherwise(F.lit("L"))
    return p.select(F.col("item_id").alias("ITEM"), ptype.alias("PTYPE"), F.lit("2").alias("USE_CD"))


def sequenced_feed(tagged: DataFrame, products: DataFrame) -> DataFrame:
    """The products' lines, numbered per month and buyer by date; quantity truncated toward zero.

    Numbering is a window per (month, buyer): one buyer's lines of a month
    are a bounded group.
    """
    w = Window.partitionBy("wr_dt", "byr_rgno").orderBy("date", "ITEM", "iss_id", "item_no", "rcv_ts")
    return tagged.join(F.broadcast(products), "ITEM").select(
        F.col("wr_dt").alias("YM"),
        "byr_rgno",
        "byr_nm",
        "date",
        "ITEM",
        "PTYPE",
        "USE_CD",
        F.col("QTY").cast("bigint").alias("QTY"),
        "sup_amt",
        F.row_number().over(w).alias("SEQ"),
    )


def busiest_distributor(items: DataFrame) -> DataFrame:
    """The distributor with the most active beer and whisky items (ties: smallest name)."""
    return (
        items.filter(F.col("kind").isin("beer", "whisky") & (F.col("use_yn") == "Y"))
        .groupBy("dist_nm")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.min_by("dist_nm", F.struct(-F.col("n"), F.col("dist_nm"))).alias("dist_nm"))
    )


def item_catalogue(items: DataFrame, kind: str) -> DataFrame:
    """Active items of one kind, numbered by the integer part of their id, with client column names.

    The item master is fixed-size, so the global numbering window is small.
    """
    num = F.regexp_replace("item_id", r"[^0-9]", "").cast("decimal(38,0)")
    w = Window.orderBy(num)
    return items.filter((F.col("kind") == kind) & (F.col("use_yn") == "Y")).select(
        F.dense_rank().over(w).cast("int").alias("NO"),
        F.col("item_id").alias("ITEM_ID"),
        F.col("item_nm").alias("ITEM_NM"),
        F.col("brnd_nm").alias("BRAND"),
        F.col("mfg_nm").alias("MAKER"),
        F.col("vsl_type_cd").alias("VESSEL"),
        F.col("vsl_size").alias("SIZE_ML"),
        F.col("mkt_ctgy_nm").alias("MARKET"),
    )
