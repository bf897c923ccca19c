"""Client marts built from tagged lines.

Item attributes come from the item master, a fixed-size configuration table
that is broadcast. Company geography comes from the company master, which
grows with the data and is joined by key. Volume ``QT`` is always quantity ×
the master's vessel size, never the size parsed from the invoice text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeshare.functions import text
from tradeshare.operators.company import ALL_SENTINEL, by_key
from tradeshare.operators.extract import company_set

ITEM_ATTRS = ["KIND", "BRND_NM", "MFG_CD", "VSL_TYPE_CD", "VSL_SIZE"]
MART_COLUMNS = ["YM", "SUP_RGNO", "BYR_RGNO", "ITEM", *ITEM_ATTRS, "QTY", "QT", "AMT"]
GEO = ["ADDR1", "ADDR2", "ADDR3D", "ADDR3R", "POST_CD"]


def active_items(items: DataFrame, kinds: list[str]) -> DataFrame:
    """Active items of the given kinds with their mart attributes (broadcast: fixed-size master)."""
    return F.broadcast(
        items.filter((F.col("use_yn") == "Y") & F.col("kind").isin(kinds)).select(
            F.col("item_id").alias("ITEM"),
            F.col("kind").alias("KIND"),
            F.col("brnd_nm").alias("BRND_NM"),
            F.col("mfg_cd").alias("MFG_CD"),
            F.col("vsl_type_cd").alias("VSL_TYPE_CD"),
            F.col("vsl_size").alias("VSL_SIZE"),
        )
    )


def _of_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Only the lines of these items, decided before anything is shuffled."""
    return lines.join(F.broadcast(items.select("ITEM")), "ITEM", "left_semi")


def _line_mart(lines: DataFrame, items: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return lines.join(items, "ITEM").select(
        F.col("wr_dt").alias("YM"),
        F.col("sup_rgno").alias("SUP_RGNO"),
        F.col("byr_rgno").alias("BYR_RGNO"),
        "ITEM",
        *ITEM_ATTRS,
        F.col("QTY"),
        (F.col("QTY") * F.col("VSL_SIZE")).alias("QT"),
        F.col("sup_amt").alias("AMT"),
        *(extra or []),
    )


def strict_channel_lines(tagged: DataFrame) -> DataFrame:
    return tagged.filter(text.passes_recheck(F.col("item_nm")))


def end_buyer_mart(strict: DataFrame, items: DataFrame, lists: DataFrame) -> DataFrame:
    """Beer and soju lines of end buyers: no plants, direct accounts or plant customers.

    A plant customer is a buyer with any line from a plant in the same month.
    """
    plants = company_set(lists, "plant")
    excluded = plants.unionByName(company_set(lists, "direct_account")).withColumnRenamed("com_rgno", "byr_rgno")
    plant_customers = (
        strict.join(plants.withColumnRenamed("com_rgno", "sup_rgno"), "sup_rgno", "left_semi").select("wr_dt", "byr_rgno").distinct()
    )
    sold = active_items(items, ["beer", "soju"])
    lines = _of_items(strict, sold).join(excluded, "byr_rgno", "left_anti").join(plant_customers, ["wr_dt", "byr_rgno"], "left_anti")
    return _line_mart(lines, sold).select(*MART_COLUMNS)


def _filled(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(ALL_SENTINEL)).otherwise(c)


def supplier_places(master: DataFrame) -> DataFrame:
    """Province and district of every company of the master, as a supplier."""
    return master.select(
        "YM",
        F.col("COM_RGNO").alias("SUP_RGNO"),
        _filled(F.col("ADDR1")).alias("SUP_ADDR1"),
        _filled(F.col("ADDR2")).alias("SUP_ADDR2"),
    )


def trade_geo_mart(ebm: DataFrame, master: DataFrame) -> DataFrame:
    """End-buyer mart summed per supplier × buyer × item with geography.

    Aggregating to this grain before joining the master means the supplier
    side (where one wholesaler is hot) is joined once per buyer and item, not
    once per line.
    """
    summed = ebm.groupBy("YM", "SUP_RGNO", "BYR_RGNO", "ITEM", *ITEM_ATTRS).agg(
        F.sum("QTY").alias("QTY"), F.sum("QT").alias("QT"), F.sum("AMT").alias("AMT")
    )
    buyer = master.filter(F.col("ADDR1").isNotNull() & F.col("POST_CD").isNotNull()).select(
        "YM", F.col("COM_RGNO").alias("BYR_RGNO"), *[_filled(F.col(c)).alias(c) for c in GEO]
    )
    return (
        summed.join(by_key(buyer), ["YM", "BYR_RGNO"])
        .join(by_key(supplier_places(master)), ["YM", "SUP_RGNO"], "left")
        .select(
            *MART_COLUMNS,
            *GEO,
            F.coalesce("SUP_ADDR1", F.lit(ALL_SENTINEL)).alias("SUP_ADDR1"),
            F.coalesce("SUP_ADDR2", F.lit(ALL_SENTINEL)).alias("SUP_ADDR2"),
        )
    )


def outlet_mart(tagged: DataFrame, items: DataFrame, lists: DataFrame, regrouped: DataFrame) -> DataFrame:
    """Line-level beer and whisky mart without wholesaler buyers, on regrouped geography."""
    wholesalers = company_set(lists, "wholesaler").withColumnRenamed("com_rgno", "byr_rgno")
    geo = regrouped.select(F.col("YM").alias("wr_dt"), F.col("COM_RGNO").alias("byr_rgno"), *GEO)
    sold = active_items(items, ["beer", "whisky"])
    lines = _of_items(tagged, sold).join(wholesalers, "byr_rgno", "left_anti").join(by_key(geo), ["wr_dt", "byr_rgno"])
    return _line_mart(lines, sold, GEO)


def brand_mart(tagged: DataFrame, items: DataFrame, lists: DataFrame, master: DataFrame, excluded_buyer: str | None = None) -> DataFrame:
    """Line-level beer mart without one named buyer, excluded chains or home-use
    coded lines; the buyer needs a province."""
    chains = company_set(lists, "excluded_chain").withColumnRenamed("com_rgno", "byr_rgno")
    sold = active_items(items, ["beer"])
    lines = _of_items(tagged, sold).join(chains, "byr_rgno", "left_anti").filter(~F.col("item_nm").contains(";;05;"))
    if excluded_buyer is not None:
        lines = lines.filter(F.col("byr_rgno") != excluded_buyer)
    geo = master.filter(F.col("ADDR1").isNotNull()).select(F.col("YM").alias("wr_dt"), F.col("COM_RGNO").alias("byr_rgno"), *GEO)
    return _line_mart(lines.join(by_key(geo), ["wr_dt", "byr_rgno"]), sold, GEO)
