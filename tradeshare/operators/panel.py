"""Retailer panels: market codes, panel selection and panel contribution.

Panel selection ranks eligible retailers globally. Instead of funnelling all
candidates through one task, :func:`global_rank` range-partitions them by the
ranking order, writes them once, counts each partition (a table with one row
per partition) and numbers rows as partition offset + position, so ranking
stays spread over the cluster and exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.session import materialize

SOJU_CASE_ML = 10800.0
OTHER_CASE_ML = 10000.0
CORE_CODES = ["B01", "B02", "B03", "B04", "S01", "S02", "S03"]
DEFAULT_CLIENT_MAKERS = ["M01"]


def market_codes(items: DataFrame, curated: DataFrame | None = None) -> DataFrame:
    """Market code per active beer and soju item: curated list first, else the attribute rules."""
    active = items.filter((F.col("use_yn") == "Y") & F.col("kind").isin("beer", "soju"))
    vt, sz, origin, typ = F.col("vsl_type_cd"), F.col("vsl_size"), F.col("origin_cd"), F.col("type_cd")
    beer = (
        F.when(origin == "1", F.when(vt == "3", "B01").when((vt == "1") & (sz == 330), "B02").when((vt == "1") & (sz == 500), "B03").otherwise("B04"))
        .when(origin == "2", F.when(vt == "3", "B05").when((vt == "1") & (sz == 330), "B06").otherwise("B07"))
        .otherwise("B00")
    )
    soju = F.when(typ.isin("6", "7"), F.lit(None)).when(typ == "4", "S03").when(sz == 360, "S01").otherwise("S02")
    rule = F.when(F.col("kind") == "beer", beer).otherwise(soju)
    out = active.select(F.col("item_id").alias("ITEM_ID"), F.col("kind").alias("KIND"), rule.alias("_rule"))
    if curated is not None:
        out = out.join(F.broadcast(curated.select(F.col("item_id").alias("ITEM_ID"), F.col("code").alias("_cur"))), "ITEM_ID", "left")
        code = F.coalesce("_cur", "_rule")
    else:
        code = F.col("_rule")
    return out.select("ITEM_ID", "KIND", code.alias("MKT_CD")).filter(F.col("MKT_CD").isNotNull())


def global_rank(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Exact 1-based RANK over a total order, computed without a single-task sort.

    ``order`` must be a total order (end it with a unique key). The ranges are
    written before they are used: planned twice, their sampled bounds could
    differ between the counts and the positions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "rank-ranges")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    w = Window.partitionBy("_pid").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn("RANK", (F.col("_off") + F.row_number().over(w)).cast("int"))
        .drop("_pid", "_off")
    )


def eligible_retailers(master: DataFrame) -> DataFrame:
    return master.filter(F.col("ADDR_TYPE").isin("NEW", "FIX") & (F.col("LEN") > 0)).select("YM", "COM_RGNO", "ADDR1", "POST_CD")


def _order_cols(measure: str) -> list[Column]:
    return [F.col(measure).desc(), F.col("_order").asc_nulls_last(), F.col("COM_RGNO").asc()]


def _territory(zones: DataFrame) -> DataFrame:
    return F.broadcast(zones.groupBy(F.col("addr1").alias("ADDR1")).agg(F.min("addr1_order").alias("_order")))


def top_spend_panel(ebm: DataFrame, master: DataFrame, codes: DataFrame, zones: DataFrame, k: int = 200_000, postcodes: list[str] | None = None) -> DataFrame:
    """The K eligible retailers with the largest spend on the core markets (one month's mart)."""
    core = F.broadcast(codes.filter(F.col("MKT_CD").isin(CORE_CODES)).select(F.col("ITEM_ID").alias("ITEM")))
    spend = ebm.join(core, "ITEM").groupBy("YM", F.col("BYR_RGNO").alias("COM_RGNO")).agg(F.sum("AMT").alias("SPEND"))
    el = eligible_retailers(master)
    if postcodes:
        el = el.filter(F.col("POST_CD").isin(postcodes))
    cand = spend.filter(F.col("SPEND") > 0).join(el, ["YM", "COM_RGNO"]).join(_territory(zones), "ADDR1", "left")
    ranked = global_rank(cand, _order_cols("SPEND"))
    return ranked.filter(F.col("RANK") <= k).select("YM", "RANK", "COM_RGNO", "SPEND")


def _buyer_volumes(ebm: DataFrame, master: DataFrame, zones: DataFrame, makers: list[str], scale: float) -> DataFrame:
    client = F.col("MFG_CD").isin(makers)
    vol = ebm.groupBy("YM", F.col("BYR_RGNO").alias("COM_RGNO")).agg(
        (F.sum("QT") / scale).alias("V"), (F.sum(F.when(client, F.col("QT")).otherwise(0.0)) / scale).alias("CV")
    )
    return vol.join(eligible_retailers(master), ["YM", "COM_RGNO"]).join(_territory(zones), "ADDR1", "left")


def quota_panel(ebm: DataFrame, master: DataFrame, zones: DataFrame, makers: list[str] = DEFAULT_CLIENT_MAKERS, n0: int = 39_000, n1: int = 1_000) -> DataFrame:
    """Largest non-customers plus largest loyal buyers, in 500 ml bottles."""
    v = _buyer_volumes(ebm, master, zones, makers, 500.0).withColumnRenamed("V", "BOTTLES").withColumnRenamed("CV", "CLIENT_BOTTLES")
    parts = []
    for group, cond, n in (
        ("noncustomer", (F.col("CLIENT_BOTTLES") == 0) & (F.col("BOTTLES") > 0), n0),
        ("loyal", (F.col("BOTTLES") > 0) & (F.col("CLIENT_BOTTLES") / F.col("BOTTLES") >= 0.5), n1),
    ):
        ranked = global_rank(v.filter(cond), _order_cols("BOTTLES"))
        parts.append(ranked.filter(F.col("RANK") <= n).select("YM", F.lit(group).alias("GROUP"), "RANK", "COM_RGNO", "BOTTLES", "CLIENT_BOTTLES"))
    return parts[0].unionByName(parts[1])


def refreshed_panel(ebm: DataFrame, master: DataFrame, zones: DataFrame, fixed: DataFrame, makers: list[str] = DEFAULT_CLIENT_MAKERS, size: int = 40_000) -> DataFrame:
    """Keep active fixed-panel members and top up from non-customers, ties at the cut-off admitted."""
    client = F.col("MFG_CD").isin(makers)
    vol = ebm.groupBy("YM", F.col("BYR_RGNO").alias("COM_RGNO")).agg(
        F.sum("QT").alias("VOLUME"), F.sum(F.when(client, F.col("QT")).otherwise(0.0)).alias("CLIENT")
    )
    kept = vol.join(fixed.select(F.col("com_rgno").alias("COM_RGNO")).distinct(), "COM_RGNO").filter(F.col("VOLUME") > 0)
    n_kept = kept.select(F.count(F.lit(1))).scalar()
    cand = (
        vol.join(eligible_retailers(master).select("YM", "COM_RGNO", "ADDR1"), ["YM", "COM_RGNO"])
        .join(kept.select("COM_RGNO"), "COM_RGNO", "left_anti")
        .filter((F.col("CLIENT") == 0) & (F.col("VOLUME") > 0))
        .join(_territory(zones), "ADDR1", "left")
    )
    ranked = global_rank(cand, _order_cols("VOLUME"))
    cut = ranked.filter(F.col("RANK") <= F.lit(size) - n_kept).select(F.min("VOLUME")).scalar()
    topup = cand.filter((F.lit(size) - n_kept > 0) & (F.col("VOLUME") >= cut))
    return kept.select("YM", "COM_RGNO", F.lit("kept").alias("SOURCE"), "VOLUME").unionByName(
        topup.select("YM", "COM_RGNO", F.lit("topup").alias("SOURCE"), "VOLUME")
    )


def panel_mart(ebm: DataFrame, panel: DataFrame, codes: DataFrame) -> DataFrame:
    """Panel purchases in cases: 10,800 ml for soju codes, 10,000 ml otherwise."""
    c = F.broadcast(codes.select(F.col("ITEM_ID").alias("ITEM"), "MKT_CD"))
    p = panel.select("YM", F.col("COM_RGNO").alias("BYR_RGNO"))
    case_ml = F.when(F.col("MKT_CD").startswith("S"), F.lit(SOJU_CASE_ML)).otherwise(F.lit(OTHER_CASE_ML))
    return ebm.join(p, ["YM", "BYR_RGNO"], "left_semi").join(c, "ITEM").select(
        "YM", "SUP_RGNO", "BYR_RGNO", "ITEM", "MFG_CD", "MKT_CD", "QT", "AMT", (F.col("QT") / case_ml).alias("CASES")
    )


def _half_up(c: Column) -> Column:
    return F.round(c.cast("decimal(38,6)"), 2).cast("decimal(18,2)")


def retailer_contribution(pm: DataFrame, master: DataFrame, makers: list[str] = DEFAULT_CLIENT_MAKERS) -> DataFrame:
    """Per retailer and market code: total and client cases and amount as percent of the province's panel."""
    geo = master.select("YM", F.col("COM_RGNO").alias("BYR_RGNO"), "ADDR1")
    rows = pm.join(geo, ["YM", "BYR_RGNO"], "left")
    prov = rows.groupBy("YM", "ADDR1").agg(F.sum("CASES").alias("_pc"), F.sum("AMT").alias("_pa"))
    client = F.col("MFG_CD").isin(makers)
    per = rows.groupBy("YM", "ADDR1", F.col("BYR_RGNO").alias("COM_RGNO"), "MKT_CD").agg(
        F.sum("CASES").alias("_c"), F.sum("AMT").alias("_a"),
        F.sum(F.when(client, F.col("CASES")).otherwise(0.0)).alias("_cc"), F.sum(F.when(client, F.col("AMT")).otherwise(0.0)).alias("_ca"),
    )
    j = per.join(prov, [per["YM"] == prov["YM"], per["ADDR1"].eqNullSafe(prov["ADDR1"])]).drop(prov["YM"]).drop(prov["ADDR1"])

    def pct(x: str, tot: str) -> Column:
        return F.try_divide(F.col(x) * 100.0, F.col(tot))

    return j.select(
        "YM", "COM_RGNO", "MKT_CD",
        _half_up(F.col("_pc")).alias("QT_TERRITORY"), _half_up(F.col("_pa")).alias("AMT_TERRITORY"),
        pct("_c", "_pc").alias("QT_RETAILER_RATIO"), pct("_a", "_pa").alias("AMT_RETAILER_RATIO"),
        pct("_cc", "_pc").alias("QT_CLIENT_RATIO"), pct("_ca", "_pa").alias("AMT_CLIENT_RATIO"),
    )


def retailer_directory(contribution: DataFrame, master: DataFrame) -> DataFrame:
    """One row per panel retailer: cleaned name, full address, address count, province totals."""
    def part(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    m = master.select(
        "YM", "COM_RGNO",
        F.regexp_replace("COM_NM", "=", "").alias("COM_NM"),
        F.concat_ws(" ", *[part(c) for c in ["ADDR1", "ADDR2", "ADDR3D", "DNUM", "ADDR3R", "RNUM"]]).alias("ADDRESS"),
        "LEN",
    )
    terr = contribution.groupBy("YM", "COM_RGNO").agg(F.first("QT_TERRITORY").alias("QT_TERRITORY"), F.first("AMT_TERRITORY").alias("AMT_TERRITORY"))
    return terr.join(m, ["YM", "COM_RGNO"], "left").select("YM", "COM_RGNO", "COM_NM", "ADDRESS", "LEN", "QT_TERRITORY", "AMT_TERRITORY")

