"""Brand and category share (district level) and brand-pack share (six levels).

Brand share compares each catalogued brand member with its district's whole
market and with its market category, zero-filled so that unsold catalogue
members still appear. Brand-pack share gives each maker and brand its share
of every container and size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeshare.operators.company import NATION
from tradeshare.operators.share import CUBE_LEVELS, PLACE, level_totals, mask_small_cells, round_half_even, share

MEMBER_KEYS = ["BRNDNM", "HK_CTGY_NM", "MKT_CTGY_NM"]
TOTAL = "Total"


def _members(b: Column, h: Column, m: Column) -> Column:
    """The members that an item belongs to: all, its brand, and the brand with its client category,
    its market category and both. Parts that a member doesn't use read 'Total'; a null part is the item's own."""
    names = lambda *parts: F.struct(*[p.alias(k) for p, k in zip(parts, MEMBER_KEYS, strict=True)])
    total = F.lit(TOTAL)
    return F.array(names(total, total, total), names(b, total, total), names(b, h, total), names(b, total, m), names(b, h, m))


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Join on columns that may be null on both sides (a missing district is still a district)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def brand_share(ym: str, mart: DataFrame, items: DataFrame, zones: DataFrame) -> DataFrame:
    """Every catalogued brand member's share of its district's market and category.

    Lines are summed per district and item before they fan out to the five
    members of an item. The catalogue is the fixed-size item master, and each
    district with sales gets every active member, so unsold ones show zero.
    """
    parts = [F.col("brnd_nm"), F.col("hk_ctgy_nm"), F.col("mkt_ctgy_nm")]
    attrs = F.broadcast(items.select(F.col("item_id").alias("ITEM"), *parts))
    district = ["ADDR1", "ADDR2"]
    sums = [F.sum("Q").alias("Q"), F.sum("A").alias("A")]
    per_item = mart.groupBy(*district, "ITEM").agg((F.sum("QT") / 1000.0).alias("Q"), F.sum("AMT").alias("A")).join(attrs, "ITEM")
    sold = per_item.select(*district, "Q", "A", F.inline(_members(*parts))).groupBy(*district, *MEMBER_KEYS).agg(*sums)
    totals = per_item.groupBy(*district).agg(F.sum("Q").alias("TQ"), F.sum("A").alias("TA"))
    cats = per_item.groupBy(*district, F.col("mkt_ctgy_nm").alias("MKT_CTGY_NM")).agg(F.sum("Q").alias("CQ"), F.sum("A").alias("CA"))

    catalogue = items.filter(F.col("use_yn") == "Y").select(F.inline(_members(*parts))).distinct()
    spine = totals.select(*district, F.explode(catalogue.select(F.collect_list(F.struct(*MEMBER_KEYS))).scalar()).alias("_m")).select(*district, "_m.*")
    j = _null_safe_join(spine, sold, [*district, *MEMBER_KEYS], "left")
    j = _null_safe_join(j, totals, district, "inner")
    j = _null_safe_join(j, cats, [*district, "MKT_CTGY_NM"], "left")
    branch = F.broadcast(zones.select(F.col("addr1").alias("ADDR1"), F.col("addr2").alias("ADDR2"), F.col("branch").alias("BRANCH")).distinct())
    j = _null_safe_join(j, branch, district, "left")
    whole_market = F.col("MKT_CTGY_NM").isNull() | (F.col("MKT_CTGY_NM") == TOTAL)
    rows = []
    for measure, v, t, c in (("Quantity", "Q", "TQ", "CQ"), ("Amount", "A", "TA", "CA")):
        value = F.coalesce(F.col(v), F.lit(0.0))
        cat_total = F.when(whole_market, F.col(t)).otherwise(F.coalesce(F.col(c), F.lit(0.0)))
        rows.append(
            j.select(
                F.lit(ym).alias("YM"), *district, *MEMBER_KEYS, F.lit(measure).alias("MEASURE"), value.alias("VALUE"),
                share(value, F.col(t)).alias("MKT_SHARE"), share(value, cat_total).alias("CTGY_SHARE"), "BRANCH",
            )
        )
    return rows[0].unionByName(rows[1])


def report_sections(report: DataFrame) -> DataFrame:
    """Label each brand-report row with its section: its market category, 'Total', or 'None' for items without a category."""
    return report.withColumn("SECTION", F.coalesce("MKT_CTGY_NM", F.lit("None")))


def nonpositive_markets(ym: str, mart: DataFrame, items: DataFrame, report: DataFrame) -> DataFrame:
    """Negative lines lying in districts or district categories whose amount market is <= 0.

    Fails (raises at evaluation) if the brand report has a null value or share, also when no line is listed.
    """
    bad = report.filter(F.col("VALUE").isNull() | F.col("MKT_SHARE").isNull() | F.col("CTGY_SHARE").isNull())
    attrs = F.broadcast(items.select(F.col("item_id").alias("ITEM"), F.col("mkt_ctgy_nm").alias("MKT_CTGY_NM")))
    lines = mart.select("ITEM", "ADDR1", "ADDR2", "SUP_RGNO", "BYR_RGNO", "AMT").join(attrs, "ITEM", "left")
    d = lines.groupBy(F.col("ADDR1").alias("_d1"), F.col("ADDR2").alias("_d2")).agg(F.sum("AMT").alias("_d"))
    dc = lines.groupBy(F.col("ADDR1").alias("_a1"), F.col("ADDR2").alias("_a2"), F.col("MKT_CTGY_NM").alias("_mc")).agg(F.sum("AMT").alias("_dc"))
    district = F.col("ADDR1").eqNullSafe(F.col("_d1")) & F.col("ADDR2").eqNullSafe(F.col("_d2"))
    neg = lines.filter(F.col("AMT") < 0).join(d, district).join(
        dc,
        F.col("ADDR1").eqNullSafe(F.col("_a1")) & F.col("ADDR2").eqNullSafe(F.col("_a2")) & F.col("MKT_CTGY_NM").eqNullSafe(F.col("_mc")),
        "left",
    )
    reason = F.when(F.col("_d") <= 0, F.lit("market")).when(F.col("_dc") <= 0, F.lit("category"))
    out = neg.select(
        F.lit(ym).alias("YM"), "ADDR1", "ADDR2", "MKT_CTGY_NM", "SUP_RGNO", "BYR_RGNO", "ITEM", "AMT", reason.alias("REASON")
    ).filter(F.col("REASON").isNotNull())
    # The count always has one row, so the gate is evaluated even when there are no lines; it adds none.
    failed = F.raise_error(F.lit("brand report has null values or shares")).cast("boolean")
    gate = bad.agg(F.count(F.lit(1)).alias("n")).filter(F.when(F.col("n") > 0, failed).otherwise(F.lit(False)))
    return out.unionByName(gate.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in out.schema]))


PACK_LEVELS = [(name, cols) for name, cols in CUBE_LEVELS if name != "CITY"]


def brand_pack_share(mart: DataFrame, provinces: list[str] | None = None) -> DataFrame:
    """Each maker and brand's share of every container and size at six levels.

    Within ``provinces`` (all when None): market = (container, size); target =
    a (maker, brand) within it. Volume, amount and buyers; half-even rounding
    to two places; cells with fewer than three market buyers masked. Buyers
    have one place each, so counts are reduced before the level expansion.
    """
    rows = mart if not provinces else mart.filter(F.col("ADDR1").isin(provinces))
    return _pack_shares(rows, ["YM", "VSL_TYPE_CD", "VSL_SIZE"])


def brand_pack_report(mart: DataFrame, areas: dict[str, list[str]] | None = None) -> DataFrame:
    """Brand-pack shares of sales areas, with a total for each area.

    ``areas`` names the provinces of each area; by default one area holds all
    provinces. A province may lie in several areas and counts in each. Beer and
    soju of one size are separate markets. The total of an area has LEVEL
    'AREA' and the area's name as its province. An area without sales has no rows.
    """
    if areas is None:
        rows = mart.withColumn("AREA", F.lit(NATION))
    else:
        pairs = [(area, province) for area, provinces in areas.items() for province in provinces]
        of_area = mart.sparkSession.createDataFrame(pairs, "AREA string, ADDR1 string").distinct()
        rows = mart.join(F.broadcast(of_area), "ADDR1")
    cube = _pack_shares(rows, ["AREA", "YM", "KIND", "VSL_TYPE_CD", "VSL_SIZE"])
    total = F.col("LEVEL") == "NATION"
    return cube.withColumn("ADDR1", F.when(total, F.col("AREA")).otherwise(F.col("ADDR1"))).withColumn("LEVEL", F.when(total, "AREA").otherwise(F.col("LEVEL")))


def _pack_shares(rows: DataFrame, market: list[str]) -> DataFrame:
    """Shares of each maker and brand in the markets that the ``market`` columns define, at all levels."""
    per_buyer_mkt = rows.groupBy(*market, "BYR_RGNO", *PLACE).agg(F.sum("QT").alias("QT"), F.sum("AMT").alias("AMT")).withColumn(
        "IS_TARGET_UNIT", F.lit(True)
    )
    per_buyer_tgt = rows.groupBy(*market, "MFG_CD", "BRND_NM", "BYR_RGNO", *PLACE).agg(
        F.sum("QT").alias("QT"), F.sum("AMT").alias("AMT")
    ).withColumn("IS_TARGET_UNIT", F.lit(True))
    mkt = level_totals(per_buyer_mkt, market, PACK_LEVELS, ["QT", "AMT"])
    tgt = level_totals(per_buyer_tgt, [*market, "MFG_CD", "BRND_NM"], PACK_LEVELS, ["QT", "AMT"])
    keys = [*market, "LEVEL", *PLACE]
    m = mkt.select(*keys, F.col("QT").alias("M_QT"), F.col("AMT").alias("M_AMT"), F.col("N").alias("M_N"))
    t = tgt.select(*keys, "MFG_CD", "BRND_NM", "QT", "AMT", "N")
    j = t.join(m, [t[k].eqNullSafe(m[k]) for k in keys]).select(*[t[k] for k in keys], "MFG_CD", "BRND_NM", "QT", "AMT", "N", "M_QT", "M_AMT", "M_N")
    cube = j.select(
        *keys, "MFG_CD", "BRND_NM",
        (F.col("M_QT") / 1000.0).alias("mkt_vol"), (F.col("M_AMT") / 100000.0).alias("mkt_amt"), F.col("M_N").alias("mkt_byr"),
        share(F.col("QT"), F.col("M_QT")).alias("shr_vol"), share(F.col("AMT"), F.col("M_AMT")).alias("shr_amt"),
        share(F.col("N").cast("double"), F.col("M_N").cast("double")).alias("shr_byr"),
    )
    out = mask_small_cells(cube, "mkt_byr", ["mkt_vol", "mkt_amt", "mkt_byr", "shr_vol", "shr_amt", "shr_byr"], round_half_even, threshold=3)
    return out.fillna("", subset=PLACE)
