"""Selecting liquor lines, suppliers and buyers from raw invoice lines.

All functions take and return DataFrames. Month-scoped functions filter on
``wr_dt`` first, which Catalyst pushes into the Parquet scan; per-supplier
figures are grouped by ``(wr_dt, sup_rgno)`` so the same plan also serves
many months at once (replays, back-fills, streams).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.functions import text
from tradeshare.functions.calendar import is_month
from tradeshare.functions.text import try_cast

INVOICE_COLUMNS = [
    "iss_id", "item_no", "feed", "sup_rgno", "sup_nm", "sup_addr", "byr_rgno", "byr_nm", "byr_addr",
    "item_nm", "item_sz", "item_qt", "item_up", "sup_amt", "tax_amt", "wr_dt", "date", "rcv_ts",
]

BASE_EXTRA_COLUMNS = ["NAME", "BARCODE", "TYPE", "SIZE_ML", "QTY", "UNIT_PRICE", "CHANNEL"]
BASE_COLUMNS = INVOICE_COLUMNS + BASE_EXTRA_COLUMNS
TAGGED_COLUMNS = BASE_COLUMNS + ["ITEM"]


def _blank_is_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def months_of(lines: DataFrame, months: str | Iterable[str] | None) -> DataFrame:
    """Restrict lines to one month, a list of months, or (None) keep all."""
    if months is None:
        return lines
    if isinstance(months, str):
        return lines.filter(F.col("wr_dt") == months)
    return lines.filter(F.col("wr_dt").isin(list(months)))


def reject_reason() -> Column:
    """The first validation rule a raw line breaks, or null for a valid line."""
    qty = text.quantity_digits(_blank_is_null(F.col("item_qt")))
    qty_num = try_cast(F.when(qty != "", qty), "double")
    return (
        F.when(_blank_is_null(F.col("item_nm")).isNull(), F.lit("no_name"))
        .when(_blank_is_null(F.col("item_sz")).isNull(), F.lit("no_size"))
        .when(F.col("item_up").isNull(), F.lit("no_price"))
        .when(qty_num.isNull(), F.lit("no_quantity"))
        .when((qty_num == 0) | F.col("sup_amt").isNull() | (F.col("sup_amt") == 0), F.lit("zero"))
    )


def invoice_intake(lines: DataFrame, months: str | Iterable[str] | None) -> DataFrame:
    """Every line of the month(s), unchanged, plus ``reject_reason``."""
    return months_of(lines, months).select(*INVOICE_COLUMNS, reject_reason().alias("reject_reason"))


def valid_lines(lines: DataFrame, months: str | Iterable[str] | None) -> DataFrame:
    return months_of(lines, months).filter(reject_reason().isNull()).select(*INVOICE_COLUMNS)


def company_set(lists: DataFrame, list_cd: str) -> DataFrame:
    """Distinct company ids carried on one named list."""
    return lists.filter(F.col("list_cd") == list_cd).select(F.col("com_rgno")).distinct()


def qualifies() -> Column:
    """Whether a supplier passes the coding test, from its counts of lines."""
    return (F.col("LOOSE_LINES") / F.col("VALID_LINES") >= 0.5) | (F.col("STRICT_LINES") >= 1)


def supplier_conformance(valid: DataFrame) -> DataFrame:
    """Per month and dti supplier: how consistently its valid lines are coded."""
    item = F.col("item_nm")
    return (
        valid.filter(F.col("feed") == "dti")
        .groupBy(F.col("wr_dt").alias("YM"), F.col("sup_rgno").alias("SUP_RGNO"))
        .agg(
            F.count(F.lit(1)).alias("VALID_LINES"),
            F.count_if(text.is_loose(item)).alias("LOOSE_LINES"),
            F.count_if(text.is_strict(item)).alias("STRICT_LINES"),
        )
        .withColumn("LOOSE_SHARE", F.col("LOOSE_LINES") / F.col("VALID_LINES"))
        .withColumn("QUALIFIES", qualifies())
    )


def coded_lines(valid: DataFrame) -> DataFrame:
    return valid.filter(text.is_coded(F.col("item_nm")))


def inv_liquor_lines(coded: DataFrame, lists: DataFrame) -> DataFrame:
    """Coded inv lines of suppliers that aren't blocklisted."""
    blocked = company_set(lists, "blocked_supplier").withColumnRenamed("com_rgno", "sup_rgno")
    return coded.filter(F.col("feed") == "inv").join(blocked, ["sup_rgno"], "left_anti").select(*INVOICE_COLUMNS)


def liquor_lines(valid: DataFrame, lists: DataFrame) -> DataFrame:
    """Valid, coded lines of qualifying suppliers.

    dti suppliers qualify per month by coding conformance; inv suppliers
    qualify unless blocklisted. The qualifying-supplier side of each semi or
    anti join holds one row per supplier, so it is small and adaptive
    execution broadcasts it; the line side is never shuffled by a hot
    supplier.
    """
    coded = coded_lines(valid)
    qualified = (
        supplier_conformance(valid)
        .filter("QUALIFIES")
        .select(F.col("YM").alias("wr_dt"), F.col("SUP_RGNO").alias("sup_rgno"))
    )
    dti = coded.filter(F.col("feed") == "dti").join(qualified, ["wr_dt", "sup_rgno"], "left_semi")
    return dti.select(*INVOICE_COLUMNS).unionByName(inv_liquor_lines(coded, lists))


def vendors(liquor: DataFrame, lists: DataFrame) -> DataFrame:
    """Vendor roster of the lines' month: the carried list plus every supplier of liquor lines."""
    return (
        company_set(lists, "vendor")
        .unionByName(liquor.select(F.col("sup_rgno").alias("com_rgno")))
        .distinct()
    )


def parsed_columns() -> list[Column]:
    item = F.col("item_nm")
    return [
        text.product_name(item).alias("NAME"),
        text.barcodes(item).alias("BARCODE"),
        text.liquor_type(item).alias("TYPE"),
        text.size_ml(F.col("item_sz")).alias("SIZE_ML"),
        text.signed_quantity(F.col("item_qt"), F.col("sup_amt")).alias("QTY"),
        F.abs(F.col("item_up")).alias("UNIT_PRICE"),
        F.lit("03").alias("CHANNEL"),
    ]


def base_lines(liquor: DataFrame, lists: DataFrame, suppliers: DataFrame | None = None) -> DataFrame:
    """On-trade retail lines with parsed name, codes and measures.

    Purchases by vendors are dropped: companies on the carried vendor list,
    and anyone who supplied liquor lines in the same month. Works for any
    number of months at once (the month is part of the vendor key). When
    ``liquor`` holds only some of the months' lines, ``suppliers`` (wr_dt,
    sup_rgno) names the suppliers of all of them.
    """
    listed = company_set(lists, "vendor").withColumnRenamed("com_rgno", "byr_rgno")
    month_suppliers = (liquor if suppliers is None else suppliers).select("wr_dt", F.col("sup_rgno").alias("byr_rgno")).distinct()
    retail = (
        liquor.filter(F.col("byr_rgno").isNotNull())
        .join(listed, ["byr_rgno"], "left_anti")
        .join(month_suppliers, ["wr_dt", "byr_rgno"], "left_anti")
    )
    return (
        retail.filter(text.is_on_trade(F.col("item_nm")))
        .select(*INVOICE_COLUMNS, *parsed_columns())
        .filter(F.col("SIZE_ML").isNotNull() & F.col("NAME").isNotNull())
    )


def retailer_roster(ym: str, roster_lists: DataFrame, vendor_ids: DataFrame, base: DataFrame) -> DataFrame:
    """Carry the retailer roster to month ``ym``: kept, new and removed companies."""
    roster = company_set(roster_lists, "retailer").withColumn("in_roster", F.lit(True))
    vend = vendor_ids.withColumn("is_vendor", F.lit(True))
    buyers = base.select(F.col("byr_rgno").alias("com_rgno")).distinct().withColumn("is_buyer", F.lit(True))
    return (
        roster.join(buyers, "com_rgno", "full")
        .join(vend, "com_rgno", "left")
        .select(
            F.lit(ym).alias("YM"),
            F.col("com_rgno").alias("COM_RGNO"),
            F.when(F.col("in_roster") & F.col("is_vendor"), F.lit("removed"))
            .when(F.col("in_roster"), F.lit("kept"))
            .otherwise(F.lit("new"))
            .alias("STATUS"),
        )
    )


def roster_replay(liquor_all_months: DataFrame, lists: DataFrame) -> DataFrame:
    """The vendor roster after replaying every month, with each company's first month.

    Replaying month by month only ever adds companies, so the final roster is
    one aggregation: the initial list dated '000000' and each liquor supplier
    dated by its earliest month.
    """
    initial = company_set(lists, "vendor").select(F.col("com_rgno").alias("COM_RGNO"), F.lit("000000").alias("ym"))
    joined = liquor_all_months.select(F.col("sup_rgno").alias("COM_RGNO"), F.col("wr_dt").alias("ym"))
    return initial.unionByName(joined).groupBy("COM_RGNO").agg(F.min("ym").alias("FIRST_YM"))


def blocklist_review(ym: str, valid: DataFrame, lists: DataFrame, known_non_liquor: DataFrame) -> DataFrame:
    """Coded item texts sold by blocked suppliers, not yet known as non-liquor."""
    blocked = company_set(lists, "blocked_supplier").withColumnRenamed("com_rgno", "sup_rgno")
    texts = (
        valid.filter(text.is_coded(F.col("item_nm")))
        .join(blocked, ["sup_rgno"], "left_semi")
        .select(F.col("item_nm").alias("ITEM_NM"))
        .distinct()
    )
    return texts.join(known_non_liquor.select(F.col("item_nm").alias("ITEM_NM")), ["ITEM_NM"], "left_anti").select(
        F.lit(ym).alias("YM"), "ITEM_NM"
    )


def nonliquor_items(ym: str, lines: DataFrame, lists: DataFrame, liquor_texts: DataFrame, new_blocked: DataFrame) -> DataFrame:
    """Item texts known as non-liquor by month ``ym``, with the month in which each joined.

    A text joins in the first month in which a blocked supplier sells it under
    a coded text, unless it is confirmed as liquor (``item_nm``). All texts of
    newly blocked suppliers (``sup_rgno``) join in ``ym``, confirmed or not.
    """
    blocked = company_set(lists, "blocked_supplier").withColumnRenamed("com_rgno", "sup_rgno")
    seen = (
        valid_lines(lines.where(is_month(F.col("wr_dt")) & (F.col("wr_dt") <= ym)), None)
        .where(text.is_coded(F.col("item_nm")))
        .join(blocked, "sup_rgno", "left_semi")
        .join(liquor_texts, "item_nm", "left_anti")
    )
    added = months_of(lines, ym).where(F.col("item_nm").isNotNull()).join(new_blocked, "sup_rgno", "left_semi")
    return seen.select("item_nm", "wr_dt").unionByName(added.select("item_nm", "wr_dt")).groupBy(
        F.col("item_nm").alias("ITEM_NM")
    ).agg(F.min("wr_dt").alias("FIRST_YM"))


def new_supplier_samples(ym: str, valid_m: DataFrame, valid_p: DataFrame, lists: DataFrame, raw_m: DataFrame, n: int = 3) -> DataFrame:
    """Unblocked suppliers new this month, with their first item texts by name.

    The per-supplier "smallest three texts" is a rank filter, which Spark
    turns into a partial top-k before the shuffle (WindowGroupLimit), so a
    supplier with millions of distinct texts never sends them all to one task.
    """
    blocked = company_set(lists, "blocked_supplier").withColumnRenamed("com_rgno", "sup_rgno")
    prev = valid_p.select("sup_rgno").distinct()
    coded = (
        valid_m.filter(text.is_coded(F.col("item_nm")))
        .join(blocked, ["sup_rgno"], "left_anti")
        .join(prev, ["sup_rgno"], "left_anti")
    )
    names = raw_m.groupBy("sup_rgno").agg(F.max("sup_nm").alias("SUP_NM"))
    stats = coded.groupBy("sup_rgno").agg(F.count_distinct("item_nm").alias("N_ITEMS")).join(names, "sup_rgno", "left")
    w = Window.partitionBy("sup_rgno").orderBy("item_nm")
    firsts = (
        coded.select("sup_rgno", "item_nm")
        .distinct()
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= n)
        .groupBy("sup_rgno")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rn", "item_nm"))), lambda s: s["item_nm"]), " | ").alias("SAMPLES"))
    )
    return stats.join(firsts, "sup_rgno").select(
        F.lit(ym).alias("YM"), F.col("sup_rgno").alias("SUP_RGNO"), "SUP_NM", "N_ITEMS", "SAMPLES"
    )


def blocklist_update(lines_m: DataFrame, lists: DataFrame, liquor_texts: list[str], new_blocked: list[str]) -> DataFrame:
    """The blocked-supplier list after unblocking confirmed liquor suppliers and adding new ones.

    ``lines_m`` are all of the month's lines (rejected ones included).
    """
    spark = lines_m.sparkSession
    current = company_set(lists, "blocked_supplier")
    confirmed = lines_m.filter(F.col("item_nm").isin(liquor_texts)).select(F.col("sup_rgno").alias("com_rgno"))
    kept = current.join(confirmed, "com_rgno", "left_anti")
    if new_blocked and not any(x in ("", "0") for x in new_blocked):
        added = spark.createDataFrame([(x,) for x in new_blocked], "com_rgno string")
        kept = kept.unionByName(added)
    return kept.distinct().select(F.lit("blocked_supplier").alias("LIST_CD"), F.col("com_rgno").alias("COM_RGNO"))
