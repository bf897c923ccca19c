"""Collection monitoring: how the feeds and liquor selection move month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.functions.calendar import is_month, shift_month


def collection_trend(lines: DataFrame, liquor: DataFrame, months: list[str]) -> DataFrame:
    """Per month and feed: all lines, liquor lines, ratio, suppliers, buyers, amount, lines per supplier."""
    all_lines = lines.filter(F.col("wr_dt").isin(months)).groupBy(F.col("wr_dt").alias("YM"), F.col("feed").alias("FEED")).agg(
        F.count(F.lit(1)).alias("ALL_LINES")
    )
    liq = liquor.groupBy(F.col("wr_dt").alias("YM"), F.col("feed").alias("FEED")).agg(
        F.count(F.lit(1)).alias("LIQ_LINES"),
        F.count_distinct("sup_rgno").alias("SUPPLIERS"),
        F.count_distinct("byr_rgno").alias("BUYERS"),
        F.sum("sup_amt").alias("AMT"),
    )
    j = all_lines.join(liq, ["YM", "FEED"], "left").fillna(0, ["LIQ_LINES", "SUPPLIERS", "BUYERS"]).fillna(0.0, ["AMT"])
    return j.select(
        "YM", "FEED", "ALL_LINES", "LIQ_LINES",
        (F.col("LIQ_LINES") / F.col("ALL_LINES")).alias("RATIO"),
        "SUPPLIERS", "BUYERS", "AMT",
        F.when(F.col("SUPPLIERS") > 0, F.col("LIQ_LINES") / F.col("SUPPLIERS")).alias("LINES_PER_SUPPLIER"),
    )


def _ranked_list(df: DataFrame, group: list[str], label: Column, amount: Column, top: int, fmt) -> DataFrame:
    """Per group: labels ranked by summed amount (ties share a rank), ranks 1..top,
    joined with ', ' in rank then label order. The rank filter becomes a
    partial top-k before the shuffle."""
    summed = df.groupBy(*group, label.alias("_lbl")).agg(F.sum(amount).alias("_amt"))
    w = Window.partitionBy(*group).orderBy(F.col("_amt").desc())
    ranked = summed.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") <= top)
    return ranked.groupBy(*group).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_rk", "_lbl", "_amt"))), lambda s: fmt(s["_lbl"], s["_amt"])), ", "
        ).alias("_list")
    )


def item_text_tail(item: Column) -> Column:
    """Item text without everything up to and including its first ';', ':' or ','."""
    return F.regexp_replace(item, r"^[^;:,]*[;:,]", "")


def new_suppliers(ym: str, liq_m: DataFrame, liq_p: DataFrame, liq_before: DataFrame) -> DataFrame:
    """Suppliers with liquor lines this month but none last month."""
    new = liq_m.join(liq_p.select("sup_rgno").distinct(), "sup_rgno", "left_anti")
    stats = new.groupBy("sup_rgno").agg(
        F.max(F.struct(F.col("sup_nm"), F.col("sup_addr"))).alias("_g"), F.sum("sup_amt").alias("AMT")
    )
    top = _ranked_list(new, ["sup_rgno"], item_text_tail(F.col("item_nm")), F.col("sup_amt"), 3, lambda lbl, amt: lbl)
    seen = liq_before.select("sup_rgno").distinct().withColumn("_seen", F.lit(True))
    return stats.join(top, "sup_rgno", "left").join(seen, "sup_rgno", "left").select(
        F.lit(ym).alias("YM"),
        F.col("sup_rgno").alias("SUP_RGNO"),
        F.col("_g.sup_nm").alias("SUP_NM"),
        F.col("_g.sup_addr").alias("SUP_ADDR"),
        "AMT",
        F.col("_list").alias("TOP_ITEMS"),
        F.col("_seen").isNull().alias("FIRST_EVER"),
    )


def _amount_text(lbl: Column, amt: Column) -> Column:
    return F.concat(lbl, F.lit(" : "), F.round(amt, 0).cast("bigint").cast("string"))


def lost_buyers(ym: str, liq_m: DataFrame, liq_p: DataFrame) -> DataFrame:
    """Per supplier lost this month: buyers that vanished with it, top-5 buyer and item lists."""
    lost = liq_p.join(liq_m.select("sup_rgno").distinct(), "sup_rgno", "left_anti")
    gone_buyers = liq_p.filter(F.col("byr_rgno").isNotNull()).join(
        liq_m.filter(F.col("byr_rgno").isNotNull()).select("byr_rgno").distinct(), "byr_rgno", "left_anti"
    )
    rows = lost.join(gone_buyers.select("byr_rgno").distinct(), "byr_rgno", "left_semi")
    names = liq_p.groupBy("byr_rgno").agg(F.max("byr_nm").alias("_bn"))
    rows = rows.join(names, "byr_rgno", "left")
    stats = rows.groupBy("sup_rgno").agg(F.count_distinct("byr_rgno").alias("N_BUYERS"), F.sum("sup_amt").alias("AMT"))
    buyers = rows.groupBy("sup_rgno", "byr_rgno", "_bn").agg(F.sum("sup_amt").alias("_a"))
    w = Window.partitionBy("sup_rgno").orderBy(F.col("_a").desc())
    top_b = (
        buyers.withColumn("_rk", F.rank().over(w))
        .filter(F.col("_rk") <= 5)
        .groupBy("sup_rgno")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rk", "_bn", "_a"))), lambda s: _amount_text(s["_bn"], s["_a"])), ", ").alias("TOP_BUYERS"))
    )
    top_i = _ranked_list(rows, ["sup_rgno"], F.col("item_nm"), F.col("sup_amt"), 5, _amount_text).withColumnRenamed("_list", "TOP_ITEMS")
    return stats.join(top_b, "sup_rgno", "left").join(top_i, "sup_rgno", "left").select(
        F.lit(ym).alias("YM"), F.col("sup_rgno").alias("SUP_RGNO"), "N_BUYERS", "AMT", "TOP_BUYERS", "TOP_ITEMS"
    )


def lost_supplier_impact(ym: str, raw_m: DataFrame, liq_m: DataFrame, liq_p: DataFrame) -> DataFrame:
    """Suppliers gone this month and how their former buyers' spend moved.

    Tells gaps in the collected data from real losses: whether the supplier and
    its buyers still occur in the raw feed, and what the buyers spend on liquor
    from any supplier in both months, with the three largest items of each.
    Lines without a buyer count towards the supplier's amount, not its buyers.
    """
    lost = liq_p.join(liq_m.select("sup_rgno").distinct(), "sup_rgno", "left_anti")
    stats = lost.groupBy("sup_rgno").agg(F.min("sup_nm").alias("SUP_NM"), F.sum("sup_amt").alias("AMT_PREV"))
    in_raw = raw_m.select("sup_rgno").distinct().withColumn("_raw", F.lit(True))
    buyers = lost.where(F.col("byr_rgno").isNotNull()).select("sup_rgno", "byr_rgno").distinct()

    figures = buyers.join(raw_m.select("byr_rgno").distinct().withColumn("_seen", F.lit(True)), "byr_rgno", "left")
    items = {}
    for when, lines in (("PREV", liq_p), ("NOW", liq_m)):
        # One row for each buyer and item before buyers fan out to their lost suppliers.
        spent = lines.groupBy("byr_rgno", item_text_tail(F.col("item_nm")).alias("_item")).agg(F.sum("sup_amt").alias("_a"))
        figures = figures.join(spent.groupBy("byr_rgno").agg(F.sum("_a").alias(f"_{when}")), "byr_rgno", "left")
        top = _ranked_list(buyers.join(spent, "byr_rgno"), ["sup_rgno"], F.col("_item"), F.col("_a"), 3, lambda lbl, amt: lbl)
        items[when] = top.withColumnRenamed("_list", f"_items_{when}")
    counts = figures.groupBy("sup_rgno").agg(
        F.count("*").alias("_buyers"), F.count("_NOW").alias("_now"), F.count("_seen").alias("_in_raw"), F.sum("_PREV").alias("_amt_prev"), F.sum("_NOW").alias("_amt_now")
    )
    j = stats.join(counts, "sup_rgno", "left").join(in_raw, "sup_rgno", "left")
    for top in items.values():
        j = j.join(top, "sup_rgno", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    amount = lambda c: F.coalesce(c, F.lit(0.0))
    return j.select(
        F.lit(ym).alias("YM"),
        F.col("sup_rgno").alias("SUP_RGNO"),
        "SUP_NM",
        F.coalesce("_raw", F.lit(False)).alias("IN_RAW"),
        "AMT_PREV",
        count("_buyers").alias("BUYERS_PREV"),
        count("_now").alias("BUYERS_NOW"),
        count("_in_raw").alias("BUYERS_RAW"),
        amount("_amt_prev").alias("BUYER_AMT_PREV"),
        amount("_amt_now").alias("BUYER_AMT_NOW"),
        F.try_divide(count("_now"), count("_buyers")).alias("BUYER_RATIO"),
        F.try_divide(amount("_amt_now"), amount("_amt_prev")).alias("AMT_RATIO"),
        F.coalesce("_items_PREV", F.lit("")).alias("ITEMS_PREV"),
        F.coalesce("_items_NOW", F.lit("")).alias("ITEMS_NOW"),
    )


def supplier_drilldown(ym: str, supplier: Column | str, raw_m: DataFrame, liq_m: DataFrame, liq_p: DataFrame) -> DataFrame:
    """What became of one supplier's previous-month buyers."""
    s = F.lit(supplier) if isinstance(supplier, str) else supplier
    former = liq_p.filter((F.col("sup_rgno") == s) & F.col("byr_rgno").isNotNull()).groupBy("byr_rgno").agg(F.sum("sup_amt").alias("AMT_PREV"))
    raw = raw_m.select("byr_rgno").distinct().withColumn("IN_RAW", F.lit(True))
    now = liq_m.groupBy("byr_rgno").agg(
        F.sum("sup_amt").alias("AMT_NOW"), F.sum(F.when(F.col("sup_rgno") == s, F.col("sup_amt")).otherwise(0.0)).alias("AMT_NOW_S")
    ).withColumn("IN_LIQUOR", F.lit(True))
    return former.join(raw, "byr_rgno", "left").join(now, "byr_rgno", "left").select(
        F.lit(ym).alias("YM"),
        s.alias("SUP_RGNO"),
        F.col("byr_rgno").alias("BYR_RGNO"),
        "AMT_PREV",
        F.coalesce("IN_RAW", F.lit(False)).alias("IN_RAW"),
        F.coalesce("IN_LIQUOR", F.lit(False)).alias("IN_LIQUOR"),
        F.coalesce("AMT_NOW", F.lit(0.0)).alias("AMT_NOW"),
        F.coalesce("AMT_NOW_S", F.lit(0.0)).alias("AMT_NOW_S"),
        F.col("IN_LIQUOR").isNull().alias("LEFT"),
    )


def busiest_supplier(liq: DataFrame) -> DataFrame:
    """The supplier with the most liquor lines (ties: smallest id), as a one-row table."""
    return liq.groupBy("sup_rgno").agg(F.count(F.lit(1)).alias("n")).select(
        F.min_by("sup_rgno", F.struct(-F.col("n"), F.col("sup_rgno"))).alias("sup_rgno")
    )


def heavy_suppliers(liquor: DataFrame, threshold_pct: float = 1.0) -> DataFrame:
    """Suppliers carrying at least ``threshold_pct`` percent of a month's liquor lines.

    Counting per (month, supplier) combines map-side, so the hot supplier
    costs one partial count per task; the month totals are a second tiny
    aggregate.
    """
    per = liquor.groupBy("wr_dt", "sup_rgno").agg(F.count(F.lit(1)).alias("n"))
    tot = liquor.groupBy("wr_dt").agg(F.count(F.lit(1)).alias("t"))
    return per.join(tot, "wr_dt").select(
        F.col("wr_dt").alias("YM"), F.col("sup_rgno").alias("SUP_RGNO"), (F.col("n") * 100.0 / F.col("t")).alias("SHARE")
    ).filter(F.col("SHARE") >= threshold_pct)


def month_completeness(ym: str, lines: DataFrame) -> DataFrame:
    """How complete each month's invoices are at the end of ``ym``, per feed.

    Earlier months show by what factor the lines received within k months of
    writing grow in the month after. A month's expected lines are those it has
    times the factors still ahead of it. Lines are counted once, in the month
    of their earliest copy; after that, all tables are as small as the calendar.
    """
    last = int(ym[:4]) * 12 + int(ym[4:])
    received_by = F.to_timestamp_ntz(F.lit(shift_month(ym, 1)), F.lit("yyyyMM"))

    def number(month: Column) -> Column:
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int")

    known = lines.where(is_month(F.col("wr_dt")) & (F.col("wr_dt") <= ym) & (F.col("rcv_ts") < received_by))
    first = known.groupBy("feed", "iss_id", "item_no").agg(F.min(F.struct("rcv_ts", "wr_dt")).alias("_first"))
    written, received = F.col("_first.wr_dt"), F.col("_first.rcv_ts")
    counts = (
        first.groupBy(
            F.col("feed").alias("FEED"),
            written.alias("YM"),
            (F.lit(last) - number(written)).alias("AGE"),
            F.greatest(F.year(received) * 12 + F.month(received) - number(written), F.lit(0)).alias("_lag"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Lines with this lag or less count before step k (lag k) and after it (lag k + 1).
    before = F.when(F.col("_k") >= F.col("_lag"), F.col("_n"))
    after = F.when(F.col("_k") + 1 >= F.col("_lag"), F.col("_n"))
    growth = (
        counts.where(F.col("AGE") > 0)
        .withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("AGE") - 1)))
        .groupBy("FEED", "_k")
        .agg(F.coalesce(F.sum(after) / F.nullif(F.sum(before), F.lit(0)), F.lit(1.0)).alias("_factor"))
    )
    months = counts.groupBy("YM", "FEED", "AGE").agg(F.sum("_n").alias("LINES"))
    ahead = months.alias("m").join(growth.alias("g"), (F.col("m.FEED") == F.col("g.FEED")) & (F.col("_k") >= F.col("AGE")), "left")
    expected = F.col("LINES") * F.coalesce(F.product("_factor"), F.lit(1.0))
    return ahead.groupBy("YM", "m.FEED", "AGE", "LINES").agg(expected.alias("EXPECTED_LINES")).select(
        "YM", "FEED", "AGE", "LINES", "EXPECTED_LINES", (F.col("LINES") * 100.0 / F.col("EXPECTED_LINES")).alias("COMPLETE_PCT")
    )
