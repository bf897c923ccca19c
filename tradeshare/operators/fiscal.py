"""Fiscal-period share tracking over the outlet mart.

Menus are rolled up over nation, province, district and neighbourhood; the
target's share of the market keeps division-by-zero outcomes as NaN and
Infinity; month-on-month gaps apply only to plausible shares; the fiscal
year (July to June) is kept as a history and shown as flat and JSON views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.functions import calendar
from tradeshare.operators.company import ALL_SENTINEL, NATION, NO_ADDRESS
from tradeshare.operators.share import dealt_by_buyer, level_totals, menu_items, round_java

PLACE_KEY = ["ADDR1", "ADDR2", "ADDR3", "ADDR_LVL"]
MEASURES = ["VOL", "BOTTLES", "AMT", "BYR"]

# Levels of the fiscal rollup: name -> place columns.
FISCAL_LEVELS: list[tuple[str, list[str]]] = [
    ("NATION", []),
    ("PROVINCE", ["P1"]),
    ("DISTRICT", ["P1", "P2"]),
    ("NEIGHBOURHOOD", ["P1", "P2", "P3"]),
]


def _part(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(NO_ADDRESS)).otherwise(c)


def menu_rollup(outlet: DataFrame, menus: DataFrame, membership: DataFrame) -> DataFrame:
    """Volume, bottles, amount and distinct buyers per month, menu, side and place.

    DENO rows hold the market (items of the first filter), NUME rows the
    target (also in the second filter). Buyers have one place each, so the
    mart is reduced to one row per (menu, side, buyer) and expanded only
    after reduction to the finest place.
    """
    mi = menu_items(menus, membership)
    sides = F.when(F.col("IS_TARGET"), F.array(F.lit("DENO"), F.lit("NUME"))).otherwise(F.array(F.lit("DENO")))
    # Lines are summed per (buyer, item, place) before meeting the menus.
    place = {"P1": _part(F.col("ADDR1")), "P2": _part(F.col("ADDR2")), "P3": _part(F.col("ADDR3D"))}
    by_buyer_item = dealt_by_buyer(outlet.withColumns(place), [*place]).groupBy("YM", "BYR_RGNO_GROUP", "BYR_RGNO", "ITEM", *place).agg(
        F.sum("QT").alias("QT"), F.sum("QTY").alias("QTY"), F.sum("AMT").alias("AMT")
    )
    per_buyer = (
        by_buyer_item.join(mi, ["YM", "ITEM"])
        .withColumn("SIDE", F.explode(sides))
        .groupBy("YM", "MN_ID", "SIDE", "BYR_RGNO_GROUP", "BYR_RGNO", *place)
        .agg(F.sum("QT").alias("VOL"), F.sum("QTY").alias("BOTTLES"), F.sum("AMT").alias("AMT"))
        .withColumn("IS_TARGET_UNIT", F.lit(True))
    )
    t = level_totals(per_buyer, ["YM", "MN_ID", "SIDE"], FISCAL_LEVELS, ["VOL", "BOTTLES", "AMT"])
    lvl = F.col("LEVEL")
    return t.select(
        "YM",
        "MN_ID",
        F.when(lvl == "NATION", F.lit(NATION)).otherwise(F.col("P1")).alias("ADDR1"),
        F.when(lvl.isin("NATION", "PROVINCE"), F.lit(ALL_SENTINEL)).otherwise(F.col("P2")).alias("ADDR2"),
        F.when(lvl == "NEIGHBOURHOOD", F.col("P3")).otherwise(F.lit(ALL_SENTINEL)).alias("ADDR3"),
        F.when(lvl == "DISTRICT", 1).when(lvl == "NEIGHBOURHOOD", 2).otherwise(0).alias("ADDR_LVL"),
        "SIDE",
        "VOL",
        "BOTTLES",
        "AMT",
        F.col("N").alias("BYR"),
    )


def composite_menus(rollup: DataFrame, triples: list[tuple[str, str, str]]) -> DataFrame:
    """Replace menu NEW by the sums of menus A and B (buyer counts added, not deduplicated)."""
    if not triples:
        return rollup
    spark = rollup.sparkSession
    t = spark.createDataFrame(triples, "NEW_MN string, A string, B string")
    parts = t.select("NEW_MN", F.col("A").alias("MN_ID")).unionByName(t.select("NEW_MN", F.col("B").alias("MN_ID")))
    key = ["YM", "SIDE", *PLACE_KEY]
    summed = (
        rollup.join(F.broadcast(parts), "MN_ID")
        .groupBy("NEW_MN", *key)
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
        .withColumnRenamed("NEW_MN", "MN_ID")
    )
    kept = rollup.join(F.broadcast(t.select(F.col("NEW_MN").alias("MN_ID")).distinct()), "MN_ID", "left_anti")
    return kept.unionByName(summed.select(*rollup.columns))


def _som(nume: Column, deno: Column) -> Column:
    """100 × nume / deno; 0/0 is NaN and any other x/0 is +Infinity."""
    return (
        F.when(deno == 0, F.when(nume == 0, F.lit(float("nan"))).otherwise(F.lit(float("inf"))))
        .otherwise(nume.cast("double") * 100.0 / deno.cast("double"))
    )


def share_with_status(rollup: DataFrame) -> DataFrame:
    """The target's share of each market. Both sides of a market, one row each, meet in a single pass over the rollup."""
    key = ["YM", "MN_ID", *PLACE_KEY]
    sides = [F.max(F.when(F.col("SIDE") == side, F.col(m))).alias(f"{side[0]}_{m}") for side in ("DENO", "NUME") for m in MEASURES]
    j = rollup.groupBy(*key).agg(F.bool_or(F.col("SIDE") == "DENO").alias("_market"), *sides).filter("_market")
    return j.select(
        *key,
        *[F.col(f"D_{m}").alias(f"MKT_{m}") for m in MEASURES],
        *[_som(F.coalesce(F.col(f"N_{m}"), F.lit(0)), F.col(f"D_{m}")).alias(f"SOM_{m}") for m in MEASURES],
    ).select("YM", "MN_ID", "ADDR1", "ADDR2", "ADDR3", "ADDR_LVL", *[f"MKT_{m}" for m in MEASURES], *[f"SOM_{m}" for m in MEASURES])


def _plausible(som: Column, mkt: Column) -> Column:
    finite = ~F.isnan(som) & (som != float("inf")) & (som != float("-inf"))
    return som.isNotNull() & finite & (som >= 0) & (som <= 100) & mkt.isNotNull() & (mkt >= 0)


def _gap(m: str, som_before: Column, mkt_before: Column) -> Column:
    ok = _plausible(F.col(f"SOM_{m}"), F.col(f"MKT_{m}")) & _plausible(som_before, mkt_before)
    return F.when(ok, F.col(f"SOM_{m}") - som_before).alias(f"GAP_{m}")


def share_gap(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Point change of each share from the previous month, where both are plausible.

    ``previous`` holds share_with_status rows of the month before each
    current month; it is joined on menu, place and the month shifted by one.
    """
    key = ["MN_ID", *PLACE_KEY]
    prev = previous.select(
        calendar.month_col_shift(F.col("YM"), 1).alias("YM"),
        *key,
        *[F.col(f"SOM_{m}").alias(f"P_SOM_{m}") for m in MEASURES],
        *[F.col(f"MKT_{m}").alias(f"P_MKT_{m}") for m in MEASURES],
    )
    j = current.join(prev, ["YM", *key], "left")
    return j.select("YM", "MN_ID", "ADDR1", "ADDR2", "ADDR3", "ADDR_LVL", *[_gap(m, F.col(f"P_SOM_{m}"), F.col(f"P_MKT_{m}")) for m in MEASURES])


HISTORY_COLUMNS = [
    "YM", "MN_ID", "ADDR1", "ADDR2", "ADDR3", "ADDR_LVL",
    *[f"MKT_{m}" for m in MEASURES], *[f"SOM_{m}" for m in MEASURES], *[f"GAP_{m}" for m in MEASURES],
]


def with_gaps(status: DataFrame) -> DataFrame:
    """Each month's shares with their change from the month before, if ``status`` holds that month.

    A menu's months at one place are neighbours in a window, so the shares are
    shuffled once instead of being joined with themselves.
    """
    months = Window.partitionBy("MN_ID", *PLACE_KEY).orderBy("YM")
    before = F.lag(F.struct("YM", *[f"{kind}_{m}" for kind in ("SOM", "MKT") for m in MEASURES])).over(months)
    rows = status.withColumn("_before", before)
    follows = calendar.month_col_shift(F.col("_before.YM"), 1) == F.col("YM")
    rows = rows.withColumn("_before", F.when(follows, F.col("_before")))
    gaps = [_gap(m, F.col(f"_before.SOM_{m}"), F.col(f"_before.MKT_{m}")) for m in MEASURES]
    return rows.select("*", *gaps).select(*HISTORY_COLUMNS)


def fiscal_history(ym: str, rows: DataFrame) -> DataFrame:
    """The fiscal-year history up to ``ym``, plus null rows for older menu-places absent from it.

    ``rows`` are the shares and gaps of every month of the data up to ``ym``.
    """
    fy_months = calendar.fiscal_year_months(ym)
    place = ["MN_ID", "ADDR1", "ADDR2", "ADDR3", "ADDR_LVL"]
    in_year = rows.filter(F.col("YM").isin(fy_months))
    older = rows.filter(F.col("YM") < fy_months[0]).select(*place).distinct()
    missing = older.join(in_year.select(*place).distinct(), place, "left_anti")
    nulls = missing.select(
        F.lit(ym).alias("YM"),
        *place,
        *[F.lit(None).cast("double").alias(f"MKT_{m}") if m != "BYR" else F.lit(None).cast("bigint").alias("MKT_BYR") for m in MEASURES],
        *[F.lit(None).cast("double").alias(f"SOM_{m}") for m in MEASURES],
        *[F.lit(None).cast("double").alias(f"GAP_{m}") for m in MEASURES],
    )
    return in_year.select(*HISTORY_COLUMNS).unionByName(nulls).distinct()


def fiscal_json_view(history: DataFrame) -> DataFrame:
    """One row per menu, place and fiscal year with period -> {MARKET, SOM, GAP} JSON maps.

    Each group holds at most twelve periods, so collecting them per group
    is bounded by the calendar, not by the data.
    """
    rows = history.filter(F.col("MKT_VOL").isNotNull() | F.col("SOM_VOL").isNotNull()).withColumn(
        "FISCAL_YEAR", calendar.fiscal_year_col(F.col("YM"))
    ).withColumn("FP", calendar.fiscal_period_col(F.col("YM")))

    def num(c: Column) -> Column:
        return (
            F.when(F.isnan(c), F.lit('"NaN"'))
            .when(c == float("inf"), F.lit('"Infinity"'))
            .when(c == float("-inf"), F.lit('"-Infinity"'))
            .otherwise(F.coalesce(c.cast("string"), F.lit("null")))
        )

    def cell(m: str) -> Column:
        return F.concat(
            F.lit('{"MARKET":'), num(F.col(f"MKT_{m}").cast("double")),
            F.lit(',"SOM":'), num(F.col(f"SOM_{m}")),
            F.lit(',"GAP":'), num(F.col(f"GAP_{m}")),
            F.lit("}"),
        )

    def obj(m: str) -> Column:
        entries = F.array_sort(F.collect_list(F.struct(F.col("FP"), cell(m).alias("v"))))
        return F.concat(
            F.lit("{"),
            F.array_join(F.transform(entries, lambda e: F.concat(F.lit('"'), e["FP"], F.lit('":'), e["v"])), ","),
            F.lit("}"),
        )

    return rows.groupBy("MN_ID", "ADDR1", "ADDR2", "ADDR3", "ADDR_LVL", "FISCAL_YEAR").agg(
        obj("VOL").alias("VOL_JSON"), obj("AMT").alias("AMT_JSON"), obj("BYR").alias("BYR_JSON")
    )


def _present(c: Column, places: int = 2) -> Column:
    """Java rounding to two decimals, as text; NaN / Infinity / null shown as '-'."""
    bad = c.isNull() | F.isnan(c) | (c == float("inf")) | (c == float("-inf"))
    return F.when(bad, F.lit("-")).otherwise(F.format_number(round_java(c).cast("double"), places).alias("x"))


def fiscal_presentation(history: DataFrame, menus: DataFrame) -> DataFrame:
    """Client presentation: volume in 90,000 ml units (beer menus) or 9,000 ml
    (others), amounts in millions, Java rounding, fiscal labels, and every
    measure '-' where the market has fewer than three buyers."""
    kinds = menus.groupBy(F.col("mn_id").alias("MN_ID")).agg(F.max(F.col("mn_type_cd") == "B").alias("_beer"))
    history = history.join(F.broadcast(kinds), "MN_ID", "left")
    unit = F.when(F.coalesce(F.col("_beer"), F.lit(False)), F.lit(90000.0)).otherwise(F.lit(9000.0))
    few = F.coalesce(F.col("MKT_BYR") < 3, F.lit(True))

    def show(c: Column) -> Column:
        return F.when(few, F.lit("-")).otherwise(F.regexp_replace(_present(c), ",", ""))

    return history.select(
        "YM",
        calendar.fiscal_period_col(F.col("YM")).alias("FISCAL_PERIOD"),
        calendar.fiscal_year_col(F.col("YM")).alias("FISCAL_YEAR"),
        "MN_ID", "ADDR1", "ADDR2", "ADDR3", "ADDR_LVL",
        show(F.col("MKT_VOL") / unit).alias("MKT_VOL"),
        show(F.col("MKT_BOTTLES")).alias("MKT_BOTTLES"),
        show(F.col("MKT_AMT") / 1000000.0).alias("MKT_AMT"),
        show(F.col("MKT_BYR").cast("double")).alias("MKT_BYR"),
        *[show(F.col(f"SOM_{m}")).alias(f"SOM_{m}") for m in MEASURES],
        *[show(F.col(f"GAP_{m}")).alias(f"GAP_{m}") for m in MEASURES],
    )


def fiscal_flat_view(presented: DataFrame) -> DataFrame:
    """The client's 18 columns: period, menu, level, place, and market, share and gap of every measure.

    ADDRESS is the place's name at the row's own level.
    """
    address = (
        F.when(F.col("ADDR_LVL") == 2, F.col("ADDR3"))
        .when(F.col("ADDR2") == ALL_SENTINEL, F.col("ADDR1"))
        .otherwise(F.col("ADDR2"))
    )
    figures = [f"{kind}_{measure}" for measure in MEASURES for kind in ("MKT", "SOM", "GAP")]
    return presented.select("FISCAL_PERIOD", "MN_ID", "ADDR_LVL", address.alias("ADDRESS"), "ADDR1", "ADDR2", *figures)
