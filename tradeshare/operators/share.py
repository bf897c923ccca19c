"""Rule-driven market share.

A *filter* is a set of rule rows over item attributes; a *menu* pairs a
market filter with a target filter. Rules are evaluated as data: the rule
table is joined to the unpivoted item master, so the plan has the same size
whatever the number of filters and menus, and the fact table is scanned once
for all menus (never once per filter).

Shares are computed at several geographic levels. Because every buyer has a
single place (from the company master), buyer counts add up across places:
the mart is reduced to one row per (menu, buyer), then to the finest place,
and only that small table is expanded into grouping sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.functions.text import try_cast

from tradeshare.operators.company import NATION

RULE_ATTRIBUTES = [
    "item_id", "kind", "item_nm", "brnd_nm", "mfg_cd", "mfg_nm", "vsl_type_cd", "vsl_size", "origin_cd",
    "type_cd", "prod_cd", "prod_nm", "mkt_ctgy_nm", "hk_ctgy_nm", "dist_nm", "barcode", "use_yn",
]
NUMERIC_ATTRIBUTES = ["vsl_size"]
LIST_OPERATORS = ["in", "not in"]
SCALAR_OPERATORS = ["=", "!=", ">", ">=", "<", "<="]
TABLE_KIND = {"BEER": "beer", "SOJU": "soju"}


def effective_menus(menus: DataFrame, ym: str | None) -> DataFrame:
    """Menus in force for month ``ym``: active, created no later than ``ym``,
    newest creation per menu id. ``ym=None`` drops the creation condition."""
    cand = menus.filter(F.col("use_yn") == "Y")
    if ym is not None:
        cand = cand.filter(F.col("crtn_ym") <= ym)
    w = Window.partitionBy("mn_id").orderBy(F.col("crtn_ym").desc())
    return cand.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def menus_in_force(menus: DataFrame, months: list[str], check_creation: bool = True) -> DataFrame:
    """Menus in force per month (YM, menu columns): :func:`effective_menus` for each month.

    The menu table is configuration-sized; months are a parameter list, so
    this stays small and is joined to the facts by (YM, item).
    """
    cand = menus.filter(F.col("use_yn") == "Y").withColumn("YM", F.explode(F.array(*[F.lit(m) for m in months])))
    if check_creation:
        cand = cand.filter(F.col("crtn_ym") <= F.col("YM"))
    w = Window.partitionBy("YM", "mn_id").orderBy(F.col("crtn_ym").desc())
    return cand.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _item_attributes(items: DataFrame) -> DataFrame:
    """Active items unpivoted to (item, kind, attribute, value)."""
    active = items.filter(F.col("use_yn") == "Y").select(
        F.col("item_id").alias("_item"), F.col("kind").alias("_kind"), *[F.col(c).cast("string").alias(c) for c in RULE_ATTRIBUTES]
    )
    return active.unpivot(["_item", "_kind"], RULE_ATTRIBUTES, "item_col_cd", "_val")


def _rule_match(op: Column, val: Column, target: Column, col_name: Column) -> Column:
    numeric = col_name.isin(NUMERIC_ATTRIBUTES)
    lv = F.when(numeric, try_cast(val, "double"))
    rv = F.when(numeric, try_cast(target, "double"))

    def cmp(num_cmp: Column, txt_cmp: Column) -> Column:
        return F.when(numeric, num_cmp).otherwise(txt_cmp)

    return (
        F.when(op.isin("in", "not in", "="), cmp(lv == rv, val == target))
        .when(op == "!=", cmp(lv != rv, val != target))
        .when(op == ">", cmp(lv > rv, val > target))
        .when(op == ">=", cmp(lv >= rv, val >= target))
        .when(op == "<", cmp(lv < rv, val < target))
        .when(op == "<=", cmp(lv <= rv, val <= target))
        .when(op == "like", F.expr("_val like cnd_val"))
    )


def segment_membership(rules: DataFrame, items: DataFrame) -> DataFrame:
    """(FLTR_ID, ITEM_ID) for every active item a filter selects.

    Rules group by (filter, column, operator); groups are ANDed. An ``in``
    group passes when any value matches, ``not in`` when none does; other
    operators need every row to match. A null attribute fails every rule.
    """
    r = rules.filter(F.col("item_col_cd").isNotNull()).select(
        "fltr_id", "item_tbl_cd", "item_col_cd", "cnd_opr", "cnd_val"
    ).withColumn("_kind", F.coalesce(*[F.when(F.col("item_tbl_cd") == k, F.lit(v)) for k, v in TABLE_KIND.items()]))
    # Every group counts, including one with an unknown or missing operator (which no item satisfies).
    n_groups = r.groupBy("fltr_id").agg(F.count_distinct(F.struct("item_col_cd", "cnd_opr")).alias("_n"))
    attrs = _item_attributes(items)
    evaluated = r.join(attrs, ["_kind", "item_col_cd"]).withColumn(
        "_m", F.coalesce(_rule_match(F.col("cnd_opr"), F.col("_val"), F.col("cnd_val"), F.col("item_col_cd")), F.lit(False))
    )
    group_ok = (
        evaluated.groupBy("fltr_id", "item_col_cd", "cnd_opr", "_item")
        .agg(F.bool_or("_m").alias("_any"), F.bool_and("_m").alias("_all"), F.max(F.col("_val").isNotNull()).alias("_has"))
        .withColumn(
            "_ok",
            F.when(F.col("cnd_opr") == "in", F.col("_any"))
            .when(F.col("cnd_opr") == "not in", F.col("_has") & ~F.col("_any"))
            .when(F.col("cnd_opr").isin(*SCALAR_OPERATORS, "like"), F.col("_all"))
            .otherwise(F.lit(False)),
        )
        .filter("_ok")
    )
    return (
        group_ok.groupBy("fltr_id", "_item")
        .agg(F.count(F.lit(1)).alias("_k"))
        .join(n_groups, "fltr_id")
        .filter(F.col("_k") == F.col("_n"))
        .select(F.col("fltr_id").alias("FLTR_ID"), F.col("_item").alias("ITEM_ID"))
    )


def menu_items(menus: DataFrame, membership: DataFrame) -> DataFrame:
    """(YM, MN_ID, ITEM, IS_TARGET): market items of each menu in force, flagged
    when also in its target filter.

    Its size is that of the menus and the item master. It is broadcast, so that
    sales meet the menus where they are: as one small partition it would
    otherwise be the streamed side of a join that runs in a single task.
    """
    m = membership.select(F.col("FLTR_ID"), F.col("ITEM_ID").alias("ITEM"))
    market = menus.select("YM", F.col("mn_id").alias("MN_ID"), F.col("fltr_id1").alias("FLTR_ID"), F.col("fltr_id2").alias("_f2")).join(
        m, "FLTR_ID"
    )
    target = m.select(F.col("FLTR_ID").alias("_f2"), "ITEM", F.lit(True).alias("_t"))
    found = market.join(target, ["_f2", "ITEM"], "left").select("YM", "MN_ID", "ITEM", F.coalesce("_t", F.lit(False)).alias("IS_TARGET"))
    return F.broadcast(found)


PARTS_BY_BUYER = 4
BUYER_GROUPS = 8
ROWS_BY_PART = 5_000  # each row meets dozens of menus


def dealt_by_buyer(sales: DataFrame, place: list[str]) -> DataFrame:
    """Sales dealt by month, place and group of buyers (BYR_RGNO_GROUP), so that a buyer's menus are summed where its sales are.

    A sale meets all menus with its item. Sums per menu and buyer therefore
    never travel, and parts are smaller than other shuffles' so that they fit
    in memory once the menus are joined, however many sales there are.
    Neighbours stay together: a place's sums then travel once per group of its
    buyers, not once per task. ``sales`` are counted first, so they should be a
    stored table.
    """
    n = max(PARTS_BY_BUYER * int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")), sales.count() // ROWS_BY_PART)
    grouped = sales.withColumn("BYR_RGNO_GROUP", F.pmod(F.xxhash64("BYR_RGNO"), F.lit(BUYER_GROUPS)))
    return grouped.repartition(n, "YM", *place, "BYR_RGNO_GROUP")


# Geographic levels of the share cube: name -> place columns (R8).
CUBE_LEVELS: list[tuple[str, list[str]]] = [
    ("NATION", []),
    ("ANVR01", ["ADDR1"]),
    ("ANVR02", ["ADDR1", "ADDR2"]),
    ("CITY", ["ADDR1", "CITY"]),
    ("ANVR03", ["ADDR1", "ADDR2", "ADDR3D"]),
    ("ANVR04", ["ADDR1", "ADDR2", "ADDR3D", "ADDR3R"]),
    ("ANVR05", ["ADDR1", "ADDR2", "POST_CD"]),
    ("ANVR06", ["ADDR1", "ADDR2", "ADDR3D", "ADDR3R", "POST_CD"]),
]
PLACE = ["ADDR1", "ADDR2", "ADDR3D", "ADDR3R", "POST_CD"]


def level_totals(
    rows: DataFrame, key: list[str], levels: list[tuple[str, list[str]]], measures: list[str], dealt_by: list[str] | None = None
) -> DataFrame:
    """Sums of ``measures`` and unit counts per key and place at each level.

    ``rows`` hold one row per unit (buyer) with an ``IS_TARGET_UNIT`` flag, and
    each unit has a single place (buyers' places come from the master). Counts
    then add across places, so the rows are first reduced to the finest place
    and only that small table is expanded into grouping sets (one Expand and
    one shuffle for all levels).

    Where the finest places are nearly as many as the units, that table isn't
    small. Rows dealt by :func:`dealt_by_buyer` can then be reduced and
    expanded part by part: ``dealt_by`` names the columns that deal a place's
    units to several parts.
    """
    place_cols = sorted({c for _, cols in levels for c in cols})
    finest = rows.groupBy(*key, *(dealt_by or []), *place_cols).agg(
        *[F.sum(m).alias(m) for m in measures],
        F.count(F.lit(1)).alias("N"),
        F.count_if(F.col("IS_TARGET_UNIT")).alias("N_T"),
    )
    sets = [[*key, *cols] for _, cols in levels]
    g = finest.groupingSets(sets, *key, *place_cols).agg(
        *[F.sum(m).alias(m) for m in measures],
        F.sum("N").alias("N"),
        F.sum("N_T").alias("N_T"),
        F.grouping_id().alias("_gid"),
    )
    all_cols = [*key, *place_cols]
    level = None
    for name, cols in levels:
        gid = sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in cols and c not in key)
        cond = F.col("_gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return g.withColumn("LEVEL", level).drop("_gid")


def round_half_even(x: Column) -> Column:
    return F.bround(x, 2).cast("decimal(18,2)")


def round_java(x: Column) -> Column:
    """floor(100x + 0.5) / 100, the rounding of the fiscal and zone reports."""
    return (F.floor(x * 100 + 0.5) / 100).cast("decimal(18,2)")


def share(part: Column, whole: Column) -> Column:
    return F.when(whole == 0, F.lit(0.0)).otherwise(F.try_divide(part * 100.0, whole))


def menu_share_cube(mart: DataFrame, menus: DataFrame, membership: DataFrame, zones: DataFrame) -> DataFrame:
    """Market size and target share per month and menu at six geographic levels, small cells masked.

    ``menus`` are the menus in force per month (:func:`menus_in_force`);
    ``zones`` tell which province has no districts.
    """
    mi = menu_items(menus, membership)
    # Drop the supplier before fanning rows out to menus: one row per
    # (buyer, item, place) meets each menu that contains the item.
    by_buyer_item = dealt_by_buyer(mart, ["ADDR1", "ADDR2", "ADDR3D"]).groupBy("YM", "BYR_RGNO_GROUP", "BYR_RGNO", "ITEM", *PLACE).agg(
        F.sum("QT").alias("QT"), F.sum("AMT").alias("AMT")
    )
    per_buyer = (
        by_buyer_item.join(mi, ["YM", "ITEM"])
        .withColumn("CITY", F.when(F.col("ADDR2").contains(" "), F.substring_index("ADDR2", " ", 1)))
        .groupBy("YM", "MN_ID", "BYR_RGNO_GROUP", "BYR_RGNO", *PLACE, "CITY")
        .agg(
            F.sum("QT").alias("QT"),
            F.sum("AMT").alias("AMT"),
            F.sum(F.when(F.col("IS_TARGET"), F.col("QT")).otherwise(0.0)).alias("T_QT"),
            F.sum(F.when(F.col("IS_TARGET"), F.col("AMT")).otherwise(0.0)).alias("T_AMT"),
            F.bool_or("IS_TARGET").alias("IS_TARGET_UNIT"),
        )
    )
    totals = level_totals(per_buyer, ["YM", "MN_ID"], CUBE_LEVELS, ["QT", "AMT", "T_QT", "T_AMT"], dealt_by=["BYR_RGNO_GROUP"])
    # The district level leaves out the province without districts; city rows
    # come only from two-word districts.
    undivided = zones.groupBy(F.col("addr1").alias("ADDR1")).agg((F.max("addr2") == "").alias("_undivided")).filter("_undivided")
    totals = totals.join(F.broadcast(undivided), "ADDR1", "left")
    no_district = (F.col("LEVEL") == "ANVR02") & F.col("_undivided")
    no_city = (F.col("LEVEL") == "CITY") & F.col("CITY").isNull()
    totals = totals.filter(~F.coalesce(no_district, F.lit(False)) & ~F.coalesce(no_city, F.lit(False)))
    level = F.when(F.col("LEVEL") == "NATION", F.lit("ANVR01")).when(F.col("LEVEL") == "CITY", F.lit("ANVR02")).otherwise(F.col("LEVEL"))
    addr1 = F.when(F.col("LEVEL") == "NATION", F.lit(NATION)).otherwise(F.col("ADDR1"))
    addr2 = F.when(F.col("LEVEL") == "CITY", F.col("CITY")).otherwise(F.col("ADDR2"))
    cube = totals.select(
        "YM",
        "MN_ID",
        level.alias("LEVEL"),
        addr1.alias("ADDR1"),
        addr2.alias("ADDR2"),
        "ADDR3D",
        "ADDR3R",
        "POST_CD",
        (F.col("QT") / 1000.0).alias("mkt_vol"),
        (F.col("AMT") / 100000.0).alias("mkt_amt"),
        F.col("N").alias("mkt_byr"),
        share(F.col("T_QT"), F.col("QT")).alias("shr_vol"),
        share(F.col("T_AMT"), F.col("AMT")).alias("shr_amt"),
        share(F.col("N_T").cast("double"), F.col("N").cast("double")).alias("shr_byr"),
    )
    return mask_small_cells(cube, "mkt_byr", ["mkt_vol", "mkt_amt", "mkt_byr", "shr_vol", "shr_amt", "shr_byr"], round_half_even, threshold=3)


def mask_small_cells(df: DataFrame, count_col: str, measures: list[str], rounding, threshold: int, low: int = 0) -> DataFrame:
    """Round measures to decimal(18,2); cells with a count in [low, threshold) become 0.00 with YN 'Y'."""
    small = (F.col(count_col) < threshold) & (F.col(count_col) >= low)
    zero = F.lit(0).cast("decimal(18,2)")
    cols = [c for c in df.columns if c not in measures]
    out = df.select(
        *cols,
        *[F.when(small, zero).otherwise(F.coalesce(rounding(F.col(m).cast("double")), zero)).alias(m.upper()) for m in measures],
        F.when(small, F.lit("Y")).otherwise(F.lit("")).alias("YN"),
    )
    return out


def supplier_zone_share(ebm: DataFrame, master: DataFrame, zones: DataFrame, menus: DataFrame, membership: DataFrame) -> DataFrame:
    """Per month, wholesale zone and W-type menu: market and target share counting suppliers.

    A supplier's zone is that of its province and full district in the company ``master``.
    """
    z = F.broadcast(zones.select(F.col("addr1").alias("ADDR1"), F.col("addr2").alias("ADDR2"), F.col("level2w").alias("LEVEL2W")).distinct())
    sup_zone = master.select("YM", F.col("COM_RGNO").alias("SUP_RGNO"), "ADDR1", F.coalesce("ADDR2", F.lit("")).alias("ADDR2")).join(z, ["ADDR1", "ADDR2"]).select("YM", "SUP_RGNO", "LEVEL2W")
    wm = menus.filter(F.col("mn_type_cd") == "W")
    mi = menu_items(wm, membership)
    by_sup_item = ebm.groupBy("YM", "SUP_RGNO", "ITEM").agg(F.sum("QT").alias("QT"), F.sum("AMT").alias("AMT"))
    per_sup = (
        by_sup_item.join(sup_zone, ["YM", "SUP_RGNO"])
        .join(mi, ["YM", "ITEM"])
        .groupBy("YM", "MN_ID", "LEVEL2W", "SUP_RGNO")
        .agg(
            F.sum("QT").alias("QT"),
            F.sum("AMT").alias("AMT"),
            F.sum(F.when(F.col("IS_TARGET"), F.col("QT")).otherwise(0.0)).alias("T_QT"),
            F.sum(F.when(F.col("IS_TARGET"), F.col("AMT")).otherwise(0.0)).alias("T_AMT"),
            F.bool_or("IS_TARGET").alias("_t"),
        )
    )
    cells = per_sup.groupBy("YM", "MN_ID", "LEVEL2W").agg(
        F.sum("QT").alias("QT"), F.sum("AMT").alias("AMT"), F.sum("T_QT").alias("T_QT"), F.sum("T_AMT").alias("T_AMT"),
        F.count(F.lit(1)).alias("N"), F.count_if("_t").alias("N_T"),
    )
    numer = wm.select("YM", F.col("mn_id").alias("MN_ID"), F.col("fltr_id2").alias("NUMER_CD"))
    cube = cells.join(numer, ["YM", "MN_ID"]).select(
        "YM",
        "MN_ID",
        "NUMER_CD",
        "LEVEL2W",
        (F.col("QT") / 1000.0).alias("mkt_vol"),
        (F.col("AMT") / 100000.0).alias("mkt_amt"),
        F.col("N").alias("mkt_sup"),
        share(F.col("T_QT"), F.col("QT")).alias("shr_vol"),
        share(F.col("T_AMT"), F.col("AMT")).alias("shr_amt"),
        share(F.col("N_T").cast("double"), F.col("N").cast("double")).alias("shr_sup"),
    )
    return mask_small_cells(cube, "mkt_sup", ["mkt_vol", "mkt_amt", "mkt_sup", "shr_vol", "shr_amt", "shr_sup"], round_java, threshold=3, low=1)


def filter_descriptions(rules: DataFrame) -> DataFrame:
    return rules.groupBy("fltr_id").agg(F.max("fltr_desc_txt").alias("_desc"))


def report_dimensions(menus_in_force: DataFrame, rules: DataFrame) -> DataFrame:
    """Menus with both filters' descriptions."""
    d = filter_descriptions(rules)
    d1 = d.select(F.col("fltr_id").alias("fltr_id1"), F.col("_desc").alias("DESC1"))
    d2 = d.select(F.col("fltr_id").alias("fltr_id2"), F.col("_desc").alias("DESC2"))
    return menus_in_force.join(d1, "fltr_id1", "left").join(d2, "fltr_id2", "left").select(
        F.col("mn_id").alias("MN_ID"),
        F.col("mn_nm").alias("MN_NM"),
        F.col("mn_type_cd").alias("MN_TYPE_CD"),
        F.col("fltr_id1").alias("FLTR_ID1"),
        "DESC1",
        F.col("fltr_id2").alias("FLTR_ID2"),
        "DESC2",
    )


def level_codes(spark) -> DataFrame:
    """The report's level codes with what each reports."""
    rows = [
        ("ANVR01", "nation and province"),
        ("ANVR02", "district, and city of two-word districts"),
        ("ANVR03", "neighbourhood"),
        ("ANVR04", "neighbourhood and road"),
        ("ANVR05", "district and postcode"),
        ("ANVR06", "all place parts"),
        ("ANVR13", "wholesale zone, counting suppliers"),
    ]
    return spark.createDataFrame(rows, "LEVEL string, DESCRIPTION string")


def level_places(cube: DataFrame) -> DataFrame:
    """Distinct places reported at each level."""
    return cube.select("LEVEL", *PLACE).distinct()


def menu_catalogue(menus: DataFrame, rules: DataFrame) -> DataFrame:
    """Active menus with readable type and market and target descriptions."""
    dims = report_dimensions(effective_menus(menus, None), rules)
    return dims.select(
        "MN_ID",
        "MN_NM",
        _type_name(F.col("MN_TYPE_CD")).alias("TYPE"),
        F.col("DESC1").alias("MARKET"),
        F.col("DESC2").alias("TARGET"),
    )


def _type_name(code: Column) -> Column:
    return (
        F.when(code == "B", F.lit("Beer"))
        .when(code == "S", F.lit("Soju"))
        .when(code == "W", F.lit("Whisky"))
        .otherwise(code)
    )
