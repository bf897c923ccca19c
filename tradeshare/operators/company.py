"""Addresses and the company master.

From the month's base lines: which addresses each company uses and for how
much, which building each address resolves to (through stored search pages
and the address cache), a representative building and name per company, its
official address from the building register, and finally the master row
chosen by priority among an override, the new resolution, last month's row
and a legacy address.

The building register is a large dimension: it is reduced to the newest
version per building and then joined by key (never broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeshare.functions.text import try_cast

from tradeshare.operators.dictionary import REVIEWED

MASTER_COLUMNS = [
    "COM_RGNO", "COM_NM", "ADDR1", "ADDR2", "ADDR3D", "ADDR3R", "ADDR3", "DNUM", "RNUM", "POST_CD", "LEN",
    "ADDR_TYPE", "ADDR_DATE",
]

ALL_SENTINEL = "전체"  # "all": a level without its own value
NATION = "전국"  # "nationwide"
NO_ADDRESS = "주소없음"  # "no address"


def by_key(df: DataFrame) -> DataFrame:
    """One side of a join that grows with the data: it is met by key and never collected to be sent to every task.

    Such tables are small when compressed or cut to a few columns, so that
    Spark would otherwise collect several of them in a single job.
    """
    return df.hint("merge")


def upper_cols(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.upper() for c in df.columns])


def _main_sub(main: Column, sub: Column) -> Column:
    return F.when(sub.isNull() | (sub == "") | (sub == "0"), main).otherwise(F.concat(main, F.lit("-"), sub))


def latest_buildings(registry: DataFrame) -> DataFrame:
    """Newest version of each building with padded postcode and main-sub numbers."""
    w = Window.partitionBy("bd_mng_no").orderBy(F.col("updt_time").desc(), F.col("idx").desc())
    newest = registry.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return newest.select(
        F.col("bd_mng_no").alias("BD_MNG_NO"),
        F.substring("bd_mng_no", 1, 19).alias("PNU"),
        F.col("sd_nm").alias("SD_NM"),
        F.coalesce(F.col("sgg_nm"), F.lit("")).alias("SGG_NM"),
        F.col("bjd_nm").alias("BJD_NM"),
        _main_sub(F.col("jibn_ma_no"), F.col("jibn_sb_no")).alias("DNUM"),
        F.col("rd_nm").alias("RD_NM"),
        _main_sub(F.col("bd_ma_no"), F.col("bd_sb_no")).alias("RNUM"),
        F.lpad(F.col("zip_cd"), 5, "0").alias("ZIP_CD"),
        F.col("updt_time").alias("UPDT_TIME"),
    )


def line_classes(base: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Base lines with CLASS beer / soju / other from reviewed dictionary entries."""
    reviewed = dictionary.filter(F.coalesce(F.col("saw"), F.lit(REVIEWED)) == REVIEWED).select(
        F.col("name").alias("NAME"), F.col("item_sz").alias("SIZE_ML"), F.col("item").alias("_item")
    )
    cls = (
        F.when(F.col("_item").startswith("BR") | F.col("_item").startswith("BZ"), F.lit("beer"))
        .when(F.col("_item").startswith("SJ"), F.lit("soju"))
        .otherwise(F.lit("other"))
    )
    return base.join(reviewed, ["NAME", "SIZE_ML"], "left").withColumn("CLASS", cls)


def address_evidence(base: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Amount per month, role, company, name, address and product class.

    Both roles come from one pass over the lines (a two-element array
    exploded per line) and one aggregation, which combines map-side.
    """
    lines = line_classes(base, dictionary)
    roles = F.array(
        F.struct(F.lit("SUP").alias("ROLE"), F.col("sup_rgno").alias("COM_RGNO"), F.col("sup_nm").alias("COM_NM"), F.trim("sup_addr").alias("COM_ADDR")),
        F.struct(F.lit("BYR").alias("ROLE"), F.col("byr_rgno").alias("COM_RGNO"), F.col("byr_nm").alias("COM_NM"), F.trim("byr_addr").alias("COM_ADDR")),
    )
    return (
        lines.select(F.col("wr_dt").alias("YM"), F.explode(roles).alias("r"), "CLASS", "sup_amt")
        .select("YM", "r.*", "CLASS", "sup_amt")
        .groupBy("YM", "ROLE", "COM_RGNO", "COM_NM", "COM_ADDR", "CLASS")
        .agg(F.sum("sup_amt").alias("AMT"))
    )


def search_key(addr: Column) -> Column:
    """Address text as searched: parenthesised parts and 'n층' (floor n) removed, trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(addr, r"\([^)]*\)", ""), r"\d층", ""))


def page_results(pages: DataFrame) -> DataFrame:
    """Resolve stored first result pages into (search key, code, hit count).

    A page resolves when it has hits, no alert, and each element group (hits,
    road spans, lot spans; empty codes ignored) spans at most one parcel.
    The code is the first hit's, else the first road span's, else the first
    lot span's. The pages are loose HTML, so elements are read with regular
    expressions rather than an XML parser.
    """
    w = Window.partitionBy("src_adrs").orderBy(F.col("fetched_ts").desc())
    first_pages = pages.filter(F.col("page_no") == 1).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    html = F.col("html")
    hit_codes = F.regexp_extract_all(html, F.lit(r'<li\s+class="hit"\s+data-building_code="([^"]*)"'), 1)
    road_codes = F.regexp_extract_all(html, F.lit(r'<span\s+class="road"\s+data-building_code="([^"]*)"'), 1)
    lot_codes = F.regexp_extract_all(html, F.lit(r'<span\s+class="lot"\s+data-building_code="([^"]*)"'), 1)
    alert = F.regexp_extract(html, r'<p\s+class="alert">([^<]*)</p>', 1)
    pages_total = F.coalesce(try_cast(F.regexp_extract(html, r'data-pagetotal="(\d+)"', 1), "int"), F.lit(0))

    def parcels(arr: Column) -> Column:
        return F.size(F.array_distinct(F.transform(F.filter(arr, lambda c: c != ""), lambda c: F.substring(c, 1, 19))))

    def first_code(arr: Column) -> Column:
        return F.coalesce(F.get(arr, 0), F.lit(""))

    hits = pages_total * F.size(hit_codes)
    one_parcel = (parcels(hit_codes) <= 1) & (parcels(road_codes) <= 1) & (parcels(lot_codes) <= 1)
    code = (
        F.when(first_code(hit_codes) != "", first_code(hit_codes))
        .when(first_code(road_codes) != "", first_code(road_codes))
        .otherwise(first_code(lot_codes))
    )
    resolved = (hits > 0) & (F.trim(alert) == "") & one_parcel
    return first_pages.select(
        F.col("src_adrs").alias("search_key"),
        resolved.alias("resolved"),
        F.when(resolved, code).otherwise(F.lit("")).alias("code"),
        hits.cast("int").alias("hits"),
    )


def month_addresses(base: DataFrame) -> DataFrame:
    """Distinct (month, trimmed supplier or buyer address), blanks dropped."""
    a = base.select(F.col("wr_dt").alias("YM"), F.explode(F.array(F.trim("sup_addr"), F.trim("byr_addr"))).alias("addr"))
    return a.filter(F.col("addr").isNotNull() & (F.col("addr") != "")).distinct()


def month_lookups(base: DataFrame, pages: DataFrame) -> DataFrame:
    """Successful lookups of each month's addresses from the stored result pages."""
    return (
        month_addresses(base)
        .withColumn("search_key", search_key(F.col("addr")))
        .join(by_key(page_results(pages)), "search_key")
        .filter(F.col("resolved"))
        .select(
            "YM",
            F.col("addr").alias("src_adrs"),
            F.col("code").alias("bldng_mgmt_nmb"),
            F.substring("code", 1, 19).alias("pnu"),
            F.col("hits").alias("srch_rslts_cnt"),
        )
    )


def address_cache_refresh(lookups: DataFrame, cache: DataFrame) -> DataFrame:
    """The address cache after upserting one month's lookups (keyed by raw address)."""
    new = lookups.drop("YM")
    kept = cache.select("src_adrs", "bldng_mgmt_nmb", "pnu", "srch_rslts_cnt").join(by_key(new.select("src_adrs")), "src_adrs", "left_anti")
    return kept.unionByName(new)


def match_addresses(evidence: DataFrame, lookups: DataFrame, cache: DataFrame) -> DataFrame:
    """Attach building codes and rank classes beer 1, soju 2, other 3.

    A month sees the cache as refreshed by its own lookups: the month's
    lookup wins, else the stored cache row, else ''.
    """
    new = lookups.select("YM", F.col("src_adrs").alias("COM_ADDR"), F.col("bldng_mgmt_nmb").alias("_new"))
    old = cache.select(F.col("src_adrs").alias("COM_ADDR"), F.col("bldng_mgmt_nmb").alias("_old"))
    rank = F.when(F.col("CLASS") == "beer", 1).when(F.col("CLASS") == "soju", 2).otherwise(3)
    return (
        evidence.join(by_key(new), ["YM", "COM_ADDR"], "left")
        .join(by_key(old), "COM_ADDR", "left")
        .withColumn("BMN", F.coalesce(F.col("_new"), F.col("_old"), F.lit("")))
        .groupBy("YM", "ROLE", "COM_RGNO", "COM_NM", "CLASS", "AMT", "BMN")
        .agg(F.min("COM_ADDR").alias("COM_ADDR"))
        .select("YM", "ROLE", "COM_RGNO", "COM_NM", "COM_ADDR", "CLASS", rank.cast("int").alias("CLASS_RANK"), "AMT", "BMN")
    )


def representative_building(matched: DataFrame) -> DataFrame:
    """Per month and company: building and name from the best evidence, chosen independently.

    Best = lowest class rank, then largest amount, then smallest address and
    code. One aggregation with ``min_by`` (no window), so partial
    aggregation bounds a company with many addresses.
    """
    rows = matched.filter(F.col("BMN") != "")
    order = F.struct(F.col("CLASS_RANK"), -F.col("AMT"), F.col("COM_ADDR"), F.col("BMN"))
    named = F.when(F.col("COM_NM").isNotNull(), order)
    return rows.groupBy("YM", "COM_RGNO").agg(
        F.min_by(F.col("BMN"), order).alias("BMN"),
        F.min_by(F.col("COM_NM"), named).alias("COM_NM"),
        F.count_distinct("BMN").cast("int").alias("LEN"),
    ).select("YM", "COM_RGNO", "COM_NM", "BMN", "LEN")


def building_address(rep: DataFrame, buildings: DataFrame) -> DataFrame:
    """Official address of each representative building, else of the smallest
    building on the same parcel."""
    addr = F.concat_ws(",", "SD_NM", "SGG_NM", "BJD_NM", "DNUM", "RD_NM", "RNUM", "ZIP_CD")
    b = buildings.select("BD_MNG_NO", "PNU", addr.alias("_addr"))
    exact = b.select(F.col("BD_MNG_NO").alias("BMN"), F.col("_addr").alias("_exact"))
    parcel = b.groupBy(F.col("PNU").alias("_pnu")).agg(F.min_by("_addr", "BD_MNG_NO").alias("_parcel"))
    return (
        rep.withColumn("_pnu", F.substring("BMN", 1, 19))
        .join(by_key(exact), "BMN", "left")
        .join(by_key(parcel), "_pnu", "left")
        .filter(F.col("_exact").isNotNull() | F.col("_parcel").isNotNull())
        .select(
            "YM",
            "COM_RGNO",
            "COM_NM",
            "BMN",
            "LEN",
            F.coalesce("_exact", "_parcel").alias("ADDR"),
            F.when(F.col("_exact").isNotNull(), F.lit("exact")).otherwise(F.lit("parcel")).alias("MATCH"),
        )
    )


def representative_name(base: DataFrame) -> DataFrame:
    """Per month and company: the name with the largest amount over both roles; ties smallest name."""
    roles = F.array(
        F.struct(F.col("sup_rgno").alias("COM_RGNO"), F.col("sup_nm").alias("COM_NM")),
        F.struct(F.col("byr_rgno").alias("COM_RGNO"), F.col("byr_nm").alias("COM_NM")),
    )
    sums = (
        base.select(F.col("wr_dt").alias("YM"), F.explode(roles).alias("r"), "sup_amt")
        .select("YM", "r.*", "sup_amt")
        .filter(F.col("COM_RGNO").isNotNull() & F.col("COM_NM").isNotNull())
        .groupBy("YM", "COM_RGNO", "COM_NM")
        .agg(F.sum("sup_amt").alias("amt"))
    )
    return sums.groupBy("YM", "COM_RGNO").agg(F.min_by("COM_NM", F.struct(-F.col("amt"), F.col("COM_NM"))).alias("COM_NM"))


def address_components(addresses: DataFrame, names: DataFrame, overrides: DataFrame) -> DataFrame:
    """Split each new address into its seven parts; eight tokens mean a two-word district."""
    toks = F.split(F.replace(F.col("ADDR"), F.lit(" "), F.lit(",")), ",", -1)
    n = F.size(toks)
    two = n == 8

    def t(i: int) -> Column:
        return F.get(toks, i)

    def sh(i: int) -> Column:
        """Token i of the seven-token layout, shifted by one after a two-word district."""
        return F.when(two, t(i + 1)).otherwise(t(i))

    ovr = overrides.select(F.col("com_rgno").alias("COM_RGNO"))
    rn = names.select("YM", "COM_RGNO", F.col("COM_NM").alias("_rep_nm"))
    return (
        addresses.join(by_key(ovr), "COM_RGNO", "left_anti")
        .filter((n == 7) | (n == 8))
        .join(by_key(rn), ["YM", "COM_RGNO"], "left")
        .select(
            "YM",
            "COM_RGNO",
            F.coalesce("_rep_nm", "COM_NM").alias("COM_NM"),
            t(0).alias("ADDR1"),
            F.when(two, F.concat_ws(" ", t(1), t(2))).otherwise(t(1)).alias("ADDR2"),
            sh(2).alias("ADDR3D"),
            sh(4).alias("ADDR3R"),
            F.concat(sh(2), F.lit(" "), sh(4)).alias("ADDR3"),
            sh(3).alias("DNUM"),
            sh(5).alias("RNUM"),
            sh(6).alias("POST_CD"),
            F.col("LEN").cast("int").alias("LEN"),
            F.lit("NEW").alias("ADDR_TYPE"),
            F.col("YM").alias("ADDR_DATE"),
        )
    )


def company_master(
    months: list[str],
    base: DataFrame,
    components: DataFrame,
    names: DataFrame,
    overrides: DataFrame,
    previous: DataFrame,
    legacy: DataFrame | None = None,
) -> DataFrame:
    """One row per month and company, from the first available source in
    priority order: override, new resolution, last month's row, legacy
    address, unresolved.

    Companies are those trading in the month plus every override company.
    Overrides, last month's master and legacy rows are keyed by company
    only; they are joined to the month's companies, never crossed with the
    months.
    """
    month_arr = F.array(*[F.lit(m) for m in months])
    ids = (
        base.select(F.col("wr_dt").alias("YM"), F.explode(F.array("sup_rgno", "byr_rgno")).alias("COM_RGNO"))
        .filter(F.col("COM_RGNO").isNotNull())
        .unionByName(overrides.select(F.explode(month_arr).alias("YM"), F.col("com_rgno").alias("COM_RGNO")))
        .distinct()
    )
    rn = names.select("YM", "COM_RGNO", F.col("COM_NM").alias("_rep_nm"))
    payload = MASTER_COLUMNS[1:]
    ovr = upper_cols(overrides).select(
        "COM_RGNO", F.struct(*MASTER_COLUMNS[1:-2], F.lit("FIX").alias("ADDR_TYPE"), F.lit(None).cast("string").alias("ADDR_DATE")).alias("_ovr")
    )
    prev = upper_cols(previous).filter(F.col("ADDR1").isNotNull()).select("COM_RGNO", F.struct(*payload).alias("_prev"))
    comp = components.select("YM", "COM_RGNO", F.struct(*payload).alias("_new"))
    of_month, of_company = ["YM", "COM_RGNO"], "COM_RGNO"
    out = ids.join(by_key(ovr), of_company, "left").join(by_key(prev), of_company, "left")
    out = out.join(by_key(comp), of_month, "left").join(by_key(rn), of_month, "left")
    has_legacy = legacy is not None
    if has_legacy:
        leg = upper_cols(legacy).select(
            "COM_RGNO",
            F.struct(
                F.lit(None).cast("string").alias("COM_NM"),
                "ADDR1", "ADDR2", "ADDR3D", "ADDR3R", "ADDR3", "DNUM", "RNUM", "POST_CD",
                F.lit(0).alias("LEN"), F.lit("OLD").alias("ADDR_TYPE"), F.lit(None).cast("string").alias("ADDR_DATE"),
            ).alias("_leg"),
        )
        out = out.join(by_key(leg), of_company, "left")

    def pick(c: str) -> Column:
        if c == "ADDR_DATE":
            chosen = (
                F.when(F.col("_ovr").isNotNull(), F.col("YM"))
                .when(F.col("_new").isNotNull(), F.col("_new.ADDR_DATE"))
                .when(F.col("_prev").isNotNull(), F.col("_prev.ADDR_DATE"))
            )
        elif c == "COM_NM":
            chosen = (
                F.when(F.col("_ovr").isNotNull(), F.col("_ovr.COM_NM"))
                .when(F.col("_new").isNotNull(), F.col("_new.COM_NM"))
                .when(F.col("_prev").isNotNull(), F.coalesce(F.col("_rep_nm"), F.col("_prev.COM_NM")))
                .otherwise(F.col("_rep_nm"))
            )
        else:
            chosen = (
                F.when(F.col("_ovr").isNotNull(), F.col(f"_ovr.{c}"))
                .when(F.col("_new").isNotNull(), F.col(f"_new.{c}"))
                .when(F.col("_prev").isNotNull(), F.col(f"_prev.{c}"))
            )
            if has_legacy:
                chosen = chosen.when(F.col("_leg").isNotNull(), F.col(f"_leg.{c}"))
        return chosen.alias(c)

    return out.select("YM", "COM_RGNO", *[pick(c) for c in payload])


def company_master_history(months: list[str], base: DataFrame, components: DataFrame, names: DataFrame, overrides: DataFrame, previous: DataFrame) -> DataFrame:
    """The masters of consecutive ``months``, each carrying the one before, in one plan.

    A company's address is its override, its newly resolved one, or the last
    one resolved since it began to appear every month; ``previous`` is what the
    first month carries. Its name is that of the same row, replaced by later
    months' representative names. The result equals building one month's master
    after another (:func:`company_master`).
    """
    nothing = previous.limit(0)
    own = company_master(months, base, components, names, overrides, nothing)
    place = F.element_at(F.create_map(*[F.lit(x) for pair in zip(months, range(len(months)), strict=True) for x in pair]), F.col("YM"))
    resolved = components.select("YM", "COM_RGNO", F.lit(True).alias("_resolved"))
    fixed = overrides.select(F.col("com_rgno").alias("COM_RGNO"), F.lit(True).alias("_fixed")).distinct()
    first = upper_cols(previous).filter(F.col("ADDR1").isNotNull()).select(
        F.lit(months[0]).alias("YM"), "COM_RGNO", F.struct(*MASTER_COLUMNS[1:]).alias("_seed")
    )
    rows = own.join(by_key(resolved), ["YM", "COM_RGNO"], "left").join(by_key(first), ["YM", "COM_RGNO"], "left").join(by_key(fixed), "COM_RGNO", "left")
    # A month that a company misses ends its run: months minus their rank are equal within a run.
    by_month = Window.partitionBy("COM_RGNO").orderBy("YM")
    rows = rows.withColumn("_run", place - F.row_number().over(by_month))
    own_address = F.col("_resolved").isNotNull() | F.col("_fixed").isNotNull()
    source = F.when(own_address, F.struct(*MASTER_COLUMNS[1:])).when(F.col("_seed").isNotNull(), F.col("_seed"))
    in_run = Window.partitionBy("COM_RGNO", "_run").orderBy("YM").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_source", source).withColumn("_since", F.count("_source").over(in_run)).withColumn("_from", F.last("_source", ignorenulls=True).over(in_run))
    since = Window.partitionBy("COM_RGNO", "_run", "_since").orderBy("YM").rowsBetween(Window.unboundedPreceding, 0)
    # Months without an address of their own have the month's representative name, if any.
    name = F.when(own_address, F.col("COM_NM")).otherwise(F.coalesce("COM_NM", "_seed.COM_NM"))
    carries = ~own_address & F.col("_from.ADDR1").isNotNull()
    name = F.when(carries, F.last(name, ignorenulls=True).over(since)).otherwise(F.col("COM_NM"))
    carried = [F.when(carries, F.col(f"_from.{c}")).otherwise(F.col(c)).alias(c) for c in MASTER_COLUMNS[2:]]
    return rows.select("YM", "COM_RGNO", name.alias("COM_NM"), *carried)


def regroup_districts(master: DataFrame) -> DataFrame:
    """Fiscal-report geography: a two-word district keeps its city and the ward
    moves into the neighbourhood; legacy rows get the reverse move."""
    a2, a3d = F.col("ADDR2"), F.col("ADDR3D")
    is_old = F.coalesce(F.col("ADDR_TYPE") == "OLD", F.lit(False))
    two_word = a2.rlike(r"^\S+ \S+$") & ~is_old
    ward = F.regexp_extract(a3d, r"^(\S*구) ", 1)
    back = is_old & (ward != "")
    new_a2 = F.when(two_word, F.substring_index(a2, " ", 1)).when(back, F.concat(a2, F.lit(" "), ward)).otherwise(a2)
    new_a3d = (
        F.when(two_word, F.concat(F.substring_index(a2, " ", -1), F.lit(" "), a3d))
        .when(back, F.substring(a3d, F.length(ward) + 2, 1_000_000))
        .otherwise(a3d)
    )
    moved = F.coalesce(two_word | back, F.lit(False))
    # All new values are computed from the original columns in one projection.
    new_a3 = F.when(moved, F.concat(new_a3d, F.lit(" "), F.col("ADDR3R"))).otherwise(F.col("ADDR3"))
    replaced = {"ADDR2": new_a2, "ADDR3D": new_a3d, "ADDR3": new_a3}
    return master.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in master.columns])


def master_coverage(ym: str, master: DataFrame) -> DataFrame:
    """Counts by provenance and by current / carried address date, with percentages (one month's master)."""
    typ = F.coalesce(F.col("ADDR_TYPE"), F.lit("NONE"))
    age = F.when(F.col("ADDR_DATE").isNull(), F.lit("none")).when(F.col("ADDR_DATE") == ym, F.lit("current")).otherwise(F.lit("carried"))
    counts = master.select(typ.alias("TYPE"), age.alias("AGE")).rollup("TYPE", "AGE").agg(
        F.count(F.lit(1)).alias("N"), F.grouping_id().alias("_g")
    )
    total = F.max(F.when(F.col("_g") == 3, F.col("N"))).over(Window.partitionBy())
    pct = F.round(F.col("N").cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), 1).cast("decimal(4,1)")
    return counts.select(
        F.lit(ym).alias("YM"),
        F.when(F.col("_g") == 3, F.lit("ALL")).otherwise(F.col("TYPE")).alias("TYPE"),
        F.when(F.col("_g") >= 1, F.lit("ALL")).otherwise(F.col("AGE")).alias("AGE"),
        "N",
        pct.alias("PCT"),
    )
