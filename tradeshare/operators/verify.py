"""Plausibility checks, rule lint and snapshot comparison.

Every check returns a table of findings (empty means clean) rather than
raising, so checks can be stored and compared month to month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeshare.session import materialize


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _tagged_union(now: DataFrame, prev: DataFrame) -> DataFrame:
    cols = ["SUP_RGNO", "BYR_RGNO", "MFG_CD", "QT"]
    return now.select(*cols, F.lit(True).alias("_now")).unionByName(prev.select(*cols, F.lit(False).alias("_now")))


def panel_continuity(now: DataFrame, prev: DataFrame, ym: str, makers: list[str]) -> DataFrame:
    """Suppliers seen again, volume share of common buyers, and their month ratios (one row).

    Both months go through one pass: rows are tagged by month and every
    figure is a conditional aggregate, so no join of single-row tables is
    needed.
    """
    rows = _tagged_union(now, prev)
    sup = rows.groupBy("SUP_RGNO").agg(F.bool_or("_now").alias("_in_now"), F.bool_or(~F.col("_now")).alias("_in_prev"))
    byr = rows.groupBy("BYR_RGNO").agg(F.bool_or("_now").alias("_b_now"), F.bool_or(~F.col("_now")).alias("_b_prev"))
    common = byr.filter(F.col("_b_now") & F.col("_b_prev")).select("BYR_RGNO", F.lit(True).alias("_c"))
    sup_kept = sup.agg(_ratio(F.count_if(F.col("_in_now") & F.col("_in_prev")).cast("double"), F.count_if("_in_now").cast("double")).alias("v"))
    client = F.col("MFG_CD").isin(makers)
    c = rows.join(common, "BYR_RGNO", "left")
    is_c, is_now = F.col("_c").isNotNull(), F.col("_now")

    def qsum(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("QT"))), F.lit(0.0))

    return c.agg(
        F.lit(ym).alias("YM"),
        F.first(sup_kept.scalar()).alias("SUP_KEPT"),
        _ratio(qsum(is_now & is_c), qsum(is_now)).alias("BYR_COMMON_SHARE"),
        _ratio(qsum(is_now & is_c), qsum(~is_now & is_c)).alias("RATIO_ALL"),
        _ratio(qsum(is_now & is_c & client), qsum(~is_now & is_c & client)).alias("RATIO_CLIENT"),
        _ratio(qsum(is_now & is_c & ~client), qsum(~is_now & is_c & ~client)).alias("RATIO_OTHER"),
    )


def maker_mix_shift(now: DataFrame, prev: DataFrame, ym: str) -> DataFrame:
    """Each maker's share of mart volume this month and last, and the change."""
    rows = _tagged_union(now, prev)
    tot_now = now.select(F.sum("QT")).scalar()
    tot_prev = prev.select(F.sum("QT")).scalar()
    per = rows.groupBy("MFG_CD").agg(
        F.sum(F.when(F.col("_now"), F.col("QT"))).alias("_qn"), F.sum(F.when(~F.col("_now"), F.col("QT"))).alias("_qp")
    )
    share_now = F.coalesce(_ratio(F.col("_qn") * 100.0, tot_now), F.lit(0.0))
    share_prev = F.coalesce(_ratio(F.col("_qp") * 100.0, tot_prev), F.lit(0.0))
    return per.select(
        F.lit(ym).alias("YM"), "MFG_CD", share_now.alias("SHARE_NOW"), share_prev.alias("SHARE_PREV"), (share_now - share_prev).alias("DIFF")
    )


def maker_switching(now: DataFrame, prev: DataFrame, ym: str) -> DataFrame:
    """Litres that moved from one maker to another since last month, per kind of drink.

    Only buyers with purchases of the kind in both months count. Each buyer's
    losses are dealt over its gains in proportion, so no more volume moves
    than the smaller of both. A buyer's changes fit one row, because there are
    no more of them than makers in the item master.
    """
    cols = ["KIND", "BYR_RGNO", "MFG_CD", (F.col("QT") / 1000.0).alias("_litres")]
    rows = now.select(*cols, F.lit(1).alias("_sign")).unionByName(prev.select(*cols, F.lit(-1).alias("_sign")))
    changes = rows.groupBy("KIND", "BYR_RGNO", "MFG_CD").agg(
        F.sum(F.col("_litres") * F.col("_sign")).alias("_change"), F.max("_sign").alias("_last"), F.min("_sign").alias("_first")
    )
    change = F.struct(F.col("MFG_CD").alias("maker"), F.abs("_change").alias("litres"))
    buyers = (
        changes.groupBy("KIND", "BYR_RGNO")
        .agg(
            F.collect_list(F.when(F.col("_change") <= -0.001, change)).alias("_falls"),
            F.collect_list(F.when(F.col("_change") >= 0.001, change)).alias("_rises"),
            F.sum(F.when(F.col("_change") <= -0.001, -F.col("_change"))).alias("_fall"),
            F.sum(F.when(F.col("_change") >= 0.001, F.col("_change"))).alias("_rise"),
            F.max("_last").alias("_last"),
            F.min("_first").alias("_first"),
        )
        .where((F.col("_last") == 1) & (F.col("_first") == -1))
    )
    moves = buyers.withColumn("_from", F.explode("_falls")).withColumn("_to", F.explode("_rises"))
    moved = F.col("_from.litres") * F.col("_to.litres") / F.greatest("_fall", "_rise")
    return moves.groupBy("KIND", F.col("_from.maker").alias("FROM_MFG"), F.col("_to.maker").alias("TO_MFG")).agg(
        F.sum(moved).alias("VOL"), F.count(F.lit(1)).alias("BUYERS")
    ).select(F.lit(ym).alias("YM"), "KIND", "FROM_MFG", "TO_MFG", "VOL", "BUYERS")


def rule_coverage(rules: DataFrame, items: DataFrame, membership: DataFrame) -> DataFrame:
    """Items no filter of their kind selects, filters selecting nothing, single rule values matching no item."""
    null = F.lit(None).cast("string")
    kind_of = {"BEER": "beer", "SOJU": "soju"}
    fkind = rules.select("fltr_id", F.coalesce(*[F.when(F.col("item_tbl_cd") == k, F.lit(v)) for k, v in kind_of.items()]).alias("_kind")).distinct()
    active = items.filter((F.col("use_yn") == "Y") & F.col("kind").isin("beer", "soju"))
    selected = membership.join(fkind.withColumnRenamed("fltr_id", "FLTR_ID"), "FLTR_ID").join(
        active.select(F.col("item_id").alias("ITEM_ID"), F.col("kind").alias("_kind")), ["ITEM_ID", "_kind"]
    )
    unselected = active.select(F.col("item_id").alias("ID")).join(selected.select(F.col("ITEM_ID").alias("ID")).distinct(), "ID", "left_anti").select(
        F.lit("item_unselected").alias("KIND"), "ID", null.alias("DETAIL")
    )
    empty = rules.select(F.col("fltr_id").alias("ID")).distinct().join(membership.select(F.col("FLTR_ID").alias("ID")).distinct(), "ID", "left_anti").select(
        F.lit("filter_empty").alias("KIND"), "ID", null.alias("DETAIL")
    )
    attrs = (
        active.select(F.col("kind").alias("_kind"), *[F.col(c).cast("string").alias(c) for c in active.columns if c != "reg_dt"])
        .unpivot(["_kind"], [c for c in active.columns if c != "reg_dt"], "item_col_cd", "_val")
        .select("_kind", "item_col_cd", "_val")
        .distinct()
    )
    single = rules.filter(F.col("cnd_opr").isin("in", "=") & F.col("item_col_cd").isNotNull()).join(fkind, "fltr_id")
    numeric = F.col("item_col_cd") == "vsl_size"
    match = F.when(numeric, F.col("_val").try_cast("double") == F.col("cnd_val").try_cast("double")).otherwise(F.col("_val") == F.col("cnd_val"))
    matched = single.join(attrs, ["_kind", "item_col_cd"]).filter(match).select("fltr_id", "item_col_cd", "cnd_opr", "cnd_val").distinct()
    unmatched = single.select("fltr_id", "item_col_cd", "cnd_opr", "cnd_val").distinct().join(
        matched, ["fltr_id", "item_col_cd", "cnd_opr", "cnd_val"], "left_anti"
    ).select(
        F.lit("value_unmatched").alias("KIND"), F.col("fltr_id").alias("ID"), F.concat_ws(" ", "item_col_cd", "cnd_opr", "cnd_val").alias("DETAIL")
    )
    return unselected.unionByName(empty).unionByName(unmatched)


DIGEST_BUCKETS = 65_536  # the digests of a snapshot are at most this many short rows, however large it is


def _digests(rows: DataFrame, name: str) -> DataFrame:
    """Row count and order-free digest of every bucket. Two sums of 64-bit hashes, so that repeated rows don't cancel out."""
    sums = [F.sum(F.col(h).cast("decimal(20,0)")).alias(h) for h in ("_h1", "_h2")]
    return rows.groupBy("_bucket").agg(F.struct(F.count(F.lit(1)).alias("n"), *sums).alias(name))


def snapshot_diff(old: DataFrame, new: DataFrame, exclude: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare two snapshots on their common columns.

    Returns (summary, only_old, only_new); rows compare as distinct tuples
    with nulls equal (``subtract`` semantics). Rows fall into buckets by their
    hash, and each bucket is first compared by a digest. Only rows of buckets
    that differ are shuffled, so two large snapshots with few differences cost
    little more than reading them.
    """
    exclude = set(exclude or [])
    cols = [c for c in old.columns if c in new.columns and c not in exclude]
    common = old.select(*cols).unionByName(new.select(*cols)).schema  # equal values of different types must hash alike
    values = [x for c in cols for x in (F.col(c), F.col(c).isNull())]
    hashes = [F.xxhash64(*values).alias("_h1"), F.xxhash64(F.lit(1), *values).alias("_h2")]
    hashed = [
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in common]).select(*cols, *hashes).withColumn("_bucket", F.pmod("_h1", F.lit(DIGEST_BUCKETS)))
        for df in (old, new)
    ]
    digests = materialize(_digests(hashed[0], "_old").join(_digests(hashed[1], "_new"), "_bucket", "full"), "snapshot-digests")
    differing = F.broadcast(digests.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select("_bucket"))
    o, n = (df.join(differing, "_bucket", "left_semi").select(*cols) for df in hashed)
    only_old, only_new = o.subtract(n), n.subtract(o)
    rows = lambda side: F.coalesce(F.sum(f"{side}.n"), F.lit(0))
    summary = digests.agg(rows("_old").alias("N_OLD"), rows("_new").alias("N_NEW")).select(
        "N_OLD",
        "N_NEW",
        only_old.select(F.count(F.lit(1))).scalar().alias("ONLY_OLD"),
        only_new.select(F.count(F.lit(1))).scalar().alias("ONLY_NEW"),
    )
    return summary, only_old, only_new


def differences_per_item(only_old: DataFrame, only_new: DataFrame, item: str = "ITEM") -> DataFrame:
    """How many rows of each item are found in the old snapshot only and in the new one only."""
    sides = only_old.select(item, F.lit(True).alias("_old")).unionByName(only_new.select(item, F.lit(False).alias("_old")))
    return sides.groupBy(item).agg(F.count_if("_old").alias("ONLY_OLD"), F.count_if(~F.col("_old")).alias("ONLY_NEW"))


def keyed_delta(old: DataFrame, new: DataFrame, keys: list[str], measures: list[str], threshold: float) -> DataFrame:
    """Old minus new per key and measure where values differ; OVER flags |diff| > threshold."""
    o = old.select(*keys, *[F.col(m).cast("double").alias(f"o_{m}") for m in measures])
    n = new.select(*keys, *[F.col(m).cast("double").alias(f"n_{m}") for m in measures])
    j = o.join(n, keys)
    key_txt = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    parts = []
    for m in measures:
        ov, nv = F.col(f"o_{m}"), F.col(f"n_{m}")
        diff = ov - nv
        parts.append(
            j.filter(~ov.eqNullSafe(nv)).select(
                key_txt.alias("KEY"), F.lit(m).alias("MEASURE"), ov.alias("OLD_VALUE"), nv.alias("NEW_VALUE"), diff.alias("DIFF"),
                F.coalesce(F.abs(diff) > threshold, F.lit(True)).alias("OVER"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def change_audit(old_cube: DataFrame, new_cube: DataFrame, expected: list[str], rules: DataFrame, menus: DataFrame) -> DataFrame:
    """Menus whose share rows changed but were not expected to, and expected ones that did not."""
    changed = old_cube.subtract(new_cube).unionByName(new_cube.subtract(old_cube)).select("MN_ID").distinct()
    exp = old_cube.sparkSession.createDataFrame([(x,) for x in expected], "MN_ID string")
    unexpected = changed.join(exp, "MN_ID", "left_anti").withColumn("STATUS", F.lit("unexpected"))
    missing = exp.join(changed, "MN_ID", "left_anti").withColumn("STATUS", F.lit("missing"))
    target = menus.filter(F.col("use_yn") == "Y").groupBy(F.col("mn_id").alias("MN_ID")).agg(F.max_by("fltr_id2", "crtn_ym").alias("fltr_id"))
    text = rules.filter(F.col("item_col_cd").isNotNull()).select("fltr_id", F.concat_ws(" ", "item_col_cd", "cnd_opr", "cnd_val").alias("_r"))
    rule_txt = text.groupBy("fltr_id").agg(F.array_join(F.array_sort(F.collect_list("_r")), "; ").alias("RULES"))
    return unexpected.unionByName(missing).join(target, "MN_ID", "left").join(rule_txt, "fltr_id", "left").select("MN_ID", "STATUS", "RULES")


def period_variance(now: DataFrame, before: DataFrame, ym: str, compare: str, makers: list[str]) -> DataFrame:
    """Market and client volume and amount for six product populations against an earlier month.

    Populations: beer, domestic beer, imported beer, draught (keg) beer,
    soju, and all items. Shares are fractions; growth is now / before - 1.
    """
    pops = {
        "beer": F.col("KIND") == "beer",
        "beer_domestic": (F.col("KIND") == "beer") & F.col("ITEM").startswith("BR"),
        "beer_import": (F.col("KIND") == "beer") & F.col("ITEM").startswith("BZ"),
        "beer_draught": (F.col("KIND") == "beer") & (F.col("VSL_TYPE_CD") == "3"),
        "soju": F.col("KIND") == "soju",
        "all": F.lit(True),
    }
    client = F.col("MFG_CD").isin(makers)

    cols = ["KIND", "ITEM", "VSL_TYPE_CD", "MFG_CD", "QT", "AMT"]
    both = now.select(*cols, F.lit("n").alias("_t")).unionByName(before.select(*cols, F.lit("b").alias("_t")))
    j = both.agg(*[
        F.sum(F.when((F.col("_t") == tag) & cond & extra, F.col(measure))).alias(f"{tag}_{name}_{code}")
        for tag in ("n", "b")
        for name, cond in pops.items()
        for code, measure, extra in (("mv", "QT", F.lit(True)), ("cv", "QT", client), ("ma", "AMT", F.lit(True)), ("ca", "AMT", client))
    ])
    rows = []
    for name in pops:
        n_mv, n_cv, b_mv, b_cv = (F.col(f"{t}_{name}_{x}") for t, x in (("n", "mv"), ("n", "cv"), ("b", "mv"), ("b", "cv")))
        n_ma, n_ca = F.col(f"n_{name}_ma"), F.col(f"n_{name}_ca")
        share_now, share_before = _ratio(n_cv, n_mv), _ratio(b_cv, b_mv)
        rows.append(
            j.select(
                F.lit(ym).alias("YM"), F.lit(compare).alias("COMPARE"), F.lit(name).alias("POPULATION"),
                n_mv.alias("MKT_VOL"), n_cv.alias("CLIENT_VOL"), n_ma.alias("MKT_AMT"), n_ca.alias("CLIENT_AMT"),
                share_now.alias("SHARE"), (_ratio(n_mv, b_mv) - 1).alias("MKT_GROWTH"), (_ratio(n_cv, b_cv) - 1).alias("CLIENT_GROWTH"),
                (share_now - share_before).alias("SHARE_CHANGE"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), rows)
