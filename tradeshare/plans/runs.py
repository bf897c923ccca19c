"""Whole-chain runs: back-fills, restatements, replays, gated and restartable runs.

All of them reuse :class:`~tradeshare.plans.monthly.MonthlyChain` over a set
of months, so a back-fill is one Spark plan over all its months rather than
a loop of single-month jobs.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeshare.functions.calendar import shift_month
from tradeshare.operators import company, dictionary, movement, share
from tradeshare.plans import jobs
from tradeshare.plans.monthly import MonthlyChain, data_months, reporting_month
from tradeshare.plans.restate import RestatedMonths, late_months
from tradeshare.session import materialize, scratch_path
from tradeshare.sources import io
from tradeshare.sources.stored import Store, StoredTable
from tradeshare.sources.tables import Tables

CUBE_MEASURES = ["MKT_VOL", "MKT_AMT", "MKT_BYR", "SHR_VOL", "SHR_AMT", "SHR_BYR"]
CUBE_KEY = ["YM", "MN_ID", "LEVEL", "ADDR1", "ADDR2", "ADDR3D", "ADDR3R", "POST_CD"]


def share_backfill(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The share cube of every month from ``first`` to ``last`` (default: all months), each
    with the menus in force then, in one plan."""
    t = Tables(spark, data_dir)
    months = [m for m in data_months(t) if (first is None or m >= first) and (last is None or m <= last)]
    return MonthlyChain.shared(t, months).share_cube


def write_backfill(cube: DataFrame, path: str) -> None:
    """Write the cube partitioned by month, replacing only the months it holds."""
    cube.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("YM").parquet(path)


def _default_cutoff(t: Tables) -> dt.datetime:
    """The first instant after the reporting month: later arrivals count as late."""
    nxt = shift_month(reporting_month(t), 1)
    return dt.datetime(int(nxt[:4]), int(nxt[4:]), 1)


def late_line_restatement(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None, store: str | None = None) -> DataFrame:
    """Share-cube cells that change once lines received after ``cutoff`` are included.

    With ``store``, the stored share cube there gets the restated months; its other months stay as they are.
    """
    t = Tables(spark, data_dir)
    c = cutoff or _default_cutoff(t)
    lines = t.invoice_lines()
    in_time = F.coalesce(F.col("rcv_ts") <= F.lit(c), F.lit(False))
    months = late_months(lines.filter(F.col("rcv_ts") > F.lit(c)))
    empty = spark.createDataFrame([], "YM string, MN_ID string, LEVEL string, ADDR1 string, ADDR2 string, ADDR3D string, ADDR3R string, POST_CD string, CHANGE string, OLD_SHR_VOL decimal(18,2), NEW_SHR_VOL decimal(18,2), OLD_MKT_BYR decimal(18,2), NEW_MKT_BYR decimal(18,2), OLD_YN string, NEW_YN string")
    if not months:
        return empty
    published = MonthlyChain(t.with_table("invoice_lines", lines.filter(in_time)), months)
    early = published.share_cube
    full = RestatedMonths(published, lines.filter(~in_time)).share_cube
    if store is not None:
        cube = StoredTable(spark, f"{store}/share_cube", "YM")
        cube.replace(full, months)
        full = cube.read().filter(F.col("YM").isin(months))
    o = early.select(*CUBE_KEY, *[F.col(m).alias(f"O_{m}") for m in CUBE_MEASURES], F.col("YN").alias("O_YN"), F.lit(True).alias("_o"))
    n = full.select(*CUBE_KEY, *[F.col(m).alias(f"N_{m}") for m in CUBE_MEASURES], F.col("YN").alias("N_YN"), F.lit(True).alias("_n"))
    j = o.join(n, [o[k].eqNullSafe(n[k]) for k in CUBE_KEY], "full")
    keys = [F.coalesce(o[k], n[k]).alias(k) for k in CUBE_KEY]
    differs = F.lit(False)
    for m in CUBE_MEASURES:
        differs = differs | ~F.col(f"O_{m}").eqNullSafe(F.col(f"N_{m}"))
    differs = differs | ~F.col("O_YN").eqNullSafe(F.col("N_YN"))
    change = F.when(F.col("_o").isNull(), F.lit("added")).when(F.col("_n").isNull(), F.lit("removed")).when(differs, F.lit("changed"))
    return j.select(
        *keys, change.alias("CHANGE"), F.col("O_SHR_VOL").alias("OLD_SHR_VOL"), F.col("N_SHR_VOL").alias("NEW_SHR_VOL"),
        F.col("O_MKT_BYR").alias("OLD_MKT_BYR"), F.col("N_MKT_BYR").alias("NEW_MKT_BYR"), F.col("O_YN").alias("OLD_YN"), F.col("N_YN").alias("NEW_YN"),
    ).filter(F.col("CHANGE").isNotNull())


def chain_violations(c: MonthlyChain) -> DataFrame:
    """Gate failures of a chain: dictionary labels, and a tagged row count that differs from the base."""
    labels = dictionary.label_violations(c.tables.item_dictionary(), c.tables.liquor_items()).select("KIND")
    counts = c.base.agg(F.count(F.lit(1)).alias("nb"), F.first(c.tagged.select(F.count(F.lit(1))).scalar()).alias("nt"))
    return labels.unionByName(counts.filter("nb != nt").select(F.lit("row_count").alias("KIND")))


def month_end_to_end(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    """Month ``ym`` from raw lines to the published share cube with every gate enforced."""
    t = Tables(spark, data_dir)
    c = MonthlyChain(t, ym or reporting_month(t))
    return dictionary.gate(c.share_cube, chain_violations(c))


# Stages of a restartable run, in order; each is written once under its name.
RUN_STAGES = ["liquor", "base", "dictionary", "tagged", "company_master", "end_buyer_mart", "trade_geo_mart", "share_cube"]


class RestartableRun:
    """A monthly chain whose stages persist in ``out_dir``.

    A stage whose folder holds a ``_SUCCESS`` marker is read back instead of
    recomputed, so a run stopped at any stage and started again produces
    exactly the outputs of one uninterrupted run. Stages are written with
    overwrite, so a stage interrupted mid-write is simply redone.
    """

    def __init__(self, tables: Tables, ym: str, out_dir: str):
        self.chain = MonthlyChain(tables, ym, stage_outputs=False)
        self.out_dir = out_dir
        self.spark = tables.spark

    def _done(self, name: str) -> bool:
        return Store(self.spark, self.out_dir).exists(f"{name}/_SUCCESS")

    def stage(self, name: str) -> DataFrame:
        path = os.path.join(self.out_dir, name)
        if not self._done(name):
            getattr(self.chain, name).write.mode("overwrite").parquet(path)
        df = self.spark.read.parquet(path)
        # Later stages read the persisted table, not the lineage.
        self.chain.__dict__[name] = df
        return df

    def run(self, stop_after: str | None = None) -> DataFrame | None:
        for name in RUN_STAGES:
            df = self.stage(name)
            if name == stop_after:
                return None
        return df


def month_chain_restart(spark: SparkSession, data_dir: str, ym: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Run the chain into ``out_dir`` (resuming any completed stages) and return the share cube."""
    t = Tables(spark, data_dir)
    run = RestartableRun(t, ym or reporting_month(t), out_dir or scratch_path(spark, "month-run"))
    return run.run()


def company_master_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company masters of all months, each carrying the one before, in one plan."""
    t = Tables(spark, data_dir)
    c = MonthlyChain.shared(t, data_months(t))
    return company.company_master_history(c.months, c.base, c.components, c.rep_name, t.company_overrides(), t.company_master_prev())


def feed_dictionary_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base lines of all months, tagged with the dictionary in force for their month and feed."""
    t = Tables(spark, data_dir)
    return dictionary.tag_lines_as_of(MonthlyChain.shared(t, data_months(t)).base, t.item_dictionary())


def returns_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """All months' sales, with returned goods counted against the month in which they were sold."""
    t = Tables(spark, data_dir)
    return movement.returns_by_sale_month(MonthlyChain.shared(t, data_months(t)).tagged, t.liquor_items())


def share_change_drivers(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    """How much each supplier moved the menus' provincial volume shares since the month before."""
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    previous = shift_month(m, -1)
    c = MonthlyChain.shared(t, [previous, m])
    return movement.share_change_drivers(m, previous, c.trade_geo_mart, share.menus_in_force(t.share_menus(), [m]), c.membership)


def approx_buyer_reach(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per month, product filter and province (HyperLogLog++)."""
    t = Tables(spark, data_dir)
    c = MonthlyChain.shared(t, data_months(t))
    m = c.membership.select("FLTR_ID", F.col("ITEM_ID").alias("ITEM"))
    return (
        c.trade_geo_mart.join(m, "ITEM")
        .groupBy("YM", "FLTR_ID", "ADDR1")
        .agg(F.approx_count_distinct("BYR_RGNO", rsd).alias("BUYERS"))
    )


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile unit price per month and item."""
    t = Tables(spark, data_dir)
    c = MonthlyChain.shared(t, data_months(t))
    rows = c.tagged.filter(F.col("ITEM").isNotNull() & F.col("UNIT_PRICE").isNotNull())
    q = F.percentile_approx("UNIT_PRICE", [0.5, 0.9], accuracy)
    return rows.groupBy(F.col("wr_dt").alias("YM"), "ITEM").agg(F.count(F.lit(1)).alias("N"), q.alias("_q")).select(
        "YM", "ITEM", "N", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90")
    )


def dictionary_snapshot_resolve(spark: SparkSession, data_dir: str, ym: str | None = None, lag_inv: int = 2) -> DataFrame:
    """The dictionary each feed uses in month ``ym``.

    dti uses the snapshot of ``ym``; inv the dti snapshot of ``lag_inv``
    months before. A snapshot as of month s holds the entries first seen no
    later than s, newest version per key (a corrected entry of a month
    supersedes the original because it is newer).
    """
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    parts = []
    for feed, snap in (("dti", m), ("inv", shift_month(m, -lag_inv))):
        entries = dictionary.newest_per_key(t.item_dictionary().filter(F.col("wr_dt") <= snap))
        parts.append(entries.select(F.lit(feed).alias("FEED"), F.lit(m).alias("YM"), F.lit(snap).alias("SNAPSHOT_YM"), *dictionary.DICTIONARY_COLUMNS))
    return parts[0].unionByName(parts[1])


def client_marts_build(spark: SparkSession, data_dir: str, ym: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Build the month's four client marts; when ``out_dir`` is given, write each there.

    Returns all four in one table: PART names the mart and ROW holds its row as JSON.
    """
    t = Tables(spark, data_dir)
    c = MonthlyChain.shared(t, ym or reporting_month(t))
    built = {name: getattr(c, name) for name in ("end_buyer_mart", "trade_geo_mart", "outlet_mart", "brand_mart")}
    if out_dir:
        for name, mart in built.items():
            mart.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("YM").parquet(os.path.join(out_dir, name))
    return jobs.pack(built)


def client_reports_run(spark: SparkSession, data_dir: str, ym: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write every client report of the month once and list them with their rows and masked rows.

    With ``out_dir``, the marts and reports go there and a rerun replaces them;
    otherwise they are only staged in the shared folder.
    """
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    client_marts_build(spark, data_dir, m, out_dir)
    reports = {
        "fiscal_presentation": jobs.fiscal_presentation,
        "menu_share_report": jobs.menu_share_report,
        "supplier_zone_share": jobs.supplier_zone_share,
        "retailer_contribution": jobs.retailer_contribution,
        "brand_pack_share": jobs.brand_pack_share,
        "brand_share_report": jobs.brand_share_report,
        "transaction_feed_delivery": jobs.transaction_feed_delivery,
    }
    manifest = []
    for name, report in reports.items():
        rows = materialize(report(spark, data_dir, m), name)
        if out_dir:
            io.write_snapshot(rows, os.path.join(out_dir, f"{name}_{m}"), overwrite=True)
        if name == "fiscal_presentation":
            masked = F.col("MKT_BYR") == "-"
        else:
            masked = F.col("YN") == "Y" if "YN" in rows.columns else F.lit(False)
        manifest.append(
            rows.agg(F.count(F.lit(1)).alias("N_ROWS"), F.count_if(masked).alias("N_MASKED")).select(
                F.lit(m).alias("YM"), F.lit(name).alias("REPORT"), "N_ROWS", "N_MASKED"
            )
        )
    return reduce(DataFrame.unionByName, manifest)


def company_master_build(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    """Month ``ym``'s company master with its month column, ready to publish."""
    t = Tables(spark, data_dir)
    return MonthlyChain.shared(t, ym or reporting_month(t)).company_master


def regional_retag(spark: SparkSession, data_dir: str, ym: str | None = None, rules: DataFrame | None = None) -> DataFrame:
    """Tagged lines with placeholder items resolved by the buyer's province group."""
    t = Tables(spark, data_dir)
    c = MonthlyChain.shared(t, ym or reporting_month(t))
    r = rules if rules is not None else spark.createDataFrame([], "PLACEHOLDER string, PROVINCES array<string>, INSIDE string, OUTSIDE string")
    return dictionary.regional_retag(c.tagged, c.company_master, r)

