"""Runnable jobs: one function per report, each taking (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs scoped to a month use the reporting month, which is the latest month
present in the invoice lines unless ``ym`` is given. Every job returns a
lazy DataFrame; writing it is up to the caller (see :mod:`tradeshare.sources.io`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeshare.functions import calendar
from tradeshare.functions.calendar import shift_month
from tradeshare.operators import brand, company, dictionary, disclosure, extract, feed, fiscal, labels, monitor, panel, share, verify
from tradeshare.plans.differences import write_differences
from tradeshare.plans.fiscal_store import FiscalStore, fiscal_rollup, load_fiscal_year, month_shares
from tradeshare.plans.monthly import MonthlyChain, data_months, reporting_month
from tradeshare.plans.supplier_history import SupplierHistory
from tradeshare.session import scratch_path
from tradeshare.sources.tables import Tables
from tradeshare.streaming import invoice_stream


def chain(spark: SparkSession, data_dir: str, ym: str | None = None, **kw) -> MonthlyChain:
    tables = Tables(spark, data_dir)
    months = ym or reporting_month(tables)
    return MonthlyChain(tables, months, **kw) if kw else MonthlyChain.shared(tables, months)


# -- selecting lines --------------------------------------------------------


def invoice_intake(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).intake


def supplier_conformance(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).conformance


def liquor_line_extraction(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).liquor


def monthly_base_build(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).base


def retailer_roster(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    vendors = extract.vendors(c.liquor, c.tables.company_lists())
    return extract.retailer_roster(c.ym, c.tables.company_lists(), vendors, c.base)


def roster_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    valid = extract.valid_lines(t.invoice_lines(), None)
    return extract.roster_replay(extract.liquor_lines(valid, t.company_lists()), t.company_lists())


def blocklist_review(spark: SparkSession, data_dir: str, ym: str | None = None, known_non_liquor: list[str] | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    known = spark.createDataFrame([(x,) for x in (known_non_liquor or [])], "item_nm string")
    return extract.blocklist_review(c.ym, c.valid, c.tables.company_lists(), known)


def nonliquor_item_list(
    spark: SparkSession, data_dir: str, ym: str | None = None, liquor_texts: list[str] | None = None, new_blocked: list[str] | None = None
) -> DataFrame:
    """Item texts known as non-liquor, carried from month to month."""
    t = Tables(spark, data_dir)
    confirmed = spark.createDataFrame([(x,) for x in liquor_texts or []], "item_nm string")
    blocked = spark.createDataFrame([(x,) for x in new_blocked or []], "sup_rgno string")
    return extract.nonliquor_items(ym or reporting_month(t), t.invoice_lines(), t.company_lists(), confirmed, blocked)


def supplier_item_correction(spark: SparkSession, data_dir: str, ym: str | None = None, corrections: DataFrame | None = None) -> DataFrame:
    """Tagged lines whose item follows the supplier's own barcodes, or the given corrections."""
    c = chain(spark, data_dir, ym)
    found = corrections if corrections is not None else dictionary.supplier_corrections(c.tagged, c.tables.liquor_items())
    return dictionary.correct_items(c.tagged, found)


def new_supplier_samples(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    prev = extract.valid_lines(c.tables.invoice_lines(), shift_month(c.ym, -1))
    return extract.new_supplier_samples(c.ym, c.valid, prev, c.tables.company_lists(), c.intake)


def blocklist_update(
    spark: SparkSession, data_dir: str, ym: str | None = None, liquor_texts: list[str] | None = None, new_blocked: list[str] | None = None
) -> DataFrame:
    c = chain(spark, data_dir, ym)
    return extract.blocklist_update(c.intake, c.tables.company_lists(), liquor_texts or [], new_blocked or [])


def strict_channel_lines(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).strict_lines


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Tables(spark, data_dir).invoice_lines()
    ym = F.col("YM")
    return (
        lines.select(F.col("wr_dt").alias("YM"))
        .distinct()
        .filter(calendar.is_month(ym))
        .select(
            "YM",
            calendar.month_col_shift(ym, -1).alias("PREV_YM"),
            calendar.month_col_shift(ym, 1).alias("NEXT_YM"),
            calendar.month_col_shift(ym, -12).alias("YAGO_YM"),
            calendar.fiscal_period_col(ym).alias("FISCAL_PERIOD"),
            calendar.fiscal_year_col(ym).alias("FISCAL_YEAR"),
        )
    )


# -- dictionary ---------------------------------------------------------------


def ingest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.ingest_labels(Tables(spark, data_dir).item_dictionary())


def dictionary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return dictionary.publish_dictionary(t.item_dictionary(), t.liquor_items())


def labelling_input_build(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).labelling


def tagged_base_publish(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    return dictionary.gate(c.tagged, _row_count_violation(c.base, c.tagged))


def _row_count_violation(base: DataFrame, tagged: DataFrame) -> DataFrame:
    counts = base.agg(F.count(F.lit(1)).alias("nb"), F.first(tagged.select(F.count(F.lit(1))).scalar()).alias("nt"))
    return counts.filter("nb != nt")


def barcode_consensus(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return dictionary.barcode_consensus(chain(spark, data_dir, ym).tagged)


def keyword_categories(spark: SparkSession, data_dir: str, ym: str | None = None, words: DataFrame | None = None) -> DataFrame:
    """Unreviewed product keys with their out-of-scope class, by general words or by a table of ``words``."""
    labelling = chain(spark, data_dir, ym).labelling
    return dictionary.keyword_categories(labelling) if words is None else dictionary.categories_by_words(labelling, words)


def dictionary_checks(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    labels = dictionary.ingest_labels(c.tables.item_dictionary())
    return dictionary.dictionary_checks(labels, c.tables.liquor_items(), c.labelling, c.base, c.tagged)


def dictionary_progress(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    return dictionary.dictionary_progress(c.ym, c.labelling, c.tables.item_dictionary(), c.tables.label_reviews())


def dictionary_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    valid = extract.valid_lines(t.invoice_lines(), None)
    base = extract.base_lines(extract.liquor_lines(valid, t.company_lists()), t.company_lists())
    profiles = dictionary.key_profiles(base, by_month=True).withColumnRenamed("wr_dt", "WR_DT")
    start = dictionary.publish_dictionary(t.item_dictionary(), t.liquor_items())
    return dictionary.dictionary_replay(start, profiles)


# -- addresses and company master ---------------------------------------------


def latest_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return company.latest_buildings(Tables(spark, data_dir).building_registry())


def address_cache_refresh(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    return company.address_cache_refresh(c.lookups, c.tables.address_cache())


def address_evidence(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).evidence.drop("YM")


def match_addresses(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).matched.drop("YM")


def representative_building(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).rep_building.drop("YM")


def building_address(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).building_address.drop("YM")


def representative_name(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).rep_name.drop("YM")


def address_components(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).components.drop("YM")


def company_master(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).company_master.drop("YM")


def regroup_districts(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).regrouped_master.drop("YM")


def master_coverage(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    return company.master_coverage(c.ym, c.company_master)


# -- marts and shares ------------------------------------------------------------


def end_buyer_mart(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).end_buyer_mart


def trade_geo_mart(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).trade_geo_mart


def outlet_mart(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).outlet_mart


def brand_mart(spark: SparkSession, data_dir: str, ym: str | None = None, excluded_buyer: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym, excluded_buyer=excluded_buyer).brand_mart


def effective_menus(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return share.effective_menus(t.share_menus(), ym or reporting_month(t))


def segment_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return share.segment_membership(t.filter_rules(), t.liquor_items())


def menu_share_report(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return chain(spark, data_dir, ym).share_cube


def share_disclosure_audit(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    """The masked cells of the month's share report that its published cells give away."""
    c = chain(spark, data_dir, ym)
    return disclosure.disclosed_cells(c.share_cube, c.tables.geo_zones())


def supplier_zone_share(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    return share.supplier_zone_share(c.end_buyer_mart, c.company_master, c.tables.geo_zones(), c.menus, c.membership)


def report_dimensions(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return share.report_dimensions(share.effective_menus(t.share_menus(), ym or reporting_month(t)), t.filter_rules())


def menu_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return share.menu_catalogue(t.share_menus(), t.filter_rules())



def _months_up_to(spark: SparkSession, data_dir: str, ym: str | None, back: int | None = None) -> tuple[Tables, str, list[str]]:
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    months = [x for x in data_months(t) if x <= m]
    if back is not None:
        months = [x for x in months if x >= shift_month(m, -back)]
    return t, m, months


# -- fiscal share tracking --------------------------------------------------------


def menu_rollup(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return fiscal_rollup(chain(spark, data_dir, ym))


def composite_menus(spark: SparkSession, data_dir: str, ym: str | None = None, triples: list[tuple[str, str, str]] | None = None) -> DataFrame:
    return fiscal.composite_menus(fiscal_rollup(chain(spark, data_dir, ym)), triples or [])


def share_with_status(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return fiscal.share_with_status(fiscal_rollup(chain(spark, data_dir, ym)))


def _status_two_months(spark: SparkSession, data_dir: str, ym: str | None) -> tuple[MonthlyChain, DataFrame]:
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    c = MonthlyChain.shared(t, [shift_month(m, -1), m])
    return c, c._stage("status", fiscal.share_with_status(fiscal_rollup(c)))


def share_gap(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c, status = _status_two_months(spark, data_dir, ym)
    cur = status.filter(F.col("YM") == c.ym)
    return fiscal.share_gap(cur, status.filter(F.col("YM") == c.months[0]))


def _history(spark: SparkSession, data_dir: str, ym: str | None, store: str | None = None) -> DataFrame:
    """The fiscal history of a month: computed from the lines, or read from the results stored in the folder ``store``."""
    t, m, months = _months_up_to(spark, data_dir, ym)
    if store is not None:
        return FiscalStore(spark, store).history_up_to(t, m)
    return fiscal.fiscal_history(m, month_shares(t, months))


def fiscal_history(spark: SparkSession, data_dir: str, ym: str | None = None, store: str | None = None) -> DataFrame:
    return _history(spark, data_dir, ym, store)


def fiscal_json_view(spark: SparkSession, data_dir: str, ym: str | None = None, store: str | None = None) -> DataFrame:
    return fiscal.fiscal_json_view(_history(spark, data_dir, ym, store))


def fiscal_presentation(spark: SparkSession, data_dir: str, ym: str | None = None, store: str | None = None) -> DataFrame:
    return fiscal.fiscal_presentation(_history(spark, data_dir, ym, store), Tables(spark, data_dir).share_menus())


def fiscal_result_load(spark: SparkSession, data_dir: str, ym: str | None = None, store: str | None = None) -> DataFrame:
    """Load the fiscal year's results month by month into the stored tables, rerun the last load and audit the row counts.

    Without ``store``, the tables start empty in a new folder.
    """
    t = Tables(spark, data_dir)
    return load_fiscal_year(spark, t, ym or reporting_month(t), store or scratch_path(spark, "fiscal-results"))


def fiscal_flat_view(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return fiscal.fiscal_flat_view(fiscal_presentation(spark, data_dir, ym))


def fiscal_share_report(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    """The fiscal report as delivered: the flat view of the presented history."""
    return fiscal_flat_view(spark, data_dir, ym)


# -- brand share -----------------------------------------------------------------


def brand_share_report(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    return brand.brand_share(c.ym, c.brand_mart, c.tables.liquor_items(), c.tables.geo_zones())


def nonpositive_markets(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    report = brand.brand_share(c.ym, c.brand_mart, c.tables.liquor_items(), c.tables.geo_zones())
    return brand.nonpositive_markets(c.ym, c.brand_mart, c.tables.liquor_items(), report)


def brand_pack_share(spark: SparkSession, data_dir: str, ym: str | None = None, provinces: list[str] | None = None) -> DataFrame:
    return brand.brand_pack_share(chain(spark, data_dir, ym).trade_geo_mart, provinces)


def brand_pack_report(spark: SparkSession, data_dir: str, ym: str | None = None, areas: dict[str, list[str]] | None = None) -> DataFrame:
    """Brand-pack shares of the given sales areas (name: provinces) with a total for each area."""
    return brand.brand_pack_report(chain(spark, data_dir, ym).trade_geo_mart, areas)


# -- retailer panels --------------------------------------------------------------


def market_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.market_codes(Tables(spark, data_dir).liquor_items())


def top_spend_panel(spark: SparkSession, data_dir: str, ym: str | None = None, k: int = 200_000) -> DataFrame:
    c = chain(spark, data_dir, ym)
    codes = panel.market_codes(c.tables.liquor_items())
    return panel.top_spend_panel(c.end_buyer_mart, c.company_master, codes, c.tables.geo_zones(), k)


def quota_panel(spark: SparkSession, data_dir: str, ym: str | None = None, makers: list[str] | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    return panel.quota_panel(c.end_buyer_mart, c.company_master, c.tables.geo_zones(), makers or panel.DEFAULT_CLIENT_MAKERS)


def refreshed_panel(spark: SparkSession, data_dir: str, ym: str | None = None, makers: list[str] | None = None) -> DataFrame:
    """Refresh the carried retailer roster (the fixed panel) for month m."""
    c = chain(spark, data_dir, ym)
    fixed = extract.company_set(c.tables.company_lists(), "retailer")
    return panel.refreshed_panel(c.end_buyer_mart, c.company_master, c.tables.geo_zones(), fixed, makers or panel.DEFAULT_CLIENT_MAKERS)


def _panel_mart(c: MonthlyChain) -> DataFrame:
    codes = panel.market_codes(c.tables.liquor_items())
    chosen = panel.top_spend_panel(c.end_buyer_mart, c.company_master, codes, c.tables.geo_zones())
    return panel.panel_mart(c.end_buyer_mart, chosen, codes)


def panel_mart(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return _panel_mart(chain(spark, data_dir, ym))


def retailer_contribution(spark: SparkSession, data_dir: str, ym: str | None = None, makers: list[str] | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    return panel.retailer_contribution(_panel_mart(c), c.company_master, makers or panel.DEFAULT_CLIENT_MAKERS)


def retailer_directory(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    contrib = panel.retailer_contribution(_panel_mart(c), c.company_master)
    return panel.retailer_directory(contrib, c.company_master)


def retailer_panel_report(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    return retailer_contribution(spark, data_dir, ym)


# -- transaction feed and catalogues ---------------------------------------------------


def transaction_feed_delivery(spark: SparkSession, data_dir: str, ym: str | None = None, distributor: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    items = c.tables.liquor_items()
    d = distributor or feed.busiest_distributor(items).first()["dist_nm"]
    return feed.sequenced_feed(c.tagged, feed.feed_products(items, d))


def catalogue_export(spark: SparkSession, data_dir: str, kind: str = "beer") -> DataFrame:
    return feed.item_catalogue(Tables(spark, data_dir).liquor_items(), kind)


# -- monitoring ------------------------------------------------------------------------


def collection_trend(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    months = [shift_month(m, -k) for k in (0, 1, 2, 12, 13, 14)]
    liquor = extract.liquor_lines(extract.valid_lines(t.invoice_lines(), months), t.company_lists())
    return monitor.collection_trend(t.invoice_lines(), liquor, months)


def _liquor_of(t: Tables, months) -> DataFrame:
    return extract.liquor_lines(extract.valid_lines(t.invoice_lines(), months), t.company_lists())


def new_suppliers(spark: SparkSession, data_dir: str, ym: str | None = None, store: str | None = None) -> DataFrame:
    """Suppliers with liquor lines in the month but none in the month before.

    With ``store``, a folder that keeps the suppliers of earlier months, only the month's own lines are read.
    """
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    if store is not None:
        earlier = SupplierHistory(t, store).before(m)
        return monitor.new_suppliers(m, _liquor_of(t, m), earlier.filter(F.col("YM") == shift_month(m, -1)), earlier)
    before = t.invoice_lines().filter(F.col("wr_dt") < m)
    liq_before = extract.liquor_lines(extract.valid_lines(before, None), t.company_lists())
    return monitor.new_suppliers(m, _liquor_of(t, m), _liquor_of(t, shift_month(m, -1)), liq_before)


def lost_buyers(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    return monitor.lost_buyers(m, _liquor_of(t, m), _liquor_of(t, shift_month(m, -1)))


def lost_supplier_impact(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    raw = extract.months_of(t.invoice_lines(), m)
    return monitor.lost_supplier_impact(m, raw, _liquor_of(t, m), _liquor_of(t, shift_month(m, -1)))


def supplier_drilldown(spark: SparkSession, data_dir: str, ym: str | None = None, supplier: str | None = None) -> DataFrame:
    """Drill into one supplier; by default the one with the most liquor lines last month."""
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    liq_p = _liquor_of(t, shift_month(m, -1))
    s = supplier if supplier is not None else monitor.busiest_supplier(liq_p).select("sup_rgno").scalar()
    return monitor.supplier_drilldown(m, s, extract.months_of(t.invoice_lines(), m), _liquor_of(t, m), liq_p)


def month_completeness(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    """How complete each month's invoices are, to decide which months can be published."""
    t = Tables(spark, data_dir)
    return monitor.month_completeness(ym or reporting_month(t), t.invoice_lines())


def pack(parts: dict[str, DataFrame]) -> DataFrame:
    """Several reports in one table: PART names the report, ROW holds its row as JSON."""
    rows = [df.select(F.lit(name).alias("PART"), F.to_json(F.struct("*")).alias("ROW")) for name, df in parts.items()]
    return reduce(DataFrame.unionByName, rows)


def collection_monitoring(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    """The monitoring pack: trend, new suppliers, lost suppliers' impact and lost buyers."""
    return pack({
        "collection_trend": collection_trend(spark, data_dir, ym),
        "new_suppliers": new_suppliers(spark, data_dir, ym),
        "lost_supplier_impact": lost_supplier_impact(spark, data_dir, ym),
        "lost_buyers": lost_buyers(spark, data_dir, ym),
    })


def heavy_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return monitor.heavy_suppliers(_liquor_of(t, None))


# -- verification ----------------------------------------------------------------------


def _two_month_marts(spark: SparkSession, data_dir: str, ym: str | None) -> tuple[str, DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    c = MonthlyChain.shared(t, [shift_month(m, -1), m])
    mart = c.trade_geo_mart
    return m, mart.filter(F.col("YM") == m), mart.filter(F.col("YM") == c.months[0])


def panel_continuity(spark: SparkSession, data_dir: str, ym: str | None = None, makers: list[str] | None = None) -> DataFrame:
    m, now, prev = _two_month_marts(spark, data_dir, ym)
    return verify.panel_continuity(now, prev, m, makers or panel.DEFAULT_CLIENT_MAKERS)


def maker_mix_shift(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    m, now, prev = _two_month_marts(spark, data_dir, ym)
    return verify.maker_mix_shift(now, prev, m)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    membership = share.segment_membership(t.filter_rules(), t.liquor_items())
    return verify.rule_coverage(t.filter_rules(), t.liquor_items(), membership)


def period_variance(spark: SparkSession, data_dir: str, ym: str | None = None, makers: list[str] | None = None) -> DataFrame:
    """Six populations against last month and against the same month last year (one chain over the three months)."""
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    months = [shift_month(m, -12), shift_month(m, -1), m]
    mart = MonthlyChain.shared(t, months).trade_geo_mart
    now = mart.filter(F.col("YM") == m)
    mk = makers or panel.DEFAULT_CLIENT_MAKERS
    return verify.period_variance(now, mart.filter(F.col("YM") == months[1]), m, "previous_month", mk).unionByName(
        verify.period_variance(now, mart.filter(F.col("YM") == months[0]), m, "previous_year", mk)
    )


def maker_switching(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    """From which makers each maker won volume since last month."""
    m, now, prev = _two_month_marts(spark, data_dir, ym)
    return verify.maker_switching(now, prev, m)


def monthly_verification(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    """The verification pack: variance, continuity, maker mix, rule coverage and non-positive markets."""
    return pack({
        "period_variance": period_variance(spark, data_dir, ym),
        "panel_continuity": panel_continuity(spark, data_dir, ym),
        "maker_mix_shift": maker_mix_shift(spark, data_dir, ym),
        "rule_coverage": rule_coverage(spark, data_dir),
        "nonpositive_markets": nonpositive_markets(spark, data_dir, ym),
    })


def snapshot_diff(spark: SparkSession, data_dir: str, ym: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Compare last month's company master with this month's.

    The rows found in one of them only are written to ``out_dir``, by default a new folder.
    """
    t = Tables(spark, data_dir)
    new = company.upper_cols(chain(spark, data_dir, ym).company_master.drop("YM"))
    return write_differences(company.upper_cols(t.company_master_prev()), new, out_dir or scratch_path(spark, "snapshot-diff"))


def keyed_delta(spark: SparkSession, data_dir: str, ym: str | None = None, threshold: float = 0.0) -> DataFrame:
    """Compare last month's company master with this month's on the address count."""
    t = Tables(spark, data_dir)
    new = chain(spark, data_dir, ym).company_master.drop("YM")
    old = company.upper_cols(t.company_master_prev())
    return verify.keyed_delta(old, new, ["COM_RGNO"], ["LEN"], threshold)


def change_audit(spark: SparkSession, data_dir: str, ym: str | None = None, expected: list[str] | None = None) -> DataFrame:
    """Audit the month's share cube against the cube computed from the lines received by the
    month's end: menus changed by late lines are reported unless expected."""
    t = Tables(spark, data_dir)
    m = ym or reporting_month(t)
    new = MonthlyChain.shared(t, m).share_cube
    nxt = shift_month(m, 1)
    cutoff = dt.datetime(int(nxt[:4]), int(nxt[4:]), 1)
    early = t.with_table("invoice_lines", t.invoice_lines().filter(F.col("rcv_ts") < F.lit(cutoff)))
    old = MonthlyChain(early, m).share_cube
    return verify.change_audit(old, new, expected or [], t.filter_rules(), t.share_menus())


# -- labelling -------------------------------------------------------------------------


def item_label_prediction(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    model = labels.fit(labels.training_labels(c.dictionary), c.tables.liquor_items())
    unreviewed = c.labelling.filter(F.col("SAW") == dictionary.UNREVIEWED)
    return labels.predict(model, unreviewed)


def label_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return labels.holdout_accuracy(dictionary.publish_dictionary(t.item_dictionary(), t.liquor_items()), t.liquor_items())


def draft_dictionary(spark: SparkSession, data_dir: str, ym: str | None = None) -> DataFrame:
    c = chain(spark, data_dir, ym)
    labelling = dictionary.labelling_input(c.ym, c.base, c.tables.item_dictionary(), keep_known=True)
    model = labels.fit(labels.training_labels(c.dictionary), c.tables.liquor_items())
    preds = labels.predict(model, labelling.filter(~F.col("KNOWN")))
    return dictionary.draft_dictionary(c.ym, labelling, preds)


def review_queue(spark: SparkSession, data_dir: str, ym: str | None = None, keywords: list[str] | None = None) -> DataFrame:
    return dictionary.review_queue(draft_dictionary(spark, data_dir, ym), Tables(spark, data_dir).liquor_items(), keywords)


# -- streams -----------------------------------------------------------------------------


def stream_liquor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_stream.liquor_lines_stream(spark, data_dir, files_per_batch=invoice_stream.BACKLOG_FILES)


def stream_supplier_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_stream.supplier_month_totals_stream(spark, data_dir)


def stream_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_stream.duplicate_free_stream(spark, data_dir, files_per_batch=invoice_stream.BACKLOG_FILES)
