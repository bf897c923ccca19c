"""Jobs against independent SQL statements of their results, run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tradeshare.plans import jobs, job_sql

TABLES = [
    "invoice_lines", "liquor_items", "item_dictionary", "filter_rules", "share_menus", "geo_zones",
    "building_registry", "address_pages", "address_cache", "company_master_prev", "company_overrides", "company_lists",
]

MONTH = "(SELECT max(wr_dt) FROM invoice_lines)"

CASES = {
    "latest_buildings": (jobs.latest_buildings, job_sql.LATEST_BUILDINGS),
    "effective_menus": (jobs.effective_menus, job_sql.EFFECTIVE_MENUS),
    "period_calendar": (jobs.period_calendar, job_sql.PERIOD_CALENDAR),
    "market_codes": (jobs.market_codes, job_sql.MARKET_CODES),
    "catalogue_export": (jobs.catalogue_export, job_sql.CATALOGUE_EXPORT_BEER),
    "menu_catalogue": (jobs.menu_catalogue, job_sql.MENU_CATALOGUE),
    "ingest_labels": (jobs.ingest_labels, job_sql.INGEST_LABELS),
    "dictionary_publish": (jobs.dictionary_publish, job_sql.DICTIONARY_PUBLISH),
    "invoice_intake": (jobs.invoice_intake, job_sql.INVOICE_INTAKE),
    "supplier_conformance": (jobs.supplier_conformance, job_sql.SUPPLIER_CONFORMANCE),
    "liquor_line_extraction": (jobs.liquor_line_extraction, job_sql.LIQUOR_LINE_EXTRACTION),
    "heavy_suppliers": (jobs.heavy_suppliers, job_sql.HEAVY_SUPPLIERS),
    "roster_replay": (jobs.roster_replay, job_sql.ROSTER_REPLAY),
    "blocklist_review": (jobs.blocklist_review, job_sql.BLOCKLIST_REVIEW),
    "collection_trend": (jobs.collection_trend, job_sql.COLLECTION_TREND),
    "monthly_base_build": (jobs.monthly_base_build, job_sql.MONTHLY_BASE_BUILD),
    "representative_name": (jobs.representative_name, job_sql.REPRESENTATIVE_NAME),
    "retailer_roster": (jobs.retailer_roster, job_sql.RETAILER_ROSTER),
    "tagged_base_publish": (jobs.tagged_base_publish, job_sql.TAGGED_BASE_PUBLISH),
    "strict_channel_lines": (jobs.strict_channel_lines, job_sql.STRICT_CHANNEL_LINES),
    "end_buyer_mart": (jobs.end_buyer_mart, job_sql.END_BUYER_MART),
    "address_evidence": (jobs.address_evidence, job_sql.ADDRESS_EVIDENCE),
    "labelling_input_build": (jobs.labelling_input_build, job_sql.LABELLING_INPUT_BUILD),
    "company_master": (jobs.company_master, job_sql.COMPANY_MASTER),
    "trade_geo_mart": (jobs.trade_geo_mart, job_sql.TRADE_GEO_MART),
    "segment_membership": (jobs.segment_membership, job_sql.SEGMENT_MEMBERSHIP),
    "menu_share_report": (jobs.menu_share_report, job_sql.MENU_SHARE_REPORT),
    "regroup_districts": (jobs.regroup_districts, job_sql.REGROUP_DISTRICTS),
    "supplier_zone_share": (jobs.supplier_zone_share, job_sql.SUPPLIER_ZONE_SHARE),
    "outlet_mart": (jobs.outlet_mart, job_sql.OUTLET_MART),
    "menu_rollup": (jobs.menu_rollup, job_sql.MENU_ROLLUP),
    "brand_mart": (jobs.brand_mart, job_sql.BRAND_MART),
    "match_addresses": (jobs.match_addresses, job_sql.MATCH_ADDRESSES),
    "representative_building": (jobs.representative_building, job_sql.REPRESENTATIVE_BUILDING),
    "building_address": (jobs.building_address, job_sql.BUILDING_ADDRESS),
    "address_components": (jobs.address_components, job_sql.ADDRESS_COMPONENTS),
    "master_coverage": (jobs.master_coverage, job_sql.MASTER_COVERAGE),
    "share_with_status": (jobs.share_with_status, job_sql.SHARE_WITH_STATUS),
    "top_spend_panel": (jobs.top_spend_panel, job_sql.TOP_SPEND_PANEL),
    "panel_mart": (jobs.panel_mart, job_sql.PANEL_MART),
    "retailer_contribution": (jobs.retailer_contribution, job_sql.RETAILER_CONTRIBUTION),
    "brand_share_report": (jobs.brand_share_report, job_sql.BRAND_SHARE_REPORT),
    "transaction_feed_delivery": (jobs.transaction_feed_delivery, job_sql.TRANSACTION_FEED_DELIVERY),
    "retailer_directory": (jobs.retailer_directory, job_sql.RETAILER_DIRECTORY),
    "dictionary_checks": (jobs.dictionary_checks, job_sql.DICTIONARY_CHECKS),
    "address_cache_refresh": (jobs.address_cache_refresh, job_sql.ADDRESS_CACHE_REFRESH),
    "new_suppliers": (jobs.new_suppliers, job_sql.NEW_SUPPLIERS),
    "lost_buyers": (jobs.lost_buyers, job_sql.LOST_BUYERS),
    "blocklist_update": (jobs.blocklist_update, job_sql.BLOCKLIST_UPDATE),
    "report_dimensions": (jobs.report_dimensions, job_sql.REPORT_DIMENSIONS),
    "new_supplier_samples": (jobs.new_supplier_samples, job_sql.NEW_SUPPLIER_SAMPLES),
    "supplier_drilldown": (jobs.supplier_drilldown, job_sql.SUPPLIER_DRILLDOWN),
    "stream_liquor_lines": (jobs.stream_liquor_lines, job_sql.STREAM_LIQUOR_LINES),
    "composite_menus": (jobs.composite_menus, job_sql.MENU_ROLLUP),
    "share_gap": (jobs.share_gap, job_sql.SHARE_GAP),
    "maker_mix_shift": (jobs.maker_mix_shift, job_sql.MAKER_MIX_SHIFT),
    "panel_continuity": (jobs.panel_continuity, job_sql.PANEL_CONTINUITY),
    "stream_supplier_month_totals": (jobs.stream_supplier_month_totals, job_sql.STREAM_SUPPLIER_MONTH_TOTALS),
    "stream_duplicate_lines": (jobs.stream_duplicate_lines, job_sql.STREAM_DUPLICATE_LINES),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql.replace("'{ym}'", MONTH)).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    fn, sql = CASES[name]
    got = _rows(fn(spark, path).collect())
    want = _rows(duck(path, sql))
    assert got == want
