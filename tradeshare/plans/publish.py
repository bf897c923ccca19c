"""Publishing a month: the snapshots, side outputs and deliveries each job writes.

Every writer replaces only the month(s) it holds (dynamic partition
overwrite) or fails if a snapshot exists unless asked to overwrite, so a
rerun of a month never appends twice. Gated publishes write nothing when a
check fails and return the violations instead.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tradeshare.operators import brand, company, dictionary, extract, feed, share
from tradeshare.plans.monthly import MonthlyChain
from tradeshare.sources import io
from tradeshare.sources.stored import StoredTable


def publish_intake(c: MonthlyChain, out_dir: str) -> None:
    """Accepted lines by month and feed, and rejected lines with their reason in a quarantine table."""
    intake = c.intake.withColumn("YM", F.col("wr_dt"))
    io.write_months(intake.filter(F.col("reject_reason").isNull()).drop("reject_reason"), os.path.join(out_dir, "accepted"), extra_partitions=["feed"])
    io.write_months(intake.filter(F.col("reject_reason").isNotNull()), os.path.join(out_dir, "quarantine"))


def publish_liquor_lines(c: MonthlyChain, out_dir: str, overwrite: bool = False) -> None:
    """The month's liquor lines as a snapshot, plus per-supplier conformance figures."""
    io.write_snapshot(c.liquor, os.path.join(out_dir, f"liquor_lines_{c.ym}"), overwrite)
    io.write_snapshot(c.conformance, os.path.join(out_dir, f"conformance_{c.ym}"), overwrite)


def publish_base(c: MonthlyChain, out_dir: str, overwrite: bool = False) -> None:
    """Vendor roster, retailer roster with its new and removed sets, and the base snapshot."""
    lists = c.tables.company_lists()
    vendors = extract.vendors(c.liquor, lists)
    roster = extract.retailer_roster(c.ym, lists, vendors, c.base)
    io.write_snapshot(vendors, os.path.join(out_dir, f"vendors_{c.ym}"), overwrite)
    io.write_snapshot(roster.filter(F.col("STATUS") != "removed"), os.path.join(out_dir, f"retailers_{c.ym}"), overwrite)
    io.write_snapshot(roster.filter(F.col("STATUS") != "kept"), os.path.join(out_dir, f"retailer_changes_{c.ym}"), overwrite)
    io.write_snapshot(c.base, os.path.join(out_dir, f"base_{c.ym}"), overwrite)


def publish_dictionary(c: MonthlyChain, out_dir: str) -> DataFrame:
    """Write the cumulative dictionary only when the label checks pass; returns the violations."""
    violations = dictionary.label_violations(c.tables.item_dictionary(), c.tables.liquor_items())
    if violations.limit(1).count() == 0:
        io.write_snapshot(c.dictionary, os.path.join(out_dir, f"dictionary_{c.ym}"), overwrite=True)
    return violations


def _publish_lines(base: DataFrame, tag: Callable[[DataFrame], DataFrame], table: StoredTable, months: list[str]) -> bool:
    """Tag and store lines in one pass; they stay unseen unless each base line came through exactly once."""
    lines = Observation()
    tagged = tag(base.observe(lines, F.count(F.lit(1)).alias("rows")))
    return table.replace(tagged.withColumn("YM", F.col("wr_dt")), months, accept=lambda stored: stored == lines.get["rows"]) is not None


def publish_tagged(c: MonthlyChain, out_dir: str) -> DataFrame:
    """Store the month's tagged lines if their number is the base's; returns lines still holding a placeholder."""
    table = StoredTable(c.tables.spark, os.path.join(out_dir, "base_tagged"), "YM")
    if not _publish_lines(c.base, c.tag, table, c.months):
        return c.tagged.limit(0)
    return table.read().where(F.col("YM").isin(c.months) & (F.col("ITEM") == dictionary.PLACEHOLDER_ITEM)).drop("YM")


def publish_tagged_history(c: MonthlyChain, out_dir: str) -> bool:
    """Store all months' lines by month and feed, each tagged with the dictionary in force then; False if the check failed."""
    table = StoredTable(c.tables.spark, os.path.join(out_dir, "history_tagged"), "YM", "feed")
    return _publish_lines(c.base, lambda base: dictionary.tag_lines_as_of(base, c.tables.item_dictionary()), table, c.months)


def publish_company_master(c: MonthlyChain, out_dir: str) -> None:
    """Write the month's master to its own snapshot; last month's stays readable meanwhile."""
    io.write_snapshot(c.company_master, os.path.join(out_dir, f"company_master_{c.ym}"), overwrite=True)


def publish_share_cube(c: MonthlyChain, out_dir: str, feed_name: str = "dti") -> None:
    """Share cube, zone shares, dimension tables and client TSV files."""
    cube = c.share_cube
    zones = share.supplier_zone_share(c.end_buyer_mart, c.company_master, c.tables.geo_zones(), c.menus, c.membership)
    io.write_months(cube, os.path.join(out_dir, "share_cube"))
    io.write_months(zones, os.path.join(out_dir, "zone_share"))
    dims = share.report_dimensions(share.effective_menus(c.tables.share_menus(), c.ym), c.tables.filter_rules())
    io.write_snapshot(dims, os.path.join(out_dir, f"menus_{c.ym}"), overwrite=True)
    io.write_snapshot(share.level_codes(c.tables.spark), os.path.join(out_dir, "level_codes"), overwrite=True)
    io.write_snapshot(share.level_places(cube), os.path.join(out_dir, f"level_places_{c.ym}"), overwrite=True)
    cols = ["MN_ID", "LEVEL", *share.PLACE, "MKT_VOL", "MKT_AMT", "MKT_BYR", "SHR_VOL", "SHR_AMT", "SHR_BYR", "YN"]
    io.deliver_tsv(cube, os.path.join(out_dir, f"tsv_share_{c.ym}"), cols, feed=feed_name)
    io.deliver_tsv(zones, os.path.join(out_dir, f"tsv_zone_{c.ym}"), ["MN_ID", "NUMER_CD", "LEVEL2W", "MKT_VOL", "MKT_AMT", "MKT_SUP", "SHR_VOL", "SHR_AMT", "SHR_SUP", "YN"], feed=feed_name)


def publish_brand_report(c: MonthlyChain, out_dir: str) -> None:
    """The brand report split into sorted sections, one for each market category and one for the totals."""
    report = brand.report_sections(brand.brand_share(c.ym, c.brand_mart, c.tables.liquor_items(), c.tables.geo_zones()))
    io.write_sections(report, os.path.join(out_dir, f"brand_report_{c.ym}"), sort=["ADDR1", "ADDR2", "BRNDNM", "MEASURE"])


def publish_feed(c: MonthlyChain, out_dir: str, distributor: str) -> DataFrame:
    """Put the month's numbered lines in the feed table, replacing the month, and compare the counts.

    Returns the month with the rows to deliver and the rows found in the table.
    """
    table = StoredTable(c.tables.spark, os.path.join(out_dir, "transaction_feed"), "YM")
    delivered = table.replace(feed.sequenced_feed(c.tagged, feed.feed_products(c.tables.liquor_items(), distributor)), c.months)
    found = table.read().where(F.col("YM").isin(c.months)).count()
    return c.tables.spark.createDataFrame([(c.ym, delivered, found)], "YM string, SOURCE_ROWS bigint, TARGET_ROWS bigint")


def publish_address_cache(c: MonthlyChain, out_dir: str) -> None:
    """Upsert the month's lookups into a new cache snapshot keyed by raw address."""
    io.write_snapshot(company.address_cache_refresh(c.lookups, c.tables.address_cache()), os.path.join(out_dir, f"address_cache_{c.ym}"), overwrite=True)
