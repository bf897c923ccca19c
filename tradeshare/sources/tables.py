"""Typed access to the input tables.

Every table is read with a declared schema (no inference), so a renamed or
retyped column fails at the scan instead of deep inside a job. Only the
columns a plan actually uses reach the Parquet reader: Catalyst prunes the
projection and pushes simple predicates (``wr_dt = m`` and the like) into the
scan.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


INVOICE_LINES = _schema(
    ("iss_id", S), ("item_no", I), ("feed", S), ("sup_rgno", S), ("sup_nm", S), ("sup_addr", S),
    ("byr_rgno", S), ("byr_nm", S), ("byr_addr", S), ("item_nm", S), ("item_sz", S), ("item_qt", S),
    ("item_up", D), ("sup_amt", D), ("tax_amt", D), ("wr_dt", S), ("date", S), ("rcv_ts", TS),
)

LIQUOR_ITEMS = _schema(
    ("item_id", S), ("kind", S), ("item_nm", S), ("brnd_nm", S), ("mfg_cd", S), ("mfg_nm", S),
    ("vsl_type_cd", S), ("vsl_size", I), ("origin_cd", S), ("type_cd", S), ("prod_cd", S), ("prod_nm", S),
    ("mkt_ctgy_nm", S), ("hk_ctgy_nm", S), ("dist_nm", S), ("barcode", S), ("use_yn", S), ("reg_dt", TS),
)

ITEM_DICTIONARY = _schema(
    ("wr_dt", S), ("barcode", S), ("type", S), ("name", S), ("item_sz", D), ("item_up", D),
    ("amt", D), ("item", S), ("saw", S),
)

FILTER_RULES = _schema(
    ("fltr_id", S), ("item_tbl_cd", S), ("fltr_desc_txt", S), ("item_col_cd", S), ("cnd_opr", S), ("cnd_val", S),
)

SHARE_MENUS = _schema(
    ("mn_id", S), ("mn_nm", S), ("mn_type_cd", S), ("fltr_id1", S), ("fltr_id2", S), ("crtn_ym", S), ("use_yn", S),
)

GEO_ZONES = _schema(
    ("addr1", S), ("addr2", S), ("level2w", S), ("branch", S), ("sigu", S), ("addr1_order", I),
)

BUILDING_REGISTRY = _schema(
    ("bd_mng_no", S), ("sd_nm", S), ("sgg_nm", S), ("bjd_nm", S), ("jibn_ma_no", S), ("jibn_sb_no", S),
    ("rd_nm", S), ("bd_ma_no", S), ("bd_sb_no", S), ("zip_cd", S), ("updt_time", TS), ("idx", L),
)

ADDRESS_PAGES = _schema(("src_adrs", S), ("page_no", I), ("fetched_ts", TS), ("html", S))

ADDRESS_CACHE = _schema(
    ("src_adrs", S), ("bldng_mgmt_nmb", S), ("pnu", S), ("srch_rslts_cnt", I), ("reg_dt", TS),
)

_MASTER_COLS = (
    ("com_rgno", S), ("com_nm", S), ("addr1", S), ("addr2", S), ("addr3d", S), ("addr3r", S), ("addr3", S),
    ("dnum", S), ("rnum", S), ("post_cd", S), ("len", I), ("addr_type", S),
)
COMPANY_MASTER_PREV = _schema(*_MASTER_COLS, ("addr_date", S))
COMPANY_OVERRIDES = _schema(*_MASTER_COLS)

COMPANY_LISTS = _schema(("list_cd", S), ("com_rgno", S), ("ym", S), ("reg_dt", TS))

LABEL_REVIEWS = _schema(("ym", S), ("name", S), ("item_sz", D), ("category_idx", S), ("predict_label", S))

SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": INVOICE_LINES,
    "liquor_items": LIQUOR_ITEMS,
    "item_dictionary": ITEM_DICTIONARY,
    "filter_rules": FILTER_RULES,
    "share_menus": SHARE_MENUS,
    "geo_zones": GEO_ZONES,
    "building_registry": BUILDING_REGISTRY,
    "address_pages": ADDRESS_PAGES,
    "address_cache": ADDRESS_CACHE,
    "company_master_prev": COMPANY_MASTER_PREV,
    "company_overrides": COMPANY_OVERRIDES,
    "company_lists": COMPANY_LISTS,
    "label_reviews": LABEL_REVIEWS,
}


@dataclass
class Tables:
    """The input tables of one data folder, each ``<folder>/<name>.parquet``.

    ``overrides`` replaces a table by an already-built DataFrame, which is how
    a job runs against an alternative view of a table (for example only the
    invoice lines received before a cut-off time).
    """

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def version(self) -> str:
        """The files of all tables with size and time of change, as the tables' own file system reports them."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        found = []
        for name in SCHEMAS:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            files = path.getFileSystem(conf).globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}{{,/*}}"))
            found.append(jvm.org.apache.commons.lang3.ArrayUtils.toString(files))
        return re.sub(r"access_time=\d+", "", "\n".join(found))  # reading changes nothing

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        return Tables(self.spark, self.root, {**self.overrides, name: df})

    # Short accessors for the tables every job uses.
    def invoice_lines(self) -> DataFrame:
        return self.table("invoice_lines")

    def liquor_items(self) -> DataFrame:
        return self.table("liquor_items")

    def item_dictionary(self) -> DataFrame:
        return self.table("item_dictionary")

    def filter_rules(self) -> DataFrame:
        return self.table("filter_rules")

    def share_menus(self) -> DataFrame:
        return self.table("share_menus")

    def geo_zones(self) -> DataFrame:
        return self.table("geo_zones")

    def building_registry(self) -> DataFrame:
        return self.table("building_registry")

    def address_pages(self) -> DataFrame:
        return self.table("address_pages")

    def address_cache(self) -> DataFrame:
        return self.table("address_cache")

    def company_master_prev(self) -> DataFrame:
        return self.table("company_master_prev")

    def company_overrides(self) -> DataFrame:
        return self.table("company_overrides")

    def company_lists(self) -> DataFrame:
        return self.table("company_lists")

    def label_reviews(self) -> DataFrame:
        return self.table("label_reviews")
