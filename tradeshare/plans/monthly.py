"""The monthly chain, from raw invoice lines to tagged lines, company master and marts.

:class:`MonthlyChain` wires the operators for one or more months. The month
is a key column throughout (``wr_dt`` on lines, ``YM`` on derived tables),
so the same plan computes one month or a whole back-fill in one pass; there
is no driver-side loop over months.

Each stage is a lazily built DataFrame, created once per chain. The stages
that later stages read several times are written to the shared checkpoint
folder and read back (see ``stage_outputs``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeshare.functions.calendar import is_month
from tradeshare.operators import company, dictionary, extract, marts, share
from tradeshare.session import materialize
from tradeshare.sources.tables import Tables


_SHARED: dict[tuple, "MonthlyChain"] = {}


def reporting_month(tables: Tables) -> str:
    """The latest valid month present in the invoice lines (a one-row aggregate)."""
    row = tables.invoice_lines().filter(is_month(F.col("wr_dt"))).select(F.max("wr_dt").alias("m")).first()
    return row["m"]


def data_months(tables: Tables) -> list[str]:
    """Every distinct valid month of the invoice lines, ascending (one small aggregate)."""
    rows = tables.invoice_lines().filter(is_month(F.col("wr_dt"))).select("wr_dt").distinct().orderBy("wr_dt").collect()
    return [r["wr_dt"] for r in rows]


class MonthlyChain:
    """All stages of the given month(s) over one set of input tables.

    With ``stage_outputs`` (the default) the stages read by several later
    stages -- liquor lines, base, dictionary, company master, tagged lines
    and marts -- are written once to the shared checkpoint folder and read
    back. That keeps each plan small, lets a lost executor recompute at most
    one stage, and mirrors the monthly snapshots the chain publishes.
    """

    def __init__(
        self,
        tables: Tables,
        months: str | list[str],
        legacy_addresses: DataFrame | None = None,
        regional_rules: DataFrame | None = None,
        excluded_buyer: str | None = None,
        stage_outputs: bool = True,
    ):
        self.tables = tables
        self.months = [months] if isinstance(months, str) else list(months)
        self.legacy_addresses = legacy_addresses
        self.regional_rules = regional_rules
        self.excluded_buyer = excluded_buyer
        self.stage_outputs = stage_outputs

    @classmethod
    def shared(cls, tables: Tables, months: str | list[str]) -> "MonthlyChain":
        """The chain for these tables and months, built once per session and state of the tables.

        Reports of one monthly run read the same stages; sharing the chain
        means each stage is computed and written once, however many reports
        follow. Chains over overridden tables are never shared.
        """
        ms = (months,) if isinstance(months, str) else tuple(months)
        if tables.overrides:
            return cls(tables, list(ms))
        key = (tables.spark.sparkContext.applicationId, tables.root, ms, tables.version())
        if key not in _SHARED:
            _SHARED[key] = cls(tables, list(ms))
        return _SHARED[key]

    @property
    def ym(self) -> str:
        """The (last) month of the chain."""
        return self.months[-1]

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        label = f"{name}-{self.months[0]}-{self.months[-1]}"
        return materialize(df, label) if self.stage_outputs else df

    # -- selection and parsing ---------------------------------------------
    @cached_property
    def intake(self) -> DataFrame:
        return extract.invoice_intake(self.tables.invoice_lines(), self.months)

    @cached_property
    def valid(self) -> DataFrame:
        return extract.valid_lines(self.tables.invoice_lines(), self.months)

    @cached_property
    def conformance(self) -> DataFrame:
        return extract.supplier_conformance(self.valid)

    @cached_property
    def liquor(self) -> DataFrame:
        return self._stage("liquor", extract.liquor_lines(self.valid, self.tables.company_lists()))

    @cached_property
    def base(self) -> DataFrame:
        return self._stage("base", extract.base_lines(self.liquor, self.tables.company_lists()))

    # -- dictionary and tagging ---------------------------------------------
    @cached_property
    def dictionary(self) -> DataFrame:
        return self._stage("dictionary", dictionary.publish_dictionary(self.tables.item_dictionary(), self.tables.liquor_items()))

    @cached_property
    def labelling(self) -> DataFrame:
        return dictionary.labelling_input(self.ym, self.base, self.tables.item_dictionary())

    def tag(self, base: DataFrame) -> DataFrame:
        """Base lines with their canonical items."""
        tagged = dictionary.tag_lines(base, self.dictionary)
        if self.regional_rules is not None:
            tagged = dictionary.regional_retag(tagged, self.company_master, self.regional_rules)
        return tagged

    @cached_property
    def tagged(self) -> DataFrame:
        return self._stage("tagged", self.tag(self.base))

    # -- addresses and company master ------------------------------------------
    @cached_property
    def lookups(self) -> DataFrame:
        return self._stage("lookups", company.month_lookups(self.base, self.tables.address_pages()))

    @cached_property
    def evidence(self) -> DataFrame:
        return company.address_evidence(self.base, self.dictionary)

    @cached_property
    def matched(self) -> DataFrame:
        return company.match_addresses(self.evidence, self.lookups, self.tables.address_cache())

    @cached_property
    def rep_building(self) -> DataFrame:
        return company.representative_building(self.matched)

    @cached_property
    def buildings(self) -> DataFrame:
        return self._stage("buildings", company.latest_buildings(self.tables.building_registry()))

    @cached_property
    def building_address(self) -> DataFrame:
        return company.building_address(self.rep_building, self.buildings)

    @cached_property
    def rep_name(self) -> DataFrame:
        return self._stage("rep_name", company.representative_name(self.base))

    @cached_property
    def components(self) -> DataFrame:
        return self._stage(
            "components", company.address_components(self.building_address, self.rep_name, self.tables.company_overrides())
        )

    @cached_property
    def company_master(self) -> DataFrame:
        master = company.company_master(
            self.months,
            self.base,
            self.components,
            self.rep_name,
            self.tables.company_overrides(),
            self.tables.company_master_prev(),
            self.legacy_addresses,
        )
        return self._stage("company_master", master)

    @cached_property
    def regrouped_master(self) -> DataFrame:
        return self._stage("regrouped", company.regroup_districts(self.company_master))

    # -- marts ----------------------------------------------------------------
    @cached_property
    def strict_lines(self) -> DataFrame:
        return marts.strict_channel_lines(self.tagged)

    @cached_property
    def end_buyer_mart(self) -> DataFrame:
        mart = marts.end_buyer_mart(self.strict_lines, self.tables.liquor_items(), self.tables.company_lists())
        return self._stage("end_buyer_mart", mart)

    @cached_property
    def trade_geo_mart(self) -> DataFrame:
        return self._stage("trade_geo_mart", marts.trade_geo_mart(self.end_buyer_mart, self.company_master))

    @cached_property
    def outlet_mart(self) -> DataFrame:
        mart = marts.outlet_mart(self.tagged, self.tables.liquor_items(), self.tables.company_lists(), self.regrouped_master)
        return self._stage("outlet_mart", mart)

    @cached_property
    def brand_mart(self) -> DataFrame:
        mart = marts.brand_mart(self.tagged, self.tables.liquor_items(), self.tables.company_lists(), self.company_master, self.excluded_buyer)
        return self._stage("brand_mart", mart)

    # -- shares ------------------------------------------------------------------
    @cached_property
    def membership(self) -> DataFrame:
        return self._stage("membership", share.segment_membership(self.tables.filter_rules(), self.tables.liquor_items()))

    @cached_property
    def menus(self) -> DataFrame:
        return share.menus_in_force(self.tables.share_menus(), self.months)

    @cached_property
    def share_cube(self) -> DataFrame:
        return share.menu_share_cube(self.trade_geo_mart, self.menus, self.membership, self.tables.geo_zones())
