"""Restating published months for late lines, from the months' stored stages.

A late line can change more than its own sums. It can make its supplier pass or
fail the coding test, which brings in or takes away all of that supplier's lines;
a company that starts or stops supplying liquor stops or starts counting as a
buyer; and new addresses can move a company. :class:`RestatedMonths` follows
these effects from company to company and derives only what they reach. All
other rows are taken over from the stages of the months as they were published.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeshare.functions.calendar import is_month
from tradeshare.operators import extract, marts
from tradeshare.plans.monthly import MonthlyChain

SUPPLIER = ["wr_dt", "sup_rgno"]
BUYER = ["wr_dt", "byr_rgno"]


def late_months(late: DataFrame) -> list[str]:
    """The months that late lines belong to, ascending (at most one row per month is collected)."""
    return [r["wr_dt"] for r in late.filter(is_month(F.col("wr_dt"))).select("wr_dt").distinct().orderBy("wr_dt").collect()]


def _without(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    return rows.join(keys, on, "left_anti")


def _of(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    return rows.join(keys, on, "left_semi")


class RestatedMonths(MonthlyChain):
    """The months of ``published`` with the lines of ``late`` added.

    ``published`` is the chain of the months without the late lines, whose
    tables give every other input. Only the stages up to the trade mart are
    derived anew, and only for companies that the late lines reach; the reports
    that follow are those of any chain. Repeated late lines count as often as
    they occur, as in the months themselves. Without late lines nothing changes.
    Chains with regional rules can't be restated, as these make a line's item
    depend on its buyer's place.
    """

    def __init__(self, published: MonthlyChain, late: DataFrame):
        if published.regional_rules is not None:
            raise ValueError("months with regional rules can't be restated")
        lines = published.tables.invoice_lines()
        tables = published.tables.with_table("invoice_lines", lines.unionByName(late.select(*lines.columns)))
        super().__init__(tables, published.months, published.legacy_addresses, None, published.excluded_buyer, published.stage_outputs)
        self.published = published
        self.late = extract.valid_lines(late, self.months)

    @cached_property
    def verdicts(self) -> DataFrame:
        """Suppliers with late lines: whether they passed the coding test before, and whether they do now.

        The counts behind the test add up, so the old lines of a supplier are
        only counted, and only for suppliers with late lines.
        """
        counts = ["VALID_LINES", "LOOSE_LINES", "STRICT_LINES"]
        suppliers = self.late.filter(F.col("feed") == "dti").select(*SUPPLIER).distinct()
        before = extract.supplier_conformance(_of(self.published.valid, suppliers, SUPPLIER)).withColumn("PASSED", F.col("QUALIFIES"))
        added = extract.supplier_conformance(self.late).withColumn("PASSED", F.lit(False))
        both = before.unionByName(added).groupBy(F.col("YM").alias("wr_dt"), F.col("SUP_RGNO").alias("sup_rgno"))
        sums = both.agg(*[F.sum(c).alias(c) for c in counts], F.bool_or("PASSED").alias("PASSED"))
        return self._stage("verdicts", sums.select(*SUPPLIER, "PASSED", extract.qualifies().alias("PASSES")))

    @cached_property
    def failed(self) -> DataFrame:
        """Suppliers whose dti lines no longer count."""
        return self.verdicts.filter("PASSED AND NOT PASSES").select(*SUPPLIER, F.lit("dti").alias("feed"))

    @cached_property
    def new_liquor(self) -> DataFrame:
        """Liquor lines that the published months lack: late ones, and old ones of suppliers that pass only now."""
        dti = F.col("feed") == "dti"
        passing = self.verdicts.filter("PASSES").select(*SUPPLIER)
        regained = self.verdicts.filter("PASSES AND NOT PASSED").select(*SUPPLIER)
        lists = self.tables.company_lists()
        late = extract.coded_lines(self.late)
        parts = [
            _of(late.filter(dti), passing, SUPPLIER),
            extract.inv_liquor_lines(late, lists),
            _of(extract.coded_lines(self.published.valid).filter(dti), regained, SUPPLIER),
        ]
        return self._stage("new_liquor", parts[0].unionByName(parts[1]).unionByName(parts[2]))

    @cached_property
    def kept_liquor(self) -> DataFrame:
        return _without(self.published.liquor, self.failed, [*SUPPLIER, "feed"])

    @cached_property
    def liquor(self) -> DataFrame:
        return self.kept_liquor.unionByName(self.new_liquor)

    @cached_property
    def roles(self) -> DataFrame:
        """Companies that supplied liquor before and now don't, or the other way round: wr_dt, byr_rgno, SUPPLIES."""
        changed = self.failed.select(*SUPPLIER).unionByName(self.new_liquor.select(*SUPPLIER)).distinct()
        seen = lambda lines, name: _of(lines.select(*SUPPLIER), changed, SUPPLIER).distinct().withColumn(name, F.lit(True))
        both = seen(self.published.liquor, "_before").join(seen(self.liquor, "_now"), SUPPLIER, "full")
        flips = both.filter(F.col("_before").isNull() | F.col("_now").isNull())
        return self._stage("roles", flips.select("wr_dt", F.col("sup_rgno").alias("byr_rgno"), F.col("_now").isNotNull().alias("SUPPLIES")))

    @cached_property
    def new_tagged(self) -> DataFrame:
        """Tagged retail lines that the published months lack."""
        buyers_again = self.roles.filter(~F.col("SUPPLIES"))
        lines = self.new_liquor.unionByName(_of(self.kept_liquor, buyers_again, BUYER))
        base = extract.base_lines(lines, self.tables.company_lists(), self.liquor.select(*SUPPLIER))
        return self._stage("new_tagged", self.published.tag(base))

    @cached_property
    def tagged(self) -> DataFrame:
        suppliers_now = self.roles.filter("SUPPLIES")
        kept = _without(_without(self.published.tagged, self.failed, [*SUPPLIER, "feed"]), suppliers_now, BUYER)
        return kept.unionByName(self.new_tagged)

    @cached_property
    def base(self) -> DataFrame:
        return self.tagged.select(*extract.BASE_COLUMNS)

    @cached_property
    def reached(self) -> DataFrame:
        """Companies on either side of a retail line that came or went: YM, COM_RGNO."""
        old = self.published.tagged
        gone = [_of(old, self.failed, [*SUPPLIER, "feed"]), _of(old, self.roles.filter("SUPPLIES"), BUYER)]
        sides = [df.select(F.col("wr_dt").alias("YM"), F.explode(F.array("sup_rgno", "byr_rgno")).alias("COM_RGNO")) for df in (self.new_tagged, *gone)]
        return self._stage("reached", sides[0].unionByName(sides[1]).unionByName(sides[2]).filter(F.col("COM_RGNO").isNotNull()).distinct())

    def _lines_of_reached(self, *sides: str) -> DataFrame:
        """Retail lines with a reached company on one of the given sides, each once."""
        marked = self.tagged
        for side in sides:
            keys = self.reached.select(F.col("YM").alias("wr_dt"), F.col("COM_RGNO").alias(side), F.lit(True).alias(f"_{side}"))
            marked = marked.join(keys, ["wr_dt", side], "left")
        return marked.filter(F.coalesce(*[F.col(f"_{s}") for s in sides])).select(*extract.TAGGED_COLUMNS)

    @cached_property
    def company_master(self) -> DataFrame:
        """Reached companies are placed by all their lines of the month; the others stay where they were."""
        part = MonthlyChain(self.tables, self.months, self.legacy_addresses, stage_outputs=self.stage_outputs)
        part.base = self._stage("reached_lines", self._lines_of_reached("sup_rgno", "byr_rgno").select(*extract.BASE_COLUMNS))
        part.dictionary, part.buildings = self.dictionary, self.buildings
        key = ["YM", "COM_RGNO"]
        placed = _of(part.company_master, self.reached, key)
        return self._stage("company_master", _without(self.published.company_master, self.reached, key).unionByName(placed))

    @cached_property
    def end_buyer_mart(self) -> DataFrame:
        buyers = self.reached.withColumnRenamed("COM_RGNO", "BYR_RGNO")
        return self._stage("end_buyer_mart", _without(self.published.end_buyer_mart, buyers, ["YM", "BYR_RGNO"]).unionByName(self.new_sales))

    @cached_property
    def new_sales(self) -> DataFrame:
        """All end-buyer rows of the reached buyers."""
        strict = marts.strict_channel_lines(self._lines_of_reached("byr_rgno"))
        return self._stage("new_sales", marts.end_buyer_mart(strict, self.tables.liquor_items(), self.tables.company_lists()))

    @cached_property
    def trade_geo_mart(self) -> DataFrame:
        """Sums of reached buyers are made anew; of the others only the suppliers' places can have changed."""
        old = self.published.trade_geo_mart
        others = _without(old, self.reached.withColumnRenamed("COM_RGNO", "BYR_RGNO"), ["YM", "BYR_RGNO"])
        moved = marts.supplier_places(_of(self.company_master, self.reached, ["YM", "COM_RGNO"]))
        places = ["SUP_ADDR1", "SUP_ADDR2"]
        moved = moved.toDF("YM", "SUP_RGNO", *[f"_{p}" for p in places])
        others = others.join(moved, ["YM", "SUP_RGNO"], "left").select(
            *[F.coalesce(f"_{c}", c).alias(c) if c in places else F.col(c) for c in old.columns]
        )
        return self._stage("trade_geo_mart", others.unionByName(marts.trade_geo_mart(self.new_sales, self.company_master)))

    # -- not affected by invoice lines --------------------------------------------
    @cached_property
    def dictionary(self) -> DataFrame:
        return self.published.dictionary

    @cached_property
    def buildings(self) -> DataFrame:
        return self.published.buildings

    @cached_property
    def membership(self) -> DataFrame:
        return self.published.membership
