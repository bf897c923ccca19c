"""Stored fiscal results: the share history by month and the client's result tables."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeshare.functions import calendar
from tradeshare.operators import fiscal, share
from tradeshare.plans.monthly import MonthlyChain, data_months
from tradeshare.sources.stored import StoredTable
from tradeshare.sources.tables import Tables

AUDIT = "TABLE_NM string, LABEL string, SOURCE_ROWS bigint, TARGET_ROWS bigint, TOTAL_ROWS bigint"


def fiscal_rollup(c: MonthlyChain) -> DataFrame:
    """The menus' market and target sums of the chain's months, with every active menu whatever its creation month."""
    menus = share.menus_in_force(c.tables.share_menus(), c.months, check_creation=False)
    return fiscal.menu_rollup(c.outlet_mart, menus, c.membership)


def month_shares(tables: Tables, months: list[str]) -> DataFrame:
    """Shares and their change from the month before, for all ``months`` in one plan."""
    before = {calendar.shift_month(m, -1) for m in months}
    c = MonthlyChain.shared(tables, [m for m in data_months(tables) if m in before or m in months] or months)
    status = c._stage("status", fiscal.share_with_status(fiscal_rollup(c)))
    return fiscal.with_gaps(status).where(F.col("YM").isin(months))


class FiscalStore:
    """The stored history and the three tables that the client reads.

    ``history`` holds each month's shares, so a later month needs only its own
    and the one before to be computed. ``WEB`` has the JSON view by fiscal
    year, ``FLAT`` the presented report by period and ``PERIOD`` the periods.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.history = StoredTable(spark, f"{path}/history", "YM")
        self.web = StoredTable(spark, f"{path}/web", "FISCAL_YEAR")
        self.flat = StoredTable(spark, f"{path}/flat", "FISCAL_PERIOD")
        self.periods = StoredTable(spark, f"{path}/period", "FISCAL_PERIOD")

    def history_up_to(self, tables: Tables, ym: str, restate: bool = False) -> DataFrame:
        """The fiscal history of ``ym``. Months that aren't stored yet are computed in one plan and stored.

        With ``restate``, month ``ym`` is computed again.
        """
        months = [m for m in data_months(tables) if m <= ym]
        stored = self.history.labels()
        new = [m for m in months if m not in stored or (restate and m == ym)]
        if new:
            self.history.replace(month_shares(tables, new), new)
        return fiscal.fiscal_history(ym, self.history.read().where(F.col("YM").isin(months)))

    def load(self, tables: Tables, ym: str, restate: bool = False) -> DataFrame:
        """Store month ``ym``'s results and compare the stored rows with those it had to store.

        The fiscal year's rows of ``WEB`` and the period's rows of ``FLAT`` are
        replaced, so loading a month again leaves the tables as they are.
        """
        history = self.history_up_to(tables, ym, restate)
        year, period = calendar.fiscal_year(ym), calendar.fiscal_period(ym)
        shown = fiscal.fiscal_presentation(history.where(F.col("YM") == ym), tables.share_menus())
        loads = [
            ("WEB", self.web, year, fiscal.fiscal_json_view(history)),
            ("FLAT", self.flat, period, shown),
            ("PERIOD", self.periods, period, self.spark.range(1).select(F.lit(ym).alias("YM"), F.lit(period).alias("FISCAL_PERIOD"))),
        ]
        audit = []
        for name, table, label, rows in loads:
            source = table.replace(rows, [label])
            stored = table.read()
            target, total = stored.agg(F.count_if(F.col(table.by) == label), F.count("*")).first()
            if source != target:
                warnings.warn(f"{name} {label}: {source} rows to store, {target} stored", stacklevel=2)
            audit.append((name, label, source, target, total))
        return self.spark.createDataFrame(audit, AUDIT)


def load_fiscal_year(spark: SparkSession, tables: Tables, ym: str, path: str) -> DataFrame:
    """Load all months of ``ym``'s fiscal year up to ``ym``, then ``ym`` once more, and return the last load's audit."""
    store = FiscalStore(spark, path)
    store.history_up_to(tables, ym)  # all missing months in one plan
    months = [m for m in data_months(tables) if m in calendar.fiscal_year_months(ym)]
    for month in months:
        store.load(tables, month)
    return store.load(tables, ym)
