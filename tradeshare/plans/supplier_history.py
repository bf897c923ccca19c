"""Which suppliers sold liquor in which month, kept so that no month's lines are read again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeshare.functions.calendar import shift_month
from tradeshare.operators import extract
from tradeshare.plans.monthly import data_months
from tradeshare.sources.stored import StoredTable
from tradeshare.sources.tables import Tables


class SupplierHistory:
    """One short row per month and supplier of liquor lines, in the folder ``path``.

    A supplier's first month follows from all its months, so a month can be
    recorded again after a restatement, in any order, and later months stay right.
    """

    def __init__(self, tables: Tables, path: str):
        self.tables = tables
        self.table = StoredTable(tables.spark, path, "YM")

    def record(self, months: list[str]) -> None:
        """Read these months' lines and store their suppliers in place of those stored before."""
        t = self.tables
        liquor = extract.liquor_lines(extract.valid_lines(t.invoice_lines(), months), t.company_lists())
        self.table.replace(liquor.select(F.col("wr_dt").alias("YM"), "sup_rgno").distinct(), months)

    def before(self, ym: str) -> DataFrame:
        """The suppliers (YM, sup_rgno) of all months before ``ym``; months since the last recorded one are read first."""
        recorded = self.table.labels()
        if recorded:
            missing, month = [], shift_month(ym, -1)
            while month > recorded[-1]:
                missing.append(month)
                month = shift_month(month, -1)
        else:
            missing = [m for m in data_months(self.tables) if m < ym]
        if missing:
            self.record(missing)
        stored = self.table.read()
        if stored is None:
            return self.tables.spark.createDataFrame([], "YM string, sup_rgno string")
        return stored.filter(F.col("YM") < ym)
