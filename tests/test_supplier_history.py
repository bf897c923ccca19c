"""New suppliers found from the stored suppliers of earlier months."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradeshare.plans import jobs
from tradeshare.plans.supplier_history import SupplierHistory
from tradeshare.sources.tables import Tables


def rows(df):
    return {(r.SUP_RGNO, r.SUP_NM, r.TOP_ITEMS, r.FIRST_EVER, round(r.AMT, 4)) for r in df.collect()}


def test_only_the_months_own_lines_are_read(spark, sf001, tmp_path):
    """One supplier of the month is made up for the test, so that it was never seen before."""
    given = Tables(spark, sf001)
    m = jobs.reporting_month(given)
    lines = given.invoice_lines()
    newcomer = lines.where(F.col("wr_dt") == m).withColumn("sup_rgno", F.lit("newcomer"))
    whole, month, store = (f"{tmp_path}/{name}" for name in ("whole", "month", "suppliers"))
    lines.unionByName(newcomer).write.parquet(f"{whole}/invoice_lines.parquet")
    lines.where(F.col("wr_dt") == m).unionByName(newcomer).write.parquet(f"{month}/invoice_lines.parquet")
    for folder in (whole, month):
        given.company_lists().write.parquet(f"{folder}/company_lists.parquet")

    previous = jobs.shift_month(m, -1)
    want = rows(jobs.new_suppliers(spark, whole))
    assert {first for *_, first, _ in want} == {True, False}
    jobs.new_suppliers(spark, whole, previous, store)  # stores the months before the previous one
    assert rows(jobs.new_suppliers(spark, whole, m, store)) == want
    assert rows(jobs.new_suppliers(spark, month, m, store)) == want
    history = SupplierHistory(Tables(spark, whole), store)
    before = history.before(m).count()
    history.record([jobs.shift_month(m, -3), previous])
    assert history.before(m).count() == before
