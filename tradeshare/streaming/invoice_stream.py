"""Structured Streaming over the invoice feed.

Lines arrive in ``rcv_ts`` order and may belong to a month that closed long
ago. Each stream writes every micro-batch to a staging table under
``batch=<id>`` with overwrite, so a batch replayed after a restart replaces
its own earlier attempt instead of adding to it; together with the stream's
checkpoint (in the shared checkpoint folder) that gives exactly-once
results. Once everything available has arrived, the published view is
recomputed for the months that the new batches touched, each month once however
many batches brought its lines. That is how late lines turn into corrections of
an earlier month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tradeshare.operators import extract
from tradeshare.session import scratch_path
from tradeshare.sources.stored import Store
from tradeshare.sources.tables import INVOICE_LINES, Tables

_WITH_BATCH = StructType([*INVOICE_LINES.fields, StructField("batch", IntegerType())])

# Files of a backlog that are staged together: one after another, each would keep a single task busy.
BACKLOG_FILES = 1000


def invoice_stream(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The invoice lines as a stream of files, read with the declared schema.

    The source path is given as a glob so that the table may be one file or
    a folder of files that keeps growing.
    """
    path = Tables(spark, data_dir).path("invoice_lines")
    return (
        spark.readStream.schema(INVOICE_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path + "*")
    )


def _run(stream: DataFrame, work: str, handle) -> None:
    """Run ``handle(batch_df, batch_id)`` over everything available, then stop."""
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _stage_batch(df: DataFrame, staging: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{staging}/batch={batch_id}")


class MonthView:
    """A table of invoice lines that is published month by month.

    Every publication writes its months whole, with the list of these months
    and the last staged batch that it covers, under its own number. A month's
    rows are those of the last publication that touched it, so a month may also
    become empty. The list is written last: a publication that stopped early
    doesn't count, and the next one replaces it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.rows, self.months = spark, f"{path}/rows", f"{path}/months"
        self._write(-1, spark.createDataFrame([], INVOICE_LINES), [], -1)

    def _write(self, number: int, lines: DataFrame, months: list[str | None], covers: int) -> None:
        _stage_batch(lines.select(*extract.INVOICE_COLUMNS), self.rows, number)
        _stage_batch(self.spark.createDataFrame([(m, covers) for m in months], "month string, covers int"), self.months, number)

    def _published(self) -> DataFrame:
        return self.spark.read.schema("month string, covers int, batch int").parquet(self.months)

    def state(self) -> tuple[int, int]:
        """The number of the last publication and the last staged batch it covers; -1 before the first."""
        found = self._published().agg(F.max("batch"), F.max("covers")).first()
        return tuple(-1 if x is None else x for x in found)

    def publish(self, lines: DataFrame, months: list[str | None], covers: int) -> None:
        self._write(self.state()[0] + 1, lines, months, covers)

    def read(self) -> DataFrame:
        """The current lines."""
        last = self._published().groupBy("month").agg(F.max("batch").alias("last"))
        rows = self.spark.read.schema(_WITH_BATCH).parquet(self.rows)
        current = F.col("wr_dt").eqNullSafe(F.col("month")) & (F.col("batch") == F.col("last"))
        return rows.join(F.broadcast(last), current, "left_semi").select(*extract.INVOICE_COLUMNS)


def _months(lines: DataFrame) -> list[str | None]:
    return [r["wr_dt"] for r in lines.select("wr_dt").distinct().collect()]


def _stage_arrivals(
    spark: SparkSession, data_dir: str, work: str, view: MonthView, *within: str, files_per_batch: int = 1
) -> tuple[DataFrame, list[int]]:
    """Stage every line that has arrived, by batch and the columns ``within``; returns all staged lines and the batches not yet in the view."""
    staging, arrived = f"{work}/staging", set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy(*within).option("partitionOverwriteMode", "static").parquet(f"{staging}/batch={batch_id}")
        arrived.add(batch_id)

    _run(invoice_stream(spark, data_dir, files_per_batch), work, handle)
    staged = [int(name.removeprefix("batch=")) for name in Store(spark, work).names("staging") if name.startswith("batch=")]
    covered = view.state()[1]
    new = sorted(arrived | {n for n in staged if n > covered})
    return spark.read.schema(_WITH_BATCH).parquet(staging) if staged else spark.createDataFrame([], _WITH_BATCH), new


def liquor_lines_stream(spark: SparkSession, data_dir: str, work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Maintain each month's liquor lines while lines arrive; returns the published view.

    A supplier's qualification depends on all its lines of a month, so the
    months of new lines are derived anew from every staged line of these months,
    which are kept by month, and replace what the view had.
    """
    work = work or scratch_path(spark, "stream-liquor")
    view = MonthView(spark, f"{work}/view")
    staged, new = _stage_arrivals(spark, data_dir, work, view, "wr_dt", files_per_batch=files_per_batch)
    if new:
        months = _months(staged.filter(F.col("batch").isin(new)))
        liquor = extract.liquor_lines(extract.valid_lines(staged, [m for m in months if m]), Tables(spark, data_dir).company_lists())
        view.publish(liquor, months, new[-1])
    return view.read()


def supplier_month_totals_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running totals per (month, feed, supplier) over the stream.

    Each batch stages its partial sums and its distinct (key, buyer) pairs;
    the totals are sums of partials and a distinct count over the pairs, so
    replaying a batch never double counts.
    """
    work = work or scratch_path(spark, "stream-totals")
    partials, pairs = f"{work}/partials", f"{work}/pairs"
    key = ["wr_dt", "feed", "sup_rgno"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(*key).agg(
            F.count(F.lit(1)).alias("LINES"),
            F.sum("sup_amt").alias("AMT"),
            F.sum(F.coalesce("tax_amt", F.lit(0.0))).alias("TAX"),
            F.max("rcv_ts").alias("LAST_RCV"),
        )
        _stage_batch(part, partials, batch_id)
        _stage_batch(batch.filter(F.col("byr_rgno").isNotNull()).select(*key, "byr_rgno").distinct(), pairs, batch_id)

    _run(invoice_stream(spark, data_dir), work, handle)
    sums = spark.read.parquet(partials).groupBy(*key).agg(
        F.sum("LINES").alias("LINES"), F.sum("AMT").alias("AMT"), F.sum("TAX").alias("TAX"), F.max("LAST_RCV").alias("LAST_RCV")
    )
    buyers = spark.read.parquet(pairs).select(*key, "byr_rgno").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("BUYERS"))
    return sums.join(buyers, key, "left").select(
        F.col("wr_dt").alias("YM"), F.col("feed").alias("FEED"), F.col("sup_rgno").alias("SUP_RGNO"),
        "LINES", "AMT", "TAX", F.coalesce("BUYERS", F.lit(0)).cast("bigint").alias("BUYERS"), "LAST_RCV",
    )


LINE_KEY = ["feed", "iss_id", "item_no"]
# Of equal keys, the latest arrival counts, then the greatest amount and item
# text; the remaining columns, in their order, only decide between copies.
VERSION_ORDER = ["rcv_ts", "sup_amt", "item_nm"]


def _latest_version_order() -> list[Column]:
    rest = [c for c in extract.INVOICE_COLUMNS if c not in LINE_KEY + VERSION_ORDER]
    return [F.col(c).desc_nulls_last() for c in VERSION_ORDER + rest]


def latest_versions(lines: DataFrame) -> DataFrame:
    """One row per (feed, iss_id, item_no): latest arrival, then the greatest amount, text and other columns.

    Groups are the copies of one invoice line, so the window is tiny.
    """
    w = Window.partitionBy(*LINE_KEY).orderBy(*_latest_version_order())
    return lines.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def duplicate_free_stream(spark: SparkSession, data_dir: str, work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Drop resent copies and keep the latest amendment of each invoice line.

    The published view holds one row per key. New lines merge into their months
    and those that hold their keys, as an amendment may change a line's month:
    the latest versions among these months' current rows and the new lines
    replace these months.
    """
    work = work or scratch_path(spark, "stream-dedup")
    view = MonthView(spark, f"{work}/view")
    staged, new = _stage_arrivals(spark, data_dir, work, view, files_per_batch=files_per_batch)
    if new:
        lines = staged.filter(F.col("batch").isin(new)).select(*extract.INVOICE_COLUMNS)
        months = set(_months(lines))
        if view.state()[0] >= 0:
            current = view.read()
            keys = lines.select(*[F.col(k).alias(f"_{k}") for k in LINE_KEY])
            same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in LINE_KEY])
            months |= set(_months(current.join(keys, same, "left_semi")))
            touched = F.coalesce("wr_dt", F.lit("")).isin([m or "" for m in months])
            lines = current.filter(touched).unionByName(lines)
        view.publish(latest_versions(lines), list(months), new[-1])
    return view.read()
