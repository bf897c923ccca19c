"""Sources and sinks: snapshots, month partitions, delimited files, client
TSV delivery, keyed upserts, period replacement and database appends.

Writers never delete paths they did not create: replacing a month uses
Spark's dynamic partition overwrite, which rewrites only the partitions
present in the written DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeshare.sources.stored import Store

PARTS = "_parts"  # readers of the folder skip names that begin with an underscore
INV_MONTH_OFFSET = 700000  # inv-feed share reports label months ym + 700000


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_snapshot(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a snapshot; fails if it exists unless ``overwrite``."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def write_months(df: DataFrame, path: str, month_col: str = "YM", extra_partitions: list[str] | None = None) -> None:
    """Write partitioned by month (and e.g. feed), replacing only the months written."""
    cols = [month_col, *(extra_partitions or [])]
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = True) -> DataFrame:
    """CSV, TSV or any single-character delimiter, UTF-8, with a declared schema."""
    return spark.read.schema(schema).option("sep", sep).option("header", header).option("encoding", "UTF-8").csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, single_file: bool = False) -> None:
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("sep", sep).option("header", header).option("emptyValue", "").option("nullValue", "").csv(path)


def client_tsv(df: DataFrame, columns: list[str], feed: str | None = None, month_col: str = "YM", sort: list[str] | None = None) -> DataFrame:
    """The client layout: fixed column order with the month first, the inv feed's
    months labelled ``ym + 700000``, optional sort, everything as text."""
    cols = [month_col, *[c for c in columns if c != month_col]]
    out = df
    if feed == "inv":
        out = out.withColumn(month_col, (F.col(month_col).cast("int") + INV_MONTH_OFFSET).cast("string"))
    out = out.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return out.orderBy(*sort) if sort else out


def deliver_tsv(df: DataFrame, path: str, columns: list[str], feed: str | None = None, sort: list[str] | None = None) -> None:
    """Write the client TSV; empty strings and nulls are both written bare.

    A sorted delivery is written by many tasks, each a range of the order. Its
    file ``_parts`` lists the parts in order; read one after the other (each
    has a header), they are the sorted table.
    """
    write_delimited(client_tsv(df, columns, feed, sort=sort), path, sep="\t", header=True)
    if sort:
        store = Store(df.sparkSession, path)
        store.publish_text(PARTS, "\n".join(n for n in store.names("") if n.startswith("part-")))


def delivered_parts(spark: SparkSession, path: str) -> list[str]:
    """The paths of a sorted delivery's parts, in order."""
    return [f"{path.rstrip('/')}/{name}" for name in Store(spark, path).read_text(PARTS).split("\n") if name]


def keyed_upsert(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new`` replace rows of ``old`` with the same key; the rest carry over."""
    return old.join(new.select(*key), key, "left_anti").unionByName(new.select(*old.columns))


def replace_period(table: DataFrame, rows: DataFrame, period_col: str, periods: list[str]) -> DataFrame:
    """The table with the given periods' rows replaced by ``rows`` (rerunning a period never appends twice)."""
    return table.filter(~F.col(period_col).isin(periods)).unionByName(rows.filter(F.col(period_col).isin(periods)))


def append_with_audit(df: DataFrame, url: str, table: str, properties: dict[str, str], period_col: str, period: str) -> DataFrame:
    """Append one period's rows to a database table and return (expected, found) counts for it."""
    rows = df.filter(F.col(period_col) == period)
    rows.write.mode("append").jdbc(url, table, properties=properties)
    found = df.sparkSession.read.jdbc(url, table, properties=properties).filter(F.col(period_col) == period)
    return rows.agg(F.count(F.lit(1)).alias("EXPECTED"), F.first(found.select(F.count(F.lit(1))).scalar()).alias("FOUND"))


def read_master_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], active_only: bool = True,
                      partition_column: str | None = None, lower: int = 0, upper: int = 0, partitions: int = 1) -> DataFrame:
    """Load a master table over JDBC, optionally split by a numeric column, keep active rows,
    drop audit columns and trim column names."""
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    df = df.toDF(*[c.strip() for c in df.columns])
    if active_only and "USE_YN" in df.columns:
        df = df.filter(F.col("USE_YN") == "Y")
    return df.drop(*[c for c in ("REG_DT", "UPDT_DT") if c in df.columns])


def write_sections(df: DataFrame, path: str, section_col: str = "SECTION", sort: list[str] | None = None) -> None:
    """One folder per report section, rows sorted within each file."""
    out = df.repartition(section_col)
    if sort:
        out = out.sortWithinPartitions(*sort)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(section_col).parquet(path)


def list_stage_folders(spark: SparkSession, root: str) -> list[str]:
    """Completed stage folders under a run folder (those with a _SUCCESS marker), on any file system."""
    store = Store(spark, root)
    return [d for d in store.names("") if store.exists(f"{d}/_SUCCESS")]
