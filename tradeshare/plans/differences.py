"""Writing what differs between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeshare.operators import verify


def write_differences(old: DataFrame, new: DataFrame, out_dir: str, exclude: list[str] | None = None, item: str = "ITEM") -> DataFrame:
    """Write the rows found in one snapshot only and return the summary.

    ``out_dir`` gets the tables ``only_old`` and ``only_new`` and, if both
    snapshots have an ``item`` column, ``per_item`` with the counts per item. A
    rerun replaces them. The summary counts the written rows.
    """
    summary, *sides = verify.snapshot_diff(old, new, exclude)
    written = []
    for name, rows in zip(("only_old", "only_new"), sides, strict=True):
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        written.append(rows.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/{name}"))
    if item in written[0].columns:
        verify.differences_per_item(*written, item).write.mode("overwrite").parquet(f"{out_dir}/per_item")
    found = [F.lit(rows.count()).alias(name) for name, rows in zip(("ONLY_OLD", "ONLY_NEW"), written, strict=True)]
    return summary.select("N_OLD", "N_NEW", *found)
