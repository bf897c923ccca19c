"""Removal of lines that repeat across documents, in windows of three."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeshare.session import materialize

LINES = 3


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove lines covered by a window of three consecutive lines that occurred before.

    Blank lines are passed over: they are in no window and always stay. Windows
    overlap and are judged on the texts as given. Of equal windows the first
    stays, by smallest id and then position; null ids come first. Lines count
    without the white space at their ends.

    Returns ``doc_id, kept_text, n_lines, n_removed`` for every row. Null texts
    give null and no lines; texts with fewer than three lines stay whole. Rows
    equal in id and text are one document, and each gets its result. Other
    columns of ``docs`` play no part.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = texts.select("doc_id", "text_hash", F.transform(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\r\x0b\x0c"))).alias("lines"))
    filled = F.filter(F.transform("lines", lambda x, i: F.struct(i.alias("at"), F.xxhash64(x).alias("a"), F.xxhash64(F.lit(LINES), x).alias("b"), (x == "").alias("blank"))), lambda s: ~s["blank"])
    # Two hashes of 64 bits stand for a line, and so for a window.
    starts = F.when(F.size("filled") >= LINES, F.sequence(F.lit(1), F.size("filled") - LINES + 1))
    window = F.transform(starts, lambda i: F.slice("filled", i, LINES))
    found = lines.withColumn("filled", filled).select("doc_id", "text_hash", F.explode(window).alias("w"))
    hashes = [F.xxhash64(*[F.col("w")[k][part] for k in range(LINES)]).alias(part) for part in ("a", "b")]
    windows = materialize(found.select("doc_id", "text_hash", *hashes, F.col("w.at").alias("covers")), "line-windows")

    place = F.struct("doc_id", "text_hash", "covers")
    # Written, so that the join below shuffles both sides and can split a window that very many documents have.
    first = materialize(windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "line-firsts")
    later = windows.join(first, ["a", "b"]).where(~place.eqNullSafe(F.col("first")))
    covered = later.select("doc_id", "text_hash", F.explode("covers").alias("at")).groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("gone"))
    covered = covered.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "gone")

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    parts = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("gone"))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n"))
    return texts.join(covered, same, "left").select(
        "doc_id",
        kept.alias("kept_text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
